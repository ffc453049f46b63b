"""Approximate summaries built from mergeable, fixed-size aggregation states, so each
task ships a sketch rather than its rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_by(df: DataFrame, keys: Sequence[str], col: str, name: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct values of ``col`` per group from HLL sketches.

    With ``lg_k = 14`` the relative standard error is about 0.8 %; small groups are held
    as exact coupon lists inside the sketch, so their estimate is the exact count.
    """
    return df.groupBy(*keys).agg(
        F.round(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k))).cast("long").alias(name)
    )


# Items that a frequent-items sketch tracks; its counts are at most 3.5 / ITEMS_TRACKED of a
# group's rows too high.
ITEMS_TRACKED = 16_384


def heavy_hitters(df: DataFrame, keys: Sequence[str], item: str, share: float, count_name: str = "views") -> DataFrame:
    """Items holding at least ``share`` of their group's rows, with their counts.

    Each task keeps one frequent-items sketch for each group, whatever the number of
    different items, and only these are shuffled. Counts can be slightly too high (see
    ``ITEMS_TRACKED``), so an item just below the share can appear too; none is missed.
    """
    size = math.ceil(1 / (share - 3.5 / ITEMS_TRACKED))
    found = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__n"), F.expr(f"approx_top_k(`{item}`, {size}, {ITEMS_TRACKED})").alias("__top")
    )
    counts = found.select(*keys, "__n", F.inline("__top")).withColumnsRenamed({"item": item, "count": count_name})
    return counts.where(F.col(count_name) >= F.lit(share) * F.col("__n")).drop("__n")


def approx_quantiles(df: DataFrame, keys: Sequence[str], col: str, qs: Sequence[float], names: Sequence[str],
                     accuracy: int = 10_000, count_name: str | None = None) -> DataFrame:
    """Quantiles per group from Greenwald-Khanna summaries; rank error is at most
    ``1 / accuracy`` of the group's size, and every answer is a value from the data."""
    aggs = [F.percentile_approx(col, list(qs), accuracy).alias("__q")]
    if count_name:
        aggs.insert(0, F.count(F.lit(1)).alias(count_name))
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(*keys, *([count_name] if count_name else []),
                      *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])
