"""Top-N items per event-time window.

Counting is a partial/final aggregate per (window, item); the ranking keeps N rows per
window with ``row_number() <= N``, which Spark plans as a ``WindowGroupLimit`` that
already trims each partition before the shuffle. No stage ever holds all items of a
window, however hot the window is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.prefix import arrival_watermark
from eventlens.operators.windows import assign_windows, not_late


def windowed_counts(
    df: DataFrame,
    item: str,
    ts: str,
    order: str,
    size_ms: int,
    slide_ms: int | None = None,
    delay_ms: int = 0,
    *,
    count_name: str = "views",
    bucket_width: int | None = None,
) -> DataFrame:
    """Rows per (window, item) among the rows that were not late for that window.

    Lateness follows the arrival watermark (``arrival_watermark``) with ``delay_ms`` of
    tolerated disorder; a late row is dropped only from the windows it missed.
    """
    marked = arrival_watermark(df.select(item, ts, order), order, ts, delay_ms, bucket_width=bucket_width)
    windows = assign_windows(marked, ts, size_ms, slide_ms).where(not_late())
    return windows.groupBy("window_start", "window_end", item).agg(F.count(F.lit(1)).alias(count_name))


def rank_top_n(counts: DataFrame, item: str, n: int, count_name: str = "views") -> DataFrame:
    """Keep the ``n`` most counted items per window; ties go to the smaller item."""
    w = Window.partitionBy("window_start").orderBy(F.col(count_name).desc(), F.col(item).asc())
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n).withColumn("rank", F.col("rank").cast("int"))


def window_top_n(
    df: DataFrame,
    item: str,
    ts: str,
    order: str,
    size_ms: int,
    slide_ms: int,
    n: int,
    delay_ms: int = 0,
    **kw,
) -> DataFrame:
    """``window_start, window_end, rank, <item>, views`` for each window's top ``n``."""
    counts = windowed_counts(df, item, ts, order, size_ms, slide_ms, delay_ms, **kw)
    ranked = rank_top_n(counts, item, n)
    return ranked.select("window_start", "window_end", "rank", item, "views")


def window_top_n_report(
    df: DataFrame,
    item: str,
    ts: str,
    order: str,
    size_ms: int,
    slide_ms: int,
    n: int,
    delay_ms: int = 0,
    **kw,
) -> DataFrame:
    """One row per window whose ``top_<item>s`` array lists up to ``n`` (item, views)
    entries, most viewed first. Only the already-trimmed top rows are gathered."""
    ranked = rank_top_n(windowed_counts(df, item, ts, order, size_ms, slide_ms, delay_ms, **kw), item, n)
    gathered = ranked.groupBy("window_start", "window_end").agg(
        F.sort_array(F.collect_list(F.struct("rank", item, "views"))).alias("__top")
    )
    entry = F.transform(F.col("__top"), lambda e: F.struct(e[item].alias(item), e["views"].alias("views")))
    return gathered.select("window_start", "window_end", entry.alias(f"top_{item}s"))
