"""Running (prefix) aggregates in arrival order that stay parallel on hot keys.

A plain ``Window.partitionBy(key).orderBy(order)`` sends every row of a key to one task,
so one key holding a third of the data stalls the job. Here the order column is cut into
ranges ("buckets"):

1. inside each (key, bucket) a window computes the local running value;
2. a map-side combined aggregate gives one total per (key, bucket), a table far
   smaller than the input;
3. a window over that small table gives, per bucket, the total of all earlier buckets;
4. a join on (key, bucket) adds that carry-in to every row (adaptive execution
   broadcasts the small side when its measured size allows).

Only associative aggregates are allowed (count, sum, min, max, first by order), so the
result equals the single-window definition exactly.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per order bucket that one task handles comfortably when sorting for a window.
ROWS_PER_BUCKET = 4_000_000
DEFAULT_BUCKET_WIDTH = 1 << 22
# So wide that all values of a sign share a range.
ONE_BUCKET = 1 << 62
# Parts with equal numbers of rows in which the density of an order column is measured.
QUANTILES = 64

_KINDS = ("count", "sum", "min", "max", "first")


def bucket_width_column(df: DataFrame, order: str, bucket_width: int | Column | None = None) -> Column:
    """The order-range width as a Column: as given, else a scalar subquery over ``df`` that
    puts at most about ``ROWS_PER_BUCKET`` rows into a range. The subquery runs inside the
    same action, so plans stay lazy.

    The width suits the densest part of ``order``, found from approximate quantiles: values
    far from all others get ranges of their own instead of widening everyone's."""
    if bucket_width is not None:
        return F.lit(bucket_width)
    if df.isStreaming:
        return F.lit(DEFAULT_BUCKET_WIDTH)
    cuts = F.percentile_approx(order, [i / QUANTILES for i in range(QUANTILES + 1)]).alias("cuts")
    found = df.agg(F.count(F.lit(1)).alias("n"), cuts)
    steps = F.transform(F.sequence(F.lit(1), F.lit(QUANTILES)),
                        lambda i: F.get("cuts", i).cast("double") - F.get("cuts", i - 1).cast("double"))
    densest = F.array_min(F.filter(steps, lambda step: step > 0))
    width = F.greatest(F.lit(1.0), F.ceil(densest * (ROWS_PER_BUCKET * QUANTILES) / F.col("n")))
    width = F.when(F.col("n") > ROWS_PER_BUCKET, F.least(width, F.lit(float(ONE_BUCKET))))
    return found.select(F.coalesce(width.cast("long"), F.lit(ONE_BUCKET)).alias("w")).scalar()


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def prefix_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] | str,
    specs: Mapping[str, tuple[str, str | Column]],
    *,
    inclusive: bool = True,
    bucket_width: int | Column | None = None,
    key_total: str | None = None,
) -> DataFrame:
    """Add one running aggregate column per entry of ``specs``.

    ``specs`` maps an output name to ``(kind, column)`` with kind one of count (non-null
    values), sum, min, max or first (the value of the row with the smallest order).

    ``inclusive=True`` aggregates the key's rows up to and including the current one in
    ``order`` (ties broken by the later order columns; rows that tie on all of them are
    taken in an arbitrary but fixed order). ``inclusive=False`` aggregates rows whose first
    order column is strictly smaller, so rows that share an order value (copies of one
    delivery) get the same result; that form needs an integral order column.

    ``key_total`` names an extra column with the key's row count over all its rows,
    taken from the small per-bucket table, so no join on the bare key is needed.
    """
    order = [order] if isinstance(order, str) else list(order)
    keys = list(keys)
    width = bucket_width_column(df, order[0], bucket_width)
    for kind, _ in specs.values():
        if kind not in _KINDS:
            raise ValueError(f"unsupported running aggregate {kind!r}")

    b = "__bucket"
    staged = df.withColumn(b, F.floor(F.col(order[0]) / width).cast("long"))
    # first-by-order is a min over (order, value) structs, which is associative.
    order_struct = [F.col(c) for c in order]

    def local_expr(kind: str, c: Column) -> Column:
        if kind == "count":
            return F.count(c)
        if kind == "sum":
            return F.sum(c)
        if kind == "min":
            return F.min(c)
        if kind == "max":
            return F.max(c)
        return F.min(F.struct(*order_struct, c.alias("v")))

    w = Window.partitionBy(*keys, b).orderBy(*[F.col(c) for c in order])
    if inclusive:
        w = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    else:
        w = w.rangeBetween(Window.unboundedPreceding, -1)

    local_names = {name: f"__local_{i}" for i, name in enumerate(specs)}
    for name, (kind, c) in specs.items():
        staged = staged.withColumn(local_names[name], local_expr(kind, _col(c)).over(w))

    # Per-bucket totals: a partial (map-side) aggregate, so only one row per
    # (key, bucket) and task is shuffled.
    total_names = {name: f"__total_{i}" for i, name in enumerate(specs)}
    totals = staged.groupBy(*keys, b).agg(
        *[local_expr(kind, _col(c)).alias(total_names[name]) for name, (kind, c) in specs.items()]
    )
    carry_w = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry_names = {name: f"__carry_{i}" for i, name in enumerate(specs)}
    carry_exprs = []
    for name, (kind, _) in specs.items():
        t = F.col(total_names[name])
        if kind in ("count", "sum"):
            e = F.sum(t)
        elif kind == "max":
            e = F.max(t)
        else:
            e = F.min(t)
        carry_exprs.append(e.over(carry_w).alias(carry_names[name]))
    if key_total:
        rows = staged.groupBy(*keys, b).agg(F.count(F.lit(1)).alias("__rows"))
        totals = totals.join(rows, on=[*keys, b], how="inner")
        carry_exprs.append(F.sum("__rows").over(Window.partitionBy(*keys)).alias(key_total))
    carry = totals.select(*keys, b, *carry_exprs)

    joined = staged.join(carry, on=[*keys, b], how="left")
    out_cols = [F.col(key_total)] if key_total else []
    for name, (kind, _) in specs.items():
        lo, ca = F.col(local_names[name]), F.col(carry_names[name])
        if kind == "count":
            e = F.coalesce(ca, F.lit(0)) + F.coalesce(lo, F.lit(0))
        elif kind == "sum":
            e = F.when(lo.isNull() & ca.isNull(), F.lit(None)).otherwise(
                F.coalesce(ca, F.lit(0)) + F.coalesce(lo, F.lit(0))
            )
        elif kind == "min":
            e = F.least(ca, lo)
        elif kind == "max":
            e = F.greatest(ca, lo)
        else:
            e = F.least(ca, lo).getField("v")
        out_cols.append(e.alias(name))
    drop = [b, *local_names.values(), *carry_names.values()]
    keep = [c for c in joined.columns if c not in drop and c != key_total]
    return joined.select(*keep, *out_cols)


def arrival_watermark(
    df: DataFrame,
    order: str,
    ts: str,
    delay_ms: int,
    keys: Sequence[str] = (),
    *,
    bucket_width: int | None = None,
    name: str = "watermark",
) -> DataFrame:
    """The event-time watermark each row met when it arrived.

    ``watermark = max(ts of rows with a smaller order value) - delay - 1``, null while no
    earlier row exists. ``keys`` gives one watermark per key (for example per source feed).
    Rows sharing an order value (redelivered copies) share the watermark.
    """
    out = prefix_aggregate(df, keys, [order], {"__max_ts": ("max", ts)}, inclusive=False, bucket_width=bucket_width)
    return out.withColumn(name, F.col("__max_ts") - F.lit(delay_ms + 1)).drop("__max_ts")
