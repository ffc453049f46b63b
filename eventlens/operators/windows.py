"""Event-time windows over epoch-millisecond timestamps: tumbling and sliding windows,
late-row dropping against an arrival watermark, and sessions.

Windows are aligned to the epoch and cover ``[start, end)``. Times stay BIGINT
milliseconds in and out; the window assignment itself is Spark's ``window`` expression
(an ``Expand`` for sliding windows), so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Width of the time buckets that sessions are first found in (see ``sessionize``).
SESSION_BUCKET_MS = 60_000
# The largest time. What would lie beyond it, such as the end of the last window, is put there.
LAST_MS = (1 << 63) - 1


def later(ts: Column, ms: int) -> Column:
    """The time ``ms`` after ``ts``, or the largest time if that is beyond it."""
    return F.least(ts, F.lit(LAST_MS - ms)) + F.lit(ms)


def assign_windows(df: DataFrame, ts: str, size_ms: int, slide_ms: int | None = None) -> DataFrame:
    """One row per (input row, window it falls in), with ``window_start`` and
    ``window_end`` in epoch ms. Tumbling when ``slide_ms`` is omitted. Plain integer
    arithmetic, so any time is accepted; the end of the last window is the largest time.
    Rows without a time fall in no window."""
    slide = slide_ms or size_ms
    time = F.col(ts)
    last = window_of_ms(time, slide)
    if slide >= size_ms:
        placed = df.withColumn("window_start", last)
    else:
        starts = F.array(*[last - slide * k for k in range(-(-size_ms // slide))])
        placed = df.withColumn("window_start", F.explode(starts))
    inside = time.isNotNull() & (F.col("window_start") > time - size_ms)
    return placed.where(inside).withColumn("window_end", later(F.col("window_start"), size_ms))


def not_late(watermark: str = "watermark", window_end: str = "window_end") -> Column:
    """True when a row still counts for its window: no watermark yet, or the watermark
    has not reached the window's last millisecond (``end - 1``)."""
    return F.col(watermark).isNull() | (F.col(watermark) < F.col(window_end) - 1)


def window_of_ms(ts: Column, size_ms: int) -> Column:
    """Start of the tumbling window containing ``ts`` (floor, also for negative times)."""
    return ts - F.pmod(ts, F.lit(size_ms))


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    gap_ms: int,
    *,
    bucket_ms: int | None = None,
    name: str = "session_start",
) -> DataFrame:
    """Label each row with the start of its session.

    Per key, rows sorted by ``ts`` form one session until the gap to the previous row is
    greater than ``gap_ms`` (a gap of exactly ``gap_ms`` stays in the session).

    The time line is cut into buckets of ``bucket_ms``: sessions are found inside each
    (key, bucket) in parallel, then a small per-bucket table (first and last time, last
    session start) stitches sessions that cross bucket edges. A key that holds a large
    share of the rows is thus spread over many tasks, and ``keys=[]`` (sessions over all
    rows) runs in parallel too.
    """
    keys = list(keys)
    b = "__sbucket"
    staged = df.withColumn(b, F.floor(F.col(ts) / F.lit(bucket_ms or SESSION_BUCKET_MS)).cast("long"))
    w = Window.partitionBy(*keys, b).orderBy(F.col(ts))
    prev = F.lag(F.col(ts)).over(w)
    staged = staged.withColumn("__new", prev.isNull() | (F.col(ts) - prev > F.lit(gap_ms)))
    staged = staged.withColumn(
        "__local_start",
        F.max(F.when(F.col("__new"), F.col(ts))).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    buckets = staged.groupBy(*keys, b).agg(
        F.min(ts).alias("__first"),
        F.max(ts).alias("__last"),
        F.max(F.when(F.col("__new"), F.col(ts))).alias("__last_local_start"),
    )
    bw = Window.partitionBy(*keys).orderBy(b)
    prev_last = F.lag("__last").over(bw)
    buckets = buckets.withColumn(
        "__first_new", prev_last.isNull() | (F.col("__first") - prev_last > F.lit(gap_ms))
    )
    # The start of the session still open at the end of each bucket, if the bucket
    # starts one; null when the bucket only continues an earlier session.
    candidate = F.when(F.col("__last_local_start") > F.col("__first"), F.col("__last_local_start")).when(
        F.col("__first_new"), F.col("__first")
    )
    buckets = buckets.withColumn("__cand", candidate).withColumn(
        "__carry", F.last("__cand", ignorenulls=True).over(bw.rowsBetween(Window.unboundedPreceding, -1))
    )
    joined = staged.join(buckets.select(*keys, b, "__first", "__first_new", "__carry"), on=[*keys, b], how="inner")
    start = F.when(
        (F.col("__local_start") == F.col("__first")) & ~F.col("__first_new"), F.col("__carry")
    ).otherwise(F.col("__local_start"))
    out = joined.withColumn(name, start)
    return out.drop(b, "__new", "__local_start", "__first", "__first_new", "__carry")


def session_summary(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    gap_ms: int,
    extra_aggs: Sequence[Column] = (),
    *,
    count_name: str = "cnt",
    bucket_ms: int | None = None,
) -> DataFrame:
    """One row per session: ``session_start`` (first time), ``session_end`` (last time
    plus the gap), the row count and any ``extra_aggs``."""
    labelled = sessionize(df, keys, ts, gap_ms, bucket_ms=bucket_ms)
    return labelled.groupBy(*keys, "session_start").agg(
        later(F.max(ts), gap_ms).alias("session_end"),
        F.count(F.lit(1)).alias(count_name),
        *extra_aggs,
    )
