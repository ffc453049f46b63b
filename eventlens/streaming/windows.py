"""Event-time window jobs on streams: watermark declaration, windowed counts and
sums emitted when a window closes, and the top-N ranking per closed window.

A window is emitted once the watermark passes its end; rows behind the watermark are
dropped by Spark. ``update`` mode trades that for early, repeated results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_event_time(df: DataFrame, ts_ms: str, delay_ms: int, name: str = "event_time") -> DataFrame:
    """Declare event time from an epoch-millisecond column and the disorder tolerated.

    Adds ``name`` as a TIMESTAMP; on a stream it also sets the watermark to the highest
    event time seen minus ``delay_ms``.
    """
    out = df.withColumn(name, F.timestamp_millis(F.col(ts_ms)))
    return out.withWatermark(name, f"{int(delay_ms)} milliseconds") if out.isStreaming else out


def windowed_counts_stream(df: DataFrame, keys: Sequence[str], ts_ms: str, size_ms: int,
                           slide_ms: int | None = None, delay_ms: int = 0, value: str | None = None,
                           keep_window: bool = False) -> DataFrame:
    """Rows (and the sum of ``value``) per key and window, one result per closed window.

    Columns: keys, ``window_start``, ``window_end`` (epoch ms), ``cnt`` and, with
    ``value``, ``total``. ``keep_window`` also keeps the event-time ``window`` struct,
    which a following stateful aggregation must group by."""
    timed = with_event_time(df, ts_ms, delay_ms)
    w = F.window("event_time", f"{size_ms} milliseconds", f"{slide_ms or size_ms} milliseconds")
    aggs = [F.count(F.lit(1)).alias("cnt")]
    if value:
        aggs.append(F.sum(F.col(value).cast("long")).alias("total"))
    out = timed.groupBy(w.alias("w"), *keys).agg(*aggs)
    measures = ["cnt", "total"] if value else ["cnt"]
    extra = [F.col("w").alias("window")] if keep_window else []
    return out.select(*keys, *extra, F.unix_millis(F.col("w.start")).alias("window_start"),
                      F.unix_millis(F.col("w.end")).alias("window_end"), *measures)


def session_counts_stream(df: DataFrame, keys: Sequence[str], ts_ms: str, gap_ms: int, delay_ms: int = 0) -> DataFrame:
    """Sessions per key (``session_window``), emitted when the watermark closes them.

    With no keys, sessions span all rows; a stream can only merge sessions per key, so a
    constant key is used and the merging runs in one task per micro-batch (the batch
    plan ``operators.windows.session_summary`` stays parallel)."""
    if not keys:
        df = df.withColumn("__all", F.lit(0))
    timed = with_event_time(df, ts_ms, delay_ms)
    s = F.session_window("event_time", f"{gap_ms} milliseconds")
    group = list(keys) or ["__all"]
    out = timed.groupBy(s.alias("s"), *group).agg(F.count(F.lit(1)).alias("cnt"))
    return out.select(*keys, F.unix_millis(F.col("s.start")).alias("session_start"),
                      F.unix_millis(F.col("s.end")).alias("session_end"), "cnt")


def top_n_per_window_stream(counts: DataFrame, item: str, n: int, count: str = "cnt",
                             buckets: int = 64) -> DataFrame:
    """The ``n`` most counted items of each closed window, from a stream of windowed
    counts made with ``keep_window=True`` in append mode.

    Items are first ranked within ``buckets`` hash buckets per window, so no single group
    gathers all items of a busy window; the final ranking per window sees at most
    ``buckets * n`` entries. Ties go to the smaller item.
    """
    ranked_entry = F.struct((-F.col(count)).alias("neg"), F.col(item).alias("item"))
    pre = counts.groupBy("window", F.pmod(F.xxhash64(item), F.lit(buckets)).alias("__b")).agg(
        F.slice(F.sort_array(F.collect_list(ranked_entry)), 1, n).alias("top")
    )
    ranked = pre.groupBy("window").agg(
        F.slice(F.sort_array(F.flatten(F.collect_list("top"))), 1, n).alias("top")
    )
    exploded = ranked.select(F.unix_millis(F.col("window.start")).alias("window_start"),
                             F.unix_millis(F.col("window.end")).alias("window_end"),
                             F.posexplode("top").alias("pos", "e"))
    return exploded.select("window_start", "window_end", (F.col("pos") + 1).cast("int").alias("rank"),
                           F.col("e.item").alias(item), (-F.col("e.neg")).alias(count))


def sql_over_stream(spark, sql: str, **views: DataFrame) -> DataFrame:
    """Register each stream (or table) under its view name and run ``sql`` over them;
    the result is a stream when any input is."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def processing_time_counts_stream(df: DataFrame, keys: Sequence[str], size: str = "60 seconds",
                                  name: str = "arrival_time") -> DataFrame:
    """Rows per key and wall-clock window of arrival, for ``update`` mode: each
    micro-batch emits the changed counts of the open windows."""
    timed = df.withColumn(name, F.current_timestamp())
    out = timed.groupBy(F.window(name, size).alias("w"), *keys).agg(F.count(F.lit(1)).alias("cnt"))
    return out.select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "cnt")


def late_window_sums_stream(df: DataFrame, keys: Sequence[str], ts_ms: str, size_ms: int, delay_ms: int,
                            lateness_ms: int, value: str) -> DataFrame:
    """Window sums that keep accepting late rows for ``lateness_ms`` after the window
    closed, for ``update`` mode: every micro-batch that changes a window re-emits its
    full sum. Spark keeps a window's state until the watermark (trailing by
    ``delay_ms + lateness_ms``) passes its end, so this also emits early partial sums
    and drops a row one micro-batch later than a per-row watermark would."""
    timed = with_event_time(df, ts_ms, delay_ms + lateness_ms)
    w = F.window("event_time", f"{size_ms} milliseconds")
    out = timed.groupBy(w.alias("w"), *keys).agg(F.sum(F.col(value).cast("long")).alias("total"))
    return out.select(*keys, F.unix_millis(F.col("w.start")).alias("window_start"),
                      F.unix_millis(F.col("w.end")).alias("window_end"), "total")
