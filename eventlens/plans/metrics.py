"""Jobs over ``metric_lines``: raw socket lines ``key,ts,value`` with their receive
order (``line_id``) and receive time.

Only valid lines count (see ``with_metric_fields``); arrival order is ``line_id``.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.parsing import with_metric_fields
from eventlens.operators import hooks, running
from eventlens.operators.medians import middle_values
from eventlens.operators.prefix import arrival_watermark, prefix_aggregate
from eventlens.operators.windows import assign_windows, not_late, session_summary
from eventlens.sources.files import write_table
from eventlens.sources.tables import read_table


def parsed_metric_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw line with its parse result (``valid``, ``key``, ``ts``, ``value``)."""
    raw = read_table(spark, folder, "metric_lines")
    return with_metric_fields(raw.select("line_id", "received_at", "line"))


def metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Valid measurements: ``line_id, received_at, key, ts, value``."""
    return parsed_metric_lines(spark, folder).where("valid").select("line_id", "received_at", "key", "ts", "value")


def metric_line_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Type the raw lines, write the valid rows as a typed table and the rest to a
    quarantine table (line_id and raw text), and return the typed table."""
    parsed = parsed_metric_lines(spark, folder)
    write_table(parsed.where(~F.col("valid")).select("line_id", "line"), spark, "metric_quarantine")
    return write_table(parsed.where("valid").select("line_id", "received_at", "key", "ts", "value"), spark,
                       "metric_rows")


_VALID = """
WITH p AS (SELECT line_id, received_at, line, string_split(line, ',') AS f FROM metric_lines),
v AS (SELECT line_id, received_at, f[1] AS key, TRY_CAST(f[2] AS BIGINT) AS ts, TRY_CAST(f[3] AS INTEGER) AS value
      FROM p WHERE len(f) = 3 AND length(f[1]) > 0
        AND regexp_full_match(f[2], '-?[0-9]+') AND regexp_full_match(f[3], '-?[0-9]+')
        AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL)
"""
_WM0 = """,
m AS (SELECT *, max(ts) OVER (ORDER BY line_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS wm FROM v)
"""

METRIC_LINE_INGEST_SQL = _VALID + "SELECT line_id, received_at, key, ts, value FROM v"


def _windowed(spark: SparkSession, folder: str, size_ms: int, slide_ms: int | None = None,
              delay_ms: int = 0) -> DataFrame:
    rows = metrics(spark, folder).select("line_id", "key", "ts", "value")
    marked = arrival_watermark(rows, "line_id", "ts", delay_ms)
    return assign_windows(marked, "ts", size_ms, slide_ms)


def metric_tumbling_sum(spark: SparkSession, folder: str, size_ms: int = 5_000) -> DataFrame:
    """Sum of values per key and 5 s window (zero disorder)."""
    w = _windowed(spark, folder, size_ms).where(not_late())
    return w.groupBy("key", "window_start", "window_end").agg(F.sum(F.col("value").cast("long")).alias("total"))


METRIC_TUMBLING_SUM_SQL = _VALID + _WM0 + """
SELECT key, ts - (ts % 5000) AS window_start, ts - (ts % 5000) + 5000 AS window_end, sum(value)::BIGINT AS total
FROM m WHERE wm IS NULL OR wm < ts - (ts % 5000) + 5000 - 1 GROUP BY 1, 2, 3
"""


def metric_tumbling_avg(spark: SparkSession, folder: str, size_ms: int = 5_000) -> DataFrame:
    """Row count, sum and truncated integer mean of values per key and 5 s window."""
    w = _windowed(spark, folder, size_ms).where(not_late())
    agg = w.groupBy("key", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("cnt"), F.sum(F.col("value").cast("long")).alias("total")
    )
    # ``div`` truncates toward zero, like integer division on the JVM.
    return agg.withColumn("avg_value", F.expr("total div cnt"))


METRIC_TUMBLING_AVG_SQL = _VALID + _WM0 + """
SELECT key, ts - (ts % 5000) AS window_start, ts - (ts % 5000) + 5000 AS window_end, count(*) AS cnt,
       sum(value)::BIGINT AS total, CAST(trunc(sum(value)::DOUBLE / count(*)) AS BIGINT) AS avg_value
FROM m WHERE wm IS NULL OR wm < ts - (ts % 5000) + 5000 - 1 GROUP BY 1, 2, 3
"""


def metric_sliding_count(spark: SparkSession, folder: str, size_ms: int = 5_000, slide_ms: int = 2_000) -> DataFrame:
    """Rows per key in 5 s windows sliding by 2 s; lateness is judged per window."""
    w = _windowed(spark, folder, size_ms, slide_ms).where(not_late())
    return w.groupBy("key", "window_start", "window_end").agg(F.count(F.lit(1)).alias("cnt"))


METRIC_SLIDING_COUNT_SQL = _VALID + _WM0 + """,
x AS (SELECT key, ts, wm, (CAST(floor(ts / 2000) AS BIGINT) - i) * 2000 AS ws FROM m, range(3) r(i))
SELECT key, ws AS window_start, ws + 5000 AS window_end, count(*) AS cnt FROM x
WHERE ts < ws + 5000 AND (wm IS NULL OR wm < ws + 5000 - 1) GROUP BY 1, 2, 3
"""


def metric_session_count(spark: SparkSession, folder: str, gap_ms: int = 3_000) -> DataFrame:
    """Sessions per key (gap greater than 3 s) with row counts; late rows count too."""
    rows = metrics(spark, folder).select("key", "ts")
    return session_summary(rows, ["key"], "ts", gap_ms).select("key", "session_start", "session_end", "cnt")


METRIC_SESSION_COUNT_SQL = _VALID + """,
g AS (SELECT key, ts, CASE WHEN ts - lag(ts) OVER (PARTITION BY key ORDER BY ts) <= 3000 THEN 0 ELSE 1 END AS nw FROM v),
s AS (SELECT *, sum(nw) OVER (PARTITION BY key ORDER BY ts RANGE UNBOUNDED PRECEDING) AS sid FROM g)
SELECT key, min(ts) AS session_start, max(ts) + 3000 AS session_end, count(*) AS cnt FROM s GROUP BY key, sid
"""


def global_metric_session_count(spark: SparkSession, folder: str, gap_ms: int = 3_000) -> DataFrame:
    """Sessions of activity over all keys together (gap greater than 3 s)."""
    rows = metrics(spark, folder).select("ts")
    return session_summary(rows, [], "ts", gap_ms).select("session_start", "session_end", "cnt")


GLOBAL_METRIC_SESSION_COUNT_SQL = _VALID + """,
g AS (SELECT ts, CASE WHEN ts - lag(ts) OVER (ORDER BY ts) <= 3000 THEN 0 ELSE 1 END AS nw FROM v),
s AS (SELECT *, sum(nw) OVER (ORDER BY ts RANGE UNBOUNDED PRECEDING) AS sid FROM g)
SELECT min(ts) AS session_start, max(ts) + 3000 AS session_end, count(*) AS cnt FROM s GROUP BY sid
"""


def metric_count_window_sum(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    """Sum of each two consecutive rows of a key in arrival order; a lone tail is held."""
    rows = metrics(spark, folder).select("line_id", "key", "value")
    out = running.count_windows(rows, ["key"], ["line_id"], n, [F.sum(F.col("value").cast("long")).alias("total")])
    return out.select("key", "window_no", "total")


METRIC_COUNT_WINDOW_SUM_SQL = _VALID + """,
r AS (SELECT key, value, (row_number() OVER (PARTITION BY key ORDER BY line_id) - 1) // 2 + 1 AS window_no FROM v)
SELECT key, window_no::BIGINT AS window_no, sum(value)::BIGINT AS total FROM r GROUP BY 1, 2 HAVING count(*) = 2
"""


def metric_every_n_avg(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """Truncated integer mean of every three consecutive rows of a key."""
    rows = metrics(spark, folder).select("line_id", "key", "value")
    out = running.count_windows(rows, ["key"], ["line_id"], n, [F.sum(F.col("value").cast("long")).alias("__s")])
    return out.select("key", F.col("window_no").alias("group_no"), F.expr(f"__s div {n}").alias("avg_value"))


METRIC_EVERY_N_AVG_SQL = _VALID + """,
r AS (SELECT key, value, (row_number() OVER (PARTITION BY key ORDER BY line_id) - 1) // 3 + 1 AS group_no FROM v)
SELECT key, group_no::BIGINT AS group_no, CAST(trunc(sum(value)::DOUBLE / 3) AS BIGINT) AS avg_value
FROM r GROUP BY 1, 2 HAVING count(*) = 3
"""


def metric_every_n_avg_stream(spark: SparkSession, folder: str, n: int = 3, run=None) -> DataFrame:
    """``metric_every_n_avg`` as a stream over the raw lines.

    Per key, the state is the number of groups already emitted and the count and sum of
    the rows of the unfinished group, kept in a versioned table. Each micro-batch
    numbers its rows per key with the parallel running-count plan, continues the
    groups from that state, emits the completed ones and writes the new state under the
    batch id, so replays are idempotent and a restart completes the waiting groups.
    Returns the written output.
    """
    import os

    from eventlens.sources.tables import stream_table
    from eventlens.streaming.runner import KeyedTable, StreamRun, run_batches

    run = run or StreamRun(spark, "metric-every-n")
    state = KeyedTable(spark, os.path.join(run.root, "partial-groups"), ["key"])
    schema = "key string, group_no long, avg_value long"

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = with_metric_fields(batch.select("line_id", "line")).where("valid").select(
            "line_id", "key", F.col("value").cast("long").alias("value"))
        numbered = running.running_count(rows, ["key"], ["line_id"], "__rn")
        prev = state.before(batch_id)
        if prev is not None:
            numbered = numbered.join(prev, on="key", how="left")
        else:
            numbered = numbered.select("*", *[F.lit(None).cast("long").alias(c) for c in ("done", "pn", "ps")])
        done, pn, ps = (F.coalesce(F.col(c), F.lit(0)) for c in ("done", "pn", "ps"))
        numbered = numbered.withColumn("group_no", done + F.floor((pn + F.col("__rn") - 1) / n).cast("long") + 1)
        first_open = F.col("group_no") == done + 1
        grouped = numbered.groupBy("key", "group_no").agg(
            (F.count(F.lit(1)) + F.max(F.when(first_open, pn).otherwise(0))).alias("cnt"),
            (F.sum("value") + F.max(F.when(first_open, ps).otherwise(0))).alias("total"),
        )
        path = os.path.join(run.output, f"batch={batch_id}")
        grouped.write.mode("overwrite").parquet(os.path.join(run.root, "groups", f"batch={batch_id}"))
        groups = spark.read.parquet(os.path.join(run.root, "groups", f"batch={batch_id}"))
        groups.where(F.col("cnt") == n).select("key", "group_no", F.expr(f"total div {n}").alias("avg_value")).write.mode(
            "overwrite").parquet(path)
        last = groups.groupBy("key").agg(F.max_by(F.struct("group_no", "cnt", "total"), "group_no").alias("g"))
        full = F.col("g.cnt") == n
        state.apply(last.select(
            "key",
            F.when(full, F.col("g.group_no")).otherwise(F.col("g.group_no") - 1).alias("done"),
            F.when(full, F.lit(0)).otherwise(F.col("g.cnt")).cast("long").alias("pn"),
            F.when(full, F.lit(0)).otherwise(F.col("g.total")).cast("long").alias("ps"),
        ), batch_id)

    run_batches(stream_table(spark, folder, "metric_lines"), run, apply)
    return spark.read.schema(schema).parquet(run.output).select("key", "group_no", "avg_value")


def _classified_late_rows(spark: SparkSession, folder: str, size_ms: int, delay_ms: int, lateness_ms: int):
    w = _windowed(spark, folder, size_ms, None, delay_ms)
    wm, end = F.col("watermark"), F.col("window_end")
    cls = (
        F.when(wm.isNull() | (wm < end - 1), F.lit("on_time"))
        .when(wm - lateness_ms < end - 1, F.lit("late"))
        .otherwise(F.lit("dropped"))
    )
    return w.withColumn("class", cls)


def late_window_sums(spark: SparkSession, folder: str, size_ms: int = 5_000, delay_ms: int = 3_000,
                     lateness_ms: int = 2_000):
    """Window sums with allowed lateness. Returns ``(emissions, dropped)``.

    A window emits its on-time sum when it closes, then the updated full sum once per
    late row within the allowance; rows later than that are dropped (and returned).
    """
    rows = _classified_late_rows(spark, folder, size_ms, delay_ms, lateness_ms)
    keys = ["key", "window_start", "window_end"]
    on_time = rows.where(F.col("class") == "on_time").groupBy(*keys).agg(
        F.sum(F.col("value").cast("long")).alias("__on")
    )
    late = rows.where(F.col("class") == "late").select(*keys, "line_id", F.col("value").cast("long").alias("v"))
    late = prefix_aggregate(late, keys, ["line_id"], {"__late_sum": ("sum", "v"), "__late_no": ("count", F.lit(1))})
    late = late.join(on_time, on=keys, how="left")
    late_emits = late.select(
        *keys,
        (F.col("__late_no") + F.when(F.col("__on").isNotNull(), 1).otherwise(0)).cast("int").alias("emission_no"),
        (F.coalesce(F.col("__on"), F.lit(0)) + F.col("__late_sum")).alias("total"),
    )
    first_emits = on_time.select(*keys, F.lit(1).alias("emission_no"), F.col("__on").alias("total"))
    dropped = rows.where(F.col("class") == "dropped").select("line_id", *keys, "ts", "watermark")
    return first_emits.unionByName(late_emits), dropped


def late_metric_window_sum(spark: SparkSession, folder: str) -> DataFrame:
    """5 s window sums per key, re-emitted for late rows within 2 s allowed lateness."""
    return late_window_sums(spark, folder)[0]


def late_metric_window_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the allowed-lateness window sum dropped, counted per key."""
    return late_window_sums(spark, folder)[1].groupBy("key").agg(F.count(F.lit(1)).alias("dropped_rows"))


_LATE = _VALID + """,
m AS (SELECT *, ts - (ts % 5000) AS ws,
        max(ts) OVER (ORDER BY line_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3001 AS wm FROM v),
c AS (SELECT *, CASE WHEN wm IS NULL OR wm < ws + 5000 - 1 THEN 'on' WHEN wm < ws + 5000 + 1999 THEN 'late'
                ELSE 'drop' END AS cls FROM m)
"""

LATE_METRIC_WINDOW_SUM_SQL = _LATE + """,
o AS (SELECT key, ws, sum(value)::BIGINT AS s FROM c WHERE cls = 'on' GROUP BY 1, 2),
l AS (SELECT key, ws, line_id,
        sum(value) OVER (PARTITION BY key, ws ORDER BY line_id ROWS UNBOUNDED PRECEDING) AS ls,
        row_number() OVER (PARTITION BY key, ws ORDER BY line_id) AS ln FROM c WHERE cls = 'late')
SELECT key, ws AS window_start, ws + 5000 AS window_end, 1 AS emission_no, s AS total FROM o
UNION ALL
SELECT l.key, l.ws, l.ws + 5000, CAST(l.ln + CASE WHEN o.s IS NULL THEN 0 ELSE 1 END AS INTEGER),
       (coalesce(o.s, 0) + l.ls)::BIGINT
FROM l LEFT JOIN o ON l.key = o.key AND l.ws = o.ws
"""

LATE_METRIC_WINDOW_DROPS_SQL = _LATE + "SELECT key, count(*) AS dropped_rows FROM c WHERE cls = 'drop' GROUP BY key"


def watermark_audit(spark: SparkSession, folder: str, delay_ms: int = 3_000) -> DataFrame:
    """For every measurement, the watermark it met on arrival and how far behind it was."""
    rows = metrics(spark, folder).select("line_id", "key", "ts")
    marked = arrival_watermark(rows, "line_id", "ts", delay_ms)
    wm = F.col("watermark")
    lateness = F.when(wm.isNotNull() & (wm > F.col("ts")), wm - F.col("ts")).otherwise(F.lit(0).cast("long"))
    return marked.select("line_id", "key", "ts", "watermark", lateness.alias("lateness_ms"))


WATERMARK_AUDIT_SQL = _VALID + """,
m AS (SELECT *, max(ts) OVER (ORDER BY line_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3001 AS wm FROM v)
SELECT line_id, key, ts, wm AS watermark, CASE WHEN wm > ts THEN wm - ts ELSE 0 END::BIGINT AS lateness_ms FROM m
"""


def line_processing_time_count(spark: SparkSession, folder: str, size: str = "60 seconds") -> DataFrame:
    """Identical raw lines per minute of receive (processing) time; every line counts."""
    raw = read_table(spark, folder, "metric_lines").select("line", "received_at")
    w = raw.groupBy("line", F.window("received_at", size).alias("w")).agg(F.count(F.lit(1)).alias("cnt"))
    return w.select("line", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "cnt")


LINE_PROCESSING_TIME_COUNT_SQL = """
SELECT line, time_bucket(INTERVAL 60 SECOND, timezone('UTC', received_at)) AS window_start,
       time_bucket(INTERVAL 60 SECOND, timezone('UTC', received_at)) + INTERVAL 60 SECOND AS window_end,
       count(*) AS cnt
FROM metric_lines GROUP BY 1, 2, 3
"""


def metric_running_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Per key, the sum of values so far in arrival order, for every row."""
    rows = metrics(spark, folder).select("line_id", "key", "value")
    out = running.running_sum(rows, ["key"], ["line_id"], "value")
    return out.select("line_id", "key", "running_total")


METRIC_RUNNING_SUM_SQL = _VALID + """
SELECT line_id, key, sum(value) OVER (PARTITION BY key ORDER BY line_id ROWS UNBOUNDED PRECEDING)::BIGINT AS running_total
FROM v
"""


def metric_running_min_max(spark: SparkSession, folder: str) -> DataFrame:
    """Per key, the smallest and largest value so far; ``first_ts`` is the key's first time."""
    rows = metrics(spark, folder).select("line_id", "key", "ts", "value")
    out = running.running_min_max(rows, ["key"], ["line_id"], "value", first_fields=["ts"])
    return out.select("line_id", "key", "first_ts", "running_min", "running_max")


METRIC_RUNNING_MIN_MAX_SQL = _VALID + """
SELECT line_id, key, first_value(ts) OVER (PARTITION BY key ORDER BY line_id) AS first_ts,
       min(value) OVER (PARTITION BY key ORDER BY line_id ROWS UNBOUNDED PRECEDING) AS running_min,
       max(value) OVER (PARTITION BY key ORDER BY line_id ROWS UNBOUNDED PRECEDING) AS running_max
FROM v
"""


def metric_running_extreme_row(spark: SparkSession, folder: str) -> DataFrame:
    """Per key, the rows holding the largest and smallest value so far (earliest on ties)."""
    rows = metrics(spark, folder).select("line_id", "key", "ts", "value")
    out = running.running_extreme_rows(rows, ["key"], "line_id", "value", ["line_id", "ts", "value"])
    return out.select("line_id", "key", "max_line_id", "max_ts", "max_value", "min_line_id", "min_ts", "min_value")


METRIC_RUNNING_EXTREME_ROW_SQL = _VALID + """,
a AS (SELECT line_id, key,
        arg_max({'l': line_id, 't': ts, 'v': value}, (value, -line_id))
          OVER (PARTITION BY key ORDER BY line_id ROWS UNBOUNDED PRECEDING) AS mx,
        arg_min({'l': line_id, 't': ts, 'v': value}, (value, line_id))
          OVER (PARTITION BY key ORDER BY line_id ROWS UNBOUNDED PRECEDING) AS mn FROM v)
SELECT line_id, key, mx.l AS max_line_id, mx.t AS max_ts, mx.v AS max_value,
       mn.l AS min_line_id, mn.t AS min_ts, mn.v AS min_value FROM a
"""


def metric_running_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """Per key, values folded in arrival order with a user function (here addition, the
    fold of the original job); each row carries the accumulated value after it."""
    rows = metrics(spark, folder).select("line_id", "key", "ts", F.col("value").cast("long").alias("value"))
    out = running.running_reduce(rows, ["key"], "line_id", "value", np.add, "reduced")
    return out.select("line_id", "key", "ts", "value", "reduced")


METRIC_RUNNING_REDUCE_SQL = _VALID + """
SELECT line_id, key, ts, value::BIGINT AS value,
       sum(value) OVER (PARTITION BY key ORDER BY line_id ROWS UNBOUNDED PRECEDING)::BIGINT AS reduced FROM v
"""


def custom_window_aggregate(spark: SparkSession, folder: str, size_ms: int = 5_000) -> DataFrame:
    """A user-defined incremental aggregate per key and 5 s window: partial count, sum,
    min and max, and a final step that sees key and window and builds a report."""
    rows = metrics(spark, folder).select("key", "ts", F.col("value").cast("long").alias("value"))
    partials = {
        "cnt": F.count(F.lit(1)),
        "total": F.sum("value"),
        "lo": F.min("value"),
        "hi": F.max("value"),
    }

    def finish(c):
        avg = F.expr("total div cnt")
        report = F.format_string("%s [%d, %d): %d rows, mean %d, range %d..%d", c["key"], c["window_start"],
                                 c["window_end"], c["cnt"], avg, c["lo"], c["hi"])
        return [c["key"], c["window_start"], c["window_end"], c["cnt"], avg.alias("avg_value"),
                report.alias("report")]

    return hooks.window_aggregate(rows, ["key"], "ts", size_ms, partials, finish)


CUSTOM_WINDOW_AGGREGATE_SQL = _VALID + """
SELECT key, ts - (ts % 5000) AS window_start, ts - (ts % 5000) + 5000 AS window_end, count(*) AS cnt,
       CAST(trunc(sum(value)::DOUBLE / count(*)) AS BIGINT) AS avg_value,
       printf('%s [%d, %d): %d rows, mean %d, range %d..%d', key, ts - (ts % 5000), ts - (ts % 5000) + 5000, count(*),
              CAST(trunc(sum(value)::DOUBLE / count(*)) AS BIGINT), min(value), max(value)) AS report
FROM v GROUP BY key, ts - (ts % 5000)
"""


def custom_window_apply(spark: SparkSession, folder: str, size_ms: int = 5_000) -> DataFrame:
    """A user function over all rows of a key's 5 s window that returns any number of
    rows: here the rows whose value is above the window's median, with their rank."""
    rows = metrics(spark, folder).select("line_id", "key", "ts", "value")

    def above_median(key, window_start, window_end, rows):
        v, ids = rows["value"], rows["line_id"]
        keep = v > np.median(v)
        v, ids = v[keep], ids[keep]
        o = np.lexsort((ids, -v.astype("int64")))
        return {"line_id": ids[o], "value": v[o], "rank": np.arange(1, len(o) + 1, dtype="int32")}

    return hooks.window_apply(rows, ["key"], "ts", size_ms, above_median,
                              "line_id long, value int, rank int", rows_as="numpy")


CUSTOM_WINDOW_APPLY_SQL = _VALID + """,
w AS (SELECT *, ts - (ts % 5000) AS ws, median(value) OVER (PARTITION BY key, ts - (ts % 5000)) AS med FROM v)
SELECT key, ws AS window_start, ws + 5000 AS window_end, line_id, value,
       CAST(row_number() OVER (PARTITION BY key, ws ORDER BY value DESC, line_id) AS INTEGER) AS rank
FROM w WHERE value > med
"""


def metric_running_sum_stream(spark: SparkSession, folder: str, run=None) -> DataFrame:
    """``metric_running_sum`` as a stream over the raw lines, the per-key sum kept in the
    state store. Returns the written output."""
    from eventlens.sources.tables import stream_table
    from eventlens.streaming.processors import RunningFold
    from eventlens.streaming.runner import StreamRun, run_to_completion

    raw = stream_table(spark, folder, "metric_lines")
    rows = with_metric_fields(raw.select("line_id", "line")).where("valid").select(
        "line_id", "key", F.col("value").cast("long").alias("value"))
    out = rows.groupBy("key").transformWithStateInPandas(
        RunningFold(["line_id"], "value", np.add, ["line_id", "key"], "running_total"),
        "line_id long, key string, running_total long", "Append", "None")
    run = run or StreamRun(spark, "metric-running-sum")
    run_to_completion(out, run, stateful=True)
    return spark.read.schema(out.schema).parquet(run.output)


def metric_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The raw socket lines that do not parse as ``key,ts,value``, with their receive
    order and time, for inspection and replay. Together with the typed rows they make up
    every input line."""
    parsed = parsed_metric_lines(spark, folder)
    return parsed.where(~F.col("valid")).select("line_id", "received_at", "line")


METRIC_LINE_QUARANTINE_SQL = _VALID + """
SELECT line_id, received_at, line FROM metric_lines WHERE line_id NOT IN (SELECT line_id FROM v)
"""


HOUR_MS = 3_600_000


def metric_spike_alerts(spark: SparkSession, folder: str, factor: int = 8, min_rows: int = 10) -> DataFrame:
    """Measurements further from the median of their key's previous hour than ``factor``
    times its spread, the median distance of that hour's values from their median.

    Hours with fewer than ``min_rows`` values judge nothing. Medians are exact and come from
    counts of equal values, so a key with a large share of the rows is reduced where it is
    read. Twice the median and four times the spread are whole numbers, and compared as such.
    """
    negative = (F.col("ts") < 0) & (F.col("ts") % HOUR_MS != 0)
    hour = F.call_function("div", F.col("ts"), F.lit(HOUR_MS)) - negative.cast("long")
    rows = metrics(spark, folder).select("line_id", "key", "ts", "value", hour.alias("hour"))
    group = ["key", "hour"]
    counts = rows.groupBy(*group, F.col("value").cast("long").alias("v")).agg(F.count("*").alias("n"))
    medians = middle_values(counts, group, "v", "n").where(F.col("total") >= min_rows)
    medians = medians.select(*group, (F.col("low") + F.col("high")).alias("median2"))
    distances = counts.join(medians, group).groupBy(*group, "median2", F.abs(2 * F.col("v") - F.col("median2")).alias("d"))
    spreads = middle_values(distances.agg(F.sum("n").alias("n")), [*group, "median2"], "d", "n")
    baseline = spreads.select("key", (F.col("hour") + 1).alias("hour"), "median2", (F.col("low") + F.col("high")).alias("spread4"))
    far = 2 * F.abs(2 * F.col("value").cast("long") - F.col("median2")) > factor * F.col("spread4")
    return rows.join(baseline, group).where(far).select(
        "line_id", "key", "ts", "value", (F.col("median2") / 2).alias("median"), (F.col("spread4") / 4).alias("spread")
    )


METRIC_SPIKE_ALERTS_SQL = _VALID + """,
h AS (SELECT *, ts // 3600000 AS hour FROM v),
m AS (SELECT key, hour, median(value) AS median FROM h GROUP BY key, hour HAVING count(*) >= 10),
s AS (SELECT key, hour, m.median, median(abs(value - m.median)) AS spread FROM h JOIN m USING (key, hour) GROUP BY ALL)
SELECT line_id, key, ts, value, s.median, s.spread FROM h JOIN s USING (key)
WHERE h.hour = s.hour + 1 AND abs(value - s.median) > 8 * s.spread
"""
