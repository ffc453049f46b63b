"""Payment jobs: app-side payments (``app_payments``) against provider confirmations
(``psp_payments``), keyed by ``order_id``. A repeated ``seq`` is one redelivered row and
counts once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import joins, transform
from eventlens.operators.approx import approx_quantiles
from eventlens.operators.windows import window_of_ms
from eventlens.sources.tables import read_table, stream_table
from eventlens.streaming.revisions import received_rows, revised_by_key
from eventlens.streaming.runner import StreamRun

TIMEOUT_MS = 5_000


def app_payments(spark: SparkSession, folder: str) -> DataFrame:
    """App payments, one row per delivery."""
    return read_table(spark, folder, "app_payments").dropDuplicates(["seq"])


def psp_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Provider confirmations, one row per delivery."""
    return read_table(spark, folder, "psp_payments").dropDuplicates(["seq"])


def reconciliation_rows(spark: SparkSession, folder: str, timeout_ms: int = TIMEOUT_MS) -> DataFrame:
    """All reconciliation rows with the provider channel kept for later summaries."""
    app = app_payments(spark, folder).select("order_id", "seq", "ts")
    psp = psp_payments(spark, folder).select("order_id", "seq", "ts", "channel")
    rec = joins.reconcile(app, psp, "order_id", "ts", "seq", timeout_ms)
    return rec.select(
        "order_id", "result",
        F.col("l_seq").alias("app_seq"), F.col("r_seq").alias("psp_seq"),
        F.col("l_ts").alias("app_ts"), F.col("r_ts").alias("psp_ts"),
        "alert_ts", F.col("r_channel").alias("psp_channel"),
    )


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Matched pairs within 5 s, and app or provider rows left without a partner."""
    return reconciliation_rows(spark, folder).drop("psp_channel")


_DEDUP = """
WITH a AS (SELECT DISTINCT seq, order_id, ts FROM app_payments),
p AS (SELECT DISTINCT seq, order_id, ts, channel FROM psp_payments),
m AS (SELECT a.order_id, a.seq AS app_seq, p.seq AS psp_seq, a.ts AS app_ts, p.ts AS psp_ts, p.channel
      FROM a JOIN p ON a.order_id = p.order_id AND abs(p.ts - a.ts) <= 5000),
rec AS (
  SELECT order_id, 'matched' AS result, app_seq, psp_seq, app_ts, psp_ts, CAST(NULL AS BIGINT) AS alert_ts FROM m
  UNION ALL
  SELECT order_id, 'app_only', seq, NULL, ts, NULL, ts + 5000 FROM a WHERE seq NOT IN (SELECT app_seq FROM m)
  UNION ALL
  SELECT order_id, 'third_party_only', NULL, seq, NULL, ts, ts + 5000 FROM p WHERE seq NOT IN (SELECT psp_seq FROM m))
"""

PAYMENT_RECONCILIATION_SQL = _DEDUP + "SELECT * FROM rec"


def reconciliation_hourly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Reconciliation results per UTC hour of the app time (provider time if none)."""
    rec = reconciliation_rows(spark, folder)
    hour = window_of_ms(F.coalesce(F.col("app_ts"), F.col("psp_ts")), 3_600_000)
    return rec.groupBy(hour.alias("hour_start"), "result").agg(F.count(F.lit(1)).alias("cnt"))


RECONCILIATION_HOURLY_SUMMARY_SQL = _DEDUP + """
SELECT coalesce(app_ts, psp_ts) - coalesce(app_ts, psp_ts) % 3600000 AS hour_start, result, count(*) AS cnt
FROM rec GROUP BY 1, 2
"""


def _matched_delays(spark: SparkSession, folder: str) -> DataFrame:
    rec = reconciliation_rows(spark, folder).where(F.col("result") == "matched")
    return rec.select(F.col("psp_channel").alias("channel"), (F.col("psp_ts") - F.col("app_ts")).alias("delay"))


def payment_match_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Per provider channel: matched pairs and the confirmation delay's min, max, mean."""
    return _matched_delays(spark, folder).groupBy("channel").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.min("delay").alias("min_delay_ms"),
        F.max("delay").alias("max_delay_ms"),
        F.avg(F.col("delay").cast("double")).alias("avg_delay_ms"),
    )


PAYMENT_MATCH_LATENCY_SQL = _DEDUP + """
SELECT channel, count(*) AS pairs, min(psp_ts - app_ts) AS min_delay_ms, max(psp_ts - app_ts) AS max_delay_ms,
       avg(psp_ts - app_ts)::DOUBLE AS avg_delay_ms FROM m GROUP BY channel
"""


def payment_delay_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile of confirmation delay per channel."""
    return approx_quantiles(_matched_delays(spark, folder), ["channel"], "delay", [0.5, 0.95, 0.99],
                            ["p50", "p95", "p99"], count_name="pairs")


def payment_window_join(spark: SparkSession, folder: str, size_ms: int = TIMEOUT_MS) -> DataFrame:
    """Every app/provider pair of one order whose times fall in the same 5 s window."""
    app = app_payments(spark, folder).select("order_id", "seq", "ts")
    psp = psp_payments(spark, folder).select("order_id", "seq", "ts")
    pairs = joins.window_join(app, psp, ["order_id"], "ts", size_ms, ["seq", "ts"], ["seq", "ts"])
    return pairs.select("order_id", "window_start", F.col("l_seq").alias("app_seq"), F.col("l_ts").alias("app_ts"),
                        F.col("r_seq").alias("psp_seq"), F.col("r_ts").alias("psp_ts"))


PAYMENT_WINDOW_JOIN_SQL = """
WITH a AS (SELECT DISTINCT seq, order_id, ts FROM app_payments),
p AS (SELECT DISTINCT seq, order_id, ts FROM psp_payments)
SELECT a.order_id, a.ts - a.ts % 5000 AS window_start, a.seq AS app_seq, a.ts AS app_ts, p.seq AS psp_seq, p.ts AS psp_ts
FROM a JOIN p ON a.order_id = p.order_id AND a.ts - a.ts % 5000 = p.ts - p.ts % 5000
"""


def payment_feed_co_map(spark: SparkSession, folder: str) -> DataFrame:
    """Both payment feeds in one shape: source, seq, order_id, channel, status, ts."""
    app = read_table(spark, folder, "app_payments")
    psp = read_table(spark, folder, "psp_payments")
    shape = ["seq", "order_id", "channel"]
    return transform.co_map(
        app, psp,
        [F.lit("app").alias("source"), *shape, F.lit(None).cast("string").alias("status"), "ts"],
        [F.lit("third_party").alias("source"), *shape, "status", "ts"],
    )


PAYMENT_FEED_CO_MAP_SQL = """
SELECT 'app' AS source, seq, order_id, channel, CAST(NULL AS VARCHAR) AS status, ts FROM app_payments
UNION ALL
SELECT 'third_party', seq, order_id, channel, status, ts FROM psp_payments
"""


def payment_reconciliation_sequential(spark: SparkSession, folder: str, timeout_ms: int = TIMEOUT_MS) -> DataFrame:
    """The per-order reconciliation with pending rows, overwrites and timers."""
    app, psp = read_table(spark, folder, "app_payments"), read_table(spark, folder, "psp_payments")
    return joins.reconcile_sequential(joins.both_feeds(app, psp), timeout_ms)


def payment_reconciliation_sequential_stream(
    spark: SparkSession, folder: str, timeout_ms: int = TIMEOUT_MS, run: StreamRun | None = None, closed: bool = True
) -> DataFrame:
    """``payment_reconciliation_sequential`` from two streams that can stop and restart.

    Each micro-batch works out the orders that it touches anew, so late rows correct earlier
    results. With ``closed``, a final watermark after both feeds lets every timer fire.
    Otherwise a payment is reported as unmatched only once both feeds have passed its time
    to wait; run again with the same ``run`` to continue.
    """
    run = run or StreamRun(spark, "payment-reconciliation")
    stream = joins.both_feeds(stream_table(spark, folder, "app_payments"), stream_table(spark, folder, "psp_payments"))
    found = revised_by_key(stream, run, "order_id", lambda rows: joins.reconcile_sequential(rows, timeout_ms))
    if found is None:
        return spark.createDataFrame([], joins.RECONCILE_SCHEMA)
    if not closed:
        reached = received_rows(spark, run).groupBy("side").agg(F.max("ts").alias("ts")).agg(F.count("*").alias("sides"), F.min("ts").alias("ts"))
        watermark = reached.select(F.when(F.col("sides") == 2, F.col("ts"))).scalar()
        found = found.where(F.col("alert_ts").isNull() | (F.col("alert_ts") < watermark))
    return found.select(*[f.split()[0] for f in joins.RECONCILE_SCHEMA.split(", ")])
