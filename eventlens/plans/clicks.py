"""Click-stream jobs over ``page_views`` (user, url, event time, feed, arrival order).

Arrival order is the ``seq`` column; redelivered copies repeat their ``seq``. Event times
are epoch milliseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import running, stateful, transform
from eventlens.operators.joins import latest_before
from eventlens.operators.prefix import arrival_watermark, prefix_aggregate
from eventlens.operators.topn import window_top_n, window_top_n_report
from eventlens.operators.windows import assign_windows, not_late, session_summary, window_of_ms
from eventlens.sources.tables import read_table, stream_table
from eventlens.streaming.runner import KeyedTable, StreamRun, run_batches

# Hot users in the feed; the defaults of the routing and filter jobs.
ROUTE_USERS = ("kestrel_bot", "mossy_owl")
FILTER_USER = "mossy_owl"
# 2026-03-03 00:00 UTC, the default alert deadline.
DEFAULT_DEADLINE_MS = 1772496000000
# A micro-batch of the report stream takes files of about this size.
REPORT_BYTES = 128 << 20


def page_views(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "page_views")


def _clicks_with_url(spark: SparkSession, folder: str) -> DataFrame:
    return page_views(spark, folder).select("seq", "url", "ts").where(F.col("url").isNotNull())


def top_urls_sliding_window(spark: SparkSession, folder: str, size_ms: int = 30_000, slide_ms: int = 20_000,
                            n: int = 2) -> DataFrame:
    """The two most viewed URLs of each 30 s window sliding by 20 s (zero disorder)."""
    clicks = _clicks_with_url(spark, folder)
    return window_top_n(clicks, "url", "ts", "seq", size_ms, slide_ms, n)


TOP_URLS_SLIDING_WINDOW_SQL = """
WITH pv AS (SELECT seq, url, ts FROM page_views WHERE url IS NOT NULL),
wm AS (SELECT url, ts, max(ts) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS wm FROM pv),
win AS (SELECT url, ts, wm, (CAST(floor(ts / 20000) AS BIGINT) - i) * 20000 AS ws FROM wm, range(2) r(i)),
c AS (SELECT ws, url, count(*) AS views FROM win
      WHERE ts < ws + 30000 AND (wm IS NULL OR wm < ws + 30000 - 1) GROUP BY ws, url),
r AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY views DESC, url) AS rn FROM c)
SELECT ws AS window_start, ws + 30000 AS window_end, CAST(rn AS INTEGER) AS rank, url, views FROM r WHERE rn <= 2
"""


def top_urls_window_report(spark: SparkSession, folder: str, size_ms: int = 30_000, slide_ms: int = 20_000,
                           n: int = 2) -> DataFrame:
    """One row per sliding window with its ranked (url, views) list."""
    clicks = _clicks_with_url(spark, folder)
    return window_top_n_report(clicks, "url", "ts", "seq", size_ms, slide_ms, n)


TOP_URLS_WINDOW_REPORT_SQL = """
WITH pv AS (SELECT seq, url, ts FROM page_views WHERE url IS NOT NULL),
wm AS (SELECT url, ts, max(ts) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS wm FROM pv),
win AS (SELECT url, ts, wm, (CAST(floor(ts / 20000) AS BIGINT) - i) * 20000 AS ws FROM wm, range(2) r(i)),
c AS (SELECT ws, url, count(*) AS views FROM win
      WHERE ts < ws + 30000 AND (wm IS NULL OR wm < ws + 30000 - 1) GROUP BY ws, url),
r AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY views DESC, url) AS rn FROM c)
SELECT ws AS window_start, ws + 30000 AS window_end,
       list({'url': url, 'views': views} ORDER BY rn) AS top_urls
FROM r WHERE rn <= 2 GROUP BY ws
"""


def tumbling_view_counts(spark: SparkSession, folder: str, size_ms: int = 10_000, delay_ms: int = 5_000):
    """Clicks per user and tumbling window with ``delay_ms`` tolerated disorder.

    Returns ``(counts, dropped)``: the kept counts and the late rows that were dropped,
    with their window, so that callers can report how much data lateness cost.
    """
    pv = page_views(spark, folder).select("seq", "user_name", "ts")
    marked = arrival_watermark(pv, "seq", "ts", delay_ms)
    windows = assign_windows(marked, "ts", size_ms)
    kept = windows.where(not_late())
    counts = kept.groupBy("user_name", "window_start", "window_end").agg(F.count(F.lit(1)).alias("views"))
    dropped = windows.where(~not_late()).select("seq", "user_name", "ts", "window_start", "watermark")
    return counts, dropped


def user_tumbling_view_count(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per user and 10 s window; rows behind the 5 s watermark are dropped."""
    return tumbling_view_counts(spark, folder)[0]


def user_tumbling_late_drops(spark: SparkSession, folder: str) -> DataFrame:
    """How many rows the 10 s per-user window count dropped as late, per window."""
    dropped = tumbling_view_counts(spark, folder)[1]
    return dropped.groupBy("window_start").agg(F.count(F.lit(1)).alias("dropped_rows"))


_TUMBLING_WM = """
wm AS (SELECT *, max(ts) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5001 AS wm
       FROM page_views),
w AS (SELECT *, ts - (ts % 10000) AS ws FROM wm)
"""

USER_TUMBLING_VIEW_COUNT_SQL = "WITH " + _TUMBLING_WM + """
SELECT user_name, ws AS window_start, ws + 10000 AS window_end, count(*) AS views
FROM w WHERE wm IS NULL OR wm < ws + 10000 - 1 GROUP BY user_name, ws
"""

USER_TUMBLING_LATE_DROPS_SQL = "WITH " + _TUMBLING_WM + """
SELECT ws AS window_start, count(*) AS dropped_rows
FROM w WHERE NOT (wm IS NULL OR wm < ws + 10000 - 1) GROUP BY ws
"""


def url_window_page_views(spark: SparkSession, folder: str, size_ms: int = 10_000) -> DataFrame:
    """Views per URL and 10 s tumbling window, closed when event time passes the end."""
    clicks = _clicks_with_url(spark, folder)
    marked = arrival_watermark(clicks, "seq", "ts", 0)
    windows = assign_windows(marked, "ts", size_ms).where(not_late())
    return windows.groupBy("url", "window_start", "window_end").agg(F.count(F.lit(1)).alias("views"))


URL_WINDOW_PAGE_VIEWS_SQL = """
WITH pv AS (SELECT seq, url, ts FROM page_views WHERE url IS NOT NULL),
wm AS (SELECT url, ts, ts - (ts % 10000) AS ws,
              max(ts) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS wm FROM pv)
SELECT url, ws AS window_start, ws + 10000 AS window_end, count(*) AS views
FROM wm WHERE wm IS NULL OR wm < ws + 10000 - 1 GROUP BY url, ws
"""


def periodic_user_page_views(spark: SparkSession, folder: str, period_ms: int = 10_000) -> DataFrame:
    """Each user's cumulative click count, reported ``period_ms`` after a click unless a
    report is already pending."""
    pv = page_views(spark, folder).select("user_name", "ts")
    return stateful.periodic_reports(pv, ["user_name"], "ts", period_ms, count_name="views")


def periodic_user_page_views_stream(
    spark: SparkSession, folder: str, period_ms: int = 10_000, run: StreamRun | None = None, closed: bool = True,
    bytes_per_trigger: int = REPORT_BYTES,
) -> DataFrame:
    """``periodic_user_page_views`` from a stream that can stop and restart.

    A table keeps each user's clicks counted by time, in blocks; a micro-batch changes only
    the blocks that its clicks fall in, however late they are. The reports follow from the
    blocks, so a late click corrects those already given. With ``closed``, a final watermark
    lets all pending reports fire. Otherwise only those are returned whose time the clicks
    have passed; run again with the same ``run`` to continue. A micro-batch takes files of
    about ``bytes_per_trigger``, which bounds the clicks that a task counts in memory.
    """
    run = run or StreamRun(spark, "periodic-page-views")
    keys = ["user_name"]
    table = KeyedTable(spark, run.output, [*keys, "block"])

    def count(batch: DataFrame, batch_id: int) -> None:
        clicks = batch.groupBy("user_name", "ts").agg(F.count(F.lit(1)).alias("n"))
        known = table.before(batch_id)
        if known is not None:
            touched = clicks.select("user_name", window_of_ms(F.col("ts"), stateful.BLOCK_MS).alias("block")).distinct()
            earlier = known.join(touched, [*keys, "block"], "left_semi").select("user_name", F.inline(F.arrays_zip("times", "counts")))
            clicks = clicks.union(earlier)
        table.apply(stateful.event_blocks(clicks, keys, "ts", F.col("n")), batch_id)

    clicks = stream_table(spark, folder, "page_views", bytes_per_trigger=bytes_per_trigger)
    run_batches(clicks.select("user_name", "ts"), run, count)
    blocks = table.current()
    if blocks is None:
        return spark.createDataFrame([], "user_name string, report_ts long, views long")
    reports = stateful.reports_of_blocks(blocks, keys, period_ms)
    return reports if closed else reports.where(F.col("report_ts") < blocks.agg(F.max(F.element_at("times", -1))).scalar())


PERIODIC_USER_PAGE_VIEWS_SQL = """
WITH RECURSIVE t AS (SELECT DISTINCT user_name, ts FROM page_views),
chain(user_name, r) AS (
  SELECT user_name, min(ts) + 10000 FROM t GROUP BY user_name
  UNION ALL
  SELECT c.user_name, (SELECT min(t.ts) FROM t WHERE t.user_name = c.user_name AND t.ts > c.r) + 10000
  FROM chain c
  WHERE EXISTS (SELECT 1 FROM t WHERE t.user_name = c.user_name AND t.ts > c.r)
)
SELECT c.user_name, c.r AS report_ts,
       (SELECT count(*) FROM page_views p WHERE p.user_name = c.user_name AND p.ts <= c.r) AS views
FROM chain c
"""


def delayed_view_followups(spark: SparkSession, folder: str, delay_ms: int = 10_000) -> DataFrame:
    """One follow-up ``delay_ms`` after each click; equal (user, time) pairs share one."""
    pv = page_views(spark, folder).select("user_name", "ts")
    return stateful.delayed_followups(pv, ["user_name"], "ts", delay_ms)


DELAYED_VIEW_FOLLOWUPS_SQL = """
SELECT DISTINCT user_name, ts + 10000 AS followup_ts FROM page_views
"""


def deadline_alerts(spark: SparkSession, folder: str, deadline_ms: int = DEFAULT_DEADLINE_MS) -> DataFrame:
    """One alert per user seen, stamped with the deadline."""
    pv = page_views(spark, folder).select("user_name", "ts")
    return stateful.deadline_alerts(pv, ["user_name"], deadline_ms)


DEADLINE_ALERTS_SQL = """
SELECT DISTINCT user_name, CAST(1772496000000 AS BIGINT) AS alert_ts FROM page_views
"""


def user_session_summary(spark: SparkSession, folder: str, gap_ms: int = 3_000) -> DataFrame:
    """Sessions per user (gap greater than 3 s) with views and distinct URLs."""
    pv = page_views(spark, folder).select("user_name", "url", "ts")
    return session_summary(
        pv, ["user_name"], "ts", gap_ms, [F.count_distinct("url").alias("distinct_urls")], count_name="views"
    ).select("user_name", "session_start", "session_end", "views", "distinct_urls")


USER_SESSION_SUMMARY_SQL = """
WITH g AS (SELECT user_name, url, ts,
                  CASE WHEN ts - lag(ts) OVER (PARTITION BY user_name ORDER BY ts) <= 3000 THEN 0 ELSE 1 END AS nw
           FROM page_views),
s AS (SELECT *, sum(nw) OVER (PARTITION BY user_name ORDER BY ts RANGE UNBOUNDED PRECEDING) AS sid FROM g)
SELECT user_name, min(ts) AS session_start, max(ts) + 3000 AS session_end, count(*) AS views,
       count(DISTINCT url) AS distinct_urls
FROM s GROUP BY user_name, sid
"""

# Tolerated disorder per click feed, in ms.
FEED_DELAYS = {"web": 2_000, "app": 5_000}


def feed_lateness_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed: rows, rows behind the feed's own watermark, and the worst lateness."""
    pv = page_views(spark, folder).select("seq", "feed", "ts")
    delay = F.coalesce(*[F.when(F.col("feed") == f, F.lit(d)) for f, d in FEED_DELAYS.items()], F.lit(0))
    marked = prefix_aggregate(pv, ["feed"], ["seq"], {"__max": ("max", "ts")}, inclusive=False)
    wm = F.col("__max") - delay - 1
    late = wm.isNotNull() & (wm >= F.col("ts"))
    return marked.groupBy("feed").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(late, 1)).alias("late_rows"),
        F.max(F.when(late, wm - F.col("ts"))).alias("max_lateness_ms"),
    )


FEED_LATENESS_REPORT_SQL = """
WITH m AS (SELECT feed, ts, max(ts) OVER (PARTITION BY feed ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                  - CASE feed WHEN 'web' THEN 2000 WHEN 'app' THEN 5000 ELSE 0 END - 1 AS wm
           FROM page_views)
SELECT feed, count(*) AS rows, count(*) FILTER (WHERE wm >= ts) AS late_rows,
       max(wm - ts) FILTER (WHERE wm >= ts) AS max_lateness_ms
FROM m GROUP BY feed
"""


def feed_union(spark: SparkSession, folder: str) -> DataFrame:
    """Both feeds as one stream, each row with the combined watermark it met: the lower
    of the two feeds' watermarks, null while either feed has none."""
    pv = page_views(spark, folder)
    specs = {f"__max_{f}": ("max", F.when(F.col("feed") == f, F.col("ts"))) for f in FEED_DELAYS}
    marked = prefix_aggregate(pv, [], ["seq"], specs, inclusive=False)
    wms = [F.col(f"__max_{f}") - F.lit(d + 1) for f, d in FEED_DELAYS.items()]
    any_null = F.lit(False)
    for w in wms:
        any_null = any_null | w.isNull()
    combined = F.when(any_null, F.lit(None).cast("long")).otherwise(F.least(*wms))
    return marked.select("seq", "feed", "user_name", "url", "ts", combined.alias("watermark"))


FEED_UNION_SQL = """
WITH m AS (SELECT *,
  max(CASE WHEN feed = 'web' THEN ts END) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2001 AS w1,
  max(CASE WHEN feed = 'app' THEN ts END) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5001 AS w2
  FROM page_views)
SELECT seq, feed, user_name, url, ts, CASE WHEN w1 IS NULL OR w2 IS NULL THEN NULL ELSE least(w1, w2) END AS watermark
FROM m
"""


def user_url_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Two rows per click: field 0 holds the user handle, field 1 the URL."""
    return transform.emit_fields(page_views(spark, folder), ["user_name", "url"], keep=["seq"])


USER_URL_FIELDS_SQL = """
SELECT seq, 0 AS field, user_name AS value FROM page_views
UNION ALL
SELECT seq, 1 AS field, url AS value FROM page_views
"""


def view_routing(spark: SparkSession, folder: str, users: tuple[str, str] = ROUTE_USERS) -> DataFrame:
    """Route each click to ``<user>-pv`` for the two watched users, else ``main``; every
    route is written to its own output folder in one pass, and the outputs are read
    back with their route."""
    from eventlens.session import job_folder

    pv = page_views(spark, folder).select("seq", "user_name", "url", "ts")
    rules = [(F.col("user_name") == u, f"{u}-pv") for u in users]
    routed = transform.route(pv, rules, "main")
    path = job_folder(spark, "view-routes")
    transform.write_routes(routed, path)
    back = spark.read.schema(routed.schema).parquet(path)
    return back.select("route", "seq", "user_name", "url", "ts")


VIEW_ROUTING_SQL = """
SELECT CASE WHEN user_name = 'kestrel_bot' THEN 'kestrel_bot-pv' WHEN user_name = 'mossy_owl' THEN 'mossy_owl-pv'
            ELSE 'main' END AS route, seq, user_name, url, ts
FROM page_views
"""


def view_rebalance(spark: SparkSession, folder: str, n: int = 4) -> DataFrame:
    """The click stream spread round-robin over ``n`` tasks, rows unchanged."""
    return transform.shuffle_rows(page_views(spark, folder), n)


VIEW_REBALANCE_SQL = "SELECT seq, user_name, url, ts, feed, arrived_at FROM page_views"


def click_timestamps_task_map(spark: SparkSession, folder: str) -> DataFrame:
    """Each click's event time, mapped by tasks that log their index at setup and teardown."""
    pv = page_views(spark, folder).select("seq", "ts")
    return transform.map_with_resource(pv, transform.TaskLogResource, lambda res, pdf: pdf[["seq", "ts"]],
                                       "seq long, ts long")


CLICK_TIMESTAMPS_TASK_MAP_SQL = "SELECT seq, ts FROM page_views"


def user_running_view_count(spark: SparkSession, folder: str) -> DataFrame:
    """For each click, how many clicks its user has made so far in arrival order."""
    pv = page_views(spark, folder).select("seq", "user_name")
    return running.running_count(pv, ["user_name"], ["seq"], "running_count").select("seq", "user_name", "running_count")


USER_RUNNING_VIEW_COUNT_SQL = """
SELECT seq, user_name, count(*) OVER (PARTITION BY user_name ORDER BY seq ROWS UNBOUNDED PRECEDING) AS running_count
FROM page_views
"""


def user_click_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user counts of clicks with a URL, as +I / -U / +U changes in arrival order."""
    pv = page_views(spark, folder).select("seq", "user_name", "url")
    return running.count_changelog(pv, ["user_name"], ["seq"], "url")


USER_CLICK_CHANGELOG_SQL = """
WITH r AS (SELECT user_name, url,
             row_number() OVER (PARTITION BY user_name ORDER BY seq) AS rn,
             count(url) OVER (PARTITION BY user_name ORDER BY seq ROWS UNBOUNDED PRECEDING) AS c,
             first_value(CASE WHEN url IS NULL THEN 0 ELSE 1 END) OVER (PARTITION BY user_name ORDER BY seq) AS n1
           FROM page_views)
SELECT user_name, CAST(1 AS BIGINT) AS change_no, '+I' AS op, c AS cnt FROM r WHERE rn = 1
UNION ALL
SELECT user_name, 2 * (c - 1 - n1) + 2, '-U', c - 1 FROM r WHERE rn > 1 AND url IS NOT NULL
UNION ALL
SELECT user_name, 2 * (c - 1 - n1) + 3, '+U', c FROM r WHERE rn > 1 AND url IS NOT NULL
"""


def hourly_distinct_users_approx(spark: SparkSession, folder: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct users per UTC hour from mergeable HLL sketches."""
    from eventlens.operators.approx import approx_distinct_by

    pv = page_views(spark, folder).select("user_name", "ts")
    hourly = pv.withColumn("hour_start", window_of_ms(F.col("ts"), 3_600_000))
    return approx_distinct_by(hourly, ["hour_start"], "user_name", "users", lg_k=lg_k)


HOURLY_DISTINCT_USERS_EXACT_SQL = """
SELECT ts - (ts % 3600000) AS hour_start, count(DISTINCT user_name) AS users FROM page_views GROUP BY 1
"""


def url_heavy_hitters_approx(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """URLs holding at least ``share`` of a UTC day's views, with their counts."""
    from eventlens.operators.approx import heavy_hitters

    clicks = _clicks_with_url(spark, folder).withColumn("day_start", window_of_ms(F.col("ts"), 86_400_000))
    return heavy_hitters(clicks, ["day_start"], "url", share).select("day_start", "url", "views")


URL_HEAVY_HITTERS_EXACT_SQL = """
WITH c AS (SELECT ts - (ts % 86400000) AS day_start, url, count(*) AS views FROM page_views
           WHERE url IS NOT NULL GROUP BY 1, 2),
d AS (SELECT *, sum(views) OVER (PARTITION BY day_start) AS n FROM c)
SELECT day_start, url, views FROM d WHERE views >= 0.01 * n
"""


def custom_keyed_process(spark: SparkSession, folder: str, idle_ms: int = 10_000) -> DataFrame:
    """One row per burst of a user's clicks, reported once the user has been idle for
    ``idle_ms``. A click at that very moment still belongs to the burst."""
    bursts = session_summary(page_views(spark, folder).select("user_name", "ts"), ["user_name"], "ts", idle_ms, count_name="clicks")
    return bursts.select("user_name", F.col("session_start").alias("burst_start"), F.col("session_end").alias("idle_at"), "clicks")


CUSTOM_KEYED_PROCESS_SQL = """
WITH g AS (SELECT user_name, ts,
                  CASE WHEN ts - lag(ts) OVER (PARTITION BY user_name ORDER BY ts) <= 10000 THEN 0 ELSE 1 END AS nw
           FROM page_views),
s AS (SELECT *, sum(nw) OVER (PARTITION BY user_name ORDER BY ts RANGE UNBOUNDED PRECEDING) AS sid FROM g)
SELECT user_name, min(ts) AS burst_start, max(ts) + 10000 AS idle_at, count(*) AS clicks FROM s GROUP BY user_name, sid
"""


def user_click_changelog_stream(spark: SparkSession, folder: str, run=None) -> DataFrame:
    """``user_click_changelog`` computed as a stream over the click feed, per-user counts
    and change numbers kept in the state store. Returns the written changes."""
    from eventlens.streaming.processors import CountChangelog
    from eventlens.streaming.runner import run_to_completion

    stream = stream_table(spark, folder, "page_views").select("seq", "user_name", "url")
    changes = stream.groupBy("user_name").transformWithStateInPandas(
        CountChangelog(["seq"], "url", "user_name"), "user_name string, change_no long, op string, cnt long",
        "Append", "None")
    run = run or StreamRun(spark, "user-click-changelog")
    run_to_completion(changes, run, stateful=True)
    return spark.read.schema(changes.schema).parquet(run.output)


def view_profile_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Every click with the profile that its user had at that moment.

    Redelivered clicks and profile updates count once. A profile holds from the time it was
    saved, even if it arrived much later; its unset fields stay null.
    """
    clicks = page_views(spark, folder).select("seq", "user_name", "url", "ts").dropDuplicates(["seq"])
    updates = read_table(spark, folder, "profile_updates").select(
        F.col("name").alias("user_name"),
        # The first whole millisecond at which the record holds.
        F.expr("(unix_micros(updated_at) + 999 - pmod(unix_micros(updated_at) + 999, 1000)) div 1000").alias("saved"),
        F.struct("updated_at", "update_id").alias("version"), "update_id", "favorite_number", "favorite_color",
    )
    found = latest_before(clicks, updates, "user_name", "ts", "saved", "version")
    return found.select("seq", "user_name", "url", "ts", "record.update_id", "record.favorite_number", "record.favorite_color")


VIEW_PROFILE_ENRICHMENT_SQL = """
WITH v AS (SELECT DISTINCT seq, user_name, url, ts FROM page_views), u AS (SELECT DISTINCT * FROM profile_updates)
SELECT seq, user_name, url, ts, update_id, favorite_number, favorite_color FROM (
  SELECT v.*, u.* EXCLUDE (name), row_number() OVER (PARTITION BY seq ORDER BY updated_at DESC NULLS LAST, update_id DESC) AS n
  FROM v LEFT JOIN u ON u.name = v.user_name AND epoch_us(u.updated_at) <= v.ts * 1000) WHERE n = 1
"""
