"""Daily reports over the click stream and the payment feeds.

Days are UTC days, given by their first millisecond. Redelivered copies count once and no
row is too late, so a report does not depend on the order in which rows arrived.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.operators.windows import sessionize, window_of_ms
from eventlens.sources.tables import read_table

DAY_MS = 86_400_000
VISIT_GAP_MS = 3_000
CART_URL = "./cart"
PRODUCT_URL = r"^\./prod\?id=([0-9]+)(?:&|\z)"


def day_of(ts: Column) -> Column:
    return window_of_ms(ts, DAY_MS)


def visit_clicks(spark: SparkSession, folder: str, gap_ms: int = VISIT_GAP_MS) -> DataFrame:
    """Clicks with a URL, each with the start of its user's visit (``session_start``)."""
    clicks = read_table(spark, folder, "page_views").select("seq", "user_name", "url", "ts").where("url is not null")
    return sessionize(clicks.dropDuplicates(["seq"]), ["user_name"], "ts", gap_ms)


def daily_page_report(spark: SparkSession, folder: str, gap_ms: int = VISIT_GAP_MS) -> DataFrame:
    """Per day and page: views, visitors, and how many visits began there, ended there or
    saw nothing else. A click belongs to its own day, even if its visit began the day before.

    Visits and visitors are each reduced to one row before the pages are summed up, so
    neither a page nor a user with a large share of the clicks ends up in one task.
    """
    clicks = visit_clicks(spark, folder, gap_ms)
    views = clicks.groupBy(day_of(F.col("ts")).alias("day_start"), "url", "user_name").agg(F.count("*").alias("views"))
    moment = F.struct("ts", "seq", "url")
    visits = clicks.groupBy("user_name", "session_start").agg(
        F.min(moment).alias("first"), F.max(moment).alias("last"), (F.count("*") == 1).cast("long").alias("alone")
    )

    def end(click: str, entries: int, exits: int, bounces: Column) -> Column:
        return F.struct(
            day_of(F.col(f"{click}.ts")).alias("day_start"), F.col(f"{click}.url").alias("url"),
            F.lit(0).cast("long").alias("views"), F.lit(0).alias("visitors"),
            F.lit(entries).alias("entries"), F.lit(exits).alias("exits"), bounces.alias("bounces"),
        )

    ends = visits.select(F.inline(F.array(end("first", 1, 0, F.col("alone")), end("last", 0, 1, F.lit(0).cast("long")))))
    seen = views.select("day_start", "url", "views", F.lit(1).alias("visitors"), F.lit(0).alias("entries"),
                        F.lit(0).alias("exits"), F.lit(0).cast("long").alias("bounces"))
    sums = [F.sum(c).alias(c) for c in ("views", "visitors", "entries", "exits", "bounces")]
    return seen.unionByName(ends).groupBy("day_start", "url").agg(*sums)


_VISITS = r"""
WITH c AS (SELECT DISTINCT seq, user_name, url, ts FROM page_views WHERE url IS NOT NULL),
g AS (SELECT *, CASE WHEN ts - lag(ts) OVER w <= 3000 THEN 0 ELSE 1 END AS enters,
             CASE WHEN lead(ts) OVER w - ts <= 3000 THEN 0 ELSE 1 END AS leaves
      FROM c WINDOW w AS (PARTITION BY user_name ORDER BY ts, seq))
"""

DAILY_PAGE_REPORT_SQL = _VISITS + """
SELECT ts - ts % 86400000 AS day_start, url, count(*) AS views, count(DISTINCT user_name) AS visitors,
       sum(enters)::BIGINT AS entries, sum(leaves)::BIGINT AS exits, sum(enters * leaves)::BIGINT AS bounces
FROM g GROUP BY 1, 2
"""


def product_conversion_report(spark: SparkSession, folder: str, gap_ms: int = VISIT_GAP_MS) -> DataFrame:
    """Per day and product: visits that looked at its page (``sessions``), and how many of
    them opened the cart after that (``to_cart``). A visit belongs to the day it began."""
    moment = F.struct("ts", "seq")
    clicks = visit_clicks(spark, folder, gap_ms).select(
        "user_name", "session_start", moment.alias("moment"), (F.col("url") == CART_URL).alias("cart"),
        F.regexp_extract("url", PRODUCT_URL, 1).alias("product_id"),
    ).where("cart or product_id <> ''")
    visit = ["user_name", "session_start"]
    carts = clicks.where("cart").groupBy(*visit).agg(F.max("moment").alias("last_cart"))
    looks = clicks.where("not cart").groupBy(*visit, "product_id").agg(F.min("moment").alias("first_look"))
    return looks.join(carts, visit, "left").groupBy(day_of(F.col("session_start")).alias("day_start"), "product_id").agg(
        F.count("*").alias("sessions"), F.count(F.when(F.col("last_cart") > F.col("first_look"), 1)).alias("to_cart")
    )


PRODUCT_CONVERSION_REPORT_SQL = _VISITS + r""",
s AS (SELECT *, sum(enters) OVER w AS visit, row_number() OVER w AS n,
             nullif(regexp_extract(url, '^\./prod\?id=([0-9]+)(&|\z)', 1), '') AS product_id
      FROM g WINDOW w AS (PARTITION BY user_name ORDER BY ts, seq)),
v AS (SELECT user_name, visit, min(ts) AS began, max(n) FILTER (WHERE url = './cart') AS cart FROM s GROUP BY 1, 2),
p AS (SELECT user_name, visit, product_id, min(n) AS look FROM s WHERE product_id IS NOT NULL GROUP BY 1, 2, 3)
SELECT began - began % 86400000 AS day_start, product_id, count(*) AS sessions, count(*) FILTER (WHERE cart > look) AS to_cart
FROM p JOIN v USING (user_name, visit) GROUP BY 1, 2
"""


def user_retention_report(spark: SparkSession, folder: str) -> DataFrame:
    """Of the users first seen on a day (``cohort_day``), how many were active again
    ``days_later``, next to the size of the cohort."""
    views = read_table(spark, folder, "page_views")
    active = views.select("user_name", day_of(F.col("ts")).alias("day")).distinct()
    since = active.withColumn("cohort_day", F.min("day").over(Window.partitionBy("user_name")))
    days_later = F.call_function("div", F.col("day") - F.col("cohort_day"), F.lit(DAY_MS)).alias("days_later")
    counts = since.groupBy("cohort_day", days_later).agg(F.count("*").alias("users"))
    # On its first day all of a cohort is active.
    return counts.withColumn("cohort_users", F.max("users").over(Window.partitionBy("cohort_day")))


USER_RETENTION_REPORT_SQL = """
WITH a AS (SELECT DISTINCT user_name, ts - ts % 86400000 AS day FROM page_views),
f AS (SELECT user_name, min(day) AS cohort_day FROM a GROUP BY user_name)
SELECT f.cohort_day, (a.day - f.cohort_day) // 86400000 AS days_later, count(*) AS users,
       (SELECT count(*) FROM f AS o WHERE o.cohort_day = f.cohort_day) AS cohort_users
FROM a JOIN f USING (user_name) GROUP BY 1, 2
"""


def daily_settlement_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, provider channel and final status: orders, and those of them that the app
    never reported as paid.

    An order's last confirmation decides. Without any, its channel is ``none``, its status
    ``unconfirmed`` and its day that of the last app payment. Both feeds are stacked and
    reduced by order in one shuffle, without a join.
    """
    app = read_table(spark, folder, "app_payments").select("order_id", F.col("ts").alias("paid"))
    notice = F.struct("ts", "seq", "channel", "status").alias("notice")
    psp = read_table(spark, folder, "psp_payments").select("order_id", notice)
    orders = app.unionByName(psp, allowMissingColumns=True).groupBy("order_id").agg(
        F.max("paid").alias("paid"), F.max("notice").alias("last")
    )
    status = F.lower(F.trim("last.status"))
    confirmed = F.col("last").isNotNull()
    return orders.groupBy(
        day_of(F.coalesce("last.ts", "paid")).alias("day_start"),
        F.when(confirmed, F.col("last.channel")).otherwise("none").alias("channel"),
        F.when(~confirmed, "unconfirmed").when(status != "", status).otherwise("unknown").alias("status"),
    ).agg(F.count("*").alias("orders"), F.count(F.when(F.col("paid").isNull(), 1)).alias("without_app_payment"))


DAILY_SETTLEMENT_REPORT_SQL = """
WITH p AS (SELECT * FROM psp_payments QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ts DESC, seq DESC) = 1),
a AS (SELECT order_id, max(ts) AS paid FROM app_payments GROUP BY order_id),
o AS (SELECT coalesce(p.ts, a.paid) AS final_ts, paid, CASE WHEN p.order_id IS NULL THEN 'none' ELSE channel END AS channel,
             CASE WHEN p.order_id IS NULL THEN 'unconfirmed'
                  ELSE coalesce(nullif(lower(trim(status, ' ')), ''), 'unknown') END AS status
      FROM p FULL JOIN a ON a.order_id = p.order_id)
SELECT final_ts - final_ts % 86400000 AS day_start, channel, status, count(*) AS orders,
       count(*) FILTER (WHERE paid IS NULL) AS without_app_payment
FROM o GROUP BY 1, 2, 3
"""
