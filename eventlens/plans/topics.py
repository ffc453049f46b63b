"""Jobs over topic records (``topic_records``): the archived contents of the click topics
in the topic's own record layout."""

from __future__ import annotations

import datetime as dt
import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.parsing import strict_integer
from eventlens.functions.render import parse_event
from eventlens.operators.prefix import prefix_aggregate
from eventlens.operators.windows import window_of_ms
from eventlens.sources import topics
from eventlens.sources.files import write_table
from eventlens.sources.tables import read_table

logger = logging.getLogger(__name__)

CLICK_TOPICS = ("clicks", "clicks-app")
# 2026-03-08 00:00:00 UTC, the default replay instant.
DEFAULT_SINCE = dt.datetime(2026, 3, 8, tzinfo=dt.timezone.utc)


def topic_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "topic_records")


def topic_read_decoded(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the click topics from the earliest offsets, key and value as text."""
    rec = topic_records(spark, folder).where(F.col("topic").isin(*CLICK_TOPICS))
    return topics.decode_records(rec)


TOPIC_READ_DECODED_SQL = """
SELECT topic, partition, "offset", decode(key) AS key, decode(value) AS value, timestamp FROM topic_records
WHERE topic IN ('clicks', 'clicks-app')
"""


def topic_replay_from_offset(spark: SparkSession, folder: str, topic: str = "clicks", offset: int = 40) -> DataFrame:
    """Every partition of ``topic`` replayed from ``offset`` (inclusive)."""
    return topics.decode_records(topics.from_offset(topic_records(spark, folder), topic, offset))


TOPIC_REPLAY_FROM_OFFSET_SQL = """
SELECT topic, partition, "offset", decode(key) AS key, decode(value) AS value, timestamp FROM topic_records
WHERE topic = 'clicks' AND "offset" >= 40
"""


def topic_replay_from_time(spark: SparkSession, folder: str, topic: str = "clicks",
                           since: dt.datetime = DEFAULT_SINCE) -> DataFrame:
    """Every partition replayed from its first record stamped at or after ``since``."""
    rec = topic_records(spark, folder)
    return topics.decode_records(topics.from_time(rec, topic, F.lit(since)))


TOPIC_REPLAY_FROM_TIME_SQL = """
WITH f AS (SELECT partition, min("offset") AS fo FROM topic_records
           WHERE topic = 'clicks' AND timestamp >= TIMESTAMPTZ '2026-03-08 00:00:00+00' GROUP BY partition)
SELECT topic, t.partition, "offset", decode(key) AS key, decode(value) AS value, timestamp
FROM topic_records t JOIN f ON t.partition = f.partition WHERE topic = 'clicks' AND "offset" >= fo
"""


def decoded_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks decoded from both topics: rendered events from ``clicks`` and
    ``user, url, ts`` lines from ``clicks-app``; records that do not parse are skipped."""
    rec = topic_records(spark, folder).where(F.col("topic").isin(*CLICK_TOPICS))
    text = F.col("value").cast("string")
    parts = F.split(text, ", ", -1)
    app_ts = strict_integer(F.get(parts, 2), "bigint")
    ev = parse_event(text)
    decoded = rec.select(
        F.when(F.col("topic") == "clicks", ev["user_name"])
        .when(F.size(parts) == 3, F.get(parts, 0)).alias("user_name"),
        F.when(F.col("topic") == "clicks", ev["ts"]).when(F.size(parts) == 3, app_ts).alias("ts"),
    )
    return decoded.where(F.col("user_name").isNotNull() & F.col("ts").isNotNull())


def topic_hourly_user_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per user and UTC hour of event time, over both click topics."""
    clicks = decoded_clicks(spark, folder)
    return clicks.groupBy("user_name", window_of_ms(F.col("ts"), 3_600_000).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("clicks")
    )


TOPIC_HOURLY_USER_COUNTS_SQL = r"""
WITH d AS (SELECT topic, decode(value) AS v FROM topic_records WHERE topic IN ('clicks', 'clicks-app')),
e AS (
  SELECT regexp_extract(v, '^Event\{user=''(.*?)'', url=''(.*)'', timestamp=(.*)\}$', 1) AS user_name,
         epoch_ms(TRY_CAST(regexp_extract(v, '^Event\{user=''(.*?)'', url=''(.*)'', timestamp=(.*)\}$', 3) AS TIMESTAMP)) AS ts
  FROM d WHERE topic = 'clicks'
    AND regexp_full_match(v, 'Event\{user=''(.*?)'', url=''(.*)'', timestamp=[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,3}\}')
  UNION ALL
  SELECT string_split(v, ', ')[1], TRY_CAST(string_split(v, ', ')[3] AS BIGINT)
  FROM d WHERE topic = 'clicks-app' AND len(string_split(v, ', ')) = 3
    AND regexp_full_match(string_split(v, ', ')[3], '-?[0-9]+'))
SELECT user_name, ts - ts % 3600000 AS hour_start, count(*) AS clicks FROM e WHERE ts IS NOT NULL GROUP BY 1, 2
"""


def topic_partition_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: records, offset and time range, and records stamped earlier
    than some record at a smaller offset.

    The out-of-order test needs the largest timestamp among smaller offsets; it is a
    running maximum split into offset ranges, so a busy partition still spreads over
    many tasks.
    """
    rec = topic_records(spark, folder).select("topic", "partition", "offset", "timestamp")
    marked = prefix_aggregate(rec, ["topic", "partition"], ["offset"], {"__prev_max": ("max", "timestamp")},
                              inclusive=False)
    return marked.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("min_timestamp"),
        F.max("timestamp").alias("max_timestamp"),
        F.count(F.when(F.col("timestamp") < F.col("__prev_max"), 1)).alias("out_of_order"),
    )


TOPIC_PARTITION_SUMMARY_SQL = """
WITH m AS (SELECT topic, partition, "offset", timestamp,
             max(timestamp) OVER (PARTITION BY topic, partition ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
           FROM topic_records)
SELECT topic, partition, count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       min(timestamp) AS min_timestamp, max(timestamp) AS max_timestamp,
       count(*) FILTER (WHERE timestamp < pm) AS out_of_order
FROM m GROUP BY 1, 2
"""


def topic_relay(spark: SparkSession, folder: str, topic: str = "clicks") -> DataFrame:
    """Each value of ``topic`` from the earliest offsets, tagged with its source partition
    and offset, ready to publish unchanged to another topic."""
    rec = topic_records(spark, folder).where(F.col("topic") == topic)
    return rec.select(F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
                      F.col("value").cast("string").alias("value"))


TOPIC_RELAY_SQL = """
SELECT partition AS source_partition, "offset" AS source_offset, decode(value) AS value FROM topic_records
WHERE topic = 'clicks'
"""


class LandedClicks(NamedTuple):
    """The clicks of archived topic records, the records ``rejected`` with their raw value,
    and how many ``retries`` of the producer were left out."""

    clicks: DataFrame
    rejected: DataFrame
    retries: int


def land_clicks(records: DataFrame) -> LandedClicks:
    """Write the clicks in ``records`` of both click topics as a typed table.

    A retry repeats key, value and timestamp at a later offset of its partition. Records are
    grouped by these, and the smallest offset stands for the group; copies are already
    counted before the shuffle, so a record sent over and over costs no more than another. What is
    not valid UTF-8 in its topic's form, or has no user or URL, is written beside the clicks.
    """
    rows = records.where(F.col("topic").isin(*CLICK_TOPICS))
    first = rows.groupBy("topic", "partition", "key", "value", "timestamp").agg(
        F.min("offset").alias("offset"), (F.count(F.lit(1)) - 1).alias("retries")
    )
    text = F.col("value").cast("string")
    event, fields = parse_event(text), F.split(text, ", ", -1)
    line = F.struct(
        F.get(fields, 0).alias("user_name"), F.get(fields, 1).alias("url"), strict_integer(F.get(fields, 2), "bigint").alias("ts")
    )
    click = F.when(F.col("topic") == "clicks", event).when(F.size(fields) == 3, line)
    parsed = first.withColumn("click", F.when(F.is_valid_utf8(text), click))
    whole = (F.length("click.user_name") > 0) & (F.length("click.url") > 0) & F.col("click.ts").isNotNull()
    status = F.when(whole, "click").otherwise("rejected")
    landed = write_table(
        parsed.select("topic", "partition", "offset", "click.*", F.when(~F.coalesce(whole, F.lit(False)), F.col("value")).alias("value"),
                      "retries", status.alias("status")),
        records.sparkSession, "topic-clicks", partition_by=["status"],
    )
    clicks = landed.where("status = 'click'").select("topic", "partition", "offset", "user_name", "url", "ts")
    rejected = landed.where("status = 'rejected'").select("topic", "partition", "offset", "value")
    return LandedClicks(clicks, rejected, landed.agg(F.sum("retries")).head()[0] or 0)


def topic_click_landing(spark: SparkSession, folder: str) -> DataFrame:
    """The clicks of both click topics as one typed table, without producer retries. The log
    tells how many retries were left out; bad records are set aside (see ``land_clicks``)."""
    landed = land_clicks(topic_records(spark, folder))
    logger.info("left out %d producer retries", landed.retries)
    return landed.clicks


TOPIC_CLICK_LANDING_SQL = r"""
WITH f AS (SELECT topic, partition, min("offset") AS "offset", decode(value) AS v FROM topic_records
           WHERE topic IN ('clicks', 'clicks-app') GROUP BY topic, partition, key, value, timestamp),
e AS (SELECT *, regexp_extract(v, '^Event\{user=''(.*?)'', url=''(.*)'', timestamp=([0-9-]{10} [0-9:]{8}\.[0-9]{1,3})\}$', ['u', 'x', 't'], 's') AS g
      FROM f WHERE topic = 'clicks'),
l AS (SELECT *, string_split(v, ', ') AS p FROM f WHERE topic = 'clicks-app'),
c AS (SELECT topic, partition, "offset", g.u AS user_name, g.x AS url, epoch_ms(TRY_CAST(g.t AS TIMESTAMP)) AS ts FROM e
      UNION ALL
      SELECT topic, partition, "offset", p[1], p[2], CASE WHEN regexp_full_match(p[3], '-?[0-9]+') THEN TRY_CAST(p[3] AS BIGINT) END
      FROM l WHERE len(p) = 3)
SELECT * FROM c WHERE user_name <> '' AND url <> '' AND ts IS NOT NULL
"""
