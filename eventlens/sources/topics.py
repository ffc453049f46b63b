"""Topic (Kafka) sources and sinks.

Live topics go through Spark's Kafka connector (``format("kafka")``), which must be on
the class path. The same record layout (key, value, topic, partition, offset,
timestamp) stored as a table supports replays and audits of archived records with the
same functions.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_options(servers: str, topics: Sequence[str], starting: str | Mapping = "earliest",
                  extra: Mapping[str, str] | None = None) -> dict[str, str]:
    """Reader options subscribing to ``topics`` from ``earliest``, ``latest`` or explicit
    per-partition offsets (``{topic: {partition: offset}}``)."""
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": ",".join(topics),
        "startingOffsets": starting if isinstance(starting, str) else json.dumps(starting),
    }
    opts.update(extra or {})
    return opts


def topic_read(spark: SparkSession, servers: str, topics: Sequence[str], starting: str | Mapping = "earliest",
               streaming: bool = True, extra: Mapping[str, str] | None = None) -> DataFrame:
    """Records of live topics with key and value decoded as UTF-8 text."""
    reader = spark.readStream if streaming else spark.read
    raw = reader.format("kafka").options(**kafka_options(servers, topics, starting, extra)).load()
    return decode_records(raw)


def decode_records(records: DataFrame) -> DataFrame:
    """topic, partition, offset, key, value and timestamp, with key and value as text (a
    null key stays null)."""
    return records.select(
        "topic", "partition", "offset",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "timestamp",
    )


def from_offset(records: DataFrame, topic: str, offset: int) -> DataFrame:
    """Every record of ``topic``, in all partitions, at or after ``offset``."""
    return records.where((F.col("topic") == topic) & (F.col("offset") >= offset))


def from_time(records: DataFrame, topic: str, since: Column) -> DataFrame:
    """Per partition, every record from the first offset stamped at or after ``since``,
    later records with older stamps included; partitions with no such record give none.

    The start offsets form a table with one row per partition (bounded by the topic's
    partition count), which is broadcast to the scan.
    """
    rec = records.where(F.col("topic") == topic)
    starts = rec.where(F.col("timestamp") >= since).groupBy("topic", "partition").agg(
        F.min("offset").alias("__first")
    )
    out = rec.join(F.broadcast(starts), on=["topic", "partition"], how="inner")
    return out.where(F.col("offset") >= F.col("__first")).drop("__first")


def topic_write(df: DataFrame, servers: str, topic: str, value: Column, key: Column | None = None,
                checkpoint: str | None = None):
    """Publish ``value`` (and ``key``) strings to ``topic`` with at-least-once delivery:
    the producer waits for the leader's acknowledgement (``acks=1``) and retries failed
    sends. A stream needs a checkpoint folder; a batch write runs at once."""
    cols = [value.cast("string").alias("value")]
    if key is not None:
        cols.insert(0, key.cast("string").alias("key"))
    out = df.select(*cols)
    opts = {"kafka.bootstrap.servers": servers, "topic": topic, "kafka.acks": "1", "kafka.retries": "1"}
    if out.isStreaming:
        return out.writeStream.format("kafka").options(**opts).option("checkpointLocation", checkpoint).start()
    out.write.format("kafka").options(**opts).save()
    return None


def topic_relay_stream(spark: SparkSession, servers: str, source: str, target: str, checkpoint: str,
                       extra: Mapping[str, str] | None = None):
    """Consume ``source`` from its earliest offsets and republish every value unchanged
    to ``target``. The checkpoint records the consumed offsets, so a restarted relay
    resumes after the last committed micro-batch (values may repeat, never vanish)."""
    records = topic_read(spark, servers, [source], "earliest", streaming=True, extra=extra)
    return topic_write(records, servers, target, F.col("value"), checkpoint=checkpoint)
