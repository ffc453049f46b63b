"""Typed readers for the event feeds stored as Parquet tables.

Each feed has a declared schema; batch readers select exactly these columns (so the
scan prunes everything else) and stream readers use the same schema, because a file
stream cannot infer one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PAGE_VIEWS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)
CLICK_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)
METRIC_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)
TEXT_LINES = T.StructType([T.StructField("line_id", T.LongType()), T.StructField("line", T.StringType())])
APP_PAYMENTS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("ts", T.LongType()),
    ]
)
PSP_PAYMENTS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("ts", T.LongType()),
    ]
)
TOPIC_RECORDS = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)
USER_PROFILES = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("favorite_number", T.IntegerType()),
        T.StructField("favorite_color", T.StringType()),
    ]
)
PROFILE_UPDATES = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("favorite_number", T.IntegerType()),
        T.StructField("favorite_color", T.StringType()),
    ]
)
LABELLED_POINTS = T.StructType([T.StructField("point_id", T.LongType()), T.StructField("line", T.StringType())])

SCHEMAS = {
    "page_views": PAGE_VIEWS,
    "click_lines": CLICK_LINES,
    "metric_lines": METRIC_LINES,
    "text_lines": TEXT_LINES,
    "app_payments": APP_PAYMENTS,
    "psp_payments": PSP_PAYMENTS,
    "topic_records": TOPIC_RECORDS,
    "user_profiles": USER_PROFILES,
    "profile_updates": PROFILE_UPDATES,
    "labelled_points": LABELLED_POINTS,
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one feed with its declared columns, in declared order."""
    schema = SCHEMAS[name]
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def stream_table(spark: SparkSession, folder: str, name: str, files_per_trigger: int | None = None,
                 bytes_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one feed: every Parquet file that appears is read once.

    ``files_per_trigger`` or else ``bytes_per_trigger`` bounds the work of
    one micro-batch; by default all new files are taken at once.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    elif bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", bytes_per_trigger)
    path = table_path(folder, name)
    if is_directory(spark, path):
        return reader.parquet(path)
    # A table stored as one file: watch its folder for files of that name only.
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a directory on its (possibly remote) file system."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()
