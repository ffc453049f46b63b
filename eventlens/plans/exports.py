"""Jobs that move data between stores: checkpointed stream copies, text, CSV and
Parquet exports, topic publishing, catalog scans, keyed tables kept current from
change streams, and validated ingestion with quarantine."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.functions.parsing import utc_date_of_ms, with_click_csv_fields, with_click_fields
from eventlens.functions.render import render_event
from eventlens.operators import running
from eventlens.plans.clicks import FILTER_USER, page_views
from eventlens.session import job_folder
from eventlens.sources import files
from eventlens.sources.tables import PAGE_VIEWS, USER_PROFILES, read_table, stream_table, table_path
from eventlens.streaming.chunks import deliver_in_chunks
from eventlens.streaming.runner import KeyedTable, StreamRun, run_batches, run_to_completion

# Part files roll at 1 GiB; at about 128 bytes per rendered click that is this many lines.
ROLL_LINES = (1 << 30) // 128
CHECKPOINT_INTERVAL = "5 seconds"
EXPORT_TASKS = 4
# What the export's tasks render and write in about one checkpoint interval.
EXPORT_BYTES = 128 << 20
# What a cluster of some hundred cores copies in about one checkpoint interval.
INGEST_BYTES = 64 << 30


def _read_output(spark: SparkSession, run: StreamRun, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(run.output)


def user_click_filter(spark: SparkSession, folder: str, user: str = FILTER_USER) -> DataFrame:
    """The click stream registered as a view; a SQL query selects one user's clicks."""
    view = f"page_views_stream_{uuid.uuid4().hex[:8]}"
    stream_table(spark, folder, "page_views").createOrReplaceTempView(view)
    selected = spark.sql(f"SELECT user_name, url FROM {view} WHERE user_name = :u", args={"u": user})
    run = StreamRun(spark, "user-click-filter")
    run_to_completion(selected, run)
    return _read_output(spark, run, selected.schema)


USER_CLICK_FILTER_SQL = "SELECT user_name, url FROM page_views WHERE user_name = 'mossy_owl'"


def user_click_count(spark: SparkSession, folder: str) -> DataFrame:
    """A grouped SQL count over the click stream, emitted as an updating stream and kept
    current in a table keyed by user."""
    view = f"page_views_stream_{uuid.uuid4().hex[:8]}"
    stream_table(spark, folder, "page_views").createOrReplaceTempView(view)
    counts = spark.sql(f"SELECT user_name, count(url) AS cnt FROM {view} GROUP BY user_name")
    run = StreamRun(spark, "user-click-count")
    table = KeyedTable(spark, run.output, ["user_name"])
    run_batches(counts, run, lambda batch, batch_id: table.apply(batch, batch_id), mode="update")
    return table.current()


USER_CLICK_COUNT_SQL = "SELECT user_name, count(url) AS cnt FROM page_views GROUP BY user_name"


def user_view_count_upsert(spark: SparkSession, folder: str, run: StreamRun | None = None) -> DataFrame:
    """Keep a table of click counts by user current from the changelog of a click stream.

    The changes of each micro-batch are folded to one for each user, which starts from the
    count in the table and replaces it. Running again with the same ``run`` reads only new
    clicks; a batch that runs again after a stop applies no change twice.
    """
    run = run or StreamRun(spark, "user-view-count-upsert")
    table = KeyedTable(spark, run.output, ["user_name"])

    def apply(batch: DataFrame, batch_id: int) -> None:
        changes = running.count_changelog(batch, ["user_name"], ["seq"], "url")
        counts = running.fold_changelog(changes, ["user_name"])
        known = table.before(batch_id)
        if known is not None:
            counts = counts.join(known.withColumnRenamed("cnt", "known"), "user_name", "left")
            counts = counts.select("user_name", (F.col("cnt") + F.coalesce("known", F.lit(0))).alias("cnt"))
        table.apply(counts, batch_id)

    run_batches(stream_table(spark, folder, "page_views").select("seq", "user_name", "url"), run, apply)
    counts = table.current()
    return spark.createDataFrame([], "user_name string, cnt long") if counts is None else counts


USER_VIEW_COUNT_UPSERT_SQL = USER_CLICK_COUNT_SQL


def view_dedup_stream(spark: SparkSession, folder: str, run: StreamRun | None = None) -> DataFrame:
    """The click stream without redelivered copies, written to a table.

    Copies share ``seq``. Every ``seq`` written so far is remembered in the stream's state,
    which is spread over the shuffle partitions, so neither a late click nor a late copy is
    mistaken for the other, also when a later run continues with the same ``run``.
    """
    stream = stream_table(spark, folder, "page_views")
    distinct = stream.dropDuplicates(["seq"])
    run = run or StreamRun(spark, "view-dedup")
    run_to_completion(distinct, run)
    return _read_output(spark, run, PAGE_VIEWS)


VIEW_DEDUP_STREAM_SQL = "SELECT DISTINCT seq, user_name, url, ts, feed, arrived_at FROM page_views"


def resumable_view_ingest(spark: SparkSession, folder: str, run: StreamRun | None = None,
                          files_per_trigger: int | None = None, bytes_per_trigger: int = INGEST_BYTES) -> DataFrame:
    """Copy the click stream to a Parquet folder, with its progress in a checkpoint.

    A micro-batch starts every 5 s and takes files of about ``bytes_per_trigger``, so a stop
    halfway loses little work; running again with the same ``run`` continues after it.
    """
    run = run or StreamRun(spark, "view-ingest")
    stream = stream_table(spark, folder, "page_views", files_per_trigger, bytes_per_trigger)
    run_to_completion(stream, run, trigger={"processingTime": CHECKPOINT_INTERVAL})
    return _read_output(spark, run, PAGE_VIEWS)


RESUMABLE_VIEW_INGEST_SQL = "SELECT seq, user_name, url, ts, feed, arrived_at FROM page_views"


def rendered_clicks(df: DataFrame) -> DataFrame:
    """Each click as ``Event{user='U', url='X', timestamp=T}`` text (column ``line``)."""
    return df.select(render_event(F.col("user_name"), F.col("url"), F.col("ts")).alias("line"))


def click_text_file_export(spark: SparkSession, folder: str, run: StreamRun | None = None,
                           bytes_per_trigger: int = EXPORT_BYTES) -> DataFrame:
    """Render the click stream as text and write UTF-8 part files with 4 tasks, one
    micro-batch (and checkpoint) every 5 s, each file rolling at about 1 GiB; returns the
    lines read back from the folder.

    A micro-batch takes files of about ``bytes_per_trigger``, so what one of the 4 tasks
    reads at a time does not grow with the table.
    """
    clicks = stream_table(spark, folder, "page_views", bytes_per_trigger=bytes_per_trigger)
    stream = rendered_clicks(clicks).repartition(EXPORT_TASKS)
    run = run or StreamRun(spark, "click-text-export")
    run_to_completion(stream.withColumnRenamed("line", "value"), run, fmt="text",
                      trigger={"processingTime": CHECKPOINT_INTERVAL},
                      options={"maxRecordsPerFile": ROLL_LINES})
    return spark.read.text(run.output).withColumnRenamed("value", "line")


_RENDER = """
'Event{user=''' || user_name || ''', url=' || CASE WHEN url IS NULL THEN 'null' ELSE '''' || url || '''' END
|| ', timestamp=' || strftime(make_timestamp(ts * 1000), '%Y-%m-%d %H:%M:%S') || '.'
|| CASE WHEN ts % 1000 = 0 THEN '0' ELSE rtrim(lpad(CAST(ts % 1000 AS VARCHAR), 3, '0'), '0') END || '}'
"""

CLICK_TEXT_FILE_EXPORT_SQL = "SELECT " + _RENDER + " AS line FROM page_views"


def click_topic_publish(spark: SparkSession, folder: str, topic: str = "clicks-out") -> DataFrame:
    """The records to publish for every click: the target topic and the rendered text,
    without a key. ``eventlens.sources.topics.topic_write`` sends them with leader
    acknowledgement and retries (at least once)."""
    return rendered_clicks(page_views(spark, folder)).select(F.lit(topic).alias("topic"),
                                                             F.col("line").alias("value"))


CLICK_TOPIC_PUBLISH_SQL = "SELECT 'clicks-out' AS topic, " + _RENDER + " AS value FROM page_views"


def buffered_chunk_sink(spark: SparkSession, folder: str, n: int = 10, run: StreamRun | None = None) -> DataFrame:
    """Deliver the click stream in chunks of ``n`` rows per feed, in order of arrival, and
    return what was delivered. Only a feed's last chunk can be incomplete; a later call with
    the same ``run`` fills it."""
    run = run or StreamRun(spark, "click-chunks")
    delivered = deliver_in_chunks(stream_table(spark, folder, "page_views"), run, "feed", "seq", n)
    return delivered.select("feed", "chunk_no", "seq", "complete")


BUFFERED_CHUNK_SINK_SQL = """
WITH r AS (SELECT feed, seq, (row_number() OVER (PARTITION BY feed ORDER BY seq) - 1) // 10 + 1 AS chunk_no,
                  count(*) OVER (PARTITION BY feed) AS total FROM page_views)
SELECT feed, chunk_no::BIGINT AS chunk_no, seq, chunk_no * 10 <= total AS complete FROM r
"""


def catalog_view_scan(spark: SparkSession, folder: str, catalog: str = "spark_catalog",
                      database: str = "eventlens_clicks", table: str = "page_views") -> DataFrame:
    """Register the click table in a catalog and scan it by its three-part name, ``table``
    with a suffix of its own for every call; no existing table is replaced."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {catalog}.{database}")
    name = f"{catalog}.{database}.{table}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE TABLE {name} USING parquet OPTIONS (path '{table_path(folder, 'page_views')}')")
    return spark.table(name).select(*[f.name for f in PAGE_VIEWS.fields])


CATALOG_VIEW_SCAN_SQL = RESUMABLE_VIEW_INGEST_SQL


def profile_parquet_export(spark: SparkSession, folder: str) -> DataFrame:
    """User records conformed to their declared schema (name required, the rest
    optional), written as Parquet and read back. Records without a name go to a
    quarantine table."""
    profiles = read_table(spark, folder, "user_profiles")
    schema = T.StructType([
        T.StructField("name", T.StringType(), False),
        T.StructField("favorite_number", T.IntegerType(), True),
        T.StructField("favorite_color", T.StringType(), True),
    ])
    path = job_folder(spark, "profiles")
    files.write_table(profiles.where("name IS NULL"), spark, "profiles-quarantine")
    files.parquet_sink(profiles.where("name IS NOT NULL"), path, schema)
    return spark.read.parquet(path)


PROFILE_PARQUET_EXPORT_SQL = "SELECT name, favorite_number, favorite_color FROM user_profiles"


def merge_profiles(current: DataFrame, updates: DataFrame, key: str = "name") -> DataFrame:
    """Upsert ``updates`` into ``current`` by ``key``: an update replaces the stored
    record. Updates that share a key and carry nothing saying which is newer are
    resolved deterministically: the record with more fields set wins, then the larger
    record value."""
    cols = [c for c in current.columns]
    filled = sum(F.col(c).isNotNull().cast("int") for c in cols if c != key)
    ranked = updates.select(*cols).withColumn("__v", F.struct(F.lit(1).alias("batch"), filled.alias("filled"),
                                                              F.struct(*[c for c in cols if c != key]).alias("r")))
    base = current.select(*cols).withColumn("__v", F.struct(F.lit(0).alias("batch"), F.lit(0).alias("filled"),
                                                            F.struct(*[c for c in cols if c != key]).alias("r")))
    both = base.unionByName(ranked)
    best = both.groupBy(key).agg(F.max("__v").alias("__v"))
    return best.select(key, *[F.col(f"__v.r.{c}").alias(c) for c in cols if c != key])


def profile_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the user records into an (initially empty) profile table keyed by name and
    write the merged table."""
    updates = read_table(spark, folder, "user_profiles")
    empty = spark.createDataFrame([], USER_PROFILES)
    return files.write_table(merge_profiles(empty, updates), spark, "profiles-merged")


def click_line_validated_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, trimmed clicks from CSV lines, written as Parquet partitioned by event date;
    bad lines go to a quarantine table with file name, line number and text."""
    raw = read_table(spark, folder, "click_lines")
    parsed = with_click_fields(raw.select("line_id", "file_name", "line_no", "line"))
    files.write_table(parsed.where(~F.col("valid")).select("file_name", "line_no", "line"), spark,
                      "click-quarantine")
    good = parsed.where("valid").select("line_id", "user_name", "url", "ts",
                                        utc_date_of_ms(F.col("ts")).alias("event_date"))
    out = files.write_table(good, spark, "clicks-by-date", partition_by=["event_date"])
    return out.select("line_id", "user_name", "url", "ts", "event_date")


CLICK_LINE_VALIDATED_INGEST_SQL = r"""
WITH s AS (SELECT line_id, string_split(line, ',') AS f FROM click_lines),
t AS (SELECT line_id, regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS u,
             regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS r,
             regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t FROM s WHERE len(f) = 3)
SELECT line_id, u AS user_name, r AS url, CAST(t AS BIGINT) AS ts, CAST(make_timestamp(CAST(t AS BIGINT) * 1000) AS DATE) AS event_date
FROM t WHERE length(u) > 0 AND length(r) > 0 AND regexp_full_match(t, '-?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL
"""


def click_csv_table_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Copy url and user name of every valid click line into an output CSV table.

    The lines are read as headerless CSV fields (exactly as between the commas, leading
    spaces kept) and declared as a table ``user_name STRING, url STRING, ts BIGINT``;
    the output is declared as a CSV table and filled with ``INSERT INTO ... SELECT``.
    Invalid lines go to a quarantine table with file name, line number and text. Returns
    the output table.
    """
    raw = read_table(spark, folder, "click_lines")
    parsed = with_click_csv_fields(raw.select("file_name", "line_no", "line"))
    files.write_table(parsed.where(~F.col("valid")).select("file_name", "line_no", "line"), spark,
                      "click-csv-quarantine")
    tag = uuid.uuid4().hex[:8]
    click_table, out_table = f"click_table_{tag}", f"out_table_{tag}"
    clicks_df = parsed.where("valid").select("user_name", "url", "ts")
    files.conform(clicks_df, CLICK_CSV_SCHEMA).createOrReplaceTempView(click_table)
    out_path = os.path.join(job_folder(spark, "click-csv-copy"), "out")
    files.declare_csv_output_table(spark, out_table, out_path, CLICK_CSV_OUT_SCHEMA)
    spark.sql(f"INSERT INTO {out_table} SELECT url, user_name FROM {click_table}")
    return files.read_csv_table(spark, out_path, CLICK_CSV_OUT_SCHEMA)


CLICK_CSV_SCHEMA = T.StructType([T.StructField("user_name", T.StringType()), T.StructField("url", T.StringType()),
                                 T.StructField("ts", T.LongType())])
CLICK_CSV_OUT_SCHEMA = T.StructType([T.StructField("url", T.StringType()), T.StructField("user_name", T.StringType())])


CLICK_CSV_TABLE_COPY_SQL = r"""
WITH s AS (SELECT string_split(line, ',') AS f FROM click_lines)
SELECT f[2] AS url, f[1] AS user_name FROM s
WHERE len(f) = 3 AND regexp_full_match(regexp_replace(f[3], '^[ \t\r]+|[ \t\r]+$', '', 'g'), '-?[0-9]+')
  AND TRY_CAST(regexp_replace(f[3], '^[ \t\r]+|[ \t\r]+$', '', 'g') AS BIGINT) IS NOT NULL
"""


def click_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The click CSV lines rejected by the validated ingest, with file name, line number
    and text, for inspection and repair."""
    raw = read_table(spark, folder, "click_lines")
    parsed = with_click_fields(raw.select("line_id", "file_name", "line_no", "line"))
    return parsed.where(~F.col("valid")).select("line_id", "file_name", "line_no", "line")


CLICK_LINE_QUARANTINE_SQL = """
SELECT line_id, file_name, line_no, line FROM click_lines
WHERE line_id NOT IN (SELECT line_id FROM (""" + CLICK_LINE_VALIDATED_INGEST_SQL + """))
"""
