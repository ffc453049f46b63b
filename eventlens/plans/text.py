"""Word counts over ``text_lines`` (``line_id``, ``line``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.tokens import line_tokens
from eventlens.operators.prefix import prefix_aggregate
from eventlens.sources.tables import read_table, stream_table
from eventlens.streaming.runner import BatchParts, KeyedTable, StreamRun, run_batches


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "text_lines")


def word_count(lines: DataFrame, col: str = "line") -> DataFrame:
    """Occurrences of every token over all lines (``word``, ``cnt``)."""
    words = lines.select(F.explode(line_tokens(F.col(col))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def batch_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count every word over all text lines."""
    return word_count(text_lines(spark, folder).select("line"))


_TOKENS = """
WITH t AS (SELECT line_id, line, rtrim(line, ' ') AS s FROM text_lines),
k AS (SELECT line_id, unnest(CASE WHEN length(line) > 0 AND length(s) = 0 THEN []::VARCHAR[]
                                  ELSE string_split(s, ' ') END) AS word,
             generate_subscripts(CASE WHEN length(line) > 0 AND length(s) = 0 THEN []::VARCHAR[]
                                      ELSE string_split(s, ' ') END, 1) - 1 AS position FROM t)
"""

BATCH_WORD_COUNT_SQL = _TOKENS + "SELECT word, count(*) AS cnt FROM k GROUP BY word"


def word_occurrences(lines: DataFrame) -> DataFrame:
    """One row per token occurrence: ``line_id``, 0-based ``position`` and ``word``."""
    return lines.select("line_id", F.posexplode(line_tokens(F.col("line"))).alias("position", "word")).withColumn(
        "position", F.col("position").cast("int")
    )


def streaming_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """For each word occurrence in (line, position) order, how often the word has
    occurred so far. Frequent words are spread over ranges of lines."""
    lines = text_lines(spark, folder)
    occ = word_occurrences(lines)
    out = prefix_aggregate(occ, ["word"], ["line_id", "position"], {"running_count": ("count", F.lit(1))})
    return out.select("line_id", "position", "word", "running_count")


STREAMING_WORD_COUNT_SQL = _TOKENS + """
SELECT line_id, CAST(position AS INTEGER) AS position, word,
       count(*) OVER (PARTITION BY word ORDER BY line_id, position ROWS UNBOUNDED PRECEDING) AS running_count FROM k
"""


def streaming_word_count_stream(spark: SparkSession, folder: str, run=None) -> DataFrame:
    """The running word count computed as a stream over the text lines.

    Each micro-batch counts its own occurrences with the parallel running-count plan and
    adds, per word, the count of all earlier micro-batches, read from a versioned table
    of word counts; the batch's rows and the new counts are written under the batch id,
    so a replayed batch rewrites the same files and a restarted job continues the
    counts. Returns the written output.
    """
    run = run or StreamRun(spark, "streaming-word-count")
    counts = KeyedTable(spark, os.path.join(run.root, "word-counts"), ["word"])
    schema = "line_id long, position int, word string, running_count long"

    def apply(batch: DataFrame, batch_id: int) -> None:
        occ = word_occurrences(batch)
        counted = prefix_aggregate(occ, ["word"], ["line_id", "position"], {"__n": ("count", F.lit(1))})
        prev = counts.before(batch_id)
        running = F.col("__n")
        if prev is not None:
            counted = counted.join(prev.withColumnRenamed("cnt", "__prev"), on="word", how="left")
            running = running + F.coalesce(F.col("__prev"), F.lit(0))
        path = os.path.join(run.output, f"batch={batch_id}")
        counted.select("line_id", "position", "word", running.alias("running_count")).write.mode(
            "overwrite").parquet(path)
        written = spark.read.parquet(path)
        counts.apply(written.groupBy("word").agg(F.max("running_count").alias("cnt")), batch_id)

    run_batches(stream_table(spark, folder, "text_lines"), run, apply)
    return spark.read.schema(schema).parquet(run.output).select("line_id", "position", "word", "running_count")


# A word's occurrences in one micro-batch are numbered in blocks of this many rows.
NUMBERED_AT_ONCE = 65_536


def number_words(lines: DataFrame, run: StreamRun) -> DataFrame:
    """Every word that a stream of ``line`` texts brings, numbered by how often it has
    arrived so far (``word``, ``running_count``).

    The stream can come from a socket, a topic or files, in any order. A micro-batch adds its
    number of each word to a table of counts; the new numbers follow from the counts alone,
    without sorting, and those of a frequent word are written by several tasks. Counts and
    results belong to ``run``: a stopped job continues them, and repeats no number.
    """
    spark = lines.sparkSession
    counts = KeyedTable(spark, os.path.join(run.root, "counts"), ["word"])
    numbered = BatchParts(spark, run.output)

    def add(batch: DataFrame, batch_id: int) -> None:
        fresh = word_count(batch).withColumnRenamed("cnt", "added")
        known = counts.before(batch_id)
        before = F.lit(0).cast("long")
        if known is not None:
            fresh = fresh.join(known.select("word", F.col("upto").alias("before")), "word", "left")
            before = F.coalesce("before", before)
        counts.apply(fresh.select("word", "added", (before + F.col("added")).alias("upto")), batch_id)
        new = counts.changes.read(batch_id, batch_id)
        blocks = new.select(
            "word", "upto", F.explode(F.sequence(F.col("upto") - F.col("added") + 1, "upto", F.lit(NUMBERED_AT_ONCE).cast("long"))).alias("start")
        ).repartition("word", "start")
        last = F.least(F.col("start") + (NUMBERED_AT_ONCE - 1), "upto")
        numbered.write(blocks.select("word", F.explode(F.sequence("start", last)).alias("running_count")), batch_id)

    run_batches(lines, run, add)
    found = numbered.read()
    return spark.createDataFrame([], "word string, running_count long") if found is None else found.drop("batch")


def streaming_word_count_live(spark: SparkSession, folder: str, run: StreamRun | None = None) -> DataFrame:
    """The running count of each word over lines that arrive in any order."""
    return number_words(stream_table(spark, folder, "text_lines").select("line"), run or StreamRun(spark, "live-words"))


STREAMING_WORD_COUNT_LIVE_SQL = _TOKENS + """
SELECT word, row_number() OVER (PARTITION BY word) AS running_count FROM k
"""
