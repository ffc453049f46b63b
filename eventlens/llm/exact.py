"""Exact duplicate documents by progressive refinement."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from eventlens.llm.common import LOWER, UPPER, documents, key_filter, stored, utf8, with_numbers, without_rows
from eventlens.sources.files import write_table

PREFIX_CHARS = 64


@F.arrow_udf(StringType())
def normalised_sha256(texts: pa.Array) -> pa.Array:
    """SHA-256, in lower-case hex, of each text in UTF-8 with A-Z in lower case."""
    return pa.array([hashlib.sha256(text.lower()).hexdigest() for text in utf8(texts)], pa.string())


# As a function that has to run once for each row, it is not repeated for a filter on its result.
normalised_sha256 = normalised_sha256.asNondeterministic()


def duplicate_groups(spark: SparkSession, docs: DataFrame, prefix_chars: int = PREFIX_CHARS) -> DataFrame:
    """The groups of equal texts in ``docs``: every row with its ``text``, ``doc_id``,
    ``keep_id``, ``group_size`` and ``kept``, and its number ``row``.

    Texts are equal when they are identical after lower-casing A-Z; null counts as empty.
    Of equal texts the row with the largest ``doc_id`` stays; rows without one stay only
    if none of the group has one (``keep_id`` is then null). Of repeated rows one stays.
    Columns other than ``doc_id`` and ``text`` are ignored.

    Rows are first grouped by length, those left by length and a hash of the first
    ``prefix_chars`` characters, and only texts that still have company are read in full
    and hashed. All other texts stay where they are.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = with_numbers(
        docs,
        F.col("doc_id").cast("long").alias("doc_id"),
        text.alias("text"),
        F.octet_length(text).alias("length"),
    )
    prefix = F.xxhash64(F.translate(F.substring("text", 1, prefix_chars), UPPER, LOWER)).alias("prefix")

    lengths = key_filter(rows.groupBy("length").count().where("count > 1"), "length")
    starts = (
        rows.where(lengths.may_hold(F.col("length"))).select("length", prefix).groupBy("length", "prefix").count().where("count > 1")
    )
    shared = key_filter(starts, "length", "prefix")
    begun = rows.withColumn("prefix", prefix)
    suspect = shared.may_hold(F.col("length"), F.col("prefix"))

    alone = begun.where(~suspect).select(
        "row", "doc_id", "text", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept")
    )
    read = begun.where(suspect).withColumn("content", normalised_sha256("text"))
    groups = write_table(
        read.groupBy("content").agg(F.max(F.struct("doc_id", "row")).alias("keeper"), F.count("*").alias("group_size")),
        spark,
        "equal-texts",
    )
    found = read.join(groups, "content").select(
        "row",
        "doc_id",
        "text",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keeper.row")).alias("kept"),
    )
    return alone.union(found)


def without_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``duplicate_groups`` keeps: one of each group of equal texts."""
    docs = stored(docs)
    dropped = duplicate_groups(spark, docs).where("not kept").select("row")
    return without_rows(docs, write_table(dropped, spark, "duplicates"))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which document of its group of equal texts stays."""
    return duplicate_groups(spark, documents(spark, folder)).select(
        "doc_id", "keep_id", "group_size", "kept", normalised_sha256("text").alias("text_sha256")
    )
