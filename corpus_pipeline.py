"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, folder)`` and returns a
DataFrame that is written before the next step reads it; all but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.exact import without_duplicates
from eventlens.llm.packing import packed_sequences
from eventlens.llm.personal import redact
from eventlens.llm.quality import good_documents
from eventlens.llm.simhash import without_near_duplicates
from eventlens.sources.files import write_table
from eventlens.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality network, trained on the ``labels`` table, accepts."""
    return good_documents(docs, spark.read.parquet(table_path(folder, "labels")))


def drop_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return without_duplicates(spark, docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(spark, docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind and their
    length counted anew."""
    return redact(spark, docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of all documents, in pieces with their places in training sequences."""
    return packed_sequences(spark, docs)


STAGES = [
    ("quality", keep_good),
    ("exact duplicates", drop_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("personal data", hide_personal_data),
    ("packing", pack_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, folder), spark, name.replace(" ", "-"))
    return docs
