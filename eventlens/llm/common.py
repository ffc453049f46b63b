"""Helpers shared by the document operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.sources.files import write_table
from eventlens.sources.tables import table_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FILTER_BITS = 1 << 18
FILE_ROWS_BITS = 33


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def utf8(column: pa.Array) -> Iterator[bytes]:
    """The texts of an Arrow string column as UTF-8 bytes, of which only a few are copied at
    a time; null counts as empty."""
    for at in range(0, len(column), 200):
        for text in column.slice(at, 200).cast(pa.binary()).to_pylist():
            yield text or b""


def stored(docs: DataFrame) -> DataFrame:
    """``docs`` itself if each of its rows is a row of a Parquet file, otherwise a written
    copy. Whoever numbers the same rows more than once has to number this table."""
    plan = node = docs._jdf.queryExecution().analyzed()
    while node.nodeName() in ("Project", "Filter", "SubqueryAlias"):
        node = node.children().head()
    if node.nodeName() == "LogicalRelation" and plan.deterministic():
        try:
            docs.select(docs.metadataColumn("_metadata")["row_index"]).schema
            return docs
        except AnalysisException:  # files of another format
            pass
    return write_table(docs, docs.sparkSession, "rows")


def with_numbers(docs: DataFrame, *columns: Column) -> DataFrame:
    """The given columns of ``docs`` after each row's number, ``row``.

    The number stands for the row's file and its place in it, so it also tells repeated
    rows apart, and it stays the same however the files are split among tasks.
    """
    docs = stored(docs)
    place = docs.metadataColumn("_metadata")
    path = place["file_path"].alias("__path")
    paths = sorted(r[0] for r in docs.select(path).distinct().collect())
    # An Arrow table becomes a DataFrame without Python workers, which would stay in memory.
    files = docs.sparkSession.createDataFrame(pa.table({"__path": pa.array(paths, pa.string()), "__file": pa.array(range(len(paths)), pa.int64())}))
    found = docs.select(path, place["row_index"].alias("__index"), *columns)
    number = F.shiftleft("__file", FILE_ROWS_BITS) + F.col("__index")
    return found.join(F.broadcast(files), "__path").select(number.alias("row"), *[F.col(f"`{c}`") for c in found.columns[2:]])


def numbered(docs: DataFrame, *columns: str) -> DataFrame:
    """The named columns of ``docs`` after each row's number, as ``with_numbers`` gives it."""
    types = {"doc_id": "long", "text": "string"}
    return with_numbers(docs, *[F.col(c).cast(types[c]).alias(c) for c in columns])


def without_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose numbers are in ``dropped`` (column ``row``).

    Only rows that a small filter over ``dropped`` lets through are shuffled; all other
    texts stay where they are.
    """
    rows = with_numbers(docs, F.struct("*").alias("__kept"))
    filled = key_filter(dropped, "row")
    suspect = filled.may_hold(F.col("row"))
    left = rows.where(suspect).join(dropped.select("row"), "row", "left_anti")
    return rows.where(~suspect).select("__kept.*").union(left.select("__kept.*"))


def held_out(doc_id: Column, folds: int) -> Column:
    """Whether a document belongs to the fold kept out of learning: crc32 of its id as
    text, modulo ``folds``, is 1. A row without an id is held out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == 1, F.lit(True))


def key_filter(keys: DataFrame, *columns: str) -> "KeyFilter":
    """Summarise the keys in ``columns`` as a Bloom filter of ``FILTER_BITS`` bits.

    Only the filter's words (4,096 numbers at most, whatever the input) reach the driver.
    """
    bit = F.pmod(F.xxhash64(*columns), F.lit(FILTER_BITS))
    words = (
        keys.select(bit.alias("bit"))
        .groupBy((F.shiftright("bit", 6)).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits"))
    )
    return KeyFilter({r["word"]: r["bits"] for r in words.collect()})


class KeyFilter:
    """Tells which rows may hold one of the summarised keys. It never misses a key; it
    lets some other rows through, more of them the fuller it is."""

    def __init__(self, words: dict[int, int]):
        self._words = F.split(
            F.lit(",".join(str(words.get(i, 0)) for i in range(FILTER_BITS // 64))), ","
        ).cast("array<bigint>")
        self.empty = not words

    def may_hold(self, *columns: Column) -> Column:
        return self.may_hold_hash(F.xxhash64(*columns))

    def may_hold_hash(self, key_hash: Column) -> Column:
        bit = F.pmod(key_hash, F.lit(FILTER_BITS))
        word = F.get(self._words, F.shiftright(bit, 6).cast("int"))
        return F.call_function("bit_get", word, F.pmod(bit, F.lit(64)).cast("int")) == 1
