"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.common import documents, numbered, stored, utf8, without_rows
from eventlens.llm.components import connected_components
from eventlens.sources.files import write_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SMALL_BUCKET = 64
_BLOCK = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text: A-Z in lower case, words split at ASCII white space, each
    shingle hashed with XXH64 (seed 42). A bit is 1 if it is set in over half of the
    hashes. Texts of fewer words are one shingle; a text without words gives 0."""
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), _BLOCK):
        part = hashes[at : at + _BLOCK]
        ones += np.unpackbits(part.view(np.uint8).reshape(len(part), 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``row`` (its number), ``doc_id`` and ``fingerprint`` (the 64 bits as a signed long)
    of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text, shingle_words) for text in utf8(batch.column(2))]
            columns = [batch.column(0), batch.column(1), pa.array(prints, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "fingerprint"])

    return numbered(docs, "doc_id", "text").mapInArrow(run, "row long, doc_id long, fingerprint long")


def fingerprint_links(prints: DataFrame, max_distance: int = MAX_DISTANCE, small_bucket: int = SMALL_BUCKET) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within ``max_distance`` (1 or 2)
    bits of each other. ``prints`` holds distinct values in column ``fingerprint``.

    The 64 bits form a ring of ``2 * max_distance + 1`` segments. If two fingerprints
    differ in at most ``max_distance`` bits, then from some segment on, every chain of
    ``n`` consecutive segments differs in at most ``n``'s share of these bits. The first
    two segments of such a chain have a share below one bit and are equal, so they serve
    as a key; the longer chains discard candidates before all bits are compared.

    Keys that more than ``small_bucket`` fingerprints share are not compared pairwise.
    Their fingerprints meet at the values one bit away instead: two of them within two
    bits always share such a value, and at most 65 meet at one. No link is lost.
    """
    if max_distance not in (1, 2):
        raise ValueError("max_distance must be 1 or 2")
    segments = 2 * max_distance + 1
    starts = [round(64 * i / segments) for i in range(segments)]
    turned = F.array(*[_turn(F.col("fingerprint"), s) for s in starts])
    ends = [[(starts[(i + n) % segments] - s) % 64 or 64 for n in range(1, segments + 1)] for i, s in enumerate(starts)]
    keys = prints.select("fingerprint", F.posexplode(turned).alias("segment", "turned")).select(
        "fingerprint",
        "segment",
        F.col("turned").bitwiseAND(_pick(F.col("segment"), [_mask(e[1]) for e in ends])).alias("key"),
    )
    shared = keys.groupBy("segment", "key").agg(F.count("*").alias("n")).where("n > 1")
    keys = keys.join(shared, ["segment", "key"])

    bucket = keys.where(F.col("n") <= small_bucket).groupBy("segment", "key").agg(F.collect_list("fingerprint").alias("all"))
    pairs = bucket.select("segment", "all", F.explode("all").alias("a")).select("segment", "a", F.explode("all").alias("b"))
    differing = F.col("a").bitwiseXOR(F.col("b"))
    near = (F.col("a") < F.col("b")) & (F.bit_count(differing) <= max_distance)
    for n in range(3, segments):  # chains of three and more segments, before the count of all bits
        share = n * max_distance // segments
        chain = F.element_at(
            F.array(*[F.bit_count(_turn(differing, s).bitwiseAND(F.lit(_mask(e[n - 1])))) for s, e in zip(starts, ends)]),
            F.col("segment") + 1,
        )
        near = (chain <= share) & near
    pairs = pairs.where(near).select("a", "b")

    crowded = keys.where(F.col("n") > small_bucket).select("fingerprint").distinct()
    meeting = (
        crowded.select("fingerprint", F.explode(_meeting_points(max_distance)).alias("point"))
        .groupBy("point")
        .agg(F.collect_list("fingerprint").alias("all"))
        .where(F.size("all") > 1)
        .select(F.array_min("all").alias("a"), F.explode("all").alias("b"))
        .where("a <> b")
    )
    return pairs.union(meeting).distinct()


def _mask(bits: int) -> int:
    """The lowest ``bits`` of 64 set, as a signed long."""
    return -1 if bits == 64 else (1 << bits) - 1


def _turn(value: Column, by: int) -> Column:
    """Rotate 64 bits right."""
    return value if by == 0 else F.shiftrightunsigned(value, by).bitwiseOR(F.shiftleft(value, 64 - by))


def _pick(index: Column, values: list[int]) -> Column:
    return F.element_at(F.array(*[F.lit(v).cast("long") for v in values]), index + 1)


def _meeting_points(max_distance: int) -> Column:
    """Values that two fingerprints share exactly if they are within ``max_distance``."""
    if max_distance == 1:  # the value with one bit cleared, and which bit
        return F.expr("transform(sequence(0, 63), i -> named_struct('bit', i, 'value', fingerprint & ~shiftleft(1L, i)))")
    return F.expr(
        "concat(array(fingerprint), transform(sequence(0, 63), i -> fingerprint ^ shiftleft(1L, i)))"
    )


def near_duplicate_groups(
    spark: SparkSession, docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long), ``component_id`` and ``kept`` of every row of
    ``docs``, with the row's number (``row``, see ``common.numbered``).

    Fingerprints within ``max_distance`` bits are linked; ``component_id`` is the smallest
    ``doc_id`` that links lead to, the row's own included, and the row that holds it is
    ``kept``. Texts without words (null, empty, only white space) have fingerprint 0 and
    are linked like any other. Rows without a ``doc_id`` take part, but are kept (with a
    null ``component_id``) only where no row of their component has one. Of repeated rows
    one is kept. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    rows = write_table(fingerprints(docs, shingle_words), spark, "fingerprints")
    first = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row")).alias("first")
    distinct = write_table(rows.groupBy("fingerprint").agg(first), spark, "distinct-fingerprints")
    found = connected_components(spark, fingerprint_links(distinct.select("fingerprint"), max_distance))
    rooted = distinct.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("root")
    )
    firsts = rooted.groupBy("root").agg(F.min("first").alias("keeper"))
    return rows.join(rooted.join(firsts, "root").select("fingerprint", "keeper"), "fingerprint").select(
        "row", "doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id"), (F.col("row") == F.col("keeper.row")).alias("kept")
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """The rows of ``docs`` that ``near_duplicate_groups`` keeps: one of each group."""
    docs = stored(docs)
    groups = near_duplicate_groups(spark, docs, shingle_words, max_distance)
    return without_rows(docs, write_table(groups.where("not kept").select("row"), spark, "near-duplicates"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, with its fingerprint in hex."""
    return near_duplicate_groups(spark, documents(spark, folder)).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
