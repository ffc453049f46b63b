"""Ranked lexical search: the best matching documents for each of a set of items.

The index is split by term: each owner holds the postings of its own terms. A bundle of
items visits the owners one after another and takes along, for every block of documents,
the scores gathered so far, so each owner only adds what its terms contribute.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventlens.llm.common import documents, utf8
from eventlens.sources.files import write_table
from eventlens.sources.tables import table_path

BEST = 10
OWNERS = 3
BLOCK_DOCUMENTS = 4096
BUNDLE_ITEMS = 1000
NO_ID = (1 << 63) - 1
# Bytes of terms: digits, letters (A-Z in lower case) and everything beyond ASCII. All
# other bytes part terms.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()

POSTINGS = "owner int, block long, docs long, terms long, term array<int>, place array<int>, times array<int>, length array<long>, ids array<long>"
SCORES = "block long, pair array<long>, score array<long>, ids array<long>"
INTS = pa.list_(pa.int32())
LONGS = pa.list_(pa.int64())


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text in their order: runs of digits, letters and characters
    beyond ASCII, with A-Z in lower case."""
    return text.translate(TERM_BYTES).split()


def postings(docs: DataFrame, vocabulary: dict[bytes, int], owners: int = OWNERS) -> DataFrame:
    """Where the terms of ``vocabulary`` occur in ``docs``, for each block of documents and
    each owner of terms (a term's number modulo ``owners``).

    A posting is the number of a ``term``, the ``place`` of a document in its block, how
    many ``times`` the term occurs in it and the document's ``length`` in terms. The row of
    owner 0 also tells how many ``docs`` of the block have terms, and how many ``terms``.
    Blocks are numbered by task, so the result has to be written before it is used.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = shared.value
        for whole in batches:
            for at in range(0, len(whole), BLOCK_DOCUMENTS):
                batch = whole.slice(at, BLOCK_DOCUMENTS)
                found: list[tuple[int, int, int, int]] = []
                filled = total = 0
                for place, text in enumerate(utf8(batch["text"])):
                    words = terms(text)
                    filled, total = filled + bool(words), total + len(words)
                    known = Counter(map(numbers.get, words))
                    known.pop(None, None)
                    found += [(term, place, times, len(words)) for term, times in known.items()]
                table = np.array(found, dtype=np.int64).reshape(-1, 4)
                table = table[np.argsort(table[:, 0], kind="stable")]
                ids = batch["doc_id"].fill_null(NO_ID).to_pylist()
                block = batch["first"][0].as_py()
                for owner in range(owners):
                    own = table[table[:, 0] % owners == owner].T
                    counts = (filled, total) if owner == 0 else (0, 0)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([owner], pa.int32()),
                            pa.array([block], pa.int64()),
                            *(pa.array([n], pa.int64()) for n in counts),
                            *(pa.array([column], INTS) for column in own[:3]),
                            pa.array([own[3]], LONGS),
                            pa.array([ids if owner == 0 else []], LONGS),
                        ],
                        ["owner", "block", "docs", "terms", "term", "place", "times", "length", "ids"],
                    )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.monotonically_increasing_id().alias("first"))
    return rows.mapInArrow(run, POSTINGS)


def _flat(table: pa.Table, column: str) -> np.ndarray:
    """The numbers in all lists of ``column``, one list after the other."""
    return table[column].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.int64)


def visit_owner(
    index: DataFrame, scores: DataFrame, wanted: dict[int, list[tuple[int, int]]], n_items: int, n_docs: int, n_terms: int, best: int = 0
) -> DataFrame:
    """``scores`` after a visit to one owner: each block of documents meets the owner's
    postings for it (``index``), and what they contribute is added.

    ``wanted`` gives for each term number the items that hold it, with its weight times its
    occurrences there. Scores are carried only for pairs of a document and an item that
    share a term (``pair`` is place times ``n_items`` plus item). With ``best``, this is the
    last visit: only the ``best`` documents of each block for each item are returned, as
    ``item``, ``doc_id`` and ``score``.
    """
    sought = {term: tuple(np.array(items, dtype=np.int64).T) for term, items in wanted.items()}
    shared = index.sparkSession.sparkContext.broadcast(sought)

    def visit(carried: pa.Table, held: pa.Table) -> pa.Table:
        ids = _flat(carried, "ids")
        dense = np.zeros((len(ids), n_items), np.int64)
        dense.ravel()[_flat(carried, "pair")] = _flat(carried, "score")
        if held.num_rows:
            term, place, times, length = (_flat(held, column) for column in ("term", "place", "times", "length"))
            share = 1_000_000_000 * times // (1000 * times + 8 * (25 + 75 * length * n_docs // max(n_terms, 1)))
            cuts = np.flatnonzero(np.diff(term, prepend=-1, append=-1))
            for start, stop in zip(cuts[:-1], cuts[1:]):
                items, weights = shared.value[int(term[start])]
                dense[place[start:stop, None], items] += share[start:stop, None] * weights
        pair = np.flatnonzero(dense)
        score = dense.ravel()[pair]
        if not best:
            lists = [pa.array([numbers], LONGS) for numbers in (pair, score, ids)]
            return pa.Table.from_arrays([carried["block"], *lists], ["block", "pair", "score", "ids"])
        place, item = np.divmod(pair, n_items)
        order = np.lexsort((ids[place], -score, item))
        order = order[np.arange(len(order)) - np.searchsorted(item[order], item[order]) < best]
        return pa.Table.from_arrays([pa.array(column[order]) for column in (item, ids[place], score)], ["item", "doc_id", "score"])

    schema = "item long, doc_id long, score long" if best else SCORES
    return scores.groupBy("block").cogroup(index.groupBy("block")).applyInArrow(visit, schema)


def rank_bundle(docs: DataFrame, items: list[tuple[int | None, Counter]], best: int = BEST, owners: int = OWNERS) -> DataFrame:
    """``rank`` for one bundle of items, given as id and counted terms."""
    spark = docs.sparkSession
    vocabulary = {term: i for i, term in enumerate(sorted({t for _, counted in items for t in counted}))}
    index = write_table(postings(docs, vocabulary, owners), spark, "postings")
    n_docs, n_terms = index.agg(F.sum("docs"), F.sum("terms")).head()
    held = index.select(F.explode("term").alias("term")).groupBy("term").count().collect()
    weight = {r["term"]: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * r["count"] + 1))) for r in held}
    wanted: list[dict[int, list[tuple[int, int]]]] = [defaultdict(list) for _ in range(owners)]
    for item, (_, counted) in enumerate(items):
        for term, times in counted.items():
            number = vocabulary[term]
            if number in weight:
                wanted[number % owners][number].append((item, weight[number] * times))
    nothing = F.array().cast("array<long>")
    scores = index.where("owner = 0").select("block", nothing.alias("pair"), nothing.alias("score"), "ids")
    for owner in range(owners):
        own = index.where(F.col("owner") == owner).select("block", "term", "place", "times", "length")
        scores = visit_owner(own, scores, wanted[owner], len(items), n_docs, n_terms, best if owner == owners - 1 else 0)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    names = spark.createDataFrame([(i, name) for i, (name, _) in enumerate(items)], "item long, item_id long")
    doc_id = F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id")
    return ranked.join(names, "item").select("item_id", "rank", doc_id, "score")


def rank(docs: DataFrame, items: DataFrame, best: int = BEST, bundle_items: int = BUNDLE_ITEMS) -> DataFrame:
    """The ``best`` documents for each of ``items`` (``item_id``, ``text``): ``item_id``,
    ``rank`` from 1, ``doc_id`` and ``score``, a whole number.

    A document scores for every term it shares with the item: more for terms that few
    documents hold and for terms frequent in it, less if it is long. Only scores above 0
    count; equal ones go by ascending ``doc_id``, and documents without an id come last.
    A null or empty text has no terms. Each row of ``items`` is an item of its own, and each
    row of ``docs`` a document, repeated ones included. Other columns are ignored. Without
    documents or items the result is empty.

    Items are taken in bundles of ``bundle_items``, each with one pass over ``docs``; only
    one bundle and its terms are in memory at a time.
    """
    spark = docs.sparkSession
    results: list[DataFrame] = []
    bundle: list[tuple[int | None, Counter]] = []
    rows = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).toLocalIterator()
    for item_id, text in rows:
        bundle.append((item_id, Counter(terms((text or "").encode()))))
        if len(bundle) == bundle_items:
            results.append(write_table(rank_bundle(docs, bundle, best), spark, "ranked"))
            bundle = []
    if bundle or not results:
        results.append(rank_bundle(docs, bundle, best))
    return reduce(DataFrame.union, results)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank(documents(spark, folder), spark.read.parquet(table_path(folder, "benchmark")))
