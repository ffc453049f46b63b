"""Near-duplicate vectors by cosine similarity."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.components import connected_components
from eventlens.sources.files import write_table
from eventlens.sources.tables import table_path

MIN_COSINE = 0.9
RECALL = 0.999
BUCKET_ROWS = 256
BLOCK_ROWS = 1_024


def tables_needed(vectors: int, min_cosine: float, recall: float) -> tuple[int, int]:
    """How many hash tables of how many hyperplanes each find a pair at ``min_cosine``
    with probability ``recall``, at about ``BUCKET_ROWS`` unrelated vectors a bucket."""
    bits = max(4, math.ceil(math.log2(max(vectors, 1) / BUCKET_ROWS)))
    same_side = 1 - math.acos(min_cosine) / math.pi
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - same_side**bits))), bits


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _near(left: np.ndarray, right: np.ndarray, min_cosine: float) -> np.ndarray:
    """Which rows of ``left`` and ``right`` have at least ``min_cosine``, in double precision."""
    lengths = np.sqrt((left**2).sum(axis=1))[:, None] * np.sqrt((right**2).sum(axis=1))
    return (left @ right.T) / lengths >= min_cosine


def _groups(linked: np.ndarray) -> np.ndarray:
    """The smallest row each row reaches in a symmetric matrix of links."""
    label = np.arange(len(linked))
    while True:
        lowest = np.minimum(label, np.where(linked, label, len(label)).min(axis=1))
        lowest = lowest[lowest]
        if (lowest == label).all():
            return label
        label = lowest


def near_vectors(
    spark: SparkSession, vectors: DataFrame, min_cosine: float = MIN_COSINE, recall: float = RECALL, seed: int = 0
) -> DataFrame:
    """Link the vectors (``vec_id``, ``embedding``) whose cosine is at least ``min_cosine``.

    Returns one row per vector: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest ``vec_id`` that links lead to) and ``kept`` (whether it
    is that one). Vectors that are null, empty, zero or hold null or non-finite numbers
    link with nothing, nor do vectors without an id; vectors of different lengths do not
    link. Repeated rows link with each other. Columns other than the two are ignored.

    Equal vectors are first merged and count with their number. Each table then groups
    vectors by the sides of random hyperplanes they lie on; vectors in one bucket are
    compared exactly. A pair of just ``min_cosine`` shares a bucket of some table with
    probability ``recall``, closer pairs more surely; no pair below it is linked. Large
    buckets are compared in blocks by many tasks, and a block passes on numbers of links
    and its connected groups, never pairs.
    """
    number = F.col("embedding").cast("array<double>")
    usable = (
        F.col("vec_id").isNotNull()
        & F.col("embedding").isNotNull()
        & ~F.exists(number, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        & F.exists(number, lambda x: x != 0)
    )
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.when(F.coalesce(usable, F.lit(False)), number).alias("vector"))
    distinct = write_table(
        rows.where("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")),
        spark,
        "distinct-vectors",
    )
    tables, bits = tables_needed(distinct.count(), min_cosine, recall)

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            ids, copies, vectors_ = batch.column(0), batch.column(1), batch.column(2)
            widths = vectors_.value_lengths().to_numpy(zero_copy_only=False)
            for width in np.unique(widths):
                at = pa.array(np.flatnonzero(widths == width))
                if width not in planes:
                    planes[width] = np.random.default_rng([seed, int(width)]).normal(size=(int(width), tables * bits))
                found = _matrix(vectors_.take(at))
                sides = (found @ planes[width] > 0).reshape(len(at), tables, bits)
                keys = sides @ (1 << np.arange(bits, dtype=np.int64))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * tables, pa.int32()), pa.array(keys.ravel()))
                size = pa.array(np.full(len(at), width, dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [ids.take(at), copies.take(at), vectors_.take(at), size, lists], ["id", "copies", "vector", "width", "keys"]
                )

    hashed = distinct.select("id", "copies", "vector").mapInArrow(
        buckets, "id long, copies long, vector array<double>, width int, keys array<long>"
    )
    hashed = write_table(hashed, spark, "hashed-vectors")
    spread = hashed.select("*", F.posexplode("keys").alias("table", "key"))
    sizes = (
        hashed.select("width", F.posexplode("keys").alias("table", "key"))
        .groupBy("width", "table", "key")
        .agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"), F.count("*").alias("n"))
        .where("n > 1")
    )
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    blocks = (
        spread.join(sizes, ["width", "table", "key"])
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("id", "copies", "vector", "keys", "width", "table", "key", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )

    def compare(group: pa.Table) -> pa.Table:
        table, low, high = (group.column(c)[0].as_py() for c in ("table", "low", "high"))
        ids, copies, block_ = (group.column(c).to_numpy() for c in ("id", "copies", "block"))
        matrix = _matrix(group.column("vector").combine_chunks())
        keys = group.column("keys").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        linked = _near(matrix, matrix, min_cosine)
        np.fill_diagonal(linked, False)
        if low != high:
            linked &= block_[:, None] != block_
        if linked.any():
            for earlier in range(table):  # a pair counts in the first table it meets in
                linked &= keys[:, earlier][:, None] != keys[:, earlier]
        some = linked.any(axis=1)
        return pa.table(
            {"id": ids[some], "links": (linked @ copies)[some].astype(np.int64), "to": _lowest_ids(ids, linked)[some]}
        )

    found = blocks.groupBy("width", "table", "key", "low", "high").applyInArrow(compare, "id long, links long, to long")
    found = write_table(found, spark, "vector-links")
    components = connected_components(spark, found.select(F.col("id").alias("a"), F.col("to").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    merged = (
        distinct.join(links, "id", "left")
        .join(components.withColumnRenamed("node", "id"), "id", "left")
        .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    return rows.join(merged, "vector", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def _lowest_ids(ids: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """For each row, the smallest id among those its links lead to."""
    order = np.argsort(ids)
    label = np.empty_like(order)
    label[order] = _groups(linked[np.ix_(order, order)])
    return ids[order][label]


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every vector in the ``embeddings`` table."""
    return near_vectors(spark, spark.read.parquet(table_path(folder, "embeddings")))
