"""Vector compression with product codes.

A vector is cut into equal parts, and each part is replaced by the number of the nearest
entry in that part's codebook. The codebooks are learned from all vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.sources.files import write_table
from eventlens.sources.tables import table_path

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
# Up to this size, scaled components and their squared distances are exact in doubles.
LARGEST = float(1 << 12)
BLOCK_ROWS = 1024
# What a vector remembers between rounds: for each part its entry, a lower bound on the
# distance to every other entry, and the round in which that bound was measured.
STATE = "codes binary, bounds binary, stamps binary"


def usable_vectors(vectors: DataFrame, parts: int = PARTS) -> DataFrame:
    """The rows of ``vectors`` (``vec_id``, ``embedding``, ``label``) that can be coded.

    Rows whose vector is null, empty or holds null or non-finite components are left out,
    and so are those whose length differs from that of the first vector by ``vec_id``.
    A length that ``parts`` does not divide, or a component beyond ``LARGEST``, stops the job.
    """
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long"), x.cast("array<double>").alias("embedding"), "label")
    rows = rows.where(x.isNotNull() & (F.size(x) > 0) & finite)
    first = rows.select("vec_id", F.size(x).alias("n")).orderBy("vec_id", "n").head()
    if first is None:
        return rows
    if first["n"] % parts:
        raise ValueError(f"vectors of {first['n']} components cannot be cut into {parts} equal parts")
    large = F.exists(x, lambda v: F.abs(v) > LARGEST)
    message = F.lit(f"a vector component is beyond {LARGEST:g}")
    return rows.where(F.size(x) == first["n"]).withColumn("embedding", F.when(large, F.raise_error(message)).otherwise(x))


def scaled_parts(vectors: pa.Array, parts: int) -> np.ndarray:
    """The vectors as whole numbers (in doubles), by row, part and position in the part."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.floor(flat * SCALE).reshape(len(vectors), parts, -1)


def nearest(x: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For points ``x`` of one part: the nearest entry of ``book``, the lowest on ties, and
    the distance to the nearest of all other entries (infinite if there is none)."""
    squares = (x**2).sum(1)[:, None] - 2 * (x @ book.T) + (book**2).sum(1)
    code = squares.argmin(1)
    squares[np.arange(len(x)), code] = np.inf
    return code, np.sqrt(squares.min(1))


def assign(x: np.ndarray, history: list[np.ndarray], codes: np.ndarray, bounds: np.ndarray, stamps: np.ndarray) -> int:
    """Bring ``codes`` up to date with the newest codebooks, ``history[-1]``, in place.

    ``bounds[i, p]`` was true for the codebooks of round ``stamps[i, p]``. Since then each
    entry has moved by the length of the difference between its place now and its place
    then. That is never more than the lengths of its single moves added up, so the bound
    less the largest such difference still holds and is the tightest of its kind. Only
    points whose own entry is not clearly nearer than this are compared with all entries.
    Returns how many were.
    """
    now, scanned = history[-1], 0
    for part in range(x.shape[1]):
        moved = np.array([np.sqrt(((now[part] - then[part]) ** 2).sum(1)).max() for then in history])
        own = np.sqrt(((x[:, part] - now[part][codes[:, part]]) ** 2).sum(1))
        left = bounds[:, part] - moved[stamps[:, part]]
        again = np.flatnonzero(~(own < left * (1 - 1e-12) - 1e-9))
        if len(again):
            codes[again, part], bounds[again, part] = nearest(x[again, part], now[part])
            stamps[again, part] = len(history) - 1
            scanned += len(again)
    return scanned


def coded(rows: DataFrame, history: list[np.ndarray]) -> DataFrame:
    """``rows`` with their state (see ``STATE``) for the newest codebooks and ``error``, the
    squared distance to the chosen entries over all parts."""
    parts = len(history[0])
    known = "codes" in rows.columns
    shared = rows.sparkSession.sparkContext.broadcast(history)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = shared.value
        for whole in batches:
            for at in range(0, len(whole), BLOCK_ROWS):
                batch = whole.slice(at, BLOCK_ROWS)
                x = scaled_parts(batch["embedding"], parts)
                shape = x.shape[:2]
                if known:
                    codes, bounds, stamps = (
                        np.frombuffer(b"".join(batch[name].to_pylist()), kind).reshape(shape).copy()
                        for name, kind in (("codes", np.uint8), ("bounds", np.float64), ("stamps", np.uint8))
                    )
                else:  # nothing is known yet, so every point is compared with every entry
                    codes, bounds, stamps = np.zeros(shape, np.uint8), np.zeros(shape), np.zeros(shape, np.uint8)
                assign(x, books, codes, bounds, stamps)
                chosen = books[-1][np.arange(parts), codes]
                error = ((x - chosen) ** 2).sum((1, 2)).astype(np.int64)
                state = [pa.array([row.tobytes() for row in part], pa.binary()) for part in (codes, bounds, stamps)]
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"], batch["embedding"], batch["label"], *state, pa.array(error)],
                    ["vec_id", "embedding", "label", "codes", "bounds", "stamps", "error"],
                )

    label = rows.schema["label"].dataType.simpleString()
    return rows.mapInArrow(run, f"vec_id long, embedding array<double>, label {label}, {STATE}, error long")


def moved_books(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after every used entry has moved to the floor of the mean of its points.

    Each task adds up its own points; only one number for each component of each entry, and
    its count, reaches the driver.
    """
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for whole in batches:
            for at in range(0, len(whole), BLOCK_ROWS):
                batch = whole.slice(at, BLOCK_ROWS)
                x = scaled_parts(batch["embedding"], parts)
                codes = np.frombuffer(b"".join(batch["codes"].to_pylist()), np.uint8).reshape(-1, parts)
                for part in range(parts):
                    held = (codes[:, part] == np.arange(entries)[:, None]).astype(np.float64)
                    sums[part, :, :-1] += (held @ x[:, part]).astype(np.int64)
                    sums[part, :, -1] += held.sum(1).astype(np.int64)
        found = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(sums.ravel()[found])], ["slot", "total"])

    totals = rows.select("embedding", "codes").mapInArrow(run, "slot long, total long").groupBy("slot").agg(F.sum("total").alias("total"))
    sums = np.zeros(parts * entries * (width + 1), np.int64)
    for row in totals.collect():
        sums[row["slot"]] = row["total"]
    sums = sums.reshape(parts, entries, width + 1)
    counts = sums[:, :, -1:]
    return np.where(counts > 0, sums[:, :, :-1] // np.maximum(counts, 1), books)


def compress(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, np.ndarray]:
    """Learn codebooks from ``vectors`` and code every vector with them.

    Returns a written table with ``vec_id``, ``label``, ``codes`` (one byte for each part)
    and ``error`` (squared distance of the scaled vector to its code), and the codebooks:
    whole numbers by part, entry and position. Components are scaled by ``SCALE`` and
    rounded down. The codebooks start as the parts of the ``entries`` vectors with the
    smallest ``vec_id``; with fewer vectors they are smaller. Each round moves every entry
    to the mean of the points nearest to it.

    Repeated rows and equal ids count as often as they occur; see ``usable_vectors`` for
    rows that are left out. A table without usable vectors gives an empty result. Columns
    other than the three named are ignored.
    """
    if entries > 256 or rounds > 255:
        raise ValueError("codes and round numbers take one byte each")
    spark = vectors.sparkSession
    rows = usable_vectors(vectors, parts)
    first = rows.select("embedding", "vec_id").orderBy("vec_id", "embedding").limit(entries).toArrow()
    if not first.num_rows:
        empty = rows.select("vec_id", "label", F.lit(b"").alias("codes"), F.lit(0).cast("long").alias("error"))
        return empty, np.zeros((parts, 0, 0), np.int64)
    history = [scaled_parts(first["embedding"].combine_chunks(), parts).transpose(1, 0, 2)]
    for _ in range(rounds):
        rows = write_table(coded(rows, history), spark, "vector-codes")
        history.append(moved_books(rows, history[-1]).astype(np.float64))
    rows = coded(rows, history).select("vec_id", "label", "codes", "error")
    return write_table(rows, spark, "vector-codes"), history[-1].astype(np.int64)


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every usable embedding, its error and the error of all vectors with its
    label, with a checksum of the codebooks."""
    rows, books = compress(spark.read.parquet(table_path(folder, "embeddings")))
    by_label = rows.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return rows.join(by_label, F.col("label").eqNullSafe(F.col("same_label"))).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
