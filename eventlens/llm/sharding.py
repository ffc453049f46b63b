"""Uniform shuffle of a table into shards of exact sizes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventlens.llm.common import documents, stored, with_numbers

BLOCK_ROWS = 16_384
# Rows of one file that are dealt together, a power of two; a task holds one number for each.
SOURCE_ROWS = 1 << 20
# numpy's hypergeometric draws take populations below this.
NUMPY_PLACES = 10**9


def draw_from_two(rng: np.random.Generator, here: int, there: int, taken: int) -> int:
    """How many of ``taken`` places drawn without replacement lie ``here``, not ``there``.

    numpy draws this below ``NUMPY_PLACES``. Larger numbers are halved until they are: with all
    places in random order, the middle one of those here comes after a beta-distributed share
    of the others, and only the side on which the draw ends has to be looked at further.
    """
    found = 0
    while here and taken and here + there >= NUMPY_PLACES:
        middle = (here + 1) // 2
        others = int(rng.binomial(there, rng.beta(middle, here + 1 - middle)))
        if middle + others <= taken:
            found += middle
            here, there, taken = here - middle, there - others, taken - middle - others
        else:
            # The draw ends before the middle one.
            here, there = middle - 1, others
    return found + (int(rng.hypergeometric(here, there, taken)) if here and taken else 0)


def split_draw(rng: np.random.Generator, free: np.ndarray, taken: int) -> np.ndarray:
    """How many of each block's ``free`` places ``taken`` rows get when every choice of
    places is equally likely (a multivariate hypergeometric draw)."""
    if free.sum() < NUMPY_PLACES:
        return rng.multivariate_hypergeometric(free, taken, method="marginals")
    if len(free) == 1:
        return np.array([taken])
    middle = len(free) // 2
    left = draw_from_two(rng, int(free[:middle].sum()), int(free[middle:].sum()), taken)
    return np.concatenate((split_draw(rng, free[:middle], left), split_draw(rng, free[middle:], taken - left)))


def source_row(counts: np.ndarray, sizes: np.ndarray, source: int, seed: int) -> np.ndarray:
    """Row ``source`` of the communication matrix: how many of this source's rows go to
    each block.

    The matrix has the sources' row ``counts`` as row sums and the block ``sizes`` as
    column sums. It is never built: the sources are halved again and again, each halving
    splits the free places between the halves with a draw seeded by its position, and a
    source follows only the halvings on its own way. All sources thus agree on one matrix.
    """
    low, high, free = 0, len(counts), sizes.astype(np.int64)
    while high - low > 1:
        middle = (low + high) // 2
        left = split_draw(np.random.default_rng([seed, low, high]), free, int(counts[low:middle].sum()))
        low, high, free = (low, middle, left) if source < middle else (middle, high, free - left)
    return free


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``rows`` with two more columns: ``shard`` (from 0) and ``slot`` (the place in it,
    gapless from 0). Every order of the rows over all slots is equally likely, and shard
    sizes differ by one row at most.

    Shards consist of blocks of up to ``block_rows`` rows. Rows come from sources, each a
    stretch of up to ``SOURCE_ROWS`` rows of one file. A source draws how many of its rows go
    to which block, permutes its rows to choose them, and sends them; each block then
    permutes what it received. As block sizes are known beforehand, a row's slot needs no
    count over a whole shard. A row's source and its place there do not depend on how
    files are split among tasks, so executors may be lost or join at any time.

    Values are never looked at, so nulls, ties and repeated rows are dealt like any other.
    Columns of ``rows`` named ``shard`` or ``slot`` are replaced. An empty table gives an
    empty result.
    """
    rows = stored(rows.drop("shard", "slot"))
    number = with_numbers(rows, F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("kept"))
    source, place = F.floor(F.col("row") / SOURCE_ROWS), F.col("row") % SOURCE_ROWS
    found = with_numbers(rows).groupBy(source.alias("source")).count().orderBy("source").toArrow()
    names, counts = (found[c].to_numpy().astype(np.int64) for c in ("source", "count"))
    total = int(counts.sum())
    each, longer = divmod(total, shards)
    blocks = max(1, -(-(each + 1) // block_rows))
    shard_sizes = each + (np.arange(shards) < longer)
    sizes = np.concatenate([n // blocks + (np.arange(blocks) < n % blocks) for n in shard_sizes])
    shared = rows.sparkSession.sparkContext.broadcast((names, counts, sizes))

    @F.arrow_udf("int")
    def block_of(parts: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        names, counts, sizes = shared.value
        last, order = None, None
        for sources, numbers in parts:
            own, places = (column.to_numpy(zero_copy_only=False) for column in (sources, numbers))
            blocks_ = np.empty(len(own), np.int32)
            for name in np.unique(own):
                if name != last:
                    last, at = name, int(np.searchsorted(names, name))
                    order = np.repeat(np.arange(len(sizes), dtype=np.int32), source_row(counts, sizes, at, seed))
                    np.random.default_rng([seed, at]).shuffle(order)
                blocks_[own == name] = order[places[own == name]]
            yield pa.array(blocks_)

    dealt = number.select("kept", source.alias("source"), place.alias("place")).withColumn("block", block_of("source", "place"))
    again = Window.partitionBy("block").orderBy(F.xxhash64(F.lit(seed), "source", "place"), "source", "place")
    shard, part = F.floor(F.col("block") / blocks), F.col("block") % blocks
    size = F.lit(each) + F.when(shard < longer, 1).otherwise(0)
    start = part * F.floor(size / blocks) + F.least(part, size % blocks)
    return dealt.withColumn("rank", F.row_number().over(again)).select(
        "kept.*", shard.cast("int").alias("shard"), (start + F.col("rank") - 1).cast("long").alias("slot")
    )


def document_shards(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """The shard and slot of every document, with its size and checksum."""
    dealt = shuffle_into_shards(documents(spark, folder), shards)
    text = F.coalesce("text", F.lit(""))
    return dealt.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
