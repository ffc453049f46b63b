"""Delivery of a stream in chunks of a fixed size."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.running import chunk_numbers
from eventlens.streaming.runner import BatchParts, KeyedTable, StreamRun, run_batches

# So many chunks of a shard share one file, which one task writes.
CHUNKS_PER_FILE = 100_000


def deliver_in_chunks(stream: DataFrame, run: StreamRun, shard: str, order: str, n: int) -> DataFrame:
    """Deliver the rows of ``stream`` to ``run.output`` in chunks of exactly ``n`` for each
    value of ``shard``, and return what stands there now.

    Rows come with two more columns, ``chunk_no`` (from 1 in each shard) and ``complete``.
    Each micro-batch fills them by ``order``, with the rows still waiting from before among
    its own. A complete chunk is written once, whole and to one file, also when its batch runs again after a stop. Rows
    that do not fill a chunk are written after them as incomplete and wait there: the next
    micro-batch, or the next run with the same ``run``, delivers them again with the rows
    that fill the chunk. So only the newest part holds incomplete chunks that count.
    """
    spark = stream.sparkSession
    parts = BatchParts(spark, run.output)
    filled = KeyedTable(spark, os.path.join(run.root, "filled-chunks"), [shard])

    def deliver(batch: DataFrame, batch_id: int) -> None:
        earlier = [b for b in parts.finished() if b < batch_id]
        if earlier:
            waiting = parts.read(earlier[-1], earlier[-1]).where("NOT complete").select(*stream.columns)
            batch = batch.unionByName(waiting)
        chunks = chunk_numbers(batch, [shard], [order], n)
        known = filled.before(batch_id)
        if known is not None:
            chunks = chunks.join(known, shard, "left").withColumn("chunk_no", F.col("chunk_no") + F.coalesce("filled", F.lit(0)))
        file = F.floor(F.col("chunk_no") / CHUNKS_PER_FILE)
        placed = chunks.select(*stream.columns, "chunk_no", "complete").repartition(shard, file)
        parts.write(placed.sortWithinPartitions(shard, "chunk_no", order), batch_id)
        written = parts.read(batch_id, batch_id).where("complete")
        filled.apply(written.groupBy(shard).agg(F.max("chunk_no").alias("filled")), batch_id)

    run_batches(stream, run, deliver)
    newest = max(parts.finished(), default=None)
    if newest is None:
        return spark.createDataFrame([], stream.schema).select("*", F.lit(0).cast("long").alias("chunk_no"), F.lit(True).alias("complete"))
    return parts.read().where(F.col("complete") | (F.col("batch") == newest)).drop("batch")
