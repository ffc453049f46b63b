"""Results for each key that late rows correct."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.streaming.runner import BatchParts, StreamRun, run_batches


def _rows(spark: SparkSession, run: StreamRun) -> BatchParts:
    return BatchParts(spark, os.path.join(run.root, "rows"))


def received_rows(spark: SparkSession, run: StreamRun) -> DataFrame | None:
    """All rows that ``revised_by_key`` has received in ``run`` so far."""
    return _rows(spark, run).read()


def revised_by_key(stream: DataFrame, run: StreamRun, key: str, compute: Callable[[DataFrame], DataFrame]) -> DataFrame | None:
    """Keep ``compute(rows)`` current for a stream whose rows come in any order, and return
    the results that stand now (None before the first row).

    ``compute`` is a batch plan that treats each value of ``key`` on its own and keeps that
    column. All rows are kept in a table. For the keys that a micro-batch touches, the
    results are computed anew from all their rows and written as a new version; other keys
    are neither shuffled nor written. A micro-batch reads ``stream``'s columns of the whole
    table once to find these rows, so it should bring a fair share of new ones.

    A restart with the same ``run`` continues; a batch that runs again writes nothing twice.
    """
    spark = stream.sparkSession
    rows = _rows(spark, run)
    results = BatchParts(spark, run.output)

    def revise(batch: DataFrame, batch_id: int) -> None:
        rows.write(batch, batch_id)
        touched = rows.read(batch_id, batch_id).select(key).distinct()
        known = rows.read(last=batch_id).select(*stream.columns)
        results.write(compute(known.join(touched, key, "left_semi")), batch_id)

    run_batches(stream, run, revise)
    written = results.read()
    if written is None:
        return None
    newest = written.groupBy(key).agg(F.max("batch").alias("batch"))
    return written.join(newest, [key, "batch"]).drop("batch")
