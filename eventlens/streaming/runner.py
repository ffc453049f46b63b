"""Running streams to completion and keeping their results in files.

Every run has its own checkpoint folder, so a stopped job restarted with the same
folders resumes where it stopped: the file source remembers which files it has read,
stateful operators restore their state, and sinks skip batches they already committed.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.session import job_folder


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def rocksdb_state(spark: SparkSession, needed: bool = True):
    """Start queries inside this block with the RocksDB state store, which stateful
    processors (several state variables per key) require. The provider is recorded in
    each query's checkpoint, so the session setting is restored right after start."""
    if not needed:
        yield
        return
    old = spark.conf.get(_PROVIDER_CONF, None)
    spark.conf.set(_PROVIDER_CONF, ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(_PROVIDER_CONF)
        else:
            spark.conf.set(_PROVIDER_CONF, old)


class StreamRun:
    """Folders of one streaming job: ``output`` for the results and ``checkpoint`` for
    progress and state. Reusing a ``StreamRun`` resumes the job."""

    def __init__(self, spark: SparkSession, name: str, root: str | None = None):
        self.root = root or job_folder(spark, name)
        self.output = os.path.join(self.root, "output")
        self.checkpoint = os.path.join(self.root, "checkpoint")


def start(stream: DataFrame, run: StreamRun, *, fmt: str = "parquet", mode: str = "append",
          trigger: dict | None = None, options: dict | None = None,
          partition_by: list[str] | None = None, stateful: bool = False) -> StreamingQuery:
    """Start writing ``stream`` to ``run.output`` in ``fmt`` with ``run.checkpoint``.
    ``stateful`` marks queries with stateful processors (RocksDB state store)."""
    w = stream.writeStream.format(fmt).outputMode(mode).option("checkpointLocation", run.checkpoint)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w = w.trigger(**(trigger or {"availableNow": True}))
    with rocksdb_state(stream.sparkSession, stateful):
        return w.start(run.output)


def run_to_completion(stream: DataFrame, run: StreamRun, **kw) -> StreamingQuery:
    """Process everything available now, then stop."""
    q = start(stream, run, **kw)
    if (kw.get("trigger") or {"availableNow": True}).get("availableNow"):
        q.awaitTermination()
    else:
        q.processAllAvailable()
        q.stop()
    if q.exception():
        raise q.exception()
    return q


def run_batches(stream: DataFrame, run: StreamRun, fn: Callable[[DataFrame, int], None], *,
                mode: str = "append", trigger: dict | None = None) -> StreamingQuery:
    """Process everything available now with ``fn(batch, batch_id)`` per micro-batch."""
    q = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", run.checkpoint)
        .foreachBatch(fn)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    q.awaitTermination()
    if q.exception():
        raise q.exception()
    return q


class BatchParts:
    """A table written in parts, one for each micro-batch (column ``batch``).

    A part counts once its write has finished. A batch that runs again after a stop keeps
    the part it had finished, or writes it anew beside what was left unfinished. So no row
    counts twice, and nothing is ever overwritten.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def finished(self) -> dict[int, str]:
        """The folder of each finished part by its batch number, in order."""
        pattern = self.spark._jvm.org.apache.hadoop.fs.Path(os.path.join(self.path, "batch=*", "try=*", "_SUCCESS"))
        found: dict[int, str] = {}
        for status in pattern.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(pattern) or []:
            folder = status.getPath().getParent()
            found.setdefault(int(folder.getParent().getName()[len("batch="):]), folder.toString())
        return dict(sorted(found.items()))

    def write(self, rows: DataFrame, batch_id: int) -> None:
        if batch_id not in self.finished():
            rows.write.parquet(os.path.join(self.path, f"batch={batch_id}", f"try={uuid.uuid4().hex}"))

    def read(self, first: int = 0, last: int | None = None) -> DataFrame | None:
        """The parts of batches ``first`` to ``last``, or None if there are none."""
        paths = [path for n, path in self.finished().items() if n >= first and (last is None or n <= last)]
        return self.spark.read.option("basePath", self.path).parquet(*paths).drop("try") if paths else None


# A keyed table writes all its rows anew after this many batches of changes.
COMPACT_AFTER = 16


class KeyedTable:
    """A table with one row for each value of ``keys``, kept current from a stream.

    Each micro-batch writes only the rows that it changes. Reading takes the newest row of
    each key; every ``COMPACT_AFTER`` batches these are written as one full copy, so a
    reader never merges more than that. A replayed batch changes nothing (see
    ``BatchParts``).
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str]):
        self.keys = keys
        self.full = BatchParts(spark, os.path.join(path, "full"))
        self.changes = BatchParts(spark, os.path.join(path, "changes"))

    def current(self) -> DataFrame | None:
        return self.before(None)

    def before(self, batch_id: int | None) -> DataFrame | None:
        """The table as the micro-batches before ``batch_id`` left it; None if there were none."""
        last = None if batch_id is None else batch_id - 1
        copy = max((n for n in self.full.finished() if last is None or n <= last), default=-1)
        base = self.full.read(copy, copy)
        changed = self.changes.read(copy + 1, last)
        if changed is None:
            return base.drop("batch") if base else None
        values = [c for c in changed.columns if c not in (*self.keys, "batch")]
        newest = changed.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "batch").alias("__row"))
        rows = newest.select(*self.keys, "__row.*")
        if base is None:
            return rows
        other = newest.select(*[F.col(k).alias(f"__{k}") for k in self.keys])
        same = [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in self.keys]
        return base.drop("batch").join(other, same, "left_anti").unionByName(rows)

    def apply(self, changed: DataFrame, batch_id: int) -> None:
        """Insert or replace the rows of ``changed``, which holds each key once at most."""
        self.changes.write(changed, batch_id)
        if batch_id - max(self.full.finished(), default=-1) >= COMPACT_AFTER:
            self.full.write(self.before(batch_id + 1), batch_id)
