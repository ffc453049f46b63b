"""Row-level operators: projection, filtering, routing, field emission, repartitioning,
merging two differently shaped inputs, and a map with per-task setup and teardown."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger("eventlens")

# Rows that travel together when rows are spread, and the most bytes held to form such runs.
RUN_ROWS, HELD_BYTES = 10_000, 1 << 26


def project(df: DataFrame, *cols: str | Column) -> DataFrame:
    """One row out per row in: fields, constants or computed columns."""
    return df.select(*cols)


def emit_fields(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = (), field: str = "field",
                value: str = "value") -> DataFrame:
    """One output row per listed field, in list order: ``field`` is its position and
    ``value`` its content as a string; ``keep`` columns are copied to each."""
    arr = F.array(*[F.col(c).cast("string") for c in cols])
    return df.select(*keep, F.posexplode(arr).alias(field, value)).withColumn(field, F.col(field).cast("int"))


def route(df: DataFrame, rules: Sequence[tuple[Column, str]], default: str, name: str = "route") -> DataFrame:
    """Tag each row with the name of the first matching rule, else ``default``, so every
    row lands in exactly one route."""
    expr = None
    for cond, label in rules:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    expr = F.lit(default) if expr is None else expr.otherwise(F.lit(default))
    return df.withColumn(name, expr)


def write_routes(routed: DataFrame, path: str, col: str = "route", fmt: str = "parquet") -> None:
    """Write all routes in one pass, one sub-folder per route (``route=<name>``); read
    them back with the routed schema so route names stay text."""
    routed.write.mode("errorifexists").partitionBy(col).format(fmt).save(path)


def shuffle_rows(df: DataFrame, n: int) -> DataFrame:
    """Spread rows evenly over ``n`` tasks without changing them.

    Every task that reads ``df`` deals out runs of neighbouring rows in turn. A run travels
    as compressed columns, which take much less room than single rows.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        # The task that gets a row more than others is another one in every reading task.
        extra = TaskContext.get().partitionId() % n
        held: list[pa.RecordBatch] = []

        def runs() -> pa.RecordBatch:
            nonlocal extra
            rows = pa.Table.from_batches(held)
            least, over = divmod(len(rows), n)
            tasks, packed, at = [], [], 0
            for task in range(n):
                size = least + ((task - extra) % n < over)
                if size:
                    tasks.append(task)
                    packed.append(_packed(rows.slice(at, size)))
                at += size
            extra = (extra + over) % n
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(tasks, pa.int32()), pa.array(packed, pa.binary())], ["task", "rows"])

        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= n * RUN_ROWS or sum(b.nbytes for b in held) >= HELD_BYTES:
                yield runs()
        if sum(map(len, held)):
            yield runs()

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in batch.column(0):
                yield from pq.read_table(pa.BufferReader(run.as_buffer())).to_batches()

    dealt = df.mapInArrow(deal, "task int, rows binary").repartitionById(n, "task")
    return dealt.select("rows").mapInArrow(unpack, df.schema)


def _packed(rows: pa.Table) -> bytes:
    """Rows as a small Parquet file: whole numbers and times by their differences, texts by
    their distinct values."""
    whole = [f.name for f in rows.schema if pa.types.is_integer(f.type) or pa.types.is_timestamp(f.type)]
    texts = [f.name for f in rows.schema if pa.types.is_string(f.type)]
    out = pa.BufferOutputStream()
    pq.write_table(rows, out, compression="zstd", use_dictionary=texts, column_encoding=dict.fromkeys(whole, "DELTA_BINARY_PACKED"))
    return out.getvalue().to_pybytes()


def co_map(left: DataFrame, right: DataFrame, left_cols: Sequence[Column], right_cols: Sequence[Column]) -> DataFrame:
    """Map two inputs of different shapes to one shape and merge them (duplicates kept)."""
    return left.select(*left_cols).unionByName(right.select(*right_cols))


class TaskLogResource:
    """A per-task resource that logs the task index when it opens and closes."""

    def __init__(self, task_index: int):
        if not log.handlers:  # a new Python worker; its standard error is in the executor's log
            log.addHandler(logging.StreamHandler())
            log.setLevel(logging.INFO)
        self.task_index = task_index
        self.rows = 0
        log.info("task %d: setup", task_index)

    def close(self) -> None:
        log.info("task %d: teardown after %d rows", self.task_index, self.rows)


def map_with_resource(df: DataFrame, open_resource: Callable[[int], object],
                      fn: Callable[[object, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Map Arrow batches with a resource opened once per task before its first batch and
    closed once after its last (also on failure). ``open_resource`` gets the task's
    partition index."""

    def run(batches):
        from pyspark import TaskContext

        ctx = TaskContext.get()
        res = open_resource(ctx.partitionId() if ctx else 0)
        try:
            for pdf in batches:
                if hasattr(res, "rows"):
                    res.rows += len(pdf)
                yield fn(res, pdf)
        finally:
            close = getattr(res, "close", None)
            if close:
                close()

    return df.mapInPandas(run, schema)
