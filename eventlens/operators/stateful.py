"""Reports that follow a user's clicks in event time."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.operators.windows import LAST_MS, later, window_of_ms

# Width of the time blocks in which chains of reports are followed side by side.
BLOCK_MS = 600_000


def delayed_followups(df: DataFrame, keys: Sequence[str], ts: str, delay_ms: int,
                      name: str = "followup_ts") -> DataFrame:
    """One follow-up ``delay_ms`` after each event; a timer set twice for the same key and
    instant fires once, so equal (key, time) pairs collapse."""
    return df.select(*keys, later(F.col(ts), delay_ms).alias(name)).distinct()


def deadline_alerts(df: DataFrame, keys: Sequence[str], deadline_ms: int, name: str = "alert_ts") -> DataFrame:
    """One alert per key that has any event, stamped with the deadline it passed."""
    return df.select(*keys).distinct().withColumn(name, F.lit(deadline_ms).cast("long"))


def event_blocks(df: DataFrame, keys: Sequence[str], ts: str, n: Column | None = None, block_ms: int | None = None) -> DataFrame:
    """The events of each key in blocks of ``block_ms``: the keys, ``block`` (its start),
    ``times`` (ascending, each once) and ``counts`` (how many events each has).

    Events of one key and time are counted before they are shuffled, so a block's size is
    bounded by its width, however busy the key. ``n`` gives the number of events that a row
    stands for, 1 by default.
    """
    counted = df.groupBy(*keys, F.col(ts).alias("__ts")).agg(F.sum(F.lit(1) if n is None else n).alias("__n"))
    block = window_of_ms(F.col("__ts"), block_ms or BLOCK_MS).alias("block")
    events = F.array_sort(F.collect_list(F.struct("__ts", "__n"))).alias("__events")
    blocks = counted.groupBy(*keys, block).agg(events)
    return blocks.select(*keys, "block", F.col("__events.__ts").alias("times"), F.col("__events.__n").alias("counts"))


def _lists(column: pa.Array) -> Iterator[np.ndarray]:
    """The lists of an Arrow column of integer lists as arrays."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    ends = np.cumsum(np.asarray(column.value_lengths().fill_null(0)))
    return (values[a:b] for a, b in zip(np.concatenate(([0], ends[:-1])), ends))


def _routes(period_ms: int):
    """For each block, the clicks at which a chain of reports can enter it, with the last
    click that reports from there on wait for within the block, and the events before."""

    def run(blocks: pa.Array, times: pa.Array, counts: pa.Array) -> pa.Array:
        found = []
        for start, t, n in zip(blocks.to_pylist(), _lists(times), _lists(counts)):
            own = np.arange(len(t))
            after = np.searchsorted(t, np.minimum(t, LAST_MS - period_ms) + period_ms, side="right")
            last = np.where(after == len(t), own, np.minimum(after, len(t) - 1))
            while (last[last] != last).any():
                last = last[last]
            # A report due from an earlier block comes less than a period after the start.
            size = np.searchsorted(t, min(start, LAST_MS - period_ms) + period_ms, side="right") + 1
            found.append((t[:size].tolist(), t[last[:size]].tolist(), (np.cumsum(n) - n)[:size].tolist(), int(n.sum())))
        longs = pa.list_(pa.int64())
        columns = [pa.array(c, kind) for c, kind in zip(zip(*found), (longs, longs, longs, pa.int64()))]
        return pa.StructArray.from_arrays(columns, ["enter", "last", "before", "total"])

    return F.arrow_udf(run, "enter array<long>, last array<long>, before array<long>, total long")


def _entries(routes: DataFrame, keys: list[str], period_ms: int) -> DataFrame:
    """Where the chain of each key really enters its blocks: ``first`` click, the events
    ``before`` the block, and the ``views`` that the block's last report gives."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = None
        key, due, seen, waiting = None, None, 0, None
        found: list[tuple] = []

        def table() -> pa.RecordBatch:
            columns = list(zip(*found)) or [[]] * len(types)
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, types)], [*keys, "block", "first", "before", "views"])

        for batch in batches:
            types = [*[batch[k].type for k in keys], *[pa.int64()] * 4]
            columns = (batch[c].to_pylist() for c in ("block", "enter", "last", "before", "total"))
            for own, block, enter, last, before, total in zip(zip(*(batch[k].to_pylist() for k in keys)), *columns):
                if own != key:
                    if waiting:
                        found.append((*waiting, seen))
                    key, due, seen, waiting = own, None, 0, None
                at = 0 if due is None else bisect_right(enter, due)
                if at < len(enter):
                    if waiting:
                        found.append((*waiting, seen + before[at]))
                    waiting, due = (*own, block, enter[at], seen), last[at] + period_ms
                seen += total
            yield table()
        if waiting:
            found.append((*waiting, seen))
            yield table()

    fields = ", ".join(f"`{k}` {routes.schema[k].dataType.simpleString()}" for k in keys)
    return (
        routes.repartition(*[F.col(k) for k in keys])
        .sortWithinPartitions(*keys, "block")
        .mapInArrow(run, f"{fields}, block long, first long, before long, views long")
    )


def _reports(period_ms: int):
    """The reports of each block, followed from its first click."""

    def run(times: pa.Array, counts: pa.Array, first: pa.Array, before: pa.Array, views: pa.Array) -> pa.Array:
        found = []
        for t, n, start, earlier, final in zip(_lists(times), _lists(counts), *(c.to_pylist() for c in (first, before, views))):
            seen = earlier + np.cumsum(n) - n
            at, rows = int(np.searchsorted(t, start)), []
            while at < len(t):
                due = min(int(t[at]) + period_ms, LAST_MS)
                at = int(np.searchsorted(t, due, side="right"))
                rows.append({"report_ts": due, "views": int(seen[at]) if at < len(t) else final})
            found.append(rows)
        return pa.array(found, pa.list_(pa.struct([("report_ts", pa.int64()), ("views", pa.int64())])))

    return F.arrow_udf(run, "array<struct<report_ts: long, views: long>>")


def reports_of_blocks(blocks: DataFrame, keys: Sequence[str], period_ms: int, count_name: str = "views") -> DataFrame:
    """``periodic_reports`` from the events in blocks, as ``event_blocks`` gives them.

    Report times form a chain: each is a period after the first click that follows the one
    before. Where the chain goes within a block depends only on the click at which it enters,
    so all blocks work out their ways at once. One pass over the blocks of a key, without
    their events, then finds the real entries, and the blocks give their reports. A user
    who never pauses is thus spread over many tasks.
    """
    keys = list(keys)
    if period_ms > BLOCK_MS:
        raise ValueError(f"the period must not be longer than a block, {BLOCK_MS} ms")
    routes = blocks.select(*keys, "block", _routes(period_ms)("block", "times", "counts").alias("r")).select(*keys, "block", "r.*")
    entries = _entries(routes, keys, period_ms)
    same = [F.col(f"b.{c}").eqNullSafe(F.col(f"e.{c}")) for c in [*keys, "block"]]
    followed = blocks.alias("b").join(entries.alias("e"), same)
    reports = _reports(period_ms)("times", "counts", "first", "before", "views")
    return followed.select(*[F.col(f"b.{k}") for k in keys], F.inline(reports)).withColumnRenamed("views", count_name)


def periodic_reports(df: DataFrame, keys: Sequence[str], ts: str, period_ms: int,
                     count_name: str = "views") -> DataFrame:
    """Cumulative per-key counts reported ``period_ms`` after an event unless a report is
    already pending."""
    return reports_of_blocks(event_blocks(df, keys, ts), keys, period_ms, count_name)
