"""Joins of two event streams: same-window pairs, time-bounded reconciliation with
unmatched rows flagged on both sides, and the order-by-order stateful reconciliation."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.prefix import bucket_width_column, prefix_aggregate
from eventlens.operators.windows import LAST_MS, sessionize, window_of_ms


def window_join(left: DataFrame, right: DataFrame, keys: Sequence[str], ts: str, size_ms: int,
                left_cols: Sequence[str], right_cols: Sequence[str]) -> DataFrame:
    """Every pair of a left and a right row with equal keys whose times fall in the same
    tumbling window. The window start is part of the equi-join key, so a busy key is
    spread over its windows."""
    lw = left.withColumn("window_start", window_of_ms(F.col(ts), size_ms))
    rw = right.withColumn("window_start", window_of_ms(F.col(ts), size_ms))
    lsel = lw.select(*keys, "window_start", *[F.col(c).alias(f"l_{c}") for c in left_cols])
    rsel = rw.select(*keys, "window_start", *[F.col(c).alias(f"r_{c}") for c in right_cols])
    return lsel.join(rsel, on=[*keys, "window_start"], how="inner")


def band_pairs(left: DataFrame, right: DataFrame, keys: Sequence[str], ts: str, within_ms: int) -> DataFrame:
    """Pairs of left and right rows with equal keys and ``|r.ts - l.ts| <= within_ms``.

    Both sides get a time bucket of width ``within_ms``; the right side is copied into the
    three buckets a partner can fall in, so the join is an equi-join on (keys, bucket)
    plus the band check, and every pair is found exactly once. Hot keys are spread over
    their time buckets. Column names are prefixed ``l_`` and ``r_``.
    """
    # Any width of at least ``within_ms`` keeps partners in adjacent buckets.
    width = F.lit(max(int(within_ms), 1))
    lb = left.select(*keys, *[F.col(c).alias(f"l_{c}") for c in left.columns if c not in keys])
    lb = lb.withColumn("__b", F.floor(F.col(f"l_{ts}") / width).cast("long"))
    rb = right.select(*keys, *[F.col(c).alias(f"r_{c}") for c in right.columns if c not in keys])
    rb = rb.withColumn("__b", F.explode(F.sequence(
        F.floor(F.col(f"r_{ts}") / width).cast("long") - 1,
        F.floor(F.col(f"r_{ts}") / width).cast("long") + 1,
    )))
    pairs = lb.join(rb, on=[*keys, "__b"], how="inner")
    return pairs.where(F.abs(F.col(f"r_{ts}") - F.col(f"l_{ts}")) <= within_ms).drop("__b")


def latest_before(events: DataFrame, records: DataFrame, key: str, ts: str, valid_from: str, version: str) -> DataFrame:
    """Each of ``events`` with ``record``: the one of ``records`` with the same ``key`` that was
    valid at its time, or null if there was none yet.

    ``ts`` and ``valid_from`` are in the same unit. A record holds from ``valid_from`` on,
    that instant included, until the next one; of records from the same instant the one
    with the larger ``version`` holds.

    Both tables are read as one line of time for each key, on which every event looks back
    for the newest record. The line is cut into ranges of about equally many events, so a
    key with a large share of them is spread over many tasks (see ``prefix_aggregate``).
    """
    fields = [valid_from, version, *[c for c in records.columns if c not in (key, valid_from, version)]]
    nothing = F.lit(None).cast(records.select(F.struct(*fields).alias("r")).schema["r"].dataType)
    row = F.struct(*events.columns)
    line = records.select(F.col(key).alias("__key"), F.col(valid_from).alias("__at"), F.lit(0).alias("__side"),
                          F.struct(*fields).alias("record"), F.lit(None).cast(events.select(row.alias("e")).schema["e"].dataType).alias("event"))
    line = line.unionByName(events.select(F.col(key).alias("__key"), F.col(ts).alias("__at"), F.lit(1).alias("__side"),
                                          nothing.alias("record"), row.alias("event")))
    found = prefix_aggregate(line, ["__key"], ["__at", "__side"], {"newest": ("max", "record")},
                             bucket_width=bucket_width_column(events, ts))
    return found.where("__side = 1").select("event.*", F.col("newest").alias("record"))


def reconcile(left: DataFrame, right: DataFrame, key: str, ts: str, row_id: str, timeout_ms: int,
              labels: tuple[str, str, str] = ("matched", "app_only", "third_party_only")) -> DataFrame:
    """Match rows of two feeds with the same key within ``timeout_ms`` (inclusive).

    Returns one row per matching pair (``result = labels[0]``), and one per left or right
    row without any partner (``labels[1]`` / ``labels[2]``) with ``alert_ts`` = its time
    plus the timeout. Columns: key, result, the ``l_``/``r_`` prefixed inputs, alert_ts.
    ``row_id`` must identify a row within each feed.
    """
    pairs = band_pairs(left, right, [key], ts, timeout_ms)
    matched = pairs.withColumn("result", F.lit(labels[0])).withColumn("alert_ts", F.lit(None).cast("long"))
    lonly = left.join(pairs.select(F.col(f"l_{row_id}").alias(row_id)), on=row_id, how="left_anti")
    ronly = right.join(pairs.select(F.col(f"r_{row_id}").alias(row_id)), on=row_id, how="left_anti")
    lonly = lonly.select(key, *[F.col(c).alias(f"l_{c}") for c in left.columns if c != key]).withColumn(
        "result", F.lit(labels[1])).withColumn("alert_ts", F.col(f"l_{ts}") + timeout_ms)
    ronly = ronly.select(key, *[F.col(c).alias(f"r_{c}") for c in right.columns if c != key]).withColumn(
        "result", F.lit(labels[2])).withColumn("alert_ts", F.col(f"r_{ts}") + timeout_ms)
    return matched.unionByName(lonly, allowMissingColumns=True).unionByName(ronly, allowMissingColumns=True)


RECONCILE_SCHEMA = "order_id string, result string, app_seq long, psp_seq long, app_ts long, psp_ts long, alert_ts long"


def both_feeds(app: DataFrame, psp: DataFrame) -> DataFrame:
    """The rows of both feeds in one table; ``side`` is 0 for the app, 1 for the provider."""
    own, other = (feed.select("order_id", F.lit(side).alias("side"), "ts", "seq") for side, feed in enumerate((app, psp)))
    return own.unionByName(other)


def reconcile_sequential(payments: DataFrame, timeout_ms: int) -> DataFrame:
    """The order-by-order reconciliation of ``payments`` (``order_id``, ``side``, ``ts``,
    ``seq``), which differs from ``reconcile`` when an order repeats on one side.

    ``side`` is 0 for the app and 1 for the provider. Per order, rows are taken by time, the
    app's first at equal times, then by ``seq``. A row matches the pending row of the other
    side and clears it; otherwise it becomes the pending row, replacing any, and an alarm is
    set ``timeout_ms`` later. An alarm reports the pending row, whichever it is, as
    unmatched. Alarms are never cancelled, so an old one can expire a newer row early. Rows
    equal in ``side`` and ``seq`` are one delivery.

    No alarm outlives a pause longer than the timeout, so an order's rows are cut at such
    pauses and the pieces are worked on in parallel. Each piece passes through its task in
    order, with only the pending row and the open alarms in memory.
    """
    rows = payments.select("order_id", F.col("side").cast("int").alias("side"), "ts", "seq").dropDuplicates(["side", "seq"])
    cut = sessionize(rows, ["order_id"], "ts", timeout_ms, name="piece")
    placed = cut.repartition("order_id", "piece").sortWithinPartitions("order_id", "piece", "ts", "side", "seq")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = (pa.string(), pa.string(), *[pa.int64()] * 5)
        names = ["order_id", "result", "app_seq", "psp_seq", "app_ts", "psp_ts", "alert_ts"]
        piece: tuple = ()
        pending: tuple | None = None
        alarms: deque[int] = deque()
        found: list[tuple] = []

        def expire() -> None:
            if pending:
                side, ts, seq = pending
                row = ("app_only", seq, None, ts, None) if side == 0 else ("third_party_only", None, seq, None, ts)
                found.append((piece[0], *row, alarms[0]))

        def table() -> pa.RecordBatch:
            columns = [pa.array(column, kind) for column, kind in zip(list(zip(*found)) or [[]] * len(types), types)]
            found.clear()
            return pa.RecordBatch.from_arrays(columns, names)

        for batch in batches:
            for order, start, ts, side, seq in zip(*(batch[c].to_pylist() for c in ("order_id", "piece", "ts", "side", "seq"))):
                if (order, start) != piece:
                    expire()
                    piece, pending = (order, start), None
                    alarms.clear()
                elif alarms and alarms[0] < ts:
                    expire()
                    pending = None
                    while alarms and alarms[0] < ts:
                        alarms.popleft()
                if pending and pending[0] != side:
                    app, psp = ((ts, seq), pending[1:]) if side == 0 else (pending[1:], (ts, seq))
                    found.append((order, "matched", app[1], psp[1], app[0], psp[0], None))
                    pending = None
                else:
                    pending = (side, ts, seq)
                    alarms.append(min(ts + timeout_ms, LAST_MS))
            yield table()
        expire()
        yield table()

    return placed.mapInArrow(run, RECONCILE_SCHEMA)
