"""Stateful stream processors for ``groupBy(key).transformWithStateInPandas``.

Within a micro-batch a key's rows arrive unordered and possibly in several Arrow
chunks, so each processor joins them and sorts by the order columns first; across
micro-batches, arrival order rules. State lives in the state store and survives
restarts through the query's checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle


def _rows(rows) -> pd.DataFrame:
    parts = [p for p in rows if len(p)]
    return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame()


def truncated_div(total: np.ndarray, n: int) -> np.ndarray:
    """Integer division truncating toward zero, as on the JVM."""
    q = np.abs(total) // n
    return np.where(total < 0, -q, q)


class RunningCount(StatefulProcessor):
    """Per key, the number of rows so far (this one included), in ``order``."""

    def __init__(self, order: Sequence[str], out_cols: Sequence[str], name: str = "running_count"):
        self.order = list(order)
        self.out_cols = list(out_cols)
        self.name = name

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.count = handle.getValueState("count", T.StructType([T.StructField("n", T.LongType())]))

    def handleInputRows(self, key, rows, timerValues):
        pdf = _rows(rows)
        if pdf.empty:
            return
        pdf = pdf.sort_values(self.order, kind="stable")
        before = self.count.get()[0] if self.count.exists() else 0
        pdf[self.name] = np.arange(before + 1, before + len(pdf) + 1, dtype=np.int64)
        self.count.update((before + len(pdf),))
        yield pdf[self.out_cols + [self.name]]

    def close(self) -> None:
        pass


class RunningFold(StatefulProcessor):
    """Per key, a running fold of ``value`` in ``order`` with a NumPy ufunc (``np.add``
    for sums, ``np.minimum`` / ``np.maximum`` for extremes); the accumulator is kept in
    the state store."""

    def __init__(self, order: Sequence[str], value: str, ufunc: np.ufunc, out_cols: Sequence[str],
                 name: str = "running"):
        self.order = list(order)
        self.value = value
        self.ufunc = ufunc
        self.out_cols = list(out_cols)
        self.name = name

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.acc = handle.getValueState("acc", T.StructType([T.StructField("v", T.LongType())]))

    def handleInputRows(self, key, rows, timerValues):
        pdf = _rows(rows)
        if pdf.empty:
            return
        pdf = pdf.sort_values(self.order, kind="stable")
        folded = self.ufunc.accumulate(pdf[self.value].to_numpy(dtype=np.int64))
        if self.acc.exists():
            folded = self.ufunc(self.acc.get()[0], folded)
        pdf[self.name] = folded
        self.acc.update((int(folded[-1]),))
        yield pdf[self.out_cols + [self.name]]

    def close(self) -> None:
        pass


class CountChangelog(StatefulProcessor):
    """Per key, the running count of non-null ``col`` as changes: ``+I`` for the key's
    first row, then ``-U`` (old count) and ``+U`` (new count) for every row that changes
    it. ``change_no`` numbers the key's changes; count and number live in state."""

    def __init__(self, order: Sequence[str], col: str, key_col: str):
        self.order = list(order)
        self.col = col
        self.key_col = key_col

    def init(self, handle: StatefulProcessorHandle) -> None:
        schema = T.StructType([T.StructField("cnt", T.LongType()), T.StructField("changes", T.LongType())])
        self.state = handle.getValueState("log", schema)

    def handleInputRows(self, key, rows, timerValues):
        pdf = _rows(rows)
        if pdf.empty:
            return
        has = pdf.sort_values(self.order, kind="stable")[self.col].notna().to_numpy()
        cnt, changes = self.state.get() if self.state.exists() else (None, 0)
        out_no, out_op, out_cnt = [], [], []
        for present in has:
            if cnt is None:
                cnt = int(present)
                changes += 1
                out_no.append(changes), out_op.append("+I"), out_cnt.append(cnt)
            elif present:
                out_no += [changes + 1, changes + 2]
                out_op += ["-U", "+U"]
                out_cnt += [cnt, cnt + 1]
                cnt += 1
                changes += 2
        self.state.update((cnt, changes))
        if out_no:
            yield pd.DataFrame({self.key_col: [key[0]] * len(out_no), "change_no": np.array(out_no, dtype=np.int64),
                                "op": out_op, "cnt": np.array(out_cnt, dtype=np.int64)})

    def close(self) -> None:
        pass


class EveryNMean(StatefulProcessor):
    """Per key, after every ``n`` rows in ``order`` emit their truncated integer mean
    (``group_no`` from 1) and start over; a partial group waits in state."""

    def __init__(self, n: int, order: Sequence[str], value: str, key_col: str):
        self.n = n
        self.order = list(order)
        self.value = value
        self.key_col = key_col

    def init(self, handle: StatefulProcessorHandle) -> None:
        schema = T.StructType([
            T.StructField("groups", T.LongType()),
            T.StructField("pending", T.ArrayType(T.LongType())),
        ])
        self.state = handle.getValueState("partial", schema)

    def handleInputRows(self, key, rows, timerValues):
        pdf = _rows(rows)
        if pdf.empty:
            return
        values = pdf.sort_values(self.order, kind="stable")[self.value].to_numpy(dtype=np.int64)
        groups, pending = (self.state.get() if self.state.exists() else (0, []))
        values = np.concatenate([np.asarray(pending, dtype=np.int64), values])
        full = len(values) // self.n
        sums = values[: full * self.n].reshape(full, self.n).sum(axis=1) if full else np.zeros(0, np.int64)
        self.state.update((groups + full, [int(v) for v in values[full * self.n:]]))
        if full:
            yield pd.DataFrame({
                self.key_col: [key[0]] * full,
                "group_no": np.arange(groups + 1, groups + full + 1, dtype=np.int64),
                "avg_value": truncated_div(sums, self.n).astype(np.int64),
            })

    def close(self) -> None:
        pass
