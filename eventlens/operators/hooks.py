"""User hooks: an incremental window aggregate with a final step, and a function over all
rows of a window.

The aggregate hook stays in the JVM (partial and final aggregation); the other one hands
Arrow batches to Python only because the user logic is arbitrary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.operators.windows import assign_windows


def window_aggregate(df: DataFrame, keys: Sequence[str], ts: str, size_ms: int, partials: Mapping[str, Column],
                     finish: Callable[[dict[str, Column]], list[Column]], slide_ms: int | None = None) -> DataFrame:
    """Aggregate per key and window with mergeable ``partials`` (built-in aggregate
    expressions, combined map-side), then ``finish`` maps the partial columns, the keys
    and ``window_start`` / ``window_end`` to the output columns."""
    w = assign_windows(df, ts, size_ms, slide_ms)
    agg = w.groupBy(*keys, "window_start", "window_end").agg(*[e.alias(n) for n, e in partials.items()])
    return agg.select(*finish({c: F.col(c) for c in agg.columns}))


def window_apply(df: DataFrame, keys: Sequence[str], ts: str, size_ms: int,
                 fn: Callable[..., pd.DataFrame], schema: str, slide_ms: int | None = None,
                 rows_as: str = "pandas") -> DataFrame:
    """Call ``fn(*key_values, window_start, window_end, rows)`` once per key and window
    with all its rows; ``fn`` returns any number of rows of ``schema`` (a DataFrame or a
    dict of equal-length arrays), which are prefixed with the keys and window bounds.

    ``rows`` is a pandas DataFrame, or with ``rows_as="numpy"`` a dict of NumPy column
    arrays (views, no copy), which costs far less per window when windows are small and
    numerous."""
    keys = list(keys)
    w = assign_windows(df, ts, size_ms, slide_ms)
    in_schema = w.schema
    out_schema = T.StructType(
        [in_schema[k] for k in keys]
        + [T.StructField("window_start", T.LongType()), T.StructField("window_end", T.LongType())]
        + list(T._parse_datatype_string(schema).fields)
    )
    names = [f.name for f in out_schema.fields]
    group_cols = [*keys, "window_start", "window_end"]

    value_names = names[len(group_cols):]

    iterate = iter_sorted_group_arrays if rows_as == "numpy" else iter_sorted_groups

    def run(batches):
        heads, parts = [], []
        for head, pdf in iterate(batches, group_cols):
            res = fn(*head, pdf)
            cols = {c: np.asarray(res[c]) for c in value_names}
            n = len(cols[value_names[0]]) if value_names else 0
            if n:
                heads.append((head, n))
                parts.append(cols)
            if len(parts) >= 4096:
                yield _stack(heads, parts, group_cols, names)
                heads, parts = [], []
        if parts:
            yield _stack(heads, parts, group_cols, names)

    # One sorted pass per partition instead of one Arrow round trip per group: windows
    # are small and numerous, and the per-group cost would dominate.
    return (
        w.repartition(*[F.col(c) for c in group_cols])
        .sortWithinPartitions(*group_cols)
        .mapInPandas(run, out_schema)
    )


def _stack(heads, parts, group_cols, names) -> pd.DataFrame:
    value_names = names[len(group_cols):]
    out = pd.DataFrame({c: np.concatenate([p[c] for p in parts]) for c in value_names})
    counts = [n for _, n in heads]
    for i, c in enumerate(group_cols):
        out[c] = np.repeat(np.array([h[i] for h, _ in heads], dtype=object), counts)
    return out[names]


def group_starts(pdf: pd.DataFrame, group_cols: Sequence[str]) -> np.ndarray:
    """Row positions where a new group begins in a frame sorted by ``group_cols``."""
    if pdf.empty:
        return np.zeros(0, dtype=np.int64)
    keys = pdf[list(group_cols)]
    changed = (keys != keys.shift()).any(axis=1).to_numpy()
    changed[0] = True
    return np.flatnonzero(changed)


def iter_sorted_group_arrays(batches: Iterable[pd.DataFrame], group_cols: Sequence[str]):
    """Like ``iter_sorted_groups`` but each group's rows come as a dict of NumPy column
    views, without building a DataFrame per group."""
    pending: dict[str, np.ndarray] | None = None
    for pdf in batches:
        if pdf.empty:
            continue
        cols = {c: pdf[c].to_numpy() for c in pdf.columns}
        if pending is not None:
            cols = {c: np.concatenate([pending[c], cols[c]]) for c in cols}
        n = len(next(iter(cols.values())))
        changed = np.zeros(n, dtype=bool)
        changed[0] = True
        for c in group_cols:
            v = cols[c]
            changed[1:] |= v[1:] != v[:-1]
        starts = np.flatnonzero(changed)
        bounds = np.r_[starts, n]
        for i in range(len(starts) - 1):
            s, e = bounds[i], bounds[i + 1]
            yield tuple(cols[c][s] for c in group_cols), {c: v[s:e] for c, v in cols.items()}
        pending = {c: v[bounds[-2]:] for c, v in cols.items()}
    if pending is not None and len(next(iter(pending.values()))):
        yield tuple(pending[c][0] for c in group_cols), pending


def iter_sorted_groups(batches: Iterable[pd.DataFrame], group_cols: Sequence[str]):
    """Yield ``(group values, rows)`` for each group of batches sorted by ``group_cols``;
    a group that spans batches is joined before it is yielded."""
    pending: pd.DataFrame | None = None
    for pdf in batches:
        if pdf.empty:
            continue
        if pending is not None:
            pdf = pd.concat([pending, pdf], ignore_index=True)
        starts = group_starts(pdf, group_cols)
        bounds = np.r_[starts, len(pdf)]
        heads = pdf[list(group_cols)].iloc[starts].itertuples(index=False, name=None)
        head_list = list(heads)
        for i in range(len(starts) - 1):
            yield head_list[i], pdf.iloc[bounds[i]:bounds[i + 1]]
        pending = pdf.iloc[bounds[-2]:].reset_index(drop=True)
    if pending is not None and len(pending):
        yield tuple(pending[c].iloc[0] for c in group_cols), pending
