"""Window jobs on streams give the same closed windows as the batch plans. Inputs are
replayed as several files, one per micro-batch, and end with a far-future row so that
every real window closes."""

import os

import pandas as pd
from pyspark.sql import functions as F

from eventlens.operators.topn import window_top_n
from eventlens.streaming.runner import StreamRun, run_to_completion
from eventlens.streaming.windows import (session_counts_stream, sql_over_stream, top_n_per_window_stream,
                                         windowed_counts_stream)

FAR_FUTURE = 10**12


def _replay(spark, tmp_path, rows, columns, parts=3):
    src = tmp_path / "src"
    os.makedirs(src, exist_ok=True)
    step = (len(rows) + parts - 1) // parts
    for i in range(parts):
        chunk = rows[i * step:(i + 1) * step]
        if chunk:
            pd.DataFrame(chunk, columns=columns).to_parquet(src / f"part-{i:03d}.parquet")
    last = dict(zip(columns, rows[-1]), ts=FAR_FUTURE)
    pd.DataFrame([last], columns=columns).to_parquet(src / "part-999.parquet")
    schema = spark.read.parquet(str(src)).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(src))


def _collect(spark, tmp_path, stream, name):
    run = StreamRun(spark, name, root=str(tmp_path / name))
    run_to_completion(stream, run)
    return spark.read.schema(stream.schema).parquet(run.output)


MEASUREMENTS = [("python", 1000, 1), ("java", 2000, 2), ("python", 3000, 3), ("java", 4000, 5), ("python", 4000, 2),
                ("java", 7000, 6), ("java", 8000, 17), ("java", 11000, 7), ("java", 15000, 11)]


def test_tumbling_sum_stream(spark, tmp_path):
    stream = _replay(spark, tmp_path, MEASUREMENTS, ["key", "ts", "value"])
    out = _collect(spark, tmp_path, windowed_counts_stream(stream, ["key"], "ts", 5000, value="value"), "tumbling")
    got = sorted((r.key, r.window_start, r.cnt, r.total) for r in out.where(F.col("window_start") < FAR_FUTURE).collect())
    assert got == [("java", 0, 2, 7), ("java", 5000, 2, 23), ("java", 10000, 1, 7), ("java", 15000, 1, 11),
                   ("python", 0, 3, 6)]


def test_sessions_stream(spark, tmp_path):
    rows = [("python", t) for t in (1000, 5000, 11000, 16000)] + [("java", t) for t in (2000, 4000, 7000, 10000, 15000)]
    rows.sort(key=lambda r: r[1])
    stream = _replay(spark, tmp_path, rows, ["key", "ts"])
    out = _collect(spark, tmp_path, session_counts_stream(stream, ["key"], "ts", 3000), "sessions")
    got = sorted(tuple(r) for r in out.where(F.col("session_start") < FAR_FUTURE).collect())
    assert got == [("java", 2000, 13000, 4), ("java", 15000, 18000, 1), ("python", 1000, 4000, 1),
                   ("python", 5000, 8000, 1), ("python", 11000, 14000, 1), ("python", 16000, 19000, 1)]
    stream = _replay(spark, tmp_path / "all", rows, ["key", "ts"])
    out = _collect(spark, tmp_path, session_counts_stream(stream, [], "ts", 3000), "sessions-all")
    got = sorted(tuple(r) for r in out.where(F.col("session_start") < FAR_FUTURE).collect())
    assert got == [(1000, 14000, 7), (15000, 19000, 2)]


def test_top_n_stream_equals_batch(spark, tmp_path):
    made = [(i, f"./page{i * i % 7}", 700 * i) for i in range(400)]
    events = spark.createDataFrame(made, "seq long, url string, ts long")
    rows = [(r.url, r.ts) for r in events.orderBy("seq").collect()]
    stream = _replay(spark, tmp_path, rows, ["url", "ts"], parts=4)
    counts = windowed_counts_stream(stream, ["url"], "ts", 30_000, 20_000, keep_window=True)
    out = _collect(spark, tmp_path, top_n_per_window_stream(counts, "url", 2), "topn")
    got = sorted(tuple(r) for r in out.where(F.col("window_start") < FAR_FUTURE).collect())
    batch = window_top_n(events, "url", "ts", "seq", 30_000, 20_000, 2)
    want = sorted((r.window_start, r.window_end, r.rank, r.url, r.views) for r in batch.collect())
    assert got == want


def test_sql_over_stream(spark, tmp_path):
    stream = _replay(spark, tmp_path, MEASUREMENTS, ["key", "ts", "value"])
    out = _collect(spark, tmp_path, sql_over_stream(spark, "SELECT key, value FROM m WHERE key = 'java'", m=stream),
                   "sql")
    assert sorted(r.value for r in out.collect()) == [2, 5, 6, 7, 11, 11, 17]


def test_reconcile_and_window_join_streams(spark, tmp_path):
    from eventlens.operators.joins import reconcile, window_join
    from eventlens.streaming.joins import reconcile_stream, window_join_stream

    app = [("o1", 1, 1000), ("o2", 2, 2000), ("o4", 3, 1000), ("o5", 4, 1000), ("o6", 5, 9000)]
    psp = [("o1", 1, 3000), ("o3", 2, 4000), ("o4", 3, 6000), ("o5", 4, 6001), ("o6", 5, 9500)]
    cols = ["order_id", "seq", "ts"]
    a_stream = _replay(spark, tmp_path / "a", app, cols, parts=2)
    p_stream = _replay(spark, tmp_path / "p", psp, cols, parts=2)
    out = _collect(spark, tmp_path, reconcile_stream(a_stream, p_stream, "order_id", "ts", 5000, 1000), "rec")
    got = sorted((r.order_id, r.result, r.l_seq, r.r_seq, r.alert_ts) for r in out.where(
        F.coalesce(F.col("l_ts"), F.col("r_ts")) < FAR_FUTURE).collect())
    a = spark.createDataFrame(app, "order_id string, seq long, ts long")
    p = spark.createDataFrame(psp, "order_id string, seq long, ts long")
    want = sorted((r.order_id, r.result, r.l_seq, r.r_seq, r.alert_ts)
                  for r in reconcile(a, p, "order_id", "ts", "seq", 5000).collect())
    assert got == want

    a_stream = _replay(spark, tmp_path / "a2", app, cols, parts=2)
    p_stream = _replay(spark, tmp_path / "p2", psp, cols, parts=2)
    out = _collect(spark, tmp_path, window_join_stream(a_stream, p_stream, ["order_id"], "ts", 5000, 1000), "wj")
    got = sorted((r.l_order_id, r.window_start, r.l_seq, r.r_seq) for r in out.where(F.col("l_ts") < FAR_FUTURE)
                 .collect())
    batch = window_join(a, p, ["order_id"], "ts", 5000, ["seq"], ["seq"])
    want = sorted((r.order_id, r.window_start, r.l_seq, r.r_seq) for r in batch.collect())
    assert got == want
