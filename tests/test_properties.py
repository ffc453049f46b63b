"""Random small inputs: the range-split (parallel) algorithms equal plain definitions
computed in Python, for any bucket width and any partition count."""

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventlens.operators import joins, stateful
from eventlens.operators.prefix import arrival_watermark, prefix_aggregate
from eventlens.operators.windows import sessionize

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(-50, 50), st.integers(0, 40)),
    min_size=1, max_size=40,
)


@SETTINGS
@given(rows=rows_strategy, width=st.integers(1, 9), parts=st.integers(1, 5))
def test_running_aggregates(spark, rows, width, parts):
    data = [(i, k, v, t) for i, (k, v, t) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, key string, value long, ts long").repartition(parts)
    out = prefix_aggregate(df, ["key"], ["seq"], {
        "c": ("count", F.lit(1)), "s": ("sum", "value"), "lo": ("min", "value"), "hi": ("max", "value"),
        "f": ("first", "ts"),
    }, bucket_width=width)
    got = {r.seq: (r.c, r.s, r.lo, r.hi, r.f) for r in out.collect()}
    seen = defaultdict(list)
    for seq, k, v, t in data:
        seen[k].append((v, t))
        vals = [x for x, _ in seen[k]]
        assert got[seq] == (len(vals), sum(vals), min(vals), max(vals), seen[k][0][1])


@SETTINGS
@given(ts=st.lists(st.integers(0, 100), min_size=1, max_size=40), width=st.integers(1, 7),
       dup=st.integers(0, 3))
def test_watermark_shared_by_copies(spark, ts, width, dup):
    data = [(i // 2 if dup else i, t) for i, t in enumerate(ts)]
    df = spark.createDataFrame(data, "seq long, ts long")
    got = arrival_watermark(df, "seq", "ts", 5, bucket_width=width).collect()
    for r in got:
        earlier = [t for s, t in data if s < r.seq]
        assert r.watermark == (max(earlier) - 6 if earlier else None)


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["x", "y"]), st.integers(0, 60)), min_size=1, max_size=40),
       bucket=st.integers(1, 12), gap=st.integers(0, 6))
def test_sessions(spark, rows, bucket, gap):
    df = spark.createDataFrame(rows, "key string, ts long")
    got = sorted((r.key, r.ts, r.session_start) for r in sessionize(df, ["key"], "ts", gap, bucket_ms=bucket).collect())
    want = []
    for k in {k for k, _ in rows}:
        times = sorted(t for kk, t in rows if kk == k)
        start = times[0]
        for i, t in enumerate(times):
            if i and t - times[i - 1] > gap:
                start = t
            want.append((k, t, start))
    assert got == sorted(want)


@SETTINGS
@given(times=st.lists(st.integers(0, 80), min_size=1, max_size=30), period=st.integers(1, 15))
def test_periodic_reports(spark, times, period):
    df = spark.createDataFrame([("u", t) for t in times], "user_name string, ts long")
    got = sorted((r.report_ts, r.views) for r in stateful.periodic_reports(df, ["user_name"], "ts", period).collect())
    ts = sorted(times)
    want, r = [], ts[0] + period
    while True:
        want.append((r, sum(1 for t in ts if t <= r)))
        later = [t for t in ts if t > r]
        if not later:
            break
        r = min(later) + period
    assert got == want


@SETTINGS
@given(app=st.lists(st.tuples(st.sampled_from(["o1", "o2"]), st.integers(0, 30)), max_size=8),
       psp=st.lists(st.tuples(st.sampled_from(["o1", "o2"]), st.integers(0, 30)), max_size=8),
       timeout=st.integers(0, 8))
def test_reconcile(spark, app, psp, timeout):
    a = spark.createDataFrame([(o, i, t) for i, (o, t) in enumerate(app)], "order_id string, seq long, ts long")
    p = spark.createDataFrame([(o, i, t) for i, (o, t) in enumerate(psp)], "order_id string, seq long, ts long")
    out = joins.reconcile(a, p, "order_id", "ts", "seq", timeout).collect()
    got = sorted((r.result, r.l_seq, r.r_seq) for r in out)
    pairs = [(i, j) for i, (oa, ta) in enumerate(app) for j, (op, tp) in enumerate(psp)
             if oa == op and abs(tp - ta) <= timeout]
    want = [("matched", i, j) for i, j in pairs]
    want += [("app_only", i, None) for i in range(len(app)) if all(i != x for x, _ in pairs)]
    want += [("third_party_only", None, j) for j in range(len(psp)) if all(j != y for _, y in pairs)]
    assert sorted(got, key=str) == sorted(want, key=str)
