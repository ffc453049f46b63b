"""Jobs without exact reference SQL, checked against a brute-force computation, an
exact bound, a round trip or the definition of their result."""

import heapq
import math
import os
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from eventlens.operators import ml
from eventlens.plans import clicks, exports, payments, regression
from oracle import duckdb_rows


def _table(folder, name):
    return duckdb.connect().execute(f"SELECT * FROM read_parquet('{os.path.join(folder, name)}.parquet')").fetchdf()


def sequential_reconciliation_by_hand(app, psp, timeout=5000):
    """A direct simulation of the per-order check, written independently of the library."""
    events = defaultdict(list)
    for _, r in app.drop_duplicates("seq").iterrows():
        events[r.order_id].append((int(r.ts), 0, int(r.seq)))
    for _, r in psp.drop_duplicates("seq").iterrows():
        events[r.order_id].append((int(r.ts), 1, int(r.seq)))
    out = []
    for order, rows in events.items():
        rows.sort()
        pending = {0: None, 1: None}
        timers = []

        def fire(t):
            if pending[0] is not None:
                out.append((order, "app_only", pending[0][2], None, pending[0][0], None, t))
            if pending[1] is not None:
                out.append((order, "third_party_only", None, pending[1][2], None, pending[1][0], t))
            pending[0] = pending[1] = None

        for ts, side, seq in rows:
            while timers and timers[0] < ts:
                t = heapq.heappop(timers)
                while timers and timers[0] == t:
                    heapq.heappop(timers)
                fire(t)
            other = 1 - side
            if pending[other] is not None:
                a, p = ((ts, side, seq), pending[other]) if side == 0 else (pending[other], (ts, side, seq))
                out.append((order, "matched", a[2], p[2], a[0], p[0], None))
                pending[other] = None
            else:
                pending[side] = (ts, side, seq)
                heapq.heappush(timers, ts + timeout)
        while timers:
            t = heapq.heappop(timers)
            while timers and timers[0] == t:
                heapq.heappop(timers)
            fire(t)
    return sorted(out, key=str)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_sequential_reconciliation_matches_simulation(spark, request, which):
    folder = request.getfixturevalue(which)
    got = sorted((tuple(r) for r in payments.payment_reconciliation_sequential(spark, folder).collect()), key=str)
    want = sequential_reconciliation_by_hand(_table(folder, "app_payments"), _table(folder, "psp_payments"))
    assert got == want


def test_hourly_distinct_users_within_bound(spark, odd_dir):
    got = {r.hour_start: r.users for r in clicks.hourly_distinct_users_approx(spark, odd_dir).collect()}
    exact = dict(duckdb_rows(odd_dir, clicks.HOURLY_DISTINCT_USERS_EXACT_SQL))
    assert set(got) == set(exact)
    for hour, n in exact.items():
        if n <= 100:
            assert got[hour] == n
        else:
            assert abs(got[hour] - n) <= 0.05 * n


def test_heavy_hitters_within_bound(spark, odd_dir):
    got = {(r.day_start, r.url): r.views for r in clicks.url_heavy_hitters_approx(spark, odd_dir).collect()}
    counts = duckdb_rows(odd_dir, """SELECT ts - ts % 86400000 AS d, url, count(*) AS c,
        sum(count(*)) OVER (PARTITION BY ts - ts % 86400000) AS n FROM page_views WHERE url IS NOT NULL GROUP BY 1, 2""")
    for d, url, c, n in counts:
        if c >= 0.01 * n:
            assert (d, url) in got
        if (d, url) in got:
            assert c >= 0.009 * n and abs(got[(d, url)] - c) <= 0.001 * n


def test_delay_quantiles_within_rank_bound(spark, odd_dir):
    got = {r.channel: r for r in payments.payment_delay_quantiles_approx(spark, odd_dir).collect()}
    delays = defaultdict(list)
    for r in payments.reconciliation_rows(spark, odd_dir).where("result = 'matched'").collect():
        delays[r.psp_channel].append(r.psp_ts - r.app_ts)
    assert set(got) == set(delays)
    for ch, ds in delays.items():
        ds.sort()
        n = len(ds)
        assert got[ch].pairs == n
        for q, v in ((0.5, got[ch].p50), (0.95, got[ch].p95), (0.99, got[ch].p99)):
            lo = sum(1 for d in ds if d < v) + 1
            hi = sum(1 for d in ds if d <= v)
            target = q * n
            assert v in ds
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_labelled_points_scan(spark, sf_small):
    pts = regression.labelled_points_scan(spark, sf_small)
    raw = {pid: line for pid, line in duckdb_rows(sf_small, "SELECT point_id, line FROM labelled_points")}
    rows = pts.collect()
    data = {pid for pid, line in raw.items() if line.strip(" ") and not line.startswith("#")}
    assert {r.point_id for r in rows} == data
    for r in rows:
        toks = raw[r.point_id].rstrip(" ").split(" ")
        assert r.label == float(toks[0])
        want = {int(t.split(":")[0]) - 1: float(t.split(":")[1]) for t in toks[1:]}
        assert r.features.size == 79
        assert {i: v for i, v in zip(r.features.toArray().nonzero()[0], r.features.toArray()[r.features.toArray() != 0])} \
            == {i: v for i, v in want.items() if v != 0}


def test_regression_fit_save_predict_metrics(spark, odd_dir):
    pts = regression.labelled_points_scan(spark, odd_dir)
    terms = {r.term: r.value for r in regression.linear_regression_fit(spark, odd_dir).collect()}
    assert len(terms) == 80
    best = ml.linear_regression_fit(pts, max_iter=2000, reg_param=0.3, elastic_net=0.8, tol=1e-12)
    best_terms = {r.term: r.value for r in ml.model_terms(spark, best).collect()}
    obj = regression.elastic_net_objective(pts, terms)
    assert obj <= 1.01 * regression.elastic_net_objective(pts, best_terms)
    loaded = {r.term: r.value for r in regression.linear_regression_save_load(spark, odd_dir).collect()}
    assert loaded == terms
    preds = regression.regression_predictions(spark, odd_dir).collect()
    by_id = {r.point_id: r for r in pts.collect()}
    for p in preds[:50]:
        x = by_id[p.point_id].features.toArray()
        manual = terms["intercept"] + sum(terms[f"w{j + 1}"] * x[j] for j in range(79))
        assert math.isclose(p.prediction, manual, rel_tol=1e-9, abs_tol=1e-9)
    m = regression.regression_training_metrics(spark, odd_dir).first()
    errs = [p.label - p.prediction for p in preds]
    labels = [p.label for p in preds]
    mean = sum(labels) / len(labels)
    assert m.n == len(preds)
    assert math.isclose(m.rmse, math.sqrt(sum(e * e for e in errs) / len(errs)), rel_tol=1e-9)
    assert math.isclose(m.mae, sum(abs(e) for e in errs) / len(errs), rel_tol=1e-9)
    assert math.isclose(m.r2, 1 - sum(e * e for e in errs) / sum((y - mean) ** 2 for y in labels), rel_tol=1e-9)


def test_profile_merge_keeps_one_row_per_name(spark, odd_dir):
    merged = exports.profile_merge(spark, odd_dir)
    names = duckdb_rows(odd_dir, "SELECT DISTINCT name FROM user_profiles")
    rows = merged.collect()
    assert sorted(r.name for r in rows) == sorted(n for (n,) in names)
    source = {tuple(r) for r in duckdb_rows(odd_dir, "SELECT name, favorite_number, favorite_color FROM user_profiles")}
    assert all(tuple(r) in source for r in rows)


def test_profile_merge_newer_batch_wins(spark):
    schema = "name string, favorite_number int, favorite_color string"
    current = spark.createDataFrame([("a", 1, "red"), ("b", 2, None)], schema)
    updates = spark.createDataFrame([("b", None, "blue"), ("c", 3, None), ("c", 3, "x")], schema)
    got = sorted(tuple(r) for r in exports.merge_profiles(current, updates).collect())
    assert got == [("a", 1, "red"), ("b", None, "blue"), ("c", 3, "x")]


def test_profile_export_rejects_missing_name(spark, tmp_path):
    from pyspark.sql import types as T

    from eventlens.sources.files import parquet_sink

    schema = T.StructType([T.StructField("name", T.StringType(), False),
                           T.StructField("favorite_number", T.IntegerType(), True)])
    df = spark.createDataFrame([("a", 1), (None, 2)], "name string, favorite_number int")
    with pytest.raises(Exception):
        parquet_sink(df, str(tmp_path / "out"), schema)


def test_profile_export_sets_nameless_records_aside(spark, tmp_path):
    rows = [("a", 1, None), (None, 2, "red")]
    spark.createDataFrame(rows, "name string, favorite_number int, favorite_color string").write.parquet(
        str(tmp_path / "user_profiles.parquet"))
    assert [tuple(r) for r in exports.profile_parquet_export(spark, str(tmp_path)).collect()] == [("a", 1, None)]


def test_rebalance_spreads_evenly(spark, sf_small):
    out = clicks.view_rebalance(spark, sf_small, 4)
    sizes = out.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert len(sizes) == 4
    counts = [r["count"] for r in sizes]
    assert max(counts) - min(counts) <= 1


def _shuffled_bytes(plan):
    """What the shuffles of an executed plan wrote."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return _shuffled_bytes(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return _shuffled_bytes(plan.plan())
    own = plan.metrics().get("shuffleBytesWritten")
    children = plan.children()
    return (own.get().value() if own.isDefined() else 0) + sum(_shuffled_bytes(children.apply(i)) for i in range(children.size()))


def test_rebalance_sends_few_bytes_a_row(spark, tmp_path):
    rows = spark.range(40_000).select(
        F.col("id").alias("seq"), F.format_string("user%d", F.col("id") % 50).alias("user_name"),
        F.format_string("./item?id=%d", F.xxhash64("id") % 1000).alias("url"), (F.lit(1_700_000_000_000) + F.col("id") * 977).alias("ts"),
        F.lit("web").alias("feed"), F.timestamp_millis(F.lit(1_700_000_000_000) + F.col("id") * 977).alias("arrived_at"))
    rows.write.parquet(str(tmp_path / "page_views.parquet"))
    out = clicks.view_rebalance(spark, str(tmp_path), 4)
    assert sorted(out.collect()) == sorted(rows.collect())
    assert 0 < _shuffled_bytes(out._jdf.queryExecution().executedPlan()) < 15 * 40_000
