"""Small hand-built inputs with known answers: boundaries, ties, incomplete tails,
lateness classes and timer edge cases."""

import numpy as np
from pyspark.sql import functions as F

from eventlens.functions.parsing import with_click_csv_fields, with_click_fields, with_metric_fields
from eventlens.functions.render import parse_event, render_event
from eventlens.functions.tokens import line_tokens
from eventlens.operators import joins, stateful, transform
from eventlens.operators.prefix import arrival_watermark
from eventlens.operators.topn import window_top_n
from eventlens.operators.windows import assign_windows, session_summary

CLICKS = [("Alice", "./home", 1000), ("Bob", "./cart", 1000), ("Alice", "./prod?id=1", 5000),
          ("Cary", "./home", 60000), ("Bob", "./prod?id=3", 90000), ("Alice", "./prod?id=7", 105000)]


def clicks(spark):
    rows = [(i, u, url, ts) for i, (u, url, ts) in enumerate(CLICKS)]
    return spark.createDataFrame(rows, "seq long, user_name string, url string, ts long")


def test_filter_and_group_count(spark):
    df = clicks(spark)
    assert [r.url for r in df.where(F.col("user_name") == "Alice").orderBy("seq").collect()] == [
        "./home", "./prod?id=1", "./prod?id=7"]
    counts = {r.user_name: r["count"] for r in df.groupBy("user_name").count().collect()}
    assert counts == {"Alice": 3, "Bob": 2, "Cary": 1}


def test_routes_partition_input(spark):
    routed = transform.route(clicks(spark), [(F.col("user_name") == "Mary", "Mary-pv"),
                                             (F.col("user_name") == "Bob", "Bob-pv")], "main")
    counts = {r.route: r["count"] for r in routed.groupBy("route").count().collect()}
    assert counts == {"Bob-pv": 2, "main": 4}


def test_periodic_reports(spark):
    df = clicks(spark).select("user_name", "ts")
    got = sorted(tuple(r) for r in stateful.periodic_reports(df, ["user_name"], "ts", 10_000).collect())
    assert got == [("Alice", 11000, 2), ("Alice", 115000, 3), ("Bob", 11000, 1), ("Bob", 100000, 2),
                   ("Cary", 70000, 1)]


def test_periodic_reports_gap_of_exactly_one_period(spark):
    df = spark.createDataFrame([("u", 0), ("u", 10_000), ("u", 10_001)], "user_name string, ts long")
    got = sorted(tuple(r) for r in stateful.periodic_reports(df, ["user_name"], "ts", 10_000).collect())
    assert got == [("u", 10_000, 2), ("u", 20_001, 3)]


def test_top_n_ties_and_short_windows(spark):
    df = clicks(spark)
    out = window_top_n(df, "url", "ts", "seq", 30_000, 20_000, 2)
    got = sorted((r.window_start, r.rank, r.url) for r in out.collect())
    assert got == [(-20000, 1, "./cart"), (-20000, 2, "./home"), (0, 1, "./cart"), (0, 2, "./home"),
                   (40000, 1, "./home"), (60000, 1, "./home"), (80000, 1, "./prod?id=3"),
                   (80000, 2, "./prod?id=7"), (100000, 1, "./prod?id=7")]


def test_word_tokens(spark):
    lines = ["hello world", "", "   ", " lead", "a  b", "trail  ", "tab\tin"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r.t for r in df.select(line_tokens(F.col("line")).alias("t")).collect()]
    assert got == [["hello", "world"], [""], [], ["", "lead"], ["a", "", "b"], ["trail"], ["tab\tin"]]


def test_sliding_windows_and_sessions(spark):
    rows = [("python", t) for t in (1000, 5000, 11000, 16000)] + [("java", t) for t in (2000, 4000, 7000, 10000, 15000)]
    df = spark.createDataFrame(rows, "key string, ts long")
    sliding = assign_windows(df, "ts", 5000, 2000).groupBy("key", "window_start").count()
    got = {(r.key, r.window_start): r["count"] for r in sliding.collect()}
    assert got[("java", -2000)] == 1 and got[("java", 0)] == 2 and got[("java", 6000)] == 2
    assert len(got) == 18
    sess = session_summary(df, ["key"], "ts", 3000, bucket_ms=2500)
    got = sorted((r.key, r.session_start, r.session_end, r.cnt) for r in sess.collect())
    assert got == [("java", 2000, 13000, 4), ("java", 15000, 18000, 1), ("python", 1000, 4000, 1),
                   ("python", 5000, 8000, 1), ("python", 11000, 14000, 1), ("python", 16000, 19000, 1)]
    glob = session_summary(df, [], "ts", 3000, bucket_ms=1000)
    assert sorted((r.session_start, r.session_end, r.cnt) for r in glob.collect()) == [(1000, 14000, 7),
                                                                                       (15000, 19000, 2)]


def test_watermark_and_lateness_classes(spark):
    ts = [4000, 5000, 4001, 8000, 7600, 4002, 9999, 4003, 10000, 4004]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(ts)], "seq long, ts long")
    wm = {r.seq: r.watermark for r in arrival_watermark(df, "seq", "ts", 3000, bucket_width=3).collect()}
    assert [wm[i] for i in range(10)] == [None, 999, 1999, 1999, 4999, 4999, 4999, 6998, 6998, 6999]


def test_window_join(spark):
    left = spark.createDataFrame([("java", 1000), ("python", 2000), ("java", 3000), ("C++", 4000), ("java", 7000),
                                  ("python", 8000)], "key string, ts long")
    right = spark.createDataFrame([("java", 1100), ("python", 2200), ("python", 3300), ("C", 4000), ("java", 7700),
                                   ("python", 8800)], "key string, ts long")
    out = joins.window_join(left, right, ["key"], "ts", 5000, ["ts"], ["ts"])
    got = sorted((r.key, r.l_ts, r.r_ts) for r in out.collect())
    assert got == [("java", 1000, 1100), ("java", 3000, 1100), ("java", 7000, 7700), ("python", 2000, 2200),
                   ("python", 2000, 3300), ("python", 8000, 8800)]


def _payments(spark, app, psp):
    a = spark.createDataFrame(app, "order_id string, seq long, ts long")
    p = spark.createDataFrame(psp, "order_id string, seq long, ts long")
    return a, p


def test_reconcile_bounds(spark):
    a, p = _payments(spark, [("o1", 1, 1000), ("o2", 2, 2000), ("o4", 3, 1000), ("o5", 4, 1000)],
                     [("o1", 1, 3000), ("o3", 2, 4000), ("o4", 3, 6000), ("o5", 4, 6001)])
    out = joins.reconcile(a, p, "order_id", "ts", "seq", 5000)
    got = sorted((r.order_id, r.result, r.alert_ts) for r in out.collect())
    assert got == [("o1", "matched", None), ("o2", "app_only", 7000), ("o3", "third_party_only", 9000),
                   ("o4", "matched", None), ("o5", "app_only", 6000), ("o5", "third_party_only", 11001)]


def test_reconcile_sequential_edge_cases(spark):
    # Any timer that fires reports what is pending, so the timer of app 5000 (at 10000)
    # expires the provider row that arrived at 7000.

    a, p = _payments(spark, [("x", 1, 1000), ("x", 2, 2000), ("y", 3, 1000), ("y", 4, 5000)],
                     [("x", 1, 3000), ("y", 2, 2000), ("y", 3, 7000)])
    out = joins.reconcile_sequential(joins.both_feeds(a, p), 5000)
    got = sorted((r.order_id, r.result, r.app_seq, r.psp_seq, r.alert_ts) for r in out.collect())
    assert got == [("x", "matched", 2, 1, None), ("y", "app_only", 4, None, 6000),
                   ("y", "matched", 3, 2, None), ("y", "third_party_only", None, 3, 10000)]


def test_followups_and_alerts(spark):
    df = spark.createDataFrame([("k", 1000), ("k", 11000), ("k", 11001), ("k", 11001)], "user_name string, ts long")
    got = sorted(r.followup_ts for r in stateful.delayed_followups(df, ["user_name"], "ts", 10_000).collect())
    assert got == [11000, 21000, 21001]
    alerts = stateful.deadline_alerts(df, ["user_name"], 10_000).collect()
    assert [(r.user_name, r.alert_ts) for r in alerts] == [("k", 10_000)]


def test_co_map(spark):
    ints = spark.createDataFrame([(1,), (2,), (3,)], "v int")
    longs = spark.createDataFrame([(1,), (2,), (3,)], "v long")
    out = transform.co_map(ints, longs, [F.concat(F.lit("Integer: "), F.col("v")).alias("s")],
                           [F.concat(F.lit("Long: "), F.col("v")).alias("s")])
    assert sorted(r.s for r in out.collect()) == ["Integer: 1", "Integer: 2", "Integer: 3", "Long: 1", "Long: 2",
                                                  "Long: 3"]


def test_emit_fields(spark):
    out = transform.emit_fields(clicks(spark).limit(1), ["user_name", "url"], keep=["seq"])
    assert [(r.field, r.value) for r in out.orderBy("field").collect()] == [(0, "Alice"), (1, "./home")]


def test_render_and_parse_event(spark):
    df = spark.createDataFrame([("Mary", "./home", 1000), ("Bob", None, 230), ("Ann", "./x", 1772409600123)],
                               "user_name string, url string, ts long")
    out = df.select(render_event(F.col("user_name"), F.col("url"), F.col("ts")).alias("s")).collect()
    assert [r.s for r in out] == [
        "Event{user='Mary', url='./home', timestamp=1970-01-01 00:00:01.0}",
        "Event{user='Bob', url=null, timestamp=1970-01-01 00:00:00.23}",
        "Event{user='Ann', url='./x', timestamp=2026-03-02 00:00:00.123}",
    ]
    back = spark.createDataFrame([(out[2].s,)], "s string").select(parse_event(F.col("s")).alias("e")).first().e
    assert (back.user_name, back.url, back.ts) == ("Ann", "./x", 1772409600123)


def test_line_parsers(spark):
    # Made-up raw lines for the parsers, with deliberate defects.
    lines = ["orion,1000,5", "orion,1000, 5", "orion,1000,n/a", ",1,2", "a,1,99999999999", "a,1,2,3", "LYRA,-5,-7"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [(r.valid, r.key, r.ts, r.value) for r in with_metric_fields(df).collect()]
    assert got == [(True, "orion", 1000, 5), (False, None, None, None), (False, None, None, None),
                   (False, None, None, None), (False, None, None, None), (False, None, None, None),
                   (True, "LYRA", -5, -7)]
    clines = ["Mary, ./home, 1000", "Bob,./cart,\t2000\r", " , ./x, 1", "a, b, 1e3", "a, b"]
    df = spark.createDataFrame([(x,) for x in clines], "line string")
    got = [(r.valid, r.user_name, r.url, r.ts) for r in with_click_fields(df).collect()]
    assert got == [(True, "Mary", "./home", 1000), (True, "Bob", "./cart", 2000), (False, None, None, None),
                   (False, None, None, None), (False, None, None, None)]
    raw = [(r.valid, r.user_name, r.url, r.ts) for r in with_click_csv_fields(df).collect()]
    assert raw[0] == (True, "Mary", " ./home", 1000) and raw[2] == (True, " ", " ./x", 1)


def test_click_csv_copy_keeps_spaces(spark, tmp_path):
    from eventlens.plans.exports import CLICK_CSV_OUT_SCHEMA
    from eventlens.sources.files import declare_csv_output_table, read_csv_table

    rows = [("Mary", "./home", 1000), ("Alice", "./cart", 2000), ("Bob", "./prod?id=100", 3000),
            ("Bob", "./cart", 4000), ("Bob", "./home", 5000), ("Mary", "./home", 6000), ("Bob", "./home", 7000),
            ("Bob", "./home", 8000), ("Bob", "./prod?id=10", 9000), ("Mary", "./home", 11000),
            ("Bob", "./cart", 13000), ("Bob", "./cart", 15000)]
    lines = spark.createDataFrame([(f"{u}, {url}, {ts}",) for u, url, ts in rows], "line string")
    parsed = with_click_csv_fields(lines).where("valid")
    parsed.select("user_name", "url").createOrReplaceTempView("click_fixture")
    declare_csv_output_table(spark, "out_fixture", str(tmp_path / "out"), CLICK_CSV_OUT_SCHEMA)
    spark.sql("INSERT INTO out_fixture SELECT url, user_name FROM click_fixture")
    got = sorted(tuple(r) for r in read_csv_table(spark, str(tmp_path / "out"), CLICK_CSV_OUT_SCHEMA).collect())
    assert got == sorted((" " + url, u) for u, url, _ in rows)


def test_sorted_group_iterators_join_groups_across_batches():
    import pandas as pd

    from eventlens.operators.hooks import iter_sorted_group_arrays, iter_sorted_groups

    pdf = pd.DataFrame({"k": ["a", "a", "a", "b", "b", "c"], "w": [0, 0, 5, 5, 5, 0], "v": [1, 2, 3, 4, 5, 6]})
    batches = [pdf.iloc[0:2], pdf.iloc[2:4], pdf.iloc[4:5], pdf.iloc[5:6]]
    frames = [(h, list(g["v"])) for h, g in iter_sorted_groups([b.reset_index(drop=True) for b in batches],
                                                                ["k", "w"])]
    arrays = [(h, list(g["v"])) for h, g in iter_sorted_group_arrays(batches, ["k", "w"])]
    assert frames == arrays == [(("a", 0), [1, 2]), (("a", 5), [3]), (("b", 5), [4, 5]), (("c", 0), [6])]
