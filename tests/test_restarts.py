"""Streams that keep their own tables: stopped and started again, with rows that come late,
they end with the same result as one pass over everything."""

import os
import datetime as dt
import random
from collections import Counter

import pytest

from eventlens.plans import clicks, exports, payments, profiles, text
from eventlens.sources.tables import SCHEMAS
from eventlens.streaming import runner
from eventlens.streaming.runner import KeyedTable, StreamRun


@pytest.fixture
def in_parts(spark, tmp_path):
    """Writes a table's rows as one more file of its folder, as a log would receive them."""

    def add(name, rows):
        frame = spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1)
        frame.write.mode("append").parquet(str(tmp_path / "tables" / f"{name}.parquet"))
        return str(tmp_path / "tables")

    return add


def view(seq, user, ts, feed="web", url="./home"):
    return (seq, user, url, ts, feed, None)


def test_chunks_are_delivered_once_over_three_runs(spark, tmp_path, in_parts):
    run = StreamRun(spark, "chunks", root=str(tmp_path / "run"))
    sizes, seq, rows, complete = [(13, 0), (4, 10), (26, 3)], 0, [], set()
    for web, app in sizes:
        fresh = [view(seq + i, "u", 0, "web" if i < web else "app") for i in range(web + app)]
        rows, seq = rows + fresh, seq + web + app
        found = exports.buffered_chunk_sink(spark, in_parts("page_views", fresh), run=run).collect()
        assert sorted(r.seq for r in found) == list(range(seq))
        now = {(r.feed, r.chunk_no, r.seq) for r in found if r.complete}
        assert complete <= now
        complete = now
        for feed in ("web", "app"):
            own = [s for s, *_, f, _ in rows if f == feed]
            want = {(s, i // 10 + 1, i // 10 < len(own) // 10) for i, s in enumerate(own)}
            assert {(r.seq, r.chunk_no, r.complete) for r in found if r.feed == feed} == want
    again = exports.buffered_chunk_sink(spark, str(tmp_path / "tables"), run=run).collect()
    assert Counter(again) == Counter(found)


def test_sequential_reconciliation_over_three_runs(spark, tmp_path, in_parts):
    rng = random.Random(5)
    feeds = {"app_payments": [], "psp_payments": []}
    for seq in range(150):
        order, ts = f"order-{rng.randrange(12)}", rng.randrange(0, 40_000, 500)
        feeds["app_payments"].append((seq, order, "web", ts))
        feeds["psp_payments"].append((seq, order, "psp-a", None, ts + rng.randrange(0, 9_000, 500)))
    run = StreamRun(spark, "payments", root=str(tmp_path / "run"))
    for start in range(0, 150, 50):
        for name, rows in feeds.items():
            # The row before is delivered again.
            folder = in_parts(name, rows[max(0, start - 1) : start + 50])
        got = payments.payment_reconciliation_sequential_stream(spark, folder, run=run)
        want = payments.payment_reconciliation_sequential(spark, folder)
        assert got.columns == want.columns
        assert Counter(got.collect()) == Counter(want.collect())
    reached = min(max(ts for *_, ts in rows) for rows in feeds.values())
    open_ = payments.payment_reconciliation_sequential_stream(spark, folder, run=run, closed=False)
    assert Counter(open_.collect()) == Counter(r for r in want.collect() if r.alert_ts is None or r.alert_ts < reached)


def test_periodic_reports_over_three_runs(spark, tmp_path, in_parts):
    rng = random.Random(3)
    rows = [view(i, rng.choice(["hot", "hot", "a", "b"]), rng.randrange(0, 3_000_000, 1_000)) for i in range(900)]
    run = StreamRun(spark, "reports", root=str(tmp_path / "run"))
    for start in range(0, 900, 300):
        folder = in_parts("page_views", rows[start : start + 300])
        got = clicks.periodic_user_page_views_stream(spark, folder, run=run).collect()
        times = {}
        for _, user, _, ts, *_ in rows[: start + 300]:
            times.setdefault(user, []).append(ts)
        want = set()
        for user, own in times.items():
            due = -1
            while any(t > due for t in own):
                due = min(t for t in own if t > due) + 10_000
                want.add((user, due, sum(t <= due for t in own)))
        assert len(got) == len(want) and {tuple(r) for r in got} == want
    open_ = clicks.periodic_user_page_views_stream(spark, folder, run=run, closed=False).collect()
    last = max(r[3] for r in rows)
    assert {tuple(r) for r in open_} == {r for r in want if r[1] < last}


def test_report_stream_takes_bounded_batches(spark, tmp_path, in_parts):
    rng = random.Random(4)
    for start in (0, 100, 200):
        folder = in_parts("page_views", [view(start + i, rng.choice("ab"), rng.randrange(0, 900_000, 500)) for i in range(100)])
    run = StreamRun(spark, "bounded", root=str(tmp_path / "run"))
    got = clicks.periodic_user_page_views_stream(spark, folder, run=run, bytes_per_trigger=1)
    assert Counter(got.collect()) == Counter(clicks.periodic_user_page_views(spark, folder).collect())
    assert len([name for name in os.listdir(os.path.join(run.checkpoint, "commits")) if name.isdigit()]) == 3


def test_late_click_replaces_reports(spark, tmp_path, in_parts):
    run = StreamRun(spark, "late", root=str(tmp_path / "run"))
    folder = in_parts("page_views", [view(1, "u", 1_000), view(2, "u", 105_000)])
    clicks.periodic_user_page_views_stream(spark, folder, run=run)
    in_parts("page_views", [view(3, "u", 5_000)])
    got = clicks.periodic_user_page_views_stream(spark, folder, run=run).collect()
    assert sorted(map(tuple, got)) == [("u", 11_000, 2), ("u", 115_000, 3)]


def test_counts_by_user_over_three_runs(spark, tmp_path, in_parts):
    run = StreamRun(spark, "counts", root=str(tmp_path / "run"))
    rows = [view(i, f"u{i % 7}", i, url=None if i % 3 == 0 or i % 7 == 6 else "./home") for i in range(90)]
    for start in (0, 30, 60):
        folder = in_parts("page_views", rows[start : start + 30])
        for _ in range(2):  # the second call finds nothing new
            got = exports.user_view_count_upsert(spark, folder, run=run).collect()
            want = Counter({f"u{i}": 0 for i in range(7)})
            want.update(u for _, u, url, *_ in rows[: start + 30] if url)
            assert len(got) == 7 and {r.user_name: r.cnt for r in got} == dict(want)


def test_keyed_table_merges_changes_and_ignores_replays(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runner, "COMPACT_AFTER", 3)
    table = KeyedTable(spark, str(tmp_path / "table"), ["k"])
    want = {}
    for batch in range(8):
        fresh = {None if batch % 4 == 0 else f"k{batch % 4}": batch, "always": batch}
        want |= fresh
        for value in (0, 1000):  # a replay changes nothing, whatever it brings
            rows = [(k, v + value) for k, v in fresh.items()]
            table.apply(spark.createDataFrame(rows, "k string, v long"), batch)
        got = table.current().collect()
        assert len(got) == len(want) and {r.k: r.v for r in got} == want
    assert len(table.full.finished()) > 1
    assert {r.k: r.v for r in table.before(1).collect()} == {None: 0, "always": 0}


def test_profile_history_is_corrected_by_late_records(spark, tmp_path, in_parts):
    def day(n):
        return dt.datetime(2026, 3, n, tzinfo=dt.timezone.utc)

    def history():
        found = profiles.profile_history(spark, folder, run=run).collect()
        naive = [(r.name, r.valid_from.day, r.valid_to and r.valid_to.day, r.favorite_number, r.favorite_color) for r in found]
        return sorted(naive, key=lambda r: r[:2])

    run = StreamRun(spark, "history", root=str(tmp_path / "run"))
    folder = in_parts("profile_updates", [(1, "ann", day(1), None, "red"), (2, "ann", day(2), None, "red"),
                                          (3, "ann", day(5), None, "blue"), (4, "bob", day(1), 7, None)])
    first = [("ann", 1, 5, None, "red"), ("ann", 5, None, None, "blue"), ("bob", 1, None, 7, None)]
    assert history() == first
    # A copy and an older record of the same instant change nothing.
    in_parts("profile_updates", [(3, "ann", day(5), None, "blue"), (0, "ann", day(5), 1, "green")])
    assert history() == first
    in_parts("profile_updates", [(5, "ann", day(3), 4, "red"), (6, "bob", day(2), None, None)])
    assert history() == [("ann", 1, 3, None, "red"), ("ann", 3, 5, 4, "red"), ("ann", 5, None, None, "blue"),
                         ("bob", 1, 2, 7, None), ("bob", 2, None, None, None)]


def test_word_numbers_continue_over_three_runs(spark, tmp_path, in_parts, monkeypatch):
    monkeypatch.setattr(text, "NUMBERED_AT_ONCE", 4)
    run = StreamRun(spark, "words", root=str(tmp_path / "run"))
    words = Counter()
    for lines in (["lo lo ka", "", "lo"], ["  lo  "], ["Ka lo " * 9, None, "   "]):
        folder = in_parts("text_lines", [(i, line) for i, line in enumerate(lines)])
        words.update(w for line in lines if line is not None and (line == "" or line.strip(" ")) for w in line.rstrip(" ").split(" "))
        for _ in range(2):  # the second call finds nothing new
            got = text.streaming_word_count_live(spark, folder, run=run).collect()
            assert Counter(map(tuple, got)) == Counter((w, i + 1) for w, n in words.items() for i in range(n))
