"""Topic records become clicks, rejects and retries that add up; clicks meet the profile of
their moment."""

import datetime as dt

from eventlens.operators import prefix
from eventlens.operators.joins import latest_before
from eventlens.plans import topics
from eventlens.sources.tables import TOPIC_RECORDS


def test_landing_splits_records_into_clicks_rejects_and_retries(spark):
    """All records are made up for this test."""
    at = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    event = "Event{user='%s', url='%s', timestamp=2026-03-02 10:00:01.%s}"
    good = [
        ("clicks", event % ("ann", "./home", "5"), ("ann", "./home", 1772445601500)),
        ("clicks", event % ("a', url='b", "c', timestamp=d\n", "25"), ("a", "b', url='c', timestamp=d\n", 1772445601250)),
        ("clicks-app", "bob, ./a,b, -7", ("bob", "./a,b", -7)),
        ("clicks-app", " bob,  ./c, 7", (" bob", " ./c", 7)),
    ]
    bad = [
        ("clicks", event % ("", "./home", "5")), ("clicks", event % ("ann", "", "5")), ("clicks", event % ("ann", "x", "1234")),
        ("clicks", "Event{user='ann', url='x', timestamp=2026-02-30 10:00:01.5}"), ("clicks", "x" + event % ("ann", "x", "1")),
        ("clicks-app", "bob, ./home"), ("clicks-app", "bob, ./home, 1, 2"), ("clicks-app", "bob, ./home, 9223372036854775808"),
        ("clicks-app", "bob, , 1"), ("clicks-app", b"b\xffb, ./home, 1"), ("clicks", ""),
    ]
    values = [(topic, v if isinstance(v, bytes) else v.encode()) for topic, v, *_ in [*good, *bad]]
    rows = [(None if i % 2 else b"k", v, topic, 0, i, at) for i, (topic, v) in enumerate(values)]
    # The same record again, twice; then once with another key and once in another partition.
    again = [(b"k", values[0][1], "clicks", 0, 100 + i, at) for i in range(2)]
    other = [(b"other", values[0][1], "clicks", 0, 200, at), (b"k", values[0][1], "clicks", 1, 200, at)]
    records = spark.createDataFrame([*rows, *again, *other, (b"k", b"x", "elsewhere", 0, 0, at)], TOPIC_RECORDS)
    landed = topics.land_clicks(records)
    got = {(r.topic, r.partition, r.offset): (r.user_name, r.url, r.ts) for r in landed.clicks.collect()}
    want = {(topic, 0, i): click for i, (topic, _, click) in enumerate(good)}
    assert got == want | {("clicks", 0, 200): good[0][2], ("clicks", 1, 200): good[0][2]}
    rejected = {(r.topic, r.offset): bytes(r.value) for r in landed.rejected.collect()}
    assert rejected == {(topic, i): v for i, (topic, v) in enumerate(values) if i >= len(good)}
    assert landed.retries == 2


def test_latest_record_at_each_event(spark, monkeypatch):
    monkeypatch.setattr(prefix, "ROWS_PER_BUCKET", 3)
    records = [("a", 10, 1, "x"), ("a", 20, 2, None), ("a", 20, 3, "z"), ("a", 15, 4, "late"), ("b", 50, 5, "b"), ("c", 1, 6, "c")]
    events = [(i, key, t) for i, (key, t) in enumerate((k, t) for k in "abd" for t in (-5, 9, 10, 14, 15, 19, 20, 50, 10**15))]
    found = latest_before(
        spark.createDataFrame(events, "id long, key string, t long"),
        spark.createDataFrame(records, "key string, since long, version long, colour string"), "key", "t", "since", "version",
    ).collect()
    assert sorted((r.id, r.key, r.t) for r in found) == events
    for r in found:
        held = max((x for x in records if x[0] == r.key and x[1] <= r.t), key=lambda x: x[1:3], default=None)
        assert (r.record and (r.record.since, r.record.version, r.record.colour)) == (held and held[1:])
