"""One line with the largest time that fits stops no job."""

import datetime as dt

import pytest

from eventlens.operators.transform import TaskLogResource
from eventlens.plans import exports, metrics
from eventlens.sources.tables import CLICK_LINES, METRIC_LINES

LARGEST = 2**63 - 1


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """All lines are made up for this test."""
    path = tmp_path_factory.mktemp("times")
    now = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    times = [1772409600000, 1772409601000, LARGEST, 1772409602000, LARGEST - 1]
    spark.createDataFrame([(i, now, f"k,{t},{i}") for i, t in enumerate(times)], METRIC_LINES).write.parquet(str(path / "metric_lines.parquet"))
    lines = [(i, "f", i, f"u, ./home, {t}") for i, t in enumerate([*times, -LARGEST - 1])]
    spark.createDataFrame(lines, CLICK_LINES).write.parquet(str(path / "click_lines.parquet"))
    return str(path)


@pytest.mark.parametrize("job", [
    "metric_tumbling_sum", "metric_tumbling_avg", "metric_sliding_count", "metric_session_count", "global_metric_session_count",
    "late_metric_window_sum", "late_metric_window_drops", "watermark_audit", "custom_window_aggregate", "custom_window_apply",
])
def test_metric_jobs(spark, folder, job):
    rows = getattr(metrics, job)(spark, folder).collect()
    ends = [r.session_end for r in rows if "session_end" in r]
    assert not ends or max(ends) == LARGEST


def test_validated_ingest(spark, folder):
    rows = {r.line_id: (r.ts, r.event_date) for r in exports.click_line_validated_ingest(spark, folder).collect()}
    assert rows[0] == (1772409600000, dt.date(2026, 3, 2))
    assert [rows[i] for i in (2, 4, 5)] == [(LARGEST, None), (LARGEST - 1, None), (-LARGEST - 1, None)]


def test_task_index_is_logged_at_setup_and_teardown(capfd):
    TaskLogResource(7).close()
    assert [line.split(":")[0] for line in capfd.readouterr().err.splitlines()] == ["task 7"] * 2
