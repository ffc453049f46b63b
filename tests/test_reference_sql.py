"""Every job that has reference SQL beside it returns exactly the SQL's rows, on the
small tables, on the tables with odd rows, and with tiny order and time buckets so that
the cross-bucket stitching of running aggregates and sessions is exercised."""

import os

import pytest

from eventlens.operators import prefix, stateful, windows
from eventlens.plans import clicks, exports, metrics, payments, profiles, reports, text, topics
from oracle import assert_same

MODULES = [clicks, exports, metrics, payments, profiles, reports, text, topics]
# Jobs whose reference SQL states an exact bound rather than their own answer.
APPROXIMATE = {"hourly_distinct_users_approx", "url_heavy_hitters_approx"}
# Jobs whose SQL is too slow to run on larger inputs (a recursive definition).
SLOW_SQL = {"periodic_user_page_views"}


def pairs():
    out = []
    for mod in MODULES:
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_"):
                fn_name = name[: -len("_SQL")].lower()
                if hasattr(mod, fn_name) and fn_name not in APPROXIMATE:
                    out.append(pytest.param(getattr(mod, fn_name), getattr(mod, name), id=fn_name))
    return out


@pytest.mark.parametrize("fn,sql", pairs())
def test_small_tables(spark, sf_small, fn, sql):
    assert_same(fn(spark, sf_small), sf_small, sql)


@pytest.mark.parametrize("fn,sql", pairs())
def test_odd_rows(spark, odd_dir, fn, sql):
    if fn.__name__ in SLOW_SQL:
        pytest.skip("reference SQL is recursive and slow on this input")
    assert_same(fn(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("fn,sql", [p for p in pairs() if p.id in {
    "top_urls_sliding_window", "user_tumbling_view_count", "periodic_user_page_views", "user_session_summary",
    "feed_lateness_report", "feed_union", "user_running_view_count", "user_click_changelog", "custom_keyed_process",
    "metric_session_count", "global_metric_session_count", "metric_count_window_sum", "metric_every_n_avg",
    "late_metric_window_sum", "watermark_audit", "metric_running_sum", "metric_running_min_max",
    "metric_running_extreme_row", "metric_running_reduce", "streaming_word_count", "buffered_chunk_sink",
    "profile_history", "metric_spike_alerts", "daily_page_report", "product_conversion_report",
}])
def test_many_small_buckets(spark, sf_small, monkeypatch, fn, sql):
    monkeypatch.setattr(prefix, "ROWS_PER_BUCKET", 37)
    monkeypatch.setattr(windows, "SESSION_BUCKET_MS", 1_700)
    monkeypatch.setattr(stateful, "BLOCK_MS", 10_000)
    assert_same(fn(spark, sf_small), sf_small, sql)


def test_data_folders_exist(sf_small, odd_dir):
    assert os.path.isdir(sf_small) and os.path.isdir(odd_dir)
