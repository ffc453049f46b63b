"""Every job runs on empty tables (the feed schemas with no rows) and returns no rows,
except the regression jobs, which need data to fit."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from eventlens.plans import clicks, exports, metrics, payments, profiles, reports, text, topics
from eventlens.sources.tables import SCHEMAS

ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary(),
               "timestamp": pa.timestamp("us", tz="UTC")}

JOBS = [
    (clicks, ["top_urls_sliding_window", "top_urls_window_report", "user_tumbling_view_count",
              "user_tumbling_late_drops", "url_window_page_views", "periodic_user_page_views",
              "delayed_view_followups", "deadline_alerts", "user_session_summary", "feed_lateness_report",
              "feed_union", "user_url_fields", "view_routing", "view_rebalance", "click_timestamps_task_map",
              "user_running_view_count", "user_click_changelog", "hourly_distinct_users_approx",
              "url_heavy_hitters_approx", "custom_keyed_process", "periodic_user_page_views_stream",
              "view_profile_enrichment"]),
    (exports, ["user_click_filter", "user_click_count", "user_view_count_upsert", "view_dedup_stream", "resumable_view_ingest",
               "click_text_file_export", "click_topic_publish", "buffered_chunk_sink", "catalog_view_scan",
               "profile_parquet_export", "profile_merge", "click_line_validated_ingest", "click_csv_table_copy",
               "click_line_quarantine"]),
    (metrics, ["metric_line_ingest", "metric_line_quarantine", "metric_tumbling_sum", "metric_tumbling_avg",
               "metric_sliding_count", "metric_session_count", "global_metric_session_count",
               "metric_count_window_sum", "metric_every_n_avg", "metric_every_n_avg_stream",
               "late_metric_window_sum", "late_metric_window_drops", "watermark_audit",
               "line_processing_time_count", "metric_running_sum", "metric_running_min_max",
               "metric_running_extreme_row", "metric_running_reduce", "custom_window_aggregate",
               "custom_window_apply", "metric_spike_alerts"]),
    (payments, ["payment_reconciliation", "payment_reconciliation_sequential", "payment_reconciliation_sequential_stream",
                "payment_window_join",
                "payment_feed_co_map", "reconciliation_hourly_summary", "payment_match_latency",
                "payment_delay_quantiles_approx"]),
    (topics, ["topic_read_decoded", "topic_replay_from_offset", "topic_replay_from_time",
              "topic_hourly_user_counts", "topic_partition_summary", "topic_relay", "topic_click_landing"]),
    (text, ["batch_word_count", "streaming_word_count", "streaming_word_count_stream", "streaming_word_count_live"]),
    (reports, ["daily_page_report", "product_conversion_report", "user_retention_report", "daily_settlement_report"]),
    (profiles, ["profile_history"]),
]


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name, schema in SCHEMAS.items():
        fields = [pa.field(f.name, ARROW_TYPES[f.dataType.simpleString()]) for f in schema.fields]
        pq.write_table(pa.Table.from_pylist([], schema=pa.schema(fields)), str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.mark.parametrize("mod,name", [(m, n) for m, names in JOBS for n in names])
def test_job_on_empty_tables(spark, empty_dir, mod, name):
    assert getattr(mod, name)(spark, empty_dir).count() == 0
