"""Physical plans keep the properties the jobs rely on at scale: hot keys split by
range, top-N trimmed before the shuffle, scans pruned and filtered, joins keyed by time
bucket."""

from pyspark.sql import functions as F

from eventlens.operators.prefix import prefix_aggregate
from eventlens.plans import clicks, payments, topics


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_running_aggregate_partitions_by_key_and_range(spark):
    df = spark.createDataFrame([(i, "hot", i) for i in range(100)], "seq long, key string, v long")
    out = prefix_aggregate(df, ["key"], ["seq"], {"s": ("sum", "v")}, bucket_width=10)
    text = plan_text(out)
    assert "hashpartitioning(key" in text and "__bucket" in text
    parts = out.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert len(parts) > 1


def test_top_n_is_trimmed_before_the_shuffle(spark, sf_small):
    text = plan_text(clicks.top_urls_sliding_window(spark, sf_small))
    assert text.count("WindowGroupLimit") >= 2


def test_scan_prunes_columns_and_pushes_filters(spark, sf_small):
    df = clicks.top_urls_sliding_window(spark, sf_small)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<seq:bigint,url:string,ts:bigint>" in text or (
        "struct<seq:bigint,url:string,ts:bigint>" in text)
    assert "IsNotNull(url)" in text
    assert "arrived_at" not in text and "user_name" not in text


def test_reconciliation_joins_on_time_buckets(spark, sf_small):
    text = plan_text(payments.payment_reconciliation(spark, sf_small))
    assert "__b" in text


def test_topic_start_offsets_are_broadcast(spark, sf_small):
    text = plan_text(topics.topic_replay_from_time(spark, sf_small))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
