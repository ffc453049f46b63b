"""Ordered values are cut into ranges that hold similar numbers of rows, and medians of
groups follow from them exactly."""

import random
import statistics

from pyspark.sql import functions as F

from eventlens.operators import prefix


def test_outlying_values_leave_rows_spread(spark, monkeypatch):
    monkeypatch.setattr(prefix, "ROWS_PER_BUCKET", 500)
    far = spark.createDataFrame([(-(1 << 62),), ((1 << 63) - 1,)], "at long")
    rows = spark.range(10_000).select(F.col("id").alias("at")).union(far)
    width = prefix.bucket_width_column(rows, "at")
    sizes = [r["count"] for r in rows.groupBy(F.floor(F.col("at") / width)).count().collect()]
    assert sum(sizes) == 10_002 and max(sizes) <= 1_000 and len(sizes) >= 10
    got = prefix.prefix_aggregate(rows, [], ["at"], {"n": ("count", "at")})
    assert [r.n for r in got.orderBy("at").collect()] == list(range(1, 10_003))
