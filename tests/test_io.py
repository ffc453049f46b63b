"""File sources and sinks: declared CSV tables keep spaces, text and LibSVM readers,
and rolling text part files."""

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.plans import regression
from eventlens.sources import files, libsvm

CLICK_CSV = ["Mary, ./home, 1000", "Alice, ./cart, 2000", "Bob, ./prod?id=100, 3000", "Bob, ./cart, 4000"]


def test_declared_csv_table_keeps_leading_spaces(spark, tmp_path):
    src = tmp_path / "clicks"
    src.mkdir()
    (src / "part-0.csv").write_text("\n".join(CLICK_CSV) + "\n", encoding="utf-8")
    schema = T.StructType([T.StructField("user_name", T.StringType()), T.StructField("url", T.StringType()),
                           T.StructField("ts", T.StringType())])
    table = files.declare_csv_table(spark, "click_csv_input", str(src), schema)
    rows = sorted((r.user_name, r.url, int(r.ts.strip())) for r in table.collect())
    assert rows == sorted((u, " " + url, ts) for u, url, ts in
                          (("Mary", "./home", 1000), ("Alice", "./cart", 2000), ("Bob", "./prod?id=100", 3000),
                           ("Bob", "./cart", 4000)))


def test_csv_insert_round_trip(spark, tmp_path):
    schema = T.StructType([T.StructField("url", T.StringType()), T.StructField("user_name", T.StringType())])
    df = spark.createDataFrame([(" ./home", "Mary"), (" ./cart ", " Bob"), ("", "x")], schema)
    path = str(tmp_path / "out")
    files.csv_insert(df, path)
    files.csv_insert(df.limit(1), path)
    back = sorted(tuple(r) for r in files.read_csv_table(spark, path, schema).collect())
    assert back == sorted([(" ./home", "Mary"), (" ./cart ", " Bob"), ("", "x"), (" ./home", "Mary")])


def test_text_scan_and_rolling_sink(spark, tmp_path):
    lines = spark.createDataFrame([(f"line {i}",) for i in range(25)], "value string")
    path = str(tmp_path / "text")
    files.rolling_text_sink(lines, path, max_rows=10, tasks=2)
    parts = [p for p in os.listdir(path) if p.startswith("part-")]
    assert len(parts) >= 3
    assert sorted(r.value for r in files.text_scan(spark, path).collect()) == sorted(f"line {i}" for i in range(25))


def test_libsvm_reader_matches_parser(spark, sf_small, tmp_path):
    raw = spark.read.parquet(os.path.join(sf_small, "labelled_points.parquet"))
    data = raw.where((F.length(F.regexp_replace("line", " +$", "")) > 0) & ~F.col("line").startswith("#"))
    path = str(tmp_path / "points")
    data.select(F.regexp_replace("line", " +$", "").alias("value")).coalesce(1).write.text(path)
    ours = sorted((r.label, tuple(r.features.toArray())) for r in regression.labelled_points_scan(spark, sf_small)
                  .collect())
    spark_reader = sorted((r.label, tuple(r.features.toArray())) for r in libsvm.libsvm_scan(spark, path, 79)
                          .collect())
    assert ours == spark_reader


def shuffle_files(spark):
    found = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
    return {f for f in found.split("\n") if "shuffle_" in f}


def test_a_written_table_leaves_no_shuffle_files(spark):
    before = shuffle_files(spark)
    counted = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    table = files.write_table(counted, spark, "counted")
    assert shuffle_files(spark) <= before
    assert table.count() == 7


def test_a_passing_table_is_removed_after_use(spark):
    with files.passing_table(spark.range(5).toDF("n"), spark, "passing") as table:
        folder = os.path.dirname(table.inputFiles()[0].removeprefix("file://"))
        assert table.count() == 5 and os.path.isdir(folder)
    assert not os.path.exists(folder)
