"""LibSVM text (``label index:value ...``, 1-based ascending indices) to labelled
feature vectors, with built-in expressions and a JVM-side vector assembler."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def parse_libsvm(lines: DataFrame, num_features: int, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns, ``label`` (double) and ``features`` (a vector of size
    ``num_features``; the assembler stores it sparse when that is smaller). Empty lines
    and lines starting with ``#`` are skipped; trailing spaces are ignored."""
    text = F.rtrim(F.col(line))
    data = lines.where((F.length(text) > 0) & ~F.col(line).startswith("#"))
    tokens = F.split(text, " +")
    pairs = F.transform(
        F.slice(tokens, 2, F.size(tokens)),
        lambda t: F.struct(F.get(F.split(t, ":"), 0).try_cast("int").alias("i"),
                           F.get(F.split(t, ":"), 1).try_cast("double").alias("v")),
    )
    staged = data.select(*keep, F.get(tokens, 0).try_cast("double").alias("label"),
                         F.map_from_entries(F.filter(pairs, lambda e: e["i"].isNotNull())).alias("__kv"))
    cols = [F.coalesce(F.col("__kv")[i], F.lit(0.0)).alias(f"__f{i}") for i in range(1, num_features + 1)]
    wide = staged.select(*keep, "label", *cols)
    assembler = VectorAssembler(inputCols=[f"__f{i}" for i in range(1, num_features + 1)], outputCol="features")
    return assembler.transform(wide).select(*keep, "label", "features")


def libsvm_scan(spark: SparkSession, path: str, num_features: int) -> DataFrame:
    """Read LibSVM text files with Spark's own reader (``label``, ``features``)."""
    return spark.read.format("libsvm").option("numFeatures", num_features).load(path)
