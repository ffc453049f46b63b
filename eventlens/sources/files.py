"""File sources and sinks: text lines, CSV tables, Parquet with a declared schema, and
written intermediate tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.session import job_folder


def text_scan(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """One row per line (column ``value``) of the text files under ``path``."""
    return spark.readStream.text(path) if streaming else spark.read.text(path)


def csv_table_scan(spark: SparkSession, name: str, path: str, schema: T.StructType,
                   streaming: bool = False) -> DataFrame:
    """Headerless, unquoted CSV files under ``path`` as view ``name`` with an explicit
    schema; as a stream, every new file is read once. Fields keep their spaces."""
    if not streaming:
        return declare_csv_table(spark, name, path, schema)
    df = (
        spark.readStream.schema(schema)
        .option("header", "false")
        .option("quote", "\u0000")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    df.createOrReplaceTempView(name)
    return df


_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Free the disk that each query inside this block shuffled through as soon as it ends,
    instead of when its plan is garbage collected."""
    old = spark.conf.get(_SHUFFLE_CLEANUP_CONF, None)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(_SHUFFLE_CLEANUP_CONF)
        else:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, old)


def write_table(df: DataFrame, spark: SparkSession, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the checkpoint root and return the
    written table. This cuts the lineage: later stages and retries read the files, and what
    was shuffled to get there is freed."""
    return _written(df, spark, job_folder(spark, name), partition_by)


@contextmanager
def passing_table(df: DataFrame, spark: SparkSession, name: str) -> Iterator[DataFrame]:
    """``write_table`` for a table that only the jobs run inside this block read. Its folder
    is removed afterwards."""
    folder = job_folder(spark, name)
    try:
        yield _written(df, spark, folder)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _written(df: DataFrame, spark: SparkSession, path: str, partition_by: list[str] | None = None) -> DataFrame:
    with shuffles_freed(df.sparkSession):
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
    # The written schema is known; giving it also reads back an empty result.
    return spark.read.schema(df.schema).parquet(path)


def declare_csv_table(spark: SparkSession, name: str, path: str, schema: T.StructType) -> DataFrame:
    """Declare headerless, unquoted CSV files as a table with an explicit schema.

    Fields keep leading and trailing spaces; numbers that do not parse become null.
    """
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {name} ({cols}) USING csv "
        f"OPTIONS (path '{path}', header 'false', quote '\\u0000', escape '\\u0000', "
        f"ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false')"
    )
    return spark.table(name)


def declare_csv_output_table(spark: SparkSession, name: str, path: str, schema: T.StructType) -> DataFrame:
    """Declare a headerless CSV table at ``path`` that ``INSERT INTO`` appends to; values
    keep their leading and trailing spaces. The declaration is session-scoped (a
    temporary view over the folder), so nothing is added to a shared catalog."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    _make_folder(spark, path)
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {name} ({cols}) USING csv "
        f"OPTIONS (path '{path}', header 'false', "
        f"ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false')"
    )
    return spark.table(name)


def _make_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` (and parents) on its file system if it does not exist yet."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(p)


def csv_insert(df: DataFrame, path: str) -> None:
    """Append rows to a headerless CSV table folder, keeping leading and trailing spaces."""
    (
        df.write.mode("append")
        .option("header", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV table folder written by ``csv_insert`` or ``INSERT INTO`` a declared
    CSV table: an empty unquoted field is null and a quoted empty field (``""``) is the
    empty string, so both round-trip."""
    return (
        spark.read.schema(schema)
        .option("header", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", "\u0000")
        .csv(path)
    )


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast the declared fields; optional fields missing from ``df`` become
    typed nulls. Rows with a null in a required field are rejected with an error."""
    cols = []
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType)
        if not f.nullable:
            c = F.when(c.isNull(), F.raise_error(F.lit(f"required field {f.name} is null"))).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def parquet_sink(df: DataFrame, path: str, schema: T.StructType, mode: str = "errorifexists") -> None:
    """Write rows conformed to ``schema`` as Parquet."""
    conform(df, schema).write.mode(mode).parquet(path)


def rolling_text_sink(df: DataFrame, path: str, max_rows: int | None = None, tasks: int | None = None) -> None:
    """Write the single string column of ``df`` as UTF-8 text part files, each file
    holding at most ``max_rows`` lines, written by ``tasks`` tasks."""
    out = df.repartition(tasks) if tasks else df
    writer = out.write.mode("append")
    if max_rows:
        writer = writer.option("maxRecordsPerFile", max_rows)
    writer.text(path)
