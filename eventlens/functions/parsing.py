"""Parsing raw delimited lines into typed columns, with an explicit validity flag so that
bad lines can be quarantined instead of failing the job or turning into silent nulls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An optional minus sign followed by ASCII digits, nothing else.
INTEGER_PATTERN = r"\A-?[0-9]+\z"
# Characters U+0000 to U+0020 at either end of a field.
EDGE_CONTROL_PATTERN = r"\A[\x00-\x20]+|[\x00-\x20]+\z"
# Spaces, tabs and carriage returns at either end of a field.
EDGE_BLANK_PATTERN = r"\A[ \t\r]+|[ \t\r]+\z"


def split_fields(line: Column, sep: str = ",") -> Column:
    """All fields of a line, keeping empty ones (``split`` with limit -1). Read fields
    with ``F.get``, which gives null past the end instead of failing."""
    return F.split(line, sep, -1)


def strict_integer(text: Column, type_name: str) -> Column:
    """``text`` as an integer of ``type_name`` when it is an optional '-' and digits that
    fit the type, else null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(type_name))


def trim_controls(text: Column) -> Column:
    """Remove characters U+0000 to U+0020 at both ends."""
    return F.regexp_replace(text, EDGE_CONTROL_PATTERN, "")


def trim_blanks(text: Column) -> Column:
    """Remove spaces, tabs and carriage returns at both ends."""
    return F.regexp_replace(text, EDGE_BLANK_PATTERN, "")


def _split_once(df: DataFrame, line: str, n: int, sep: str = ",") -> DataFrame:
    """Split ``line`` once into its own column, then take the first ``n`` fields and the
    field count; later expressions read these columns instead of splitting again."""
    staged = df.withColumn("__fields", split_fields(F.col(line), sep))
    cols = [F.size("__fields").alias("__n")] + [F.get("__fields", i).alias(f"__f{i}") for i in range(n)]
    return staged.select("*", *cols).drop("__fields")


def _finish(df: DataFrame, valid: Column, out: dict[str, Column], n: int) -> DataFrame:
    valid = F.coalesce(valid, F.lit(False))
    staged = df.withColumn("valid", valid)
    cols = [F.when(F.col("valid"), c).alias(name) for name, c in out.items()]
    return staged.select("*", *cols).drop("__n", *[f"__f{i}" for i in range(n)])


def with_metric_fields(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``valid``, ``key``, ``ts`` and ``value`` parsed from ``key,ts,value`` lines,
    nothing trimmed. Valid means exactly three fields, a non-empty key, a BIGINT ``ts``
    and an INT ``value``, each number an optional '-' and digits; the parsed columns
    are null on invalid lines."""
    s = _split_once(df, line, 3)
    s = s.withColumn("__ts", strict_integer(F.col("__f1"), "bigint")).withColumn(
        "__value", strict_integer(F.col("__f2"), "int"))
    valid = (F.col("__n") == 3) & (F.length("__f0") > 0) & F.col("__ts").isNotNull() & F.col("__value").isNotNull()
    out = _finish(s, valid, {"key": F.col("__f0"), "ts": F.col("__ts"), "value": F.col("__value")}, 3)
    return out.drop("__ts", "__value")


def with_click_fields(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``valid``, ``user_name``, ``url`` and ``ts`` parsed from ``user_name, url, ts``
    lines with every field trimmed of U+0000 to U+0020. Valid means exactly three
    fields, a non-empty user and URL and a BIGINT ``ts``."""
    s = _split_once(df, line, 3)
    s = s.select("*", trim_controls(F.col("__f0")).alias("__user"), trim_controls(F.col("__f1")).alias("__url"),
                 strict_integer(trim_controls(F.col("__f2")), "bigint").alias("__ts"))
    valid = (F.col("__n") == 3) & (F.length("__user") > 0) & (F.length("__url") > 0) & F.col("__ts").isNotNull()
    out = _finish(s, valid, {"user_name": F.col("__user"), "url": F.col("__url"), "ts": F.col("__ts")}, 3)
    return out.drop("__user", "__url", "__ts")


def with_click_csv_fields(df: DataFrame, line: str = "line") -> DataFrame:
    """Add the raw CSV reading of click lines: ``user_name`` and ``url`` exactly as
    between the commas (leading spaces kept) and ``ts`` as an integer after removing
    blanks at its ends; ``valid`` means three fields and a BIGINT ``ts``."""
    s = _split_once(df, line, 3)
    s = s.withColumn("__ts", strict_integer(trim_blanks(F.col("__f2")), "bigint"))
    valid = (F.col("__n") == 3) & F.col("__ts").isNotNull()
    out = _finish(s, valid, {"user_name": F.col("__f0"), "url": F.col("__f1"), "ts": F.col("__ts")}, 3)
    return out.drop("__ts")


# Days from 1970-01-01 to 0001-01-01 and to 9999-12-31.
FIRST_DAY, LAST_DAY = -719_162, 2_932_896


def utc_date_of_ms(ts: Column) -> Column:
    """UTC calendar date of an epoch-millisecond time, independent of the session zone; null
    for times outside the years 1 to 9999."""
    day = F.floor(ts / F.lit(86_400_000))
    return F.when(day.between(FIRST_DAY, LAST_DAY), F.date_from_unix_date(F.least(F.greatest(day, F.lit(FIRST_DAY)), F.lit(LAST_DAY)).cast("int")))
