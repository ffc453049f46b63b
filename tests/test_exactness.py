"""Lines, times and folds at the edges of what the parsers and running values accept."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlens.functions.parsing import strict_integer
from eventlens.functions.render import parse_event
from eventlens.functions.tokens import line_tokens
from eventlens.operators.windows import assign_windows


def test_integers_take_no_line_end(spark):
    rows = spark.createDataFrame([("5",), ("-5",), ("5\r",), ("5\n",), (" 5",), ("5" * 30,)], "t string")
    assert [r.v for r in rows.select(strict_integer(F.col("t"), "long").alias("v")).collect()] == [5, -5, None, None, None, None]


def test_only_trailing_spaces_are_removed_from_lines(spark):
    rows = spark.createDataFrame([("abc  \r",), ("abc  ",), ("   ",), ("",)], "line string")
    assert [r.t for r in rows.select(line_tokens(F.col("line")).alias("t")).collect()] == [["abc", "", "\r"], ["abc"], [], [""]]


def test_clock_times_out_of_range_are_no_event(spark):
    text = "Event{{user='a', url='b', timestamp=2026-03-02 {}.1}}"
    rows = spark.createDataFrame([(text.format("23:59:59"),), (text.format("25:61:59"),)], "t string")
    assert [r.u for r in rows.select(parse_event(F.col("t"))["user_name"].alias("u")).collect()] == ["a", None]


def test_windows_of_times_beyond_any_date(spark):
    nanoseconds = 1_772_409_600_000_000_123
    rows = spark.createDataFrame([(nanoseconds,), (-1,), (None,)], "ts long")
    got = assign_windows(rows, "ts", 5000, 2000).groupBy("ts").agg(F.sort_array(F.collect_list("window_start")).alias("s")).collect()
    want = {t: [s for s in range(t - t % 2000 - 6000, t + 1, 2000) if s <= t < s + 5000] for t in (nanoseconds, -1)}
    assert {r.ts: r.s for r in got} == want
