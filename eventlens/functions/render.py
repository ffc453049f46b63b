"""Text renderings of click events and the parsing of those renderings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The rendered click: Event{user='U', url='X', timestamp=yyyy-MM-dd HH:mm:ss.f} (UTC,
# milliseconds without trailing zeros, ".0" when whole).
EVENT_PATTERN = (
    r"(?s)\AEvent\{user='(.*?)', url='(.*)', "
    r"timestamp=([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\.([0-9]{1,3})\}\z"
)


def utc_wall_clock(ts_ms: Column) -> Column:
    """Epoch milliseconds as a TIMESTAMP_NTZ holding the UTC wall-clock time; formatting
    it does not depend on the session time zone."""
    return F.timestamp_add("MILLISECOND", ts_ms, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def event_time_text(ts_ms: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.f`` in UTC with the milliseconds' trailing zeros removed."""
    ms = F.pmod(ts_ms, F.lit(1000))
    frac = F.when(ms == 0, F.lit("0")).otherwise(F.regexp_replace(F.lpad(ms.cast("string"), 3, "0"), "0+$", ""))
    return F.concat(F.date_format(utc_wall_clock(ts_ms), "yyyy-MM-dd HH:mm:ss"), F.lit("."), frac)


def render_event(user: Column, url: Column, ts_ms: Column) -> Column:
    """``Event{user='U', url='X', timestamp=T}``; a null URL is written as null."""
    url_text = F.when(url.isNull(), F.lit("null")).otherwise(F.concat(F.lit("'"), url, F.lit("'")))
    return F.concat(
        F.lit("Event{user='"), user, F.lit("', url="), url_text, F.lit(", timestamp="), event_time_text(ts_ms),
        F.lit("}"),
    )


def parse_event(text: Column) -> Column:
    """The inverse of ``render_event`` for quoted URLs: a struct (user_name, url, ts) with
    ``ts`` in epoch ms, or nulls when the text is not a rendered event."""
    def g(i: int) -> Column:
        return F.regexp_extract(text, EVENT_PATTERN, i)

    on_clock = (g(4).try_cast("int") < 24) & (g(5).try_cast("int") < 60) & (g(6).try_cast("int") < 60)
    ok = text.rlike(EVENT_PATTERN) & on_clock

    day_ms = F.unix_date(F.try_to_date(g(3), "yyyy-MM-dd")).cast("long") * 86_400_000
    clock_ms = g(4).try_cast("long") * 3_600_000 + g(5).try_cast("long") * 60_000 + g(6).try_cast("long") * 1000
    frac_ms = F.rpad(g(7), 3, "0").try_cast("long")
    return F.struct(
        F.when(ok, g(1)).alias("user_name"),
        F.when(ok, g(2)).alias("url"),
        F.when(ok, day_ms + clock_ms + frac_ms).alias("ts"),
    )
