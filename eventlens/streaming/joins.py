"""Stream-stream joins of two event feeds with watermarks on both sides, so Spark can
drop join state once no partner can arrive any more."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.streaming.windows import with_event_time


def _side(df: DataFrame, prefix: str, ts: str, delay_ms: int) -> DataFrame:
    renamed = df.select(*[F.col(c).alias(f"{prefix}{c}") for c in df.columns])
    return with_event_time(renamed, f"{prefix}{ts}", delay_ms, name=f"{prefix}event_time")


def window_join_stream(left: DataFrame, right: DataFrame, keys: Sequence[str], ts: str, size_ms: int,
                       delay_ms: int) -> DataFrame:
    """Pairs of left and right rows with equal keys in the same tumbling window.
    Columns are prefixed ``l_`` / ``r_``; ``window_start`` is in epoch ms."""
    lw = _side(left, "l_", ts, delay_ms)
    rw = _side(right, "r_", ts, delay_ms)
    lw = lw.withColumn("__lw", F.window("l_event_time", f"{size_ms} milliseconds"))
    rw = rw.withColumn("__rw", F.window("r_event_time", f"{size_ms} milliseconds"))
    cond = F.col("__lw") == F.col("__rw")
    for k in keys:
        cond = cond & (F.col(f"l_{k}") == F.col(f"r_{k}"))
    joined = lw.join(rw, cond, "inner")
    return joined.withColumn("window_start", F.unix_millis(F.col("__lw.start"))).drop(
        "__lw", "__rw", "l_event_time", "r_event_time")


def reconcile_stream(left: DataFrame, right: DataFrame, key: str, ts: str, timeout_ms: int, delay_ms: int,
                     labels: tuple[str, str, str] = ("matched", "app_only", "third_party_only")) -> DataFrame:
    """The time-bounded reconciliation as a watermarked full outer stream-stream join:
    a left and a right row with the same key match when their times differ by at most
    ``timeout_ms``; a row whose partner window has passed the watermark is emitted
    unmatched with ``alert_ts`` = its time plus the timeout. Columns: key, result, the
    ``l_`` / ``r_`` prefixed inputs, alert_ts."""
    lw = _side(left, "l_", ts, delay_ms)
    rw = _side(right, "r_", ts, delay_ms)
    within = F.expr(f"INTERVAL {int(timeout_ms)} MILLISECONDS")
    cond = (
        (F.col(f"l_{key}") == F.col(f"r_{key}"))
        & (F.col("r_event_time") >= F.col("l_event_time") - within)
        & (F.col("r_event_time") <= F.col("l_event_time") + within)
    )
    joined = lw.join(rw, cond, "fullOuter")
    l_present, r_present = F.col(f"l_{ts}").isNotNull(), F.col(f"r_{ts}").isNotNull()
    result = F.when(l_present & r_present, F.lit(labels[0])).when(l_present, F.lit(labels[1])).otherwise(
        F.lit(labels[2]))
    alert = F.when(l_present & r_present, F.lit(None).cast("long")).when(
        l_present, F.col(f"l_{ts}") + timeout_ms).otherwise(F.col(f"r_{ts}") + timeout_ms)
    out = joined.select(F.coalesce(F.col(f"l_{key}"), F.col(f"r_{key}")).alias(key), result.alias("result"),
                        *[c for c in joined.columns if c not in (f"l_{key}", f"r_{key}", "l_event_time",
                                                                   "r_event_time")],
                        alert.alias("alert_ts"))
    return out
