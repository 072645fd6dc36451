"""Watermarks and late data, replayed in batch from arrival order.

The watermark in force when an event arrives is the largest event time among events that
arrived strictly before it, minus the allowed delay. A window closes when the watermark
reaches its end; an event whose window has closed on arrival is late and dropped, while an
event behind the watermark whose window is still open counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventkit.operators.prefix import running_aggregate, time_chunk


def watermark_audit(df: DataFrame, delay_seconds: float, ts: str = "ts",
                    arrival: str = "arrival_ts", tie: str = "seq", chunk_seconds: float = 1.0,
                    dedup_on=("seq",)) -> DataFrame:
    """Add `watermark` (null for the first arrival) and `behind_ms` (watermark minus ts, in
    whole milliseconds, truncated toward zero).

    The running maximum is global, so it is computed with time chunks of arrival: per-chunk
    maxima are combined on a small table and each chunk finishes locally.
    """
    delay_us = int(delay_seconds * 1_000_000)
    out = running_aggregate(df, [], [arrival, tie], time_chunk(arrival, chunk_seconds),
                            prior_maxes={"_max_before": F.unix_micros(F.col(ts))},
                            dedup_on=dedup_on)
    wm_us = F.col("_max_before") - F.lit(delay_us)
    out = out.withColumn("watermark", F.timestamp_micros(wm_us))
    out = out.withColumn("behind_ms", F.expr(f"(_max_before - {delay_us} - unix_micros({ts})) div 1000"))
    return out.drop("_max_before")


def flag_late(df: DataFrame, size_seconds: float, delay_seconds: float, ts: str = "ts",
              arrival: str = "arrival_ts", tie: str = "seq", chunk_seconds: float = 1.0,
              dedup_on=("seq",)) -> DataFrame:
    """Add window_start, window_end, watermark and `late`: the window had closed on arrival."""
    size_us = int(size_seconds * 1_000_000)
    audited = watermark_audit(df, delay_seconds, ts, arrival, tie, chunk_seconds, dedup_on)
    t = F.unix_micros(F.col(ts))
    start = t - F.pmod(t, F.lit(size_us))
    return (audited
            .withColumn("window_start", F.timestamp_micros(start))
            .withColumn("window_end", F.timestamp_micros(start + F.lit(size_us)))
            .withColumn("late", F.coalesce(F.col("window_end") <= F.col("watermark"), F.lit(False))))
