"""Event-time and arrival-time windows: tumbling, sliding, session and count-triggered.

Windows are epoch-aligned and half-open. A window with no rows emits nothing. Conditions
such as "is a registration" are counted inside the window rather than filtered first, so
windows holding only other events still report zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventkit.operators.prefix import CHUNK, partition_chunks, time_chunk


def _seconds(value: float) -> str:
    if float(value).is_integer():
        return f"{int(value)} seconds"
    return f"{int(round(value * 1_000_000))} microseconds"


def windowed_agg(df: DataFrame, ts: str, size_seconds: float, aggs: Sequence[Column],
                 keys: Sequence[str] = (), slide_seconds: float | None = None) -> DataFrame:
    """Aggregate per (window, keys). Returns window_start, window_end, keys, aggregates.

    Partial aggregation runs before the shuffle, so a busy window costs one row per task.
    """
    if slide_seconds is None or slide_seconds == size_seconds:
        w = F.window(ts, _seconds(size_seconds))
    else:
        w = F.window(ts, _seconds(size_seconds), _seconds(slide_seconds))
    out = df.groupBy(w.alias("w"), *keys).agg(*aggs)
    return out.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      *keys, *[c for c in out.columns if c not in ("w", *keys)])


def tumbling_count(df: DataFrame, ts: str, size_seconds: float, name: str = "events",
                   keys: Sequence[str] = ()) -> DataFrame:
    return windowed_agg(df, ts, size_seconds, [F.count(F.lit(1)).alias(name)], keys)


def tumbling_count_if(df: DataFrame, ts: str, size_seconds: float, cond: Column, name: str,
                      slide_seconds: float | None = None) -> DataFrame:
    """Count rows meeting `cond` per window; windows whose rows all fail it report 0."""
    return windowed_agg(df, ts, size_seconds, [F.count_if(cond).cast("bigint").alias(name)],
                        slide_seconds=slide_seconds)


def count_trigger_firings(df: DataFrame, ts: str, size_seconds: float, every: int) -> DataFrame:
    """Per window, one row each time the running count reaches a multiple of `every`.

    A count trigger that keeps its window fires at every, 2*every, ... and never at window
    end, so the firings depend only on the window's final count: no ordering is needed and
    the whole job is a partially aggregated count.
    """
    counts = tumbling_count(df, ts, size_seconds, name="_n")
    fired = counts.where(F.col("_n") >= every).select(
        "window_start", "window_end",
        F.explode(F.sequence(F.lit(every).cast("bigint"), F.col("_n") - F.col("_n") % every,
                             F.lit(every).cast("bigint"))).alias("fired_count"))
    return fired


def purging_trigger_firings(df: DataFrame, ts: str, size_seconds: float, every: int) -> DataFrame:
    """Per window, one row per complete group of `every` rows; a purge empties the window."""
    counts = tumbling_count(df, ts, size_seconds, name="_n")
    return counts.where(F.col("_n") >= every).select(
        "window_start", "window_end",
        F.explode(F.sequence(F.lit(1).cast("bigint"), (F.col("_n") / every).cast("bigint")))
        .alias("firing"),
        F.lit(every).cast("bigint").alias("fired_count"))


def session_ids(df: DataFrame, ts: str, gap_seconds: float, keys: Sequence[str] = (),
                chunk_seconds: float = 60.0, dedup_on: Sequence[str] | None = None,
                name: str = "session_no") -> DataFrame:
    """Number the sessions of each key: a new session starts after a gap of more than
    `gap_seconds` since the previous row; rows exactly one gap apart share a session.

    Works without a single task per key: gaps inside a time chunk come from a lag window
    within (key, chunk); a chunk's first row compares with the last time of the key's
    earlier chunks, found on the per-chunk summary; session numbers are offset by the
    sessions of earlier chunks.
    """
    keys = list(keys)
    part = [*keys, CHUNK]
    gap_us = int(gap_seconds * 1_000_000)
    base = df.withColumn("_t", F.unix_micros(F.col(ts)))
    base = partition_chunks(base, keys, time_chunk(ts, chunk_seconds), dedup_on)
    w = Window.partitionBy(*part).orderBy("_t")
    base = base.withColumn("_prev", F.lag("_t").over(w))
    base = base.withColumn("_brk", F.when(F.col("_t") - F.col("_prev") > gap_us, 1).otherwise(0))
    summary = base.groupBy(*part).agg(F.min("_t").alias("_min"), F.max("_t").alias("_max"),
                                      F.sum("_brk").alias("_nbrk"))
    ws = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_prevmax", F.max("_max").over(ws))
    summary = summary.withColumn(
        "_first_new",
        F.when(F.col("_prevmax").isNull() | (F.col("_min") - F.col("_prevmax") > gap_us), 1)
        .otherwise(0))
    offsets = summary.select(
        *part, "_first_new",
        F.coalesce(F.sum(F.col("_nbrk") + F.col("_first_new")).over(ws), F.lit(0)).alias("_off"))
    joined = base.join(offsets, on=part, how="inner")
    # A range frame gives rows with equal times the same number, whichever of them the
    # lag window saw first.
    w_run = Window.partitionBy(*part).orderBy("_t").rangeBetween(Window.unboundedPreceding, 0)
    return joined.select(
        *[F.col(c) for c in df.columns],
        (F.col("_off") + F.col("_first_new") + F.sum("_brk").over(w_run)).cast("bigint").alias(name))


def session_agg(df: DataFrame, ts: str, gap_seconds: float, aggs: Sequence[Column],
                keys: Sequence[str] = (), chunk_seconds: float = 60.0,
                dedup_on: Sequence[str] | None = None) -> DataFrame:
    """One row per session: session_start (first time), session_end (last time plus the gap),
    keys and the aggregates."""
    numbered = session_ids(df, ts, gap_seconds, keys, chunk_seconds, dedup_on)
    gap_us = int(gap_seconds * 1_000_000)
    out = numbered.groupBy(*keys, "session_no").agg(
        F.min(ts).alias("session_start"),
        F.timestamp_micros(F.unix_micros(F.max(ts)) + F.lit(gap_us)).alias("session_end"),
        *aggs)
    return out.drop("session_no")
