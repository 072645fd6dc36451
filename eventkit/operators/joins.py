"""Two-input operators: window join, interval join and the as-of threshold join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BROADCAST_ROW_LIMIT = 100_000


def _prefixed(df: DataFrame, prefix: str, keep: Sequence[str]) -> DataFrame:
    return df.select(*[F.col(c).alias(f"{prefix}{c}") for c in df.columns if c not in keep],
                     *keep)


def _non_null(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    for k in keys:
        df = df.where(F.col(k).isNotNull())
    return df


def window_join(left: DataFrame, right: DataFrame, keys: Sequence[str], left_time: str,
                right_time: str, size_seconds: float, dedup_on: Sequence[str] | None = None
                ) -> DataFrame:
    """Inner join of rows with equal keys whose times fall in the same tumbling window.

    Both sides are partitioned by (keys, window_start): a busy key is spread over its
    windows, copies are dropped inside that layout, and the join adds no further exchange.
    Columns come back prefixed `l_` and `r_`, with keys, window_start and window_end.
    Null keys match nothing.
    """
    size_us = int(size_seconds * 1_000_000)
    part = [*keys, "window_start"]

    def side(df: DataFrame, time_col: str, prefix: str) -> DataFrame:
        t = F.unix_micros(F.col(time_col))
        out = _non_null(df, keys).withColumn("window_start", F.timestamp_micros(t - F.pmod(t, F.lit(size_us))))
        out = out.repartition(*part)
        if dedup_on:
            out = out.distinct()
        return _prefixed(out, prefix, part)

    l_side = side(left, left_time, "l_")
    r_side = side(right, right_time, "r_")
    joined = l_side.join(r_side, on=part, how="inner")
    return joined.withColumn("window_end",
                             F.timestamp_micros(F.unix_micros("window_start") + F.lit(size_us)))


def interval_join(left: DataFrame, right: DataFrame, keys: Sequence[str], left_time: str,
                  right_time: str, lower_seconds: float, upper_seconds: float,
                  lower_inclusive: bool = True, upper_inclusive: bool = True,
                  dedup_on: Sequence[str] | None = None) -> DataFrame:
    """Inner join of rows with equal keys and left.t + lower <(=) right.t <(=) left.t + upper.

    Time is cut into buckets as wide as the interval. Each right row sits in one bucket;
    each left row is copied to the (at most two) buckets its interval touches, so the join
    is an equi-join on (keys, bucket), busy keys spread over buckets, and no pair is
    produced twice. Columns come back prefixed `l_` and `r_`, with the keys. Null keys match
    nothing.
    """
    lo_us = int(lower_seconds * 1_000_000)
    hi_us = int(upper_seconds * 1_000_000)
    width = max(hi_us - lo_us, 1)
    part = [*keys, "_bucket"]

    lt = F.unix_micros(F.col(left_time))
    l_side = _non_null(left, keys).withColumn(
        "_bucket", F.explode(F.sequence(F.floor((lt + lo_us) / width), F.floor((lt + hi_us) / width))))
    r_side = _non_null(right, keys).withColumn("_bucket", F.floor(F.unix_micros(F.col(right_time)) / width))
    l_side = l_side.repartition(*part)
    r_side = r_side.repartition(*part)
    if dedup_on:
        l_side = l_side.distinct()
        r_side = r_side.distinct()
    l_side = _prefixed(l_side, "l_", part)
    r_side = _prefixed(r_side, "r_", part)
    joined = l_side.join(r_side, on=part, how="inner")
    diff = F.unix_micros(F.col(f"r_{right_time}")) - F.unix_micros(F.col(f"l_{left_time}"))
    lower_ok = diff >= lo_us if lower_inclusive else diff > lo_us
    upper_ok = diff <= hi_us if upper_inclusive else diff < hi_us
    return joined.where(lower_ok & upper_ok).drop("_bucket")


def threshold_ranges(thresholds: DataFrame, effective: str = "effective_ts",
                     version: str = "update_id") -> DataFrame:
    """Turn a history of settings into validity ranges [start, end).

    Among rows sharing an instant, the highest `version` wins; a setting holds until the
    next instant (end is null for the last one). A settings history is small (tens of rows),
    so this runs on one partition.
    """
    latest = Window.partitionBy(effective).orderBy(F.col(version).desc())
    winners = (thresholds.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") == 1)
               .drop("_r"))
    nxt = Window.orderBy(effective)
    return winners.select(F.col(effective).alias("range_start"),
                          F.lead(effective).over(nxt).alias("range_end"),
                          *[c for c in winners.columns if c != effective])


def asof_range_join(events: DataFrame, time_col: str, ranges: DataFrame, bucket_seconds: int = 3600,
                    broadcast_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Attach to each event the range [range_start, range_end) that contains its time.

    Ranges are copied to every time bucket they overlap, giving an equi-join key, so no
    event is compared with every range. All time after the start of the last range counts as
    that start's bucket, so open-ended ranges need no end and only the ranges are read ahead.
    The bucketed range table is broadcast when its row count is within `broadcast_limit`
    (counted first); beyond that it is shuffled on the bucket and adaptive skew handling
    splits busy buckets. Events before the first range get no match.
    """
    def bucket(time: str) -> Column:
        return F.floor(F.unix_micros(F.col(time)) / (bucket_seconds * 1_000_000))

    filled = ranges.where(F.col("range_end").isNull() | (F.col("range_end") > F.col("range_start")))
    last = F.lit(filled.agg(F.max(bucket("range_start"))).first()[0]).cast("bigint")
    ev = events.withColumn("_bucket", F.least(bucket(time_col), last))
    bucketed = filled.withColumn("_bucket", F.explode(F.sequence(
        bucket("range_start"), F.least(bucket("range_end"), last))))
    size = bucketed.count()
    right = F.broadcast(bucketed) if size <= broadcast_limit else bucketed
    cond = ((ev["_bucket"] == right["_bucket"]) & (ev[time_col] >= right["range_start"])
            & (right["range_end"].isNull() | (ev[time_col] < right["range_end"])))
    return ev.join(right, cond, "inner").drop(ev["_bucket"]).drop(right["_bucket"])
