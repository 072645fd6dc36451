"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_(ts)) / MICROS_PER_DAY).cast("int"))


def utc_hour_label(ts: str | Column) -> Column:
    """UTC date and hour of an instant as text, such as 2024-03-04--07, computed from epoch
    microseconds so no session time zone (or its daylight-saving shifts) takes part."""
    hour = F.pmod(F.floor(F.unix_micros(col_(ts)) / 3_600_000_000), F.lit(24))
    return F.concat(utc_date(ts).cast("string"), F.lit("--"), F.lpad(hour.cast("string"), 2, "0"))


def floor_time(ts: str | Column, seconds: float) -> Column:
    """Start of the epoch-aligned slice of `seconds` holding the instant."""
    width = int(seconds * 1_000_000)
    t = F.unix_micros(col_(ts))
    return F.timestamp_micros(t - F.pmod(t, F.lit(width)))


def millis_between(later: str | Column, earlier: str | Column) -> Column:
    """later - earlier in whole milliseconds, truncated toward zero."""
    diff = F.unix_micros(col_(later)) - F.unix_micros(col_(earlier))
    return F.when(diff >= 0, F.floor(diff / 1000)).otherwise(-F.floor(-diff / 1000)).cast("bigint")
