"""Row-level operators: projections, filters, expansions, alerts and unions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def map_project(df: DataFrame, exprs: Mapping[str, Column], keep: Sequence[str] = ()) -> DataFrame:
    """One row out per row in: the kept columns plus the named expressions."""
    return df.select(*keep, *[e.alias(n) for n, e in exprs.items()])


def filter_rows(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows for which the predicate is true; a null predicate drops the row."""
    return df.where(predicate)


def filter_event_type(df: DataFrame, event_type: str, fields: Sequence[str],
                      type_col: str = "event_type") -> DataFrame:
    """Keep one variant of a flattened event hierarchy and expose its own fields."""
    return df.where(F.col(type_col) == F.lit(event_type)).select(*fields)


def expand_fixed(df: DataFrame, value: str, factors: Sequence[int], keep: Sequence[str] = (),
                 factor_name: str = "factor", out_name: str = "value") -> DataFrame:
    """Emit value * f for every factor f, one row each; a null value emits nothing.

    Multiplication is checked (ANSI mode): a product outside the 64-bit range fails the job.
    """
    pairs = F.explode(F.array(*[F.lit(f) for f in factors])).alias(factor_name)
    out = df.where(F.col(value).isNotNull()).select(*keep, value, pairs)
    return out.select(*keep, F.col(factor_name).cast("int").alias(factor_name),
                      (F.col(value) * F.col(factor_name).cast("bigint")).alias(out_name))


def expand_range(df: DataFrame, value: str, keep: Sequence[str] = (), name: str = "k",
                 block: int = 1 << 16) -> DataFrame:
    """Emit k = 1 .. value for each row; values below one (or null) emit nothing.

    Rows up to `block` expand in place. A larger value is first cut into blocks of `block`
    integers, the blocks are spread over tasks, and each block expands there, so one huge
    value neither builds one giant array nor keeps a single task busy.
    """
    n = F.col(value).cast("bigint")
    small = df.where((n >= 1) & (n <= block)).select(
        *keep, F.explode(F.sequence(F.lit(1).cast("bigint"), n)).alias(name))
    blocks = (df.where(n > block)
              .select(*keep, n.alias("_n"),
                      F.explode(F.sequence(F.lit(0).cast("bigint"),
                                           F.floor((n - 1) / block).cast("bigint"))).alias("_b"))
              .repartition("_b", *keep))
    first = F.col("_b") * block + 1
    last = F.least(F.col("_n"), (F.col("_b") + 1) * block)
    large = blocks.select(*keep, F.explode(F.sequence(first, last)).alias(name))
    return small.unionByName(large)


def explode_units(df: DataFrame, quantity: str = "quantity", skip: int = 1,
                  keep: Sequence[str] = ("seq", "sku"), name: str = "unit") -> DataFrame:
    """One row per unit, unit = 1 .. quantity - skip; nothing when that is below one."""
    n = F.col(quantity) - F.lit(skip)
    seq = F.when(n >= 1, F.sequence(F.lit(1), n))
    return df.select(*keep, F.explode(seq).alias(name))


def threshold_alerts(df: DataFrame, threshold: int, quantity: str = "quantity",
                     type_col: str = "event_type", add_type: str = "add") -> DataFrame:
    """Add events whose quantity exceeds `threshold`; a null quantity never warns."""
    return df.where((F.col(type_col) == F.lit(add_type)) & (F.col(quantity) > F.lit(threshold)))


def union_streams(*frames: DataFrame) -> DataFrame:
    """Merge frames of one shape by column name, keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
