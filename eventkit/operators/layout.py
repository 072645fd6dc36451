"""Data layout: co-locate a key, route by a caller's partitioner, or spread rows evenly."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_partition_id(df: DataFrame, name: str = "partition_id") -> DataFrame:
    return df.withColumn(name, F.spark_partition_id())


def partition_by_key(df: DataFrame, key: str, partitions: int) -> DataFrame:
    """Hash-partition so every row of one key sits in one partition; adds partition_id.

    This is the meaning of keying a stream: a key's rows are co-located by design, so a
    busy key makes a big partition. Operators that only need per-key results spread busy
    keys themselves (see the prefix operators).
    """
    return with_partition_id(df.repartition(partitions, F.col(key)))


def partition_custom(df: DataFrame, partitioner: Callable[[Column, int], Column], key: str,
                     partitions: int) -> DataFrame:
    """Route each row to the partition a column expression of its key names.

    `partitioner(key_col, partitions)` returns an integer column in [0, partitions); values
    outside are taken modulo `partitions`. The rows are moved with Spark's own exchange by
    partition id, so the expression stays in the JVM.
    """
    target = F.pmod(partitioner(F.col(key), partitions), F.lit(partitions)).cast("int")
    return with_partition_id(df.repartitionById(partitions, target))


def last_partition(key: Column, partitions: int) -> Column:
    """A partitioner that sends every key to the last partition."""
    return F.lit(partitions - 1)


def hash_code_partition(key: Column, partitions: int) -> Column:
    """A partitioner by the text's hash code: h becomes 31 * h + c for each UTF-16 unit c, in
    signed 32-bit arithmetic."""
    units = F.regexp_extract_all(F.hex(F.encode(key, "UTF-16BE")), F.lit("(.{4})"))
    wrapped = F.aggregate(units, F.lit(0).cast("bigint"), lambda h, unit: F.pmod(
        31 * h + F.conv(unit, 16, 10).cast("bigint"), F.lit(1 << 32)))
    signed = F.pmod(wrapped + (1 << 31), F.lit(1 << 32)) - (1 << 31)
    return F.pmod(signed, F.lit(partitions))


def rebalance(df: DataFrame, partitions: int) -> DataFrame:
    """Spread rows evenly over partitions regardless of key (round-robin exchange)."""
    return with_partition_id(df.repartition(partitions))
