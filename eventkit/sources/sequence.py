"""A parallel range of 64-bit integers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def sequence_source(spark: SparkSession, low: int, high: int, partitions: int | None = None
                    ) -> DataFrame:
    """Integers low..high, both ends included, as column n; empty when low > high.

    spark.range splits the range over partitions without any data moving.
    """
    if low > high:
        return spark.range(0).select(F.col("id").alias("n"))
    return spark.range(low, high + 1, 1, partitions).select(F.col("id").alias("n"))
