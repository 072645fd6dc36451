"""File sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventkit.functions.time import utc_hour_label

def hour_bucket(ts: str) -> F.Column:
    """Hourly folder name of an instant in UTC, yyyy-MM-dd--HH, such as 2024-03-04--07."""
    return utc_hour_label(ts)


def write_text_bucketed(df: DataFrame, value: str, bucket: str, path: str,
                        writers: int | None = None) -> None:
    """Write one UTF-8 line per row (the value as text) into one folder per bucket.

    Folders are named `bucket=<value>`. By default rows are rebalanced by bucket: each
    bucket's rows go to few tasks, so few files are written per bucket, while adaptive
    execution splits a busy hour over several tasks and merges quiet ones. `writers`
    instead spreads the rows over that many writing tasks by bucket (a fixed sink
    parallelism).
    """
    lines = df.select(F.col(value).cast("string").alias("value"), F.col(bucket).alias("bucket"))
    if writers:
        lines = lines.repartition(writers, "bucket")
    else:
        lines = lines.hint("rebalance", "bucket")
    lines.sortWithinPartitions("bucket").write.mode("append").partitionBy("bucket").text(path)


def read_text_bucketed(spark, path: str) -> DataFrame:
    """Read back lines written by write_text_bucketed as (value, bucket)."""
    return spark.read.text(path).select(F.col("value"), F.col("bucket").cast("string"))
