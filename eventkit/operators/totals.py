"""Totals that stay right as late events arrive.

Each batch of events changes stored totals instead of having them counted anew. Events and totals
are stored by the day of the event, so a batch reads and writes only the days that it has events
for. Under the table's folder:

- `events/v=N/day=D`: the events that batch N brought first. Events stored before are left out of
  later batches, so loading a batch again changes nothing.
- `totals/v=N/day=D`: the totals of the days that batch N changed.
- `days/v=N`: which version has the totals of each day. It is written last: a batch that fails
  before leaves the table as it was, and loading it again replaces what it had written.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventkit.sources import files


def _days(spark: SparkSession, root: str) -> tuple[int, dict[dt.date, int]]:
    """The latest complete version, and the version with the totals of each day."""
    done = [v for v in files.versions(spark, f"{root}/days")
            if files.committed(spark, f"{root}/days/v={v}")]
    if not done:
        return 0, {}
    return done[-1], {r.day: r.version for r in spark.read.parquet(f"{root}/days/v={done[-1]}").collect()}


def _read_days(spark: SparkSession, root: str, days: dict[dt.date, int], schema: str) -> DataFrame:
    if not days:
        return spark.createDataFrame([], f"{schema}, day date")
    return spark.read.option("basePath", f"{root}/totals").schema(f"{schema}, day date, v int").parquet(
        *[f"{root}/totals/v={v}/day={day}" for day, v in days.items()]).drop("v")


def read_totals(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The totals after the last complete batch; `schema` names the keys, events, sums and batches."""
    return _read_days(spark, root, _days(spark, root)[1], schema).drop("day")


def add_to_totals(batch: DataFrame, root: str, event_id: str, day: Column,
                  keys: Mapping[str, Column], sums: Mapping[str, Column]) -> None:
    """Add a batch of events to the totals under `root`.

    Totals are kept per combination of `keys`, which must fix the `day`: the number of events, the
    `sums` (bigint; null adds nothing) and the number of batches that brought events. Rows that
    share the id are copies and count once, in whichever batch they come. Rows without a day are
    left out. One batch is added at a time.
    """
    spark = batch.sparkSession
    version, days = _days(spark, root)
    this = version + 1
    rows = batch.select(event_id, *[value.alias(name) for name, value in keys.items()],
                        *[F.coalesce(value, F.lit(0)).cast("bigint").alias(name)
                          for name, value in sums.items()], day.alias("day")) \
        .filter("day IS NOT NULL").distinct()
    if version:
        touched = [r.day for r in rows.select("day").distinct().collect()]
        schema = T.StructType([*rows.schema.fields, T.StructField("v", T.IntegerType())])
        stored = spark.read.schema(schema).parquet(f"{root}/events") \
            .filter(F.col("day").isin(touched) & (F.col("v") <= version))
        rows = rows.join(stored.select(event_id), event_id, "left_anti")
    rows.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(
        f"{root}/events/v={this}")

    new = spark.read.schema(rows.schema).parquet(f"{root}/events/v={this}")
    changed = [r.day for r in new.select("day").distinct().collect()]
    if not changed:
        return
    changes = new.groupBy("day", *keys).agg(
        F.count("*").alias("events"), *[F.sum(name).alias(name) for name in sums],
        F.lit(1).cast("bigint").alias("batches"))
    measures = ["events", *sums, "batches"]
    totals = changes.select(*keys, *measures, "day")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in totals.schema if f.name != "day")
    before = _read_days(spark, root, {d: days[d] for d in changed if d in days}, schema)
    totals.unionByName(before).groupBy("day", *keys).agg(*[F.sum(m).alias(m) for m in measures]) \
        .hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(
            f"{root}/totals/v={this}")
    spark.createDataFrame(list({**days, **dict.fromkeys(changed, this)}.items()),
                          "day date, version int").coalesce(1).write.mode("overwrite").parquet(
        f"{root}/days/v={this}")
