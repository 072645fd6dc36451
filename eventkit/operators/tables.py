"""Keep written tables up to date: insert only new events, upsert per-key state.

Every merge is idempotent: merging a batch that was already merged adds nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventkit.session import work_root
from eventkit.sources import files


def _touched(batch: DataFrame, columns: Sequence[str], most: int) -> Column:
    """A condition on partition columns alone that holds for every partition with rows of `batch`."""
    values = batch.select(*columns).distinct().limit(most + 1).collect()
    if len(values) <= most:
        return reduce(or_, (reduce(and_, (F.col(c).eqNullSafe(F.lit(v[c])) for c in columns))
                            for v in values), F.lit(False))
    ends = batch.agg(*(end(c).alias(f"{end.__name__}_{c}") for c in columns for end in (F.min, F.max))).first()
    return reduce(and_, (F.col(c).isNull() | F.col(c).between(ends[f"min_{c}"], ends[f"max_{c}"])
                         for c in columns))


def insert_new(batch: DataFrame, path: str, key: Sequence[str], schema: T.StructType,
               partition_by: Sequence[str] = (), max_listed_partitions: int = 1000,
               exact_copies: bool = False) -> DataFrame:
    """Append the rows of `batch` whose key is not yet in the table at `path`.

    The batch is de-duplicated on the key, then anti-joined with the table's key columns
    (only those are read). When the table is partitioned by columns that are a function of
    the row (such as the event date), a stored copy of a row can only be in the batch's own
    partitions, so only those are read. Up to `max_listed_partitions` of them are named one by
    one; of more, the partitions from the least to the greatest value are read. With `exact_copies` (rows sharing
    a key are identical), the batch is de-duplicated by a hash-based distinct. Returns the
    rows that were new.
    """
    spark = batch.sparkSession
    fresh = batch.distinct() if exact_copies else batch.dropDuplicates(list(key))
    if files.exists(spark, path):
        existing = spark.read.schema(schema).parquet(path)
        if partition_by:
            existing = existing.where(_touched(fresh, partition_by, max_listed_partitions))
        fresh = fresh.join(existing.select(*key), list(key), "left_anti")
    if partition_by:
        # Cluster rows by partition value so each partition is written by few tasks (busy
        # values are split by adaptive execution) instead of one file per task and value.
        fresh.hint("rebalance", *partition_by).write.mode("append").partitionBy(
            *partition_by).parquet(path)
    else:
        fresh.write.mode("append").parquet(path)
    return fresh


def merge_state(batch: DataFrame, root: str, key: str, event_id: str,
                summarize: Callable[[DataFrame], DataFrame],
                combine: Callable[[DataFrame, DataFrame], DataFrame],
                exact_copies: bool = False) -> DataFrame:
    """Upsert per-key state from a batch of events into versioned state under `root`.

    Layout: `root/state/v=N` holds the state after merge N; `root/seen/v=N` the event ids
    merged by merge N. A merge reads the latest committed state, skips events already seen
    (so re-merging a batch changes nothing and any split into batches gives the same state),
    summarizes the new events per key with `summarize`, folds them into the old state with
    `combine(old, new)` and writes version N+1. A merge that failed half way left no
    committed state version, so its seen ids are ignored and rewritten on retry.
    """
    spark = batch.sparkSession
    work_root(spark)
    state_root, seen_root = f"{root}/state", f"{root}/seen"
    done = [v for v in files.versions(spark, state_root)
            if files.committed(spark, f"{state_root}/v={v}")]
    latest = done[-1] if done else 0
    nxt = latest + 1
    fresh = batch.distinct() if exact_copies else batch.dropDuplicates([event_id])
    if latest:
        seen = (spark.read.parquet(seen_root).where(F.col("v") <= latest).select(event_id))
        fresh = fresh.join(seen, event_id, "left_anti")
    fresh = fresh.checkpoint()
    fresh.select(event_id).write.mode("overwrite").parquet(f"{seen_root}/v={nxt}")
    new_state = summarize(fresh)
    if latest:
        old_state = spark.read.parquet(f"{state_root}/v={latest}")
        new_state = combine(old_state, new_state)
    new_state.write.mode("overwrite").parquet(f"{state_root}/v={nxt}")
    return spark.read.parquet(f"{state_root}/v={nxt}")


def read_state(spark: SparkSession, root: str) -> DataFrame | None:
    done = [v for v in files.versions(spark, f"{root}/state")
            if files.committed(spark, f"{root}/state/v={v}")]
    return spark.read.parquet(f"{root}/state/v={done[-1]}") if done else None
