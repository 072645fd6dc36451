"""Running (prefix) aggregates per key without putting a hot key into one task.

A plain ``Window.partitionBy(key).orderBy(order)`` sends every row of a key to one task, so a
key holding a third of the data becomes a single, unbounded task. Here rows are cut into
chunks: consecutive ranges of the ordering (for event streams, slices of arrival time).

1. Rows are hash-partitioned once by (key, chunk); copies of an event share both, so
   de-duplication happens inside that partitioning without another shuffle.
2. A summary per (key, chunk) holds the chunk's totals. It has at most one row per chunk
   a key touches, which is bounded by the time span over the chunk width, not by row count.
3. A window over that small summary gives each chunk the total of the key's earlier chunks.
4. That offset is joined back (to rows already partitioned by (key, chunk)) and combined
   with a running window inside each (key, chunk).

Only one exchange moves full rows; everything else moves summaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "_chunk"
NULL_CHUNK = -(1 << 62)


def time_chunk(ts: str | Column, width_seconds: float) -> Column:
    """Chunk number of a timestamp: epoch-aligned slices of `width_seconds`."""
    col = F.col(ts) if isinstance(ts, str) else ts
    width_us = int(width_seconds * 1_000_000)
    return F.floor(F.unix_micros(col) / F.lit(width_us))


def value_chunk(value: str | Column, width: int) -> Column:
    """Chunk number of an integer ordering column, such as a dense feed position."""
    col = F.col(value) if isinstance(value, str) else value
    return F.floor(col / F.lit(width))


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def partition_chunks(df: DataFrame, keys: Sequence[str], chunk: Column,
                     dedup_on: Sequence[str] | None = None) -> DataFrame:
    """Hash-partition rows by (keys, chunk) and drop copies within that layout.

    Copies are redelivered rows, identical in every column and sharing the id columns named
    by `dedup_on`; they fall into the same (keys, chunk) partition and are removed there by
    a hash-based distinct, with no further exchange.
    """
    part = [*keys, CHUNK]
    # A non-nullable chunk keeps the join below from adding a null check to one branch only,
    # so both uses of this exchange stay identical and Spark runs it once. Null times sort
    # first, so they take the lowest chunk.
    out = df.withColumn(CHUNK, F.coalesce(chunk, F.lit(NULL_CHUNK))).repartition(*part)
    if dedup_on:
        out = out.distinct()
    return out


def running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    chunk: Column,
    sums: Mapping[str, Column] | None = None,
    prior_maxes: Mapping[str, Column] | None = None,
    dedup_on: Sequence[str] | None = None,
) -> DataFrame:
    """Add running aggregates per key, in `order`.

    sums:        name -> column; adds the inclusive running sum (this row and all before it).
    prior_maxes: name -> column; adds the maximum over rows strictly before this one
                 (null for the first row of a key).
    chunk:       column that never decreases along `order` within a key.
    dedup_on:    id columns of redelivered copies (identical rows); copies are kept once.
    Key columns must be non-null; callers drop or replace null keys first.
    """
    sums = dict(sums or {})
    prior_maxes = dict(prior_maxes or {})
    keys = list(keys)
    part = [*keys, CHUNK]
    base = df
    for name, expr in {**sums, **prior_maxes}.items():
        base = base.withColumn(f"_v_{name}", expr)
    base = partition_chunks(base, keys, chunk, dedup_on)

    summary = base.groupBy(*part).agg(
        *[F.sum(f"_v_{n}").alias(f"_cs_{n}") for n in sums],
        *[F.max(f"_v_{n}").alias(f"_cm_{n}") for n in prior_maxes],
    )
    w_prev = (Window.partitionBy(*keys).orderBy(CHUNK)
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = summary.select(
        *part,
        *[F.coalesce(F.sum(f"_cs_{n}").over(w_prev), F.lit(0)).alias(f"_os_{n}") for n in sums],
        *[F.max(f"_cm_{n}").over(w_prev).alias(f"_om_{n}") for n in prior_maxes],
    )
    joined = base.join(offsets, on=part, how="inner")

    order_cols = [_as_col(c) for c in order]
    w_run = Window.partitionBy(*part).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    w_before = Window.partitionBy(*part).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, -1)
    added = [(F.col(f"_os_{n}") + F.sum(f"_v_{n}").over(w_run)).alias(n) for n in sums]
    added += [F.greatest(F.col(f"_om_{n}"), F.max(f"_v_{n}").over(w_before)).alias(n)
              for n in prior_maxes]
    return joined.select(*[F.col(c) for c in df.columns], *added)


def running_list(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunk: Column,
    value: str,
    name: str,
    dedup_on: Sequence[str] | None = None,
    block_rows: int = 1000,
) -> DataFrame:
    """Add `name`: the list of `value` over this key's rows up to and including this one.

    The output of this operator grows with the square of a key's row count, but what is shuffled and
    sorted does not: rows are numbered per key and gathered in blocks of `block_rows`, and only a
    block, not a row, is given the values before it. The lists are cut from that as they are read.
    """
    keys = list(keys)
    numbered = running_aggregate(df, keys, order, chunk, sums={"_n": F.lit(1).cast("bigint")},
                                 dedup_on=dedup_on)
    rest = [c for c in df.columns if c not in keys]
    blocks = numbered.groupBy(*keys, F.floor((F.col("_n") - 1) / block_rows).alias("_block")).agg(
        F.array_sort(F.collect_list(F.struct("_n", F.struct(*rest).alias("row"),
                                             F.col(value).alias("value")))).alias("_rows"))
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    known = blocks.withColumn("_before", F.flatten(F.collect_list("_rows.value").over(earlier)))
    # A busy key's blocks were numbered together; their lists are cut by all tasks.
    rows = known.repartition(*keys, "_block").select(
        *keys, F.concat("_before", "_rows.value").alias("_values"), F.size("_before").alias("_known"),
        F.col("_rows.row").alias("_own")).select(
        *keys, "_values", "_known", F.posexplode("_own").alias("_place", "_row"))
    return rows.select(*[F.col(c) if c in keys else F.col(f"_row.{c}") for c in df.columns],
                       F.slice("_values", 1, F.col("_known") + F.col("_place") + 1).alias(name))
