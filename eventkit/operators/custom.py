"""Caller-supplied logic: per-row functions, window functions, mergeable aggregates and
keyed processors with value, list and map state.

Built-in column expressions stay the fast path; these run caller Python over Arrow batches
(pandas), never one row at a time across the JVM boundary.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventkit.operators.prefix import CHUNK, partition_chunks, time_chunk
from eventkit.operators.windows import _seconds
from eventkit.session import ship_package


def process_rows(df: DataFrame, setup: Callable[[], Callable[[pd.DataFrame], pd.DataFrame]],
                 schema: T.StructType | str) -> DataFrame:
    """Run a caller function over all rows, zero or more output rows each.

    `setup()` runs once per task (open resources, compile patterns) and returns the function,
    which maps a pandas frame with some of the rows to one with their output rows.
    """
    out_schema = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
    names = [f.name for f in out_schema.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fn = setup()
        for batch in batches:
            yield fn(batch)[names]

    ship_package(df.sparkSession)
    return df.mapInPandas(run, out_schema)


def window_apply(df: DataFrame, ts: str, size_seconds: float,
                 fn: Callable[[tuple, list[dict]], Iterable[dict]], schema: T.StructType | str,
                 keys: Sequence[str] = ()) -> DataFrame:
    """Run a caller function on each (keys, tumbling window) with all of its rows.

    `fn(key, rows)` gets the key values followed by window_start and window_end, and the window's
    rows as dicts, and gives output rows as dicts. A task reads many windows in one batch: most hold
    a few rows, and a frame for each would cost far more than they do. Only one window of one key is
    held at a time beside the batch.
    """
    out_schema = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
    w = F.window(ts, _seconds(size_seconds))
    staged = df.withColumn("window_start", w.start).withColumn("window_end", w.end)
    group_cols = [*keys, "window_start", "window_end"]
    # A call costs far more than its few rows weigh, so Spark must not merge small partitions:
    # it does so by their bytes, unless their number is given.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    first = F.row_number().over(Window.partitionBy(*group_cols).orderBy(ts)) == 1
    laid_out = staged.repartition(tasks, *group_cols).withColumn("_first", first) \
        .sortWithinPartitions(*group_cols, F.desc("_first"))

    def results(rows: list[dict]) -> Iterable[dict]:
        return fn(tuple(rows[0][c] for c in group_cols), rows)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, done = [], []
        for batch in batches:
            for row in batch.to_dict("records"):
                if row.pop("_first") and rows:
                    done.extend(results(rows))
                    rows = []
                rows.append(row)
            if done:
                yield pd.DataFrame(done, columns=out_schema.names)
                done = []
        if rows:
            done.extend(results(rows))
        if done:
            yield pd.DataFrame(done, columns=out_schema.names)

    ship_package(df.sparkSession)
    return laid_out.mapInPandas(run, out_schema)


class Aggregator:
    """A mergeable aggregate: create an accumulator, add a row (a dict), merge partials, finish."""

    def create(self) -> Any:
        raise NotImplementedError

    def add(self, acc: Any, row: dict) -> Any:
        raise NotImplementedError

    def merge(self, a: Any, b: Any) -> Any:
        raise NotImplementedError

    def result(self, acc: Any) -> dict:
        raise NotImplementedError


def window_aggregate(df: DataFrame, ts: str, size_seconds: float, agg: Aggregator,
                     schema: T.StructType, keys: Sequence[str] = ()) -> DataFrame:
    """Apply a caller's mergeable aggregate per (keys, tumbling window).

    Partial accumulators are built inside each input partition (mapInPandas), so only one
    small partial per group and task is shuffled. A group's partials come together in one row, and
    many groups are merged and finished with `result` at a time. `schema` describes result()'s fields.
    """
    keys = list(keys)
    w = F.window(ts, _seconds(size_seconds))
    staged = df.withColumn("window_start", w.start).withColumn("window_end", w.end)
    group_cols = [*keys, "window_start", "window_end"]
    partial_schema = T.StructType([*[staged.schema[c] for c in group_cols],
                                   T.StructField("_acc", T.BinaryType())])

    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        accs: dict = {}
        for batch in batches:
            for row in batch.to_dict("records"):
                key = tuple(row[c] for c in group_cols)
                accs[key] = agg.add(accs[key] if key in accs else agg.create(), row)
        if accs:
            yield pd.DataFrame([(*k, pickle.dumps(a)) for k, a in accs.items()],
                               columns=[*group_cols, "_acc"])

    out_schema = T.StructType([*[staged.schema[c] for c in group_cols], *schema.fields])

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            results = []
            for blobs in batch["_accs"]:
                acc = agg.create()
                for blob in blobs:
                    acc = agg.merge(acc, pickle.loads(blob))
                results.append(agg.result(acc))
            done = pd.DataFrame(results, columns=schema.names, index=batch.index)
            yield pd.concat([batch[group_cols], done], axis=1)

    ship_package(df.sparkSession)
    return (staged.mapInPandas(partials, partial_schema)
            .groupBy(*group_cols).agg(F.collect_list("_acc").alias("_accs"))
            .mapInPandas(finish, out_schema))


class KeyedState:
    """Per-key state handed to a keyed processor: a value, a list and a map."""

    __slots__ = ("value", "items", "entries")

    def __init__(self) -> None:
        self.value: Any = None
        self.items: list = []
        self.entries: dict = {}


def keyed_process(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  process: Callable[[tuple, dict, KeyedState], Iterable[dict]],
                  schema: T.StructType | str,
                  merge: Callable[[KeyedState, KeyedState], KeyedState] | None = None,
                  chunk_seconds: float = 86_400.0) -> DataFrame:
    """Run caller code over each key's rows in order, with value, list and map state.

    Rows are hash-partitioned by key and sorted by (key, order) inside each partition; the
    processor then streams through Arrow batches, keeping only the current key's state in
    memory. A key's rows are never gathered into one group, so a very busy key costs time
    in its task but not memory. `process(key, row, state)` yields output rows as dicts.

    With `merge`, a busy key is spread over tasks too: its rows are cut into chunks of the first
    `order` column, which must be a time. `merge(earlier, later)` returns the state after some rows
    and those that follow, from the states that each part leaves when it starts afresh. Rows are then
    processed twice, first for the state that a chunk leaves and then from what its key had before.
    """
    keys = list(keys)
    out_schema = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
    ship_package(df.sparkSession)
    if merge is None:
        laid_out = df.repartition(*keys).sortWithinPartitions(*keys, *order)
        return laid_out.mapInPandas(_processor(keys, keys, process, out_schema.names), out_schema)

    part = [*keys, CHUNK]
    chunked = partition_chunks(df, keys, time_chunk(order[0], chunk_seconds))
    state_schema = T.StructType([*[chunked.schema[c] for c in part], T.StructField("_state", T.BinaryType())])

    def left(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The state that each chunk leaves when it starts afresh."""
        current, state = None, KeyedState()
        for batch in batches:
            done = []
            for row in batch.to_dict("records"):
                group = tuple(row[c] for c in part)
                if group != current:
                    if current is not None:
                        done.append((*current, pickle.dumps(state)))
                    current, state = group, KeyedState()
                del row[CHUNK]
                for _ in process(group[:-1], row, state):
                    pass
            yield pd.DataFrame(done, columns=state_schema.names)
        if current is not None:
            yield pd.DataFrame([(*current, pickle.dumps(state))], columns=state_schema.names)

    def before(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The state of the key before each chunk."""
        current, state = None, KeyedState()
        for batch in batches:
            starts = []
            for *key, own in batch[[*keys, "_state"]].itertuples(index=False, name=None):
                if key != current:
                    current, state = key, KeyedState()
                starts.append(pickle.dumps(state))
                state = merge(state, pickle.loads(own))
            yield batch.assign(_state=starts)

    starts = chunked.sortWithinPartitions(*part, *order).mapInPandas(left, state_schema) \
        .repartition(*keys).sortWithinPartitions(*part).mapInPandas(before, state_schema)
    # Only the first row of a chunk carries the state to Python.
    first = F.row_number().over(Window.partitionBy(*part).orderBy(*order)) == 1
    rows = chunked.join(starts, part).withColumn("_state", F.when(first, F.col("_state")))
    return rows.repartition(*part).sortWithinPartitions(*part, F.col("_state").isNull(), *order) \
        .mapInPandas(_processor(part, keys, process, out_schema.names), out_schema)


def _processor(group: Sequence[str], keys: Sequence[str], process: Callable, names: Sequence[str]
               ) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Process rows sorted by `group`, whose first row can bring the state to start from."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, KeyedState()
        for batch in batches:
            out = []
            for row in batch.to_dict("records"):
                start = row.pop("_state", None)
                found = tuple(row[c] for c in group)
                if found != current:
                    current, state = found, pickle.loads(start) if start else KeyedState()
                row.pop(CHUNK, None)
                out.extend(process(found[:len(keys)], row, state))
            yield pd.DataFrame(out, columns=names)

    return run
