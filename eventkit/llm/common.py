"""Helpers that the corpus operators share: reading tables, saving results, Arrow maps."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventkit.session import new_work_dir, ship_package

#: Rows that a task holds as Python values at once.
BATCH_ROWS = 256
#: White space that separates words: blank, tab, line feed, vertical tab, form feed, return.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to the session's shared work folder and return it as read back.

    This cuts the plan where a result is used several times, and what was written survives
    the loss of executors.
    """
    path = new_work_dir(df.sparkSession, name) + "/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def python_values(column: pa.Array) -> list:
    """The column's `to_pylist()`, which takes several times as long for lists of whole numbers."""
    if not (pa.types.is_list(column.type) and pa.types.is_integer(column.type.value_type)):
        return column.to_pylist()
    flat = column.flatten()
    if flat.null_count:
        return column.to_pylist()
    numbers, at, lists = flat.to_numpy().tolist(), 0, []
    for length in pc.list_value_length(column).to_pylist():
        lists.append(None if length is None else numbers[at:at + length])
        at += length or 0
    return lists


def map_rows(df: DataFrame, columns: dict[str, Column],
             rows: Callable[[Iterator[dict[str, list]]], Iterator[dict[str, list]]],
             schema: str) -> DataFrame:
    """Run `rows` over batches of `columns`, given and returned as lists of Python values.

    Only the named columns reach Python, so extra columns of `df` cost nothing and cannot
    clash with the names that the function returns.
    """
    ship_package(df.sparkSession)
    narrow = df.select([value.alias(name) for name, value in columns.items()])
    names = narrow.columns
    target = df.sparkSession.createDataFrame([], schema).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema
        arrow = to_arrow_schema(target)
        parts = ({name: python_values(batch[name].slice(at, BATCH_ROWS)) for name in names}
                 for batch in batches for at in range(0, batch.num_rows, BATCH_ROWS))
        for out in rows(parts):
            yield pa.RecordBatch.from_arrays(
                [pa.array(out[field.name], field.type) for field in arrow], schema=arrow)

    return narrow.mapInArrow(run, target)


def bounded_sample(rows: DataFrame, group: str, size: str, most: int, usual_size: int) -> DataFrame:
    """Of each group at most `most` rows, and texts of `most * usual_size` characters.

    `rows` has an id and the `size` of its text. Texts of the usual size are taken in an order that
    a hash of the id gives; where there are too few, longer ones follow, the shortest first. A group
    always gets a row.
    """
    order = Window.partitionBy(group).orderBy(
        F.greatest(F.col(size), F.lit(usual_size)), F.xxhash64("id"), "id")
    first = rows.withColumn("_turn", F.row_number().over(order)).filter(F.col("_turn") <= most)
    before = F.coalesce(F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return first.withColumn("_before", before).filter(
        (F.col("_turn") == 1) | (F.col("_before") + F.col(size) <= most * usual_size)) \
        .drop("_turn", "_before")


def fold(row_id: str, folds: int) -> Column:
    """A row's fold, 0 to folds - 1, from the CRC-32 of its id written as text."""
    return F.crc32(F.col(row_id).cast("string").cast("binary")) % folds
