"""Running streams to completion, idempotent per-batch sinks and carried totals.

Sinks written from foreachBatch go to one folder per batch id and overwrite it, so a batch
that is replayed after a failure replaces its own output instead of adding to it.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventkit.sources import files


def run_available(writer: DataStreamWriter) -> StreamingQuery:
    """Process everything available now, however long it takes, then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(str(error))
    return query


def append_parquet(stream: DataFrame, sink: str, checkpoint: str, output_mode: str = "append"
                   ) -> DataStreamWriter:
    """A Parquet file sink with its checkpoint (offsets, state and commits)."""
    if not checkpoint:
        raise ValueError("a checkpoint location is required")
    return (stream.writeStream.format("parquet").outputMode(output_mode)
            .option("path", sink).option("checkpointLocation", checkpoint))


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id:012d}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """All rows written by write_batch under `root` (committed batch folders only)."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    done = [p for p in _batch_paths(spark, root) if files.committed(spark, p)]
    if not done:
        if schema is None:
            raise FileNotFoundError(root)
        return spark.createDataFrame([], schema)
    return reader.parquet(*done).drop("batch")


def _batch_paths(spark: SparkSession, root: str) -> list[str]:
    fs_ids = files.versions(spark, root, prefix="batch=")
    return [batch_folder(root, i) for i in fs_ids]


def read_version(spark: SparkSession, root: str, before: int, schema: str) -> DataFrame:
    """What write_batch last wrote under `root` before batch `before`; no rows if nothing was."""
    done = [v for v in files.versions(spark, root, prefix="batch=")
            if v < before and files.committed(spark, batch_folder(root, v))]
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(batch_folder(root, max(done)))


class CarriedTotals:
    """Small totals carried from one micro-batch to the next, stored beside the checkpoint.

    The totals after batch b are a JSON file named for b. A batch reads the totals of the
    latest earlier batch, so a replayed batch sees the same starting totals as its first
    attempt and produces the same rows.
    """

    def __init__(self, spark: SparkSession, root: str, initial: dict):
        self.spark, self.root, self.initial = spark, root.rstrip("/"), dict(initial)

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jvm

    def before(self, batch_id: int) -> dict:
        fs, jvm = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        if not fs.exists(root):
            return dict(self.initial)
        ids = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.endswith(".json") and name[:-5].isdigit() and int(name[:-5]) < batch_id:
                ids.append(int(name[:-5]))
        if not ids:
            return dict(self.initial)
        stream = fs.open(jvm.org.apache.hadoop.fs.Path(f"{self.root}/{max(ids):012d}.json"))
        try:
            text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return json.loads(text)

    def save(self, batch_id: int, totals: dict) -> None:
        fs, jvm = self._fs()
        out = fs.create(jvm.org.apache.hadoop.fs.Path(f"{self.root}/{batch_id:012d}.json"), True)
        try:
            out.write(bytearray(json.dumps(totals).encode("utf-8")))
        finally:
            out.close()


def foreach_batch(stream: DataFrame, checkpoint: str,
                  handle: Callable[[DataFrame, int], None]) -> DataStreamWriter:
    """A foreachBatch sink with a required checkpoint location."""
    if not checkpoint:
        raise ValueError("a checkpoint location is required")
    return stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
