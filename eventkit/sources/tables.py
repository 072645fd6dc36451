"""Typed readers for the event tables.

Every table is read with its declared schema. Time columns are declared TIMESTAMP, so the
stored microsecond values are taken as UTC instants whatever the session time zone is.
Reads are lazy: filters and projections applied later reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CART_EVENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("source", T.StringType()),
])

CATALOG_EVENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("arrival_ts", T.TimestampType()),
])

THRESHOLDS = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("effective_ts", T.TimestampType()),
    T.StructField("threshold", T.IntegerType()),
])

PLAYERS = T.StructType([
    T.StructField("player_id", T.StringType()),
    T.StructField("nickname", T.StringType()),
    T.StructField("created_ts", T.TimestampType()),
])

SERVER_EVENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("player_id", T.StringType()),
    T.StructField("nickname", T.StringType()),
    T.StructField("game_type", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("arrival_ts", T.TimestampType()),
])

# Kafka's record columns, as the Kafka source yields them.
TOPIC_RECORDS = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

NUMBERS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("n", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
])

SCHEMAS = {
    "cart_events": CART_EVENTS,
    "catalog_events": CATALOG_EVENTS,
    "thresholds": THRESHOLDS,
    "players": PLAYERS,
    "server_events": SERVER_EVENTS,
    "payload_messages": TOPIC_RECORDS,
    "numbers": NUMBERS,
}


#: What a stream's micro-batch reads of a table unless the caller sets a number of files.
MICRO_BATCH_BYTES = 64 << 30


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of `data_dir` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None
                ) -> DataFrame:
    """Read a table's Parquet files as a stream: a folder of files (new files are picked up
    as they arrive, oldest first) or a single file. A micro-batch takes so many files, or else
    files of MICRO_BATCH_BYTES together."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(MICRO_BATCH_BYTES))
    if path.endswith(".parquet") and not _is_dir(spark, path):
        folder, _, file_name = path.rpartition("/")
        reader = reader.option("pathGlobFilter", file_name)
        path = folder
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def cart_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cart_events")


def catalog_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog_events")


def thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "thresholds")


def players(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "players")


def server_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "server_events")


def payload_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payload_messages")


def numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "numbers")
