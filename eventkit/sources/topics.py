"""Topic sources: Kafka when brokers are given, else folders of archived topic records.

Both yield Kafka's record columns (key, value, topic, partition, offset, timestamp,
timestampType), so everything downstream is the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkit.sources.tables import TOPIC_RECORDS, read_stream

#: Records that a micro-batch takes from Kafka unless kafka_options say otherwise.
BATCH_RECORDS = 10_000_000


def read_topic(spark: SparkSession, topic: str, *, bootstrap_servers: str | None = None,
               records_path: str | None = None, streaming: bool = True,
               starting_offsets: str = "earliest", max_files_per_trigger: int | None = None,
               kafka_options: dict | None = None) -> DataFrame:
    """Records of one topic from the earliest (or given) offsets; keys are kept as columns
    and ignored by readers that do not need them."""
    if bootstrap_servers:
        reader = spark.readStream if streaming else spark.read
        reader = (reader.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
                  .option("subscribe", topic).option("startingOffsets", starting_offsets))
        for k, v in {"maxOffsetsPerTrigger": BATCH_RECORDS, **(kafka_options or {})}.items():
            reader = reader.option(k, v)
        return reader.load()
    if records_path is None:
        raise ValueError("give bootstrap_servers or records_path")
    if streaming:
        records = read_stream(spark, records_path, "payload_messages", max_files_per_trigger)
    else:
        records = spark.read.schema(TOPIC_RECORDS).parquet(records_path)
    return records.where(F.col("topic") == F.lit(topic))


def write_topic(df: DataFrame, topic: str, *, bootstrap_servers: str | None = None,
                records_path: str | None = None, kafka_options: dict | None = None) -> None:
    """Write value-only records (a `value` column, no key) to a topic, or to an archive
    folder with the topic name when no brokers are given."""
    if bootstrap_servers:
        writer = (df.select("value").write.format("kafka")
                  .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic))
        for k, v in (kafka_options or {}).items():
            writer = writer.option(k, v)
        writer.save()
        return
    if records_path is None:
        raise ValueError("give bootstrap_servers or records_path")
    df.withColumn("topic", F.lit(topic)).write.mode("overwrite").parquet(records_path)
