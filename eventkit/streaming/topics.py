"""Streaming jobs on the request topic: text values, decoded payloads and a relay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventkit.functions.payloads import decode_payloads, flatten_payload, render_payload, utf8_text
from eventkit.sources.topics import write_topic
from eventkit.streaming.runner import batch_folder, foreach_batch, write_batch


def topic_strings(records: DataFrame) -> DataFrame:
    """Values as UTF-8 text (invalid bytes become U+FFFD); keys ignored, nothing parsed."""
    return records.select("partition", "offset", utf8_text("value").alias("value_text"))


def decoded_payload_sink(records: DataFrame, sink: str, quarantine: str, checkpoint: str):
    """foreachBatch sink: parsable messages as typed rows; the rest, with offset and error,
    to the quarantine. Both are written per batch id, so replays replace their output."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_payloads(batch.select("topic", "partition", "offset", "value")).persist()
        good = flatten_payload(decoded.where(F.col("error").isNull()).drop("value", "error"))
        write_batch(good.drop("topic"), sink, batch_id)
        write_batch(decoded.where(F.col("error").isNotNull())
                    .select("topic", "partition", "offset", "error", "value"), quarantine, batch_id)
        decoded.unpersist()

    return foreach_batch(records, checkpoint, handle)


def relay_sink(records: DataFrame, out_topic: str, quarantine: str, checkpoint: str, *,
               archive_root: str, bootstrap_servers: str | None = None,
               kafka_options: dict | None = None, type_name: str = "Payload"):
    """foreachBatch sink relaying every parsable message, rendered as object text, to
    `out_topic` as a value-only record; unparsable messages go to the quarantine.

    Delivery is at least once: a batch that is replayed after a failure is written again.
    With or without brokers, each batch's records also go to `archive_root/batch=<id>` with
    their source partition and offset, which tells what was relayed.
    """
    if not checkpoint:
        raise ValueError("a checkpoint location is required")

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_payloads(batch.select("topic", "partition", "offset", "value")).persist()
        rendered = decoded.where(F.col("error").isNull()).select(
            "partition", "offset",
            F.encode(render_payload(type_name=type_name), "UTF-8").alias("value"))
        if bootstrap_servers:
            write_topic(rendered, out_topic, bootstrap_servers=bootstrap_servers,
                        kafka_options=kafka_options)
        write_topic(rendered, out_topic, records_path=batch_folder(archive_root, batch_id))
        write_batch(decoded.where(F.col("error").isNotNull())
                    .select("topic", "partition", "offset", "error", "value"), quarantine, batch_id)
        decoded.unpersist()

    return foreach_batch(records, checkpoint, handle)
