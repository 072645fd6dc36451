"""Streaming jobs: each reads its tables as streams, runs until all available input is
processed (with a checkpoint under the session's work folder), and returns the sink.

Passing the same `root` again resumes from the checkpoint: input already processed is
skipped and state (counts, join buffers, carried totals) continues.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventkit.functions.payloads import payload_schema
from eventkit.functions.time import floor_time
from eventkit.plans.cart import ALERT_THRESHOLD
from eventkit.plans.cart_catalog import tagged_arrivals
from eventkit.plans.game import play_sessions
from eventkit.session import new_work_dir
from eventkit.sources.tables import read_stream, table_path, thresholds
from eventkit.sources.topics import read_topic
from eventkit.streaming import jobs
from eventkit.streaming.histories import histories, type_counts
from eventkit.streaming.late import corrected_sink, late_events_sink, newest
from eventkit.streaming.reminders import REMINDERS, cart_reminders
from eventkit.streaming.runner import CarriedTotals, append_parquet, read_batches, run_available
from eventkit.streaming.topics import decoded_payload_sink, relay_sink, topic_strings

REQUEST_TOPIC = "shop.requests"
RENDERED_TOPIC = "shop.requests.rendered"


def _stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None
            ) -> DataFrame:
    return read_stream(spark, table_path(data_dir, name), name, max_files)


def _root(spark: SparkSession, name: str, root: str | None) -> str:
    return root or new_work_dir(spark, name)


def _to_sink(spark: SparkSession, stream: DataFrame, root: str, schema: T.StructType,
             output_mode: str = "append") -> DataFrame:
    run_available(append_parquet(stream, f"{root}/sink", f"{root}/checkpoint", output_mode))
    return spark.read.schema(schema).parquet(f"{root}/sink")


def _user_counts(spark: SparkSession, events: DataFrame, name: str, root: str) -> DataFrame:
    run_available(jobs.running_count_sink(events, "user_id", name, f"{root}/sink",
                                          f"{root}/checkpoint"))
    schema = T.StructType.fromDDL(f"seq bigint, user_id string, {name} bigint, version bigint")
    return jobs.latest_counts(read_batches(spark, f"{root}/sink", schema), "user_id", name)


def stream_user_event_counts(spark: SparkSession, data_dir: str, root: str | None = None,
                             max_files: int | None = None) -> DataFrame:
    """Per-user running event count from cart events read as a stream."""
    root = _root(spark, "stream_user_event_counts", root)
    return _user_counts(spark, _stream(spark, data_dir, "cart_events", max_files), "event_count", root)


def resumable_high_quantity_counts(spark: SparkSession, data_dir: str, root: str | None = None,
                                   max_files: int | None = None) -> DataFrame:
    """Running count of add events above quantity 5 per user, as a stream whose counts and
    offsets live in the checkpoint: stopping and restarting with the same root continues
    the counts without losing or repeating rows."""
    root = _root(spark, "resumable_high_quantity_counts", root)
    events = _stream(spark, data_dir, "cart_events", max_files)
    qualifying = events.where((F.col("event_type") == "add")
                              & (F.col("quantity") > ALERT_THRESHOLD))
    return _user_counts(spark, qualifying, "high_count", root)


FIRINGS_SCHEMA = T.StructType([T.StructField("window_start", T.TimestampType()),
                               T.StructField("window_end", T.TimestampType()),
                               T.StructField("fired_count", T.LongType())])


def stream_cart_window_count_firings(spark: SparkSession, data_dir: str, root: str | None = None,
                                     max_files: int | None = None) -> DataFrame:
    """Five-event firings per five-second arrival window, emitted as they are reached, with
    per-window counts carried beside the checkpoint and dropped once the window is over."""
    root = _root(spark, "stream_cart_window_count_firings", root)
    events = _stream(spark, data_dir, "cart_events", max_files).select("seq", "arrival_ts")
    run_available(jobs.window_count_firings_sink(events, "arrival_ts", 5, 5, f"{root}/sink",
                                                 f"{root}/checkpoint"))
    return read_batches(spark, f"{root}/sink", FIRINGS_SCHEMA)


SHARE_SCHEMA = T.StructType([T.StructField("side", T.StringType()),
                             T.StructField("seq", T.LongType()),
                             T.StructField("share", T.DoubleType())])


def stream_cart_catalog_share(spark: SparkSession, data_dir: str, root: str | None = None,
                              max_files: int | None = None) -> DataFrame:
    """Per event of either stream, its side's share of all events so far; both running
    counts are carried across micro-batches beside the checkpoint."""
    root = _root(spark, "stream_cart_catalog_share", root)
    tagged = tagged_arrivals(_stream(spark, data_dir, "cart_events", max_files),
                             _stream(spark, data_dir, "catalog_events", max_files))
    tagged = tagged.dropDuplicates(["side", "seq", "arrival_ts"])

    def finish(counted: DataFrame, before: dict) -> DataFrame:
        own = F.when(F.col("side") == "cart", F.col("cart") + F.lit(before["cart"])) \
            .otherwise(F.col("catalog") + F.lit(before["catalog"]))
        return counted.select("side", "seq",
                              (F.lit(100.0) * own / (F.col("all") + F.lit(before["all"]))).alias("share"))

    measures = {"all": F.lit(1).cast("bigint"), "cart": (F.col("side") == "cart").cast("bigint"),
                "catalog": (F.col("side") == "catalog").cast("bigint")}
    run_available(jobs.carried_prefix_sink(tagged, f"{root}/sink", f"{root}/checkpoint",
                                           ["arrival_ts", "side_rank", "seq"], measures, finish))
    return read_batches(spark, f"{root}/sink", SHARE_SCHEMA)


TENTH_SCHEMA = T.StructType([T.StructField("events_seen", T.LongType()),
                             T.StructField("registrations", T.LongType())])


def stream_registrations_every_tenth(spark: SparkSession, data_dir: str, root: str | None = None,
                                     max_files: int | None = None) -> DataFrame:
    """At every tenth server event received, the registrations so far; the two counters are
    carried across micro-batches beside the checkpoint."""
    root = _root(spark, "stream_registrations_every_tenth", root)
    events = _stream(spark, data_dir, "server_events", max_files).select(
        "seq", "event_type", "arrival_ts")
    events = jobs.drop_copies(events)

    def finish(counted: DataFrame, before: dict) -> DataFrame:
        seen = F.col("events") + F.lit(before["events"])
        return counted.where(seen % 10 == 0).select(
            seen.alias("events_seen"),
            (F.col("registrations") + F.lit(before["registrations"])).alias("registrations"))

    measures = {"events": F.lit(1).cast("bigint"),
                "registrations": (F.col("event_type") == "registered").cast("bigint")}
    run_available(jobs.carried_prefix_sink(events, f"{root}/sink", f"{root}/checkpoint",
                                           ["arrival_ts", "seq"], measures, finish))
    return read_batches(spark, f"{root}/sink", TENTH_SCHEMA)


ALERT_SCHEMA = T.StructType([T.StructField("seq", T.LongType()),
                             T.StructField("user_id", T.StringType()),
                             T.StructField("sku", T.StringType()),
                             T.StructField("quantity", T.IntegerType()),
                             T.StructField("threshold", T.IntegerType()),
                             T.StructField("update_id", T.LongType())])


def stream_dynamic_quantity_alerts(spark: SparkSession, data_dir: str, root: str | None = None,
                                   max_files: int | None = None) -> DataFrame:
    """Changing-threshold alerts on cart events read as a stream; the threshold table is
    re-read at every micro-batch, so changes apply without a restart."""
    root = _root(spark, "stream_dynamic_quantity_alerts", root)
    events = _stream(spark, data_dir, "cart_events", max_files)
    sink = jobs.threshold_alert_sink(events, lambda: thresholds(spark, data_dir),
                                     f"{root}/sink", f"{root}/checkpoint")
    run_available(sink)
    return read_batches(spark, f"{root}/sink", ALERT_SCHEMA)


INTERVAL_SCHEMA = T.StructType([T.StructField("cart_seq", T.LongType()),
                                T.StructField("catalog_seq", T.LongType()),
                                T.StructField("user_id", T.StringType()),
                                T.StructField("cart_ts", T.TimestampType()),
                                T.StructField("catalog_ts", T.TimestampType())])


def stream_cart_catalog_interval_join(spark: SparkSession, data_dir: str, root: str | None = None,
                                      max_files: int | None = None) -> DataFrame:
    """The ±2 s exclusive interval join on both tables read as streams, with 500 ms
    watermarks bounding the join state."""
    root = _root(spark, "stream_cart_catalog_interval_join", root)
    cart = _stream(spark, data_dir, "cart_events", max_files).select("seq", "user_id", "ts")
    views = _stream(spark, data_dir, "catalog_events", max_files).select("seq", "user_id", "ts")

    def join(left: DataFrame, right: DataFrame) -> DataFrame:
        return jobs.interval_join(left, right, "user_id", "ts", "ts", -2, 2, 0.5).select(
            F.col("l_seq").alias("cart_seq"), F.col("r_seq").alias("catalog_seq"),
            F.col("l_user_id").alias("user_id"), F.col("l_ts").alias("cart_ts"),
            F.col("r_ts").alias("catalog_ts"), "l__new", "r__new")

    run_available(jobs.joined_sink(cart, views, "ts", 2, 0.5, join, f"{root}/sink", f"{root}/checkpoint"))
    return read_batches(spark, f"{root}/sink", INTERVAL_SCHEMA)


WINDOW_JOIN_SCHEMA = T.StructType([T.StructField("cart_seq", T.LongType()),
                                   T.StructField("catalog_seq", T.LongType()),
                                   T.StructField("user_id", T.StringType()),
                                   T.StructField("window_start", T.TimestampType()),
                                   T.StructField("window_end", T.TimestampType())])


def stream_cart_catalog_window_join(spark: SparkSession, data_dir: str, root: str | None = None,
                                    max_files: int | None = None) -> DataFrame:
    """Cart events and the same user's views in the same 5-second arrival window, both read
    as streams; a window's join state is dropped once the window is over."""
    root = _root(spark, "stream_cart_catalog_window_join", root)
    cart = _stream(spark, data_dir, "cart_events", max_files).select("seq", "user_id", "arrival_ts")
    views = _stream(spark, data_dir, "catalog_events", max_files).select("seq", "user_id",
                                                                        "arrival_ts")

    def join(left: DataFrame, right: DataFrame) -> DataFrame:
        return jobs.window_join(left, right, "user_id", "arrival_ts", 5).select(
            F.col("l_seq").alias("cart_seq"), F.col("r_seq").alias("catalog_seq"),
            F.col("l_user_id").alias("user_id"), "window_start", "window_end", "l__new", "r__new")

    run_available(jobs.joined_sink(cart, views, "arrival_ts", 5, 5, join, f"{root}/sink",
                                   f"{root}/checkpoint"))
    return read_batches(spark, f"{root}/sink", WINDOW_JOIN_SCHEMA)


STRINGS_SCHEMA = T.StructType([T.StructField("partition", T.IntegerType()),
                               T.StructField("offset", T.LongType()),
                               T.StructField("value_text", T.StringType())])


def topic_read_strings(spark: SparkSession, data_dir: str, root: str | None = None,
                       bootstrap_servers: str | None = None, kafka_options: dict | None = None
                       ) -> DataFrame:
    """The request topic from its earliest offset as UTF-8 text values; offsets are kept in
    the checkpoint."""
    root = _root(spark, "topic_read_strings", root)
    records = read_topic(spark, REQUEST_TOPIC, bootstrap_servers=bootstrap_servers,
                         records_path=table_path(data_dir, "payload_messages"),
                         kafka_options=kafka_options)
    return _to_sink(spark, topic_strings(records), root, STRINGS_SCHEMA)


PAYLOAD_ROW_SCHEMA = T.StructType([T.StructField("partition", T.IntegerType()),
                                   T.StructField("offset", T.LongType()),
                                   *[T.StructField(f.name, f.dataType)
                                     for f in payload_schema()["headers"].dataType.fields],
                                   T.StructField("data", T.StringType()),
                                   T.StructField("kafka_timestamp", T.StringType())])


def topic_read_payloads(spark: SparkSession, data_dir: str, root: str | None = None,
                        bootstrap_servers: str | None = None, kafka_options: dict | None = None
                        ) -> DataFrame:
    """The request topic as a stream of typed payload rows; messages that cannot be decoded
    go to a quarantine with offset and error."""
    root = _root(spark, "topic_read_payloads", root)
    records = read_topic(spark, REQUEST_TOPIC, bootstrap_servers=bootstrap_servers,
                         records_path=table_path(data_dir, "payload_messages"),
                         kafka_options=kafka_options)
    run_available(decoded_payload_sink(records, f"{root}/sink", f"{root}/quarantine",
                                       f"{root}/checkpoint"))
    return read_batches(spark, f"{root}/sink", PAYLOAD_ROW_SCHEMA)


#: When the job that follows the archived topic first starts, unless the caller says otherwise.
FOLLOW_FROM = dt.datetime(2024, 3, 11, tzinfo=dt.timezone.utc)


def topic_follow_payloads(spark: SparkSession, data_dir: str, root: str | None = None,
                          started: dt.datetime = FOLLOW_FROM, bootstrap_servers: str | None = None,
                          kafka_options: dict | None = None) -> DataFrame:
    """Typed payload rows of the messages that reach the request topic after the job has started.

    With brokers, the job starts at the latest offsets. Archived records have no latest offset:
    there, messages whose broker time is before `started` were in the topic already. Where a job
    started is kept with its checkpoint, so a restart goes on where the job stopped, whatever
    `started` then says. Of the new messages, those that cannot be decoded go to a quarantine.
    """
    root = _root(spark, "topic_follow_payloads", root)
    records = read_topic(spark, REQUEST_TOPIC, bootstrap_servers=bootstrap_servers,
                         records_path=table_path(data_dir, "payload_messages"),
                         starting_offsets="latest", kafka_options=kafka_options)
    if not bootstrap_servers:
        start = CarriedTotals(spark, f"{root}/start", {})
        if not start.before(1):
            start.save(0, {"us": (started - dt.datetime.fromtimestamp(0, dt.timezone.utc))
                           // dt.timedelta(microseconds=1)})
        records = records.where(F.col("timestamp") >= F.timestamp_micros(F.lit(start.before(1)["us"])))
    run_available(decoded_payload_sink(records, f"{root}/sink", f"{root}/quarantine",
                                       f"{root}/checkpoint"))
    return read_batches(spark, f"{root}/sink", PAYLOAD_ROW_SCHEMA)


RELAYED_SCHEMA = T.StructType([T.StructField("partition", T.IntegerType()),
                               T.StructField("offset", T.LongType()),
                               T.StructField("value", T.BinaryType())])


def payload_relay(spark: SparkSession, data_dir: str, root: str | None = None,
                  bootstrap_servers: str | None = None, kafka_options: dict | None = None
                  ) -> DataFrame:
    """Relay decoded request payloads to the rendered topic as object text, at least once;
    returns (source partition, source offset, value) of the records written. Of the options,
    those for the Kafka client (kafka.*) hold for writing too."""
    root = _root(spark, "payload_relay", root)
    records = read_topic(spark, REQUEST_TOPIC, bootstrap_servers=bootstrap_servers,
                         records_path=table_path(data_dir, "payload_messages"),
                         kafka_options=kafka_options)
    run_available(relay_sink(records, RENDERED_TOPIC, f"{root}/quarantine", f"{root}/checkpoint",
                             archive_root=f"{root}/{RENDERED_TOPIC}",
                             bootstrap_servers=bootstrap_servers, kafka_options={
                                 k: v for k, v in (kafka_options or {}).items()
                                 if k.startswith("kafka.")}))
    return read_batches(spark, f"{root}/{RENDERED_TOPIC}", RELAYED_SCHEMA)


WINDOW_COUNT_SCHEMA = T.StructType([T.StructField("window_start", T.TimestampType()),
                                    T.StructField("window_end", T.TimestampType()),
                                    T.StructField("events", T.LongType())])
REGISTRATION_COUNT_SCHEMA = T.StructType([T.StructField("window_start", T.TimestampType()),
                                          T.StructField("window_end", T.TimestampType()),
                                          T.StructField("registrations", T.LongType())])


def cart_tumbling_counts_stream(spark: SparkSession, events: DataFrame, root: str) -> DataFrame:
    """3-second cart event counts on a stream with a 500 ms watermark on event time; each
    window is written once, after the watermark passes its end."""
    out = jobs.windowed_counts(events.select("seq", "ts"), "ts", 3, 0.5)
    return _to_sink(spark, out, root, WINDOW_COUNT_SCHEMA)


def registrations_tumbling_stream(spark: SparkSession, events: DataFrame, root: str) -> DataFrame:
    """3-second registration counts on a server-event stream with a 1 s watermark."""
    out = jobs.windowed_counts(events.select("seq", "event_type", "ts"), "ts", 3, 1.0,
                               cond=F.col("event_type") == "registered", name="registrations")
    return _to_sink(spark, out, root, REGISTRATION_COUNT_SCHEMA)


def server_events_per_type_stream(spark: SparkSession, events: DataFrame, root: str) -> DataFrame:
    """3-second counts per event type on a server-event stream with a 1 s watermark."""
    out = jobs.windowed_counts(events.select("seq", "event_type", "ts"), "ts", 3, 1.0,
                               keys=["event_type"])
    return _to_sink(spark, out, root, T.StructType.fromDDL(
        "window_start timestamp, window_end timestamp, event_type string, events bigint"))


def _arrivals(spark: SparkSession, data_dir: str, max_files: int | None) -> DataFrame:
    events = _stream(spark, data_dir, "cart_events", max_files)
    return jobs.drop_copies(events.select("seq", "user_id", "event_type", "arrival_ts"))


def stream_user_histories(spark: SparkSession, data_dir: str, root: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    """Each cart event with its user's full history so far, kept as list state on a stream."""
    out = histories(_arrivals(spark, data_dir, max_files), "user_id").drop("history_size")
    return _to_sink(spark, out, _root(spark, "stream_user_histories", root), out.schema)


def stream_user_type_counts(spark: SparkSession, data_dir: str, root: str | None = None,
                            max_files: int | None = None) -> DataFrame:
    """Each cart event with its user's per-type counts so far, kept as map state on a stream."""
    out = type_counts(_arrivals(spark, data_dir, max_files), "user_id", "event_type")
    return _to_sink(spark, out, _root(spark, "stream_user_type_counts", root), out.schema)


def stream_user_bounded_history_ttl(spark: SparkSession, data_dir: str, root: str | None = None,
                                    max_files: int | None = None) -> DataFrame:
    """Each cart event with its user's history whose entries expire one hour after arrival and
    which is emptied after holding more than ten, kept as list state on a stream."""
    out = histories(_arrivals(spark, data_dir, max_files), "user_id", limit=10, ttl_seconds=3600)
    return _to_sink(spark, out, _root(spark, "stream_user_bounded_history_ttl", root), out.schema)


PURGING_SCHEMA = T.StructType([T.StructField("window_start", T.TimestampType()),
                               T.StructField("window_end", T.TimestampType()),
                               T.StructField("firing", T.LongType()),
                               T.StructField("fired_count", T.LongType())])


def stream_cart_window_purging_firings(spark: SparkSession, data_dir: str,
                                       root: str | None = None,
                                       max_files: int | None = None) -> DataFrame:
    """Purging five-event firings per five-second arrival window on a stream: every firing
    reports five and empties the window."""
    root = _root(spark, "stream_cart_window_purging_firings", root)
    events = _stream(spark, data_dir, "cart_events", max_files).select("seq", "arrival_ts")
    run_available(jobs.purging_firings_sink(events, "arrival_ts", 5, 5, f"{root}/sink",
                                            f"{root}/checkpoint"))
    return read_batches(spark, f"{root}/sink", PURGING_SCHEMA)


SESSION_SCHEMA = T.StructType([T.StructField("session_start", T.TimestampType()),
                               T.StructField("session_end", T.TimestampType()),
                               T.StructField("registrations", T.LongType())])


def registrations_per_session_stream(spark: SparkSession, events: DataFrame, root: str
                                     ) -> DataFrame:
    """Registrations per activity session (1 s gap) over all players on a server-event
    stream with a one-second watermark; a session is written once it has closed."""
    run_available(jobs.session_sink(events.select("seq", "event_type", "ts"), "ts", 1, 1.0,
                                    "registrations", F.col("event_type") == "registered",
                                    f"{root}/sink", f"{root}/checkpoint"))
    return read_batches(spark, f"{root}/sink", SESSION_SCHEMA)


def registrations_sliding_stream(spark: SparkSession, events: DataFrame, root: str) -> DataFrame:
    """Registrations per 3-second window sliding by 1 second on a server-event stream with a
    one-second watermark; each window is written once, after it closes."""
    out = jobs.windowed_counts(events.select("seq", "event_type", "ts"), "ts", 3, 1.0,
                               cond=F.col("event_type") == "registered", name="registrations",
                               slide_seconds=1)
    return _to_sink(spark, out, root, REGISTRATION_COUNT_SCHEMA)


PARITY_SCHEMA = T.StructType([T.StructField("seq", T.LongType()),
                              T.StructField("n", T.LongType()),
                              T.StructField("parity", T.StringType()),
                              T.StructField("running_sum", T.LongType())])


def stream_numbers_parity_running_sums(spark: SparkSession, data_dir: str,
                                       root: str | None = None, max_files: int | None = None
                                       ) -> DataFrame:
    """Running sum of the number feed per parity, read as a stream in feed order. Both
    parities' totals are carried across micro-batches beside the checkpoint, and each
    micro-batch is summed in parallel chunks of feed positions."""
    from eventkit.operators.prefix import value_chunk
    from eventkit.plans.numbers import FEED_CHUNK

    root = _root(spark, "stream_numbers_parity_running_sums", root)
    feed = _stream(spark, data_dir, "numbers", max_files).where(F.col("n").isNotNull())
    feed = feed.select("seq", "n", F.when(F.col("n") % 2 == 0, "even").otherwise("odd")
                       .alias("parity"))
    even = F.col("parity") == "even"
    measures = {"even": F.when(even, F.col("n")).otherwise(0),
                "odd": F.when(even, 0).otherwise(F.col("n"))}

    def finish(counted: DataFrame, before: dict) -> DataFrame:
        own = F.when(F.col("parity") == "even", F.col("even") + F.lit(before["even"])) \
            .otherwise(F.col("odd") + F.lit(before["odd"]))
        return counted.select("seq", "n", "parity", own.cast("bigint").alias("running_sum"))

    run_available(jobs.carried_prefix_sink(feed, f"{root}/sink", f"{root}/checkpoint", ["seq"],
                                           measures, finish, chunk=value_chunk("seq", FEED_CHUNK)))
    return read_batches(spark, f"{root}/sink", PARITY_SCHEMA)


def stream_cart_late_events(spark: SparkSession, data_dir: str, root: str | None = None,
                            max_files: int | None = None) -> DataFrame:
    """Cart events per 3-second window on a stream: how many counted, and how many came too late
    (500 ms of disorder tolerated) and were written to `root`/late with all their columns."""
    root = _root(spark, "stream_cart_late_events", root)
    events = _stream(spark, data_dir, "cart_events", max_files)
    run_available(late_events_sink(events, 3, 0.5, f"{root}/counts", f"{root}/late",
                                   f"{root}/checkpoint"))
    counts = read_batches(spark, f"{root}/counts", "window_start timestamp, counted bigint")
    late = read_batches(spark, f"{root}/late", events.schema).select(
        floor_time("ts", 3).alias("window_start"), F.lit(0).cast("bigint").alias("counted"),
        F.lit(1).cast("bigint").alias("late"))
    both = counts.withColumn("late", F.lit(0).cast("bigint")).union(late)
    return both.groupBy("window_start").agg(F.sum("counted").alias("counted"), F.sum("late").alias("late")) \
        .select("window_start", (F.col("window_start") + F.expr("INTERVAL 3 SECONDS")).alias("window_end"),
                "counted", "late", (F.col("counted") + F.col("late")).alias("events"))


PLAY_SESSIONS = ("player_id string, online_seq bigint, online_ts timestamp, "
                 "offline_ts timestamp, lfg_events bigint, version bigint")


def stream_player_play_sessions(spark: SparkSession, data_dir: str, root: str | None = None,
                                max_files: int | None = None) -> DataFrame:
    """Closed play sessions on the server-event stream, each written once its offline event has
    arrived and corrected or withdrawn when late events change it."""
    root = _root(spark, "stream_player_play_sessions", root)
    events = _stream(spark, data_dir, "server_events", max_files).select(
        "seq", "player_id", "event_type", "ts")
    run_available(corrected_sink(events, "player_id", F.col("event_type") == "online", play_sessions,
                                 f"{root}/sink", f"{root}/checkpoint"))
    return newest(read_batches(spark, f"{root}/sink", PLAY_SESSIONS), "online_seq") \
        .where(F.col("offline_ts").isNotNull())


def stream_cart_reminders(spark: SparkSession, data_dir: str, root: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    """Reminders of what is left in their carts to shoppers who have been idle for an hour; carts
    and pending reminders are kept in the checkpoint, and each reminder is written once."""
    root = _root(spark, "stream_cart_reminders", root)
    reminders = cart_reminders(_stream(spark, data_dir, "cart_events", max_files), 3600)
    run_available(append_parquet(reminders, f"{root}/sink", f"{root}/checkpoint"))
    return spark.read.schema(REMINDERS).parquet(f"{root}/sink")
