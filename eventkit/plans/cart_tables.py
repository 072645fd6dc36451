"""Cart tables kept on storage: a de-duplicated event table, a validated ingest with a
quarantine, and a per-shopper state table merged as events arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventkit.functions.time import floor_time, utc_date
from eventkit.operators.tables import insert_new, merge_state
from eventkit.operators.totals import add_to_totals, read_totals
from eventkit.session import new_work_dir, work_root
from eventkit.sources.tables import CART_EVENTS, cart_events

INGESTED = T.StructType([*CART_EVENTS.fields, T.StructField("event_date", T.DateType())])
QUARANTINED = T.StructType([*CART_EVENTS.fields, T.StructField("reason", T.StringType())])
EVENT_TYPES = ("add", "remove")


def cart_events_dedup(spark: SparkSession, data_dir: str, table_path: str | None = None
                      ) -> DataFrame:
    """Merge cart events into a de-duplicated cart table (only unseen seqs are inserted) and
    return the table."""
    path = table_path or new_work_dir(spark, "cart_events_dedup") + "/table"
    insert_new(cart_events(spark, data_dir), path, ["seq"], CART_EVENTS, exact_copies=True)
    return spark.read.schema(CART_EVENTS).parquet(path)


CART_EVENTS_DEDUP_SQL = "SELECT DISTINCT * FROM cart_events"


def rejection_reason() -> F.Column:
    """Why a raw cart row cannot be used, or null when it can."""
    return (F.when(F.col("event_type").isNull() | ~F.col("event_type").isin(*EVENT_TYPES),
                   "bad_event_type")
            .when(F.col("sku").isNull(), "null_sku")
            .when(F.col("quantity").isNull(), "null_quantity")
            .when(F.col("quantity") < 0, "negative_quantity"))


def ingest_cart_events(raw: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Validate raw cart rows: unusable ones go to the quarantine with a reason, the rest to
    the table partitioned by UTC event date. Seqs already in either place are skipped, so
    ingesting the same files again changes nothing. Returns the table."""
    checked = raw.withColumn("reason", rejection_reason())
    accepted = (checked.where(F.col("reason").isNull()).drop("reason")
                .withColumn("event_date", utc_date("ts")))
    rejected = checked.where(F.col("reason").isNotNull())
    insert_new(accepted, table_path, ["seq"], INGESTED, partition_by=["event_date"],
               exact_copies=True)
    insert_new(rejected, quarantine_path, ["seq"], QUARANTINED, exact_copies=True)
    return raw.sparkSession.read.schema(INGESTED).parquet(table_path)


def cart_events_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load cart events with their declared schema into a clean, de-duplicated table by
    event date, with a quarantine of rejected rows; returns the clean table."""
    base = root or new_work_dir(spark, "cart_events_ingest")
    return ingest_cart_events(cart_events(spark, data_dir), f"{base}/table", f"{base}/quarantine")


CART_EVENTS_INGEST_SQL = """
SELECT DISTINCT *, (ts::DATE) AS event_date FROM cart_events
WHERE event_type IN ('add', 'remove') AND sku IS NOT NULL AND quantity IS NOT NULL
  AND quantity >= 0
"""


def summarize_users(events: DataFrame) -> DataFrame:
    """Per-user state of a set of distinct events."""
    last = F.max(F.struct("arrival_ts", "seq"))
    return (events.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("event_count"),
                 F.count_if(F.col("event_type") == "add").cast("bigint").alias("add_count"),
                 F.count_if(F.col("event_type") == "remove").cast("bigint").alias("remove_count"),
                 last.alias("_last"), F.max("ts").alias("last_ts"))
            .select("user_id", "event_count", "add_count", "remove_count",
                    F.col("_last.seq").alias("last_seq"),
                    F.col("_last.arrival_ts").alias("last_arrival_ts"), "last_ts"))


def combine_users(old: DataFrame, new: DataFrame) -> DataFrame:
    """Fold new per-user state into old state (counts add, latest position wins)."""
    o, n = old.alias("o"), new.alias("n")
    joined = o.join(n, F.col("o.user_id") == F.col("n.user_id"), "full_outer")

    def add(c: str) -> F.Column:
        return (F.coalesce(F.col(f"o.{c}"), F.lit(0)) + F.coalesce(F.col(f"n.{c}"), F.lit(0))).alias(c)

    o_last = F.struct(F.col("o.last_arrival_ts").alias("a"), F.col("o.last_seq").alias("s"))
    n_last = F.struct(F.col("n.last_arrival_ts").alias("a"), F.col("n.last_seq").alias("s"))
    last = F.when(F.col("o.user_id").isNull(), n_last).when(F.col("n.user_id").isNull(), o_last) \
        .otherwise(F.greatest(o_last, n_last))
    return joined.select(
        F.coalesce(F.col("o.user_id"), F.col("n.user_id")).alias("user_id"),
        add("event_count"), add("add_count"), add("remove_count"),
        last["s"].alias("last_seq"), last["a"].alias("last_arrival_ts"),
        F.greatest(F.col("o.last_ts"), F.col("n.last_ts")).alias("last_ts"))


def merge_user_state(batch: DataFrame, root: str) -> DataFrame:
    """Upsert one batch of cart events into the per-user state table under `root`."""
    return merge_state(batch, root, "user_id", "seq", summarize_users, combine_users,
                       exact_copies=True)


def user_state_snapshot(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One current-state row per shopper, merged into a state table; returns the table."""
    work_root(spark)
    base = root or new_work_dir(spark, "user_state")
    events = cart_events(spark, data_dir).select("seq", "user_id", "event_type", "ts", "arrival_ts")
    return merge_user_state(events, base)


USER_STATE_SNAPSHOT_SQL = """
SELECT user_id, count(*)::BIGINT AS event_count,
       count(*) FILTER (WHERE event_type = 'add')::BIGINT AS add_count,
       count(*) FILTER (WHERE event_type = 'remove')::BIGINT AS remove_count,
       arg_max(seq, (arrival_ts, seq)) AS last_seq, max(arrival_ts) AS last_arrival_ts,
       max(ts) AS last_ts
FROM (SELECT DISTINCT seq, user_id, event_type, ts, arrival_ts FROM cart_events)
GROUP BY user_id
"""


HOURLY_TOTALS = ("hour_start timestamp, source string, events bigint, units_added bigint, "
                 "units_removed bigint, batches bigint")


def add_to_hourly_totals(delivery: DataFrame, root: str) -> None:
    """Add a delivery of cart events to the table of hourly totals per channel under `root`."""
    units = {name: F.when(F.col("event_type") == kind, F.col("quantity"))
             for name, kind in (("units_added", "add"), ("units_removed", "remove"))}
    add_to_totals(delivery, root, "seq", utc_date("ts"),
                  {"hour_start": floor_time("ts", 3600), "source": F.col("source")}, units)


def cart_hourly_totals_refresh(spark: SparkSession, data_dir: str, root: str | None = None
                               ) -> DataFrame:
    """Hourly cart totals per channel, kept right as each day's delivery brings late events for
    earlier hours: the table after the last delivery."""
    base = root or new_work_dir(spark, "cart_hourly_totals")
    events = cart_events(spark, data_dir)
    for day in sorted(r.day for r in events.select(utc_date("arrival_ts").alias("day")).distinct().collect()):
        start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
        add_to_hourly_totals(events.where((F.col("arrival_ts") >= start)
                                          & (F.col("arrival_ts") < start + dt.timedelta(days=1))), base)
    return read_totals(spark, base, HOURLY_TOTALS)


CART_HOURLY_TOTALS_REFRESH_SQL = """
SELECT make_timestamp(epoch_us(ts) - epoch_us(ts) % 3600000000) AS hour_start, source, count(*) AS events,
       coalesce(sum(quantity) FILTER (WHERE event_type = 'add'), 0)::BIGINT AS units_added,
       coalesce(sum(quantity) FILTER (WHERE event_type = 'remove'), 0)::BIGINT AS units_removed,
       count(DISTINCT arrival_ts::DATE) AS batches
FROM (SELECT DISTINCT * FROM cart_events) GROUP BY ALL
"""
