"""Cart-event jobs: window counts, count triggers, lateness, quantity summaries and alerts.

Rows sharing a seq are redelivered copies of one event; every job counts an event once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkit.functions.time import floor_time, millis_between
from eventkit.operators import joins, lateness, layout, transforms, windows
from eventkit.operators.tables import insert_new
from eventkit.session import new_work_dir, work_root
from eventkit.sources.tables import cart_events, thresholds

WINDOW_SECONDS = 3
TRIGGER_WINDOW_SECONDS = 5
TRIGGER_EVERY = 5
WATERMARK_DELAY_SECONDS = 0.5
ALERT_THRESHOLD = 5
LAYOUT_PARTITIONS = 8


def distinct_events(df: DataFrame, *columns: str) -> DataFrame:
    """The listed columns of each event once. Copies share seq and every column, so a
    hash-based distinct over the projected columns removes them."""
    cols = list(dict.fromkeys(["seq", *columns]))
    return df.select(*cols).distinct()


# --- window counts -----------------------------------------------------------------------

def cart_events_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart events per 3-second event-time window; every event counts, however late."""
    events = distinct_events(cart_events(spark, data_dir), "ts")
    return windows.tumbling_count(events, "ts", WINDOW_SECONDS)


CART_EVENTS_TUMBLING_SQL = """
SELECT make_timestamp(w) AS window_start, make_timestamp(w + 3000000) AS window_end,
       count(*)::BIGINT AS events
FROM (SELECT DISTINCT seq, epoch_us(ts) - epoch_us(ts) % 3000000 AS w FROM cart_events)
GROUP BY w
"""


def cart_events_per_arrival_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart events per 3-second window of arrival (processing) time."""
    events = distinct_events(cart_events(spark, data_dir), "arrival_ts")
    return windows.tumbling_count(events, "arrival_ts", WINDOW_SECONDS)


CART_EVENTS_PER_ARRIVAL_WINDOW_SQL = """
SELECT make_timestamp(w) AS window_start, make_timestamp(w + 3000000) AS window_end,
       count(*)::BIGINT AS events
FROM (SELECT DISTINCT seq, epoch_us(arrival_ts) - epoch_us(arrival_ts) % 3000000 AS w
      FROM cart_events)
GROUP BY w
"""


def cart_window_count_firings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running size of each 5-second arrival window at every fifth event (5, 10, ...)."""
    events = distinct_events(cart_events(spark, data_dir), "arrival_ts")
    return windows.count_trigger_firings(events, "arrival_ts", TRIGGER_WINDOW_SECONDS, TRIGGER_EVERY)


CART_WINDOW_COUNT_FIRINGS_SQL = """
WITH c AS (
  SELECT w, count(*) AS n
  FROM (SELECT DISTINCT seq, epoch_us(arrival_ts) - epoch_us(arrival_ts) % 5000000 AS w
        FROM cart_events)
  GROUP BY w)
SELECT make_timestamp(w) AS window_start, make_timestamp(w + 5000000) AS window_end,
       f::BIGINT AS fired_count
FROM c, range(5, n + 1, 5) AS r(f)
"""


def cart_window_purging_firings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Firings of a purging 5-event trigger per 5-second arrival window: always 5."""
    events = distinct_events(cart_events(spark, data_dir), "arrival_ts")
    return windows.purging_trigger_firings(events, "arrival_ts", TRIGGER_WINDOW_SECONDS,
                                           TRIGGER_EVERY)


CART_WINDOW_PURGING_FIRINGS_SQL = """
WITH c AS (
  SELECT w, count(*) AS n
  FROM (SELECT DISTINCT seq, epoch_us(arrival_ts) - epoch_us(arrival_ts) % 5000000 AS w
        FROM cart_events)
  GROUP BY w)
SELECT make_timestamp(w) AS window_start, make_timestamp(w + 5000000) AS window_end,
       f::BIGINT AS firing, 5::BIGINT AS fired_count
FROM c, range(1, n // 5 + 1) AS r(f)
"""


def cart_window_quantity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mergeable summary of quantities per 3-second window: counts, sum, min, max, mean."""
    events = distinct_events(cart_events(spark, data_dir), "ts", "quantity")
    q = F.col("quantity")
    return windows.windowed_agg(events, "ts", WINDOW_SECONDS, [
        F.count(F.lit(1)).alias("events"),
        F.count(q).alias("quantity_events"),
        F.sum(q.cast("bigint")).alias("quantity_sum"),
        F.min(q).alias("quantity_min"),
        F.max(q).alias("quantity_max"),
        F.avg(q.cast("double")).alias("quantity_mean"),
    ])


CART_WINDOW_QUANTITY_STATS_SQL = """
SELECT make_timestamp(w) AS window_start, make_timestamp(w + 3000000) AS window_end,
       count(*)::BIGINT AS events, count(quantity)::BIGINT AS quantity_events,
       sum(quantity)::BIGINT AS quantity_sum, min(quantity) AS quantity_min,
       max(quantity) AS quantity_max, avg(quantity)::DOUBLE AS quantity_mean
FROM (SELECT DISTINCT seq, quantity, epoch_us(ts) - epoch_us(ts) % 3000000 AS w FROM cart_events)
GROUP BY w
"""


# --- watermarks and late data --------------------------------------------------------------

def cart_watermark_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event's watermark on arrival (500 ms delay) and how far behind it the event is."""
    events = distinct_events(cart_events(spark, data_dir), "ts", "arrival_ts")
    audited = lateness.watermark_audit(events, WATERMARK_DELAY_SECONDS)
    return audited.select("seq", "ts", "arrival_ts", "watermark", "behind_ms")


CART_WATERMARK_AUDIT_SQL = """
WITH e AS (SELECT DISTINCT seq, ts, arrival_ts FROM cart_events),
m AS (
  SELECT seq, ts, arrival_ts,
         max(epoch_us(ts)) OVER (ORDER BY arrival_ts, seq
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx
  FROM e)
SELECT seq, ts, arrival_ts, make_timestamp(mx - 500000) AS watermark,
       ((mx - 500000 - epoch_us(ts)) // 1000)::BIGINT AS behind_ms
FROM m
"""


def late_cart_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct cart event with its 3-second window, watermark and late flag."""
    events = distinct_events(cart_events(spark, data_dir), "ts", "arrival_ts")
    return lateness.flag_late(events, WINDOW_SECONDS, WATERMARK_DELAY_SECONDS)


def cart_late_rows_dropped(spark: SparkSession, data_dir: str, late_rows_path: str | None = None
                           ) -> DataFrame:
    """3-second event-time counts after dropping events whose window closed before arrival.

    The dropped events, with their watermark, are added to a late-rows table first; those
    that it holds already are not added again.
    """
    work_root(spark)
    flagged = late_cart_events(spark, data_dir).checkpoint()
    path = late_rows_path or new_work_dir(spark, "cart_late_rows") + "/late_rows"
    late = flagged.where(F.col("late")).select("seq", "ts", "arrival_ts", "window_start", "watermark")
    insert_new(late, path, ["seq"], late.schema)
    kept = flagged.where(~F.col("late"))
    return kept.groupBy("window_start", "window_end").agg(F.count(F.lit(1)).alias("events"))


CART_LATE_ROWS_DROPPED_SQL = """
WITH e AS (SELECT DISTINCT seq, ts, arrival_ts FROM cart_events),
m AS (
  SELECT seq, ts, epoch_us(ts) - epoch_us(ts) % 3000000 AS w,
         max(epoch_us(ts)) OVER (ORDER BY arrival_ts, seq
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 500000 AS wm
  FROM e)
SELECT make_timestamp(w) AS window_start, make_timestamp(w + 3000000) AS window_end,
       count(*)::BIGINT AS events
FROM m WHERE wm IS NULL OR w + 3000000 > wm
GROUP BY w
"""


def cart_late_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour of event time: events, events dropped as late, and the worst delay."""
    flagged = late_cart_events(spark, data_dir)
    return (flagged.groupBy(floor_time("ts", 3600).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_if(F.col("late")).cast("bigint").alias("dropped"),
                 F.max(millis_between("arrival_ts", "ts")).alias("max_delay_ms")))


CART_LATE_AUDIT_SQL = """
WITH e AS (SELECT DISTINCT seq, ts, arrival_ts FROM cart_events),
m AS (
  SELECT seq, ts, arrival_ts, epoch_us(ts) - epoch_us(ts) % 3000000 AS w,
         max(epoch_us(ts)) OVER (ORDER BY arrival_ts, seq
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 500000 AS wm
  FROM e)
SELECT date_trunc('hour', ts) AS hour_start, count(*)::BIGINT AS events,
       count(*) FILTER (WHERE wm IS NOT NULL AND w + 3000000 <= wm)::BIGINT AS dropped,
       max(trunc((epoch_us(arrival_ts) - epoch_us(ts)) / 1000))::BIGINT AS max_delay_ms
FROM m GROUP BY 1
"""


def arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of delivery delay (ms) per source channel.

    percentile_approx keeps a mergeable sketch per group, so a busy channel costs one
    sketch per task before the shuffle.
    """
    events = distinct_events(cart_events(spark, data_dir), "source", "ts", "arrival_ts")
    delay = ((F.unix_micros("arrival_ts") - F.unix_micros("ts")) / F.lit(1000.0)).alias("delay")
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], 10000)
    out = (events.select("source", delay).groupBy("source")
           .agg(F.count(F.lit(1)).alias("events"), q.alias("q")))
    return out.select("source", "events", F.col("q")[0].alias("p50_ms"),
                      F.col("q")[1].alias("p90_ms"), F.col("q")[2].alias("p99_ms"))


# --- alerts ------------------------------------------------------------------------------

def quantity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add events with quantity above 5, once per event."""
    events = cart_events(spark, data_dir)
    alerts = transforms.threshold_alerts(events, ALERT_THRESHOLD)
    return (distinct_events(alerts, "user_id", "sku", "quantity")
            .withColumn("threshold", F.lit(ALERT_THRESHOLD)))


QUANTITY_ALERTS_SQL = """
SELECT DISTINCT seq, user_id, sku, quantity, 5 AS threshold
FROM cart_events WHERE event_type = 'add' AND quantity > 5
"""


def dynamic_quantity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add events whose quantity exceeds the threshold in force when they arrived.

    The threshold history is turned into validity ranges and joined as-of on arrival time.
    """
    adds = distinct_events(
        cart_events(spark, data_dir).where((F.col("event_type") == "add")
                                           & F.col("quantity").isNotNull()),
        "user_id", "sku", "quantity", "arrival_ts")
    ranges = joins.threshold_ranges(thresholds(spark, data_dir))
    matched = joins.asof_range_join(adds, "arrival_ts", ranges)
    return (matched.where(F.col("quantity") > F.col("threshold"))
            .select("seq", "user_id", "sku", "quantity", "threshold", "update_id"))


DYNAMIC_QUANTITY_ALERTS_SQL = """
WITH r AS (
  SELECT effective_ts, threshold, update_id,
         lead(effective_ts) OVER (ORDER BY effective_ts) AS end_ts
  FROM (SELECT *, row_number() OVER (PARTITION BY effective_ts ORDER BY update_id DESC) AS rn
        FROM thresholds) WHERE rn = 1),
a AS (SELECT DISTINCT seq, user_id, sku, quantity, arrival_ts FROM cart_events
      WHERE event_type = 'add' AND quantity IS NOT NULL)
SELECT a.seq, a.user_id, a.sku, a.quantity, r.threshold, r.update_id
FROM a JOIN r ON a.arrival_ts >= r.effective_ts AND (r.end_ts IS NULL OR a.arrival_ts < r.end_ts)
WHERE a.quantity > r.threshold
"""


# --- row operators -----------------------------------------------------------------------

def cart_units_expanded(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per unit of each add event, dropping one unit (units 1 .. quantity - 1)."""
    adds = cart_events(spark, data_dir).where((F.col("event_type") == "add")
                                              & F.col("sku").isNotNull())
    return transforms.explode_units(distinct_events(adds, "sku", "quantity"), skip=1)


CART_UNITS_EXPANDED_SQL = """
SELECT seq, sku, u::INTEGER AS unit
FROM (SELECT DISTINCT seq, sku, quantity FROM cart_events
      WHERE event_type = 'add' AND sku IS NOT NULL AND quantity > 1),
     range(1, quantity) AS r(u)
"""


def cart_add_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The add variant of cart events with its own fields."""
    adds = transforms.filter_event_type(cart_events(spark, data_dir), "add",
                                        ["seq", "user_id", "sku", "quantity", "ts"])
    return adds.distinct()


CART_ADD_EVENTS_SQL = """
SELECT DISTINCT seq, user_id, sku, quantity, ts FROM cart_events WHERE event_type = 'add'
"""


def user_activity_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart changes and product views in one activity shape, copies kept."""
    from eventkit.sources.tables import catalog_events
    cart = cart_events(spark, data_dir).select(
        F.lit("cart").alias("origin"), "seq", "user_id", F.col("sku").alias("item"),
        F.col("event_type").alias("activity"), "ts", "arrival_ts")
    views = catalog_events(spark, data_dir).select(
        F.lit("catalog").alias("origin"), "seq", "user_id", F.col("product_id").alias("item"),
        F.lit("view").alias("activity"), "ts", "arrival_ts")
    return transforms.union_streams(cart, views)


USER_ACTIVITY_UNION_SQL = """
SELECT 'cart' AS origin, seq, user_id, sku AS item, event_type AS activity, ts, arrival_ts
FROM cart_events
UNION ALL
SELECT 'catalog', seq, user_id, product_id, 'view', ts, arrival_ts FROM catalog_events
"""


# --- layout ------------------------------------------------------------------------------

def cart_partition_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cart row, laid out so one user's rows share a partition, with partition_id."""
    return layout.partition_by_key(cart_events(spark, data_dir), "user_id", LAYOUT_PARTITIONS)


def cart_partition_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cart row routed by a caller partitioner on user_id (here: the last partition)."""
    return layout.partition_custom(cart_events(spark, data_dir), layout.last_partition, "user_id",
                                   LAYOUT_PARTITIONS)


def cart_partition_by_hash_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cart row routed by the hash code of its user_id, which spreads users evenly."""
    return layout.partition_custom(cart_events(spark, data_dir), layout.hash_code_partition, "user_id",
                                   LAYOUT_PARTITIONS)


def cart_rebalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cart row spread evenly over partitions, whatever the user skew."""
    return layout.rebalance(cart_events(spark, data_dir), LAYOUT_PARTITIONS)


CART_PARTITION_CUSTOM_SQL = "SELECT *, 7 AS partition_id FROM cart_events"
