"""Jobs over cart changes and product views together: joins, stream share, viewer counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkit.functions.time import floor_time
from eventkit.operators import joins, windows
from eventkit.operators.prefix import running_aggregate, time_chunk, value_chunk
from eventkit.sources.tables import cart_events, catalog_events

JOIN_WINDOW_SECONDS = 5
INTERVAL_LOWER_SECONDS = -2
INTERVAL_UPPER_SECONDS = 2


def cart_catalog_window_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart changes paired with the same user's views in the same 5-second arrival window."""
    cart = cart_events(spark, data_dir).select("seq", "user_id", "arrival_ts")
    views = catalog_events(spark, data_dir).select("seq", "user_id", "arrival_ts")
    out = joins.window_join(cart, views, ["user_id"], "arrival_ts", "arrival_ts",
                            JOIN_WINDOW_SECONDS, dedup_on=["seq"])
    return out.select(F.col("l_seq").alias("cart_seq"), F.col("r_seq").alias("catalog_seq"),
                      "user_id", "window_start", "window_end")


CART_CATALOG_WINDOW_JOIN_SQL = """
WITH c AS (SELECT DISTINCT seq, user_id,
                  epoch_us(arrival_ts) - epoch_us(arrival_ts) % 5000000 AS w FROM cart_events),
v AS (SELECT DISTINCT seq, user_id,
             epoch_us(arrival_ts) - epoch_us(arrival_ts) % 5000000 AS w FROM catalog_events)
SELECT c.seq AS cart_seq, v.seq AS catalog_seq, c.user_id, make_timestamp(c.w) AS window_start,
       make_timestamp(c.w + 5000000) AS window_end
FROM c JOIN v ON c.user_id = v.user_id AND c.w = v.w
"""


def cart_catalog_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart changes paired with the same user's views less than 2 s away in event time."""
    cart = cart_events(spark, data_dir).select("seq", "user_id", "ts")
    views = catalog_events(spark, data_dir).select("seq", "user_id", "ts")
    out = joins.interval_join(cart, views, ["user_id"], "ts", "ts", INTERVAL_LOWER_SECONDS,
                              INTERVAL_UPPER_SECONDS, lower_inclusive=False,
                              upper_inclusive=False, dedup_on=["seq"])
    return out.select(F.col("l_seq").alias("cart_seq"), F.col("r_seq").alias("catalog_seq"),
                      "user_id", F.col("l_ts").alias("cart_ts"), F.col("r_ts").alias("catalog_ts"))


CART_CATALOG_INTERVAL_JOIN_SQL = """
WITH c AS (SELECT DISTINCT seq, user_id, ts FROM cart_events WHERE user_id IS NOT NULL),
v AS (SELECT DISTINCT seq, user_id, ts FROM catalog_events WHERE user_id IS NOT NULL)
SELECT c.seq AS cart_seq, v.seq AS catalog_seq, c.user_id, c.ts AS cart_ts, v.ts AS catalog_ts
FROM c JOIN v ON c.user_id = v.user_id
 AND v.ts > c.ts - INTERVAL 2 SECOND AND v.ts < c.ts + INTERVAL 2 SECOND
"""


def tagged_arrivals(cart: DataFrame, views: DataFrame) -> DataFrame:
    """Both streams as (side, side_rank, seq, arrival_ts); cart sorts first on equal times."""
    return (cart.select(F.lit("cart").alias("side"), F.lit(0).alias("side_rank"), "seq",
                        "arrival_ts")
            .unionByName(views.select(F.lit("catalog").alias("side"), F.lit(1).alias("side_rank"),
                                      "seq", "arrival_ts")))


def stream_share(tagged: DataFrame, chunk_seconds: float = 1.0) -> DataFrame:
    """After each event, its own side's percentage of all events so far (global order)."""
    counted = running_aggregate(
        tagged, [], ["arrival_ts", "side_rank", "seq"], time_chunk("arrival_ts", chunk_seconds),
        sums={"_all": F.lit(1).cast("bigint"),
              "_cart": (F.col("side") == "cart").cast("bigint"),
              "_catalog": (F.col("side") == "catalog").cast("bigint")},
        dedup_on=["side", "seq"])
    own = F.when(F.col("side") == "cart", F.col("_cart")).otherwise(F.col("_catalog"))
    return counted.select("side", "seq", (F.lit(100.0) * own / F.col("_all")).alias("share"))


def cart_catalog_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event of either stream, that stream's share of all events so far, in percent."""
    tagged = tagged_arrivals(cart_events(spark, data_dir), catalog_events(spark, data_dir))
    return stream_share(tagged)


CART_CATALOG_SHARE_SQL = """
WITH u AS (
  SELECT DISTINCT 'cart' AS side, 0 AS r, seq, arrival_ts FROM cart_events
  UNION ALL
  SELECT DISTINCT 'catalog', 1, seq, arrival_ts FROM catalog_events),
o AS (
  SELECT side, seq,
         row_number() OVER (ORDER BY arrival_ts, r, seq) AS n_all,
         row_number() OVER (PARTITION BY side ORDER BY arrival_ts, r, seq) AS n_side
  FROM u)
SELECT side, seq, 100.0::DOUBLE * n_side / n_all AS share FROM o
"""


def distinct_viewers_per_hour_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour of views: exact distinct views and approximate distinct signed-in viewers.

    HyperLogLog sketches merge across tasks, so a busy hour costs one sketch per task.
    """
    views = catalog_events(spark, data_dir).select("seq", "user_id", "ts").distinct()
    return (views.groupBy(floor_time("ts", 3600).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("views"),
                 F.approx_count_distinct("user_id", 0.01).alias("viewers")))


VISIT_GAP_SECONDS = 1800


def shop_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views and cart changes of each shopper grouped into visits, which end after 30 idle minutes."""
    cart = cart_events(spark, data_dir).select(
        "seq", "user_id", "ts", F.col("event_type").alias("did"), "quantity",
        F.col("sku").alias("product"), F.lit(False).alias("viewed"))
    views = catalog_events(spark, data_dir).select(
        "seq", "user_id", "ts", F.lit(None).cast("string").alias("did"),
        F.lit(None).cast("int").alias("quantity"), F.col("product_id").alias("product"),
        F.lit(True).alias("viewed"))
    events = cart.unionByName(views).where(F.col("user_id").isNotNull())
    visits = windows.session_ids(events, "ts", VISIT_GAP_SECONDS, ["user_id"], chunk_seconds=3600,
                                 dedup_on=["viewed", "seq"], name="visit")
    # A row per product first, so that a long visit is counted by many tasks.
    added = F.when(F.col("did") == "add", F.col("quantity"))
    products = visits.groupBy("user_id", "visit", "product").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count_if("viewed").alias("views"),
        F.count_if(F.col("did") == "add").alias("adds"),
        F.count_if(F.col("did") == "remove").alias("removes"), F.sum(added).alias("units"))
    return products.groupBy("user_id", "visit").agg(
        F.min("first").alias("visit_start"), F.max("last").alias("visit_end"),
        *[F.sum(c).alias(c) for c in ("views", "adds", "removes")],
        F.coalesce(F.sum("units"), F.lit(0)).alias("units_added"),
        F.count("product").alias("products")).drop("visit")


SHOP_VISITS_SQL = """
WITH e AS (
  SELECT DISTINCT false AS viewed, seq, user_id, ts, event_type AS did, quantity, sku AS product
  FROM cart_events WHERE user_id IS NOT NULL
  UNION ALL
  SELECT DISTINCT true, seq, user_id, ts, NULL, NULL, product_id
  FROM catalog_events WHERE user_id IS NOT NULL),
g AS (SELECT *, CASE WHEN epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY user_id ORDER BY ts)
                     <= 1800000000 THEN 0 ELSE 1 END AS fresh FROM e),
v AS (SELECT *, sum(fresh) OVER (PARTITION BY user_id ORDER BY ts
                                 RANGE UNBOUNDED PRECEDING) AS visit FROM g)
SELECT user_id, min(ts) AS visit_start, max(ts) AS visit_end, count(*) FILTER (viewed) AS views,
       count(*) FILTER (did = 'add') AS adds, count(*) FILTER (did = 'remove') AS removes,
       coalesce(sum(quantity) FILTER (did = 'add'), 0)::BIGINT AS units_added,
       count(DISTINCT product) AS products
FROM v GROUP BY user_id, visit
"""

CONVERSION_SECONDS = 24 * 3600


def product_view_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, how many views the same shopper followed by an add within a day.

    Walking each (user, product) back in time, the add met last before a view is the next one
    after it, so no view is joined with more than that one.
    """
    back = (-F.unix_micros("ts")).alias("back")
    views = catalog_events(spark, data_dir).select(
        "user_id", F.col("product_id").alias("product"), back, F.col("seq").alias("view"))
    adds = cart_events(spark, data_dir).where(F.col("event_type") == "add").select(
        "user_id", F.col("sku").alias("product"), back, F.lit(None).cast("bigint").alias("view"))
    both = views.unionByName(adds).where(F.col("user_id").isNotNull() & F.col("product").isNotNull())
    horizon = CONVERSION_SECONDS * 1_000_000
    matched = running_aggregate(
        both, ["user_id", "product"], ["back", F.col("view").asc_nulls_first()],
        value_chunk("back", horizon), dedup_on=["view"],
        prior_maxes={"next_add": F.when(F.col("view").isNull(), F.col("back"))})
    per_user = matched.where(F.col("view").isNotNull()).groupBy("product", "user_id").agg(
        F.count("*").alias("views"),
        F.count_if(F.col("back") - F.col("next_add") <= horizon).alias("converted"))
    return per_user.groupBy(F.col("product").alias("product_id")).agg(
        F.sum("views").alias("views"), F.count("*").alias("viewers"),
        F.sum("converted").alias("converted_views"),
        (F.sum("converted") / F.sum("views")).alias("conversion_rate"))


PRODUCT_VIEW_CONVERSION_SQL = """
WITH v AS (SELECT DISTINCT seq, user_id, product_id, ts FROM catalog_events
           WHERE user_id IS NOT NULL AND product_id IS NOT NULL),
a AS (SELECT DISTINCT user_id, sku, ts FROM cart_events WHERE event_type = 'add'),
c AS (SELECT v.*, EXISTS (SELECT 1 FROM a WHERE a.user_id = v.user_id AND a.sku = v.product_id
                          AND a.ts BETWEEN v.ts AND v.ts + INTERVAL 24 HOUR) AS hit FROM v)
SELECT product_id, count(*) AS views, count(DISTINCT user_id) AS viewers,
       count(*) FILTER (hit) AS converted_views, count(*) FILTER (hit) / count(*) AS conversion_rate
FROM c GROUP BY product_id
"""
