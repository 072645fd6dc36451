"""Reports on shoppers from product views, cart changes and request messages together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventkit.functions.time import MICROS_PER_DAY, utc_date
from eventkit.operators.associations import item_associations
from eventkit.operators.segments import add_segments
from eventkit.operators.windows import session_ids
from eventkit.session import new_work_dir
from eventkit.sources.tables import cart_events, catalog_events, payload_messages

TRENDING = 20
BASKET_GAP_SECONDS = 30 * 60
SEGMENTS = 5
INACTIVE_SINCE = dt.datetime(2024, 3, 11, tzinfo=dt.timezone.utc)


def trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's products whose interest grew most since the day before.

    Interest is the number of shoppers who viewed a product or put it into the cart. Each day's
    interest also counts against the next day's growth, so no day has to be joined with another.
    """
    views = catalog_events(spark, data_dir).select(utc_date("ts").alias("day"),
                                                   F.col("product_id").alias("product"), "user_id")
    adds = cart_events(spark, data_dir).where("event_type = 'add'").select(
        utc_date("ts").alias("day"), F.col("sku").alias("product"), "user_id")
    shown = views.union(adds).dropna()
    first_day = shown.agg(F.min("day")).first()[0]
    daily = shown.distinct().groupBy("day", "product").agg(F.count("*").alias("n"))
    changes = daily.select(F.explode(F.array(
        F.struct("day", F.col("n").alias("interest"), F.col("n").alias("growth")),
        F.struct(F.date_add("day", 1).alias("day"), F.lit(0).cast("bigint").alias("interest"),
                 (-F.col("n")).alias("growth")))).alias("change"), "product")
    grown = changes.groupBy("change.day", "product").agg(
        F.sum("change.interest").alias("interest"), F.sum("change.growth").alias("growth")) \
        .where((F.col("growth") > 0) & (F.col("day") > F.lit(first_day)))
    order = Window.partitionBy("day").orderBy(F.desc("growth"), "product")
    return grown.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TRENDING) \
        .select("day", "rank", "product", "interest", "growth")


TRENDING_PRODUCTS_SQL = """
WITH shown AS (
  SELECT ts::DATE AS day, product_id AS product, user_id FROM catalog_events
  UNION ALL SELECT ts::DATE, sku, user_id FROM cart_events WHERE event_type = 'add'),
daily AS (
  SELECT day, product, count(DISTINCT user_id) AS interest FROM shown
  WHERE product IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL),
grown AS (
  SELECT now.*, now.interest - coalesce(past.interest, 0) AS growth
  FROM daily AS now LEFT JOIN daily AS past ON past.product = now.product AND past.day = now.day - 1)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY growth DESC, product) AS rank,
       product, interest, growth
FROM grown WHERE growth > 0 AND day > (SELECT min(day) FROM daily) QUALIFY rank <= 20
"""


def purge_inactive(tables: dict[str, tuple[DataFrame, Column, str]], since: dt.datetime, root: str
                   ) -> DataFrame:
    """Write every table under `root` without the rows of users inactive since `since`.

    `tables` gives for each name the rows, the user as a column of them and their time column. A user is
    purged if all their rows in all tables are older. Rows without a user stay. Purging the written
    tables again removes nothing more. Returns one row per purged user: user_id, last_active and,
    per table, the number of rows deleted.
    """
    spark = next(iter(tables.values()))[0].sparkSession
    activity = None
    for name, (rows, user, time) in tables.items():
        seen = rows.select(user.alias("user_id"), F.col(time).alias("at"),
                           *[F.lit(int(name == other)).alias(other) for other in tables])
        activity = seen if activity is None else activity.union(seen)
    activity.where("user_id IS NOT NULL").groupBy("user_id").agg(
        F.max("at").alias("last_active"), *[F.sum(name).alias(name) for name in tables]) \
        .where(F.col("last_active") < since).write.parquet(f"{root}/purged")
    purged = spark.read.parquet(f"{root}/purged")
    for name, (rows, user, _) in tables.items():
        gone = purged.where(F.col(name) > 0).select(F.col("user_id").alias("_purged"))
        rows.join(gone, user == F.col("_purged"), "left_anti").write.parquet(f"{root}/{name}")
    return purged


def inactive_shopper_purge(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Delete the records of shoppers inactive for a week from the shop's tables and the request
    messages, and report what was deleted. A message belongs to the user that its key names."""
    base = root or new_work_dir(spark, "inactive_shopper_purge")
    purged = purge_inactive({
        "cart_events": (cart_events(spark, data_dir), F.col("user_id"), "ts"),
        "catalog_events": (catalog_events(spark, data_dir), F.col("user_id"), "ts"),
        "payload_messages": (payload_messages(spark, data_dir), F.try_validate_utf8(
            F.col("key").cast("string")), "timestamp")}, INACTIVE_SINCE, base)
    return purged.withColumnsRenamed({"cart_events": "cart_rows", "catalog_events": "catalog_rows",
                                      "payload_messages": "message_rows"})


INACTIVE_SHOPPER_PURGE_SQL = """
WITH seen AS (
  SELECT user_id, ts AS t, 1 AS cart, 0 AS catalog, 0 AS message FROM cart_events
  UNION ALL SELECT user_id, ts, 0, 1, 0 FROM catalog_events
  UNION ALL SELECT try(decode(key)), timestamp, 0, 0, 1 FROM payload_messages)
SELECT user_id, max(t) AS last_active, sum(cart)::BIGINT AS cart_rows,
       sum(catalog)::BIGINT AS catalog_rows, sum(message)::BIGINT AS message_rows
FROM seen WHERE user_id IS NOT NULL GROUP BY user_id
HAVING max(t) < TIMESTAMP '2024-03-11 00:00:00'
"""


def product_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products put into the cart together, with how strongly one goes with the other.

    A basket holds what a shopper adds without a pause of more than 30 minutes."""
    adds = cart_events(spark, data_dir).where("event_type = 'add' AND sku IS NOT NULL") \
        .select("seq", "user_id", "sku", "ts")
    path = new_work_dir(spark, "product_associations") + "/baskets"
    session_ids(adds, "ts", BASKET_GAP_SECONDS, ["user_id"], chunk_seconds=3600, dedup_on=["seq"],
                name="basket").select("user_id", "basket", "sku").distinct().write.parquet(path)
    found = item_associations(spark.read.parquet(path), ["user_id", "basket"], "sku")
    return found.withColumnsRenamed({"item": "sku", "other": "other_sku", "both": "baskets_both"})


PRODUCT_ASSOCIATIONS_SQL = """
WITH adds AS (
  SELECT DISTINCT seq, user_id, sku, ts FROM cart_events WHERE event_type = 'add' AND sku IS NOT NULL),
gaps AS (
  SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > INTERVAL 30 MINUTE, true)
    AS starts FROM adds),
items AS (
  SELECT DISTINCT user_id, sku, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY ts) AS basket
  FROM gaps),
counts AS (SELECT sku, count(*) AS n FROM items GROUP BY sku),
total AS (SELECT count(*) AS n FROM (SELECT DISTINCT user_id, basket FROM items)),
pairs AS (
  SELECT a.sku, b.sku AS other_sku, count(*) AS baskets_both
  FROM items AS a JOIN items AS b USING (user_id, basket) WHERE a.sku <> b.sku GROUP BY ALL)
SELECT p.sku, other_sku, baskets_both, baskets_both / c.n AS confidence,
       baskets_both / c.n / (o.n / total.n) AS lift
FROM pairs AS p JOIN counts AS c ON c.sku = p.sku JOIN counts AS o ON o.sku = other_sku, total
WHERE baskets_both >= 3 AND baskets_both * 10000 >= total.n
"""


def shopper_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five segments of shoppers alike in how recently and how much they changed carts and viewed
    products. Shoppers without an id have no segment, but their events tell how late it is."""
    cart = cart_events(spark, data_dir).select("seq", "user_id", "ts", F.lit(True).alias("changed"))
    views = catalog_events(spark, data_dir).select("seq", "user_id", "ts", F.lit(False).alias("changed"))
    path = new_work_dir(spark, "shopper_segments") + "/shoppers"
    cart.union(views).distinct().groupBy("user_id").agg(
        F.max("ts").alias("last"), F.count_if("changed").alias("cart_changes"),
        F.count_if(~F.col("changed")).alias("views")).write.parquet(path)
    seen = spark.read.parquet(path)
    newest = seen.agg(F.max(F.unix_micros("last"))).first()[0]
    shoppers = seen.where("user_id IS NOT NULL").select(
        "user_id", ((F.lit(newest) - F.unix_micros("last")) / MICROS_PER_DAY).alias("days_idle"),
        "cart_changes", "views")
    return add_segments(shoppers, {"idle": F.col("days_idle"), "changes": F.log1p("cart_changes"),
                                   "views": F.log1p("views")}, SEGMENTS)
