"""Seeded synthetic cart and product-view tables of any size.

Rows are a pure function of (id, seed): each field is a hash of the id, the seed and the
field's name, so a table is generated in parallel with no data movement and the same
parameters always give the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Shopper names of the generated tables, in the order they are picked from.
USERS = ("Bob", "Alice", "Sam", "Tom", "Diana")
QUANTITY_RANGE = 10
DEFAULT_BASE = "2024-02-15T00:00:00Z"


def _pick(seed: int, field: str, k: int) -> Column:
    return F.pmod(F.xxhash64(F.col("id"), F.lit(seed), F.lit(field)), F.lit(k))


def _uuid(seed: int, field: str) -> Column:
    """Version-4-shaped UUID text from the md5 of (field, seed, id)."""
    h = F.md5(F.concat_ws(":", F.lit(field), F.lit(str(seed)), F.col("id").cast("string")))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4),
                       F.concat(F.lit("4"), F.substring(h, 14, 3)),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def _times(base: str) -> tuple[Column, Column]:
    base_us = F.unix_micros(F.lit(base).cast("timestamp"))
    ts = F.timestamp_micros(base_us + F.col("id") * F.lit(1_000_000))
    return ts, ts


def synth_cart_events(spark: SparkSession, rows: int, seed: int = 7, base: str = DEFAULT_BASE,
                      removals: bool = True, source_prefix: str | None = None,
                      partitions: int | None = None) -> DataFrame:
    """Cart events 0..rows-1: one second apart from `base`, uniform users and quantities
    0..9, 'add' or (with removals) 'add'/'remove' at even odds, and a distinct UUID SKU,
    optionally prefixed by a source name and a space."""
    users = F.array(*[F.lit(u) for u in USERS])
    ts, arrival = _times(base)
    event_type = (F.when(_pick(seed, "event_type", 2) == 0, F.lit("add")).otherwise(F.lit("remove"))
                  if removals else F.lit("add"))
    sku = _uuid(seed, "sku")
    if source_prefix:
        sku = F.concat(F.lit(source_prefix + " "), sku)
    return spark.range(0, rows, 1, partitions).select(
        F.col("id").alias("seq"), event_type.alias("event_type"),
        F.element_at(users, (_pick(seed, "user", len(USERS)) + 1).cast("int")).alias("user_id"),
        sku.alias("sku"), _pick(seed, "quantity", QUANTITY_RANGE).cast("int").alias("quantity"),
        ts.alias("ts"), arrival.alias("arrival_ts"))


def synth_catalog_events(spark: SparkSession, rows: int, seed: int = 7, base: str = DEFAULT_BASE,
                         partitions: int | None = None) -> DataFrame:
    """Product views 0..rows-1: one second apart from `base`, uniform users, UUID products."""
    users = F.array(*[F.lit(u) for u in USERS])
    ts, arrival = _times(base)
    return spark.range(0, rows, 1, partitions).select(
        F.col("id").alias("seq"),
        F.element_at(users, (_pick(seed, "user", len(USERS)) + 1).cast("int")).alias("user_id"),
        _uuid(seed, "product").alias("product_id"), ts.alias("ts"), arrival.alias("arrival_ts"))
