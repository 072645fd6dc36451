"""Small tables built by the tests: a game server's 18 events, a shop's cart changes and
views, changing thresholds and a number feed, plus odd rows (copies, nulls, ties)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from eventkit.sources.tables import CART_EVENTS, CATALOG_EVENTS, NUMBERS, SERVER_EVENTS, THRESHOLDS

UTC = dt.timezone.utc
GAME_BASE = dt.datetime(2023, 11, 6, tzinfo=UTC)
SHOP_BASE = dt.datetime(2024, 2, 15, tzinfo=UTC)

# (seq, player, type, second) of the game-server example.
GAME_EVENTS = [
    (1, "Bob", "registered", 2), (2, "Bob", "online", 2), (3, "Diana", "registered", 3),
    (4, "Diana", "online", 4), (5, "Emily", "registered", 4), (6, "Alice", "registered", 4),
    (7, "Fred", "registered", 6), (8, "Bob", "offline", 6), (9, "Fred", "online", 6),
    (10, "Diana", "offline", 7), (11, "Charlie", "registered", 8), (12, "Fred", "offline", 9),
    (13, "Alice", "online", 10), (14, "Emily", "online", 10), (15, "Charlie", "online", 10),
    (16, "Emily", "offline", 11), (17, "Charlie", "offline", 12), (18, "Alice", "offline", 12),
]

# (seq, user, type, sku, quantity, second) of the shop example.
CART = [
    (1, "Bob", "add", "s1", 7, 0), (2, "Alice", "add", "s2", 5, 1), (3, "Bob", "add", "s3", 6, 2),
    (4, "Bob", "remove", "s1", 9, 3), (5, "Alice", "add", "s4", 0, 4), (6, "Bob", "add", "s5", 9, 5),
    (7, "Alice", "add", "s6", 1, 6), (8, "Alice", "add", "s7", 8, 7),
]
CATALOG = [(1, "Bob", "p1", 1), (2, "Alice", "p2", 3), (3, "Bob", "p3", 4), (4, "Sam", "p4", 5)]
THRESHOLD_VALUES = [2, 0, 4, 5, 6, 3]


def game_events(spark: SparkSession, extra: list[tuple] = ()) -> DataFrame:
    rows = [(s, t, p, p if t != "looking_for_game" else None, None, GAME_BASE + dt.timedelta(seconds=sec),
             GAME_BASE + dt.timedelta(seconds=sec)) for s, p, t, sec in [*GAME_EVENTS, *extra]]
    return spark.createDataFrame(rows, SERVER_EVENTS)


def cart_events(spark: SparkSession, rows: list[tuple] = CART, hours: bool = False) -> DataFrame:
    unit = 3600 if hours else 1
    out = [(s, t, u, sku, q, SHOP_BASE + dt.timedelta(seconds=sec * unit),
            SHOP_BASE + dt.timedelta(seconds=sec * unit), "web") for s, u, t, sku, q, sec in rows]
    return spark.createDataFrame(out, CART_EVENTS)


def catalog_events(spark: SparkSession) -> DataFrame:
    out = [(s, u, p, SHOP_BASE + dt.timedelta(seconds=sec), SHOP_BASE + dt.timedelta(seconds=sec))
           for s, u, p, sec in CATALOG]
    return spark.createDataFrame(out, CATALOG_EVENTS)


def thresholds(spark: SparkSession) -> DataFrame:
    rows = [(i + 1, SHOP_BASE + dt.timedelta(seconds=i + 1), v) for i, v in enumerate(THRESHOLD_VALUES)]
    return spark.createDataFrame(rows, THRESHOLDS)


def numbers(spark: SparkSession, values) -> DataFrame:
    rows = [(i + 1, v, SHOP_BASE + dt.timedelta(minutes=i)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, NUMBERS)


def write_table(df: DataFrame, folder: str, name: str) -> None:
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
