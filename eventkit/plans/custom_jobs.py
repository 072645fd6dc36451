"""Jobs that run caller code: a per-row function, a keyed processor and window functions.

Each shows the hook with a small, checkable piece of shop or game logic.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventkit.operators import custom
from eventkit.sources.tables import cart_events, server_events

RECENT_SKUS = 3


def sku_unit_rows():
    """Set-up once per task: a SKU normaliser; per add event, one row per unit."""
    spaces = re.compile(r"\s+")

    def expand(rows: pd.DataFrame) -> pd.DataFrame:
        adds = rows[(rows["event_type"] == "add") & rows["sku"].notna() & (rows["quantity"] > 0)]
        adds = adds.assign(sku=adds["sku"].astype(str).str.replace(spaces, "", regex=True).str.upper())
        units = adds.loc[adds.index.repeat(adds["quantity"].astype(int))]
        return units.assign(unit=units.groupby(level=0).cumcount().to_numpy() + 1)

    return expand


def custom_row_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Caller function, set up once per task, emitting one row per unit of each add event
    with a normalised SKU (spaces removed, upper case)."""
    events = cart_events(spark, data_dir).select("seq", "event_type", "sku", "quantity")
    return custom.process_rows(events, sku_unit_rows, "seq bigint, sku string, unit int")


def cart_session_processor(key: tuple, row: dict, state: custom.KeyedState):
    """Per user: value state counts events, list state keeps the last SKUs, map state counts
    event types."""
    state.value = (state.value or 0) + 1
    state.items = (state.items + [row["sku"]])[-RECENT_SKUS:]
    state.entries[row["event_type"]] = state.entries.get(row["event_type"], 0) + 1
    yield {"seq": row["seq"], "user_id": key[0], "event_count": state.value,
           "recent_skus": list(state.items),
           "type_counts": json.dumps(state.entries, sort_keys=True)}


def merged_cart_sessions(earlier: custom.KeyedState, later: custom.KeyedState) -> custom.KeyedState:
    """State of `cart_session_processor` after the rows of both."""
    both = custom.KeyedState()
    both.value = (earlier.value or 0) + (later.value or 0)
    both.items = (earlier.items + later.items)[-RECENT_SKUS:]
    both.entries = {kind: earlier.entries.get(kind, 0) + later.entries.get(kind, 0)
                    for kind in {**earlier.entries, **later.entries}}
    return both


def custom_keyed_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Caller code over each user's distinct cart events in arrival order, with value, list
    and map state: running count, last three SKUs and per-type counts (as JSON text). The state can
    be merged, so a busy user's days are processed by different tasks."""
    events = (cart_events(spark, data_dir)
              .select("seq", "user_id", "event_type", "sku", "arrival_ts").distinct())
    schema = ("seq bigint, user_id string, event_count bigint, recent_skus array<string>, "
              "type_counts string")
    return custom.keyed_process(events, ["user_id"], ["arrival_ts", "seq"],
                                cart_session_processor, schema, merge=merged_cart_sessions)


def window_roster(key: tuple, rows: list[dict]):
    """Per window and event type: events, distinct players, first and last event time."""
    event_type, start, end = key
    times = [row["ts"] for row in rows]
    yield {"event_type": event_type, "window_start": start, "window_end": end, "events": len(rows),
           "players": len({row["player_id"] for row in rows} - {None}),
           "first_ts": min(times), "last_ts": max(times)}


class RegistrationShare(custom.Aggregator):
    """Mergeable aggregate: events and registrations, finished as a registration share."""

    def create(self):
        return (0, 0)

    def add(self, acc, row):
        return (acc[0] + 1, acc[1] + int(row["event_type"] == "registered"))

    def merge(self, a, b):
        return (a[0] + b[0], a[1] + b[1])

    def result(self, acc):
        return {"events": acc[0], "registrations": acc[1],
                "registration_share": acc[1] / acc[0] if acc[0] else None}


def custom_window_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Caller window function over 3-second windows of server events per event type (rows,
    distinct players, time span), joined with a caller mergeable aggregate per window
    (events, registrations and their share)."""
    events = server_events(spark, data_dir).select("seq", "event_type", "player_id", "ts") \
        .distinct()
    roster_schema = ("event_type string, window_start timestamp, window_end timestamp, "
                     "events bigint, players bigint, first_ts timestamp, last_ts timestamp")
    per_type = custom.window_apply(events, "ts", 3, window_roster, roster_schema,
                                   keys=["event_type"])
    share_schema = T.StructType([T.StructField("events", T.LongType()),
                                 T.StructField("registrations", T.LongType()),
                                 T.StructField("registration_share", T.DoubleType())])
    shares = custom.window_aggregate(events, "ts", 3, RegistrationShare(), share_schema)
    return per_type.join(
        shares.select("window_start", F.col("events").alias("window_events"), "registrations",
                      "registration_share"), "window_start")
