"""Identifiers of game-server events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event types whose identifier carries the player's nickname.
NICKNAME_TYPES = ("registered", "online", "offline")


def player_event_id(event_type: str, player_id: str, nickname: str) -> Column:
    """'player|' + player id, plus '|' + nickname for event types that carry one (when set)."""
    with_nick = F.col(event_type).isin(*NICKNAME_TYPES) & F.col(nickname).isNotNull()
    return F.when(with_nick, F.concat(F.lit("player|"), F.col(player_id), F.lit("|"), F.col(nickname))
                  ).otherwise(F.concat(F.lit("player|"), F.col(player_id)))


def server_events_for(players, event_type: str, start, offset_seconds: float,
                      game_type: str | None = None):
    """Server events of one action for every player row: registered, online, offline (with
    the player's nickname) or looking_for_game (with a game type, no nickname), at
    `start` + offset. `players` has player_id and nickname."""
    start_us = F.unix_micros(F.lit(start).cast("timestamp"))
    ts = F.timestamp_micros(start_us + F.lit(int(offset_seconds * 1_000_000)))
    is_lfg = event_type == "looking_for_game"
    return players.select(
        F.lit(event_type).alias("event_type"), "player_id",
        (F.lit(None).cast("string") if is_lfg else F.col("nickname")).alias("nickname"),
        F.lit(game_type if is_lfg else None).cast("string").alias("game_type"),
        ts.alias("ts"))
