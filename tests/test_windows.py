"""Window operators on the 18-event game-server example and on odd rows."""

import datetime as dt

from pyspark.sql import functions as F

from eventkit.operators import windows
from eventkit.operators.prefix import running_aggregate, time_chunk
from tests.fixtures import GAME_BASE, cart_events, game_events



def reg():
    return F.col("event_type") == "registered"


def by_second(rows, col="window_start"):
    return {int((r[col] - GAME_BASE.replace(tzinfo=None)).total_seconds()): r for r in rows}


def test_tumbling_registrations(spark):
    out = windows.tumbling_count_if(game_events(spark), "ts", 3, reg(), "registrations").collect()
    got = {k: r.registrations for k, r in by_second(out).items()}
    assert got == {0: 1, 3: 3, 6: 2, 9: 0, 12: 0}


def test_tumbling_all_events(spark):
    out = windows.tumbling_count(game_events(spark), "ts", 3).collect()
    assert {k: r.events for k, r in by_second(out).items()} == {0: 2, 3: 4, 6: 5, 9: 5, 12: 2}


def test_tumbling_by_type(spark):
    out = windows.tumbling_count(game_events(spark), "ts", 3, keys=["event_type"]).collect()
    got = {(k, r.event_type): r.events for k, r in
           ((int((r.window_start - GAME_BASE.replace(tzinfo=None)).total_seconds()), r) for r in out)}
    assert got == {(0, "registered"): 1, (0, "online"): 1, (3, "registered"): 3, (3, "online"): 1,
                   (6, "registered"): 2, (6, "online"): 1, (6, "offline"): 2, (9, "online"): 3,
                   (9, "offline"): 2, (12, "offline"): 2}


def test_sliding_registrations(spark):
    out = windows.tumbling_count_if(game_events(spark), "ts", 3, reg(), "registrations",
                                    slide_seconds=1).collect()
    got = {k: r.registrations for k, r in by_second(out).items() if k >= 0}
    expected = [1, 2, 4, 3, 3, 1, 2, 1, 1, 0, 0, 0, 0]
    assert got == {i: v for i, v in enumerate(expected)}


def test_sessions_merge_at_exactly_one_gap(spark):
    out = windows.session_agg(game_events(spark), "ts", 1,
                              [F.count(F.lit(1)).alias("events"),
                               F.count_if(reg()).alias("registrations")]).collect()
    got = sorted((by_second([r], "session_start").popitem()[0],
                  int((r.session_end - GAME_BASE.replace(tzinfo=None)).total_seconds()),
                  r.events, r.registrations) for r in out)
    assert got == [(2, 5, 6, 4), (6, 13, 12, 2)]


def test_sessions_do_not_depend_on_chunk_width(spark):
    df = game_events(spark)
    aggs = [F.count(F.lit(1)).alias("events")]
    base = sorted(map(tuple, windows.session_agg(df, "ts", 1, aggs, chunk_seconds=3600).collect()))
    for width in (1, 2, 5):
        got = sorted(map(tuple, windows.session_agg(df, "ts", 1, aggs, chunk_seconds=width).collect()))
        assert got == base


def test_global_count_trigger_every_tenth(spark):
    df = game_events(spark).select("seq", "event_type", "arrival_ts")
    counted = running_aggregate(df, [], ["arrival_ts", "seq"], time_chunk("arrival_ts", 2),
                                sums={"seen": F.lit(1), "regs": reg().cast("bigint")})
    fired = counted.where(F.col("seen") % 10 == 0).select("seen", "regs").collect()
    assert [tuple(r) for r in fired] == [(10, 5)]


def test_count_and_purging_triggers(spark):
    rows = [(i, "u", "add", "s", 1, 0.1 * i) for i in range(1, 13)]
    df = cart_events(spark, rows)
    counts = [r.fired_count for r in windows.count_trigger_firings(df, "arrival_ts", 5, 5).collect()]
    assert sorted(counts) == [5, 10]
    purged = windows.purging_trigger_firings(df, "arrival_ts", 5, 5).collect()
    assert sorted((r.firing, r.fired_count) for r in purged) == [(1, 5), (2, 5)]
    four = cart_events(spark, rows[:4])
    assert windows.count_trigger_firings(four, "arrival_ts", 5, 5).count() == 0


def test_window_bounds_are_half_open(spark):
    rows = [(1, "u", "add", "s", 1, 2.999999), (2, "u", "add", "s", 1, 3.0)]
    out = windows.tumbling_count(cart_events(spark, rows), "ts", 3).collect()
    starts = sorted(int((r.window_start - dt.datetime(2024, 2, 15)).total_seconds()) for r in out)
    assert starts == [0, 3]
