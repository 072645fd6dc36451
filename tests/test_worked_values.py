"""Job results against values worked out in plain Python from the same tables."""

import datetime as dt
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventkit.plans import cart, cart_catalog, custom_jobs


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def table(folder: str, name: str, *columns: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet", columns=list(columns) or None).to_pylist()


def distinct(rows: list[dict]) -> list[dict]:
    return [dict(row) for row in {tuple(row.items()) for row in rows}]


def micros(spark_rows, *names):
    """Times as epoch microseconds, so that the machine's time zone plays no part."""
    return spark_rows.select(*[F.unix_micros(c).alias(c) if c in names else c
                               for c in spark_rows.columns]).collect()


def epoch(value) -> int:
    """Microseconds since 1970; a time without a zone is UTC."""
    return round(value.replace(tzinfo=value.tzinfo or dt.timezone.utc).timestamp() * 1e6)


def test_lag_quantiles_are_delays_of_that_rank(spark, odd):
    lags = defaultdict(list)
    for row in distinct(table(odd, "cart_events", "seq", "source", "ts", "arrival_ts")):
        delay = (None if row["ts"] is None or row["arrival_ts"] is None
                 else (row["arrival_ts"] - row["ts"]).total_seconds() * 1000)
        lags[row["source"]].append(delay)
    rows = {r.source: r for r in cart.arrival_lag_quantiles(spark, odd).collect()}
    assert {source: r.events for source, r in rows.items()} == {s: len(v) for s, v in lags.items()}
    for source, delays in lags.items():
        known = sorted(d for d in delays if d is not None)
        for share, got in ((0.5, rows[source].p50_ms), (0.9, rows[source].p90_ms),
                           (0.99, rows[source].p99_ms)):
            at = int(share * len(known))
            low, high = known[max(0, at - 2)], known[min(len(known) - 1, at + 2)]
            assert low - 0.01 <= got <= high + 0.01


def test_viewers_per_hour(spark, data_root):
    folder = f"{data_root}/sf0.01"
    views, viewers = defaultdict(int), defaultdict(set)
    for row in distinct(table(folder, "catalog_events", "seq", "user_id", "ts")):
        hour = epoch(row["ts"]) // 3_600_000_000 * 3_600_000_000
        views[hour] += 1
        viewers[hour] |= {row["user_id"]} - {None}
    rows = micros(cart_catalog.distinct_viewers_per_hour_approx(spark, folder), "hour_start")
    assert {r.hour_start: r.views for r in rows} == views
    assert all(abs(r.viewers - len(viewers[r.hour_start])) <= 1 + 0.05 * r.viewers for r in rows)


def test_units_with_normalised_skus(spark, odd):
    want = sorted((r["seq"], "".join(r["sku"].split()).upper(), unit)
                  for r in table(odd, "cart_events") if r["event_type"] == "add" and r["sku"] is not None
                  for unit in range(1, (r["quantity"] or 0) + 1))
    assert sorted(map(tuple, custom_jobs.custom_row_function(spark, odd).collect())) == want


def test_window_function_and_aggregate(spark, odd):
    groups, windows = defaultdict(list), defaultdict(list)
    for row in distinct(table(odd, "server_events", "seq", "event_type", "player_id", "ts")):
        if row["ts"] is not None:
            start = epoch(row["ts"]) // 3_000_000 * 3_000_000
            groups[row["event_type"], start].append(row)
            windows[start].append(row["event_type"] == "registered")
    rows = micros(custom_jobs.custom_window_function(spark, odd), "window_start", "first_ts", "last_ts")
    assert {(r.event_type, r.window_start) for r in rows} == set(groups)
    for r in rows:
        events = groups[r.event_type, r.window_start]
        times = [epoch(e["ts"]) for e in events]
        assert (r.events, r.players) == (len(events), len({e["player_id"] for e in events} - {None}))
        assert (r.first_ts, r.last_ts) == (min(times), max(times))
        assert (r.window_events, r.registrations) == (len(windows[r.window_start]),
                                                      sum(windows[r.window_start]))


def test_late_rows_are_kept_once(spark, odd, scratch):
    late, latest, kept = set(), None, 0
    events = distinct(table(odd, "cart_events", "seq", "ts", "arrival_ts"))
    for row in sorted(events, key=lambda r: (r["arrival_ts"], r["seq"])):
        end = epoch(row["ts"]) // 3_000_000 * 3_000_000 + 3_000_000
        if latest is not None and end <= latest - 500_000:
            late.add(row["seq"])
        else:
            kept += 1
        latest = max(latest or 0, epoch(row["ts"]))
    for _ in range(2):
        counts = cart.cart_late_rows_dropped(spark, odd, f"{scratch}/late")
        assert sum(r.events for r in counts.collect()) == kept
        written = [r.seq for r in spark.read.parquet(f"{scratch}/late").collect()]
        assert sorted(written) == sorted(late)
