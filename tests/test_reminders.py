"""Cart reminders equal a plain replay of each user's events, however the stream is cut."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from eventkit.plans import streams
from eventkit.sources.tables import cart_events
from tests import fixtures
from tests.oracle import rows_of_spark
from tests.test_streaming import split_by_arrival

HOUR = dt.timedelta(hours=1)


def replayed(events):
    users = defaultdict(list)
    for e in sorted(set(events), key=lambda e: (e.arrival_ts, e.seq)):
        users[e.user_id].append(e)
    end, out = max(e.arrival_ts for e in events), []
    for user, own in users.items():
        cart = Counter()
        for e, after in zip(own, [*(e.arrival_ts for e in own[1:]), end]):
            if e.sku is not None:
                cart[e.sku] += (e.quantity or 0) * (1 if e.event_type == "add" else -1)
            left = {sku: units for sku, units in cart.items() if units > 0}
            if after - e.arrival_ts > HOUR and left:
                out.append((user, e.seq, e.arrival_ts + HOUR, tuple(sorted(left.items()))))
    return sorted(out, key=repr)


@pytest.mark.parametrize("parts", [1, 5])
def test_reminders_equal_a_replay(spark, data_root, tmp_path, parts):
    want = replayed(cart_events(spark, f"{data_root}/odd").collect())
    source, root = str(tmp_path / "in"), str(tmp_path / "job")
    if parts > 1:  # stop after some files, and go on with the rest
        split_by_arrival(f"{data_root}/odd", source, parts, upto=3)
        streams.stream_cart_reminders(spark, source, root=root, max_files=1)
    split_by_arrival(f"{data_root}/odd", source, parts)
    got = rows_of_spark(streams.stream_cart_reminders(spark, source, root=root, max_files=1))
    assert len(want) > 100 and got == want


def test_reminders_in_a_session_with_default_settings(spark, tmp_path):
    rows = [(1, "a", "add", "s1", 2, 0), (2, "b", "add", "s1", 1, 1), (3, "a", "add", "s2", 1, 3),
            (4, "b", "remove", "s1", 1, 5), (5, "a", "remove", "s1", 2, 9), (6, "c", "add", "s1", 1, 12)]
    fixtures.cart_events(spark, rows, hours=True).write.parquet(f"{tmp_path}/in/cart_events.parquet")
    plain = spark.newSession()
    plain.conf.set("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution."
                   "streaming.state.HDFSBackedStateStoreProvider")
    got = rows_of_spark(streams.stream_cart_reminders(plain, f"{tmp_path}/in", root=f"{tmp_path}/job"))
    assert len(got) == 4 and got == replayed(cart_events(spark, f"{tmp_path}/in").collect())
