"""Tables and streams that stay right, or account for every event, as late events arrive."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from eventkit.functions.time import utc_date
from eventkit.operators.lateness import flag_late
from eventkit.operators.totals import read_totals
from eventkit.plans import cart_tables, streams
from eventkit.sources.tables import cart_events
from tests.oracle import rows_of_spark
from tests.test_streaming import split_by_arrival


def totals(spark, root):
    return rows_of_spark(read_totals(spark, root, cart_tables.HOURLY_TOTALS))


def test_totals_do_not_depend_on_the_deliveries(spark, data_root, scratch):
    events = cart_events(spark, f"{data_root}/odd")
    whole = rows_of_spark(cart_tables.cart_hourly_totals_refresh(spark, f"{data_root}/odd", f"{scratch}/days"))
    for name, split in {"one": F.lit(0), "mixed": F.col("seq") % 3,
                        "days": F.datediff(utc_date("ts"), F.lit(dt.date(2024, 3, 1))) % 2}.items():
        for part in sorted(r[0] for r in events.select(split).distinct().collect()):
            cart_tables.add_to_hourly_totals(events.where(split == part), f"{scratch}/{name}")
        assert [r[:5] for r in totals(spark, f"{scratch}/{name}")] == [r[:5] for r in whole]
    assert {r[5] for r in totals(spark, f"{scratch}/one")} == {1}


def test_loading_again_or_after_a_failure_changes_nothing(spark, data_root, scratch):
    events = cart_events(spark, f"{data_root}/odd")
    first, second = events.where("seq % 2 = 0"), events.where("seq % 2 = 1 OR seq % 10 = 0")
    cart_tables.add_to_hourly_totals(first, scratch)
    before = totals(spark, scratch)
    cart_tables.add_to_hourly_totals(first, scratch)
    cart_tables.add_to_hourly_totals(first.limit(0), scratch)
    assert totals(spark, scratch) == before
    cart_tables.add_to_hourly_totals(second, scratch)
    after = totals(spark, scratch)
    assert sum(r[2] for r in after) == events.select("seq").distinct().count()
    # As if the second load had been stopped just before it was complete.
    os.remove(f"{scratch}/days/v=2/_SUCCESS")
    assert totals(spark, scratch) == before
    cart_tables.add_to_hourly_totals(second, scratch)
    assert totals(spark, scratch) == after


def test_only_the_days_of_a_delivery_are_written(spark, data_root, scratch):
    events = cart_events(spark, f"{data_root}/odd")
    cart_tables.add_to_hourly_totals(events.where("seq % 2 = 0"), scratch)
    day = dt.date(2024, 3, 9)
    cart_tables.add_to_hourly_totals(events.where(utc_date("ts") == F.lit(day)), scratch)
    assert [f for f in os.listdir(f"{scratch}/totals/v=2") if f.startswith("day")] == [f"day={day}"]


def shuffled_files(folder, seed):
    """Give the files of a table an order of arrival that is not theirs."""
    names = sorted(n for n in os.listdir(folder) if n.endswith(".parquet"))
    random.Random(seed).shuffle(names)
    for i, name in enumerate(names):
        os.utime(f"{folder}/{name}", (1_700_000_000 + i, 1_700_000_000 + i))


@pytest.mark.parametrize("ordered", [True, False])
def test_each_event_counts_or_is_set_aside(spark, data_root, tmp_path, ordered):
    split_by_arrival(f"{data_root}/odd", str(tmp_path), 5)
    if not ordered:
        shuffled_files(tmp_path / "cart_events.parquet", 2)
    root = str(tmp_path / "job")
    got = {r.window_start: r for r in streams.stream_cart_late_events(
        spark, str(tmp_path), root=root, max_files=1).collect()}
    flagged = flag_late(cart_events(spark, f"{data_root}/odd"), 3, 0.5)
    want = {r.window_start: r for r in flagged.groupBy("window_start").agg(
        F.count("*").alias("n"), F.count_if("late").alias("late")).collect()}
    assert got.keys() == want.keys()
    for start, row in got.items():
        assert row.events == row.counted + row.late == want[start].n and row.late <= want[start].late
    late = spark.read.parquet(f"{root}/late")
    assert late.count() == sum(r.late for r in got.values()) > 0
    assert late.join(flagged.filter("late"), "seq", "left_anti").count() == 0
    if ordered:  # all but those that came within a minute after their window closed
        assert late.count() > 0.8 * sum(r.late for r in want.values())
