"""Joins, the stream share and watermark audits on the shop example."""

import datetime as dt

from pyspark.sql import functions as F

from eventkit.operators import joins, lateness
from eventkit.plans.cart_catalog import stream_share, tagged_arrivals
from tests.fixtures import SHOP_BASE, cart_events, catalog_events, thresholds


def pairs(df, a="l_seq", b="r_seq"):
    return sorted((r[a], r[b]) for r in df.collect())


def test_window_join_five_seconds(spark):
    out = joins.window_join(cart_events(spark), catalog_events(spark), ["user_id"], "arrival_ts",
                            "arrival_ts", 5, dedup_on=["seq"])
    assert pairs(out) == [(1, 1), (1, 3), (2, 2), (3, 1), (3, 3), (4, 1), (4, 3), (5, 2)]


def test_interval_join_exclusive_and_inclusive(spark):
    c, v = cart_events(spark), catalog_events(spark)
    excl = joins.interval_join(c, v, ["user_id"], "ts", "ts", -2, 2, False, False, ["seq"])
    assert pairs(excl) == [(1, 1), (3, 1), (4, 3), (5, 2), (6, 3)]
    incl = joins.interval_join(c, v, ["user_id"], "ts", "ts", -2, 2, True, True, ["seq"])
    assert pairs(incl) == sorted([(1, 1), (3, 1), (4, 3), (5, 2), (6, 3), (2, 2), (3, 3), (4, 1)])


def test_interval_join_null_users_never_match(spark):
    c = cart_events(spark, [(1, None, "add", "s", 1, 0)])
    v = catalog_events(spark).withColumn("user_id", F.lit(None).cast("string"))
    assert joins.interval_join(c, v, ["user_id"], "ts", "ts", -2, 2).count() == 0


def test_threshold_in_force_on_arrival(spark):
    adds = cart_events(spark).where(F.col("event_type") == "add")
    ranges = joins.threshold_ranges(thresholds(spark))
    matched = joins.asof_range_join(adds, "arrival_ts", ranges)
    alerts = matched.where(F.col("quantity") > F.col("threshold"))
    assert sorted((r.seq, r.threshold) for r in alerts.collect()) == [(2, 2), (3, 0), (6, 6), (8, 3)]


def test_threshold_ties_take_highest_update(spark):
    t = spark.createDataFrame([(1, SHOP_BASE, 9), (2, SHOP_BASE, 1)],
                              "update_id bigint, effective_ts timestamp, threshold int")
    ranges = joins.threshold_ranges(t).collect()
    assert [(r.threshold, r.update_id) for r in ranges] == [(1, 2)]


def test_threshold_join_without_broadcast(spark):
    adds = cart_events(spark).where(F.col("event_type") == "add")
    ranges = joins.threshold_ranges(thresholds(spark))
    small = joins.asof_range_join(adds, "arrival_ts", ranges, broadcast_limit=0)
    assert sorted(r.seq for r in small.collect()) == [2, 3, 5, 6, 7, 8]


def test_stream_share_cart_first_on_ties(spark):
    out = stream_share(tagged_arrivals(cart_events(spark), catalog_events(spark))).collect()
    assert len(out) == 12
    got = {(r.side, r.seq): round(r.share, 2) for r in out}
    expected = [100, 100, 33.33, 75, 80, 33.33, 71.43, 37.5, 66.67, 40, 63.64, 66.67]
    merged = [("cart", 1), ("cart", 2), ("catalog", 1), ("cart", 3), ("cart", 4), ("catalog", 2),
              ("cart", 5), ("catalog", 3), ("cart", 6), ("catalog", 4), ("cart", 7), ("cart", 8)]
    assert [got[k] for k in merged] == expected


def late_rows(spark):
    seconds = [1, 10, 2, 9.2, 20]
    rows = [(i + 1, "add", "u", "s", 1, SHOP_BASE + dt.timedelta(seconds=s),
             SHOP_BASE + dt.timedelta(minutes=i), "web") for i, s in enumerate(seconds)]
    return spark.createDataFrame(rows, cart_events(spark).schema)


def test_watermark_audit(spark):
    out = lateness.watermark_audit(late_rows(spark), 0.5).orderBy("seq").collect()
    marks = [None if r.watermark is None else
             round((r.watermark - SHOP_BASE.replace(tzinfo=None)).total_seconds(), 3) for r in out]
    assert marks == [None, 0.5, 9.5, 9.5, 9.5]
    assert [r.behind_ms for r in out] == [None, -9500, 7500, 300, -10500]


def test_late_rows_dropped_when_window_closed(spark):
    flagged = lateness.flag_late(late_rows(spark), 3, 0.5).collect()
    assert sorted(r.seq for r in flagged if r.late) == [3]
    kept = {}
    for r in flagged:
        if not r.late:
            k = int((r.window_start - SHOP_BASE.replace(tzinfo=None)).total_seconds())
            kept[k] = kept.get(k, 0) + 1
    assert kept == {0: 1, 9: 2, 18: 1}
