"""Row operators, layout, identifiers and the text sink, on built rows."""

from pyspark.sql import functions as F

from eventkit.functions.ids import player_event_id
from eventkit.operators import layout, transforms
from eventkit.operators.prefix import running_aggregate, value_chunk
from eventkit.sources.sequence import sequence_source
from eventkit.sources.sinks import read_text_bucketed, write_text_bucketed
from tests.fixtures import cart_events, game_events, numbers


def test_sequence_source(spark):
    out = sequence_source(spark, 1, 100, partitions=4)
    assert out.count() == 100 and out.agg(F.sum("n")).first()[0] == 5050
    assert sequence_source(spark, 5, 4).count() == 0


def test_map_filter_and_expansions(spark):
    feed = sequence_source(spark, 1, 100).withColumnRenamed("n", "n")
    doubled = transforms.map_project(feed, {"d": F.col("n") * 2})
    assert doubled.agg(F.sum("d")).first()[0] == 10100
    assert transforms.filter_rows(feed, F.col("n") * 2 == 0).count() == 0
    assert transforms.filter_rows(feed, F.col("n") % 2 == 0).count() == 50
    ranges = transforms.expand_range(feed, "n")
    assert ranges.count() == 5050 and ranges.agg(F.sum("k")).first()[0] == 171700


def test_range_guard_and_nulls(spark):
    feed = numbers(spark, [3, 0, -2, None, 1])
    out = transforms.expand_range(feed, "n", keep=["seq"]).collect()
    assert sorted((r.seq, r.k) for r in out) == [(1, 1), (1, 2), (1, 3), (5, 1)]


def test_fixed_expansion_to_text_round_trip(spark, scratch):
    feed = numbers(spark, list(range(1, 101)))
    rows = transforms.expand_fixed(feed.withColumn("bucket", F.lit("2024-02-15--00")), "n",
                                   [1, 1000], keep=["seq", "bucket"])
    assert rows.count() == 200
    write_text_bucketed(rows, "value", "bucket", f"{scratch}/lines", writers=3)
    back = read_text_bucketed(spark, f"{scratch}/lines")
    assert back.count() == 200
    assert back.agg(F.sum(F.col("value").cast("bigint"))).first()[0] == 5055050


def test_fixed_expansion_overflow_fails(spark):
    feed = numbers(spark, [2**62])
    try:
        transforms.expand_fixed(feed, "n", [1, 1000]).collect()
    except Exception as e:
        assert "overflow" in str(e).lower() or "ARITHMETIC" in str(e)
    else:
        raise AssertionError("overflow was not reported")


def test_parity_running_sums(spark):
    feed = sequence_source(spark, 1, 100).withColumn("seq", F.col("n"))
    feed = feed.withColumn("parity", F.when(F.col("n") % 2 == 0, "even").otherwise("odd"))
    out = running_aggregate(feed, ["parity"], ["seq"], value_chunk("seq", 7), sums={"s": F.col("n")})
    got = {r.n: r.s for r in out.collect()}
    assert [got[n] for n in (2, 4, 6, 8)] == [2, 6, 12, 20] and got[100] == 2550
    assert [got[n] for n in (1, 3, 5, 7)] == [1, 4, 9, 16] and got[99] == 2500


def test_explode_units_skips_one(spark):
    out = transforms.explode_units(cart_events(spark).where(F.col("event_type") == "add"))
    counts = {}
    for r in out.collect():
        counts[r.sku] = counts.get(r.sku, 0) + 1
    assert counts == {"s1": 6, "s2": 4, "s3": 5, "s5": 8, "s7": 7}
    every = transforms.explode_units(cart_events(spark).where(F.col("event_type") == "add"), skip=0)
    assert every.count() == 7 + 5 + 6 + 0 + 9 + 1 + 8


def test_threshold_alerts(spark):
    out = transforms.threshold_alerts(cart_events(spark), 5)
    assert sorted(r.seq for r in out.collect()) == [1, 3, 6, 8]


def test_player_event_ids(spark):
    events = game_events(spark, extra=[(19, "Bob", "looking_for_game", 13)])
    events = events.union(spark.createDataFrame(
        [(20, "online", "Zed", None, None, None, None)], events.schema))
    out = {r.seq: r.event_id for r in events.select(
        "seq", player_event_id("event_type", "player_id", "nickname").alias("event_id")).collect()}
    assert out[1] == "player|Bob|Bob" and out[19] == "player|Bob" and out[20] == "player|Zed"


def test_layout_laws(spark):
    rows = [(i, "hot" if i % 3 == 0 else f"u{i % 17}", "add", "s", 1, i) for i in range(1, 801)]
    df = cart_events(spark, rows)
    keyed = layout.partition_by_key(df, "user_id", 8).collect()
    per_user = {}
    for r in keyed:
        per_user.setdefault(r.user_id, set()).add(r.partition_id)
    assert all(len(p) == 1 for p in per_user.values()) and len(keyed) == 800
    custom = layout.partition_custom(df, layout.last_partition, "user_id", 8).collect()
    assert {r.partition_id for r in custom} == {7} and len(custom) == 800
    spread = layout.rebalance(df, 8).groupBy("partition_id").count().collect()
    assert all(0.95 * 100 - 10 <= r["count"] <= 1.05 * 100 + 10 for r in spread)
    assert sum(r["count"] for r in spread) == 800


def test_union_keeps_duplicates(spark):
    a = cart_events(spark).select("seq", "user_id")
    assert transforms.union_streams(a, a).count() == 16


def test_server_event_builders(spark):
    from eventkit.functions.ids import server_events_for
    accounts = spark.createDataFrame([("p1", "Ann"), ("p2", None)], "player_id string, nickname string")
    reg = server_events_for(accounts, "registered", "2023-11-06 00:00:00", 2).collect()
    assert sorted((r.player_id, r.nickname, r.game_type) for r in reg) == [("p1", "Ann", None),
                                                                          ("p2", None, None)]
    assert str(reg[0].ts) == "2023-11-06 00:00:02"
    lfg = server_events_for(accounts, "looking_for_game", "2023-11-06 00:00:00", 5, "OneVsOne")
    ids = lfg.select(player_event_id("event_type", "player_id", "nickname").alias("i")).collect()
    assert sorted(r.i for r in ids) == ["player|p1", "player|p2"]
    assert {r.game_type for r in lfg.collect()} == {"OneVsOne"}


def test_large_values_expand_in_blocks(spark):
    feed = numbers(spark, [5, 23, 0, None, 40])
    out = transforms.expand_range(feed, "n", keep=["seq"], block=8).collect()
    got = {}
    for r in out:
        got.setdefault(r.seq, []).append(r.k)
    assert {s: sorted(v) for s, v in got.items()} == {1: list(range(1, 6)), 2: list(range(1, 24)),
                                                        5: list(range(1, 41))}


def test_hour_bucket_ignores_session_time_zone(spark):
    from eventkit.sources.sinks import hour_bucket
    instants = [1710036000000000, 1710054000000000, 1709510968843000]  # around a DST change
    df = spark.createDataFrame([(u,) for u in instants], "u bigint").select(
        F.timestamp_micros("u").alias("ts"))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        labels = [r.b for r in df.select(hour_bucket("ts").alias("b")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert labels == ["2024-03-10--02", "2024-03-10--07", "2024-03-04--00"]


def test_hash_code_partitioner(spark):
    from pyspark.sql import functions as F

    from eventkit.operators.layout import hash_code_partition

    def code(text):
        h = 0
        data = text.encode("utf-16-be")
        for i in range(0, len(data), 2):
            h = (31 * h + int.from_bytes(data[i:i + 2], "big")) % 2 ** 32
        return h - 2 ** 32 if h >= 2 ** 31 else h

    texts = ["Bob", "", "a longer name that wraps", "\u00e9\U0001f600", "polygenelubricants"]
    assert code("Bob") == 66965
    rows = spark.createDataFrame([(t,) for t in texts], "k string")
    for n in (8, 7):
        got = [r[0] for r in rows.select(hash_code_partition(F.col("k"), n)).collect()]
        assert got == [code(t) % n for t in texts]
