"""Written tables: de-duplicated inserts, validated ingest and per-user state merges are
idempotent, and merging in batches equals one pass."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventkit.operators.tables import insert_new
from eventkit.plans import cart_tables, shoppers
from eventkit.sources.tables import CART_EVENTS, cart_events, read_table


def test_dedup_insert_is_idempotent(spark, data_root, scratch):
    events = cart_events(spark, f"{data_root}/odd")
    path = f"{scratch}/dedup"
    insert_new(events, path, ["seq"], CART_EVENTS)
    first = spark.read.schema(CART_EVENTS).parquet(path).count()
    insert_new(events.where(F.col("seq") % 2 == 0), path, ["seq"], CART_EVENTS)
    again = spark.read.schema(CART_EVENTS).parquet(path)
    assert first == again.count() == events.select("seq").distinct().count()
    assert again.exceptAll(events).count() == 0


@pytest.mark.parametrize("listed", [1, 100])
def test_partitioned_insert_finds_stored_rows(spark, scratch, listed):
    """Whether partitions are named or taken as a range, with one that has no value."""
    schema = "seq bigint, day string, shop int"
    rows = [(1, "a", 1), (2, "b", None), (3, None, 2), (4, "c", 3), (5, "d", 1)]

    def insert(some):
        return insert_new(spark.createDataFrame(some, schema), scratch + "/t", ["seq"],
                          T.StructType.fromDDL(schema), ["day", "shop"], listed)

    insert(rows[:4])
    insert(rows[1:])
    insert(rows[2:3])
    stored = spark.read.schema(schema).parquet(scratch + "/t").select("seq", "day", "shop")
    assert sorted(map(tuple, stored.collect())) == rows


def test_ingest_twice_changes_nothing(spark, data_root, scratch):
    raw = cart_events(spark, f"{data_root}/odd")
    table = cart_tables.ingest_cart_events(raw, f"{scratch}/t", f"{scratch}/q")
    accepted = table.count()
    rejected = spark.read.parquet(f"{scratch}/q").count()
    assert accepted + rejected == raw.select("seq").distinct().count()
    again = cart_tables.ingest_cart_events(raw, f"{scratch}/t", f"{scratch}/q")
    assert again.count() == accepted and spark.read.parquet(f"{scratch}/q").count() == rejected
    reasons = {r.reason for r in spark.read.parquet(f"{scratch}/q").select("reason").distinct().collect()}
    assert reasons <= {"bad_event_type", "null_sku", "null_quantity", "negative_quantity"}


def test_state_merge_in_batches_equals_one_pass(spark, data_root, scratch):
    events = cart_events(spark, f"{data_root}/odd").select("seq", "user_id", "event_type", "ts",
                                                           "arrival_ts")
    one = sorted(map(tuple, cart_tables.merge_user_state(events, f"{scratch}/one").collect()))
    parts = events.randomSplit([0.3, 0.3, 0.4], seed=3)
    root = f"{scratch}/many"
    for part in parts:
        merged = cart_tables.merge_user_state(part, root)
    assert sorted(map(tuple, merged.collect())) == one
    again = cart_tables.merge_user_state(parts[1], root)
    assert sorted(map(tuple, again.collect())) == one


def test_a_purge_leaves_all_other_rows(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    report = shoppers.inactive_shopper_purge(spark, folder, f"{scratch}/first")
    gone = report.agg(F.sum("cart_rows"), F.sum("catalog_rows"), F.sum("message_rows")).first()
    assert gone[0] > 0 and gone[1] > 0
    for name, deleted in zip(("cart_events", "catalog_events", "payload_messages"), gone):
        before = read_table(spark, folder, name)
        after = spark.read.parquet(f"{scratch}/first/{name}")
        assert after.columns == before.columns
        assert before.exceptAll(after).count() == deleted == before.count() - after.count()
        after.write.parquet(f"{scratch}/kept/{name}.parquet")
    assert shoppers.inactive_shopper_purge(spark, f"{scratch}/kept", f"{scratch}/again").count() == 0
