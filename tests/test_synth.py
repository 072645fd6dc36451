"""Synthetic generators: deterministic, distinct ids, and the documented value ranges."""

from pyspark.sql import functions as F

from eventkit.sources import synth

ROWS = 200_000


def shares(df, col):
    total = df.count()
    return {r[col]: r["count"] / total for r in df.groupBy(col).count().collect()}


def test_cart_generator_laws(spark):
    df = synth.synth_cart_events(spark, ROWS, seed=7, source_prefix="kafka")
    again = synth.synth_cart_events(spark, ROWS, seed=7, source_prefix="kafka")
    assert df.exceptAll(again).count() == 0
    assert df.count() == ROWS and df.select(F.countDistinct("sku")).first()[0] == ROWS
    assert all(abs(v - 0.2) < 0.01 for v in shares(df, "user_id").values())
    assert all(abs(v - 0.1) < 0.01 for v in shares(df, "quantity").values())
    assert all(abs(v - 0.5) < 0.01 for v in shares(df, "event_type").values())
    assert df.where(~F.col("sku").startswith("kafka ")).count() == 0
    first = df.orderBy("seq").first()
    assert first.ts == first.arrival_ts and str(first.ts).startswith("2024-02-15 00:00:00")
    adds = synth.synth_cart_events(spark, 1000, removals=False)
    assert adds.where(F.col("event_type") != "add").count() == 0


def test_catalog_generator_laws(spark):
    df = synth.synth_catalog_events(spark, ROWS, seed=7)
    other = synth.synth_catalog_events(spark, ROWS, seed=8)
    assert df.select(F.countDistinct("product_id")).first()[0] == ROWS
    changed = df.alias("a").join(other.alias("b"), "seq").where(
        (F.col("a.user_id") != F.col("b.user_id")) | (F.col("a.product_id") != F.col("b.product_id")))
    assert changed.count() > 0.5 * ROWS
    assert all(abs(v - 0.2) < 0.01 for v in shares(df, "user_id").values())
