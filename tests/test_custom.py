"""Caller-code operators reproduce built-in operators."""

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventkit.operators import custom, transforms, windows
from eventkit.plans import custom_jobs
from eventkit.sources.tables import cart_events as table_of_cart_events
from tests.fixtures import cart_events, game_events


def test_process_rows_expands_units(spark):
    df = cart_events(spark).where(F.col("event_type") == "add")

    def setup():
        def expand(rows):
            units = [(seq, unit) for seq, n in zip(rows["seq"], rows["quantity"], strict=True)
                     for unit in range(1, int(n))]
            return pd.DataFrame(units, columns=["seq", "unit"])
        return expand

    out = custom.process_rows(df, setup, "seq bigint, unit int")
    want = transforms.explode_units(df, keep=["seq"])
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, want.collect()))


def test_merged_state_equals_one_pass(spark, data_root):
    events = table_of_cart_events(spark, f"{data_root}/odd").select(
        "seq", "user_id", "event_type", "sku", "arrival_ts").distinct()
    schema = "seq bigint, user_id string, event_count bigint, recent_skus array<string>, type_counts string"
    how = (["user_id"], ["arrival_ts", "seq"], custom_jobs.cart_session_processor, schema)
    once = sorted(map(repr, custom.keyed_process(events, *how).collect()))
    busiest = events.groupBy("user_id").count().orderBy(F.desc("count")).first().user_id
    merged = custom.keyed_process(events, *how, merge=custom_jobs.merged_cart_sessions, chunk_seconds=7200)
    assert sorted(map(repr, merged.collect())) == once
    tasks = merged.where(F.col("user_id") == busiest).select(F.spark_partition_id()).distinct()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert tasks.count() > 1
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert custom.keyed_process(events.limit(0), *how, merge=custom_jobs.merged_cart_sessions).count() == 0


def test_window_apply_and_aggregate(spark):
    df = game_events(spark)
    schema = ("event_type string, window_start timestamp, window_end timestamp, events bigint, "
              "players bigint, first_ts timestamp, last_ts timestamp")
    applied = custom.window_apply(df, "ts", 3, custom_jobs.window_roster, schema, keys=["event_type"])
    want = windows.tumbling_count(df, "ts", 3, keys=["event_type"])
    assert sorted((r.window_start, r.event_type, r.events) for r in applied.collect()) == \
        sorted((r.window_start, r.event_type, r.events) for r in want.collect())
    share_schema = T.StructType([T.StructField("events", T.LongType()),
                                 T.StructField("registrations", T.LongType()),
                                 T.StructField("registration_share", T.DoubleType())])
    agg = custom.window_aggregate(df.repartition(3), "ts", 3, custom_jobs.RegistrationShare(),
                                  share_schema)
    regs = windows.tumbling_count_if(df, "ts", 3, F.col("event_type") == "registered", "r")
    assert sorted((r.window_start, r.registrations) for r in agg.collect()) == \
        sorted((r.window_start, r.r) for r in regs.collect())


def test_a_window_function_gets_whole_windows_from_small_batches(spark):
    rows = [(n, None if n % 2 else 7, n // 8 * 3) for n in range(24)]
    df = spark.createDataFrame(rows, "n long, k long, at long").withColumn("ts", F.timestamp_seconds("at"))

    def numbers(key, rows):
        yield {"k": None if pd.isna(key[0]) else key[0], "numbers": sorted(row["n"] for row in rows)}

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        out = custom.window_apply(df, "ts", 3, numbers, "k long, numbers array<long>", keys=["k"]).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted((r.numbers, r.k) for r in out) == sorted(
        ([n for n, k, at in rows if (k, at) == group], group[0]) for group in {row[1:] for row in rows})
