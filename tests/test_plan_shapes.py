"""Physical plans: filters and projections reach the scan, keyed running state moves full
rows through one exchange and never through a single partition, and column-expression
operators run no Python."""

from eventkit.plans import cart, cart_catalog


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_columns_and_pushes_filters(spark, data_root):
    text = plan(cart.quantity_alerts(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(event_type), IsNotNull(quantity), EqualTo(event_type,add)" in text
    assert "ReadSchema: struct<seq:bigint,event_type:string,user_id:string,sku:string,quantity:int>" in text


def test_interval_joins_key_on_time_buckets(spark, data_root):
    from eventkit.sources.tables import read_stream
    from eventkit.streaming import jobs

    batch = plan(cart_catalog.cart_catalog_interval_join(spark, f"{data_root}/sf0.001"))
    join_lines = [line for line in batch.splitlines() if "Join" in line]
    assert join_lines and all("_bucket" in line for line in join_lines)
    folder = f"{data_root}/sf0.001"
    cart_s = read_stream(spark, f"{folder}/cart_events.parquet", "cart_events")
    views_s = read_stream(spark, f"{folder}/catalog_events.parquet", "catalog_events")
    joined = jobs.interval_join(cart_s.select("seq", "user_id", "ts"),
                                views_s.select("seq", "user_id", "ts"), "user_id", "ts", "ts",
                                -2, 2, 0.5)
    logical = joined._jdf.queryExecution().analyzed().toString()
    join_line = next(line for line in logical.splitlines() if "Join Inner" in line)
    assert "l__bucket" in join_line and "r__bucket" in join_line


def test_threshold_join_broadcasts_only_within_limit(spark, data_root):
    from pyspark.sql import functions as F

    from eventkit.operators import joins
    from eventkit.sources.tables import cart_events, thresholds

    folder = f"{data_root}/sf0.001"
    adds = cart_events(spark, folder).where(F.col("event_type") == "add")
    ranges = joins.threshold_ranges(thresholds(spark, folder))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small = plan(joins.asof_range_join(adds, "arrival_ts", ranges))
        large = plan(joins.asof_range_join(adds, "arrival_ts", ranges, broadcast_limit=0))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in small
    assert "BroadcastHashJoin" not in large and "BroadcastNestedLoopJoin" not in large
