"""Keyed running state on the shop example, and against brute force on odd tables."""

from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from eventkit.operators.prefix import running_aggregate, value_chunk
from eventkit.session import PARTITION_SETTINGS, apply_partition_conf
from tests.fixtures import cart_events, numbers


def by_seq(rows, col):
    return {r.seq: r[col] for r in rows}


def test_parity_running_sums_are_chunk_invariant(spark):
    feed = numbers(spark, [2, 1, 4, 3, None, 6, 0, -2, -3, 5]).where(F.col("n").isNotNull())
    feed = feed.withColumn("parity", F.when(F.col("n") % 2 == 0, "even").otherwise("odd"))
    results = []
    for width in (1, 3, 1 << 16):
        out = running_aggregate(feed, ["parity"], ["seq"], value_chunk("seq", width),
                                sums={"s": F.col("n")}).collect()
        results.append(sorted((r.seq, r.s) for r in out))
    assert results[0] == results[1] == results[2]
    assert dict(results[0]) == {1: 2, 2: 1, 3: 6, 4: 4, 6: 12, 7: 12, 8: 10, 9: 1, 10: 6}


def brute_bounded_ttl(table, limit=10, ttl_us=3600 * 10**6):
    by_user = defaultdict(list)
    for r in {r["seq"]: r for r in table}.values():
        by_user[r["user_id"]].append(r)
    expect = {}
    for evs in by_user.values():
        evs.sort(key=lambda r: (r["arrival_ts"], r["seq"]))
        live = []
        for e in evs:
            t = int(e["arrival_ts"].timestamp() * 10**6)
            live = [x for x in live if x[1] > t - ttl_us]
            live.append((e["seq"], t))
            expect[e["seq"]] = [x[0] for x in live]
            if len(live) > limit:
                live = []
    return expect


def test_shuffles_are_cut_by_size_unless_the_session_says_how(spark):
    def tasks(**named):
        own = spark.newSession()
        own.conf.set("spark.sql.shuffle.partitions", "2")
        for key in PARTITION_SETTINGS:
            own.conf.unset(key)
        for key, value in named.items():
            own.conf.set(f"spark.sql.adaptive.{key}", value)
        apply_partition_conf(own)
        return own.range(3_000_000).repartition("id").select(F.spark_partition_id()).distinct().count()

    assert tasks(advisoryPartitionSizeInBytes="1m") > 4
    assert tasks(**{"coalescePartitions.initialPartitionNum": "2"}) == 2


def test_tables_are_read_in_small_parts_unless_the_session_says_how(spark, scratch):
    spark.range(6_000_000).select(F.xxhash64("id").alias("h")).coalesce(1).write \
        .option("parquet.block.size", 4 << 20).parquet(f"{scratch}/table")
    own = spark.newSession()
    own.conf.set("spark.sql.files.minPartitionNum", "1")  # else the number of cores decides
    for key in PARTITION_SETTINGS:
        own.conf.unset(key)
    apply_partition_conf(own)
    assert own.read.parquet(f"{scratch}/table").rdd.getNumPartitions() >= 3
    own.conf.set("spark.sql.files.maxPartitionBytes", "1g")
    apply_partition_conf(own)
    assert own.read.parquet(f"{scratch}/table").rdd.getNumPartitions() == 1
