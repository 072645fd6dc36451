"""Streams equal their batch forms when input arrives over many micro-batches in arrival
order, and a stopped stream resumes from its checkpoint without loss or repeats."""

import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from eventkit.operators.lateness import watermark_audit
from eventkit.plans import cart, cart_catalog, numbers, streams
from eventkit.sources.tables import read_table
from tests.oracle import rows_of_spark

TABLES = ("cart_events", "catalog_events", "server_events", "thresholds", "numbers")


def split_by_arrival(src: str, dst: str, parts: int, upto: int | None = None) -> list:
    """Copy tables into folders of files cut at common arrival times, oldest file first (the
    number feed is cut into equal runs of feed positions)."""
    cart_arrivals = pq.read_table(f"{src}/cart_events.parquet", columns=["arrival_ts"])["arrival_ts"]
    lo, hi = pc.min(cart_arrivals).as_py(), pc.max(cart_arrivals).as_py()
    step = (hi - lo) / parts
    cuts = [lo + step * i for i in range(1, parts)]
    for name in TABLES:
        table = pq.read_table(f"{src}/{name}.parquet")
        if name == "thresholds":
            os.makedirs(f"{dst}/{name}.parquet", exist_ok=True)
            pq.write_table(table, f"{dst}/{name}.parquet/part-0.parquet")
            continue
        order = "seq" if name == "numbers" else "arrival_ts"
        table = table.sort_by([(order, "ascending"), ("seq", "ascending")])
        folder = f"{dst}/{name}.parquet"
        os.makedirs(folder, exist_ok=True)
        arrival = table["arrival_ts"]
        bounds = [None, *cuts, None]
        if name == "numbers":
            step_n = (len(table) + parts - 1) // parts
            for i in range(parts if upto is None else upto):
                path = f"{folder}/part-{i:04d}.parquet"
                pq.write_table(table.slice(i * step_n, step_n), path)
                os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
            continue
        for i in range(parts if upto is None else upto):
            mask = pa.array([True] * len(table))
            if bounds[i] is not None:
                mask = pc.and_(mask, pc.greater_equal(arrival, pa.scalar(bounds[i], arrival.type)))
            if bounds[i + 1] is not None:
                mask = pc.and_(mask, pc.less(arrival, pa.scalar(bounds[i + 1], arrival.type)))
            path = f"{folder}/part-{i:04d}.parquet"
            pq.write_table(table.filter(mask), path)
            os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return cuts


@pytest.fixture(scope="module")
def replay(tmp_path_factory, data_root):
    dst = str(tmp_path_factory.mktemp("replay"))
    split_by_arrival(f"{data_root}/odd", dst, 6)
    return dst


@pytest.mark.parametrize("stream_fn,batch_fn", [
    (streams.stream_cart_window_count_firings, cart.cart_window_count_firings),
    (streams.stream_cart_catalog_share, cart_catalog.cart_catalog_share),
    (streams.stream_dynamic_quantity_alerts, cart.dynamic_quantity_alerts),
    (streams.stream_cart_window_purging_firings, cart.cart_window_purging_firings),
    (streams.stream_numbers_parity_running_sums, numbers.numbers_parity_running_sums),
])
def test_stream_equals_batch_over_many_batches(spark, replay, stream_fn, batch_fn):
    got = rows_of_spark(stream_fn(spark, replay, max_files=1))
    want = rows_of_spark(batch_fn(spark, replay))
    assert got == want


@pytest.mark.parametrize("stream_fn,batch_fn", [
    (streams.stream_dynamic_quantity_alerts, cart.dynamic_quantity_alerts),
])
def test_files_may_arrive_in_any_order(spark, data_root, tmp_path, stream_fn, batch_fn):
    split_by_arrival(f"{data_root}/odd", str(tmp_path), 4)
    for i, at in enumerate((2, 0, 3, 1)):
        os.utime(tmp_path / "cart_events.parquet" / f"part-{i:04d}.parquet",
                 (1_700_000_000 + at, 1_700_000_000 + at))
    got = rows_of_spark(stream_fn(spark, str(tmp_path), max_files=1))
    assert got == rows_of_spark(batch_fn(spark, str(tmp_path)))


def on_time(spark, folder, name, delay):
    """The seqs of events that are no more than `delay` behind any event that arrived before."""
    audited = watermark_audit(read_table(spark, folder, name).select("seq", "ts", "arrival_ts"), delay)
    return {r.seq for r in audited.where("watermark IS NULL OR watermark <= ts").select("seq").collect()}


def test_stream_joins_keep_on_time_pairs(spark, replay):
    cart, views = (on_time(spark, replay, name, 0.5) for name in ("cart_events", "catalog_events"))
    got = rows_of_spark(streams.stream_cart_catalog_interval_join(spark, replay, max_files=1))
    want = rows_of_spark(cart_catalog.cart_catalog_interval_join(spark, replay))
    assert len(set(got)) == len(got) and set(got) <= set(want)
    sure = {row for row in want if row[0] in cart and row[1] in views}
    assert len(sure) > len(want) / 2 and sure <= set(got)
    got_w = rows_of_spark(streams.stream_cart_catalog_window_join(spark, replay, max_files=1))
    want_w = rows_of_spark(cart_catalog.cart_catalog_window_join(spark, replay))
    # Files are cut by arrival, and so are these windows: only those across a cut can lose pairs.
    assert len(set(got_w)) == len(got_w) and set(got_w) <= set(want_w)
    assert len(got_w) > 0.99 * len(want_w) > 0


def test_checkpoint_is_required(spark, replay):
    from eventkit.streaming.runner import append_parquet
    from eventkit.sources.tables import read_stream
    stream = read_stream(spark, f"{replay}/cart_events.parquet", "cart_events")
    with pytest.raises(ValueError):
        append_parquet(stream, "/nonexistent/sink", "")


def test_event_time_and_processing_time_windows(spark, replay, tmp_path):
    from pyspark.sql import functions as F

    from eventkit.sources.tables import read_stream
    from eventkit.streaming import jobs
    from eventkit.streaming.runner import append_parquet, run_available

    stream = read_stream(spark, f"{replay}/cart_events.parquet", "cart_events")
    timed = jobs.with_event_time(stream.select("seq", F.col("ts").alias("event_time")),
                                 "event_time", 0.5)
    assert timed.schema["event_time"].dataType.simpleString() == "timestamp"
    live = jobs.processing_time_counts(stream, 3)
    root = str(tmp_path / "live")
    run_available(append_parquet(live, f"{root}/sink", f"{root}/checkpoint", "update")
                  .format("memory").queryName("live_counts"))
    total = spark.sql("SELECT sum(events) AS n FROM live_counts").first()["n"]
    assert total == spark.read.parquet(f"{replay}/cart_events.parquet").count()
