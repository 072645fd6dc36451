"""Streams read one file per micro-batch, so that watermarks and state matter."""

import datetime as dt
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from eventkit import session
from eventkit.operators import windows
from eventkit.streaming import jobs
from eventkit.streaming.runner import append_parquet, read_batches, run_available
from tests.conftest import UTC, at

START = dt.datetime(2024, 3, 5, 12, tzinfo=UTC)
SCHEMA = "seq long, ts timestamp, arrival_ts timestamp"


def _stream(spark, folder, seconds):
    """One file per event, in the given order of event times."""
    for seq, second in enumerate(seconds):
        time = at(START, second)
        spark.createDataFrame([(seq, time, time)], SCHEMA).coalesce(1) \
            .write.mode("append").parquet(folder)
    return spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)


def test_event_exactly_at_the_tolerated_delay_counts(spark, scratch):
    # The second event is half a second behind the first, and the last one closes the windows.
    stream = _stream(spark, f"{scratch}/in", [3.0, 2.5, 2.5, 60.0, 120.0])
    counts = jobs.windowed_counts(stream, "ts", 3, 0.5)
    run_available(append_parquet(counts, f"{scratch}/out", f"{scratch}/check"))
    rows = spark.read.parquet(f"{scratch}/out").orderBy("window_start").collect()
    assert [r.events for r in rows][:2] == [2, 1]


def test_old_events_survive_the_removal_of_copies(spark, scratch):
    stream = _stream(spark, f"{scratch}/in", [90_000.0, 45_000.0, 0.0])
    run_available(append_parquet(jobs.drop_copies(stream), f"{scratch}/out", f"{scratch}/check"))
    assert spark.read.parquet(f"{scratch}/out").count() == 3


def test_sessions_continue_over_micro_batches(spark, scratch):
    # A gap of exactly one second keeps a session open, and an event a second late joins two.
    seconds = [0.0, 1.0, 2.5, 4.5, 3.5, 9.0, 9.5, 9.5, 8.5, 30.0, 60.0]
    stream = _stream(spark, f"{scratch}/in", seconds)

    def run():
        run_available(jobs.session_sink(stream, "ts", 1, 1.0, "even", F.col("seq") % 2 == 0,
                                        f"{scratch}/out", f"{scratch}/check", chunk_seconds=2))
        return sorted((r.session_start, r.session_end, r.even) for r in read_batches(
            spark, f"{scratch}/out").collect())
    rows = run()
    events = spark.read.schema(SCHEMA).parquet(f"{scratch}/in")
    whole = windows.session_agg(events, "ts", 1, [F.count_if(F.col("seq") % 2 == 0).alias("even")])
    want = sorted((r.session_start, r.session_end, r.even) for r in whole.collect())
    assert len(want) == 5 and rows == want[:-1]  # the last one is still open
    _stream(spark, f"{scratch}/in", [90.0])
    assert run() == want


@pytest.mark.parametrize("master, fails", [("local[4]", False), ("yarn", True),
                                           ("local-cluster[2,1,1024]", True)])
def test_a_cluster_needs_a_shared_work_folder(master, fails):
    unset = SimpleNamespace(isDefined=lambda: False)
    context = SimpleNamespace(
        master=master, setCheckpointDir=lambda folder: None,
        _jsc=SimpleNamespace(sc=lambda: SimpleNamespace(getCheckpointDir=lambda: unset)))
    conf = SimpleNamespace(get=lambda key, default=None: default, set=lambda key, value: None)
    spark = SimpleNamespace(sparkContext=context, conf=conf)
    if fails:
        with pytest.raises(ValueError):
            session.work_root(spark)
    else:
        assert session.work_root(spark)
