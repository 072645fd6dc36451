"""Streaming operators over event streams.

Each function takes streaming DataFrames and returns a streaming DataFrame or a sink
writer; the caller chooses trigger, sink and checkpoint. Copies of an event (same seq, same
arrival) are dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventkit.functions.time import floor_time
from eventkit.operators import joins, windows
from eventkit.operators.prefix import running_aggregate, time_chunk
from eventkit.streaming.runner import (CarriedTotals, batch_folder, foreach_batch, read_batches,
                                       read_version, write_batch)


def _interval(seconds: float) -> str:
    return f"{int(round(seconds * 1000))} milliseconds"


def _tolerance(delay_seconds: float) -> str:
    """The watermark delay that accepts events exactly `delay_seconds` behind the latest one:
    Spark drops times equal to the watermark, so it is set one millisecond lower."""
    return _interval(delay_seconds + 0.001)


def drop_copies(stream: DataFrame, time_col: str = "arrival_ts", key: str = "seq") -> DataFrame:
    """Drop redelivered copies. There is no watermark here, since one would also drop every older
    event; the keys seen so far stay in the state store."""
    return stream.dropDuplicates([key, time_col])


def windowed_counts(events: DataFrame, ts: str, size_seconds: float, delay_seconds: float,
                    cond: Column | None = None, name: str = "events",
                    slide_seconds: float | None = None, keys: Sequence[str] = ()) -> DataFrame:
    """Counts per event-time tumbling (or sliding) window and keys, each emitted once after the
    watermark passes the window's end (append mode); rows behind a closed window are dropped."""
    deduped = events.withWatermark(ts, _tolerance(delay_seconds)).dropDuplicates(["seq", ts])
    agg = F.count(F.lit(1)) if cond is None else F.count_if(cond)
    window = (F.window(ts, _interval(size_seconds)) if slide_seconds is None
              else F.window(ts, _interval(size_seconds), _interval(slide_seconds)))
    counted = deduped.groupBy(window.alias("w"), *keys).agg(
        agg.cast("bigint").alias(name))
    return counted.select(F.col("w.start").alias("window_start"),
                          F.col("w.end").alias("window_end"), *keys, name)


def running_count_sink(events: DataFrame, key: str, name: str, sink: str, checkpoint: str,
                       chunk_seconds: float = 3600):
    """foreachBatch sink for running event counts per key, in order of arrival_ts and seq.

    The checkpoint holds all events so far and, per key, their number and the latest one's place.
    A micro-batch continues the counts of its keys, in parallel chunks of arrival time. If it
    brings a key an event from before that place, the key's events are all counted again, and the
    new rows replace the old ones for readers (see `latest_counts`). So the result does not
    depend on the order in which files arrive.
    """
    spark = events.sparkSession
    place = F.struct("arrival_ts", "seq")
    counts_schema = f"{key} string, total bigint, last struct<arrival_ts: timestamp, seq: bigint>"

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{checkpoint}/events", batch_id)
        new = spark.read.schema(batch.schema).parquet(batch_folder(f"{checkpoint}/events", batch_id))
        known = read_version(spark, f"{checkpoint}/counts", batch_id, counts_schema)
        keys = new.groupBy(key).agg(F.count("*").alias("n"), F.min(place).alias("first"),
                                    F.max(place).alias("latest")).join(known, key, "full_outer")
        changed = keys.filter("n is not null")
        again = F.coalesce(F.col("first") < F.col("last"), F.lit(False))
        rows = new.join(changed.filter(~again).select(
            key, F.coalesce("total", F.lit(0)).alias("before")), key)
        recounted = changed.filter(again).select(key, F.lit(0).cast("bigint").alias("before"))
        if not recounted.isEmpty():
            rows = rows.unionByName(read_batches(spark, f"{checkpoint}/events", batch.schema)
                                    .join(recounted, key))
        counted = running_aggregate(rows, [key], ["arrival_ts", "seq"],
                                    time_chunk("arrival_ts", chunk_seconds), sums={name: F.lit(1)})
        write_batch(counted.select("seq", key, (F.col(name) + F.col("before")).alias(name),
                                   F.lit(batch_id).cast("bigint").alias("version")), sink, batch_id)
        write_batch(keys.select(
            key, (F.coalesce("total", F.lit(0)) + F.coalesce("n", F.lit(0))).alias("total"),
            F.greatest("last", "latest").alias("last")), f"{checkpoint}/counts", batch_id)

    return foreach_batch(drop_copies(events.select("seq", key, "arrival_ts")), checkpoint, handle)


def latest_counts(written: DataFrame, key: str, name: str) -> DataFrame:
    """The rows of a running_count_sink, each event's newest count only."""
    newest = F.max(F.struct("version", key, name)).alias("row")
    return written.groupBy("seq").agg(newest).select("seq", f"row.{key}", f"row.{name}")


def window_count_firings_sink(events: DataFrame, time_col: str, size_seconds: float, every: int,
                              sink: str, checkpoint: str, finish=None):
    """foreachBatch sink: per time window, a row each time its count reaches a multiple of
    `every`, emitted in the micro-batch that reaches it.

    Counts of windows that are still open are kept in a small state table beside the
    checkpoint, one version per batch. Each batch counts its rows per window (partially
    aggregated), adds the carried counts, emits the multiples crossed, and keeps only the
    windows whose end is after the latest arrival seen: a window's state is dropped once the
    window is over. A replayed batch reads the same earlier version and rewrites its output.
    """
    spark = events.sparkSession
    size_us = int(size_seconds * 1_000_000)
    deduped = drop_copies(events.select("seq", time_col), time_col)
    state_root = f"{checkpoint}/open_windows"
    latest = CarriedTotals(spark, f"{checkpoint}/latest", {"max_us": None})

    def handle(batch: DataFrame, batch_id: int) -> None:
        before_max = latest.before(batch_id)["max_us"]
        t = F.unix_micros(F.col(time_col))
        counts = (batch.groupBy((t - F.pmod(t, F.lit(size_us))).alias("w"))
                  .agg(F.count(F.lit(1)).alias("n"), F.max(t).alias("last")))
        carried = read_version(spark, state_root, batch_id, "w bigint, total bigint")
        merged = (counts.join(carried, "w", "full_outer")
                  .select("w", F.coalesce("total", F.lit(0)).alias("before"),
                          (F.coalesce("total", F.lit(0)) + F.coalesce("n", F.lit(0))).alias("after"),
                          "last")).persist()
        first = (F.floor(F.col("before") / every) + 1) * every
        fired = merged.where(F.col("after") >= first).select(
            F.timestamp_micros("w").alias("window_start"),
            F.timestamp_micros(F.col("w") + F.lit(size_us)).alias("window_end"),
            F.explode(F.sequence(first.cast("bigint"), F.col("after"), F.lit(every).cast("bigint")))
            .alias("fired_count"))
        write_batch(fired if finish is None else finish(fired), sink, batch_id)
        batch_max = merged.agg(F.max("last")).first()[0]
        now = max(v for v in (before_max, batch_max) if v is not None) if (
            before_max is not None or batch_max is not None) else None
        still_open = merged if now is None else merged.where(F.col("w") + size_us > F.lit(now))
        write_batch(still_open.select("w", F.col("after").alias("total")), state_root, batch_id)
        latest.save(batch_id, {"max_us": now})
        merged.unpersist()

    return foreach_batch(deduped, checkpoint, handle)


def interval_join(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
                  lower_seconds: float, upper_seconds: float, delay_seconds: float,
                  inclusive: bool = False) -> DataFrame:
    """Stream-stream interval join on equal non-null key. Columns prefixed l_ and r_.

    Time is cut into buckets as wide as the interval and the bucket joins the equality key
    (each left row is copied to the at most two buckets its interval touches), so the join
    state is looked up per (key, bucket) and a busy key never forms one long list. The
    watermarks and the time bounds let Spark drop join state that can no longer match.
    """
    lo_us = int(round(lower_seconds * 1_000_000))
    hi_us = int(round(upper_seconds * 1_000_000))
    width = max(hi_us - lo_us, 1)

    def side(df: DataFrame, time_col: str, prefix: str, bucket: Column) -> DataFrame:
        d = df.where(F.col(key).isNotNull()).withWatermark(time_col, _tolerance(delay_seconds))
        d = d.dropDuplicates(["seq", time_col]).withColumn("_bucket", bucket)
        return d.select(*[F.col(c).alias(prefix + c) for c in d.columns])

    lt_us = F.unix_micros(F.col(left_time))
    l_side = side(left, left_time, "l_", F.explode(F.sequence(F.floor((lt_us + lo_us) / width),
                                                               F.floor((lt_us + hi_us) / width))))
    r_side = side(right, right_time, "r_", F.floor(F.unix_micros(F.col(right_time)) / width))
    lt, rt = F.col(f"l_{left_time}"), F.col(f"r_{right_time}")
    lo = F.expr(f"INTERVAL {lo_us // 1000} MILLISECONDS")
    hi = F.expr(f"INTERVAL {hi_us // 1000} MILLISECONDS")
    bounds = ((rt >= lt + lo) & (rt <= lt + hi)) if inclusive else ((rt > lt + lo) & (rt < lt + hi))
    joined = l_side.join(r_side, (F.col(f"l_{key}") == F.col(f"r_{key}"))
                         & (F.col("l__bucket") == F.col("r__bucket")) & bounds)
    return joined.drop("l__bucket", "r__bucket")


def window_join(left: DataFrame, right: DataFrame, key: str, time_col: str, size_seconds: float
                ) -> DataFrame:
    """Stream-stream join of rows with equal key in the same tumbling window of `time_col`.

    The window start carries the watermark on both sides, so state of a window is dropped
    once it is over. Columns prefixed l_ and r_, plus window_start and window_end.
    """
    def side(df: DataFrame, prefix: str) -> DataFrame:
        d = df.where(F.col(key).isNotNull()).withColumn("window_start",
                                                       floor_time(time_col, size_seconds))
        d = d.withWatermark("window_start", _interval(size_seconds))
        d = d.dropDuplicates(["seq", "window_start"])
        return d.select(*[F.col(c).alias(prefix + c) for c in d.columns])

    joined = side(left, "l_").join(side(right, "r_"), (F.col(f"l_{key}") == F.col(f"r_{key}"))
                                   & (F.col("l_window_start") == F.col("r_window_start")))
    size_us = int(size_seconds * 1_000_000)
    return joined.withColumn("window_start", F.col("l_window_start")).withColumn(
        "window_end", F.timestamp_micros(F.unix_micros("l_window_start") + F.lit(size_us)))


def joined_sink(left: DataFrame, right: DataFrame, time_col: str, reach_seconds: float,
                delay_seconds: float, join: Callable[[DataFrame, DataFrame], DataFrame],
                sink: str, checkpoint: str):
    """foreachBatch sink for a join of two streams with the same columns, among them seq and `time_col`.

    `join` is one of the joins above. It pairs rows that are at most `reach_seconds` apart, and runs on
    each micro-batch together with the earlier events that can still find a partner. So a large
    micro-batch is sorted and joined on disk, and only those open events are kept as state, in a table
    beside the checkpoint. The watermark is `delay_seconds` behind the latest event of the stream that
    is behind; events from before it are dropped, as Spark's own stream joins do.
    """
    spark = left.sparkSession
    time = F.unix_micros(time_col)
    reach_us, delay_us = int(reach_seconds * 1_000_000), int(delay_seconds * 1_000_000)
    latest = CarriedTotals(spark, f"{checkpoint}/latest", {"left": None, "right": None})

    def since(seen: dict) -> int | None:
        return None if None in seen.values() else min(seen.values()) - delay_us

    def handle(batch: DataFrame, batch_id: int) -> None:
        seen = latest.before(batch_id)
        mark = since(seen)
        new = batch
        if mark is not None:
            new = new.where(time >= mark)
        known = read_version(spark, f"{checkpoint}/open", batch_id, batch.schema)
        if batch_id:
            new = new.join(known, ["_side", "seq", time_col], "left_anti")
        rows = new.withColumn("_new", F.lit(True)).unionByName(known.withColumn("_new", F.lit(False)))
        sides = [rows.where(F.col("_side") == side).drop("_side") for side in seen]
        write_batch(join(*sides).where("l__new OR r__new").drop("l__new", "r__new"), sink, batch_id)

        for side, last in batch.groupBy("_side").agg(F.max(time)).collect():
            seen[side] = last if seen[side] is None else max(seen[side], last)
        mark = since(seen)
        still_open = rows.drop("_new") if mark is None else rows.drop("_new").where(time >= mark - reach_us)
        write_batch(still_open.distinct(), f"{checkpoint}/open", batch_id)
        latest.save(batch_id, seen)

    both = left.withColumn("_side", F.lit("left")).unionByName(right.withColumn("_side", F.lit("right")))
    return foreach_batch(both, checkpoint, handle)


def carried_prefix_sink(stream: DataFrame, sink: str, checkpoint: str, order: Sequence[str],
                        measures: dict[str, Column], finish, chunk_seconds: float = 1.0,
                        time_col: str = "arrival_ts", chunk: Column | None = None):
    """foreachBatch sink for global running counts across micro-batches.

    Within a micro-batch the running counts come from the chunked prefix operator (in
    parallel, in chunks of `time_col` or of the given `chunk` column); the totals of all
    earlier batches are carried in small files beside the checkpoint and added on. `finish(counted_batch, totals_before)` turns the counted batch
    into output rows, written to the batch's own folder.
    """
    spark = stream.sparkSession
    totals = CarriedTotals(spark, f"{checkpoint}/totals", {n: 0 for n in measures})

    def handle(batch: DataFrame, batch_id: int) -> None:
        before = totals.before(batch_id)
        batch = batch.persist()
        chunks = chunk if chunk is not None else time_chunk(time_col, chunk_seconds)
        counted = running_aggregate(batch, [], list(order), chunks, sums=measures)
        write_batch(finish(counted, before), sink, batch_id)
        sums = batch.agg(*[F.sum(c).alias(n) for n, c in measures.items()]).first()
        totals.save(batch_id, {n: before[n] + int(sums[n] or 0) for n in measures})
        batch.unpersist()

    return foreach_batch(stream, checkpoint, handle)


def threshold_alert_sink(events: DataFrame, read_thresholds, sink: str, checkpoint: str):
    """foreachBatch sink for changing-threshold alerts.

    The threshold table is re-read at every micro-batch, so a new setting takes effect from
    the next batch without a restart; each batch's alerts replace that batch's folder.
    """
    adds = drop_copies(events.where((F.col("event_type") == "add") & F.col("quantity").isNotNull()))

    def handle(batch: DataFrame, batch_id: int) -> None:
        ranges = joins.threshold_ranges(read_thresholds())
        matched = joins.asof_range_join(batch.select("seq", "user_id", "sku", "quantity",
                                                     "arrival_ts"), "arrival_ts", ranges)
        alerts = (matched.where(F.col("quantity") > F.col("threshold"))
                  .select("seq", "user_id", "sku", "quantity", "threshold", "update_id"))
        write_batch(alerts, sink, batch_id)

    return foreach_batch(adds, checkpoint, handle)


def with_event_time(stream: DataFrame, column: str, delay_seconds: float,
                    name: str | None = None) -> DataFrame:
    """Declare the event-time column (cast to TIMESTAMP) and the disorder it tolerates."""
    target = name or column
    out = stream.withColumn(target, F.col(column).cast("timestamp"))
    return out.withWatermark(target, _tolerance(delay_seconds))


def processing_time_counts(stream: DataFrame, size_seconds: float) -> DataFrame:
    """Rows per tumbling window of the wall clock at processing time, for live streams run in
    update mode. Replays should count windows of a stored arrival column instead."""
    return (stream.withColumn("_now", F.current_timestamp())
            .groupBy(F.window("_now", _interval(size_seconds)).alias("w"))
            .agg(F.count(F.lit(1)).alias("events"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "events"))


def session_sink(events: DataFrame, ts: str, gap_seconds: float, delay_seconds: float, name: str,
                 cond: Column, sink: str, checkpoint: str, chunk_seconds: float = 60.0):
    """foreachBatch sink for sessions over all events, with the number of rows meeting `cond`.

    A session ends after a gap of more than `gap_seconds`; it is written once the watermark, the
    latest event time minus `delay_seconds`, has passed its end. Sessions that are still open are
    kept beside the checkpoint. A micro-batch finds the sessions of its own events in chunks of
    event time, and then joins them with the open ones in the same way, so that neither the events
    nor the sessions of a stream without a key pass through one task.
    """
    spark = events.sparkSession
    gap_us, delay_us = int(gap_seconds * 1_000_000), int(delay_seconds * 1_000_000)
    schema = f"start timestamp, last timestamp, `{name}` bigint"
    latest = CarriedTotals(spark, f"{checkpoint}/latest", {"us": 0})

    def numbered(parts: DataFrame) -> DataFrame:
        """Spans of sessions, with the number of the session that each belongs to."""
        chunk = time_chunk("start", chunk_seconds)
        known = running_aggregate(parts, [], ["start", "last"], chunk,
                                  prior_maxes={"_reached": F.unix_micros("last")})
        begins = F.coalesce(F.unix_micros("start") - F.col("_reached") > gap_us, F.lit(True))
        return running_aggregate(known.withColumn("_begins", begins.cast("bigint")), [],
                                 ["start", "last", F.desc("_begins")], chunk,
                                 sums={"_session": F.col("_begins")})

    def handle(batch: DataFrame, batch_id: int) -> None:
        found = windows.session_agg(batch, ts, gap_seconds, [
            F.max(ts).alias("last"), F.count_if(cond).cast("bigint").alias(name)],
            chunk_seconds=chunk_seconds).select(F.col("session_start").alias("start"), "last", name)
        carried = read_version(spark, f"{checkpoint}/open", batch_id, schema)
        write_batch(numbered(found.union(carried)).groupBy("_session").agg(
            F.min("start").alias("start"), F.max("last").alias("last"), F.sum(name).alias(name))
            .drop("_session"), f"{checkpoint}/sessions", batch_id)
        sessions = read_version(spark, f"{checkpoint}/sessions", batch_id + 1, schema)
        now = max(latest.before(batch_id)["us"], sessions.agg(F.max(F.unix_micros("last"))).first()[0] or 0)
        end = F.unix_micros("last") + gap_us
        closed = end < now - delay_us
        write_batch(sessions.filter(closed).select(
            F.col("start").alias("session_start"), F.timestamp_micros(end).alias("session_end"), name),
            sink, batch_id)
        write_batch(sessions.filter(~closed), f"{checkpoint}/open", batch_id)
        latest.save(batch_id, {"us": now})

    in_time = events.withWatermark(ts, _tolerance(delay_seconds)).dropDuplicates(["seq", ts])
    return foreach_batch(in_time, checkpoint, handle)


def purging_firings_sink(events: DataFrame, time_col: str, size_seconds: float, every: int,
                         sink: str, checkpoint: str):
    """foreachBatch sink for a purging count trigger: a row per complete group of `every`
    rows in a window (firing 1, 2, ...; fired_count always `every`), emitted as reached."""
    def purge(fired: DataFrame) -> DataFrame:
        return fired.select("window_start", "window_end",
                            (F.col("fired_count") / every).cast("bigint").alias("firing"),
                            F.lit(every).cast("bigint").alias("fired_count"))

    return window_count_firings_sink(events, time_col, size_seconds, every, sink, checkpoint,
                                     finish=purge)
