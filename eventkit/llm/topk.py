"""Exact top-k search by inner product, reading sorted lists without random access.

The vectors are cut into blocks. In a block every component has a list of its values in order,
read from the top for queries with a positive component there and from the bottom for negative
ones. After each round of reading, a candidate's score has an upper bound, with the last value
read standing in for what was not seen, and a lower bound, with the list's far end. Reading
stops for a query when few candidates can still reach the k-th best lower bound, and only for
those the scores are worked out. The best of all blocks are then ranked.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventkit.session import ship_package

#: Most queries and candidates that meet in one task.
QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 4096
#: Candidates per result wanted at which reading stops and scores are worked out.
RESOLVE = 40


def best_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray,
                  vectors: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """(query id, vector id, score) of each query's k best candidates but itself."""
    n, found = len(ids), []
    real, least, most = vectors.astype(float), vectors.min(0), vectors.max(0)
    lists = np.sort(real, axis=0)
    own = query_ids[:, None] == ids[None, :]
    # Covers rounding of bounds; candidates near a bound are resolved in whole numbers.
    slack = 1e-12 * np.abs(queries).astype(float) @ np.maximum(abs(least), abs(most)).astype(float)
    active = np.arange(len(query_ids))
    for depth in sorted({max(1, n >> shift) for shift in (2, 1, 0)}):
        above, below = lists[n - depth], lists[depth - 1]
        q = queries[active].astype(float)
        up, down = np.maximum(q, 0), np.minimum(q, 0)
        upper = up @ np.maximum(real, above).T + down @ np.minimum(real, below).T
        lower = (up @ np.where(real >= above, real, least).T
                 + down @ np.where(real <= below, real, most).T)
        upper[own[active]] = lower[own[active]] = -np.inf
        place = max(0, n - k)
        bar = np.partition(lower, place, axis=1)[:, place] - slack[active]
        able = (upper >= bar[:, None]) & ~own[active]
        done = (able.sum(1) <= RESOLVE * k) | (depth == n)
        for row in np.flatnonzero(done):
            query = active[row]
            rest = np.flatnonzero(able[row])
            scores = vectors[rest] @ queries[query]
            for i in np.lexsort((ids[rest], -scores))[:k]:
                found.append((int(query_ids[query]), int(ids[rest[i]]), int(scores[i])))
        active = active[~done]
        if not len(active):
            break
    return found


def top_matches(vectors: DataFrame, is_query: Column, k: int, vec_id: str = "vec_id",
                embedding: str = "embedding", scale: int = 256) -> DataFrame:
    """Rows (query_id, rank, vec_id, score): each query's k best other vectors.

    Components become floor(scale * x). Ties go to the smaller id. Vectors that are null, or
    hold a null or non-finite component, and rows without an id take no part. Of rows that share
    an id, the smallest vector stands for all. Vectors of different lengths are not compared.
    Scores must fit a long.
    """
    ship_package(vectors.sparkSession)
    finite = F.forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = vectors.filter(F.col(vec_id).isNotNull() & F.col(embedding).isNotNull() & finite) \
        .select(F.col(vec_id).cast("long").alias("id"), is_query.alias("asks"), F.transform(
            embedding, lambda x: F.floor(scale * x.cast("double"))).alias("v")) \
        .groupBy("id").agg(F.min("v").alias("v"), F.max("asks").alias("asks")) \
        .withColumn("width", F.size("v")).filter("width > 0")
    n, asking = usable.agg(F.count("*"), F.count_if("asks")).first()
    query_blocks, blocks = -(-asking // QUERY_BLOCK) or 1, -(-n // CANDIDATE_BLOCK) or 1
    deal = F.xxhash64("id")

    def each(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))

    asked = usable.filter("asks").select(
        "width", F.pmod(deal, F.lit(query_blocks)).alias("a"),
        each(blocks).alias("b"), "id", "v")
    offered = usable.select(
        "width", each(query_blocks).alias("a"),
        F.pmod(deal, F.lit(blocks)).alias("b"), "id", "v")

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        def matrix(table: pa.Table) -> np.ndarray:
            values = table["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
            return values.reshape(table.num_rows, -1)
        rows = [] if not left.num_rows or not right.num_rows else best_in_block(
            left["id"].to_numpy(), matrix(left), right["id"].to_numpy(), matrix(right), k)
        return pa.table({name: pa.array([row[i] for row in rows], pa.int64())
                         for i, name in enumerate(("query_id", "vec_id", "score"))})

    cell = ("width", "a", "b")
    found = asked.groupBy(*cell).cogroup(offered.groupBy(*cell)).applyInArrow(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
