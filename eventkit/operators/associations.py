"""Items that occur together in groups, such as products in baskets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Items of one group that a task pairs with each other at most, give or take the hash's spread.
BLOCK = 500


def item_associations(items: DataFrame, group: Sequence[str], item: str, min_groups: int = 3,
                      min_share: float = 1e-4, block: int = BLOCK) -> DataFrame:
    """Ordered pairs of different items that share at least `min_groups` groups and `min_share` of all.

    `items` has a row for each item of each group, without repeats; it is read several times, so pass a
    written table. Returns item, other, both (groups with both), confidence (share of the item's groups
    that have the other) and lift (confidence over the other's share of all groups).

    Items in too few groups are left out before pairs are formed. The items of a large group are dealt
    into blocks, and each pair of blocks is a join key of its own, so no task pairs a whole large group.
    """
    group = list(group)
    total = items.select(*group).distinct().count()
    needed = max(min_groups, min_share * total)
    counts = items.groupBy(F.col(item).alias("item")).agg(F.count("*").alias("n")).where(F.col("n") >= needed)
    common = items.select(*group, F.col(item).alias("item")).join(counts.select("item"), "item")
    sizes = common.groupBy(*group).agg(F.ceil(F.count("*") / block).alias("blocks"))
    dealt = common.join(sizes, group).withColumn("own", F.pmod(F.xxhash64("item"), "blocks"))
    every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    left = dealt.select(*group, "item", F.col("own").alias("a"), every.alias("b"))
    right = dealt.select(*group, F.col("item").alias("other"), every.alias("a"), F.col("own").alias("b"))
    pairs = left.join(right, [*group, "a", "b"]).where(F.col("item") < F.col("other")) \
        .groupBy("item", "other").agg(F.count("*").alias("both")).where(F.col("both") >= needed)
    ways = pairs.select("both", F.inline(F.array(
        F.struct("item", "other"), F.struct(F.col("other").alias("item"), F.col("item").alias("other")))))
    return ways.join(counts, "item") \
        .join(counts.select(F.col("item").alias("other"), F.col("n").alias("n_other")), "other") \
        .select("item", "other", "both", (F.col("both") / F.col("n")).alias("confidence"),
                (F.col("both") * F.lit(float(total)) / (F.col("n").cast("double") * F.col("n_other")))
                .alias("lift"))
