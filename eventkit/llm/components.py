"""Connected components of a graph that is too large for one machine.

Large-star links every larger neighbour of a node to the node's smallest neighbour; small-star
links every smaller neighbour, and the node, to the smallest. The two alternate until nothing
changes. Then each component is a star around its smallest node. The smallest neighbour is found
by aggregation, so a node with very many neighbours is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventkit.llm.common import saved


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("a").alias("node"), F.col("b").alias("other")) \
        .union(edges.select("b", "a"))
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return both.filter("other > node").join(least, "node") \
        .select(F.col("other").alias("a"), F.least("node", "least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return edges.join(least, "a").filter("b > least").select(F.col("b").alias("a"), "least") \
        .union(least).toDF("a", "b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Rows (id, component) for every node of `edges`, two columns of ids.

    The component is its smallest id. Edges may repeat, point either way or join a node to
    itself; edges with a null end are passed over.
    """
    one, other = (F.col(f"`{name}`") for name in edges.columns)
    loops = edges.filter(one == other).select(one.alias("id"), one.alias("component"))
    links = saved(edges.select(F.greatest(one, other).alias("a"), F.least(one, other).alias("b"))
                  .filter(one.isNotNull() & other.isNotNull() & (one != other)).distinct(), "links")
    state = None
    while (now := links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) != state:
        state = now
        links = saved(_small_star(_large_star(links)), "links")
    found = links.select("a", "b").union(links.select("b", "b")).toDF("id", "component")
    return found.union(loops).groupBy("id").agg(F.min("component").alias("component"))
