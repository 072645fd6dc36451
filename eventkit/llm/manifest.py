"""A Merkle manifest of a table: one digest that vouches for every row.

Rows are the leaves of a binary hash tree for each group, in order; the groups' roots are the
leaves of one more tree. A tree is stored in blocks. A block is an aligned subtree of
BLOCK_LEVELS levels above its lowest one, and the roots of a level's blocks are the lowest nodes
of the next level's blocks, so a tree of any size takes a few passes over ever fewer nodes. Inside
a block, nodes stand in van Emde Boas order: the subtree is cut at half its height, the upper part
comes first, then the lower parts one after the other, each laid out the same way. Nodes that a
path from a leaf to the root visits lie close together whatever the size of a disk or cache block.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventkit.llm.common import map_rows, saved

#: A full block has 2 ** BLOCK_LEVELS lowest nodes.
BLOCK_LEVELS = 8
DIGEST_BYTES = 32


def row_digest(values: list[Column]) -> Column:
    """SHA-256 of a row's values, each written as its length in bytes, a colon and the value."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text),
                                        F.lit("-")) for text in texts]).cast("binary"), 256)


def digest_of(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@functools.lru_cache(maxsize=64)
def places(levels: int) -> tuple[np.ndarray, ...]:
    """For each depth of a subtree, where its nodes stand in van Emde Boas order."""
    if levels == 1:
        return (np.zeros(1, np.int64),)
    upper, lower = places(levels // 2), places(levels - levels // 2)
    upper_nodes, lower_nodes = 2 ** len(upper) - 1, 2 ** len(lower) - 1
    starts = upper_nodes + lower_nodes * np.arange(2 ** len(upper))
    return upper + tuple((starts[:, None] + at).ravel() for at in lower)


def stored_block(digests: list[str], levels: int) -> bytes:
    """The subtree over `digests`, its lowest nodes. The last of an odd number is hashed alone."""
    nodes = np.zeros((2 ** levels - 1, DIGEST_BYTES), np.uint8)
    for at in reversed(places(levels)):
        nodes[at[:len(digests)]] = np.frombuffer(bytes.fromhex("".join(digests)), np.uint8) \
            .reshape(-1, DIGEST_BYTES)
        digests = [digest_of("".join(digests[i:i + 2])) for i in range(0, len(digests), 2)]
    return nodes.tobytes()


def steps_up(nodes: bytes, size: int, index: int) -> list[str]:
    """The way from a lowest node to the block's root: `<` or `>` and the sibling's digest for a
    sibling on the left or right, or nothing where the node is hashed alone."""
    steps = []
    for at in reversed(places((len(nodes) // DIGEST_BYTES).bit_length())[1:]):
        sibling = index ^ 1
        start = int(at[sibling]) * DIGEST_BYTES
        steps.append("<>"[sibling > index] + nodes[start:start + DIGEST_BYTES].hex()
                     if sibling < size else "")
        index, size = index // 2, (size + 1) // 2
    return steps


def followed(digest: str, steps: list[str]) -> str:
    """The root that a leaf's digest leads to."""
    for step in steps:
        digest = digest_of(step[1:] + digest if step[:1] == "<" else digest + step[1:])
    return digest


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """`rows` with `at`, a row's place in its tree from 0, and `total`, the rows of its tree.

    Rows are sorted over all partitions. What is counted per tree and partition places them, so
    a tree that holds most rows is never in one task.
    """
    part = F.shiftright("line", 33)
    ordered = saved(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                    .withColumn("line", F.monotonically_increasing_id()), "ordered")
    whole = Window.partitionBy("tree")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = ordered.groupBy("tree", part.alias("part")).agg(F.min("line").alias("first"),
                                                           F.count("*").alias("n")) \
        .select("tree", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
                "first", F.sum("n").over(whole).alias("total"))
    return ordered.withColumn("part", part).join(runs, ["tree", "part"]).select(
        *rows.columns, (F.col("line") - F.col("first") + F.col("before")).alias("at"), "total")


def _grouped(nodes: DataFrame, columns: list[str], block_levels: int) -> DataFrame:
    """One row per block, with the block's nodes in order as one array per column."""
    items = F.sort_array(F.collect_list(F.struct("at", *columns)))
    blocks = nodes.groupBy("tree", F.shiftright("at", block_levels).alias("block"), "total") \
        .agg(items.alias("items"))
    return blocks.select("tree", "block", "total", *[F.col(f"items.{c}").alias(c) for c in columns])


def stored_levels(groups: DataFrame, block_levels: int = BLOCK_LEVELS) -> list[DataFrame]:
    """The blocks of all trees, lowest level first: tree, block, total, size, nodes, root.

    `groups` has the lowest level's nodes by block. `total` counts a tree's nodes at the lowest
    level of its blocks; a tree ends with the level at which these fit into one block.
    """
    full = 2 ** block_levels

    def rows(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            nodes = [stored_block(digests, 1 + (min(total, full) - 1).bit_length())
                     for digests, total in zip(batch["digest"], batch["total"])]
            yield {**batch, "nodes": nodes, "size": [len(d) for d in batch["digest"]],
                   "root": [n[:DIGEST_BYTES].hex() for n in nodes]}

    levels = []
    while True:
        columns = {c: F.col(c) for c in ("tree", "block", "total", "digest")}
        levels.append(saved(map_rows(groups, columns, rows, "tree string, block long, total long, "
                                     "size int, nodes binary, root string"), "manifest"))
        nodes = levels[-1].filter(F.col("total") > full).select(
            "tree", F.col("block").alias("at"), F.col("root").alias("digest"),
            F.ceil(F.col("total") / full).alias("total"))
        if nodes.isEmpty():
            return levels
        groups = _grouped(nodes, ["digest"], block_levels)


def tree_roots(levels: list[DataFrame], block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Rows (tree, digest) with the root of every tree."""
    tops = [level.filter(F.col("total") <= 2 ** block_levels) for level in levels]
    return functools.reduce(DataFrame.union, tops).select("tree", F.col("root").alias("digest"))


def _ways_from_nodes(blocks: DataFrame, ways: DataFrame, block_levels: int) -> DataFrame:
    """Rows (tree, at, way) for the lowest nodes of `blocks`, given the ways of their roots."""
    def rows(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            found = [(tree, (block << block_levels) + i, steps_up(nodes, size, i) + way)
                     for tree, block, size, nodes, way in zip(*(batch[c] for c in columns))
                     for i in range(size)]
            yield dict(zip(("tree", "at", "way"), zip(*found))) if found else \
                {"tree": [], "at": [], "way": []}

    columns = ("tree", "block", "size", "nodes", "way")
    return map_rows(blocks.join(ways, ["tree", "block"]), {c: F.col(c) for c in columns}, rows,
                    "tree string, at long, way array<string>")


def _ways_from_blocks(levels: list[DataFrame], above: DataFrame, block_levels: int) -> DataFrame:
    """Rows (tree, block, way): from the roots of the lowest blocks up through their trees and
    on along `above`, the ways (tree, way) that begin at the trees' roots."""
    ways = None
    for level, higher in zip(reversed(levels), [None, *reversed(levels)]):
        tops = level.filter(F.col("total") <= 2 ** block_levels).select("tree", "block") \
            .join(above, "tree")
        if higher is not None:
            tops = tops.union(_ways_from_nodes(higher, ways, block_levels))
        ways = tops.select("tree", "block", "way")
    return ways


def checked_rows(docs: DataFrame, values: dict[str, Column], tree: str = "lang",
                 found: dict[str, Column] | None = None, doc_id: str = "doc_id",
                 block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Build the manifest of `docs` and check every row, as found now, against its root.

    A leaf is the digest of `values`. Leaves with an equal `tree` column form a tree, in order of
    doc_id; null is a tree of its own and comes first. `found` replaces values by what a copy of
    the table holds. Each row is then proved from the digest of its found values and the siblings
    on its way to the root.

    One row per row of `docs`: doc_id, leaf, subroot (of its tree), root, proof_sha256 (digest of
    all siblings on the way), folded_root (where the way leads) and verified (whether that is the
    root). Null ids come first; rows with equal ids are in order of their digests. A table without
    rows has no root and gives no rows.
    """
    name = F.col(f"`{tree}`").cast("string")
    leaves = saved(docs.select(
        F.coalesce(F.concat(F.lit("="), name), F.lit("")).alias("tree"),  # null sorts first
        F.col(f"`{doc_id}`").alias("doc_id"), row_digest(list(values.values())).alias("digest"),
        row_digest(list({**values, **(found or {})}.values())).alias("found")), "leaves")
    items = ["doc_id", "digest", "found"]
    groups = saved(_grouped(_numbered(leaves, items), items, block_levels), "leaf-blocks")
    levels = stored_levels(groups, block_levels)

    roots = tree_roots(levels, block_levels)
    numbered = saved(_numbered(roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"),
                                            "digest"), ["name"]), "roots")
    upper = stored_levels(_grouped(numbered, ["digest"], block_levels), block_levels)
    no_steps = tree_roots(upper, block_levels).select(
        "tree", F.array().cast("array<string>").alias("way"))
    from_roots = _ways_from_nodes(
        upper[0], _ways_from_blocks(upper, no_steps, block_levels), block_levels)
    named = numbered.join(from_roots, ["tree", "at"]).select(
        F.col("name").alias("tree"), "way", F.col("digest").alias("subroot"))
    ways = _ways_from_blocks(levels, named.select("tree", "way"), block_levels)

    def rows(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            out = {c: [] for c in ("tree", "doc_id", "leaf", "proof_sha256", "folded_root")}
            for k, nodes in enumerate(batch["nodes"]):
                size = len(batch["digest"][k])
                for i in range(size):
                    way = steps_up(nodes, size, i) + batch["way"][k]
                    out["proof_sha256"].append(digest_of("".join(step[1:] for step in way)))
                    out["folded_root"].append(followed(batch["found"][k][i], way))
                out["tree"] += [batch["tree"][k]] * size
                out["doc_id"] += batch["doc_id"][k]
                out["leaf"] += batch["digest"][k]
            yield out

    blocks = groups.join(levels[0].select("tree", "block", "nodes"), ["tree", "block"]) \
        .join(ways, ["tree", "block"])
    proved = map_rows(blocks, {c: F.col(c) for c in ("tree", *items, "nodes", "way")}, rows,
                      "tree string, doc_id long, leaf string, proof_sha256 string, "
                      "folded_root string")
    top = tree_roots(upper, block_levels).first()
    root = F.lit(top and top.digest).cast("string")
    return proved.join(named.select("tree", "subroot"), "tree").select(
        "doc_id", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root",
        (F.col("folded_root") == root).alias("verified"))
