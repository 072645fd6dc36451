"""Near duplicates by MinHash signatures, banding and exact confirmation.

1. A text becomes its set of word shingles. Documents with equal sets form a class, and the one
   with the smallest id stands for it.
2. Universal hash functions give each set its minima. Sets that agree in all minima of a band
   share a bucket; there every set is paired with the bucket's smallest id only.
3. Signatures verify these pairs. Sets far from their bucket's smallest id are paired among
   themselves as well, so that neighbours always end in one cluster.
4. The sets of a cluster are compared in full, in blocks of bounded size, and only real links
   are kept. Their connected components are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventkit.llm.common import map_rows, saved
from eventkit.llm.components import components

SHINGLE_WORDS = 5
PERCENT = 80
#: Two sets that are 80 percent alike miss each other in all bands once in eight million times.
BANDS = 40
BAND_MINIMA = 5
#: Shares of equal minima. If two sets are alike, the share of one with any third set is near
#: or above NEAR, or that of the other is below FAR.
NEAR = 0.25
FAR = 0.55
#: Shingles that are compared in one task.
BLOCK_SHINGLES = 2_000_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_NUMBERS = np.random.default_rng(7).integers(0, 2 ** 63, (2, BANDS * BAND_MINIMA), np.uint64)
_FACTORS, _SHIFTS = _NUMBERS[0] * np.uint64(2) + np.uint64(1), _NUMBERS[1]


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles.

    A-Z count as a-z. A text with fewer words than a shingle is one shingle; one without words
    has none.
    """
    from xxhash import xxh3_64_intdigest
    tokens = text.lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    if not len(hashes):
        return hashes
    words = min(words, len(hashes))
    out = np.zeros(len(hashes) - words + 1, np.uint64)
    for i in range(words):
        out = out * _MIX + hashes[i:len(hashes) - words + 1 + i]
    return np.unique(out)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set, as 32-bit numbers."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 512):  # keeps the products in the processor's cache
        values = shingles[at:at + 512, None] * _FACTORS
        values += _SHIFTS
        np.minimum(least, values.min(axis=0), out=least)
    return least >> np.uint64(32)


def signatures(docs: DataFrame, words: int, doc_id: str, text: str) -> DataFrame:
    """Per row: id, n_shingles, a key of the whole set, its bucket of each band, and one byte of
    every minimum."""
    def rows(batches: Iterator[dict]) -> Iterator[dict]:
        from xxhash import xxh3_128_digest
        bands = np.arange(BANDS, dtype=np.uint64)
        for batch in batches:
            out = {"id": batch["id"], "n_shingles": [], "set_key": [], "buckets": [], "marks": []}
            for content in batch["text"]:
                shingles = shingle_set(content or b"", words)
                least = minima(shingles) if len(shingles) else np.zeros(0, np.uint64)
                buckets = bands[:len(least)].copy()
                for column in least.reshape(-1, BAND_MINIMA).T:
                    buckets = (buckets + column) * _MIX
                    buckets ^= buckets >> np.uint64(29)
                out["n_shingles"].append(len(shingles))
                out["set_key"].append(xxh3_128_digest(shingles.tobytes()))
                out["buckets"].append(buckets.view(np.int64))
                out["marks"].append(least.astype(np.uint8).view(np.int8))
            yield out

    return map_rows(docs, {"id": F.col(doc_id), "text": F.col(text).cast("binary")}, rows,
                    "id long, n_shingles long, set_key binary, buckets array<long>, "
                    "marks array<byte>")


def clusters(sets: DataFrame) -> DataFrame:
    """Rows (id, component): sets that may be alike, directly or through others, share one."""
    members = sets.select("id", F.explode("buckets").alias("bucket"))
    first = members.groupBy("bucket").agg(F.min("id").alias("first"), F.max("id").alias("last")) \
        .filter("first < last").drop("last")
    paired = saved(members.join(first, "bucket").filter("id > first"), "buckets")
    marks = sets.select("id", "marks")
    equal = F.size(F.filter(F.zip_with("marks", "first_marks", lambda a, b: a == b), lambda x: x))
    verified = saved(
        paired.select("id", "first").distinct().join(marks, "id")
        .join(marks.toDF("first", "first_marks"), "first")
        .select("id", "first", (equal / F.size("marks")).alias("alike")), "verified")
    far = paired.join(verified.filter(F.col("alike") < FAR).drop("alike"), ["id", "first"])
    second = far.groupBy("bucket").agg(F.min("id").alias("second"))
    return components(
        verified.filter(F.col("alike") >= NEAR).select("id", "first")
        .union(far.join(second, "bucket").select("id", "second")).distinct())


def linked(sets: list[np.ndarray], percent: int) -> list[int]:
    """For each set the position of the first set that it reaches through links."""
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    parts = [codes[e - n:e] for e, n in zip(ends, sizes, strict=True)]
    roots, rest = list(range(len(sets))), np.arange(len(sets))
    flat, marked = codes, np.zeros(codes.max() + 1, bool)
    while len(rest):
        root, todo = rest[0], [rest[0]]
        roots[root], first = root, True
        while todo and len(rest):
            one = todo.pop()
            marked[parts[one]] = True
            offsets = np.cumsum(sizes[rest]) - sizes[rest]
            common = np.add.reduceat(marked[flat], offsets, dtype=np.int64)
            marked[parts[one]] = False
            near = (100 + percent) * common >= percent * (sizes[one] + sizes[rest])
            near[0] |= first  # the root leaves the rest in any case
            first = False
            for other in rest[near]:
                roots[other] = root
            todo += [o for o in rest[near] if o != one]
            if near.any():
                flat = flat[np.repeat(~near, sizes[rest])]
                rest = rest[~near]
    return roots


def confirmed(docs: DataFrame, cells: DataFrame, words: int, percent: int) -> DataFrame:
    """Real links (id, root) among the documents that share a cell; cells: (id, cell)."""
    def compare(cell: pa.Table) -> pa.Table:
        ids = cell["id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        texts = cell["text"]
        roots = linked([shingle_set(texts[int(i)].as_py(), words) for i in order], percent)
        return pa.table({"id": ids[order], "root": ids[order][roots]})

    texts = docs.join(cells, "id").select("cell", "id", "text")
    return texts.groupBy("cell").applyInArrow(compare, "id long, root long")


def _blocks(found: DataFrame, block: int) -> DataFrame:
    """Deal each cluster's documents into blocks of about `block` shingles."""
    sizes = found.groupBy("cluster").agg(
        F.ceil(F.sum("n_shingles") / block).alias("blocks"))
    return found.join(sizes, "cluster").withColumn("part", F.pmod(F.xxhash64("id"), "blocks"))


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT,
                          doc_id: str = "doc_id", text: str = "text",
                          block: int = BLOCK_SHINGLES) -> DataFrame:
    """Per row of `docs`: doc_id, n_shingles, component_id and kept.

    Two documents are linked if their shingle sets overlap by at least `percent` of their union.
    component_id is the smallest id reachable through links, and the document with that id is
    kept. Texts that are null or have no words are linked with nothing. Rows without an id are
    linked with nothing and kept; their component_id is null. Of rows that share an id, each is
    grouped by its own text.
    """
    sets = saved(signatures(docs, words, doc_id, text), "signatures")
    classes = saved(sets.filter("n_shingles > 0 and id is not null").groupBy("set_key")
                    .agg(F.min("id").alias("first")), "classes")
    standing = sets.join(classes.select("set_key", F.col("first").alias("id")), ["set_key", "id"])
    found = clusters(standing.select("id", "buckets", "marks"))
    found = saved(_blocks(found.withColumnRenamed("component", "cluster").join(
        sets.select("id", "n_shingles"), "id"), block), "clusters")
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("binary").alias("text")) \
        .filter(F.col("text").isNotNull())
    cell = F.xxhash64("cluster", "part", F.lit(0)).alias("cell")
    links = saved(confirmed(texts, found.select("id", cell), words, percent), "confirmed")
    groups = components(links)
    large = found.filter("blocks > 1")
    if not large.isEmpty():
        groups = components(links.union(_across_blocks(texts, large, groups, words, percent, block)))
    return sets.join(classes, "set_key", "left").join(
        groups.withColumnsRenamed({"id": "first"}), "first", "left").select(
        F.col("id").alias("doc_id"), "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("component", "first", "id"))
        .alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def _across_blocks(texts: DataFrame, large: DataFrame, groups: DataFrame, words: int,
                   percent: int, block: int) -> DataFrame:
    """Links between blocks of a cluster: all documents outside the cluster's largest group so
    far meet every other document of the cluster."""
    placed = large.join(groups, "id")
    counts = placed.groupBy("cluster", "component").count()
    largest = counts.groupBy("cluster").agg(
        F.max_by("component", F.struct("count", "component")).alias("largest"))
    outside = saved(_blocks(placed.join(largest, "cluster").filter("component != largest")
                            .select("id", "cluster", "n_shingles"), block), "outside")
    extents = large.select("cluster", F.col("blocks").alias("all_blocks")).distinct()
    rounds = outside.select("cluster", F.col("blocks").alias("outside_blocks")).distinct()

    def each(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    one = outside.join(extents, "cluster").select("id", "cluster", F.col("part").alias("a"),
                                                  each("all_blocks").alias("b"))
    other = large.join(rounds, "cluster").select("id", "cluster", each("outside_blocks").alias("a"),
                                                 F.col("part").alias("b"))
    cells = one.union(other.select("id", "cluster", "a", "b")).distinct()
    return confirmed(texts, cells.select("id", F.xxhash64("cluster", "a", "b").alias("cell")),
                     words, percent)


def without_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """`docs` with one document of each group, and all rows without an id.

    Of rows that share the id of a kept document, one stays.
    """
    kept = near_duplicate_groups(docs, doc_id=doc_id, **options).filter("kept") \
        .select(F.col("doc_id").alias("id")).filter("id is not null").distinct()
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                        F.col(doc_id).alias("id"))
    return whole.join(kept, "id").groupBy("id").agg(F.first("row").alias("row")).select("row.*") \
        .union(docs.filter(F.col(doc_id).isNull()))
