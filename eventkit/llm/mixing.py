"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a budget of words. A budget that covers the whole source one or more times
takes complete epochs first. What remains is filled with a weighted sample: each document draws
an exponential key divided by its quality weight, and the documents with the smallest keys are
taken as long as their sizes fit. Documents that are large against the target are settled first,
and small ones then fill what is left, so a large one that does not fit ends no selection. The
last document is the one nearest to what is then missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventkit.llm.common import WORD, saved
from eventkit.operators.prefix import running_aggregate

SOURCE_WEIGHTS = (5, 2, 1)
#: Words in the mix over words in the corpus, and the most often that a source may repeat.
TOTAL_SHARE = 1.5
MAX_EPOCHS = 2
SEED = 17
#: Documents of more than this share of their source's target count as large.
LARGE = 0.005
#: Slices of the key range in which a source's running sums are worked out.
SLICES = 4096


def quality_weight(text: str) -> Column:
    """From 0.1 to 1: the fewer of a text's characters are mark-up symbols, the higher."""
    symbols = F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))
    return F.coalesce(F.greatest(F.lit(0.1), 1 - 5 * F.try_divide(symbols, F.length(text))),
                      F.lit(1.0))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS,
                   total_share: float = TOTAL_SHARE) -> DataFrame:
    """Words to take from each source, from one row (source, source_size) per source.

    Sources in name order, null last, get the weights in turn. A target stops at MAX_EPOCHS
    times the source, and the excess goes to the others by weight: the sources fill up in the
    order of what they can hold per unit of weight, and all that never fill share one level.
    """
    everywhere = Window.partitionBy()
    filling = everywhere.orderBy("_room", "_place")
    placed = sizes.withColumn("_place", F.row_number().over(
        everywhere.orderBy(F.col("source").asc_nulls_last())))
    roomy = placed.withColumn("_weight", F.get(F.array(*map(F.lit, weights)),
                                               (F.col("_place") - 1) % len(weights))) \
        .withColumn("_most", F.col("source_size") * F.lit(float(MAX_EPOCHS))) \
        .withColumn("_room", F.col("_most") / F.col("_weight"))
    left = (total_share * F.sum("source_size").over(everywhere)
            - F.coalesce(F.sum("_most").over(filling.rowsBetween(Window.unboundedPreceding, -1)),
                         F.lit(0.0)))
    levels = roomy.withColumn("_level", left / F.sum("_weight").over(
        filling.rowsBetween(0, Window.unboundedFollowing)))
    level = F.max(F.when(F.col("_room") > F.col("_level"), F.col("_level"))).over(everywhere)
    return levels.withColumn("target", F.least("_most", level * F.col("_weight"))) \
        .select("source", "source_size", "target", F.col("_place").alias("place"))


def _large_documents(summed: DataFrame, large: Column) -> DataFrame:
    """Per source: `large_words` in the large documents taken, and which of them were `added`.

    Those whose running sum fits are taken. If all small documents together cannot fill what is
    left, the next large ones that fit are added. Large documents are few: their number is bounded
    by the source's size over its target, however many documents there are.
    """
    within = F.col("upto") <= F.col("rest")
    sources = summed.groupBy("place").agg(
        F.first("rest").alias("rest"), F.first("target").alias("target"),
        F.coalesce(F.sum(F.when(~large, F.col("size"))), F.lit(0)).alias("small_words"),
        F.coalesce(F.sum(F.when(large & within, F.col("size"))), F.lit(0)).alias("words"),
        F.sort_array(F.collect_list(F.when(large & ~within, F.struct("upto", "size")))).alias("others"))

    def add(done: Column, doc: Column) -> Column:
        short = F.col("rest") - done["words"] - F.col("small_words") > LARGE * F.col("target")
        return F.when(short & (done["words"] + doc["size"] <= F.col("rest")), F.struct(
            (done["words"] + doc["size"]).alias("words"),
            F.concat(done["added"], F.array(doc["upto"])).alias("added"))).otherwise(done)
    none = F.struct(F.col("words"), F.array().cast("array<bigint>").alias("added"))
    return sources.select("place", F.aggregate("others", none, add).alias("done")) \
        .select("place", F.col("done.words").alias("large_words"), "done.added")


def mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
        weight: Column | None = None, seed: int = SEED) -> DataFrame:
    """How often the mix takes each row of `docs`.

    Per row: doc_id, size (words), source_size, target (of the source), copies, and taken
    (words, repeats counted). The same rows give the same mix in every run. Null texts have
    size 0; null sources form a source of their own. Repeated rows are taken or left each.
    """
    weight = quality_weight(text) if weight is None else weight
    uniform = (F.shiftrightunsigned(F.xxhash64(F.col(doc_id), F.lit(seed)), 11) + 0.5) / 2.0 ** 53
    sized = saved(docs.select(
        F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        (-F.log(uniform) / weight).alias("key")), "sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    targets = saved(targets.withColumn("epochs", F.least(F.lit(MAX_EPOCHS), F.coalesce(F.floor(
        F.try_divide("target", "source_size")), F.lit(0))))
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
        .withColumnRenamed("source", "group"), "targets")
    grouped = sized.join(targets, F.col("source").eqNullSafe(F.col("group"))).drop("source", "group")
    large = F.col("size") > LARGE * F.col("target")
    summed = saved(running_aggregate(
        grouped, ["place"], ["key", "doc_id", "size"],
        F.floor(SLICES * (1 - F.exp(-F.col("key")))),
        sums={"upto": F.col("size"), "small_upto": F.when(large, 0).otherwise(F.col("size"))}), "sums")
    settled = summed.join(saved(_large_documents(summed, large), "large"), "place")
    fits = F.when(large, (F.col("upto") <= F.col("rest")) | F.array_contains("added", F.col("upto"))) \
        .otherwise(F.col("small_upto") <= F.col("rest") - F.col("large_words"))
    summed = settled.withColumn("fits", fits)
    fits = F.col("fits")
    # A row per source: written, so that its size is known and the join need not shuffle documents.
    gaps = saved(summed.groupBy("place").agg(
        (F.first("rest") - F.coalesce(F.sum(F.when(fits, F.col("size"))), F.lit(0)))
        .alias("gap")), "gaps")
    # Running sums of documents with words differ within a source, so they name a document.
    nearest = saved(summed.filter(~fits & (F.col("size") > 0)).join(gaps, "place") \
        .withColumn("miss", F.abs(F.col("size") - F.col("gap"))) \
        .filter((F.col("miss") < F.col("gap")) & (F.col("epochs") < MAX_EPOCHS)) \
        .groupBy("place").agg(F.min(F.struct("miss", "upto"))["upto"].alias("last")), "nearest")
    copies = (F.col("epochs") + F.when(fits & (F.col("rest") > 0), 1)
              .when((F.col("upto") == F.col("last")) & (F.col("size") > 0), 1).otherwise(0))
    return summed.join(nearest, "place", "left").withColumn("copies", copies.cast("int")).select(
        "doc_id", "size", "source_size", "target", "copies",
        (F.col("copies") * F.col("size")).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """`docs` as the mix takes them: a row for every copy, none for documents left out.

    Rows that share an id are taken as often as the one of them taken most.
    """
    copies = mix(docs, doc_id, **options).groupBy(F.col("doc_id").alias("id")).agg(
        F.max("copies").alias("copies")).filter("copies > 0")
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return whole.join(copies, F.col("row")[doc_id].eqNullSafe(F.col("id"))) \
        .select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
