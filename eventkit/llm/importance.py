"""Selecting documents that resemble a target by importance resampling.

Two generative models give the chance of a document's hashed one- and two-token sequences: one of
the target text and one of the whole corpus. The log of their ratio is the document's weight. To
sample without replacement by weight, Gumbel noise is added and the largest sums are taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventkit.llm import tokens
from eventkit.llm.common import map_rows, saved
from eventkit.operators.prefix import running_aggregate

SLOT_BITS = 13
#: Labelled documents that the target model is fitted on at most.
TARGET_SAMPLE = 20_000
SEED = 29
#: Slices of the key range in which documents are ranked.
SLICES = 4096
_SAME = np.uint64(0x2545F4914F6CDD1D)


def ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the one- and two-token sequences of each text, and each one's text.

    A token that repeats the one before it counts as a token of its own kind, so that the models
    can tell runs of one word from prose.
    """
    found = tokens.tokenize(texts)
    same_text = found.text[1:] == found.text[:-1]
    words = found.hashes.copy()
    words[1:][same_text & (found.hashes[1:] == found.hashes[:-1])] = _SAME
    pairs = (words[:-1] * np.uint64(0x100000001B3) + words[1:])[same_text]
    return (tokens.slots(np.concatenate([words, pairs]), SLOT_BITS),
            np.concatenate([found.text, found.text[1:][same_text]]))


def _model(docs: DataFrame, text: str) -> np.ndarray:
    """Log shares of all n-gram slots in the texts, counted by task and then added up."""
    def count(batches: Iterator[dict]) -> Iterator[dict]:
        total = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            for _, texts in tokens.chunks(batch["text"]):
                total += np.bincount(ngrams(texts)[0], minlength=len(total))
        yield {"slot": np.flatnonzero(total), "count": total[total > 0]}

    counts = map_rows(docs, {"text": F.col(text)}, count, "slot long, count long") \
        .groupBy("slot").agg(F.sum("count").alias("count")).collect()  # a row per slot at most
    shares = np.ones(1 << SLOT_BITS)
    for row in counts:
        shares[row["slot"]] += row["count"]
    return np.log(shares / shares.sum())


def importance_weights(docs: DataFrame, target: DataFrame, doc_id: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """Per row of `docs`: doc_id and log_weight, the log ratio of the target model to that of all
    texts. Null and empty texts weigh 0."""
    ratio = docs.sparkSession.sparkContext.broadcast(
        (_model(target, text) - _model(docs, text)))

    def rows(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            weights: list[float] = []
            for _, texts in tokens.chunks(batch["text"]):
                slots, owner = ngrams(texts)
                weights += np.bincount(owner, ratio.value[slots], len(texts)).tolist()
            yield {"doc_id": batch["doc_id"], "log_weight": weights}

    return map_rows(docs, {"doc_id": F.col(doc_id), "text": F.col(text)}, rows,
                    "doc_id long, log_weight double")


def resample(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
             seed: int = SEED) -> DataFrame:
    """Per row of `docs`: doc_id, log_weight, rank in the sample's order, and kept.

    `labels` holds doc_id and quality (0 or 1). Documents of quality 1 are the target, and their
    share among the labels is the share of `docs` that is kept. Null labels are passed over, and
    of several labels the lower counts. Without labels everything is kept. Equal keys are ranked
    by id. The same rows give the same sample in every run.
    """
    known = labels.filter("quality is not null").groupBy("doc_id").agg(
        F.min("quality").alias("quality"))
    good = known.filter("quality = 1")
    share = known.agg(F.avg("quality")).first()[0]
    chosen = good.orderBy(F.xxhash64("doc_id")).limit(TARGET_SAMPLE) \
        .select(F.col("doc_id").alias("target_id"))
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    target = texts.join(F.broadcast(chosen), F.col("id") == F.col("target_id"), "left_semi")
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / 2.0 ** 53
    keyed = saved(importance_weights(texts, target, "id", "text")
                  .withColumn("key", F.col("log_weight") - F.log(-F.log(uniform))), "weights")
    # Slices of a squashed key are fine where most keys lie and coarse far away.
    slices = F.floor(SLICES * (0.5 - F.atan(F.col("key") / 50) / np.pi))
    ranked = running_aggregate(keyed.withColumn("all", F.lit(0)).withColumn("order", -F.col("key")),
                               ["all"], ["order", "doc_id"], slices, sums={"rank": F.lit(1)})
    size = keyed.count() * (1.0 if share is None else share)
    return ranked.select("doc_id", "log_weight", "rank", (F.col("rank") <= F.round(F.lit(size)))
                         .alias("kept"))
