"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkit.llm import (bpe, importance, language, licenses, mixing, near_duplicates, pieces,
                          quality_rules, repeated_lines, topk, toxicity)
from eventkit.llm.common import fold, read

RANKS = "byte_bpe_multi_50k.tiktoken"
PIECES = "piece_bpe_32k.model"


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """License wording in every document: where phrases stand, and all labels found."""
    found = licenses.scan_licenses(read(spark, data_dir, "documents"))
    return found.withColumnsRenamed({"n_phrases": "n_base", "phrase_labels": "base_labels"})


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the decoded bytes."""
    ranks = bpe.read_ranks(RANKS)
    encoded = bpe.encode_documents(read(spark, data_dir, "documents"), ranks)
    decoded = bpe.decode_documents(encoded, ranks)
    ids = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
                          F.sha2("content", 256).alias("decoded_sha256"))


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece counts of every document, with digests of its ids and of the decoded text.

    For their digest, ids are written as unsigned 32-bit integers, lowest byte first.
    """
    model = pieces.read_model(PIECES)
    decoded = pieces.decode_documents(
        pieces.encode_documents(read(spark, data_dir, "documents"), model), model)

    def turned(number: Column) -> Column:
        i = number.cast("long")
        return F.lpad(F.hex(F.shiftleft(i.bitwiseAND(0xFF), 24) + F.shiftleft(i.bitwiseAND(0xFF00), 8)
                            + F.shiftright(i, 8).bitwiseAND(0xFF00) + F.shiftright(i, 24)), 8, "0")

    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.unhex(F.array_join(F.transform("ids", turned), "")), 256)
                          .alias("ids_sha256"),
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts over every document's text and whether it passes its source's thresholds."""
    return quality_rules.quality_report(read(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches by inner product for every fiftieth vector."""
    return topk.top_matches(read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def repeated_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document has already."""
    cleaned = repeated_lines.drop_repeated_lines(read(spark, data_dir, "documents"))
    return cleaned.select("row.doc_id", "n_lines", "n_removed", "text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from every document."""
    return mixing.mix(read(spark, data_dir, "documents"))


def near_duplicates_grouped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of word pairs are at least 80 percent alike."""
    return near_duplicates.near_duplicate_groups(read(spark, data_dir, "documents"), words=2)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a quarter of the documents is never learned from."""
    docs, held_out = read(spark, data_dir, "documents"), fold("doc_id", 4) == 2
    found = language.identify_languages(docs, ~held_out)
    return found.withColumn("held_out", held_out)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is; a fifth of the labels is never learned from."""
    held_out = fold("doc_id", 5) == 0
    found = toxicity.score_toxicity(read(spark, data_dir, "documents"),
                                    read(spark, data_dir, "labels").filter(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "score",
                        (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def resampled_by_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's likeness to those labelled good, and whether the sample keeps it."""
    return importance.resample(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
