"""From raw documents to token ids: rules, de-duplication, mixing and encoding.

Each stage is a function of (spark, docs, data_dir). Its result is written and read again before
the next stage starts, so a lost executor costs no more than a stage's own work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkit.llm import bpe, mixing, near_duplicates, quality_rules, repeated_lines
from eventkit.llm.common import read, saved
from eventkit.llm.queries import RANKS


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the rules of their language and source."""
    return quality_rules.keep_good(docs)


def new_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages seen before; those with nothing left are dropped."""
    cleaned = repeated_lines.drop_repeated_lines(docs)
    emptied = (F.col("n_removed") > 0) & ~F.col("text").rlike(r"\S")
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cleaned.filter(F.coalesce(~emptied, F.lit(True))).select(*[
        F.when(F.col("n_removed") > 0, new[c]).otherwise(F.col("row")[c]).alias(c) if c in new
        else F.col("row")[c].alias(c) for c in docs.columns])


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs)


def encoded_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text, and the text that they decode to."""
    ranks = bpe.read_ranks(RANKS)
    decoded = bpe.decode_documents(bpe.encode_documents(docs, ranks), ranks)
    return decoded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"),
                          F.decode("content", "UTF-8").alias("text"))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", new_lines),
    ("near duplicates", distinct_documents),
    ("source mix", mixed_sources),
    ("token ids", encoded_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
