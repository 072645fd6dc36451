"""Quality rules whose thresholds follow the data of each language and source.

Every document is described by a few counts over its whole text. For each share derived from
them, a quantile sketch per language and source gives the middle half of the documents, and a
document far outside it is rejected. A sketch counts values in buckets whose ends grow by a fixed
factor. Counts merge by adding, so the same documents give the same thresholds in whatever order
they come. The quartiles of a source are averaged with those of its whole language: the more
documents a source has, the more its own count.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventkit.llm.common import WORD, saved

SYMBOLS = "#*$%&|<>"
#: Fewer words, or a larger percentage of words in repeated windows, fail in any source.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Shares that are judged, with the least distance from the middle half that counts as far.
SHARES = {"symbol_share": 0.05, "repeat_share": 0.25, "line_share": 0.4, "word_length": 2.0}
#: A document is far outside at this many widths of the middle half beyond its end.
REACH = 4.0
#: In a group of so many documents, its own quartiles count as much as its language's.
EVEN_GROUP = 50
#: A bucket's upper end is so many times its lower one; values below the least one count as 0.
BUCKET_GROWTH = 1.02
LEAST_VALUE = 1e-9


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` as a column `row`, with the counts over each whole text as further columns."""
    # Each step reads the arrays of the one before, so a text is split only once.
    split = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    ).select("row", "text", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"),
             F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)).alias("lines"))
    counts = ["row", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines"]
    counted = split.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long")
        .alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"))
    # The last two windows lack words and hash to null.
    paired = counted.select(*counts, "hashes", F.zip_with(
        "hashes", F.slice("hashes", 2, F.greatest(F.size("hashes"), F.lit(1))),
        lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b))).alias("pairs"))
    windows = paired.select(*counts, F.filter(F.zip_with(
        "pairs", F.slice("hashes", 3, F.greatest(F.size("hashes"), F.lit(1))),
        lambda ab, c: F.when(c.isNotNull(), F.xxhash64(ab, c))), lambda h: h.isNotNull())
        .alias("windows"))
    # Where some window repeats, the windows in hash order have equal neighbours.
    ordered = windows.select(*counts, F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(F.transform(
            "windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).alias("ordered"))
    repeats = ordered.select(*counts, F.sort_array(F.array_distinct(F.flatten(F.zip_with(
        "ordered", F.slice("ordered", 2, F.size("ordered")),
        lambda a, b: F.when(F.coalesce(a["h"] == b["h"], F.lit(False)), F.array(a["i"], b["i"]))
        .otherwise(F.array().cast("array<int>")))))).alias("starts"))
    # Each start covers its word and up to two more, as far as the next start.
    covered = F.aggregate(
        F.zip_with("starts", F.slice("starts", 2, F.size("starts")),
                   lambda i, after: F.least(F.lit(3), F.coalesce(after - i, F.lit(3)))),
        F.lit(0), lambda total, n: total + n)
    return repeats.select(*counts, F.coalesce(covered, F.lit(0)).cast("long")
                          .alias("n_repeat_words"))


def _shares() -> dict[str, Column]:
    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0)).cast("double")
    return {"symbol_share": share("n_symbols", "word_chars"),
            "repeat_share": share("n_repeat_words", "n_words"),
            "line_share": share("n_dup_lines", "n_lines"),
            "word_length": share("word_chars", "n_words")}


def _bucket(value: Column) -> Column:
    """The sketch's bucket of a share; bucket -1 stands for 0."""
    return F.when(value < LEAST_VALUE, -1).otherwise(
        F.floor(F.log(value / LEAST_VALUE) / math.log(BUCKET_GROWTH))).cast("int")


def _quartiles(sketch: DataFrame, groups: list[str]) -> DataFrame:
    """Rows (groups, name, low, high): the values a quarter and three quarters up each sketch."""
    whole = Window.partitionBy(*groups, "name")
    up_to = F.sum("n").over(whole.orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0))
    middle = LEAST_VALUE * F.pow(F.lit(BUCKET_GROWTH), F.col("bucket") + 0.5)
    value = F.when(F.col("bucket") < 0, 0.0).otherwise(middle)
    placed = sketch.select(*groups, "name", value.alias("value"), up_to.alias("up_to"),
                           F.sum("n").over(whole).alias("total"))
    return placed.groupBy(*groups, "name").agg(*[
        F.min(F.when(F.col("up_to") >= share * F.col("total"), F.col("value"))).alias(end)
        for end, share in (("low", 0.25), ("high", 0.75))], F.max("total").alias("total"))


def thresholds(counts: DataFrame, even_group: int = EVEN_GROUP, reach: float = REACH) -> DataFrame:
    """Lower and upper limits of every share per (lang, source), from merged sketches."""
    values = F.array(*[F.struct(F.lit(name).alias("name"), _bucket(value).alias("bucket"))
                       for name, value in _shares().items()])
    sketches = counts.filter(~failed()).select("lang", "source", F.explode(values).alias("v")) \
        .groupBy("lang", "source", "v.name", "v.bucket").agg(F.count("*").alias("n"))
    languages = sketches.groupBy("lang", "name", "bucket").agg(F.sum("n").alias("n"))
    whole = _quartiles(languages, ["lang"]).select(
        F.col("lang").alias("whole_lang"), F.col("name").alias("whole_name"),
        F.col("low").alias("whole_low"), F.col("high").alias("whole_high"))
    both = _quartiles(sketches, ["lang", "source"]).join(
        whole, F.col("lang").eqNullSafe(F.col("whole_lang")) & (F.col("name") == F.col("whole_name")))
    own = F.col("total") / (F.col("total") + even_group)
    low, high = (own * F.col(end) + (1 - own) * F.col(f"whole_{end}") for end in ("low", "high"))
    least = F.create_map(*[F.lit(x) for pair in SHARES.items() for x in pair])[F.col("name")]
    distance = F.greatest(reach * (high - low), least)
    limits = both.select("lang", "source", "name", (low - distance).alias("low"),
                         (high + distance).alias("high"))
    return limits.groupBy(F.col("lang").alias("group_lang"), F.col("source").alias("group_source")).agg(*[
        F.max(F.when(F.col("name") == name, F.col(end))).alias(f"{name}_{end}")
        for name in SHARES for end in ("low", "high")])


def failed() -> Column:
    """Whether a document fails the rules that hold for every source."""
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))


def judged(counts: DataFrame, limits: DataFrame) -> DataFrame:
    """`counts` with `base_failed` (the fixed rules) and `kept` (these and the thresholds)."""
    joined = counts.join(limits, F.col("lang").eqNullSafe(F.col("group_lang"))
                         & F.col("source").eqNullSafe(F.col("group_source")), "left")
    inside = F.lit(True)
    for name, value in _shares().items():
        inside = inside & value.between(F.col(f"{name}_low"), F.col(f"{name}_high"))
    return joined.select(*counts.columns, failed().alias("base_failed"),
                         (~failed() & F.coalesce(inside, F.lit(True))).alias("kept"))


def _with_groups(docs: DataFrame, text: str, lang: str, source: str) -> DataFrame:
    return measured(docs, text).withColumns({"lang": F.col("row")[lang].cast("string"),
                                             "source": F.col("row")[source].cast("string")})


def quality_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   lang: str = "lang", source: str = "source") -> DataFrame:
    """Counts and verdict per row of `docs`; repeated rows are judged each.

    A null text has no words and fails. Null languages and sources form groups of their own.
    """
    narrow = docs.select(*[F.col(f"`{c}`") for c in dict.fromkeys((doc_id, text, lang, source))])
    counts = _with_groups(narrow, text, lang, source)
    counts = saved(counts.select(F.col("row")[doc_id].alias("doc_id"), "lang", "source",
                                 *[c for c in counts.columns if c not in ("row", "lang", "source")]),
                   "quality")
    return judged(counts, thresholds(counts)).drop("lang", "source")


def keep_good(docs: DataFrame, text: str = "text", lang: str = "lang",
              source: str = "source") -> DataFrame:
    """The rows of `docs` that pass, with all their columns.

    The rows are written once with their counts. Thresholds and verdicts read them from there, so
    no text is split twice and none is shuffled.
    """
    counts = saved(_with_groups(docs, text, lang, source), "measured")
    return judged(counts, thresholds(counts)).filter("kept").select("row.*")
