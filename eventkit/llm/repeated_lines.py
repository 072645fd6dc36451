"""Removal of passages that repeat across a corpus, by windows of up to three lines.

Every three consecutive lines form a window, and so do one or two lines of 50 words or more;
windows overlap. A window that occurs more than once anywhere keeps its first occurrence, in the
order of document id and place. A later occurrence loses its lines if the first one stands in an
earlier document. If it stands in the same document, lines that are also part of some first
occurrence stay. So the text of every line removed is still there at an earlier place. Blank lines
are passed over and go with the lines around them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventkit.llm.common import WORD

WINDOW = 3
#: Fewer lines than WINDOW form a window if they have so many words together.
MIN_WORDS = 50


def _windows(docs: DataFrame) -> DataFrame:
    """A row for each window: its document, first and last line, and a digest of its lines."""
    lines = docs.select("id", "text_key", F.filter(F.transform(
        F.split("text", "\n"), lambda line, i: F.struct(
            i.alias("i"), line.alias("line"), F.regexp_count(line, F.lit(WORD)).alias("words"))),
        lambda x: x["line"].rlike(r"\S")).alias("lines"))

    def windows(size: int) -> Column:
        def forms_window(k: Column) -> Column:
            inside = k + size <= F.size("lines")
            words = sum((F.get("lines", k + j)["words"] for j in range(size)), F.lit(0))
            return inside if size == WINDOW else inside & (words >= MIN_WORDS)
        return F.transform(
            F.filter(F.sequence(F.lit(0), F.size("lines")), forms_window), lambda k: F.struct(
                F.get("lines", k)["i"].alias("first"),
                F.get("lines", k + size - 1)["i"].alias("last"),
                F.unhex(F.md5(F.concat_ws("\n", *[F.get("lines", k + j)["line"] for j in range(size)])
                              .cast("binary"))).alias("digest")))
    return lines.select("id", "text_key", F.inline(F.concat(
        *[windows(size) for size in range(1, WINDOW + 1)])))


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (row, n_lines, n_removed, text): each row of `docs` as a struct, and its new text.

    Null texts stay null. Rows equal in id and text count as one document, so they do not remove
    each other's lines.
    """
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                        F.col(doc_id).alias("id"), F.col(text).alias("text"),
                        F.xxhash64(text).alias("text_key"))
    windows = _windows(docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"),
                                   F.xxhash64(text).alias("text_key")))
    place = F.struct("id", "text_key", "first")
    repeated = windows.groupBy("digest").agg(F.min(place).alias("origin"),
                                             F.max(place).alias("latest")) \
        .filter(~F.col("origin").eqNullSafe(F.col("latest")))
    origin = F.col("origin")
    here = origin["id"].eqNullSafe(F.col("id")) & (origin["text_key"] == F.col("text_key"))
    marked = windows.join(repeated, "digest").select(
        "id", "text_key", F.sequence("first", "last").alias("covered"),
        F.when(~here, "elsewhere").when(origin["first"] == F.col("first"), "original")
        .otherwise("again").alias("kind"))

    def covered(kind: str) -> Column:
        return F.flatten(F.collect_set(F.when(F.col("kind") == kind, F.col("covered"))))
    decided = marked.groupBy(F.col("id").alias("to_id"), F.col("text_key").alias("to_key")).agg(
        *[covered(kind).alias(kind) for kind in ("elsewhere", "again", "original")])
    removals = decided.select("to_id", "to_key", F.array_union(
        "elsewhere", F.array_except("again", "original")).alias("removed")) \
        .filter(F.size("removed") > 0)
    split = keyed.join(removals, F.col("id").eqNullSafe(F.col("to_id"))
                       & (F.col("text_key") == F.col("to_key")), "left") \
        .select("row", "text", "removed", F.split("text", "\n").alias("lines"))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "removed")
    return split.select(
        "row", F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"),
        F.when(F.col("removed").isNull(), F.col("text"))
        .otherwise(F.array_join(F.transform(left, lambda i: F.get("lines", i)), "\n")).alias("text"))
