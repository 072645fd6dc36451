"""Operators that compare documents with each other, and the pipeline."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from eventkit.llm import components, mixing, near_duplicates, quality_rules, repeated_lines, topk
from eventkit.llm.common import saved


def test_components(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(500, 500), (None, 1)]
    edges += [(i, i + 1) for i in range(600, 640)]
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x
    for a, b in edges:
        if a is not None:
            a, b = sorted((find(a), find(b)))
            root[b] = a
    got = components.components(spark.createDataFrame(edges, "x long, y long")).collect()
    assert {r.id: r.component for r in got} == {x: find(x) for x in root}


def test_near_duplicates_equal_brute_force(spark, odd_docs, no_docs):
    rng = random.Random(5)
    texts = []
    for _ in range(12):  # groups of copies with more and more words changed
        words = [f"w{rng.randrange(4000)}" for _ in range(60)]
        for change in range(12):
            copy = list(words)
            for _ in range(change // 2):
                copy[rng.randrange(60)] = f"v{rng.randrange(9000)}"
            texts.append(" ".join(copy))
    texts += ["a b", "A  b", "a", "", None]
    rng.shuffle(texts)
    sets = [frozenset(zip(w, w[1:])) or frozenset(w) for t in texts for w in [(t or "").lower().split()]]
    root = list(range(len(texts)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for block in (near_duplicates.BLOCK_SHINGLES, 150):
        rows = near_duplicates.near_duplicate_groups(docs, words=2, block=block).collect()
        assert {r.doc_id: r.component_id for r in rows} == {i: find(i) for i in range(len(texts))}
    kept = near_duplicates.without_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([1, 2, 3, 4, 6, 7, 8, 9, None])
    assert near_duplicates.near_duplicate_groups(no_docs).count() == 0


def test_repeated_lines(odd_docs, no_docs):
    rows = {r.row.doc_id: r for r in repeated_lines.drop_repeated_lines(odd_docs).collect()}
    assert rows[6].text == "l1 x\nl2 x\nl3 x\nl4 x"
    assert rows[7].text == "other\nend" and rows[7].n_removed == 3
    assert rows[3].text is None and rows[2].text == "" and rows[9].n_removed == 0
    assert repeated_lines.drop_repeated_lines(no_docs).count() == 0


def test_first_occurrence_stays_whole(spark):
    docs = spark.createDataFrame([(1, "a\na\na\na\na"), (2, "x\ny\nz\nw"), (3, "y\nz\nw")],
                                 "doc_id long, text string")
    rows = {r.row.doc_id: r.text for r in repeated_lines.drop_repeated_lines(docs).collect()}
    assert rows == {1: "a\na\na", 2: "x\ny\nz\nw", 3: ""}


def test_long_passages_on_one_or_two_lines_are_found(spark):
    line, half = " ".join(f"w{i}" for i in range(50)), " ".join(f"h{i}" for i in range(25))
    docs = spark.createDataFrame([
        (1, f"{line}\na\n{half}\n\n{half} too"), (2, line), (3, f"b\n{half}\n{half} too\nc"),
        (4, f"{half}\nd"), (5, "a")], "doc_id long, text string")
    rows = {r.row.doc_id: r.text for r in repeated_lines.drop_repeated_lines(docs).collect()}
    assert rows == {1: docs.first().text, 2: "", 3: "b\nc", 4: f"{half}\nd", 5: "a"}


def test_copies_do_not_protect_what_an_earlier_document_has(spark):
    docs = spark.createDataFrame([(1, "p\nq\nr"), (2, "a\nb\np\nq\nr\nc\nd"),
                                  (3, "a\nb\np\nq\nr\nc\nd")], "doc_id long, text string")
    rows = {r.row.doc_id: r.text for r in repeated_lines.drop_repeated_lines(docs).collect()}
    assert rows == {1: "p\nq\nr", 2: "a\nb\nc\nd", 3: ""}


def test_source_targets_share_the_excess(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), (None, 500)],
                                  "source string, source_size long")
    rows = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # a holds 20 at most; b, c and the last weigh 2, 1 and 5, and the last holds 1000 at most
    assert rows["a"] == 20 and rows[None] == 1000
    assert np.isclose(rows["b"], 2 * rows["c"]) and np.isclose(sum(rows.values()), 1.5 * 2510)


def test_mix_meets_targets_and_repeats(spark, data_root, odd_docs, no_docs):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    mixed = mixing.mix(docs).join(docs.select("doc_id", "source"), "doc_id")
    for row in mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.max("target").alias("t"),
                                           F.max("copies").alias("copies")).collect():
        assert abs(row.taken - row.t) < 0.05 * row.t and row.copies <= 2
    again = mixing.mix(docs.repartition(7)).select("doc_id", "copies").collect()
    assert sorted(again) == sorted(mixing.mix(docs).select("doc_id", "copies").collect())
    assert mixing.mix(odd_docs).count() == odd_docs.count() and mixing.mix(no_docs).count() == 0
    assert mixing.mixed_documents(odd_docs).columns == odd_docs.columns


def test_mix_meets_targets_beside_a_very_long_document(spark):
    rng = random.Random(7)
    sizes = [rng.randrange(20, 500) for _ in range(800)] + [100_000]
    docs = spark.createDataFrame([(i, "w " * n, "a") for i, n in enumerate(sizes)]
                                 + [(-1, "w " * 60_000, "b")],
                                 "doc_id long, text string, source string").repartition(4)
    for seed in (3, 5):
        mixed = mixing.mix(docs, weight=F.lit(1.0), seed=seed).filter("doc_id >= 0")
        taken, target = mixed.agg(F.sum("taken"), F.max("target")).first()
        assert abs(taken - target) < 0.01 * target


def test_quality_counts_and_verdicts(odd_docs, no_docs):
    rows = {r.doc_id: r for r in quality_rules.quality_report(odd_docs).collect()}
    assert (rows[8].n_words, rows[8].n_symbols, rows[8].word_chars) == (2, 6, 6)
    assert rows[9].n_repeat_words == 9000 and rows[9].base_failed and not rows[9].kept
    assert rows[3].n_words == 0 and not rows[3].kept
    assert quality_rules.quality_report(no_docs).count() == 0
    assert quality_rules.keep_good(odd_docs).columns == odd_docs.columns


def test_sources_of_any_size_are_judged_by_their_own_style(spark):
    def text(i, mark):
        return " ".join(f"word{i:04}x{j:03}{mark}" for j in range(60))
    groups = {"prose": (1500, ""), "code": (199, "#"), "more code": (201, "#"), "scripts": (40, "#")}
    rows = [(text(i, mark), "en", source) for source, (n, mark) in groups.items() for i in range(n)]
    rows.append((text(0, "#" * 9), "en", "code"))
    kept = quality_rules.keep_good(spark.createDataFrame(rows, "text string, lang string, source string"))
    assert Counter(r.source for r in kept.collect()) == {s: n for s, (n, _) in groups.items()}


def test_verdicts_do_not_depend_on_the_order_of_rows(spark):
    def spread(low, high):
        return (F.rand(7) * (high - low) + low).cast("long")
    counts = spark.range(150_000).select(
        F.col("id").alias("doc_id"), F.lit("en").alias("lang"), (F.col("id") % 7).cast("string").alias("source"),
        F.lit(1000).cast("long").alias("n_words"), F.exp(F.rand(1) * 3 + 7).cast("long").alias("word_chars"),
        F.exp(F.rand(2) * 7).cast("long").alias("n_symbols"), F.lit(100).cast("long").alias("n_lines"),
        spread(0, 90).alias("n_dup_lines"), F.exp(F.rand(3) * 6.3).cast("long").alias("n_repeat_words"))
    counts = saved(counts, "counts")
    verdicts = [quality_rules.judged(rows, quality_rules.thresholds(rows)).filter("kept").agg(
        F.count("*"), F.bit_xor(F.xxhash64("doc_id"))).first()
        for rows in (counts, counts.repartition(13, F.xxhash64("doc_id", F.lit(1))))]
    assert verdicts[0] == verdicts[1] and 0 < verdicts[0][0] < 150_000
    low, high = counts.filter("source = '3'").selectExpr(
        "percentile(n_symbols / word_chars, array(0.25, 0.75))").first()[0]
    found = quality_rules.thresholds(counts, even_group=0, reach=0.0).filter("group_source = '3'").first()
    least = quality_rules.SHARES["symbol_share"]
    assert abs(found.symbol_share_low + least - low) < 0.02 * low
    assert abs(found.symbol_share_high - least - high) < 0.02 * high


def test_top_matches_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(400, 12)).round(2).tolist() * 2  # every vector twice: ties
    rows = list(enumerate(vectors)) + [(900, None), (901, [1.0, None] * 6), (902, [float("nan")] * 12)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = sorted(map(tuple, topk.top_matches(df, F.col("vec_id") % 50 == 0, 5).collect()))
    whole = np.floor(256 * np.array(vectors, np.float32).astype(float)).astype(int)
    want = []
    for q in range(0, 800, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(800), -scores)) if i != q][:5]
        want += [(q, rank + 1, i, scores[i]) for rank, i in enumerate(best)]
    assert got == sorted(want)
    assert topk.top_matches(df.limit(0), F.lit(True), 5).count() == 0


def test_pipeline_keeps_columns_and_handles_empty_input(spark, data_root, no_docs):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, "").columns == docs.columns
        assert stage(spark, docs.limit(0), "").count() == 0
    result = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert result.filter("n_tokens = 0 and length(text) > 0").count() == 0 and result.count() > 50
