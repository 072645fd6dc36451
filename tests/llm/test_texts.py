"""Operators that look at one text at a time: licenses, tokens, languages, toxicity, likeness."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventkit.llm import bpe, importance, language, licenses, toxicity
from eventkit.llm.queries import RANKS


def test_license_templates_take_optional_and_replaceable_words():
    automaton = licenses.Automaton((("x", "made by {2} with [great] care"),))

    def found(text):
        return automaton.scan(licenses.license_words(text.encode()))[0]
    assert found("It is MADE by Ann Lee, with care; made by hand with great care") == {0: [2, 8]}
    assert not found("made by one two three with care")
    assert not found("made by Ann with")


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
and associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,
and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN
NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY,
WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and
the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR
ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT
LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR
TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF
ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
ADVERTISING = """3. All advertising materials mentioning features or use of this software must display the
following acknowledgement: This product includes software developed by the organization. """
NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""


def test_licenses_are_told_apart_by_their_whole_wording():
    automaton = licenses.Automaton(licenses.TEMPLATES)

    def labels(text):
        places, score = automaton.scan(licenses.license_words(text.encode()))
        assert (score == 1) == bool(places)
        return {automaton.labels[t] for t in places}
    assert labels(f"Copyright Ann Lee\n{MIT}\nimport os") == {"mit"}
    assert not labels(MIT.replace("THE SOFTWARE IS", "The Software shall be used for Good. THE SOFTWARE IS"))
    assert labels(BSD.format("")) == {"bsd-2"} and labels(BSD.format(NAMES)) == {"bsd-3"}
    assert labels(BSD.format(ADVERTISING + NAMES)) == {"bsd-4"}
    assert not labels(BSD.format("3. No use on Sundays."))
    assert labels("It is under the BSD 3-Clause License") == {"bsd-3"}
    for terms, label in (("", "cc-by"), ("-ShareAlike", "cc-by-sa"), ("-NonCommercial", "cc-by-nc"),
                         ("-NonCommercial-NoDerivatives", "cc-by-nc-nd")):
        assert labels(f"Creative Commons Attribution{terms} 4.0 International License") == {label}


def test_license_scan(odd_docs, no_docs):
    rows = {r.doc_id: r for r in licenses.scan_licenses(odd_docs).collect()}
    assert rows[1].phrase_labels == "apache-2,mit" and rows[1].n_phrases == 2
    assert (rows[1].first_word, rows[1].last_word, rows[1].n_words) == (3, 7, 12)
    assert rows[3].n_words == 0 and rows[3].first_word is None and rows[3].labels == ""
    assert licenses.scan_licenses(odd_docs).count() == odd_docs.count()
    assert licenses.scan_licenses(no_docs).count() == 0


@pytest.fixture(scope="module")
def codecs():
    ranks = bpe.read_ranks(RANKS)
    return bpe.ByteBPE(ranks, 10 ** 9), [bpe.ByteBPE(ranks, n) for n in (1, 3, 17)]


TEXTS = st.text(st.one_of(st.sampled_from(" \n\t'srelvtd1., \x1cé中🙂"), st.characters(
    exclude_categories=["Cs"])), max_size=90)


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_joined_pieces_equal_the_whole_encoding(codecs, text):
    whole, pieces = codecs
    want = whole.encode(text)
    assert whole.decode(want) == text.encode()
    for codec in pieces:
        assert codec.encode(text) == want


def test_long_runs_and_unspaced_text(codecs):
    whole, _ = codecs
    ours = bpe.ByteBPE(bpe.read_ranks(RANKS))
    for text in ("a" + " " * 30_000 + "b", "\n \t" * 9000, "x" + "\u3000 " * 700 + "\x1c" * 2000 + " ",
                 "中文字，漢字。" * 4000, "ab,c_d'll" * 3000):
        want = whole._piece(text)
        assert ours.encode(text) == want and whole.encode(text) == want
    text = " " * 2_000_000 + "end"
    ids = ours.encode(text)
    assert ids[-1:] == whole.encode(" end") and ours.decode(ids) == text.encode()


def test_tokens_round_trip(odd_docs, no_docs):
    ranks = bpe.read_ranks(RANKS, os.environ["TOKENIZER_DIR"])
    decoded = bpe.decode_documents(bpe.encode_documents(odd_docs, ranks), ranks)
    got = sorted((r.doc_id or 0, bytes(r.content).decode()) for r in decoded.collect())
    assert got == sorted((r.doc_id or 0, r.text or "") for r in odd_docs.collect())
    assert bpe.encode_documents(no_docs, ranks).count() == 0


def test_codewords_are_far_apart():
    for count in (1, 2, 4, 12):
        code = language.codewords(count)
        assert len(code) == count
        for i in range(count):
            for j in range(i):
                assert (code[i] != code[j]).sum() >= code.shape[1] / 4


def test_language_held_out_accuracy(spark, data_root, odd_docs, no_docs):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held_out = F.col("doc_id") % 4 == 2
    found = language.identify_languages(docs, ~held_out).join(docs.filter(held_out), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    rows = {r.doc_id: r for r in language.identify_languages(odd_docs, F.lit(True)).collect()}
    assert {rows[i].lang_pred for i in (2, 3, 8)} == {"und"}
    assert {r.lang_pred for r in rows.values()} <= {"und", "en", "de"}
    assert language.identify_languages(no_docs, F.lit(True)).count() == 0


def test_languages_of_one_kind_or_in_long_texts(spark):
    texts = [("the cat and the dog went home " * 900, "en"), ("der Hund und die Katze gehen heim ", "de")]
    docs = spark.createDataFrame([(i, *texts[i % 2]) for i in range(20)], "doc_id long, text string, lang string")
    rows = language.identify_languages(docs, F.lit(True)).collect()
    assert all(r.lang_pred == texts[r.doc_id % 2][1] and 0 <= r.score <= 1 for r in rows)
    one = language.identify_languages(docs, F.col("lang") == "en").collect()
    assert {(r.lang_pred, r.score) for r in one} == {("en", 1.0)}


def test_marginals_equal_a_sum_over_all_taggings():
    unary, line, moves = np.array([0.4, -1.0, 2.0, 0.3]), np.array([0, 0, 0, 1]), [-1.0, 0.5, 0.7]
    total, toxic = 0.0, np.zeros(3)
    for tags in np.ndindex(2, 2, 2):
        weight, before = 0.0, 0
        for i, tag in enumerate(tags):
            weight += tag * unary[i] + {(0, 1): moves[0], (1, 0): moves[1], (1, 1): moves[2],
                                        (0, 0): 0.0}[before, tag]
            before = tag
        total += np.exp(weight)
        toxic += np.exp(weight) * np.array(tags)
    chance, _ = toxicity.marginals(unary, line, np.array(moves))
    assert np.allclose(chance[:3], toxic / total)


def test_toxicity_held_out(spark, data_root, odd_docs):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    some = docs.join(labels, "doc_id").filter("doc_id % 5 = 0").select(docs["*"], "toxic")
    found = toxicity.score_toxicity(docs.join(labels.select("doc_id"), "doc_id"),
                                    labels.filter("doc_id % 5 != 0")).join(
        some.select("doc_id", "toxic"), "doc_id").collect()
    hits = [r.score >= 0.5 for r in found if r.toxic == 1]
    false = [r.score >= 0.5 for r in found if r.toxic == 0]
    assert np.mean(hits) > 0.8 and np.mean(false) < 0.04
    none = toxicity.score_toxicity(odd_docs, labels.limit(0)).collect()
    assert len(none) == odd_docs.count() and {r.score for r in none} == {0.0}


def test_toxicity_of_one_label_or_in_long_texts(spark):
    plain = "some plain words on a line\n" * 900
    docs = spark.createDataFrame([(i, plain + ("vile blorghead " * 5 if i % 2 else "")) for i in range(40)],
                                 "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "CAST(doc_id % 2 AS int) AS toxic")
    rows = toxicity.score_toxicity(docs, labels).collect()
    assert all((r.score >= 0.5) == bool(r.doc_id % 2) and 0 <= r.score <= 1 for r in rows)
    for label in (0, 1):
        found = toxicity.score_toxicity(docs, labels.filter(F.col("toxic") == label)).collect()
        assert {r.score for r in found} == {float(label)}
    assert toxicity.score_toxicity(docs.limit(0), labels).count() == 0


def test_resampling_prefers_the_target(spark, data_root, odd_docs):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    rows = importance.resample(docs, labels).join(labels, "doc_id").collect()
    assert np.mean([r.kept for r in rows if r.quality == 0]) < 0.2
    assert np.mean([r.kept for r in rows if r.quality == 1]) > 0.9
    odd = importance.resample(odd_docs.withColumn("target_id", F.lit(1)), labels.limit(0)).collect()
    assert all(r.kept for r in odd) and sorted(r["rank"] for r in odd) == list(range(1, 12))
