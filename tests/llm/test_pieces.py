import random

import pyarrow as pa
import pytest
import sentencepiece

from eventkit.llm import common, pieces


@pytest.fixture(scope="module")
def model():
    return pieces.read_model("piece_bpe_32k.model")


def test_pieces_equal_the_library(model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    ours = pieces.MarkedWordPieces(model, table_chars=200)
    rng = random.Random(1)
    texts = ["", " ", "   ", "a ", "  a  b ", "▁", "a▁ b", "\n\n a\t", "<s> x</s> <0x0A>", "\0 \x7f",
             "ﬁ ①ｱ", "é ﻿", "中文 中文字", "🧿 " * 9, "x" * 70_000, " " * 70_000 + "end"]
    texts += ["".join(rng.choice("ab ▁ét\n中🧿.1") for _ in range(rng.randrange(60)))
              for _ in range(400)]
    for text in texts:
        ids = library.encode(text, add_bos=True, add_eos=True)
        assert ours.encode(text).tolist() == ids
        assert ours.decode(ids) == library.decode(ids)


def test_documents_in_pieces(spark, model, odd_docs, no_docs):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = pieces.decode_documents(pieces.encode_documents(odd_docs, model), model).collect()
    expected = [(r.doc_id, library.encode(r.text or "", add_bos=True, add_eos=True), r.text or "")
                for r in odd_docs.collect()]
    assert sorted(str(tuple(r)) for r in rows) == sorted(map(str, expected))
    assert pieces.encode_documents(no_docs, model).count() == 0


def test_new_words_of_several_texts_share_a_call(model, monkeypatch):
    monkeypatch.setattr(pieces, "GROUP_CHARS", 12)
    ours, calls = pieces.MarkedWordPieces(model, table_chars=20), []

    class Counted:
        """The model, with a note of every call that cuts words into pieces."""

        def __getattr__(self, name):
            return getattr(library, name)

        def encode(self, words, **settings):
            calls.append(len(words))
            return library.encode(words, **settings)

    library, ours._model = ours._model, Counted()
    texts = ["one two", "two three", "", "four", "one  two four", "five"]
    assert [ids.tolist() for ids in ours.encode_all(texts)] == [
        library.encode(text, add_bos=True, add_eos=True) for text in texts]
    assert len(calls) == 3


@pytest.mark.parametrize("lists", [[[1, 2], None, [], [3]], [[1, None], [2]], [], [None]])
def test_lists_of_numbers_as_python_values(lists):
    column = pa.array([[9], *lists, [8]], pa.list_(pa.int32()))
    assert common.python_values(column.slice(1, len(lists))) == lists
