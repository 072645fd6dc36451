"""SentencePiece encoding and decoding by a table of distinct marked words.

SentencePiece writes every blank as a marker and cuts the marked text into pieces. Where no
piece of a model has a marker behind another character, no piece reaches from one word into the
next, so words can be cut apart from each other. A task segments each distinct marked word once,
keeps its ids in a table, and puts the ids of a text together by looking its words up in order.
The table needs no shuffle: words are far fewer than their places, and a task that is run again
builds its own.
"""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventkit.llm.common import map_rows

MARK = "▁"
#: Markers with what follows up to the next marker.
MARKED_WORD = re.compile(f"{MARK}+[^{MARK}]*")
#: The table is emptied between texts when its words have more characters than this.
TABLE_CHARS = 4_000_000
#: Texts are cut into words together until they have more characters than this.
GROUP_CHARS = 1_000_000


def _packed(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


class MarkedWordPieces:
    """Encoder and decoder for one model, given by the content of its file."""

    def __init__(self, model: bytes, table_chars: int = TABLE_CHARS):
        import sentencepiece
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = map(self._model.id_to_piece, range(self._model.get_piece_size()))
        if any(re.search(f"[^{MARK}]{MARK}", piece) for piece in pieces):
            raise ValueError("the model has pieces that reach from one word into the next")
        self._table_chars = table_chars
        self._forget()

    def _forget(self) -> None:
        # The model marks a text's start itself, so it can't be given a marker alone.
        self._table = {MARK: _packed([self._model.piece_to_id(MARK)])}
        self._chars = 0

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text between the ids of its begin and end."""
        return next(self.encode_all([text]))

    def encode_all(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """What `encode` gives for each text. A call of the model costs as much as many words, so
        the new words of several texts share one."""
        group, chars = [], 0
        for text in texts:
            group.append(MARKED_WORD.findall(self._model.normalize(text)))
            chars += len(text)
            if chars > GROUP_CHARS:
                yield from self._looked_up(group)
                group, chars = [], 0
        yield from self._looked_up(group)

    def _looked_up(self, group: list[list[str]]) -> Iterator[np.ndarray]:
        if self._chars > self._table_chars:
            self._forget()
        new = [word for word in set(chain.from_iterable(group)) if word not in self._table]
        ids = self._model.encode([word[1:] for word in new], num_threads=1)
        self._table.update(zip(new, map(_packed, ids)))
        self._chars += sum(map(len, new))
        begin, end = _packed([self._model.bos_id()]), _packed([self._model.eos_id()])
        for words in group:
            yield np.frombuffer(b"".join([begin, *map(self._table.__getitem__, words), end]), np.int32)

    def decode(self, ids: list[int]) -> str:
        return self._model.decode(ids)


@functools.lru_cache(maxsize=2)
def _codec(model: bytes) -> MarkedWordPieces:
    return MarkedWordPieces(model)


def read_model(name: str, folder: str | None = None) -> bytes:
    """A model file's content; `folder` defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, model: bytes, doc_id: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """One row (doc_id, ids) per row of `docs`: the ids of the whole text, with begin and end.

    A null text is taken as empty and gives begin and end alone. Repeated rows are encoded each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[dict]) -> Iterator[dict]:
        codec = _codec(shared.value)
        for batch in batches:
            yield {"doc_id": batch["doc_id"], "ids": list(codec.encode_all(t or "" for t in batch["text"]))}

    return map_rows(docs, {"doc_id": F.col(doc_id), "text": F.col(text)}, rows,
                    "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, model: bytes, doc_id: str = "doc_id",
                     ids: str = "ids") -> DataFrame:
    """One row (doc_id, ids, text) per row: the text that the ids stand for.

    A null list of ids gives a null text. An id that the model lacks is an error.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[dict]) -> Iterator[dict]:
        codec = _codec(shared.value)
        for batch in batches:
            yield {**batch, "text": [None if i is None else codec.decode(i) for i in batch["ids"]]}

    return map_rows(encoded, {"doc_id": F.col(doc_id), "ids": F.col(ids)}, rows,
                    "doc_id long, ids array<int>, text string")
