"""Byte-level BPE encoding and decoding as a reduction over a tree of text pieces.

Token sequences form a monoid: two neighbouring pieces of a text can be encoded apart and
joined. A text is halved until pieces are short, the pieces are encoded, and neighbours are
joined from the bottom up. A cut may fall inside a word, so a join encodes a window around
the cut anew. The window grows on each side until it meets a place where a visible character is
followed by a blank or a line feed, or a letter or digit by a punctuation mark. The split pattern
always ends a match there, whatever surrounds it, so all tokens outside the window are those of
the whole text. Decoding concatenates bytes up the same kind of tree.

The pattern looks ahead from every character of white space, which very long runs of it do not
allow. Such a run is one match but for its last character, so it is encoded apart.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventkit.llm.common import map_rows

#: The split pattern that belongs to the rank files.
SPLIT = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: A place between two characters where a match of SPLIT ends in any text.
SETTLED = re.compile(r"(?<=\S)(?=[ \n])|(?<=[^\W_])(?=[!-/:-@\[-`{-~、。「」！（），．：；？])")
#: White space as the split pattern has it, in runs that are encoded apart.
LONG_BLANK = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")
PIECE_CHARS = 2048
PIECE_TOKENS = 4096
FIRST_WINDOW = 16


class ByteBPE:
    """Encoder and decoder for one rank file, given by its content."""

    def __init__(self, rank_file: bytes, piece_chars: int = PIECE_CHARS):
        import tiktoken
        pairs = (line.split() for line in rank_file.splitlines() if line.strip())
        ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._piece, self._match = encoding.encode_ordinary, encoding._encode_single_piece
        self._bytes = {rank: token for token, rank in ranks.items()}
        self._piece_chars = max(1, piece_chars)

    def encode(self, text: str) -> list[int]:
        ids, at = [], 0
        for run in LONG_BLANK.finditer(text):
            end = run.end() - (run.end() < len(text))  # the last one belongs to what follows
            ids += self._encode(text, at, run.start()) + self._match(text[run.start():end])
            at = end
        return ids + self._encode(text, at, len(text))

    def _encode(self, text: str, start: int, end: int) -> list[int]:
        if end - start <= self._piece_chars:
            return self._piece(text[start:end])
        middle = (start + end) // 2
        return self._join(text, start, middle, end, self._encode(text, start, middle),
                          self._encode(text, middle, end))

    def _join(self, text: str, start: int, cut: int, end: int, left: list[int],
              right: list[int]) -> list[int]:
        """Tokens of text[start:end] from those of its parts before and after `cut`."""
        low, high = self._window(text, start, cut, end)
        kept_left = len(left) - len(self._piece(text[low:cut]))
        dropped_right = len(self._piece(text[cut:high]))
        return left[:kept_left] + self._piece(text[low:high]) + right[dropped_right:]

    @staticmethod
    def _window(text: str, start: int, cut: int, end: int) -> tuple[int, int]:
        """The nearest settled places around `cut`, or the ends of the text."""
        low, high, width = None, None, FIRST_WINDOW
        while low is None or high is None:
            if low is None:
                found = [m.start() for m in SETTLED.finditer(text, max(start, cut - width), cut)]
                low = found[-1] if found else start if cut - width <= start else None
            if high is None:
                found_right = SETTLED.search(text, cut + 1, min(end, cut + width))
                high = (found_right.start() if found_right
                        else end if cut + width >= end else None)
            width *= 2
        return low, high

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of a token sequence; an unknown id raises KeyError."""
        if len(ids) <= PIECE_TOKENS:
            return b"".join([self._bytes[i] for i in ids])
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


@functools.lru_cache(maxsize=4)
def _codec(rank_file: bytes) -> ByteBPE:
    return ByteBPE(rank_file)


def read_ranks(name: str, folder: str | None = None) -> bytes:
    """A rank file's content; `folder` defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, rank_file: bytes, doc_id: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """One row (doc_id, ids) per row of `docs`: the token ids of the whole text.

    A null or empty text gives an empty list. Text that looks like a special token is
    ordinary text. Repeated rows are encoded each.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(rank_file)

    def rows(batches: Iterator[dict]) -> Iterator[dict]:
        codec = _codec(ranks.value)
        for batch in batches:
            yield {"doc_id": batch["doc_id"], "ids": [
                np.array(codec.encode(t), np.int32) if t else [] for t in batch["text"]]}

    return map_rows(docs, {"doc_id": F.col(doc_id), "text": F.col(text)}, rows,
                    "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, rank_file: bytes, doc_id: str = "doc_id",
                     ids: str = "ids") -> DataFrame:
    """One row (doc_id, n_tokens, ids, content) per row: the bytes that the ids stand for.

    A null list of ids gives null content. An id that the vocabulary lacks is an error.
    """
    ranks = encoded.sparkSession.sparkContext.broadcast(rank_file)

    def rows(batches: Iterator[dict]) -> Iterator[dict]:
        codec = _codec(ranks.value)
        for batch in batches:
            yield {**batch, "content": [None if i is None else codec.decode(i)
                                        for i in batch["ids"]]}

    return map_rows(encoded, {"doc_id": F.col(doc_id), "ids": F.col(ids)}, rows,
                    "doc_id long, ids array<int>, content binary")
