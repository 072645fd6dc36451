"""Characters and words of many texts at once, as NumPy arrays."""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

#: Characters that are worked on at once.
CHUNK_CHARS = 1_000_000
SPACE, WORD, SYMBOL = 0, 1, 2
_BASE = 0x9E3779B97F4A7C15


@functools.lru_cache(maxsize=1)
def _characters() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every code point: its lower-case form, its kind, and whether it is a letter."""
    lower = np.arange(0x110000, dtype=np.uint32)
    kind = np.full(len(lower), SYMBOL, np.uint8)
    letter = np.zeros(len(lower), bool)
    for code in range(len(lower)):
        char = chr(code)
        if char.isalnum():
            kind[code], letter[code] = WORD, char.isalpha()
            if len(small := char.lower()) == 1:
                lower[code] = ord(small)
        elif char.isspace():
            kind[code] = SPACE
    return lower, kind, letter


@functools.lru_cache(maxsize=2)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2 to the 64."""
    inverse = pow(_BASE, -1, 1 << 64)
    return tuple(np.concatenate([[np.uint64(1)], np.multiply.accumulate(
        np.full(count - 1, base, np.uint64))]) for base in (_BASE, inverse))


def chunks(texts: list[str | None]) -> Iterator[tuple[int, list[str]]]:
    """Consecutive whole texts of about CHUNK_CHARS together, with the first one's position."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= CHUNK_CHARS or i + 1 == len(texts):
            yield start, [t or "" for t in texts[start:i + 1]]
            start, size = i + 1, 0


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All characters, each text followed by a line feed, and where each text starts."""
    flat = np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = np.cumsum([0] + [len(t) + 1 for t in texts])
    return flat, starts


def letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters with one blank for each run of other characters, and text starts."""
    lower, _, letter = _characters()
    flat, starts = code_points(texts)
    clean = np.where(letter[flat], lower[flat], 32)
    keep = np.ones(len(clean), bool)
    keep[1:] = (clean[1:] != 32) | (clean[:-1] != 32)
    keep[starts[:-1]] = True
    return clean[keep], np.concatenate([[0], np.cumsum(keep)])[starts]


class Tokens(NamedTuple):
    """Words and single symbols: hash, number of its text, place in it, length, and line."""
    hashes: np.ndarray
    text: np.ndarray
    place: np.ndarray
    length: np.ndarray
    line: np.ndarray
    prefixes: dict[int, np.ndarray]  # hash of the first n characters, 0 where there are fewer


def tokenize(texts: list[str], prefixes: tuple[int, ...] = ()) -> Tokens:
    lower, kinds, _ = _characters()
    flat, starts = code_points(texts)
    kind = kinds[flat]
    word = kind == WORD
    before = np.concatenate([[False], word[:-1]])
    first = np.flatnonzero((word & ~before) | (kind == SYMBOL))
    length = np.ones(len(first), np.int64)
    in_word = word[first]
    length[in_word] = np.flatnonzero(word & ~np.concatenate([word[1:], [False]])) + 1 - first[in_word]
    size = 1 << max(20, int(len(flat)).bit_length())
    powers, inverses = _powers(size)
    value = np.where(kind == SPACE, 0, lower[flat]).astype(np.uint64)
    hashes = (np.add.reduceat(value * powers[:len(flat)], first) * inverses[first]
              if len(first) else np.zeros(0, np.uint64))
    found, sums = {}, np.zeros(len(first), np.uint64)
    for i in range(max(prefixes, default=0)):
        there = length > i
        sums[there] += value[first[there] + i] * powers[i]
        if i + 1 in prefixes:
            found[i + 1] = np.where(there, sums * np.uint64(2 * i + 3), 0)
    text = np.searchsorted(starts, first, "right") - 1
    line = np.cumsum(flat == 10)[first] if len(first) else first
    return Tokens(hashes, text, first - starts[text], length, line, found)


def slots(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Hashes as numbers below 2 to the power of `bits`."""
    mixed = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(64 - bits)).astype(np.int64)
