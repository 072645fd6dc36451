"""Toxic spans and document scores from a linear-chain conditional random field.

Labels are known for whole documents only. Words and word beginnings that occur far more often
in toxic documents than in others label the tokens of toxic documents. On these a chain over each
line learns which tokens are toxic, from the token, its beginnings and the label before it. The
forward-backward marginals of a document's tokens give its offending places, and their sum, beside
what its length lets expect, gives its score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventkit.llm import tokens
from eventkit.llm.common import bounded_sample, map_rows, saved

SLOT_BITS = 18
BEGINNINGS = (4, 5, 6, 7)
#: The labelled documents that the model learns from, per label, and their mean length at most.
SAMPLE_PER_LABEL = 1500
SAMPLE_CHARS = 20_000
#: A feature labels tokens if it is so many times as frequent in toxic documents.
TELLING = 8.0
#: and if at least this share of them, and three, have it.
SPREAD = 0.03
STEPS = 60


class Model(NamedTuple):
    weights: np.ndarray  # per feature slot
    moves: np.ndarray    # log weights of a toxic token after a clean one, and the two others
    score: np.ndarray    # of a document's summary: intercept and slopes


def features(found: tokens.Tokens) -> np.ndarray:
    """Slots of each token and of its beginnings; slot 0 stands for a missing beginning."""
    parts = [tokens.slots(found.hashes, SLOT_BITS)]
    parts += [np.where(h == 0, 0, tokens.slots(h, SLOT_BITS)) for h in found.prefixes.values()]
    return np.stack(parts, 1)


def _ratio(unary: np.ndarray, lengths: np.ndarray, starts: np.ndarray, step: int,
           first: float, advance) -> np.ndarray:
    """Messages along all chains at once; chains come in order of length, longest first."""
    out, message = np.empty(len(unary)), np.full(len(lengths), first)
    active = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    for i, count in enumerate(active):
        at = starts[:count] + (i if step > 0 else lengths[:count] - 1 - i)
        message[:count] = out[at] = advance(message[:count], at, i)
    return out


def marginals(unary: np.ndarray, line: np.ndarray, moves: np.ndarray
              ) -> tuple[np.ndarray, np.ndarray]:
    """The probability that each token is toxic, and expected counts of the three moves."""
    if not len(unary):
        return unary, np.zeros(3)
    starts = np.flatnonzero(np.concatenate([[True], line[1:] != line[:-1]]))
    lengths = np.diff(np.concatenate([starts, [len(line)]]))
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    weight = np.exp(np.clip(unary, -25, 25))
    into, back, stay = np.exp(moves)
    forward = _ratio(unary, lengths, starts, 1, 0.0, lambda r, at, i: weight[at]
                     * (into + r * stay) / (1 + r * back))
    behind = np.minimum(np.arange(1, len(unary) + 1), len(unary) - 1)
    backward = _ratio(unary, lengths, starts, -1, 1.0, lambda s, at, i: s if i == 0 else
                      (back + stay * weight[behind[at]] * s) / (1 + into * weight[behind[at]] * s))
    chance = forward * backward / (1 + forward * backward)
    before = np.concatenate([[0.0], forward[:-1]])
    before[starts] = 0.0
    ahead = weight * backward
    both = np.stack([into * ahead, before * back, before * stay * ahead])
    return chance, (both / (1 + both.sum(0))).sum(1)


def _summary(chance: np.ndarray, text: np.ndarray, count: int) -> np.ndarray:
    """Per text: 1, the log of its expected toxic tokens, their share, and the log of its size."""
    total, size = np.bincount(text, chance, count), np.bincount(text, minlength=count)
    return np.stack([np.ones(count), np.log(total + 0.01), np.sqrt(total / np.maximum(size, 1)),
                     np.log1p(size)], 1)


def _sample_tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature slots, text and line of all tokens, worked out for a few texts at a time."""
    parts, lines = [], 0
    for start, some in tokens.chunks(texts):
        found = tokens.tokenize(some, BEGINNINGS)
        parts.append((features(found).astype(np.int32), found.text + start, found.line + lines))
        lines += sum(t.count("\n") + 1 for t in some)
    return tuple(np.concatenate(part) for part in zip(*parts, strict=True))


def fit(texts: list[str], toxic: np.ndarray, toxic_share: float) -> Model:
    """Learn from whole texts and their labels; toxic_share is that of all labelled texts."""
    slots, text, line = _sample_tokens(texts)
    size, (bad, good) = 1 << SLOT_BITS, (toxic.sum(), (~toxic).sum())
    pairs = np.unique(text[:, None] * size + slots)
    in_bad = np.bincount(pairs % size, toxic[pairs // size], size)
    in_good = np.bincount(pairs % size, ~toxic[pairs // size], size)
    ratio = ((in_bad + 0.5) / (bad + 1)) / ((in_good + 0.5) / (good + 1))
    telling = (ratio >= TELLING) & (in_bad >= max(3, SPREAD * bad))
    telling[0] = False
    label = telling[slots].any(1) & toxic[text]
    same_line = np.concatenate([[False], line[1:] == line[:-1]])
    before = np.concatenate([[False], label[:-1]]) & same_line
    moved = np.array([(label & ~before).sum(), (~label & before).sum(), (label & before).sum()])
    weights, moves = np.zeros(size), np.array([-3.0, 0.0, 0.0])
    speed, count = [np.zeros(size), np.zeros(3)], np.bincount(slots.ravel(), minlength=size) + 5.0
    for _ in range(STEPS):
        chance, expected = marginals(weights[slots].sum(1), line, moves)
        step = np.bincount(slots.ravel(), np.repeat(label - chance, slots.shape[1]), size)
        speed[0] = 0.8 * speed[0] + 2.0 * (step - 0.01 * weights) / count
        speed[1] = 0.8 * speed[1] + (moved - expected) / (moved.sum() + expected.sum() + 5.0)
        weights, moves = weights + speed[0], np.clip(moves + speed[1], -8, 8)
    chance, _ = marginals(weights[slots].sum(1), line, moves)
    rows = _summary(chance, text, len(texts))
    share = np.where(toxic, toxic_share / max(bad, 1), (1 - toxic_share) / max(good, 1))
    score = np.zeros(rows.shape[1])
    for _ in range(30):  # Newton's method for a logistic regression
        p = 1 / (1 + np.exp(-np.clip(rows @ score, -30, 30)))
        curve = (rows * (share * p * (1 - p))[:, None]).T @ rows + 1e-4 * np.eye(len(score))
        score = score + np.clip(np.linalg.solve(curve, rows.T @ (share * (toxic - p)) - 1e-4 * score),
                                -2, 2)
    return Model(weights.astype(np.float32), moves, score)


def tag(model: Model, texts: list[str]) -> tuple[np.ndarray, list[list[tuple[int, int]]]]:
    """Each text's score, and the start and end of each toxic token in it."""
    found = tokens.tokenize(texts, BEGINNINGS)
    unary = model.weights[features(found)].sum(1, dtype=float)
    chance, _ = marginals(unary, found.line, model.moves)
    spans: list[list[tuple[int, int]]] = [[] for _ in texts]
    for i in np.flatnonzero(chance >= 0.5):
        spans[found.text[i]].append((int(found.place[i]), int(found.place[i] + found.length[i])))
    rows = _summary(chance, found.text, len(texts))
    return 1 / (1 + np.exp(-np.clip(rows @ model.score, -30, 30))), spans


def learn(docs: DataFrame, labels: DataFrame, doc_id: str, text: str) -> Model | float:
    """Fit on a sample of each label's documents; without both labels, the score of all texts."""
    known = labels.filter("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = {row.toxic: row["count"] for row in known.groupBy("toxic").count().collect()}
    if not counts.get(0) or not counts.get(1):
        return float(bool(counts.get(1)))
    chosen = {row.doc_id: row.toxic for value in (0, 1) for row in known.filter(
        F.col("toxic") == value).orderBy(F.xxhash64("doc_id")).limit(SAMPLE_PER_LABEL).collect()}
    bad = [doc for doc, toxic in chosen.items() if toxic]
    found = saved(docs.filter(F.col(doc_id).isin(list(chosen))).select(
        F.col(doc_id).alias("id"), F.col(text).alias("text"), F.col(doc_id).isin(bad).alias("toxic"),
        F.coalesce(F.length(text), F.lit(0)).alias("size")), "labelled")
    rows = bounded_sample(found, "toxic", "size", SAMPLE_PER_LABEL, SAMPLE_CHARS).collect()
    toxic = np.array([row.toxic for row in rows], bool)
    if toxic.all() or not toxic.any():
        return float(toxic.any())
    return fit([row.text for row in rows], toxic, counts[1] / (counts[0] + counts[1]))


def score_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Per row of `docs`: doc_id, score (0 to 1) and spans, from the whole text.

    `labels` holds doc_id and toxic (0 or 1) of the documents to learn from; null labels are
    passed over, and of several labels the higher counts. Spans are character offsets of tokens
    tagged toxic. Null texts score as empty ones. Where only one label is known, it is every text's
    score; without labels that is 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(learn(docs, labels, doc_id, text))

    def rows(batches: Iterator[dict]) -> Iterator[dict]:
        model = shared.value
        for batch in batches:
            scores, spans = [], []
            for _, texts in tokens.chunks(batch["text"]):
                found = tag(model, texts) if isinstance(model, Model) else (
                    np.full(len(texts), model), [[] for _ in texts])
                scores += found[0].tolist()
                spans += [[{"start": a, "end": b} for a, b in places] for places in found[1]]
            yield {"doc_id": batch["doc_id"], "score": scores, "spans": spans}

    return map_rows(docs, {"doc_id": F.col(doc_id), "text": F.col(text)}, rows,
                    "doc_id long, score double, spans array<struct<start: int, end: int>>")
