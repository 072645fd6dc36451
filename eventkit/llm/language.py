"""Language identification with error-correcting output codes.

Every language gets a codeword. For each bit of the code, a binary classifier tells the languages
with a 1 there from the others by letter n-grams. A text's bits are compared with all codewords;
each bit counts by its confidence and by how well its classifier does. The nearest codeword wins,
and a text that is nearly as close to a second one is flagged.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventkit.llm import tokens
from eventkit.llm.common import bounded_sample, map_rows

UNKNOWN = "und"
SLOT_BITS = 16
#: The sample that the classifiers learn from: texts per language, and their mean length at most.
SAMPLE_PER_LANGUAGE = 250
SAMPLE_CHARS = 20_000
#: Loss by which the second codeword must lie further away.
CLEAR_LOSS = 1.0


class Model(NamedTuple):
    languages: list[str]
    code: np.ndarray     # languages x bits, of 1 and -1
    weights: np.ndarray  # n-gram slots x bits
    scale: np.ndarray    # per bit: slope, offset and weight in decoding
    offset: np.ndarray
    trust: np.ndarray


def codewords(count: int) -> np.ndarray:
    """A code whose words are far apart: for few languages all splits in two, else random ones."""
    if count == 1:
        return np.ones((1, 1), int)
    if count <= 5:
        splits = np.arange(1, max(2, 2 ** (count - 1)))
        return np.array([1 - 2 * (splits >> i & 1) for i in range(count)])
    draws = np.random.default_rng(5).choice([-1, 1], (200, count, int(10 * np.log2(count)) + 1))
    nearest = [(count_bits - (d @ d.T - 2 * count_bits * np.eye(count)).max())
               for d in draws for count_bits in [d.shape[1]]]
    return draws[int(np.argmax(nearest))]


def ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all pairs and triples of letters, two per character, and each text's start."""
    chars, starts = tokens.letters(texts)
    chars = np.concatenate([chars.astype(np.uint64), [np.uint64(32)] * 2])
    pairs = chars[:-2] * np.uint64(0x100000001B3) + chars[1:-1]
    triples = pairs * np.uint64(0x100000001B3) + chars[2:]
    return tokens.slots(np.stack([pairs, triples], 1).ravel(), SLOT_BITS), 2 * starts


def margins(texts: list[str], weights: np.ndarray) -> np.ndarray:
    """The mean weight of each text's n-grams, per bit."""
    grams, starts = ngrams(texts)
    return np.add.reduceat(weights[grams], starts[:-1], dtype=float) / np.diff(starts)[:, None]


def fit(texts: list[str], languages: list[str]) -> Model:
    names = sorted(set(languages))
    code = codewords(len(names))
    label = np.array([names.index(lang) for lang in languages])
    shares = np.zeros((len(names), 1 << SLOT_BITS))
    for i in range(len(names)):
        grams, _ = ngrams([t for t, lang in zip(texts, languages, strict=True) if lang == names[i]])
        counts = np.bincount(grams, minlength=shares.shape[1]) + 0.05
        shares[i] = counts / counts.sum()
    split = [np.log(shares[bit > 0].mean(0) / shares[bit < 0].mean(0)) if len(set(bit)) == 2
             else np.zeros(shares.shape[1]) for bit in code.T]
    weights = np.array(split, np.float32).T.copy()
    found, want = margins(texts, weights), code[label]
    scale, offset = np.ones(code.shape[1]), np.zeros(code.shape[1])
    for _ in range(300):  # logistic regression of each bit on its margin
        wrong = want / (1 + np.exp(np.clip(want * (found * scale + offset), -30, 30)))
        scale += 5 * ((wrong * found).mean(0) - 1e-4 * scale)
        offset += 0.5 * wrong.mean(0)
    right = (want * (found * scale + offset) > 0).mean(0)
    return Model(names, code, weights, scale, offset, np.log((right + 0.01) / (1.01 - right)).clip(0.1))


def predict(model: Model, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text: the nearest language's number, its probability, and whether it is ambiguous."""
    bits = margins(texts, model.weights) * model.scale + model.offset
    trust = model.trust / model.trust.sum() * len(model.trust)
    loss = np.stack([np.logaddexp(0, -bits * word) @ trust for word in model.code], 1)
    near = np.sort(loss, 1)
    chance = 1 / np.exp(np.clip(near[:, :1] - loss, -700, 0)).sum(1)
    unclear = (near[:, 1] - near[:, 0] < CLEAR_LOSS) if loss.shape[1] > 1 else np.zeros(len(loss), bool)
    return loss.argmin(1), chance, unclear


def training_sample(docs: DataFrame, learn_from: Column, doc_id: str, text: str,
                    lang: str) -> Model | None:
    able = docs.filter(learn_from & F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    sizes = able.select(F.col(doc_id).alias("id"), F.col(lang).alias("lang"),
                        F.length(text).alias("size"))
    chosen = bounded_sample(sizes, "lang", "size", SAMPLE_PER_LANGUAGE, SAMPLE_CHARS)
    ids = [row.id for row in chosen.select("id").collect()]  # a bounded number per language
    rows = able.filter(F.col(doc_id).isin(ids)).select(F.col(text), F.col(lang)).collect()
    return fit([r[0] for r in rows], [r[1] for r in rows]) if rows else None


def identify_languages(docs: DataFrame, learn_from: Column, doc_id: str = "doc_id",
                       text: str = "text", lang: str = "lang") -> DataFrame:
    """Per row of `docs`: doc_id, lang_pred, score (0 to 1) and ambiguous, from the whole text.

    The classifiers learn from a sample of the rows where `learn_from` holds and the language is
    known. A text that is null or has no letter gives UNKNOWN with score 0, as does every text if
    there is nothing to learn from.
    """
    model = training_sample(docs, learn_from, doc_id, text, lang)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[dict]) -> Iterator[dict]:
        model = shared.value
        for batch in batches:
            size = len(batch["text"])
            names, scores, unclear = [UNKNOWN] * size, [0.0] * size, [False] * size
            for start, texts in tokens.chunks(batch["text"]) if model else ():
                some = [i for i, t in enumerate(texts) if any(map(str.isalpha, t))]
                if some:
                    best, chance, close = predict(model, [texts[i] for i in some])
                    for i, b, c, u in zip(some, best, chance, close, strict=True):
                        names[start + i], scores[start + i] = model.languages[b], float(c)
                        unclear[start + i] = bool(u)
            yield {"doc_id": batch["doc_id"], "lang_pred": names, "score": scores,
                   "ambiguous": unclear}

    return map_rows(docs, {"doc_id": F.col(doc_id), "text": F.col(text)}, rows,
                    "doc_id long, lang_pred string, score double, ambiguous boolean")
