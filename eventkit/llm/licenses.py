"""License detection by templates with optional and replaceable wording.

A template is a line of words. Square brackets enclose wording that may be absent, and {n}
stands for up to n words of any kind (names, versions, years). All other wording is
mandatory. The templates are compiled into one automaton over words: a text holds a license
where the automaton, started at some word, reaches a template's end. Case, punctuation and
line breaks do not matter.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventkit.llm.common import map_rows

#: Short grants, matched word for word.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)
_BSD_START = (
    "redistribution and use in source and binary forms with or without modification are permitted "
    "provided that the following conditions are met {1} redistributions of source code must retain "
    "the above copyright notice this list of conditions and the following disclaimer {1} "
    "redistributions in binary form must reproduce the above copyright notice this list of "
    "conditions and the following disclaimer in the documentation and or other materials provided "
    "with the distribution ")
_BSD_ADVERTISING = (
    "{1} all advertising materials mentioning features or use of this software must display the "
    "following acknowledgement this product includes software developed by {20} ")
_BSD_NAMES = (
    "{1} neither the name of {12} nor the names of {6} may be used to endorse or promote products "
    "derived from this software without specific prior written permission ")
_BSD_END = (
    "this software is provided by {12} as is and any express or implied warranties including but not "
    "limited to the implied warranties of merchantability and fitness for a particular purpose are "
    "disclaimed in no event shall {12} be liable for any direct indirect incidental special exemplary "
    "or consequential damages including but not limited to procurement of substitute goods or "
    "services loss of use data or profits or business interruption however caused and on any theory "
    "of liability whether in contract strict liability or tort including negligence or otherwise "
    "arising in any way out of the use of this software even if advised of the possibility of such "
    "damage")
#: Short licenses in their whole wording, then notices that refer to a license.
TEMPLATES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this "
            "software [and associated documentation files] {3} to deal in {3} software without "
            "restriction including without limitation the rights to use copy modify merge publish "
            "distribute sublicense and or sell copies of the software and to permit persons to whom "
            "the software is furnished to do so subject to the following conditions the above "
            "copyright notice and this permission notice [including the next paragraph] shall be "
            "included in all copies or substantial portions of the software the software is provided "
            "as is without warranty of any kind express or implied including but not limited to the "
            "warranties of merchantability fitness for a particular purpose and noninfringement in no "
            "event shall {12} be liable for any claim damages or other liability whether in an action "
            "of contract tort or otherwise arising from out of or in connection with the software or "
            "the use or other dealings in the software"),
    ("isc", "permission to use copy modify and [or] distribute this software for any purpose with or "
            "without fee is hereby granted provided that the above copyright notice and this "
            "permission notice appear in all copies the software is provided as is and {12} disclaims "
            "all warranties with regard to this software including all implied warranties of "
            "merchantability and fitness in no event shall {12} be liable for any special direct "
            "indirect or consequential damages or any damages whatsoever resulting from loss of use "
            "data or profits whether in an action of contract negligence or other tortious action "
            "arising out of or in connection with the use or performance of this software"),
    ("bsd-2", _BSD_START + _BSD_END),
    ("bsd-3", _BSD_START + _BSD_NAMES + _BSD_END),
    ("bsd-4", _BSD_START + _BSD_ADVERTISING + _BSD_NAMES + _BSD_END),
    ("mit", "under the terms of the mit license"),
    ("isc", "under [the terms of] the isc license"),
    ("bsd-2", "under [the terms of] the bsd 2 clause license"),
    ("bsd-3", "under [the terms of] the bsd 3 clause license"),
    ("bsd", "governed by a bsd style license"),
    ("apache-2", "licensed under the apache license version 2 [0] {4} you may not use this file "
                 "except in compliance with the license"),
    ("gpl-2", "gnu general public license [as published by the free software foundation] [either] "
              "version 2"),
    ("gpl-3", "gnu general public license [as published by the free software foundation] [either] "
              "version 3"),
    ("lgpl", "gnu lesser general public license"),
    ("mpl-2", "subject to the terms of the mozilla public license [v] [version] {1} 2 0"),
    *[(label, f"creative commons attribution {terms} [4 0] international [public] license")
      for label, terms in (("cc-by", ""), ("cc-by-sa", "sharealike"), ("cc-by-nd", "noderivatives"),
                           ("cc-by-nc", "noncommercial"), ("cc-by-nc-sa", "noncommercial sharealike"),
                           ("cc-by-nc-nd", "noncommercial noderivatives"))],
)

# A-Z become a-z; every other ASCII character outside 0-9 and a-z separates words.
_LETTERS = bytes(c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else c + 32 if 65 <= c <= 90
                 else 32 for c in range(256))


def license_words(text: bytes) -> list[bytes]:
    return text.translate(_LETTERS).split()


class State(NamedTuple):
    """What a set of automaton positions means: its members, the templates that end here,
    and the largest share of a template's mandatory wording met so far."""
    positions: frozenset
    accepted: tuple[int, ...]
    share: float


class Automaton:
    """All templates as one automaton; its states are worked out when first reached."""

    def __init__(self, templates: tuple[tuple[str, str], ...]):
        self.labels = [label for label, _ in templates]
        self._arcs: list[list[tuple[bytes | None, int]]] = []  # word (None: any) and target
        self._skips: list[list[int]] = []
        self._shares: list[float] = []
        self._ends: dict[int, int] = {}
        self._steps: dict[tuple[frozenset, bytes], State | None] = {}
        self._vocabulary: set[bytes] = set()
        starts = [self._compile(number, markup) for number, (_, markup) in enumerate(templates)]
        self.start = self._state(starts)
        self.first_words = {word for p in self.start.positions for word, _ in self._arcs[p] if word}

    def _add(self, share: float) -> int:
        self._arcs.append([])
        self._skips.append([])
        self._shares.append(share)
        return len(self._arcs) - 1

    def _compile(self, number: int, markup: str) -> int:
        parts = re.findall(r"\[([^]]+)\]|\{(\d+)\}|(\S+)", markup)
        mandatory = sum(bool(word) for _, _, word in parts)
        met, start = 0, self._add(0.0)
        at = start
        for optional, gap, word in parts:
            before = at
            met += bool(word)
            for token in (optional or word).encode().split() or [None] * int(gap):
                after = self._add(met / mandatory)
                self._arcs[at].append((token, after))
                if token is None:
                    self._skips[at].append(after)  # a replaceable word may be absent
                else:
                    self._vocabulary.add(token)
                at = after
            if optional:
                self._skips[before].append(at)
        self._ends[at] = number
        return start

    def _state(self, positions: list[int]) -> State:
        seen, todo = set(), list(positions)
        while todo:
            p = todo.pop()
            if p not in seen:
                seen.add(p)
                todo += self._skips[p]
        return State(frozenset(seen), tuple(sorted(self._ends[p] for p in seen if p in self._ends)),
                     max(self._shares[p] for p in seen))

    def step(self, state: State, word: bytes) -> State | None:
        """The state after one more word; None once no template can match any more."""
        key = (state.positions, word if word in self._vocabulary else b"")
        if key not in self._steps:
            reached = [to for p in state.positions for token, to in self._arcs[p]
                       if token is None or token == word]
            self._steps[key] = self._state(reached) if reached else None
        return self._steps[key]

    def scan(self, words: list[bytes]) -> tuple[dict[int, list[int]], float]:
        """Start places per template found, in order, and the best share of wording met."""
        places: dict[int, list[int]] = {}
        best, first_words = 0.0, self.first_words
        for start in [i for i, word in enumerate(words) if word in first_words]:
            state, at, found = self.start, start, set()
            while at < len(words) and (state := self.step(state, words[at])):
                at += 1
                best = max(best, state.share)
                found.update(state.accepted)
            for template in found:
                places.setdefault(template, []).append(start)
        return places, 1.0 if places else best


def scan_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  phrases: tuple[tuple[str, str], ...] = PHRASES,
                  templates: tuple[tuple[str, str], ...] = TEMPLATES) -> DataFrame:
    """Find license wording in every row's whole text.

    Per row: n_words; n_phrases, the places where a phrase stands; first_word and last_word,
    the smallest and largest such place (null if none); phrase_labels and labels, the sorted
    distinct labels of phrases, and of phrases and templates, joined by commas; score, the
    largest share of any wording met (1 where something matched). A null or empty text has no
    words and no labels. Repeated rows are scanned each.
    """
    def rows(batches: Iterator[dict]) -> Iterator[dict]:
        automaton = Automaton((*phrases, *templates))
        names = automaton.labels
        for batch in batches:
            out = {name: [] for name in ("n_words", "n_phrases", "first_word", "last_word",
                                         "phrase_labels", "labels", "score")}
            for content in batch["text"]:
                words = license_words(content or b"")
                places, score = automaton.scan(words)
                starts = [s for t, found in places.items() if t < len(phrases) for s in found]
                out["n_words"].append(len(words))
                out["n_phrases"].append(len(starts))
                out["first_word"].append(min(starts, default=None))
                out["last_word"].append(max(starts, default=None))
                out["phrase_labels"].append(
                    ",".join(sorted({names[t] for t in places if t < len(phrases)})))
                out["labels"].append(",".join(sorted({names[t] for t in places})))
                out["score"].append(score)
            yield {"doc_id": batch["doc_id"], **out}

    return map_rows(docs, {"doc_id": F.col(doc_id), "text": F.col(text).cast("binary")}, rows,
                    "doc_id long, n_words long, n_phrases long, first_word long, last_word long, "
                    "phrase_labels string, labels string, score double")
