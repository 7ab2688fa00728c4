"""License scans by template-markup matching.

A template is license wording with markup: ``[...]`` may be absent, ``{n}`` stands for up to
``n`` words that a licensor may replace, ``a|b-c`` for either the word a or the words b c. It is
compiled into an automaton over words, which accepts a passage only if all mandatory wording
stands there, word for word, so licenses are written out to their end. The automaton
starts where the template's first three words stand; these places are found by hash for a
whole batch of texts at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from courtside.llm.tables import bound_batches
from courtside.llm.words import Words, ngrams, slices

ANCHOR = 3

#: Short mentions of a license, and their labels.
MENTIONS: list[tuple[str, str]] = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]

#: Wording of licenses and of common notices, and their labels.
TEMPLATES: list[tuple[str, str]] = [
    ("mit", """permission is hereby granted free of charge to any person obtaining a copy of this software and associated
        documentation files [the software] to deal in the software without restriction including without limitation the rights
        to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom
        the software is furnished to do so subject to the following conditions the above copyright notice and this permission
        notice [including the next paragraph] shall be included in all copies or substantial portions of the software
        the software is provided as is without warranty of any kind express or implied including but not limited to the
        warranties of merchantability fitness for a particular purpose and noninfringement|non-infringement in no event shall
        {12} be liable for any claim damages or other liability whether in an action of contract tort or otherwise arising from
        out of or in connection with the software or the use or other dealings in the software"""),
    ("isc", """permission to use copy modify and [or] distribute this software for any purpose with or without fee is hereby granted
        provided that the above copyright notice and this permission notice appear in all copies
        the software is provided as is and {12} disclaims all warranties with regard to this software including all implied
        warranties of merchantability and fitness in no event shall {12} be liable for any special direct indirect or
        consequential damages or any damages whatsoever resulting from loss of use data or profits whether in an action of
        contract negligence or other tortious action arising out of or in connection with the use or performance of this
        software"""),
    ("bsd", """redistribution and use in source and binary forms with or without modification are permitted provided that the
        following conditions are met [1] redistributions of source code must retain the above copyright notice this list of
        conditions and the following disclaimer [2] redistributions in binary form must reproduce the above copyright notice
        this list of conditions and the following disclaimer in the documentation and or other materials provided with the
        distribution [[3] neither the name of {12} nor the names of its contributors may be used to endorse or promote products
        derived from this software without specific prior written permission]
        this software is provided by {12} as is and any express or implied warranties including but not limited to the implied
        warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall {12} be liable for
        any direct indirect incidental special exemplary or consequential damages including but not limited to procurement of
        substitute goods or services loss of use data or profits or business interruption however caused and on any theory of
        liability whether in contract strict liability or tort including negligence or otherwise arising in any way out of the
        use of this software even if advised of the possibility of such damage"""),
    ("apache-2", """licensed under the apache license version 2 0 [the license] you may not use this {4} except in compliance with
        the license"""),
    ("gpl-3", "gnu general public license [as published by the free software foundation] [either] version 3"),
    ("cc-by", "creative commons attribution [4 0] [international] license"),
    ("all-rights-reserved", "all rights reserved"),
]


class Automaton:
    """States are numbers; ``steps[s]`` maps a word, or None for any word, to the next states."""

    def __init__(self, template: str):
        tokens = re.findall(r"\[|\]|\{\d+\}|[^\s\[\]{}]+", template)
        self.steps: list[dict[str | None, list[int]]] = [{}]
        self.skips: list[list[int]] = [[]]
        opened: list[int] = []
        for token in tokens:
            if token == "[":
                opened.append(len(self.steps) - 1)
            elif token == "]":
                self.skips[opened.pop()].append(len(self.steps) - 1)
            elif token[0] == "{":
                first = len(self.steps) - 1
                for _ in range(int(token[1:-1])):
                    self._add(None)
                for state in range(first, len(self.steps) - 1):
                    self.skips[state].append(len(self.steps) - 1)
            elif "|" in token:
                first, ends = len(self.steps) - 1, []
                for choice in token.split("|"):
                    self.skips[first].append(self._state())
                    for word in choice.split("-"):
                        self._add(word)
                    ends.append(len(self.steps) - 1)
                after = self._state()
                for state in ends:
                    self.skips[state].append(after)
            else:
                self._add(token)
        self.anchor = tokens[:ANCHOR]
        if any(t[0] in "[]{" or "|" in t for t in self.anchor) or len(self.anchor) < ANCHOR:
            raise ValueError(f"a template begins with {ANCHOR} mandatory words: {template[:60]}")

    def _add(self, word: str | None) -> None:
        self.steps[-1].setdefault(word, []).append(len(self.steps))
        self._state()

    def _state(self) -> int:
        self.steps.append({})
        self.skips.append([])
        return len(self.steps) - 1

    def _reach(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for state in self.skips[todo.pop()]:
                if state not in states:
                    states.add(state)
                    todo.append(state)
        return states

    def match(self, words: Iterator[str]) -> int:
        """How many of the words the longest accepted passage from the first one on has; 0: none."""
        states, longest, last = self._reach({0}), 0, len(self.steps) - 1
        for n, word in enumerate(words, 1):
            states = self._reach({t for s in states for t in (*self.steps[s].get(word, ()), *self.steps[s].get(None, ()))})
            if last in states:
                longest = n
            if not states - {last}:
                break
        return longest


def scan_licenses(docs: DataFrame, mentions: list[tuple[str, str]] | None = None, templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """Per row: ``doc_id``, ``n_words``, ``mentions``, ``wordings`` and ``licensed_words``.

    ``mentions`` and ``wordings`` are arrays of (label, start, n): the words, counted from 0,
    where a mention or a template stands. ``licensed_words`` counts the words inside any.
    Words are runs of letters, digits and characters beyond ASCII; A-Z equal a-z. A null or
    empty text has no words and no places. Repeated rows get equal answers.
    """
    bound_batches(docs.sparkSession)
    groups = [MENTIONS if mentions is None else mentions, TEMPLATES if templates is None else templates]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata = [(kind, label, Automaton(template)) for kind, group in enumerate(groups) for label, template in group]
        anchors = Words(pa.array([" ".join(a.anchor) for _, _, a in automata]))
        wanted = ngrams(anchors.hashes(), ANCHOR)[anchors.first[:-1]]
        order = np.argsort(wanted, kind="stable")
        for batch in slices(batches, "text"):
            words = Words(batch.column("text"))
            hashes = ngrams(words.hashes(), ANCHOR)
            places = np.flatnonzero(np.isin(hashes, wanted) & (words.left[: len(hashes)] >= ANCHOR))
            found: tuple[list[list], list[list]] = ([[] for _ in range(batch.num_rows)], [[] for _ in range(batch.num_rows)])
            licensed = [0] * batch.num_rows
            until = [0] * batch.num_rows
            rows = words.text[places]
            low, high = np.searchsorted(wanted[order], hashes[places], "left"), np.searchsorted(wanted[order], hashes[places], "right")
            for place, row, a, b in zip(places.tolist(), rows.tolist(), low, high):
                first, end = int(words.first[row]), int(words.first[row + 1])
                for kind, label, automaton in (automata[k] for k in order[a:b]):
                    if n := automaton.match(words.wording(w, 1) for w in range(place, end)):
                        found[kind][row].append({"label": label, "start": place - first, "n": n})
                        licensed[row] += max(0, place + n - max(place, until[row]))
                        until[row] = max(until[row], place + n)
            spans = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("n", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words.counts, pa.int64()), pa.array(found[0], spans), pa.array(found[1], spans), pa.array(licensed, pa.int64())],
                ["doc_id", "n_words", "mentions", "wordings", "licensed_words"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    spans = "array<struct<label:string,start:bigint,n:int>>"
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_words bigint, mentions {spans}, wordings {spans}, licensed_words bigint")
