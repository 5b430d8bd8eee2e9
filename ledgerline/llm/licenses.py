"""Find licence wording in texts by templates that are compiled into one automaton over words.

A template is the wording of a licence or notice with marked regions:

- ``[some words]`` may be left out, and regions may be nested;
- ``{0-20}`` stands for 0 to 20 words of any kind, such as the name of a copyright holder.

All other words are mandatory: a place matches only if it has exactly these words in this order. Case,
punctuation and line breaks don't count.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.llm.words import in_slices, separator_table, word_hashes

#: Words are runs of letters, digits and non-ASCII characters.
_IN_WORD = separator_table(bytes(b for b in range(128) if not chr(b).isalnum()))
_MARKUP = re.compile(r"\[|\]|\{(\d+)-(\d+)\}|[^\s\[\]{}]+")

#: Short phrases that name a licence.
NAMES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}

_AS_IS = """the software is provided as is without warranty of any kind express or implied including but not limited to
the warranties of merchantability fitness for a particular purpose and noninfringement in no event shall the
{1-8} be liable for any claim damages or other liability whether in an action of contract tort or otherwise arising
from out of or in connection with the software or the use or other dealings in the software"""

_BSD_TERMS = """redistribution and use in source and binary forms with or without modification are permitted provided that
the following conditions are met [1] redistributions of source code must retain the above copyright notice this list of
conditions and the following disclaimer [2] redistributions in binary form must reproduce the above copyright notice
this list of conditions and the following disclaimer in the documentation and or other materials provided with the
distribution"""

#: Notices and whole licences, each under the label that its matches get.
WORDINGS = {
    "apache-2.0": ["licensed under the apache license version 2 0 [the license]", "apache license version 2 0 january 2004"],
    "bsd-2-clause": [_BSD_TERMS + " this software is provided by"],
    "bsd-3-clause": [_BSD_TERMS + " [3] neither the name of {1-12} may be used to endorse or promote products"],
    "cc-by": ["licensed under [a] [the] [creative commons] cc by 4 0", "creative commons attribution 4 0 international"],
    "cc-by-nc": ["licensed under [a] [the] [creative commons] cc by nc 4 0", "creative commons attribution noncommercial 4 0"],
    "gpl-2.0": ["licensed under the [gnu] general public license version 2", "gnu general public license v2"],
    "gpl-3.0": [
        "licensed under the [gnu] general public license version 3",
        "gnu general public license as published by the free software foundation either version 3 of the license",
        "gnu general public license v3",
    ],
    "isc": [
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
        "granted provided that the above copyright notice and this permission notice appear in all copies"
    ],
    "mit-notice": ["released under the [terms of the] mit license", "licensed under the [terms of the] mit license"],
    "mit-text": [
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction including without limitation the "
        "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
        "persons to whom the software is furnished to do so subject to the following conditions the above copyright "
        "notice and this permission notice [including the next paragraph] shall be included in all copies or substantial "
        "portions of the software " + _AS_IS
    ],
}

SCAN = "struct<n_words: bigint, matches: array<struct<label: string, first_word: bigint, n_words: bigint>>>"
_SCAN = pa.struct(
    [
        ("n_words", pa.int64()),
        ("matches", pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64())]))),
    ]
)
_OTHER, _ANY = 0, 1


class WordingAutomaton:
    """All templates as one automaton; every match is found, from each place where a template can begin."""

    def __init__(self, templates: Mapping[str, Sequence[str]]):
        self.labels = sorted(templates)
        words = sorted({m[0] for texts in templates.values() for t in texts for m in _MARKUP.finditer(t.lower()) if m[0][0] not in "[]{"})
        rows, hashes = word_hashes(pa.array(words, pa.string()), _IN_WORD)
        if len(hashes) != len(words):
            raise ValueError("a word in a template has a character that separates words")
        order = np.argsort(hashes)
        self.hashes, self.codes = hashes[order], order + 2
        self.code = {word: n + 2 for n, word in enumerate(words)}
        self.width = len(words) + 2
        self.edges: set[tuple[int, int, int]] = set()
        self.accepting: list[int] = [-1]
        for number, label in enumerate(self.labels):
            for template in templates[label]:
                self._compile(template.lower(), number)
        edges = np.array(sorted(self.edges), np.int64).reshape(-1, 3)
        self.edge_keys, self.targets = edges[:, 0] * self.width + edges[:, 1], edges[:, 2]
        self.accepts = np.array(self.accepting)

    def _state(self, sources: set[int], code: int) -> int:
        self.accepting.append(-1)
        self.edges |= {(source, code, len(self.accepting) - 1) for source in sources}
        return len(self.accepting) - 1

    def _compile(self, template: str, label: int) -> None:
        ends, before = {0}, []
        for mark in _MARKUP.finditer(template):
            if mark[0] == "[":
                before.append(ends)
            elif mark[0] == "]":
                if not before:
                    raise ValueError(f"a region ends that did not begin: {template}")
                ends = ends | before.pop()
            elif mark[1]:
                least, most = int(mark[1]), int(mark[2])
                reached = ends if least == 0 else set()
                for size in range(1, most + 1):
                    ends = {self._state(ends, _ANY)}
                    reached = reached | ends if size >= least else reached
                ends = reached
            else:
                ends = {self._state(ends, self.code[mark[0]])}
            if 0 in ends or (mark[1] and not ends):
                raise ValueError(f"a template must begin with a mandatory word and have sizes in order: {template}")
        if before or ends == {0}:
            raise ValueError(f"a template is empty or has a region without an end: {template}")
        for state in ends:
            # Templates have states of their own, so each state accepts for one label.
            self.accepting[state] = label

    def _follow(self, states: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each state and next word, the entries that go on and the states that they reach."""
        keys = states * self.width + codes
        left, right = np.searchsorted(self.edge_keys, keys), np.searchsorted(self.edge_keys, keys, "right")
        counts = right - left
        entry = np.repeat(np.arange(len(keys)), counts)
        return entry, self.targets[np.arange(len(entry)) - np.repeat(np.cumsum(counts) - counts - left, counts)]

    def scan(self, texts: pa.Array) -> pa.Array:
        """The number of words of each text and its matches, the longest one for each label and first word."""
        rows, hashes = word_hashes(texts, _IN_WORD)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        codes = np.where(self.hashes[at] == hashes, self.codes[at], _OTHER)
        counts = np.bincount(rows, minlength=len(texts))
        firsts, ends = np.cumsum(counts) - counts, np.cumsum(counts)
        opening = np.zeros(self.width, bool)
        opening[self.edge_keys[self.edge_keys < self.width]] = True
        starts = np.flatnonzero(opening[codes])
        states, step, found = np.zeros(len(starts), np.int64), 0, [np.empty((0, 3), np.int64)]
        while len(starts):
            inside = starts + step < ends[rows[starts]]
            starts, states = starts[inside], states[inside]
            entry, reached = self._follow(states, codes[starts + step])
            free, reached_free = self._follow(states, np.full(len(states), _ANY))
            pairs = np.unique(np.stack([starts[np.concatenate([entry, free])], np.concatenate([reached, reached_free])]), axis=1)
            starts, states = pairs
            step += 1
            done = self.accepts[states] >= 0
            found.append(np.stack([starts[done], self.accepts[states[done]], np.full(done.sum(), step)], 1))
        matches = np.concatenate(found)
        matches = matches[np.lexsort([-matches[:, 2], matches[:, 1], matches[:, 0]])]
        longest = np.ones(len(matches), bool)
        longest[1:] = (matches[1:, :2] != matches[:-1, :2]).any(1)
        start, label, size = matches[longest].T
        row = rows[start]
        names = pa.array(self.labels, pa.string()).take(pa.array(label))
        entries = pa.StructArray.from_arrays([names, pa.array(start - firsts[row]), pa.array(size)], fields=list(_SCAN["matches"].type.value_type))
        offsets = pa.array(np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32))
        lists = pa.ListArray.from_arrays(offsets, entries, type=_SCAN["matches"].type)
        return pa.StructArray.from_arrays([pa.array(counts), lists], fields=list(_SCAN))


def license_matches(text: Column, templates: Mapping[str, Sequence[str]]) -> Column:
    """Each text's number of words and all places where a template matches: label, first word (from 0) and length.

    ``templates`` has the templates of each label. Only A-Z compare as a-z. Of matches that begin at
    the same word and have the same label, the longest is given. Null and empty texts have no words.
    Words compare by 64-bit hashes.
    """
    automaton = WordingAutomaton(templates)

    @F.arrow_udf(SCAN)
    def scan(texts: pa.Array) -> pa.Array:
        return in_slices(texts, automaton.scan)

    return scan(text)


def covered_words(matches: Column) -> Column:
    """How many words stand in at least one match; ``matches`` come in the order of their first words."""
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("words"))

    def add(seen: Column, match: Column) -> Column:
        end = F.greatest(seen["end"], match["first_word"] + match["n_words"])
        new = end - F.greatest(seen["end"], F.least(match["first_word"], end))
        return F.struct(end.alias("end"), (seen["words"] + new).alias("words"))

    return F.aggregate(matches, start, add)["words"]
