"""Find benchmark passages in documents, edited ones included.

Edit distance between word sequences is mapped to Hamming distance by the CGK random walk: at each
step a shared random function of the step and the word at hand says whether to move on. Sampled
places of the walk over an item-sized window make its keys; with several walks, a window within
the allowed edits shares a key with its item at the target recall. Pairs that share a key are
confirmed by their exact edit distance.

Windows are taken where they can match at all: if ``d`` edits are allowed, one of ``d + 1`` parts of
an item is found unchanged in any match, so only places that have such a part's words are looked at.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.scratch import saved
from ledgerline.llm.words import _BASE, in_slices, mix, separator_table, word_hashes

MAX_EDITS = 0.2
WALKS = 8
KEYS_PER_WALK = 12
PLACES_PER_KEY = 2
BLOCK_WORDS = 200_000
MATCHES = "array<struct<item_id: bigint, edits: int, first_word: int, n_words: int>>"
_IN_WORD = separator_table(bytes(b for b in range(128) if not chr(b).isalnum()))


def _class_of(length: int) -> int:
    """Items of about equal lengths share walks and windows: a class spans a quarter of its lengths."""
    return int(np.log(max(length, 1)) / np.log(1.25) + 1e-9)


def _grams(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words."""
    count = max(len(words) - size + 1, 0)
    out = np.zeros(count, np.uint64)
    for k in range(size):
        out = mix(out * _BASE + words[k : k + count])
    return out


def walk_keys(
    words: np.ndarray, starts: np.ndarray, length: int, firsts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """The keys of the windows of ``length`` words at ``starts``; before ``firsts`` and from ``ends`` on they read blanks."""
    steps = 2 * length
    rng = np.random.default_rng(length)
    places = rng.integers(0, steps, (WALKS, KEYS_PER_WALK, PLACES_PER_KEY))
    keys = np.zeros((len(starts), WALKS, KEYS_PER_WALK), np.uint64)
    last = np.minimum(starts + length, ends)
    for walk in range(WALKS):
        at = starts.copy()
        seen = np.zeros((steps, len(starts)), np.uint64)
        for step in range(steps):
            inside = (at >= firsts) & (at < last)
            word = np.where(inside, words[np.clip(at, 0, len(words) - 1)], np.uint64(0))
            seen[step] = word
            coin = mix(word ^ np.uint64((walk * 1_000_003 + step + 1) * 0x9E3779B1 % 2**63)) >> np.uint64(63)
            at += coin.astype(np.int64)
        for key in range(KEYS_PER_WALK):
            value = np.full(len(starts), np.uint64(walk * KEYS_PER_WALK + key + 1))
            for place in places[walk, key]:
                value = mix(value * _BASE + seen[place])
            keys[:, walk, key] = value
    return keys.reshape(len(starts), -1)


def edit_distance(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """The least edits that turn ``item`` into some run of ``text``, and where that run begins and ends."""
    cost = np.zeros(len(text) + 1, np.int64)
    begin = np.arange(len(text) + 1)
    steps = np.arange(len(text) + 1)
    for i, word in enumerate(item, 1):
        across = cost[:-1] + (text != word)
        down = cost[1:] + 1
        new = np.concatenate([[i], np.minimum(across, down)])
        origin = np.concatenate([[0], np.where(across <= down, begin[:-1], begin[1:])])
        level = new - steps
        best = np.minimum.accumulate(level)
        source = np.maximum.accumulate(np.where(level == best, steps, 0))
        cost, begin = best + steps, origin[source]
    end = int(cost.argmin())
    return int(cost[end]), int(begin[end]), end


class ItemIndex:
    """Benchmark items of one block, ready to be looked up; its size is bounded, so every executor can have it."""

    def __init__(self, items: list[tuple[int, str]], max_edits: float = MAX_EDITS):
        rows, words = word_hashes(pa.array([text for _, text in items], pa.string()), _IN_WORD)
        self.items: list[tuple[int, np.ndarray, int]] = []
        parts: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
        self.keys: dict[int, dict[int, list[int]]] = {}
        for row, (item_id, _) in enumerate(items):
            own = words[rows == row]
            if not len(own):
                continue
            allowed, number = int(max_edits * len(own)), len(self.items)
            size = len(own) // (allowed + 1)
            gram = min(size, 4)
            kind = _class_of(len(own))
            found = _grams(own, gram)
            for part in range(allowed + 1):
                at = part * size
                parts[gram].append((int(found[at]), kind, at))
            self.items.append((item_id, own, allowed))
            length = self.length(kind)
            table = self.keys.setdefault(kind, defaultdict(list))
            begin = np.zeros(1, np.int64)
            for key in walk_keys(own, begin, length, begin, np.array([len(own)]))[0].tolist():
                table[key].append(number)
        self.parts = {}
        for gram, rows_ in parts.items():
            unique = np.array(sorted(set(rows_)), np.uint64).reshape(-1, 3)
            self.parts[gram] = (unique[:, 0], unique[:, 1].astype(np.int64), unique[:, 2].astype(np.int64))
        self.known = {kind: np.array(sorted(table), np.uint64) for kind, table in self.keys.items()}

    @staticmethod
    def length(kind: int) -> int:
        """The words that the keys of a class read: as many as its shortest items have."""
        return max(1, int(np.ceil(1.25**kind - 1e-6)))

    def windows(self, rows: np.ndarray, words: np.ndarray) -> dict[int, np.ndarray]:
        """For each class of lengths the windows that may match, as pairs of text and place.

        A window belongs to the text that has the part, and begins before it if the text lacks the item's first words.
        """
        found: dict[int, list[np.ndarray]] = defaultdict(list)
        for gram, (hashes, kinds, offsets) in self.parts.items():
            here = _grams(words, gram)
            here[rows[gram - 1 :][: len(here)] != rows[: len(here)]] = 0
            left, right = np.searchsorted(hashes, here), np.searchsorted(hashes, here, "right")
            at = np.flatnonzero(right > left)
            counts = right[at] - left[at]
            entry = np.repeat(left[at] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
            at = np.repeat(at, counts)
            window = np.stack([rows[at], at - offsets[entry]], 1)
            for kind in np.unique(kinds[entry]):
                found[int(kind)].append(window[kinds[entry] == kind])
        return {kind: np.unique(np.concatenate(windows), axis=0) for kind, windows in found.items()}

    def matches(self, texts: pa.Array) -> list[list[dict]]:
        """For each text the items found in it, each with its closest place."""
        rows, words = word_hashes(texts, _IN_WORD)
        firsts = np.searchsorted(rows, np.arange(len(texts) + 1))
        found: dict[tuple[int, int], tuple[int, int, int]] = {}
        for kind, windows in self.windows(rows, words).items():
            row, starts = windows.T
            keys = walk_keys(words, starts, self.length(kind), firsts[row], firsts[row + 1])
            known = self.known[kind]
            hit = known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys
            pairs = {
                (int(row[w]), int(starts[w]), number)
                for w, k in zip(*np.nonzero(hit), strict=True)
                for number in self.keys[kind][int(keys[w, k])]
            }
            for doc, start, number in sorted(pairs):
                item_id, item, allowed = self.items[number]
                best = found.get((doc, number))
                if best and best[0] == 0:
                    continue
                begin = max(int(firsts[doc]), start - allowed)
                end = min(int(firsts[doc + 1]), start + len(item) + 2 * allowed)
                edits, a, b = edit_distance(item, words[begin:end])
                if edits <= allowed and (best is None or edits < best[0]):
                    found[doc, number] = (edits, begin + a - int(firsts[doc]), b - a)
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        for (doc, number), (edits, first, size) in sorted(found.items()):
            item_id = self.items[number][0]
            out[doc].append({"item_id": item_id, "edits": edits, "first_word": first, "n_words": size})
        return out


def item_finders(text: Column, items: DataFrame, key: str, item_text: str, max_edits: float) -> Iterator[Column]:
    """For each block of about BLOCK_WORDS words of items, the column of those that a text contains.

    A block is built when the one before has been used, so the driver and the executors hold few of them at a time.
    """

    def finder(block: list[tuple[int, str]]) -> Column:
        index = ItemIndex(block, max_edits)

        @F.arrow_udf(MATCHES)
        def find(texts: pa.Array) -> pa.Array:
            kind = pa.list_(
                pa.struct([("item_id", pa.int64()), *((n, pa.int32()) for n in ("edits", "first_word", "n_words"))])
            )
            return in_slices(texts, lambda part: pa.array(index.matches(part), kind))

        return find(text)

    block, size = [], 0
    for row in items.select(F.col(key).cast("long"), item_text).where(F.col(item_text).isNotNull()).toLocalIterator():
        block.append((row[0], row[1]))
        size += len(row[1].split())
        if size >= BLOCK_WORDS:
            yield finder(block)
            block, size = [], 0
    if block:
        yield finder(block)


def contaminations(
    documents: DataFrame,
    items: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    max_edits: float = MAX_EDITS,
) -> DataFrame:
    """The benchmark items in each document: the document's key, item_id, edits, first_word and n_words.

    Words are runs of letters and digits with A-Z as a-z. An item is found if at most ``max_edits``
    of its words, rounded down, have to be changed, added or left out. The closest place counts
    (the first of equals). Null or wordless texts and items match nothing; equal items are all given.
    Documents are read once for each block of items, and its matches are written before the next one.
    """
    found = documents.select(key, F.inline(F.array().cast(MATCHES))).limit(0)
    for matches in item_finders(F.col(text), items, item_key, item_text, max_edits):
        found = found.unionByName(saved(documents.select(key, F.inline(matches)), "benchmark_matches"))
    return found


def without_contaminated(
    documents: DataFrame, items: DataFrame, text: str = "text", item_key: str = "item_id", item_text: str = "text", max_edits: float = MAX_EDITS
) -> DataFrame:
    """The documents that contain no benchmark item by the rules of contaminations, with all their columns."""
    left = None
    for matches in item_finders(F.col(text), items, item_key, item_text, max_edits):
        documents = documents if left is None else saved(left, "uncontaminated")
        left = documents.where(F.size(matches) == 0)
    return documents if left is None else left
