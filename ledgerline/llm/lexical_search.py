"""Rank all documents for many text queries at once, each term set that queries share being summed once.

A document's score for an item is a sum over the item's terms. Items have many terms in common, so the
most shared pairs of terms are joined into sets, these into larger sets, and so on: a graph in which each
set adds up two others, and each item the few sets that are left of it. A task then scores its documents by
one pass through that graph, with one accumulator per set for a group of documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.scratch import saved
from ledgerline.llm.top_rows import Top
from ledgerline.llm.words import separator_table, slices, word_hashes

#: Terms are runs of letters, digits and non-ASCII characters.
_IN_WORD = separator_table(bytes(b for b in range(128) if not chr(b).isalnum()))
#: Items are searched in blocks of about this many characters, so what tasks get has a bound.
BLOCK_CHARS = 250_000
#: Accumulators that a task holds at once: documents times term sets.
CELLS = 2**21
#: Pairs are mined among this many of an item's most shared terms; the others are added one by one.
MINED_TERMS = 256
RANKING = "item_id long, rank int, doc_id long, score long"


def shared_sets(items: list[np.ndarray], terms: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Join the pairs of terms that most items share, then pairs of the results, until no pair is shared.

    Returns the pairs, numbered on from ``terms``, and for each item the sets whose sum it is.
    """
    joined: list[tuple[int, int]] = []
    items = [np.unique(item) for item in items]
    while True:
        total = terms + len(joined)
        used = np.bincount(np.concatenate([np.empty(0, np.int64), *items]), minlength=total)
        pairs = [np.empty(0, np.int64)]
        for item in items:
            common = item[used[item] > 1]
            common = np.sort(common[np.argsort(-used[common], kind="stable")[:MINED_TERMS]])
            left, right = np.triu_indices(len(common), 1)
            pairs.append(common[left] * total + common[right])
        found, counts = np.unique(np.concatenate(pairs), return_counts=True)
        found = found[counts > 1][np.argsort(-counts[counts > 1], kind="stable")]
        partner = np.full(total, -1)
        number = np.full(total, -1)
        for a, b in zip((found // total).tolist(), (found % total).tolist(), strict=True):
            if partner[a] < 0 and partner[b] < 0:
                partner[a], partner[b] = b, a
                number[a] = number[b] = terms + len(joined)
                joined.append((a, b))
        if not len(found):
            return np.array(joined, np.int64).reshape(-1, 2), items
        both = [np.isin(partner[item], item) & (partner[item] >= 0) for item in items]
        items = [np.concatenate([i[~b], np.unique(number[i[b]])]) for i, b in zip(items, both, strict=True)]


@dataclass
class Queries:
    """A block of items with the graph of their shared term sets."""

    keys: np.ndarray
    vocabulary: np.ndarray
    #: A leaf is a term and how often an item repeats it.
    leaf_terms: np.ndarray
    leaf_times: np.ndarray
    pairs: np.ndarray
    sums: list[np.ndarray]

    @classmethod
    def of(cls, keys: np.ndarray, texts: pa.Array) -> Queries:
        rows, words = word_hashes(texts, _IN_WORD)
        vocabulary, terms = np.unique(words, return_inverse=True)
        held, times = np.unique(np.stack([rows, terms]), axis=1, return_counts=True)
        leaves, leaf = np.unique(np.stack([held[1], times]), axis=1, return_inverse=True)
        ends = np.searchsorted(held[0], np.arange(len(texts) + 1))
        pairs, sums = shared_sets([leaf.ravel()[a:b] for a, b in zip(ends, ends[1:], strict=False)], leaves.shape[1])
        return cls(keys, vocabulary, leaves[0], leaves[1], pairs, sums)

    def counts(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For groups of texts: the first one, how often each has each term of the vocabulary, and all its terms."""
        rows, words = word_hashes(texts, _IN_WORD)
        size, group = len(self.vocabulary), max(1, CELLS // (len(self.leaf_terms) + len(self.pairs) + len(self.keys) + 1))
        at = np.minimum(np.searchsorted(self.vocabulary, words), size - 1)
        known = self.vocabulary[at] == words
        totals = np.bincount(rows, minlength=len(texts))
        rows, at = rows[known], at[known]
        for first in range(0, len(texts), group):
            count = min(group, len(texts) - first)
            begin, end = np.searchsorted(rows, [first, first + count])
            cells = np.bincount((rows[begin:end] - first) * size + at[begin:end], minlength=count * size)
            yield first, cells.reshape(count, size), totals[first : first + count]

    def scores(self, counts: np.ndarray, totals: np.ndarray, weights: np.ndarray, documents: int, terms: int) -> np.ndarray:
        """The score of each item (rows) for each document of a group (columns)."""
        sizes = 75 + 25 * totals * documents // terms
        document, term = np.nonzero(counts)
        times = counts[document, term]
        worth = np.zeros((len(self.vocabulary), len(totals)), np.int64)
        worth[term, document] = weights[term] * (1_000_000_000 * times // (1000 * times + 12 * sizes[document]))
        leaves = len(self.leaf_terms)
        partial = np.empty((leaves + len(self.pairs), len(totals)), np.int64)
        np.multiply(worth[self.leaf_terms], self.leaf_times[:, None], out=partial[:leaves])
        for number, (a, b) in enumerate(self.pairs, leaves):
            np.add(partial[a], partial[b], out=partial[number])
        return np.stack([partial[parts].sum(0) for parts in self.sums])


def _statistics(documents: DataFrame, queries: Queries) -> tuple[int, int, np.ndarray]:
    """How many documents have terms, their terms in all, and the documents that hold each term of the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(queries.vocabulary) + 2, np.int64)
        for batch in batches:
            for texts in slices(batch["text"]):
                for _, counts, totals in queries.counts(texts):
                    held += [*(counts > 0).sum(0), (totals > 0).sum(), totals.sum()]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(held))), pa.array(held)], ["place", "held"])

    sums = documents.select("text").mapInArrow(count, "place long, held long").groupBy("place").agg(F.sum("held").alias("held"))
    found = sums.orderBy("place").toArrow()["held"].to_numpy()
    return (int(found[-2]), int(found[-1]), found[:-2]) if len(found) else (0, 0, found)


def _ranked(documents: DataFrame, queries: Queries, best: int) -> DataFrame:
    """The best documents of each item of a block."""
    total, terms, held = _statistics(documents, queries)
    weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = Top(best, len(queries.keys))
        for batch in batches:
            keys = batch["id"].to_numpy()
            for texts in slices(batch["text"]):
                for first, counts, totals in queries.counts(texts):
                    scores = queries.scores(counts, totals, weights, total, terms).astype(float)
                    top.add(np.where(scores > 0, scores, -np.inf), keys[first : first + len(totals)])
                keys = keys[len(texts) :]
        slot = np.full(len(top.ids), TaskContext.get().partitionId() // 256)
        columns = [slot, queries.keys[top.query], top.ids, top.scores.astype(np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["slot", "item_id", "doc_id", "score"])

    found = documents.mapInArrow(rank, "slot long, item_id long, doc_id long, score long") if terms else None
    if found is None:
        return documents.sparkSession.createDataFrame([], RANKING)
    # The tasks' best rows meet in two steps, so the rows of an item don't grow with the number of tasks.
    for groups in (["item_id", "slot"], ["item_id"]):
        order = Window.partitionBy(*groups).orderBy(F.desc("score"), "doc_id")
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return found.select("item_id", "rank", "doc_id", "score")


def rank_documents(
    documents: DataFrame,
    items: DataFrame,
    best: int = 20,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Each item's ``best`` highest-scoring documents: item_id, rank (from 1), doc_id and score.

    Only A-Z compare as a-z. With N documents that have terms, L terms in all of them, n terms in a
    document, df documents that hold a term and tf places of it, a term adds to a document's score
    ``w * (10**9 * tf // (1000 * tf + 12 * m))``, where ``w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))`` and
    ``m = 75 + 25 * n * N // L``. A term that an item repeats counts as often. Equal scores go by smaller doc_id.

    Documents with a score of 0 aren't ranked, so null and empty texts match nothing. Rows without a key
    take no part. Rows that repeat a key are documents of their own; items that share one are ranked as one text.
    """
    spark = documents.sparkSession
    rows = documents.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    asked = items.where(F.col(item_key).isNotNull() & F.col(item_text).isNotNull())
    asked = asked.groupBy(F.col(item_key).cast("long").alias("id")).agg(
        F.concat_ws("\n", F.array_sort(F.collect_list(item_text))).alias("text")
    )
    blocks = -(-(asked.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS)
    ranked = spark.createDataFrame([], RANKING)
    for block in range(blocks):
        few = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).orderBy("id").toArrow()
        queries = Queries.of(few["id"].to_numpy(), few["text"].combine_chunks())
        if len(queries.vocabulary):
            ranked = ranked.unionByName(saved(_ranked(rows, queries, best), "ranked_documents"))
    return ranked
