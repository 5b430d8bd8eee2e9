"""The best rows for many queries at once, kept while scores come in block by block."""

from __future__ import annotations

import numpy as np


class Top:
    """The best rows seen so far for each of some queries: highest scores first, then smallest ids."""

    def __init__(self, best: int, queries: int):
        self.best = best
        self.bar = np.full(queries, -np.inf)
        self.query, self.ids, self.scores = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in a block's scores, one row per query; minus infinity stands for rows that don't count."""
        if scores.shape[1] >= self.best:
            self.bar = np.maximum(self.bar, np.partition(scores, -self.best, axis=1)[:, -self.best])
        query, at = np.nonzero((scores >= self.bar[:, None]) & (scores > -np.inf))
        query = np.concatenate([self.query, query])
        ids, scores = np.concatenate([self.ids, ids[at]]), np.concatenate([self.scores, scores[query[len(self.query) :], at]])
        order = np.lexsort([ids, -scores, query])
        query = query[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        kept = order[place < self.best]
        self.query, self.ids, self.scores = query[place < self.best], ids[kept], scores[kept]
