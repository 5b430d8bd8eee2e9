"""Quality classifier learned from trusted good documents and unlabelled web text only.

The loss is the non-negative unbiased risk of positive-unlabelled learning: the risk of calling
unlabelled text good, less the part that good text has in it by the class prior, never below zero.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.labelled import sample
from ledgerline.llm.words import WHITE_SPACE, in_slices, separator_table, text_bytes, word_hashes

SAMPLE_ROWS = 6000
HIDDEN = 12
_IN_WORD = separator_table(WHITE_SPACE)

#: Bytes are counted by kind; every other byte is of the first kind.
_KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n", ".,;:'\"()-?", "!", "|"]
_KIND_OF = np.zeros(256, np.int64)
for _number, _letters in enumerate(_KINDS, 1):
    _KIND_OF[list(_letters.encode())] = _number
_KIND_OF[[c for c in range(33, 127) if not _KIND_OF[c]]] = len(_KINDS) + 1
FEATURES = len(_KINDS) + 2 + 5


def text_features(texts: pa.Array) -> np.ndarray:
    """A row of numbers per text: shares of the kinds of bytes, word length, repetition and size."""
    count, kinds = len(texts), len(_KINDS) + 2
    raw, offsets = text_bytes(texts)
    sizes = np.diff(offsets)
    shares = np.zeros((count, kinds))
    step = 1 << 21
    for begin in range(0, len(raw), step):
        part = raw[begin : begin + step]
        row = np.searchsorted(offsets, np.arange(begin, begin + len(part)), "right") - 1
        shares += np.bincount(row * kinds + _KIND_OF[part], minlength=count * kinds).reshape(count, kinds)
    rows, words = word_hashes(texts, _IN_WORD)
    total = np.bincount(rows, minlength=count)

    def repeated(gap: int) -> np.ndarray:
        same = (words[gap:] == words[:-gap]) & (rows[gap:] == rows[:-gap])
        return np.bincount(rows[gap:][same], minlength=count) / np.maximum(total, 1)

    shares /= np.maximum(sizes, 1)[:, None]
    more = [sizes / np.maximum(total, 1) / 20, repeated(1), repeated(2), np.log1p(total) / 10, total == 0]
    return np.concatenate([np.sqrt(shares), np.stack(more, 1)], 1)


@dataclass
class QualityModel:
    """One hidden layer over standardised text features; ``prior`` is the share of good documents it assumed."""

    mean: np.ndarray
    scale: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: float
    prior: float

    def logits(self, features: np.ndarray) -> np.ndarray:
        x = np.clip((features - self.mean) / self.scale, -8, 8)
        return np.tanh(x @ self.w1 + self.b1) @ self.w2 + self.b2

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features), -30, 30)))


def fit_nonnegative(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500) -> QualityModel:
    """Minimise prior * E_good[l(+)] + max(0, E_unlabelled[l(-)] - prior * E_good[l(-)]) by Adam.

    When the second part falls below zero, only it is stepped back up, as the estimator asks for.
    """
    rng = np.random.default_rng(3)
    everything = np.concatenate([good, unlabelled])
    model = QualityModel(
        everything.mean(0),
        everything.std(0) + 1e-3,
        rng.normal(0, 0.3, (good.shape[1], HIDDEN)),
        np.zeros(HIDDEN),
        rng.normal(0, 0.3, HIDDEN),
        0.0,
        prior,
    )
    weights = [model.w1, model.b1, model.w2, np.zeros(1)]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    sets = [np.clip((x - model.mean) / model.scale, -8, 8) for x in (good, unlabelled)]
    for step in range(1, steps + 1):
        batch = [x[rng.integers(0, len(x), 512)] for x in sets]
        hidden = [np.tanh(x @ weights[0] + weights[1]) for x in batch]
        score = [1 / (1 + np.exp(-np.clip(h @ weights[2] + weights[3], -30, 30))) for h in hidden]
        # The loss is 1 - sigmoid for a good label and sigmoid for a bad one: bounded, so outliers weigh little.
        rest = score[1].mean() - prior * score[0].mean()
        slope = [s * (1 - s) / len(s) for s in score]
        if rest >= 0:
            pull = [-2 * prior * slope[0], slope[1]]
        else:
            pull = [prior * slope[0], -slope[1]]
        grads = [1e-4 * weights[0], 0 * weights[1], 1e-4 * weights[2], np.zeros(1)]
        for x, h, p in zip(batch, hidden, pull, strict=True):
            back = np.outer(p, weights[2]) * (1 - h**2)
            for g, more in zip(grads, (x.T @ back, back.sum(0), h.T @ p, p.sum(keepdims=True)), strict=True):
                g += more
        for w, g, (m, v) in zip(weights, grads, moments, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    model.b2 = float(weights[3][0])
    return model


def estimated_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good documents among unlabelled ones, between 0.05 and 0.95.

    A first model tells good documents from unlabelled ones. Above a high score nearly all documents are good, so
    there the unlabelled ones that reach it, over the good ones that do, tell the share. The score is chosen, on
    documents that the model was not fitted on, where this is least after an allowance for small counts.
    """
    if min(len(good), len(unlabelled)) < 2:
        return 0.5
    rng = np.random.default_rng(5)
    good, unlabelled = good[rng.permutation(len(good))], unlabelled[rng.permutation(len(unlabelled))]
    model = fit_nonnegative(good[::2], unlabelled[::2], 0.5)
    held_good, held = np.sort(model.logits(good[1::2])), np.sort(model.logits(unlabelled[1::2]))
    above_good = 1 - np.arange(len(held_good)) / len(held_good)
    above = 1 - np.searchsorted(held, held_good) / len(held)
    allowance = np.sqrt(np.log(40) / 2) * (len(held_good) ** -0.5 + len(held) ** -0.5)
    best = np.argmin((above + allowance) / above_good)
    return float(np.clip(above[best] / above_good[best], 0.05, 0.95))


def _features(text: Column) -> Column:
    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return in_slices(texts, feature_rows)

    def feature_rows(texts: pa.Array) -> pa.Array:
        found = text_features(texts)
        return pa.ListArray.from_arrays(pa.array(range(0, found.size + 1, FEATURES), pa.int32()), pa.array(found.ravel()))

    return features(text)


def _matrix(rows: DataFrame, text: str) -> np.ndarray:
    found = rows.select(_features(F.col(text)).alias("f")).toArrow()["f"].combine_chunks()
    return found.flatten().to_numpy(zero_copy_only=False).reshape(-1, FEATURES)


def train(
    documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", rows: int = SAMPLE_ROWS
) -> QualityModel:
    """Fit on at most ``rows`` trusted good documents and as many drawn from all documents.

    ``labels`` has the key and quality; only its good documents (1) are used, so it may have no others. The
    draw from all documents does not look at labels, so it has good and bad ones in their true shares even if
    every document is labelled. The class prior is estimated from the two samples. If there are no good
    documents to learn from, the model gives every text the score 0.5.
    """
    known = labels.where("quality = 1").select(key).dropDuplicates([key])
    good = _matrix(sample(documents.select(key, text), known, key, rows), text)
    unlabelled = _matrix(sample(documents.select(key, text), documents.select(key), key, rows), text)
    prior = 0.5
    if not len(good) or not len(unlabelled):
        flat = np.zeros(FEATURES)
        bias = float(np.log(prior / (1 - prior)))
        return QualityModel(flat, flat + 1, np.zeros((FEATURES, 1)), np.zeros(1), np.zeros(1), bias, prior)
    return fit_nonnegative(good, unlabelled, estimated_prior(good, unlabelled))


def quality_score(text: Column, model: QualityModel) -> Column:
    """How likely each text is a good document, from 0 to 1; a null text counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return in_slices(texts, lambda part: pa.array(model.scores(text_features(part))))

    return score(text)
