"""Toxicity classifier: a small convolutional network over hashed word embeddings, trained in numpy.

A word's vector is the sum of those of its own bucket and of its beginning's bucket. Filters over
one, two and three words are applied at every place, each filter's largest value in the document is
kept, and a logistic layer weighs them. The cut between toxic and clean is set for each language,
which is told from the text itself.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.labelled import sample
from ledgerline.llm.words import in_slices, separator_table, word_hashes

SAMPLE_ROWS = 2500
SAMPLE_WORDS = 5000
BUCKETS = 1 << 16
PREFIX_BYTES = 4
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 4
_IN_WORD = separator_table(bytes(b for b in range(128) if not chr(b).isalnum()))


def word_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The row of every word, and its two buckets: that of the word and that of its beginning."""
    rows, words, heads = word_hashes(texts, _IN_WORD, PREFIX_BYTES)
    buckets = np.stack([words % np.uint64(BUCKETS), heads % np.uint64(BUCKETS) + np.uint64(BUCKETS)], 1)
    return rows, buckets.astype(np.int32)


@dataclass
class ToxicityModel:
    embedding: np.ndarray  # (2 * BUCKETS, DIMENSIONS)
    filters: list[np.ndarray]  # for each width (width, DIMENSIONS, FILTERS)
    bias: np.ndarray  # a bias for each filter
    weights: np.ndarray
    offset: float
    languages: np.ndarray  # (BUCKETS, languages): log-likelihood of each word bucket
    cuts: np.ndarray  # for each language the logit from which a text is toxic

    def maps(self, rows: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        """Each filter's value at each word; words beyond a document's end count as zero vectors."""
        vectors = self.embedding[buckets[:, 0]] + self.embedding[buckets[:, 1]]
        out = []
        for width, filters in zip(WIDTHS, self.filters, strict=True):
            found = vectors @ filters[0]
            for k in range(1, width):
                same = (rows[k:] == rows[:-k])[:, None]
                found[:-k] += (vectors[k:] @ filters[k]) * same
            out.append(found)
        return np.concatenate(out, 1) + self.bias

    def pooled(self, rows: np.ndarray, buckets: np.ndarray, count: int) -> np.ndarray:
        """The largest value of each filter in each document, at least 0."""
        out = np.zeros((count, len(self.bias)), np.float32)
        if len(rows):
            starts = np.flatnonzero(np.diff(rows, prepend=-1))
            out[rows[starts]] = np.maximum(np.maximum.reduceat(self.maps(rows, buckets), starts), 0)
        return out

    def language(self, rows: np.ndarray, buckets: np.ndarray, count: int) -> np.ndarray:
        total = np.zeros((count, self.languages.shape[1]))
        if len(rows):
            starts = np.flatnonzero(np.diff(rows, prepend=-1))
            total[rows[starts]] = np.add.reduceat(self.languages[buckets[:, 0]], starts)
        return total.argmax(1)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Toxicity of each text from 0 to 1; 0.5 is the cut of the text's language."""
        count, scores = len(texts), []
        for begin in range(0, count, 256):
            part = texts.slice(begin, 256)
            rows, buckets = word_buckets(part)
            logits = self.pooled(rows, buckets, len(part)) @ self.weights + self.offset
            scores.append(logits - self.cuts[self.language(rows, buckets, len(part))])
        return 1 / (1 + np.exp(-np.clip(np.concatenate(scores) if scores else np.empty(0), -30, 30)))


def _log_odds(firsts: np.ndarray, buckets: np.ndarray, toxic: np.ndarray, learned: np.ndarray) -> np.ndarray:
    """For each bucket how much more often toxic documents have it than clean ones, shrunk for rare buckets."""
    misses, hits = np.zeros((2, 2 * BUCKETS))
    for document in learned:
        seen = np.unique(buckets[firsts[document] : firsts[document + 1]])
        (hits if toxic[document] else misses)[seen] += 1
    toxic = toxic[learned]
    share = max(toxic.sum(), 1) / max((~toxic).sum(), 1)
    return np.log((hits + 2 * share) / (misses * share + 2 * share))


def fit(rows: np.ndarray, buckets: np.ndarray, toxic: np.ndarray, language: np.ndarray, epochs: int = 12) -> ToxicityModel:
    """Train on documents given as words in order. Every fifth document only serves to set the cuts."""
    rng = np.random.default_rng(5)
    count, languages = len(toxic), int(language.max(initial=0)) + 1
    tuning = np.arange(count) % 5 == 4 if count >= 200 else np.zeros(count, bool)
    words = np.bincount(buckets[:, 0] * languages + language[rows], minlength=BUCKETS * languages)
    words = words.reshape(BUCKETS, languages)
    likelihood = np.log((words + 0.1) / (words.sum(0) + 0.1 * BUCKETS))
    model = ToxicityModel(
        rng.normal(0, 0.05, (2 * BUCKETS, DIMENSIONS)).astype(np.float32),
        [rng.normal(0, 0.1, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS],
        np.zeros(len(WIDTHS) * FILTERS, np.float32),
        np.full(len(WIDTHS) * FILTERS, 0.5, np.float32),
        -2.0,
        likelihood.astype(np.float32),
        np.zeros(languages),
    )
    if not toxic.any() or toxic.all():
        return model
    # Max pooling hands each document's error to a few words; start from what tells the classes apart.
    firsts = np.searchsorted(rows, np.arange(count + 1))
    learned = np.flatnonzero(~tuning)
    model.embedding[:, 0] = _log_odds(firsts, buckets, toxic, learned) / 2
    for filters in model.filters:
        filters[0, 0] = 0.5
    balance = np.where(toxic, (~toxic).sum() / max(toxic.sum(), 1), 1.0)
    balance /= balance.mean()
    for epoch in range(epochs):
        rate = 0.2 / (1 + epoch / 4)
        for batch in np.array_split(rng.permutation(learned), max(1, len(learned) // 64)):
            places = np.concatenate([np.arange(firsts[d], firsts[d + 1]) for d in batch])
            own = np.repeat(np.arange(len(batch)), firsts[batch + 1] - firsts[batch])
            _step(model, own, buckets[places], toxic[batch], balance[batch], rate)
    checked = tuning if tuning.any() else np.ones(count, bool)
    logits, guessed = np.zeros(count), np.zeros(count, int)
    for begin in range(0, count, 64):  # a few documents at a time, for the memory's sake
        end = min(begin + 64, count)
        part = slice(firsts[begin], firsts[end])
        some = (rows[part] - begin, buckets[part], end - begin)
        logits[begin:end] = model.pooled(*some) @ model.weights + model.offset
        guessed[begin:end] = model.language(*some)
    overall = _cut(logits[checked], toxic[checked], 0.0)
    for k in range(languages):
        mine = checked & (guessed == k)
        model.cuts[k] = _cut(logits[mine], toxic[mine], overall) if toxic[mine].sum() >= 5 else overall
    return model


def _step(model, rows, buckets, toxic, balance, rate) -> None:
    """One gradient step; only the words where a filter has its largest value in a document take part."""
    maps = model.maps(rows, buckets) if len(rows) else np.empty((0, len(model.bias)), np.float32)
    pooled = np.zeros((len(toxic), len(model.bias)), np.float32)
    starts = np.flatnonzero(np.diff(rows, prepend=-1))
    if len(starts):
        pooled[rows[starts]] = np.maximum.reduceat(maps, starts)
    active = np.maximum(pooled, 0)
    error = (1 / (1 + np.exp(-np.clip(active @ model.weights + model.offset, -30, 30))) - toxic) * balance / len(toxic)
    back = error[:, None] * model.weights * (pooled > 0)
    model.weights -= rate * (active.T @ error + 1e-4 * model.weights).astype(np.float32)
    model.offset -= rate * float(error.sum())
    for j in range(maps.shape[1]):
        width, filters = WIDTHS[j // FILTERS], model.filters[j // FILTERS]
        at = np.flatnonzero(maps[:, j] == pooled[rows, j]) if len(rows) else np.empty(0, int)
        at = at[np.diff(rows[at], prepend=-1) > 0]
        push = back[rows[at], j].astype(np.float32)
        model.bias[j] -= rate * float(push.sum())
        for k in range(width):
            there = np.minimum(at + k, len(rows) - 1)
            inside = (at + k < len(rows)) & (rows[there] == rows[at])
            hit, force = buckets[there[inside]], push[inside]
            vectors = model.embedding[hit[:, 0]] + model.embedding[hit[:, 1]]
            change = force[:, None] * filters[k, :, j % FILTERS]
            filters[k, :, j % FILTERS] -= rate * (vectors.T @ force)
            for side in (0, 1):
                np.subtract.at(model.embedding, hit[:, side], rate * change)


def _cut(logits: np.ndarray, toxic: np.ndarray, default: float) -> float:
    """The logit that best parts toxic from clean documents, midway between the nearest two."""
    if not toxic.any() or toxic.all():
        return default
    order = np.argsort(logits)
    values, bad = logits[order], toxic[order]
    right = np.concatenate([[0], np.cumsum(~bad)]) + np.concatenate([np.cumsum(bad[::-1])[::-1], [0]])
    best = np.flatnonzero(right == right.max())
    at = int(best[len(best) // 2])
    return float((values[max(at - 1, 0)] + values[min(at, len(values) - 1)]) / 2)


def _buckets(text: Column) -> Column:
    @F.arrow_udf("array<int>")
    def buckets(texts: pa.Array) -> pa.Array:
        return in_slices(texts, bucket_rows)

    def bucket_rows(texts: pa.Array) -> pa.Array:
        rows, found = word_buckets(texts)
        ends = np.append(0, np.cumsum(2 * np.bincount(rows, minlength=len(texts))))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found.ravel()))

    return buckets(text)


def train(
    documents: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    rows: int = SAMPLE_ROWS,
    words: int = SAMPLE_WORDS,
) -> ToxicityModel:
    """Fit on at most ``rows`` toxic and ``rows`` clean labelled documents of at most ``words`` words.

    These bounds hold for what reaches the driver, however long texts are; every text is scored whole.
    ``labels`` has the key and toxic (0 or 1). The ``lang`` column only teaches the model to tell
    languages apart by their words; scores do not use it. Without labels every text scores low.
    """
    documents = documents.select(key, text, F.coalesce(lang, F.lit("")).alias("lang"))
    known = labels.where("toxic in (0, 1)").select(key, "toxic")
    parts = [sample(documents, known.where(F.col("toxic") == kind), key, rows) for kind in (0, 1)]
    # Long texts become null here and go below: Spark would apply a filter before the join, to all documents.
    own = _buckets(F.col(text))
    found = parts[0].unionByName(parts[1]).select(key, "lang", "toxic", F.when(F.size(own) <= 2 * words, own).alias("words"))
    found = found.toArrow().filter(pc.field("words").is_valid()).sort_by(key)
    words = found["words"].combine_chunks()
    lengths = words.value_lengths().to_numpy(zero_copy_only=False) // 2
    buckets = words.flatten().to_numpy(zero_copy_only=False).reshape(-1, 2)
    language = np.unique(found["lang"].to_numpy(zero_copy_only=False).astype(str), return_inverse=True)[1]
    toxic = found["toxic"].to_numpy(zero_copy_only=False).astype(bool)
    order = np.random.default_rng(1).permutation(len(toxic))
    starts = np.cumsum(lengths) - lengths
    parts = [buckets[starts[d] : starts[d] + lengths[d]] for d in order]
    buckets = np.concatenate(parts) if parts else np.empty((0, 2), np.int32)
    return fit(np.repeat(np.arange(len(order), dtype=np.int32), lengths[order]), buckets, toxic[order], language[order])


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """How likely each text is toxic, from 0 to 1; a null text counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return in_slices(texts, lambda part: pa.array(model.scores(part)))

    return score(text)
