"""Words and word shingles as 64-bit hashes, computed over whole Arrow batches with numpy.

A word is a run of bytes outside a set of separator bytes; A-Z count as a-z. Texts are cut
into pieces of bounded size at separators, so memory does not grow with the longest text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 21
SLICE_BYTES = 2 << 20
WHITE_SPACE = b" \t\n\x0b\x0c\r"
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)[_FOLD] | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def separator_table(separators: bytes) -> np.ndarray:
    """For each byte value, whether it is part of a word."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, end to end, and the offset at which each row begins (plus the end)."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    at = at.astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.empty(0, np.uint8)
    return raw, at - at[0]


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """A string column in slices of about ``size`` bytes, one row at least."""
    offsets, begin = text_bytes(texts)[1], 0
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + size, "right")) - 1)
        yield texts.slice(begin, end - begin)
        begin = end


def in_slices(texts: pa.Array, apply: Callable[[pa.Array], pa.Array], size: int = SLICE_BYTES) -> pa.Array:
    """``apply`` to a string column in slices of about ``size`` bytes, so its working memory does not grow with batches."""
    if not len(texts):
        return apply(texts)
    return pa.concat_arrays([apply(part) for part in slices(texts, size)])


def _pieces(raw: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about PIECE_BYTES that end at a row's end or after a separator."""
    begin, total = 0, len(raw)
    while begin < total:
        end = min(begin + PIECE_BYTES, total)
        row_end = offsets[np.searchsorted(offsets, end, "right") - 1]
        if row_end > begin:
            end = int(row_end)
        else:
            while end < total and in_word[raw[end - 1]]:
                end += 1
        yield begin, end
        begin = end


def word_hashes(column: pa.Array, in_word: np.ndarray, prefix: int = 0) -> tuple[np.ndarray, ...]:
    """The row index and the hash of every word of a string column, in order.

    With ``prefix``, a third array has the hash of each word's first ``prefix`` bytes.
    """
    raw, offsets = text_bytes(column)
    rows, hashes, heads = [np.empty(0, np.int64)], [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
    for begin, end in _pieces(raw, offsets, in_word):
        part = raw[begin:end]
        word = in_word[part]
        first = word.copy()
        first[1:] &= ~word[:-1]
        edges = offsets[np.searchsorted(offsets, begin) : np.searchsorted(offsets, end)] - begin
        first[edges] = word[edges]
        at = np.flatnonzero(word)
        if not len(at):
            continue
        starts = np.flatnonzero(first[at])
        lengths = np.diff(starts, append=len(at))
        powers = np.full(int(lengths.max()), _BASE)
        powers[0] = 1
        powers = np.multiply.accumulate(powers)
        place = np.arange(len(at)) - np.repeat(starts, lengths)
        values = _BYTE_VALUES[part[at]] * powers[place]
        hashes.append(mix(np.add.reduceat(values, starts)))
        if prefix:
            values[place >= prefix] = 0
            heads.append(mix(np.add.reduceat(values, starts)))
        rows.append(np.searchsorted(offsets, at[starts] + begin, "right") - 1)
    found = (np.concatenate(rows), np.concatenate(hashes))
    return (*found, np.concatenate(heads)) if prefix else found


def shingle_sets(column: pa.Array, size: int, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct shingles of ``size`` words, sorted, as row indexes and 64-bit hashes.

    A text of fewer words has its whole word sequence as its one shingle; one without words has none.
    """
    rows, words = word_hashes(column, in_word)
    counts = np.bincount(rows, minlength=len(column))
    firsts = np.cumsum(counts) - counts
    n = len(words)
    code = np.zeros(n, np.uint64)
    width = np.minimum(counts, size)[rows] if n else np.empty(0, np.int64)
    for k in range(size):
        used = width > k
        used[max(n - k, 0) :] = False
        at = np.flatnonzero(used)
        code[at] = mix(code[at] * _BASE + words[at + k])
    place = np.arange(n) - firsts[rows]
    whole = place + width <= counts[rows]
    rows, code = rows[whole], code[whole]
    ends = np.cumsum(np.bincount(rows, minlength=len(column)))
    begin = 0
    for end in ends:
        code[begin:end].sort()
        begin = end
    new = np.ones(len(code), bool)
    new[1:] = (code[1:] != code[:-1]) | (rows[1:] != rows[:-1])
    return rows[new], code[new]
