"""Byte-level BPE encoding and decoding with the tiktoken library and a local rank file."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SEGMENT_CHARS = 50_000
_MATCH = regex.compile(PATTERN)
#: A space before a character that is no white space always begins a match of its own, whatever stands before it.
_BOUNDARY = re.compile(r" (?=\S)")


@lru_cache(maxsize=4)
def encoding(rank_file: str) -> tiktoken.Encoding:
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("local", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def segments(text: str, size: int = SEGMENT_CHARS) -> Iterator[str]:
    """Cut a text into parts of about ``size`` characters where no match of the pattern is cut."""
    begin = 0
    while len(text) - begin > size:
        cut = _BOUNDARY.search(text, begin + size)
        if cut is None:
            break
        yield text[begin : cut.start()]
        begin = cut.start()
    yield text[begin:]


def encode_text(enc: tiktoken.Encoding, text: str) -> np.ndarray:
    """Token ids of a whole text. A part without safe boundaries is split by the pattern itself."""
    ids: list[np.ndarray] = []
    for part in segments(text):
        if len(part) <= 2 * SEGMENT_CHARS:
            ids.append(np.asarray(enc.encode_ordinary(part), np.int32))
        else:
            for match in _MATCH.finditer(part):
                ids.append(np.asarray(enc._encode_single_piece(match.group()), np.int32))
    return np.concatenate(ids) if ids else np.empty(0, np.int32)


def token_ids(text: Column, rank_file: str) -> Column:
    """The token ids of each text as an array; a null text is encoded as an empty one."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        enc = encoding(rank_file)
        for texts in batches:
            rows = [encode_text(enc, t.as_py() or "") for t in texts]
            ends = np.cumsum([0, *map(len, rows)])
            flat = np.concatenate(rows) if rows else np.empty(0, np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.int32()))

    return encode(text)


def decoded_bytes(ids: Column, rank_file: str) -> Column:
    """The raw bytes that an array of token ids stands for, valid UTF-8 or not; null gives no bytes."""

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        enc = encoding(rank_file)
        for rows in batches:
            yield pa.array([enc.decode_bytes(row.as_py() or []) for row in rows], pa.binary())

    return decode(ids)
