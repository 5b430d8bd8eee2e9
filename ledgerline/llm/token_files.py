"""Token files for training: flat unsigned integers plus 64-bit document offsets, read by memory map.

Each part of the corpus is three files: ``.tokens`` (little-endian unsigned integers, 16 bits
wide if the vocabulary allows and 32 otherwise), ``.offsets`` (unsigned 64-bit, one per document
and one for the end, counted in tokens within the part) and ``.ids`` (signed 64-bit document
keys). A manifest table names the parts in order; the position of a part in the whole corpus is
the sum of the sizes of those before it.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.scratch import saved

MANIFEST = "part int, path string, documents long, tokens long, token_bytes int"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids_crc32 long"
NO_KEY = np.iinfo(np.int64).min
REMEMBERED_PIECES = 500_000
JOINED_PIECES = 500
#: Tasks that read files back, at most; each reads one file at a time.
READERS = 2000
#: A space before a character that is no white space always begins a new piece of a byte-level BPE.
_BOUNDARY = re.compile(r" (?=\S)")
#: White space other than space and line feed, and the mark that pieces are cut at.
_UNUSUAL = re.compile(r"[\0\t\r\x0b\x0c\x1c-\x1f\x85\xa0\u1680\u180e\u2000-\u200b\u2028\u2029\u202f\u205f\u3000\ufeff]")
#: A point or comma that does not directly follow a letter or digit may belong to what stands before it.
_LOOSE_MARK = re.compile(r"[.,](?<![^\W_][.,])")


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on each core already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


def pieces(text: str) -> list[str]:
    """Cut a text where a byte-level BPE never merges: before a word's space, around single line feeds, after words."""
    runs = "  " in text or "\n\n" in text or "\n " in text or " \n" in text
    if runs or _UNUSUAL.search(text):
        cuts = [0, *(m.start() for m in _BOUNDARY.finditer(text)), len(text)]
        return [text[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    if not _LOOSE_MARK.search(text):
        text = text.replace(".", "\0.").replace(",", "\0,")
    return text.replace("\n", "\0\n\0").replace(" ", "\0 ").split("\0")


class PieceEncoder:
    """Encodes texts with the tokenizers library, each distinct piece once while it is remembered.

    ``token_type`` must hold every id of the vocabulary.
    """

    def __init__(self, tokenizer_file: str, token_type: np.dtype):
        self.tokenizer = _tokenizer(tokenizer_file)
        self.token_type = token_type
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        #: For each id, whether its token begins with a space, which byte-level BPE writes as this letter.
        self.after_space = np.zeros(max(vocabulary.values()) + 1, bool)
        self.after_space[[n for token, n in vocabulary.items() if token.startswith("\u0120")]] = True

    def _encode_new(self, new: list[str]) -> None:
        """Encode pieces not met before. Those that are a space and a word are joined, as a call for each costs more."""
        words = [p for p in new if p.rfind(" ") == 0 and not p[1:2].isspace() and len(p) > 1]
        groups = [words[i : i + JOINED_PIECES] for i in range(0, len(words), JOINED_PIECES)]
        joined = self.tokenizer.encode_batch_fast(["".join(group) for group in groups], add_special_tokens=False)
        for group, made in zip(groups, joined, strict=True):
            ids = np.array(made.ids, self.token_type)
            begins = np.flatnonzero(self.after_space[ids]) * self.token_type.itemsize
            if len(begins) == len(group):
                data = ids.tobytes()
                cuts = [*begins.tolist(), len(data)]
                self.known.update((piece, data[a:b]) for piece, a, b in zip(group, cuts[:-1], cuts[1:], strict=True))
        others, code = [p for p in new if p not in self.known], self.token_type.char
        for piece, made in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False), strict=True):
            self.known[piece] = array(code, made.ids).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as the bytes of ``token_type`` values."""
        rows = [pieces(text) for text in texts]
        missing = set().union(*rows).difference(self.known)
        if len(self.known) + len(missing) > REMEMBERED_PIECES:  # forget what has not been met for long
            self.known, self.older = {}, self.known
            missing = set().union(*rows)
        again = missing.intersection(self.older)
        self.known.update((piece, self.older[piece]) for piece in again)
        self._encode_new(list(missing - again))
        return [b"".join(map(self.known.__getitem__, row)) for row in rows]


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str, token_type: np.dtype) -> PieceEncoder:
    """One encoder for all tasks of a worker."""
    return PieceEncoder(tokenizer_file, token_type)


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", path))


def _writer(folder: str, tokenizer_file: str, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        vocabulary = max(_tokenizer(tokenizer_file).get_vocab_size(), end_id + 1)
        kind = np.dtype("<u2" if vocabulary <= 1 << 16 else "<u4")
        encoder, end = _encoder(tokenizer_file, kind), np.array([end_id], kind).tobytes()
        store, base = _open(folder)
        path = f"{base}/part-{part:05d}-{uuid.uuid4().hex}"  # a repeated attempt writes files of its own
        offsets, keys, total = [0], [], 0
        store.create_dir(base)
        with store.open_output_stream(f"{path}.tokens") as out:
            for batch in batches:
                rows = [t or "" for t in batch.column(1).to_pylist()]
                for i in range(0, len(rows), 500):
                    for ids in encoder.encode(rows[i : i + 500]):
                        out.write(ids + end)
                        total += (len(ids) + len(end)) // kind.itemsize
                        offsets.append(total)
                keys.append(batch.column(0).fill_null(NO_KEY).to_numpy(zero_copy_only=False))
        if keys:
            for name, data in (("offsets", np.array(offsets, "<u8")), ("ids", np.concatenate(keys).astype("<i8"))):
                with store.open_output_stream(f"{path}.{name}") as out:
                    out.write(data.tobytes())
            name = folder.rstrip("/") + path.removeprefix(base)
            row = {"part": part, "path": name, "documents": len(offsets) - 1, "tokens": total}
            yield pa.RecordBatch.from_pylist([row | {"token_bytes": kind.itemsize}], _MANIFEST_ARROW)

    return write


_MANIFEST_ARROW = pa.schema(
    [
        ("part", pa.int32()),
        ("path", pa.string()),
        ("documents", pa.int64()),
        ("tokens", pa.int64()),
        ("token_bytes", pa.int32()),
    ]
)


def write_token_files(
    documents: DataFrame, folder: str, tokenizer_file: str, end_id: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Encode every text, end it with ``end_id`` and write the files in ascending key order.

    ``folder`` must be a place that all executors can write to by its URI. Returns the manifest:
    part, path, documents, tokens, token_bytes and start, the number of tokens before the part.
    Null texts count as empty, rows without a key come first, rows with equal keys are in the
    order of their texts. An empty table gives no parts.
    """
    ordered = (
        documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
        .repartitionByRange("key")
        .sortWithinPartitions("key", "text")
    )
    parts = saved(ordered.mapInArrow(_writer(folder, tokenizer_file, end_id), MANIFEST), "token_manifest")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return parts.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def _mapped(path: str, kind: str) -> np.ndarray:
    store, name = _open(path)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(name, kind, "r") if store.get_file_info(name).size else np.empty(0, kind)
    with store.open_input_file(name) as file:
        return np.frombuffer(file.read_buffer(), kind)


def read_documents(path: str, token_bytes: int) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """Each document of a part: its key, its offset in the part and its token ids, end id included."""
    offsets, keys = _mapped(f"{path}.offsets", "<u8"), _mapped(f"{path}.ids", "<i8")
    tokens = _mapped(f"{path}.tokens", f"<u{token_bytes}")
    for key, begin, end in zip(keys.tolist(), offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        yield None if key == NO_KEY else key, begin, tokens[begin:end]


def token_file_index(manifest: DataFrame) -> DataFrame:
    """Read every part back: doc_id, start in the whole corpus, n_tokens and the crc32 of its 32-bit ids."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                rows = [
                    (key, part["start"] + begin, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
                    for key, begin, ids in read_documents(part["path"], part["token_bytes"])
                ]
                columns = list(zip(*rows, strict=True))
                names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    parts = manifest.repartition(min(max(manifest.count(), 1), READERS), "part")
    return parts.mapInArrow(read, DOCUMENTS)
