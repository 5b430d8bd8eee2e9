"""Round trips through archives, token files and byte-level BPE. All texts are made up for the tests."""

import base64
import hashlib
import os
import zlib

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm import byte_bpe, token_files, warc
from ledgerline.session import new_run_dir

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
TEXTS = ["", None, "one", "é\n\n  two \t x", "a.b, c... d's", "WARC/1.1\r\n\r\nWARC/1.0\r\nContent-Length: 3\r\n\r\n", "w " * 3000]


def test_archives_give_back_every_payload(spark):
    rows = [(n, f"http://h/{n}\r\nx", t, n) for n, t in enumerate(TEXTS)]
    rows += [(50, None, "one", 0), (50, None, "one", 0), (None, "u", "one", 0), (60, "u", "w " * 3000, 0), (None, None, None, 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload long")
    folder = new_run_dir(spark, "test_archives")
    warc.write_archives(pages, folder, "page_id", "url", "html", segment_bytes=100)
    found = warc.read_archives(spark, folder).collect()
    assert len(found) == len(rows) and all(r["complete"] for r in found)
    first = {}
    for key, _, text, _ in rows:
        if key is not None:
            first.setdefault(text or "", key)
    want = []
    for key, _, text, _ in rows:
        data = (text or "").encode()
        revisit = key != first[text or ""]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        want.append((key, len(data), digest, "revisit" if revisit else "response", None if revisit else data))
    keys = {r["record_id"]: r["record_id"].split(":")[2] for r in found}
    got = [
        (int(keys[r["record_id"]]) if keys[r["record_id"]] else None, r["payload_bytes"], r["payload_digest"], r["record_type"],
         None if r["payload"] is None else bytes(r["payload"]))
        for r in found
    ]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_archives_of_an_empty_table(spark):
    folder = new_run_dir(spark, "test_archives")
    warc.write_archives(spark.createDataFrame([], "k long, u string, h string"), folder, "k", "u", "h")
    assert warc.read_archives(spark, folder).count() == 0


def test_a_record_that_breaks_off_is_marked():
    head = b"1\r\nWARC-Type: response\r\nWARC-Record-ID: <x>\r\nContent-Length: 50\r\n\r\n"
    found = list(warc._records(iter([("a", b""), ("a", head + b"HTTP/1.1 200 OK\r\n\r\nhalf"), ("b", b"")])))
    assert [(r["complete"], r["payload"]) for r in found] == [(False, b"half")]


def test_token_files_equal_the_tokenizer(spark):
    rows = [(i, t) for i, t in zip([5, 3, 9, 3, None, 1, 7], TEXTS, strict=True)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    manifest = token_files.write_token_files(documents, new_run_dir(spark, "test_tokens"), TOKENIZER, 2)
    found = sorted(token_files.token_file_index(manifest).collect(), key=lambda r: r["start"])
    encode = token_files._tokenizer(TOKENIZER).encode
    start = 0
    for row, (key, text) in zip(found, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")), strict=True):
        ids = [*encode(text or "", add_special_tokens=False).ids, 2]
        crc = zlib.crc32(np.array(ids, "<u4").tobytes())
        assert tuple(row) == (key, start, len(ids), crc)
        start += len(ids)
    empty = token_files.write_token_files(documents.limit(0), new_run_dir(spark, "test_tokens"), TOKENIZER, 2)
    assert token_files.token_file_index(empty).count() == 0


def test_pieces_encode_like_whole_texts():
    rng = np.random.default_rng(1)
    letters = list("ab ' \n \t.,_1é\xa0　|s\0")
    texts = ["".join(rng.choice(letters, rng.integers(0, 30))) for _ in range(3000)]
    encoder = token_files.PieceEncoder(TOKENIZER, np.dtype("<u2"))
    whole = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(b, "<u2").tolist() for b in encoder.encode(texts)] == [e.ids for e in whole]


def test_bpe_decodes_to_the_same_bytes(spark):
    texts = [*TEXTS, "long " * 30_000, "\n" * 300_000, "x" * 120_000 + " y"]
    documents = spark.createDataFrame([(n, t) for n, t in enumerate(texts)], "n long, text string")
    encoded = documents.withColumn("ids", byte_bpe.token_ids(F.col("text"), RANKS))
    found = encoded.select("text", "ids", byte_bpe.decoded_bytes(F.col("ids"), RANKS).alias("raw")).collect()
    assert len(found) == len(texts)
    for row in found:
        assert bytes(row["raw"]) == (row["text"] or "").encode()
        if len(row["text"] or "") < 200_000:
            assert row["ids"] == byte_bpe.encoding(RANKS).encode_ordinary(row["text"] or "")


def test_bpe_cuts_only_between_matches():
    rng = np.random.default_rng(2)
    enc = byte_bpe.encoding(RANKS)
    for _ in range(300):
        text = "".join(rng.choice(list("ab  \n.'s1"), 60))
        parts = list(byte_bpe.segments(text, 5))
        assert "".join(parts) == text
        assert [i for p in parts for i in enc.encode_ordinary(p)] == enc.encode_ordinary(text)
