"""Web archives (WARC): write pages as segmented, chunk-framed records and read them back whole.

Archives are written and read by Spark's text source, whose line separator plays the part of
the record separator. Files are gzip-compressed and therefore read by one task from start to
end, in a stream, so a record boundary can always be found from Content-Length.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SEGMENT_BYTES = 64 * 1024
CHUNK_BYTES = 8 * 1024
RECORD_END = "\r\n\r\n"
#: Unlike the record end before it, this mark does not overlap with itself, so line readers find every one.
RECORD_START = "WARC/1."
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
CHUNKED = "Transfer-Encoding: chunked\r\n\r\n"

RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
    "payload_bytes long, payload binary, segment_number int, origin_id string, total_length long, "
    "complete boolean"
)


def base32_sha1(data: Column) -> Column:
    """Upper-case base32 of a SHA-1: each 40 bits of it are eight digits."""
    digest = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(digest, 10 * i + 1, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _pieces(data: str, size: int, piece) -> Column:
    """``piece(bytes, index, count)`` for each ``size`` bytes of a binary column; one empty piece if it is empty."""
    count = F.greatest(F.lit(1), F.ceil(F.length(data) / F.lit(size))).cast("int")
    return F.transform(
        F.sequence(F.lit(0), count - 1),
        lambda i: piece(F.substring(F.col(data), i * size + 1, F.lit(size)), i, count),
    )


def _record_id(key: Column, digest: Column) -> Column:
    return F.concat(F.lit("<urn:capture:"), F.coalesce(key.cast("string"), F.lit("")), F.lit(":"), digest, F.lit(">"))


def write_archives(
    pages: DataFrame, folder: str, key: str, url: str, html: str, segment_bytes: int = SEGMENT_BYTES
) -> None:
    """Write one record per page into ``folder``: a response, or a revisit of an equal payload.

    Of pages with equal payloads the one with the smallest key is the response and the others
    refer to it. A null ``html`` is an empty payload; a null ``url`` an empty target; a null key
    is written as an empty one and is never the smallest unless no page of the group has a key.
    Rows that repeat both key and payload are all written. Payloads are framed in chunks, and
    records above ``segment_bytes`` are split into a first segment and continuation records.
    """
    pages = pages.select(
        F.col(key).alias("key"),
        F.regexp_replace(F.coalesce(url, F.lit("")), r"[\r\n]+", " ").alias("url"),
        F.coalesce(html, F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", base32_sha1(F.col("payload")))
    captures = pages.select("key", "digest")
    firsts = captures.groupBy("digest").agg(F.min("key").alias("first"))
    revisits = (
        captures.join(firsts, "digest")
        .where(~F.col("key").eqNullSafe(F.col("first")))
        .select(F.coalesce(F.col("key").cast("string"), F.lit("")).alias("k"), F.col("digest").alias("d"), "first")
        .distinct()
        .withColumn("revisit", F.lit(True))
    )
    at = F.coalesce(pages["key"].cast("string"), F.lit("")) == revisits["k"]
    pages = pages.join(revisits, at & (pages["digest"] == revisits["d"]), "left")

    chunks = _pieces(
        "payload",
        CHUNK_BYTES,
        lambda part, i, n: F.when(F.length(part) == 0, "").otherwise(
            F.concat(F.hex(F.length(part)).cast("binary"), F.lit(b"\r\n"), part, F.lit(b"\r\n")).cast("string")
        ),
    )
    block = F.when(
        F.col("revisit"), F.concat(F.lit(HTTP_HEAD + "Content-Length: "), F.length("payload"), F.lit("\r\n\r\n"))
    ).otherwise(F.concat(F.lit(HTTP_HEAD + CHUNKED), F.array_join(chunks, ""), F.lit("0\r\n\r\n")))
    own_id = _record_id(F.col("key"), F.col("digest"))

    def segment(part: Column, i: Column, n: Column) -> Column:
        head = F.concat(
            F.when(i > 0, F.concat(F.lit("WARC-Type: continuation\r\nWARC-Segment-Origin-ID: "), F.col("id")))
            .when(
                F.col("revisit"),
                F.concat(
                    F.lit("WARC-Type: revisit\r\nWARC-Refers-To: "), _record_id(F.col("first"), F.col("digest"))
                ),
            )
            .otherwise("WARC-Type: response"),
            F.lit("\r\nWARC-Record-ID: "),
            F.when(i > 0, F.concat(F.lit("<urn:segment:"), i + 1, F.lit(":"), F.substring("id", 2, 2**30))).otherwise(
                F.col("id")
            ),
            F.lit("\r\nWARC-Target-URI: "),
            F.col("url"),
            F.lit("\r\nWARC-Payload-Digest: sha1:"),
            F.col("digest"),
            F.when(n > 1, F.concat(F.lit("\r\nWARC-Segment-Number: "), i + 1)).otherwise(""),
            F.when((n > 1) & (i == n - 1), F.concat(F.lit("\r\nWARC-Segment-Total-Length: "), F.length("block")))
            .otherwise(""),
            F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "),
            F.length(part),
            F.lit("\r\n\r\n"),
        )
        return F.concat(F.lit(b"WARC/1.1\r\n"), head.cast("binary"), part).cast("string")

    (
        pages.select("*", own_id.alias("id"), block.cast("binary").alias("block"))
        .select(F.explode(_pieces("block", segment_bytes, segment)).alias("value"))
        .write.option("lineSep", RECORD_END)
        .option("compression", "gzip")
        .text(folder)
    )


def sha1_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in head.split(b"\r\n"))
    return {name.strip().lower().decode("latin-1"): value.strip().decode("utf-8", "replace") for name, _, value in pairs}


def decode_http(block: bytes) -> tuple[bytes, int]:
    """The payload of an HTTP response and its stated length; chunk framing is taken off.

    A frame that breaks off or is no frame ends the payload there.
    """
    head, _, body = block.partition(b"\r\n\r\n")
    fields = _fields(head)
    if fields.get("transfer-encoding", "").lower() == "chunked":
        parts, at = [], 0
        while (end := body.find(b"\r\n", at)) >= 0:
            try:
                size = int(body[at:end].split(b";")[0], 16)
            except ValueError:
                break
            if size <= 0:
                break
            parts.append(body[end + 2 : end + 2 + size])
            at = end + size + 4
        body = b"".join(parts)
    stated = fields.get("content-length", "")
    return body, int(stated) if stated.isdigit() else len(body)


def _record(head: bytes, block: bytes, complete: bool) -> dict:
    fields = _fields(head)
    kind = fields.get("warc-type", "")
    number = int(fields["warc-segment-number"]) if fields.get("warc-segment-number", "").isdigit() else None
    total = fields.get("warc-segment-total-length", "")
    payload, size = (block, len(block)) if number else decode_http(block)
    digest = fields.get("warc-payload-digest", "").rpartition(":")[2]
    if kind == "revisit":
        payload = None
    elif not number:
        digest = sha1_digest(payload)
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": kind,
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "payload_digest": digest,
        "payload_bytes": size,
        "payload": payload,
        "segment_number": number,
        "origin_id": fields.get("warc-segment-origin-id") or fields.get("warc-record-id"),
        "total_length": int(total) if total.isdigit() else None,
        "complete": complete,
    }


def _records(rows: Iterator[tuple[str, bytes]]) -> Iterator[dict]:
    """Join the pieces that the record mark cuts, as far as each record's Content-Length goes."""
    name, held, have, split, need = None, [], 0, 0, 0
    for file, piece in rows:
        if held and file != name:
            yield _record(held[0][: split - 4], b"".join(held)[split:], complete=False)
            held = []
        name = file
        if held:
            held += [RECORD_START.encode(), piece]
            have += len(RECORD_START) + len(piece)
        else:
            split = piece.find(b"\r\n\r\n") + 4
            size = _fields(piece[:split]).get("content-length", "")
            if not size.isdigit():
                continue
            held, have, need = [piece], len(piece), split + int(size)
        if have >= need:
            yield _record(held[0][: split - 4], b"".join(held)[split:need], complete=True)
            held = []
    if held:
        yield _record(held[0][: split - 4], b"".join(held)[split:], complete=False)


def _parser(segments: bool):
    schema = pa.schema(
        [
            *((n, pa.string()) for n in ("record_id", "record_type", "target_uri", "refers_to", "payload_digest")),
            ("payload_bytes", pa.int64()),
            ("payload", pa.binary()),
            ("segment_number", pa.int32()),
            ("origin_id", pa.string()),
            ("total_length", pa.int64()),
            ("complete", pa.bool_()),
        ]
    )

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((f.as_py(), v.as_py()) for b in batches for f, v in zip(b.column(0), b.column(1), strict=True))
        out, size = [], 0
        for record in _records(rows):
            if (record["segment_number"] is not None) != segments:
                continue
            out.append(record)
            size += len(record["payload"] or b"")
            if len(out) >= 5000 or size > 16 << 20:
                yield pa.RecordBatch.from_pylist(out, schema)
                out, size = [], 0
        if out:
            yield pa.RecordBatch.from_pylist(out, schema)

    return parse


def _http_payload(block: Column) -> Column:
    @F.arrow_udf("struct<payload: binary, payload_bytes: bigint, payload_digest: string>")
    def decode(blocks: pa.Array) -> pa.Array:
        rows = [decode_http(block.as_py() or b"") for block in blocks]
        return pa.StructArray.from_arrays(
            [
                pa.array([payload for payload, _ in rows], pa.binary()),
                pa.array([size for _, size in rows], pa.int64()),
                pa.array([sha1_digest(payload) for payload, _ in rows], pa.string()),
            ],
            names=["payload", "payload_bytes", "payload_digest"],
        )

    return decode(block)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the gzip-compressed archives of ``folder``, one row per whole record.

    Segments are grouped by their origin, ordered by number and joined; ``complete`` says whether
    the parts are all there and make up the stated total length. A record that breaks off with
    its file is returned with ``complete`` false. Revisits have no payload but its size and digest.
    """
    lines = (
        spark.read.option("lineSep", RECORD_START)
        .text(folder)
        .select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("value"))
    )
    whole = lines.mapInArrow(_parser(segments=False), RECORD_SCHEMA)
    first = F.col("segment_number") == 1
    joined = (
        lines.mapInArrow(_parser(segments=True), RECORD_SCHEMA)
        .groupBy("origin_id")
        .agg(
            *(
                F.max(F.when(first, F.col(c))).alias(c)
                for c in ("record_id", "record_type", "target_uri", "refers_to", "payload_digest")
            ),
            F.sort_array(F.collect_set(F.struct("segment_number", "payload"))).alias("parts"),
            F.max("total_length").alias("total_length"),
            F.max("segment_number").alias("last"),
            F.min("complete").alias("complete"),
            F.greatest(F.lit(1), F.count_if(first)).alias("copies"),
        )
        .withColumn("block", F.array_join(F.transform("parts", lambda p: p["payload"].cast("string")), "").cast("binary"))
        .withColumn("http", _http_payload(F.col("block")))
        .select(
            "*",
            F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"),
        )
        .select(
            "record_id",
            "record_type",
            "target_uri",
            "refers_to",
            F.col("http.payload_digest").alias("payload_digest"),
            F.col("http.payload_bytes").alias("payload_bytes"),
            F.col("http.payload").alias("payload"),
            F.lit(None).cast("int").alias("segment_number"),
            "origin_id",
            "total_length",
            F.coalesce(
                F.col("complete") & (F.size("parts") == F.col("last")) & (F.length("block") == F.col("total_length")),
                F.lit(False),
            ).alias("complete"),
        )
    )
    return whole.unionByName(joined).drop("segment_number", "origin_id")


def key_of(record_id: Column) -> Column:
    """The page key in a record id that write_archives made; null for an empty one."""
    return F.nullif(F.regexp_extract(record_id, r"^<urn:capture:(.*):[A-Z2-7]{32}>$", 1), F.lit(""))
