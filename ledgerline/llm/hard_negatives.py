"""Hard negatives: rows of other labels that score close to, but below, an anchor's own positives.

Rows are written as Parquet blocks, by label and then along a Hilbert curve, so near rows share a block.
Each block keeps its least and greatest value in every dimension (its zone map). Interval arithmetic on
these bounds the scores that a block can hold, which decides the blocks that an anchor's windows must read.
Blocks left out can't change a result, so results are exact, however little the bounds tell apart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.scratch import saved
from ledgerline.llm.top_rows import Top

#: Components are held within this size, so sums of 8,192 products stay exact in a double.
LIMIT = 2**20
BLOCK_ROWS = 2048
#: Blocks grow with the table beyond this many, so the zone maps that tasks get have a bound.
MAX_BLOCKS = 16_384
#: Rows that the curve's place and width are taken from; they change the blocks, never a result.
LAYOUT_ROWS = 10_000
CURVE_AXES, CURVE_BITS = 16, 3
#: Blocks that one task reads for a part of the anchors, the anchors in a part, and those compared at once.
SHARE_BLOCKS = 32
PART_ANCHORS = 1024
QUERIES = 256

BLOCK = (
    "block long, size int, first_label long, last_label long, low array<int>, high array<int>, "
    "ids binary, labels binary, anchors binary, vectors binary"
)
REQUEST = "part long, id long, label long, values array<int>"
HARD_NEGATIVES = (
    "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
)


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of each row of grid cells (values below ``2**bits``) along the Hilbert curve through the grid."""
    x = cells.T.astype(np.int64).copy()
    for level in range(bits - 1, 0, -1):
        side, rest = 1 << level, (1 << level) - 1
        for axis in range(len(x)):
            turned = (x[axis] & side) != 0
            swap = np.where(turned, 0, (x[0] ^ x[axis]) & rest)
            x[0] ^= np.where(turned, rest, swap)
            x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    flip = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= flip
    place = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in x:
            place = place << 1 | (axis >> level & 1)
    return place


def _matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` numbers; missing last components are 0."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy()).astype(np.int64)
    out = np.zeros((len(vectors), width), np.int32)
    at = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[np.repeat(np.arange(len(sizes)), sizes), at] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _lists(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as a column of lists."""
    offsets = pa.array(np.arange(len(matrix) + 1) * matrix.shape[1], pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), pa.int32()))


def _curve(sample: np.ndarray) -> Callable[[Column], Column]:
    """The place on the curve of each vector, in the axes where the sample spreads most."""
    width, spread, middle = sample.shape[1], sample.std(0), sample.mean(0)
    axes = np.argsort(-spread, kind="stable")[:CURVE_AXES]
    step = np.maximum(spread[axes], 1e-9) * 4 / 2**CURVE_BITS
    start = middle[axes] - 2 * spread[axes]

    @F.arrow_udf("long")
    def place(vectors: pa.Array) -> pa.Array:
        cells = np.clip((_matrix(vectors, width)[:, axes] - start) / step, 0, 2**CURVE_BITS - 1)
        return pa.array(hilbert_index(cells.astype(np.int64), CURVE_BITS))

    return place


def _blocks(points: DataFrame, width: int, rows: int, place: Callable[[Column], Column]) -> DataFrame:
    """Pack points into blocks of up to ``rows``; many equal vectors spread over blocks by id."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, waiting, held = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            while held + len(batch) >= rows:
                waiting.append(batch.slice(0, rows - held))
                batch = batch.slice(rows - held)
                yield block(number, waiting)
                number, waiting, held = number + 1, [], 0
            waiting.append(batch)
            held += len(batch)
        if held:
            yield block(number, waiting)

    def block(number: int, batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        vectors, labels = _matrix(table["values"], width), table["label"].to_numpy()
        small = width == 0 or np.abs(vectors).max() < 2**15
        row = {
            "block": number,
            "size": len(table),
            "first_label": labels.min(),
            "last_label": labels.max(),
            "low": vectors.min(0),
            "high": vectors.max(0),
            "ids": table["id"].to_numpy().astype("<i8").tobytes(),
            "labels": labels.astype("<i8").tobytes(),
            "anchors": table["anchor"].to_numpy().astype("?").tobytes(),
            "vectors": vectors.astype("<i2" if small else "<i4").tobytes(),
        }
        return pa.RecordBatch.from_pylist([row], kind)

    whole, part = pa.int64(), pa.list_(pa.int32())
    kind = pa.schema(
        [("block", whole), ("size", pa.int32()), ("first_label", whole), ("last_label", whole), ("low", part), ("high", part)]
        + [(name, pa.binary()) for name in ("ids", "labels", "anchors", "vectors")]
    )
    order = ["label", "place", "id"]
    placed = points.withColumn("place", place(F.col("values"))).repartitionByRange(*order).sortWithinPartitions(*order)
    return placed.select("id", "label", "values", "anchor").mapInArrow(pack, BLOCK)


def _unpacked(block: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors of a block."""
    size, raw = block["size"], block["vectors"]
    width = len(block["low"])
    kind = "<i2" if len(raw) == 2 * size * width else "<i4"
    return np.frombuffer(block["ids"], "<i8"), np.frombuffer(block["labels"], "<i8"), np.frombuffer(raw, kind).reshape(size, width)


def _anchors(blocks: DataFrame) -> DataFrame:
    """The anchors in the blocks. Neighbours make a part of PART_ANCHORS, which read their blocks together."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, seen = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            for block in batch.to_pylist():
                ids, labels, vectors = _unpacked(block)
                at = np.flatnonzero(np.frombuffer(block["anchors"], "?"))
                part = first + (seen + np.arange(len(at))) // PART_ANCHORS
                seen += len(at)
                columns = [pa.array(part), pa.array(ids[at]), pa.array(labels[at]), _lists(vectors[at])]
                yield pa.RecordBatch.from_arrays(columns, ["part", "id", "label", "values"])

    return blocks.mapInArrow(anchors, REQUEST)


@dataclass
class ZoneMaps:
    """What is known of every block without reading it."""

    blocks: np.ndarray
    sizes: np.ndarray
    first_label: np.ndarray
    last_label: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, blocks: DataFrame, width: int) -> ZoneMaps:
        found = blocks.select("block", "size", "first_label", "last_label", "low", "high").toArrow()
        plain = [found[c].to_numpy() for c in ("block", "size", "first_label", "last_label")]
        return cls(*plain, *(_matrix(found[c], width).astype(float) for c in ("low", "high")))

    def needed(self, queries: np.ndarray, labels: np.ndarray, low: np.ndarray, high: np.ndarray, same: bool, best: int) -> np.ndarray:
        """The blocks that may hold one of the ``best`` rows in any window of any query."""
        up, down, own = np.maximum(queries, 0), np.minimum(queries, 0), labels[:, None]
        most = up @ self.high.T + down @ self.low.T
        least = up @ self.low.T + down @ self.high.T
        one_label = (self.first_label == own) & (self.last_label == own)
        beyond = (own < self.first_label) | (own > self.last_label)
        able = ~beyond if same else ~one_label
        enough = one_label & (self.sizes > best) if same else beyond & (self.sizes >= best)
        needed = np.zeros(len(self.blocks), bool)
        for begin, end in zip(low.T, high.T, strict=True):
            begin, end = begin[:, None], end[:, None]
            # A block whose rows all count and all lie in the window sets a score that the others must reach.
            bar = np.where(enough & (least >= begin) & (most <= end), least, -np.inf).max(1, initial=-np.inf)
            needed |= (able & (most >= np.maximum(begin, bar[:, None])) & (least <= end)).any(0)
        return self.blocks[needed]


def _windows(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The score windows of each request; requests with fewer than others get empty ones."""
    low, high = table["low"].to_pylist(), table["high"].to_pylist()
    width = max(map(len, low), default=0)
    return (
        np.array([[*a, *[np.inf] * (width - len(a))] for a in low], float).reshape(len(low), width),
        np.array([[*a, *[-np.inf] * (width - len(a))] for a in high], float).reshape(len(low), width),
    )


def _best_rows(requests: DataFrame, blocks: DataFrame, zones: ZoneMaps, width: int, same: bool, best: int) -> DataFrame:
    """For each window of each request, its ``best`` highest-scoring rows of the same label, or of other labels.

    ``requests`` has part, id, label, values, and low and high, arrays with the bounds of each window.
    """

    def choose(asked: pa.Table) -> pa.Table:
        queries, labels, (low, high) = _matrix(asked["values"], width).astype(float), asked["label"].to_numpy(), _windows(asked)
        found = [np.empty(0, np.int64)]
        for at in range(0, len(asked), QUERIES):
            some = slice(at, at + QUERIES)
            found.append(zones.needed(queries[some], labels[some], low[some], high[some], same, best))
        chosen = np.unique(np.concatenate(found))
        part = np.full(len(chosen), asked["part"][0].as_py())
        return pa.table({"part": part, "share": np.arange(len(chosen)) // SHARE_BLOCKS, "block": chosen})

    def search(asked: pa.Table, read: pa.Table) -> pa.Table:
        queries, labels, (low, high) = _matrix(asked["values"], width).astype(float), asked["label"].to_numpy(), _windows(asked)
        own, out = asked["id"].to_numpy(), []
        for at in range(0, len(asked), QUERIES):
            some = slice(at, at + QUERIES)
            tops = [Top(best, len(own[some])) for _ in range(low.shape[1])]
            for batch in read.to_batches(max_chunksize=1):
                ids, block_labels, vectors = _unpacked(batch.to_pylist()[0])
                scores = queries[some] @ vectors.T.astype(float)
                fits = ((block_labels == labels[some, None]) == same) & (ids != own[some, None])
                for window, top in enumerate(tops):
                    inside = fits & (scores >= low[some, window, None]) & (scores <= high[some, window, None])
                    top.add(np.where(inside, scores, -np.inf), ids)
            for window, top in enumerate(tops):
                out.append((own[some][top.query], np.full(len(top.query), window), top.ids, top.scores.astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.empty(0, np.int64)] * 4
        return pa.table(dict(zip(("id", "window", "other", "score"), columns, strict=True)))

    chosen = saved(
        requests.groupBy("part").applyInArrow(choose, "part long, share long, block long"), "negative_blocks"
    )
    asked = requests.join(chosen.select("part", "share").distinct(), "part")
    read = chosen.toDF("reader", "turn", "block").join(blocks, "block")
    found = asked.groupBy("part", "share").cogroup(read.groupBy("reader", "turn")).applyInArrow(
        search, "id long, window long, other long, score long"
    )
    order = Window.partitionBy("id", "window").orderBy(F.desc("score"), "other")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def hard_negatives(
    rows: DataFrame,
    anchor: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    scale: int = 256,
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
) -> DataFrame:
    """For every anchor and each of its positives, the hardest negatives: one row each, ``rank`` from 1.

    Components count as ``floor(scale * x)``; a score is the inner product of two rows. An anchor's
    positives are its ``positives`` highest-scoring other rows of the same label. Its negatives for one of
    them are the ``negatives`` highest-scoring rows of other labels whose score lies between the
    two shares ``percent`` of the positive's score, bounds included. Equal scores go by smaller key.

    Rows without a key, label or vector, or with a null or non-finite component, take no part. Of rows
    that share a key, the one with the least label and vector counts. Shorter vectors are filled up
    with zeros. Scaled components are held within LIMIT. An anchor without positives has no rows.
    """
    spark = rows.sparkSession
    usable = ~F.exists(F.col(vector), lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    held = F.transform(
        F.col(vector),
        lambda x: F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), F.floor(F.lit(float(scale)) * x.cast("double")))).cast("int"),
    )
    points = (
        rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & usable)
        .select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), held.alias("values"), F.coalesce(anchor, F.lit(False)).alias("anchor"))
        .groupBy("id")
        .agg(F.min(F.struct("label", "values", "anchor")).alias("row"))
        .select("id", "row.*")
    )
    points = saved(points, "negative_points")
    count, width = points.agg(F.count("*"), F.max(F.size("values"))).first()
    if not count:
        return spark.createDataFrame([], HARD_NEGATIVES)
    sample = _matrix(points.select("values").limit(LAYOUT_ROWS).toArrow()["values"], width)
    blocks = saved(_blocks(points, width, max(BLOCK_ROWS, -(-count // MAX_BLOCKS)), _curve(sample)), "negative_blocks")
    zones = ZoneMaps.of(blocks, width)
    requests = saved(_anchors(blocks), "negative_anchors")

    anywhere = requests.withColumn("low", F.array(F.lit(-(2**62)))).withColumn("high", F.array(F.lit(2**62)))
    own = _best_rows(anywhere, blocks, zones, width, True, positives)
    own = own.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("rank", "other", "score"))).alias("own"))
    own = saved(own, "negative_positives")
    least, most = percent
    asked = requests.join(own, "id").select(
        *requests.columns,
        F.transform("own", lambda p: F.ceil(p["score"] * least / 100).cast("long")).alias("low"),
        F.transform("own", lambda p: F.floor(p["score"] * most / 100).cast("long")).alias("high"),
    )
    found = _best_rows(asked, blocks, zones, width, False, negatives)
    positive = F.get(F.col("own"), F.col("window").cast("int"))
    return found.join(own, "id").select(
        F.col("id").alias("anchor_id"),
        positive["other"].alias("positive_id"),
        F.col("rank"),
        F.col("other").alias("negative_id"),
        positive["score"].alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
