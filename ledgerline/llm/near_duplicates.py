"""Near-duplicate documents by a signature-coordinate inverted join over word shingles.

Documents with equal shingle sets are one node from the start. Each node's MinHash signature is
posted as (coordinate, value) pairs. Two signatures that agree in ``t`` of ``k`` coordinates share
one of the ``k - t + 1`` rarest pairs of either, so only those are posted (a pair that no other
node has takes up a place and posts nothing). Within a posting list, agreeing coordinates are
counted against nodes that are not yet joined and the rest are skipped, so a list yields a tree of
links and never all its pairs. The clusters that result hold every true link; in them, links are
confirmed on the full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.key_filter import split_by_keys
from ledgerline.llm.scratch import saved
from ledgerline.llm.words import WHITE_SPACE, in_slices, mix, separator_table, shingle_sets

COORDINATES = 48
MISSED_LINKS = 1e-5
BLOCK_NODES = 4096
BLOCK_SHINGLES = 2_000_000
_VALUE_BITS = np.uint64(58)
_FACTORS = np.random.default_rng(11).integers(0, 2**63, (2, COORDINATES), dtype=np.uint64) | np.uint64(1)
_IN_WORD = separator_table(WHITE_SPACE)
EDGES = "a long, b long"


def least_matches(similarity: float, coordinates: int = COORDINATES, missed: float = MISSED_LINKS) -> int:
    """The largest count of agreeing coordinates that all but ``missed`` of the links at ``similarity`` reach."""
    below, count = 0.0, 0
    while True:
        below += math.comb(coordinates, count) * similarity**count * (1 - similarity) ** (coordinates - count)
        if below > missed:
            return max(count, 1)
        count += 1


def signatures(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each set of shingles its (coordinate, value) pairs as 64-bit numbers, coordinate in the top bits."""
    out = np.empty((len(starts), COORDINATES), np.uint64)
    ends = np.append(starts[1:], len(codes))
    begin = 0
    while begin < len(starts):
        end = max(begin + 1, int(np.searchsorted(ends, starts[begin] + 32768, "right")))
        part, at = codes[starts[begin] : ends[end - 1]], starts[begin:end] - starts[begin]
        held = np.empty_like(part)
        for k in range(COORDINATES):
            np.multiply(part, _FACTORS[0, k], out=held)
            held += _FACTORS[1, k]
            out[begin:end, k] = np.minimum.reduceat(held, at)
        begin = end
    return (mix(out) >> np.uint64(64 - _VALUE_BITS)) | (np.arange(COORDINATES, dtype=np.uint64) << _VALUE_BITS)


def set_hashes(codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One 64-bit number for each set, whatever order it is in."""
    return mix(np.add.reduceat(mix(codes ^ np.uint64(0x5BD1E995)), starts) ^ mix(sizes.astype(np.uint64)))


def _shingled(text: Column, words: int) -> Column:
    @F.arrow_udf("struct<n: bigint, set_id: bigint, keys: array<bigint>>")
    def shingle(texts: pa.Array) -> pa.Array:
        return in_slices(texts, shingle_slice)

    def shingle_slice(texts: pa.Array) -> pa.Array:
        rows, codes = shingle_sets(texts, words, _IN_WORD)
        sizes = np.bincount(rows, minlength=len(texts))
        some = np.flatnonzero(sizes)
        starts = (np.cumsum(sizes) - sizes)[some]
        sets, keys = np.zeros(len(texts), np.int64), np.empty((0, COORDINATES), np.uint64)
        if len(some):
            sets[some] = set_hashes(codes, starts, sizes[some]).view(np.int64)
            keys = signatures(codes, starts)
        lengths = np.where(sizes > 0, COORDINATES, 0)
        offsets = pa.array(np.append(0, np.cumsum(lengths)), pa.int32())
        listed = pa.ListArray.from_arrays(offsets, pa.array(keys.view(np.int64).ravel()))
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(sets, pa.int64(), mask=sizes == 0), listed], ["n", "set_id", "keys"]
        )

    return shingle(text)


def spanning_links(count: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links (first, member) that join what ``similar(one, others)`` joins, over ``count`` nodes.

    Nodes that are joined already are not compared again.
    """
    left = np.arange(count)
    while len(left) > 1:
        first, left = int(left[0]), left[1:]
        waiting = [first]
        while waiting and len(left):
            near = similar(waiting.pop(), left)
            waiting += left[near].tolist()
            yield from ((first, other) for other in left[near].tolist())
            left = left[~near]


def _by_group(groups: int, links: Callable[[pa.Table], list[tuple[int, int]]]):
    """Apply ``links`` to each run of rows that agree in the first ``groups`` columns; rows arrive sorted by them."""

    def edges(found: list[tuple[int, int]]) -> pa.RecordBatch:
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        last = None

        def flush() -> Iterator[pa.RecordBatch]:
            if sum(len(b) for b in held) > 1 and (found := links(pa.Table.from_batches(held))):
                yield edges(found)
            held.clear()

        for batch in batches:
            keys = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(groups)], 1)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
            if len(keys) and (last is None or (keys[0] != last).any()):
                yield from flush()
            bounds = [0, *cuts.tolist(), len(keys)]
            for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
                if begin:
                    yield from flush()
                held.append(batch.slice(begin, end - begin))
            last = keys[-1] if len(keys) else last
        yield from flush()

    return apply


def _matching(least: int):
    def links(rows: pa.Table) -> list[tuple[int, int]]:
        ids = rows["set_id"].to_numpy()
        lists = rows["keys"].combine_chunks()
        keys = lists.flatten().to_numpy().view(np.uint64)
        owner = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy())
        grid = np.repeat(np.arange(1, len(ids) + 1, dtype=np.uint64)[:, None], COORDINATES, 1)  # agrees with nothing
        grid[owner, (keys >> _VALUE_BITS).astype(np.int64)] = keys
        found = spanning_links(len(ids), lambda one, others: (grid[others] == grid[one]).sum(1) >= least)
        return [(ids[a], ids[b]) for a, b in found]

    return links


def _confirmed(words: int, percent: int):
    def links(rows: pa.Table) -> list[tuple[int, int]]:
        rows = rows.combine_chunks()
        owner, codes = shingle_sets(rows["text"].combine_chunks(), words, _IN_WORD)
        ids = rows["set_id"].to_numpy()
        sizes = np.bincount(owner, minlength=len(ids))
        starts = np.cumsum(sizes) - sizes
        distinct, codes = np.unique(codes, return_inverse=True)
        present = np.zeros(len(distinct), bool)

        def similar(one: int, others: np.ndarray) -> np.ndarray:
            size = sizes[one]
            fits = (100 * np.minimum(sizes[others], size) >= percent * np.maximum(sizes[others], size)) & (size > 0)
            near = np.zeros(len(others), bool)
            some = others[fits]
            if len(some):
                own = codes[starts[one] : starts[one] + size]
                present[own] = True
                lengths = sizes[some]
                ends = np.cumsum(lengths)
                at = np.arange(ends[-1]) + np.repeat(starts[some] - (ends - lengths), lengths)
                shared = np.add.reduceat(present[codes[at]].astype(np.int64), ends - lengths)
                present[own] = False
                near[fits] = 100 * shared >= percent * (size + lengths - shared)
            return near

        return [(ids[a], ids[b]) for a, b in spanning_links(len(ids), similar)]

    return links


def _block(weight: str, limit: int) -> tuple[Column, Column]:
    """Into how many blocks of about ``limit`` a weight is dealt, and which of them a row is in."""
    count = F.greatest(F.ceil(F.col(weight) / F.lit(limit)), F.lit(1)).cast("int")
    return count, F.pmod(F.xxhash64("set_id"), count).cast("int")


def _linked(rows: DataFrame, sizes: DataFrame, limit: int, payload: str, links: Callable[[pa.Table], list]) -> DataFrame:
    """Edges that join whatever ``links`` joins within each group.

    ``rows`` has group, set_id, weight, total (the weight of its group) and ``payload``, which ``links``
    compares; ``sizes`` has the totals. A group beyond ``limit`` is dealt to blocks: rows are joined within
    their block, then one row of each part that results. Mostly that leaves one part and few rows outside it,
    and only these are compared with the other blocks. No pair is left out but those that are joined already.
    """

    def found(placed: DataFrame) -> DataFrame:
        place = ["group", "lo", "hi"]
        dealt = placed.select(*place, "set_id", payload).repartition(*place).sortWithinPartitions(*place)
        return saved(dealt.mapInArrow(_by_group(3, links), EDGES), "links")

    def in_parts(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The parts so far as edges, and the rows of large groups with theirs."""
        stars = saved(connected_components(edges), "parts")
        part = F.coalesce("component", "set_id")
        parts = large.join(stars.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("part", part)
        return stars.select(F.col("node").alias("a"), F.col("component").alias("b")), parts.drop("component")

    edges = found(rows.withColumn("lo", F.lit(0)).withColumn("hi", _block("total", limit)[1]))
    if sizes.where(F.col("total") > limit).isEmpty():
        return edges
    large = saved(rows.where(F.col("total") > limit), "large_groups")

    edges, parts = in_parts(edges)
    firsts = parts.groupBy("group", "part").agg(F.min(F.struct("set_id", "weight")).alias("one")).select("group", "one.*")
    firsts = saved(firsts, "first_of_parts")
    totals = saved(firsts.groupBy("group").agg(F.sum("weight").alias("total")), "part_totals")
    firsts = large.drop("total").join(firsts.select("group", "set_id"), ["group", "set_id"], "left_semi").join(totals, "group")
    edges = edges.unionByName(found(firsts.withColumn("lo", F.lit(0)).withColumn("hi", _block("total", limit)[1])))

    edges, parts = in_parts(edges)
    weights = parts.groupBy("group", "part").agg(F.sum("weight").alias("weight"))
    main = weights.groupBy("group").agg(F.max(F.struct("weight", "part")).alias("main"), F.sum("weight").alias("all"))
    main = main.select("group", F.col("main.part").alias("main"), (F.col("all") - F.col("main.weight")).alias("rest"))
    apart = parts.join(saved(main.where("rest > 0"), "main_parts"), "group").withColumn("outside", F.col("part") != F.col("main"))
    (few, low), (many, high) = _block("rest", limit), _block("total", limit)
    outside = apart.where("outside").withColumn("lo", low).withColumn("hi", F.explode(F.sequence(F.lit(0), many - 1)))
    others = apart.withColumn("hi", high).withColumn("lo", F.explode(F.sequence(F.lit(0), few - 1)))
    others = others.where(~(F.col("outside") & (F.col("lo") == low)))
    return edges.unionByName(found(outside.unionByName(others)))


def _labelled(documents: DataFrame, key: str, text: str, words: int, percent: int) -> DataFrame:
    """A row per document: id, text_id (a hash of its text), n shingles and the label of its component, null without words."""
    rows = documents.select(
        F.col(key).cast("long").alias("id"), F.xxhash64(text).alias("text_id"), F.col(text).alias("text")
    )
    sets = rows.select("id", "text_id", _shingled(F.col("text"), words).alias("s")).select("id", "text_id", "s.*")
    sets = saved(sets, "shingle_sets")
    nodes = sets.where("set_id is not null").select("set_id", "keys").dropDuplicates(["set_id"])
    least = least_matches(percent / 100)
    posts = nodes.select("set_id", F.explode("keys").alias("key"))
    shared = posts.groupBy("key").agg(F.count("*").alias("copies")).where("copies > 1")
    places = F.lit(COORDINATES - least + 1) - (F.lit(COORDINATES) - F.size("list"))
    lists = (
        posts.join(shared, "key")
        .groupBy("set_id")
        .agg(F.sort_array(F.collect_list(F.struct("copies", "key"))).alias("list"))
        .withColumn("places", places)
        .where("places > 0")
    )
    lists = saved(lists, "rarest_keys").select(
        "set_id", F.col("list.key").alias("keys"), F.explode(F.slice("list", F.lit(1), F.col("places"))).alias("post")
    )
    posted = lists.select(
        "set_id", "keys", F.col("post.key").alias("group"), F.lit(1).alias("weight"), F.col("post.copies").alias("total")
    )
    candidates = _linked(posted, posted, BLOCK_NODES, "keys", _matching(least))
    clusters = saved(connected_components(candidates), "clusters").withColumnRenamed("node", "set_id")

    members = (
        sets.where("id is not null")
        .join(clusters, "set_id")
        .groupBy("set_id", "component")
        .agg(F.min(F.struct("id", "text_id")).alias("one"), F.first("n").alias("n"))
        .select("set_id", "component", "one.*", "n")
    )
    members = saved(members, "cluster_members")
    weights = members.groupBy("component").agg(F.sum("n").alias("total"))
    members = members.join(weights, "component").withColumnsRenamed({"component": "group", "n": "weight"})
    members = saved(members, "cluster_weights")
    clustered, _ = split_by_keys(rows, "id", members)
    links = _linked(clustered.join(members, ["id", "text_id"]), members, BLOCK_SHINGLES, "text", _confirmed(words, percent))
    found = connected_components(links).withColumnRenamed("node", "set_id")
    return saved(
        sets.select("id", "text_id", "n", "set_id")
        .join(found, "set_id", "left")
        .select("id", "text_id", "n", F.coalesce("component", "set_id").alias("label")),
        "labels",
    )


def near_duplicates(
    documents: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose shingle sets are linked by 100 * intersection >= percent * union.

    Returns a row per document: the key, n_shingles, component_id (the smallest key that can be
    reached over links, its own included) and kept (whether that is its own key). Words are runs
    between ASCII white space with A-Z as a-z. A text of fewer than ``words`` words is one
    shingle; a null text or one without words has none and is linked with nothing. Rows that
    repeat a key each get a row. A row without a key is linked with equal texts only, and is kept if
    none of them has a key.
    """
    labelled = _labelled(documents, key, text, words, percent)
    lowest = saved(labelled.where("label is not null").groupBy("label").agg(F.min("id").alias("component_id")), "lowest_keys")
    component = F.when(F.col("label").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return labelled.join(lowest, "label", "left").select(
        F.col("id").alias(key),
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )


def without_near_duplicates(
    documents: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """Leave one document of each component of near_duplicates, that with the smallest key.

    Rows that repeat a key are told apart by their texts: each stays unless its own text has another
    representative. Of rows that repeat both key and text one is left. Rows without a key stay.
    """
    labelled = _labelled(documents, key, text, words, percent).where("id is not null")
    own = F.struct("id", "text_id")
    first = saved(labelled.where("label is not null").groupBy("label").agg(F.min(own).alias("first")), "first_documents")
    counted = labelled.groupBy("id", "text_id", "label").agg(F.count("*").alias("copies")).join(first, "label", "left")
    counted = counted.withColumn("kept", F.col("label").isNull() | (F.col("first") == own))
    odd = counted.where("copies > 1 or not kept").select(F.col("id").alias(key), F.col("text_id").alias("_text_id"), "kept")
    odd = saved(odd, "repeated_documents")
    suspects, others = split_by_keys(documents, key, odd)
    suspects = suspects.withColumn("_text_id", F.xxhash64(text))
    both = [key, "_text_id"]
    repeated = suspects.join(odd.where("kept").select(both), both, "left_semi").dropDuplicates(both)
    left = suspects.join(odd.select(both), both, "left_anti").unionByName(repeated)
    return others.unionByName(left.drop("_text_id"))
