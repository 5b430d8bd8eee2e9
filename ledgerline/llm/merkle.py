"""Merkle-tree fingerprints of documents, in Spark's own functions.

A document is a tree of sections (parted by blank lines), paragraphs (lines) and leaves (runs of
up to five words that end with a sentence). Each node's hash is made of its children's hashes:
equal roots mean equal texts, and only branches that differ have to be followed to find an edit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.key_filter import split_by_keys
from ledgerline.llm.scratch import saved

#: Every character of a line belongs to one leaf: words with the white space around them.
LEAF = r"\s*+(?:\S++(?<![.!?])\s++){0,4}+\S++\s*+|\s*+(?:\S++\s++){1,5}+|\s++"
SECTION_BREAK = r"\n(?=[ \t\r]*\n)"
#: Neighbouring keys go into buckets, and these into wider ones; the first sets how many texts a window holds.
BUCKET_BITS = (6, 22, 38)


def merkle_tree(text: Column) -> Column:
    """The tree of a text: root, and sections of hash and paragraphs of hash and leaves.

    A null text has the tree of an empty one.
    """
    parts = F.split(F.coalesce(text, F.lit("")), SECTION_BREAK, -1)

    def paragraph(line: Column) -> Column:
        leaves = F.transform(F.regexp_extract_all(line, F.lit(LEAF), F.lit(0)), lambda x: F.xxhash64(x))
        return F.struct(leaves.alias("leaves"))

    def hashed(node: Column, children: str, value: str | None = None) -> Column:
        below = node[children][value] if value else node[children]
        return F.struct(F.xxhash64(below, F.size(below)).alias("hash"), node[children].alias(children))

    sections = F.transform(
        parts,
        lambda part: F.struct(
            F.transform(
                F.transform(F.split(part, "\n", -1), paragraph), lambda p: hashed(p, "leaves")
            ).alias("paragraphs")
        ),
    )
    return F.transform(sections, lambda s: hashed(s, "paragraphs", "hash"))


def root(tree: Column) -> Column:
    """The root of a tree as 32 hexadecimal digits."""
    return F.md5(F.array_join(F.transform(tree, lambda s: F.hex(s["hash"])), ",").cast("binary"))


def leaves(tree: Column) -> Column:
    """The distinct leaf hashes of a tree."""
    return F.array_distinct(F.flatten(F.flatten(F.transform(tree["paragraphs"], lambda p: p["leaves"]))))


def fingerprint(tree: Column) -> Column:
    """A tree as text: its root, then the leaves in 8 hexadecimal digits each, by section (.) and paragraph (,)."""

    def short(paragraph: Column) -> Column:
        digits = F.transform(paragraph["leaves"], lambda h: F.lpad(F.hex(F.shiftrightunsigned(h, 32)), 8, "0"))
        return F.array_join(digits, "")

    sections = F.transform(tree["paragraphs"], lambda section: F.array_join(F.transform(section, short), ","))
    return F.concat_ws(":", root(tree), F.array_join(sections, "."))


def fingerprint_leaves(found: Column) -> Column:
    """The distinct leaves in a fingerprint; a null one has none."""
    return F.array_distinct(F.regexp_extract_all(F.coalesce(F.substring_index(found, ":", -1), F.lit("")), F.lit("[0-9A-F]{8}"), F.lit(0)))


def likeness(a: Column, b: Column) -> Column:
    """Twice the shared leaves over all leaves of both: 1 for equal trees, 0 if nothing is shared."""
    total = F.size(a) + F.size(b)
    return F.when(total == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(a, b)) / total)


def changed_paragraphs(a: Column, b: Column) -> Column:
    """Where tree ``b`` differs from tree ``a``: section and paragraph numbers, from 0.

    Sections with equal hashes are passed over whole.
    """

    def differing(pair: Column, number: Column) -> Column:
        lines = F.arrays_zip(pair["a"]["paragraphs"]["hash"].alias("x"), pair["b"]["paragraphs"]["hash"].alias("y"))
        marked = F.transform(
            lines, lambda line, i: F.struct(number.alias("section"), i.alias("paragraph"), (~line["x"].eqNullSafe(line["y"])).alias("differs"))
        )
        return F.when(pair["a"]["hash"].eqNullSafe(pair["b"]["hash"]), F.array().cast(_CHANGES)).otherwise(
            F.filter(marked, lambda m: m["differs"])
        )

    return F.flatten(F.transform(F.arrays_zip(a.alias("a"), b.alias("b")), differing))


_CHANGES = "array<struct<section:int,paragraph:int,differs:boolean>>"


def _followers(keys: DataFrame) -> DataFrame:
    """For the last key of each bucket of neighbouring keys, the first key of the next bucket.

    Buckets are gathered in wider ones level by level, so no task sorts more than 2**16 of them
    but for the last level, which has one row per 2**38 keys. The last key is followed by the first.
    """
    level = keys.groupBy(F.shiftright("key", BUCKET_BITS[0]).alias("b")).agg(
        F.min("key").alias("lo"), F.max("key").alias("hi")
    )
    level = saved(level.drop("b"), "fingerprint_buckets")
    found = []
    for bits in (*BUCKET_BITS[1:], 63):
        group = F.shiftright("lo", bits)
        following = F.lead("lo").over(Window.partitionBy(group).orderBy("lo"))
        found.append(level.select("hi", following.alias("next")).where(F.col("next").isNotNull()))
        level = level.groupBy(group.alias("b")).agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).drop("b")
    negative = F.min(F.when(F.col("lo") >= 0, F.col("lo")))
    ends = level.agg(
        F.max("hi").alias("hi"), F.min("lo").alias("next"), F.max(F.when(F.col("lo") < 0, F.col("hi"))).alias("mid"), negative.alias("up")
    )
    found.append(ends.select("hi", "next"))
    found.append(ends.where("mid < up").select(F.col("mid").alias("hi"), F.col("up").alias("next")))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out.where(F.col("hi").isNotNull()).distinct()


def with_next(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add next_<column> from the row with the next larger key; after the last row comes the first.

    Rows with equal keys follow each other in the order of their hashes. A row without a key has
    no next one, so its next columns are null.
    """
    rows = rows.withColumn("_key", F.col(key).cast("long"))
    steps = saved(_followers(rows.select(F.col("_key").alias("key")).where("key is not null")), "fingerprint_steps")
    bucket = F.shiftright("_key", BUCKET_BITS[0])
    tie = F.xxhash64(*columns)
    # Only the first row of a bucket is needed twice, so the others are kept out of the join's shuffle.
    firsts, _ = split_by_keys(rows, "_key", steps.select(F.col("next").alias("_key")))
    guests = firsts.join(steps.toDF("_last", "_key"), "_key").select(
        *rows.columns, F.shiftright("_last", BUCKET_BITS[0]).alias("_bucket"), tie.alias("_tie"), F.lit(1).alias("_guest")
    )
    own = rows.where("_key is not null").select("*", bucket.alias("_bucket"), tie.alias("_tie"), F.lit(0).alias("_guest"))
    order = Window.partitionBy("_bucket").orderBy("_guest", "_key", "_tie")
    following = [F.lead(c).over(order).alias(f"next_{c}") for c in columns]
    with_key = own.unionByName(guests).select("*", *following).where("_guest = 0")
    types = dict(rows.dtypes)
    without = rows.where("_key is null").select("*", *(F.lit(None).cast(types[c]).alias(f"next_{c}") for c in columns))
    return with_key.drop("_bucket", "_tie", "_guest").unionByName(without).drop("_key")
