"""From raw documents to training tokens: filter, deduplicate, decontaminate and encode a corpus.

Each stage takes (spark, docs, root) and returns a table that is written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import quality, toxicity
from ledgerline.llm.byte_bpe import decoded_bytes, token_ids
from ledgerline.llm.contamination import without_contaminated
from ledgerline.llm.near_duplicates import without_near_duplicates
from ledgerline.llm.queries import tokenizer_file
from ledgerline.llm.scratch import saved
from ledgerline.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.train(docs, read_table(spark, root, "labels"))
    return docs.where(quality.quality_score(F.col("text"), model) >= 0.5)


def keep_clean(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    model = toxicity.train(docs, read_table(spark, root, "labels"))
    return docs.where(toxicity.toxicity_score(F.col("text"), model) < 0.5)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates: five-word shingles, four fifths of them shared."""
    return without_near_duplicates(docs, words=5, percent=80)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without a benchmark passage."""
    return without_contaminated(docs, read_table(spark, root, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its exact text."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    text = F.coalesce("text", F.lit("")).cast("binary")
    encoded = docs.select("doc_id", "lang", "source", text.alias("raw"), token_ids(F.col("text"), ranks).alias("token_ids"))
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (decoded_bytes(F.col("token_ids"), ranks) == F.col("raw")).alias("exact"),
    )


STAGES = [
    ("quality classifier", keep_good),
    ("toxicity", keep_clean),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", keep_uncontaminated),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), name.replace(" ", "_"))
    return docs
