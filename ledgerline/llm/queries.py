"""Ready-to-run jobs over a folder of tables: each takes (spark, root) and works on a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import licenses, merkle, near_duplicates, quality, toxicity, warc
from ledgerline.llm.byte_bpe import decoded_bytes, token_ids
from ledgerline.llm.contamination import contaminations
from ledgerline.llm.labelled import held_out
from ledgerline.llm.lexical_search import rank_documents
from ledgerline.llm.page_text import extract_main_text
from ledgerline.llm.token_files import token_file_index, write_token_files
from ledgerline.session import new_run_dir
from ledgerline.sources.tables import read_table

END_ID = 2


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def web_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page as a WARC record and read the archives back: size, digest and kind of each record."""
    folder = new_run_dir(spark, "archives")
    warc.write_archives(read_table(spark, root, "pages"), folder, "page_id", "url", "html")
    return warc.read_archives(spark, folder).select(
        warc.key_of(F.col("record_id")).cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.key_of(F.col("refers_to")).cast("long").alias("refers_to"),
        "complete",
    )


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's token ids as flat binary files and index the documents from the files."""
    manifest = write_token_files(
        read_table(spark, root, "documents"), new_run_dir(spark, "tokens"), tokenizer_file("byte_bpe_50k.json"), END_ID
    )
    return token_file_index(manifest)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document's quality; a third of the labels is held out of training."""
    documents, apart = read_table(spark, root, "documents"), held_out(F.col("doc_id"), 3, 1)
    model = quality.train(documents.select("doc_id", "text"), read_table(spark, root, "labels").where(~apart))
    scored = documents.select("doc_id", apart.alias("held_out"), quality.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    pages = extract_main_text(read_table(spark, root, "pages"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document's toxicity; a fifth of the labels is held out of training."""
    documents, apart = read_table(spark, root, "documents"), held_out(F.col("doc_id"), 5, 0)
    model = toxicity.train(documents, read_table(spark, root, "labels").where(~apart))
    scored = documents.select("doc_id", apart.alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item that a document contains, a fifth of its words edited at most."""
    return contaminations(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def byte_bpe_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document by byte-level BPE, decode it again and digest both."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = read_table(spark, root, "documents").select("doc_id", token_ids(F.col("text"), ranks).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decoded_bytes(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, root, "documents"), words=3, percent=85)


def merkle_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint every document and an edit of it, whose second half comes from the next document."""
    text = F.coalesce("text", F.lit(""))
    documents = read_table(spark, root, "documents").select(
        "doc_id", text.alias("text"), merkle.fingerprint(merkle.merkle_tree(text)).alias("fingerprint")
    )
    pairs = merkle.with_next(documents, "doc_id", ["text", "fingerprint"])
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.left("text", F.length("text") - half), F.left(F.coalesce("next_text", F.lit("")), half))
    pairs = pairs.withColumn("edited", edited)
    pairs = pairs.withColumn("edited_fingerprint", merkle.fingerprint(merkle.merkle_tree(F.col("edited"))))
    own, changed, following = (merkle.fingerprint_leaves(F.col(c)) for c in ("fingerprint", "edited_fingerprint", "next_fingerprint"))
    return pairs.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        merkle.likeness(own, changed).alias("near_edited"),
        merkle.likeness(own, following).alias("near_next"),
    )


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licence names and wordings in every document; the score is the share of its words that stand in them."""
    templates = {label: [phrase] for label, phrase in licenses.NAMES.items()} | licenses.WORDINGS
    scanned = read_table(spark, root, "documents").select(
        "doc_id", licenses.license_matches(F.col("text"), templates).alias("scan")
    )
    matches = F.col("scan.matches")
    named = F.filter(matches, lambda m: m["label"].isin(*licenses.NAMES))
    places = F.transform(named, lambda m: m["first_word"])

    def labels(found: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda m: m["label"]))), ",")

    covered = licenses.covered_words(matches) / F.greatest(F.col("scan.n_words"), F.lit(1))
    return scanned.select(
        "doc_id",
        F.col("scan.n_words").alias("n_words"),
        F.size(named).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        labels(named).alias("base_labels"),
        labels(matches).alias("labels"),
        covered.alias("score"),
    )


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that match each benchmark item best by its terms."""
    return rank_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
