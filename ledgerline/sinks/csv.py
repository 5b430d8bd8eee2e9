"""CSV exports: per-entity append folders and replaceable dimension exports.

Every CSV part file Spark writes carries its own header line, so a folder of
parts reads back with ``header=True`` and never shows a header as data.
Timestamps are written in UTC with their offset and microseconds, so they
read back equal.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.sinks.fs import list_dirs

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSxxx"
_SAFE_ID = re.compile(r"^[A-Za-z0-9_.=-]+$")


# Text reads back as it was: outer spaces, quotes, backslashes, line breaks, and empty text apart from null.
EXACT_TEXT = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# A file with line breaks in its fields is read by one task.
RECORDS_PER_FILE = 1_000_000


def _reader(spark: SparkSession):
    return (
        spark.read.options(**EXACT_TEXT)
        .option("header", "true")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("multiLine", "true")
        .option("nullValue", "\u0001")
    )


def _writer(df: DataFrame):
    return (
        df.write.options(**EXACT_TEXT)
        .option("header", "true")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("maxRecordsPerFile", RECORDS_PER_FILE)
    )


def append_batch(df: DataFrame, folder: str, load_id: str) -> bool:
    """Add one batch to an append-only CSV folder as ``batch-<load_id>``.

    Earlier batches are never rewritten. Writing the same load id again
    replaces only that batch, so a rerun after a crash adds no repeats.
    An empty batch writes nothing; returns whether anything was written.
    """
    if not _SAFE_ID.match(load_id):
        raise ValueError(f"load id must be a plain token: {load_id!r}")
    if df.isEmpty():
        return False
    _writer(df).mode("overwrite").csv(f"{folder.rstrip('/')}/batch-{load_id}")
    return True


def read_folder(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """All committed batches of a CSV folder, read with their headers."""
    batches = [
        f"{folder.rstrip('/')}/{d}" for d in list_dirs(spark, folder) if d.startswith("batch-")
    ]
    if not batches:
        return spark.createDataFrame([], schema)
    return (
        _reader(spark).schema(schema).csv(batches)
    )


def replace_export(df: DataFrame, path: str) -> None:
    """Write ``df`` as the CSV export at ``path`` (a folder of parts), replacing the previous export."""
    _writer(df).mode("overwrite").csv(path)


def first_line_and_rows(spark: SparkSession, path: str) -> DataFrame:
    """One row about an export: its header, as the first line of its files has it, and its number of records."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.monotonically_increasing_id().alias("n"), F.col("_metadata.file_block_start").alias("block"), "value"
    )
    header = lines.where("block = 0").agg(F.min_by("value", "n").alias("header"))
    return header.withColumn("data_rows", F.lit(_reader(spark).csv(path).count()).cast("bigint"))
