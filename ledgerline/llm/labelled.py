"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(key: Column, folds: int, fold: int) -> Column:
    """Whether a document is kept apart for testing: crc32 of its key as text, modulo ``folds``, is ``fold``."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds == fold, F.lit(False))


def sample(documents: DataFrame, chosen: DataFrame, key: str, rows: int) -> DataFrame:
    """At most ``rows`` of the documents whose key is in ``chosen``, the same ones at every run."""
    order = F.xxhash64(F.col(key), F.lit(17))
    few = chosen.where(F.col(key).isNotNull()).dropDuplicates([key]).orderBy(order, key).limit(rows)
    return documents.join(few, key)
