"""A small filter of keys that spares rows without a partner the shuffle of a join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The filter has 2**26 bits in words of 64, so at most 2**20 rows are broadcast, however many keys there are.
FILTER_BITS = 26


def _place(key: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(key.cast("long")), 64 - FILTER_BITS)


def _bit(key: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(_place(key), F.lit(64)).cast("int"))


def split_by_keys(rows: DataFrame, key: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose key may be among ``keys`` (a column of the same name), and rows whose key is not among them.

    No row is in both and none is lost, so a join with ``keys`` needs the first part only. That part
    holds all partners and few others up to some ten million keys; with very many more it nears all
    rows, which costs time but changes no result. Null keys are in the second part.
    """
    words = F.broadcast(
        keys.where(F.col(key).isNotNull())
        .groupBy(F.shiftright(_place(F.col(key)), 6).alias("_filter_word"))
        .agg(F.bit_or(_bit(F.col(key))).alias("_filter_bits"))
    )
    own = F.col(key)
    held = (F.shiftright(_place(own), 6) == F.col("_filter_word")) & (F.col("_filter_bits").bitwiseAND(_bit(own)) != 0)
    held &= own.isNotNull()
    return rows.join(words, held, "left_semi"), rows.join(words, held, "left_anti")
