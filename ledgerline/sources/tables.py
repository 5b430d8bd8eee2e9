"""Reading the input tables of a data folder (``<root>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.session import configure


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``root``; filters and projections reach the scan."""
    configure(spark)
    return spark.read.parquet(table_path(root, name))
