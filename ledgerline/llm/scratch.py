"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerline.session import new_run_dir


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet below spark.checkpoint.dir and read it back.

    This cuts the lineage, so a lost executor costs no recomputation of what came before,
    and it gives the planner the table's real size.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
