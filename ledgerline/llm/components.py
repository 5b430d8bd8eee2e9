"""Connected components of a graph given as edges, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.scratch import saved


def _stars(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step: every node moves towards the smallest node it can see.

    What is joined is written first: Spark can split the neighbours of one node among tasks only if both sides of a join are tables.
    """
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = saved(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m")), "least_neighbours")
    large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    large = saved(large, "component_edges")
    small = saved(large.groupBy("a").agg(F.min("b").alias("m")), "least_neighbours")
    moved = large.join(small, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(small.select("a", F.col("m").alias("b"))).where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge: its smallest node. Edges are columns a and b, in any order.

    Each step is written as a table; only a count and a checksum reach the driver. A node with
    very many neighbours is reduced by partial aggregation before any shuffle.
    """
    current = saved(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(),
        "component_edges",
    )
    seen = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == seen or state[0] == 0:
            break
        seen, current = state, saved(_stars(current), "component_edges")
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
