"""Connected components of an edge table, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.staging import Staging


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return (both.where("v > u").join(least, "u")
                .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def connected_components(edges: DataFrame, staging: Staging) -> DataFrame:
    """``node``, ``root`` for every node of ``edges`` (``u``, ``v``) that is not
    itself the smallest of its component, ``root`` being that smallest node.

    Each step keeps the components and brings every node closer to its root;
    the number of steps grows with the logarithm of the longest chain.  A node
    with very many neighbours is pre-aggregated, and the joins can be split by
    adaptive execution.  Loops, repeated edges and edges with a null end are
    ignored; an empty table has no components.
    """
    edges = staging.keep(edges.where("u != v").select(F.greatest("u", "v").alias("u"),
                                                      F.least("u", "v").alias("v")).distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state
        edges = staging.keep(_small_star(_large_star(edges)))
