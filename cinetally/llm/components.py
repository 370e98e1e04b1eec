"""Connected components of a large graph by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.session import materialize


def _towards_least(edges: DataFrame) -> DataFrame:
    """One round: every node's larger neighbours, then its smaller ones, move to the least of them."""
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    edges = larger.where("a != b").distinct()
    # Now a > b in every edge.
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    smaller = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return smaller.union(least.select("a", "least")).where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of an edge; the component is its least node.

    ``edges`` has two columns of one orderable type without nulls, in any direction, and may
    repeat edges. Each round hangs nodes onto their least neighbour, which takes a number of
    rounds that grows with the logarithm of the graph's size. The edges of each round are
    kept in the checkpoint folder; Spark's driver sees only their count and checksum.
    """
    edges = materialize(edges.toDF("a", "b").where("a != b").distinct())
    seen = None
    while True:
        state = edges.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            break
        seen = state
        edges = materialize(_towards_least(edges))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b"), F.col("b")).distinct()
    )
