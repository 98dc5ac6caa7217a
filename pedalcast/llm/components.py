"""Connected components of a graph held in a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcast.llm.tables import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the node's least neighbour."""
    both = edges.union(edges.select("v", "u")).toDF("u", "v")
    least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("m", "u"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the least of them."""
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = down.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.toDF("u", "v")).distinct()


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node that points to another has no further edge, so that
    each component is one node with all others pointing at it."""
    ends = edges.select("u", F.lit(1).alias("points")).union(edges.select("v", F.lit(0)))
    nodes = ends.groupBy("u").agg(F.max("points").alias("points"), F.count("*").alias("edges"))
    return nodes.where("points = 1 and edges > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for every node on an edge ``u, v`` (bigint).

    ``root`` is the least node that edges lead to. Alternating star
    contractions need a number of passes that grows with the logarithm of the
    graph's size; no component is ever gathered in one task. Each pass is a
    written table. An edge from a node to itself is ignored, so a node with no
    other edge has no row.
    """
    edges = edges.select("u", "v").where("u != v")
    while True:
        edges = stored(_small_star(_large_star(edges)), "edges")
        if _only_stars(edges):
            roots = edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
            return roots.union(roots.select(F.col("root").alias("node"), "root").distinct())
