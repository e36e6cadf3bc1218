"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each
iteration roughly halves path lengths, the edge count never grows, and a node's neighbours are only
ever aggregated, never collected into a list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from penstock.sources.tables import materialise


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    """Return the minimum neighbour of each node that has a neighbour smaller than itself."""
    return edges.groupBy(F.col("high").alias("node")).agg(
        F.min("low").alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _smallest_neighbours(edges).withColumnRenamed("node", "low")
    joined = edges.join(min_neighbours, "low", "left")
    return joined.select("high", F.coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = _smallest_neighbours(edges).withColumnRenamed("node", "high")
    child = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = edges.join(min_neighbours, "high")
    return joined.select(child.alias("high"), F.col("smallest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has exactly one edge."""
    ends = edges.select(F.posexplode(F.array("low", "high")).alias("is_high", "node"))
    nodes = ends.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("edges")
    )
    return nodes.where((F.col("is_high") == 1) & (F.col("edges") > 1)).isEmpty()


def connected_components(input_edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    """Label each ``node`` with the smallest node in its ``component``, ignoring self-loops."""
    canonical_edges = input_edges.where(src != dst).select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    edges = materialise(canonical_edges.distinct(), "edges")
    while not _is_star_forest(edges):
        edges = materialise(_small_star(_large_star(edges)), "edges")
    members = F.explode(F.array("high", "low")).alias("node")
    return edges.select(members, F.col("low").alias("component")).distinct()
