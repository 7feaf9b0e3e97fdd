"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaitlab.llm.tables import written


def _is_settled(edges: DataFrame) -> bool:
    """Whether each node hangs on one other node, on which nothing else depends."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.union(edges.select("b", F.lit(0), F.lit(1)))
    roles = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return roles.where("up > 1 or (up > 0 and down > 0)").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of edges (a, b) is connected to: node, component.

    Star steps replace the edges until every node hangs on its component's smallest
    node, which takes a number of rounds that grows with the logarithm of the graph.
    Each round is checkpointed. Nodes without an edge to another node are left out.
    """
    edges = written(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _is_settled(edges):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        # larger neighbours move to the smallest node around
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        # then smaller neighbours and the node itself do
        lower = F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b"))
        small = large.join(least, "a").select(lower.alias("a"), F.col("least").alias("b"))
        edges = written(small.where("a <> b").distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
