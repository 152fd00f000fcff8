"""Connected components by large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.lookup import LookupTable
from marketlake.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the edges ``(a, b)`` to its ``root``, the smallest node of its component.

    Root nodes are omitted from the result. Path lengths halve with each iteration, so long chains converge
    quickly, and no step collects a node's adjacency list.
    """
    directed_edges = edges.where("a <> b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS other"
    )
    directed_edges = materialize(directed_edges.distinct())
    while not _is_star_forest(directed_edges):
        directed_edges = materialize(
            _small_star(materialize(_large_star(directed_edges)))
        )
    return directed_edges.withColumnRenamed("other", "root")


def _with_min_neighbor(edges: DataFrame) -> DataFrame:
    min_neighbors = edges.groupBy("node").agg(
        F.least(F.min("other"), F.col("node")).alias("smallest")
    )
    return edges.join(LookupTable(min_neighbors).side, "node")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    symmetric_edges = edges.union(edges.select("other", "node"))
    return (
        _with_min_neighbor(symmetric_edges)
        .where("other > node")
        .selectExpr("other AS node", "smallest AS other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    source_expr = "if(other = smallest, node, other) AS node"
    return (
        _with_min_neighbor(edges)
        .selectExpr(source_expr, "smallest AS other")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.selectExpr(
        "inline(array(struct(node AS n, 1 AS points), struct(other AS n, 0 AS points)))"
    )
    degrees = endpoints.groupBy("n").agg(
        F.max("points").alias("points"), F.count("*").alias("degree")
    )
    return degrees.where("points = 1 AND degree > 1").isEmpty()
