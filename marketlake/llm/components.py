"""Connected components of linked texts, using alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.corpus import checkpoint_iteration
from marketlake.session import stage


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each node in the edges ``(id, root)`` to the smallest id in its component. Root nodes get no output row.

    Each node's minimum neighbour is computed with partial aggregation and joined back, so no task collects all
    neighbours of a high-degree node, and adaptive query execution can split skewed partitions.
    """
    edges = stage(
        edges.where("id <> root").selectExpr(
            "greatest(id, root) AS id", "least(id, root) AS root"
        )
    )
    n_edges = edges.count()
    while True:
        symmetric_edges = edges.selectExpr(
            "inline(array(struct(id, root), struct(root AS id, id AS root)))"
        )
        node_stats = symmetric_edges.groupBy("id").agg(
            F.min("root").alias("smallest"), F.count("*").alias("degree")
        )
        node_stats, metrics = checkpoint_iteration(
            node_stats,
            n_edges,
            n_unsettled=F.expr("count_if(smallest < id AND degree > 1)"),
        )
        if not metrics["n_unsettled"]:
            return edges
        large_star = symmetric_edges.where("root > id").join(node_stats, "id")
        edges, _ = checkpoint_iteration(
            large_star.selectExpr("root AS id", "least(id, smallest) AS root"), n_edges
        )
        min_neighbours, _ = checkpoint_iteration(
            edges.groupBy("id").agg(F.min("root").alias("smallest")), n_edges
        )
        small_star = edges.join(min_neighbours, "id").selectExpr(
            "if(root = smallest, id, root) AS id", "smallest AS root"
        )
        edges, metrics = checkpoint_iteration(small_star.distinct(), n_edges)
        n_edges = metrics["n_rows"]
