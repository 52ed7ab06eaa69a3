"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from starsift.llm.staging import stage, aggregate_for_skew_join


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every id in the ``node`` column appears in exactly one edge, counting both endpoints."""
    endpoints = edges.selectExpr("posexplode(array(node, root)) AS (side, id)")
    return (
        endpoints.groupBy("id")
        .agg(expr("min(side) = 0 AND count(*) > 1 AS forks"))
        .filter("forks")
        .count()
        == 0
    )


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the minimum id in its component.

    Roots have no row of their own. Each iteration reconnects a node's other smaller neighbours to its minimum neighbour
    (its parent) and points the node at its grandparent, halving path lengths. To handle skew, high-degree nodes are
    partially aggregated before the shuffle, and adaptive query execution can split their partitions in both joins.
    """
    src, dst = edge_list.columns
    edges = edge_list.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    ).filter("node > root")
    while not _is_star_forest(edges := stage(edges.distinct())):
        parents = aggregate_for_skew_join(edges, "node", F.min("root").alias("parent"))
        grandparents = parents.selectExpr("node AS parent", "parent AS grandparent")
        rewired = (
            edges.join(parents, "node")
            .filter("root > parent")
            .selectExpr("root AS node", "parent AS root")
        )
        shortcuts = parents.join(grandparents, "parent", "left").selectExpr(
            "node", "coalesce(grandparent, parent) AS root"
        )
        edges = rewired.union(shortcuts)
    return edges
