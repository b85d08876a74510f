"""Connected components, by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm
converges in few iterations even for long chains, and no step increases the number of edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.skew import HotKeys
from skyledger.session import materialize


def connected(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edge list ``(node, other)`` to its component's ``root``.

    The root is the component's minimum node. Self-loops are ignored.
    """
    oriented_edges = edges.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    edges = _materialize_edges(oriented_edges.filter("node != other"))
    while not _is_star_forest(edges):
        edges = _materialize_edges(_small_star(_materialize_edges(_large_star(edges))))
    members = edges.select(
        F.explode(F.array("node", "other")).alias("node"), F.col("other")
    )
    return members.withColumnRenamed("other", "root").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node of its neighbourhood."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        "other > node"
    )
    return larger_neighbours.selectExpr("other AS node", "least AS other")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    return _with_min_neighbour(edges).selectExpr(
        "if(other = least, node, other) AS node", "least AS other"
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        F.min(F.least("node", "other")).alias("least")
    )
    return HotKeys.find(edges, ["node"]).join(
        edges, min_neighbours, "inner", spread_by="other"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    edges_by_node = _symmetrize_edges(edges).groupBy("node")
    node_status = edges_by_node.agg(
        F.expr("count(*) > 1 AND any(other < node) AS is_unsettled")
    )
    return node_status.filter("is_unsettled").isEmpty()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _materialize_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.distinct(), "links")
