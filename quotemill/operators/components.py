"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from quotemill.operators.groups import join_lookup, materialize_compactly


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by its smallest node. These root nodes are omitted.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). Long chains converge in a logarithmic number of steps, and the edge count never grows. Each step
    is a pre-aggregated minimum and a lookup join, so no task receives all neighbours of a high-degree node.

    Args:
        edges: Undirected edges as two columns of nodes, in either order.
    """
    directed_edges = (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    directed_edges = materialize_compactly(directed_edges)
    while not _is_star_forest(directed_edges):
        directed_edges = materialize_compactly(_small_star(_large_star(directed_edges)))
    return directed_edges.toDF("node", "component")


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, itself included."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    return join_lookup(edges, min_neighbours, ["low"], how="left").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_min_neighbour = join_lookup(edges, _get_min_neighbours(edges), ["high"])
    return with_min_neighbour.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node that points to a smaller node has no other edge."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, points_down)"
    )
    per_node = endpoints.groupBy("node").agg(
        expr("any(points_down) AND count(*) > 1 AS tangled")
    )
    return per_node.filter("tangled").isEmpty()
