"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Neither step adds
edges, and the number of steps grows with the logarithm of a component's size, not its diameter.
Edges are stored as ``(high, low)`` with ``high > low``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureloom.operators.skew import salted_lookup_join
from featureloom.sources.scratch import staged, temporary_dir


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    joined = salted_lookup_join(edges, min_neighbours, ["low"])
    return joined.selectExpr("high", "coalesce(lowest, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = salted_lookup_join(edges, _find_min_neighbours(edges), ["high"])
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    node_degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("edges"), F.max("is_high").alias("is_high")
    )
    return node_degrees.filter("is_high = 1 AND edges > 1").isEmpty()


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each ``node`` of a two-column ``edge_list`` with its ``component`` label.

    The label is the smallest node in the component. That node itself is omitted from the result.
    """
    endpoint_cols = edge_list.columns
    oriented_edges = edge_list.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    with temporary_dir(edge_list.sparkSession, "components") as scratch_dir:
        edges = staged(oriented_edges.filter("high != low").distinct(), scratch_dir)
        while not _is_star_forest(edges):
            edges = staged(
                _large_star(staged(_small_star(edges), scratch_dir)), scratch_dir
            )
        return staged(edges.selectExpr("high AS node", "low AS component"))
