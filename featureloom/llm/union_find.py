"""Union-find (connected components) over an edge list, using only DataFrame operations.

Based on Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components" (2019). Each edge
points from a ``node`` to a smaller ``root``, and a node's parent is its minimum ``root``. Each round performs
all unions and one step of path compression, so the number of rounds is logarithmic in component size.
The edge count never grows, and no component is ever collected in a single task or on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureloom.llm.joins import lookup
from featureloom.llm.staging import stage
from featureloom.sources.files import Location


def find(
    df: DataFrame,
    roots: DataFrame,
    node_col: str,
    output_col: str,
    max_rows: int | None = None,
) -> DataFrame:
    """Set ``output_col`` to the root of ``node_col``. A node missing from ``roots`` is its own root."""
    root_lookup = roots.select(
        F.col("node").alias(node_col), F.col("root").alias("_root")
    )
    joined = lookup(df, root_lookup, [node_col], "left", max_rows=max_rows)
    return joined.withColumn(output_col, F.coalesce("_root", node_col)).drop("_root")


def _run_union_round(edges: DataFrame, num_edges: int) -> DataFrame:
    """Redirect each parent edge to the grandparent; for every other edge, union the parents of its endpoints."""
    parents = edges.groupBy("node").agg(F.min("root").alias("root"))
    with_parents = find(
        find(edges, parents, "node", "parent", num_edges),
        parents,
        "root",
        "beyond",
        num_edges,
    )
    source = F.when(F.col("root") == F.col("parent"), F.col("node")).otherwise(
        F.col("parent")
    )
    updated_edges = with_parents.select(
        F.greatest(source, "beyond").alias("node"),
        F.least(source, "beyond").alias("root"),
        F.expr("root != parent OR root != beyond").alias("moved"),
    )
    return updated_edges.filter("node != root")


def union_find(pairs: DataFrame, work_dir: Location) -> DataFrame:
    """Map each ``node`` in the two-column edge list ``pairs`` to its ``root``, the smallest node in its component.

    Root nodes are omitted. The result is materialized in ``work_dir``.
    """
    endpoints = pairs.columns
    oriented = pairs.select(
        F.greatest(*endpoints).alias("node"),
        F.least(*endpoints).alias("root"),
        F.lit(True).alias("moved"),
    )
    edges = stage(oriented.filter("node != root"), work_dir)
    while True:
        num_edges, num_changed = edges.agg(F.count("*"), F.count_if("moved")).collect()[
            0
        ]
        if not num_changed:
            return stage(edges.drop("moved").distinct(), work_dir)
        edges = stage(_run_union_round(edges, num_edges), work_dir)
