"""Connected components of a graph with long node ids."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltframe.workspace import materialize, temporary_tables


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return (node, root) for the edges (a, b), where root is the smallest reachable node. Root nodes are omitted.

    In each iteration, a node's parent is its smallest neighbour with a lower id. The edge to the parent is shortcut to
    the grandparent, and every other edge is moved to the parents of its endpoints, until only stars remain (Liu and
    Tarjan, 2019). Long chains halve in each iteration. Parents are materialized before the join so that Spark knows
    their size and can split the skewed partition of a high-degree root.
    """
    with temporary_tables(input_edges.sparkSession) as store:
        edges = store(_orient_edges(input_edges, F.col("a"), F.col("b")), "edges")
        while True:
            parents = store(
                edges.groupBy(F.col("high").alias("node")).agg(
                    F.min("low").alias("root")
                ),
                "parents",
            )
            edge_parents = edges.join(parents.toDF("high", "high_parent"), "high")
            edge_parents = store(
                edge_parents.join(parents.toDF("low", "low_parent"), "low", "left"),
                "ends",
            )
            if edge_parents.where(
                "low <> high_parent OR low_parent IS NOT NULL"
            ).isEmpty():
                return materialize(parents, "components")
            new_src = F.when(
                F.col("low") == F.col("high_parent"), F.col("high")
            ).otherwise(F.col("high_parent"))
            edges = store(
                _orient_edges(edge_parents, new_src, F.coalesce("low_parent", "low")),
                "edges",
            )


def _orient_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    return (
        edges.where(src != dst)
        .select(F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low"))
        .distinct()
    )


def find_local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node reachable from each node 0 to num_nodes - 1, for a graph held in one task's memory."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src][is_unmerged]
        dst = roots[dst][is_unmerged]
    return roots
