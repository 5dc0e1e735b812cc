"""Connected components: distributed over an edge DataFrame, or in memory for the edges found by a single task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import col
from tablewright.operators.joins import join_groups, with_group_aggregates
from tablewright.runtime import SizedTable, materialize_with_size


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each ``(left, right)`` pair in place. ``roots`` maps each element to its set's minimum."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Return ``(node, component)`` for every non-root node, where ``component`` is the smallest reachable node.

    Omitted nodes are their own component id. Duplicate edges, self-loops and edges with a null endpoint are ignored.

    Alternates large-star and small-star (Kiveris et al., 2014) until every component is a star. These steps never
    increase the edge count, converge in a polylogarithmic number of rounds even for chains, and handle high-degree
    nodes with partial aggregation. Every step is materialized in the shared directory.
    """
    endpoints = col(left), col(right)
    oriented = links.where(endpoints[0] != endpoints[1]).select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("parent")
    )
    edges = materialize_with_size(oriented.distinct())
    while not _has_converged(edges.rows):
        edges = materialize_with_size(
            _small_star(materialize_with_size(_large_star(edges.rows))).distinct()
        )
    return edges.rows.withColumnRenamed("parent", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest node in the neighbourhood of its smaller endpoint."""
    min_parents = edges.groupBy("node").agg(F.min("parent")).toDF("parent", "lowest")
    return join_groups(edges, min_parents, ["parent"]).select(
        "node", F.coalesce("lowest", "parent").alias("parent")
    )


def _small_star(edges: SizedTable) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    with_min_parent = with_group_aggregates(
        edges, ["node"], {"lowest": F.min("parent")}
    )
    return with_min_parent.selectExpr(
        "if(parent = lowest, node, parent) as node", "lowest as parent"
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every component is a star, i.e. no node with a parent has any other edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) as (id, has_parent)"
    )
    return (
        endpoints.groupBy("id")
        .agg(F.expr("bool_or(has_parent) and count(*) > 1 as open"))
        .where("open")
        .isEmpty()
    )
