"""Connected components by randomised contraction.

Implements the algorithm of Bögeholz, Brand and Todor, "In-database connected component analysis"
(ICDE 2020). Each iteration merges every node into its minimum neighbour under a new hash order.
This removes a constant fraction of the nodes on average, so even a long chain takes a logarithmic
number of iterations, and each iteration processes less data than the previous one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from offerlake.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` of every `node` that has an edge (a, b) to another node.

    Each component is identified by one of its nodes.
    """
    node_mappings: list[DataFrame] = []
    remaining = materialize(_normalize_edges(edges))
    while not remaining.isEmpty():
        node_mapping = materialize(
            _find_min_neighbours(remaining, seed=len(node_mappings))
        )
        node_mappings.append(node_mapping)
        for endpoint in ("a", "b"):
            lookup = node_mapping.withColumnRenamed("node", endpoint)
            remaining = (
                remaining.join(lookup, endpoint)
                .drop(endpoint)
                .withColumnRenamed("component", endpoint)
            )
        remaining = materialize(_normalize_edges(remaining))

    # Compose the mappings in reverse order, so that the largest table is joined only once.
    components = remaining.selectExpr("a AS node", "b AS component").limit(0)
    for node_mapping in reversed(node_mappings):
        final_labels = components.selectExpr("node AS component", "component AS final")
        components = node_mapping.join(final_labels, "component", "left").selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest seeded hash among itself and its neighbours."""

    def rank_node(endpoint: str) -> Column:
        return struct(
            xxhash64(endpoint, lit(seed)).alias("rank"), col(endpoint).alias("node")
        )

    endpoints = edges.select(
        explode(array("a", "b")).alias("node"),
        least(rank_node("a"), rank_node("b")).alias("first"),
    )
    return endpoints.groupBy("node").agg(
        min_by("first.node", "first.rank").alias("component")
    )
