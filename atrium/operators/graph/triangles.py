"""Triangle listing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atrium.operators.graph.edges import (
    join_node_attributes,
    symmetrize_edges,
    node_degrees,
)
from atrium.operators.relational import lookup_join


def triangles(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per triangle, with its sorted ``nodes`` and its three edge ``weights``."""
    return find_triangles_by_edge(edges, keys).select(*keys, F.inline("triangles"))


def find_triangles_by_edge(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each triangle once, in ``triangles`` arrays grouped by the edge it was found from.

    Each edge is oriented towards its higher-degree endpoint, so even a hub has at most
    sqrt(2 * edges) out-neighbours (Suri and Vassilvitskii, 2011). Triangles are found by
    intersecting the out-neighbours of an edge's endpoints, so open wedges are never emitted. Only
    neighbours ranked after an edge's ``dst`` can close a triangle, so only those are carried
    through the join.
    """
    degrees = node_degrees(edges, keys).drop("strength")
    arcs = symmetrize_edges(
        join_node_attributes(edges.select(*keys, "src", "dst", "weight"), degrees, keys)
    )
    adjacency = (
        arcs.where("src_degree < dst_degree OR (src_degree = dst_degree AND src < dst)")
        .groupBy(*keys, "src")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(dst_degree, dst, weight))) AS ranked"
            )
        )
        .selectExpr(
            *keys, "src", "ranked.dst AS onward", "ranked.weight AS onward_weights"
        )
    )
    explode_all_but_last = (
        "posexplode(slice(onward, 1, size(onward) - 1)) AS (place, dst)"
    )
    base_edges = adjacency.selectExpr("*", explode_all_but_last).selectExpr(
        *(*keys, "src", "dst", "onward_weights[place] AS weight"),
        "slice(onward, place + 2, size(onward)) AS later",
        "slice(onward_weights, place + 2, size(onward)) AS later_weights",
    )
    dst_adjacency = adjacency.withColumnRenamed("src", "dst")
    triangles_expr = """
        transform(array_intersect(later, onward), apex -> struct(
            sort_array(array(src, dst, apex)) AS nodes,
            array(weight,
                  later_weights[array_position(later, apex) - 1],
                  onward_weights[array_position(onward, apex) - 1]) AS weights)) AS triangles"""
    return lookup_join(base_edges, dst_adjacency, [*keys, "dst"], "inner").selectExpr(
        *keys, triangles_expr
    )
