"""Truss decomposition (Cohen, 2008), which measures the cohesion of the subgraph around each edge.

The k-truss is the largest subgraph in which every edge belongs to at least k - 2 triangles.
An edge's truss number is the largest k for which the k-truss contains it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atrium.operators.graph.components import connected_components
from atrium.operators.graph.edges import apply_per_graph, solve_by_size
from atrium.operators.graph.kernels import index_arcs
from atrium.operators.graph.triangles import triangles
from atrium.operators.relational import lookup_join
from atrium.sources.workspace import materialize, short_lived_tables

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Lower than MAX_EDGES_IN_TASK because peeling a dense graph is superlinear in its edge count.
MAX_EDGES_TO_PEEL = 200_000

_WEDGES_PER_STEP = 1 << 20


def compute_truss_numbers(
    edges: DataFrame, keys: Sequence[str], max_edges: int = MAX_EDGES_TO_PEEL
) -> DataFrame:
    """Return each edge as ``src`` < ``dst``, with ``weight``, ``n_triangles`` and ``truss_no``."""

    def solve_in_tasks(graphs: DataFrame) -> DataFrame:
        result_ddl = "dst bigint, weight bigint, n_triangles bigint, truss_no int"
        return apply_per_graph(graphs, keys, _peel_edges, result_ddl).withColumnRenamed(
            "node", "src"
        )

    endpoint_exprs = ("least(src, dst) AS src", "greatest(src, dst) AS dst")
    canonical_edges = edges.selectExpr(*keys, *endpoint_exprs, "weight")
    return solve_by_size(
        canonical_edges,
        keys,
        solve_in_tasks,
        lambda graphs: _compute_truss_with_joins(graphs, keys),
        max_edges,
    )


def add_truss_groups(truss_edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each edge's group: its connected component in the k-truss where k is its ``truss_no``.

    ``truss_edges`` is the materialized output of ``compute_truss_numbers``. ``group_id`` is the
    component's smallest node id, ``group_size`` its node count and ``group_weight`` its total edge
    weight. The k-truss for each distinct ``truss_no`` is solved as a separate graph.
    """
    truss_keys = [*keys, "level"]
    levels = truss_edges.selectExpr(*keys, "truss_no AS level").distinct()
    edges_by_level = truss_edges.selectExpr(
        "*", "explode(sequence(2, truss_no)) AS level"
    )
    trusses = materialize(lookup_join(edges_by_level, levels, truss_keys, "left_semi"))
    members = materialize(
        connected_components(trusses, truss_keys).toDF(*truss_keys, "src", "group_id")
    )

    group_keys = [*truss_keys, "group_id"]
    labelled_edges = lookup_join(trusses, members, [*truss_keys, "src"])
    sizes = members.groupBy(group_keys).agg(F.count("*").alias("group_size"))
    weights = labelled_edges.groupBy(group_keys).agg(
        F.sum("weight").alias("group_weight")
    )
    max_level_edges = labelled_edges.where("level = truss_no")
    return lookup_join(
        max_level_edges, sizes.join(weights, group_keys), group_keys
    ).drop("level")


def _peel_edges(edges: pa.Table) -> dict[str, np.ndarray]:
    """Remove the edges with the lowest support (triangle count) in batches, updating supports."""
    adjacency = _AdjacencyIndex(edges)
    n_edges = edges.num_rows
    n_triangles = np.zeros(n_edges, np.int64)
    truss_no = np.zeros(n_edges, np.int32)
    for edge, _ in adjacency.triangles_of(np.arange(n_edges)):
        np.add.at(n_triangles, edge, 1)

    support = n_triangles.copy()
    remaining = np.arange(n_edges)
    # Track removal order so that each triangle is processed only for its first removed edge.
    removal_order = np.full(n_edges, n_edges)
    n_removed = 0
    while len(remaining):
        min_support = support[remaining].min()
        batch = remaining[support[remaining] == min_support]
        while len(batch):
            truss_no[batch], removal_order[batch] = (
                min_support + 2,
                n_removed + np.arange(len(batch)),
            )
            n_removed, next_batch = n_removed + len(batch), []
            for edge, other_edges in adjacency.triangles_of(batch):
                affected = other_edges[
                    :, (removal_order[other_edges] > removal_order[edge]).all(axis=0)
                ].ravel()
                np.subtract.at(support, affected, 1)
                is_removable = (truss_no[affected] == 0) & (
                    support[affected] <= min_support
                )
                next_batch.append(np.unique(affected[is_removable]))
            batch = np.unique(np.concatenate(next_batch))
        remaining = remaining[truss_no[remaining] == 0]
    edge_columns = {
        "node": edges["src"],
        "dst": edges["dst"],
        "weight": edges["weight"].cast("int64"),
    }
    return {**edge_columns, "n_triangles": n_triangles, "truss_no": truss_no}


class _AdjacencyIndex:
    """Finds an edge's triangles from its lower-degree endpoint to avoid scanning hub neighbours."""

    def __init__(self, edges: pa.Table):
        nodes, src, dst = index_arcs(edges)
        self._n_nodes = len(nodes)
        order = np.lexsort((dst, src))
        self._arcs = (src * len(nodes) + dst)[order]
        self._edge_of = order % edges.num_rows
        self._degrees = np.bincount(src)
        self._stops = np.cumsum(self._degrees)
        endpoints = src.reshape(2, -1)
        is_ordered = self._degrees[endpoints[0]] <= self._degrees[endpoints[1]]
        self._low, self._high = np.where(is_ordered, endpoints, endpoints[::-1])

    def triangles_of(
        self, edges: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the triangles that contain ``edges``, in chunks of bounded size.

        Each chunk holds every triangle's input edge and a 2 x n array of its other two edges.
        """
        chunk_ids = np.cumsum(self._degrees[self._low[edges]]) // _WEDGES_PER_STEP
        for chunk in np.split(edges, np.flatnonzero(np.diff(chunk_ids)) + 1):
            fan_out = self._degrees[self._low[chunk]]
            end_offsets = self._stops[self._low[chunk]]
            edge = np.repeat(chunk, fan_out)
            wedge_idx = np.arange(len(edge)) + np.repeat(
                end_offsets - np.cumsum(fan_out), fan_out
            )
            closing_arcs = (
                self._high[edge] * self._n_nodes + self._arcs[wedge_idx] % self._n_nodes
            )
            closing_idx = np.searchsorted(self._arcs[:-1], closing_arcs)
            is_closed = self._arcs[closing_idx] == closing_arcs
            yield edge[is_closed], self._edge_of[
                np.stack([wedge_idx[is_closed], closing_idx[is_closed]])
            ]


def _compute_truss_with_joins(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute truss numbers with joins, using h-index iteration (Sariyüce et al., 2018).

    All levels are processed at once. An edge's support is initialised to its triangle count. Each
    iteration lowers it to the largest h such that h of its triangles have a minimum edge support of
    at least h, until the supports converge.
    """
    edge_keys = [*keys, "src", "dst"]
    node_pairs = (("a", "b"), ("a", "c"), ("b", "c"))
    edges_expr = (
        "inline(array("
        + ", ".join(f"({x} AS src, {y} AS dst)" for x, y in node_pairs)
        + "))"
    )
    # Each window partition has one row per distinct triangle support, not one row per triangle.
    support_window = Window.partitionBy(edge_keys).orderBy(F.desc("weakest"))

    with short_lived_tables(edges.sparkSession) as store:
        node_exprs = (f"nodes[{i}] AS {name}" for i, name in enumerate("abc"))
        triangle_nodes = store(triangles(edges, keys).selectExpr(*keys, *node_exprs))
        counts = (
            triangle_nodes.selectExpr(*keys, edges_expr)
            .groupBy(edge_keys)
            .agg(F.count("*").alias("support"))
        )
        counts = supports = store(counts)
        total, prev_total = _total_support(supports), None
        while total != prev_total:
            with_supports = triangle_nodes
            for x, y in node_pairs:
                with_supports = lookup_join(
                    with_supports, supports.toDF(*keys, x, y, x + y), [*keys, x, y]
                )
            candidates = (
                with_supports.selectExpr(
                    *keys, edges_expr, "least(ab, ac, bc) AS weakest"
                )
                .groupBy(*edge_keys, "weakest")
                .count()
                .withColumn(
                    "support", F.least("weakest", F.sum("count").over(support_window))
                )
            )
            supports = store(
                candidates.groupBy(edge_keys).agg(F.max("support").alias("support"))
            )
            total, prev_total = _total_support(supports), total

        edge_stats = supports.join(
            counts.withColumnRenamed("support", "n_triangles"), edge_keys
        )
        truss_edges = edges.join(edge_stats, edge_keys, "left").fillna(
            0, ["n_triangles", "support"]
        )
        truss_edges = truss_edges.withColumn("truss_no", F.expr("int(support + 2)"))
        return materialize(truss_edges.drop("support"))


def _total_support(supports: DataFrame) -> int:
    return supports.agg(F.sum("support")).first()[0] or 0
