"""Hierarchical community detection with the Louvain method (Blondel et al., 2008).

Nodes move to the neighbouring community with the highest modularity gain until no move improves
modularity. Each community is then contracted to a single node to form the next level's graph.

Moves are applied in parallel, but modularity still increases in every round. Candidate moves are
prioritised in a deterministic pseudo-random order. Within a round, a community either only gains
or only loses nodes, as determined by the first move that involves it. Moves can then conflict only
by joining or leaving the same community, and a move is accepted only if its gain stays positive
after accounting for all earlier moves that conflict with it.

Weights are integers, so all sums are exact, and the in-task and join-based solvers return the same
communities regardless of partitioning.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atrium.operators.graph.edges import (
    MAX_EDGES_IN_TASK,
    apply_per_graph,
    join_node_attributes,
    symmetrize_edges,
    node_degrees,
    solve_by_size,
)
from atrium.operators.graph.kernels import index_arcs
from atrium.operators.ordering import with_running_totals
from atrium.operators.relational import lookup_join, union_all
from atrium.sources.workspace import materialize, scratch_scope

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A move's gain must exceed this fraction of the node's strength, to rule out rounding error.
_MIN_GAIN = 1e-9

# Multiplicative hashing: multiplying by the prime over the golden ratio scatters consecutive ids.
_PRIME, _GOLDEN = 2_147_483_647, 1_327_217_885


def detect_hierarchical_communities(
    edges: DataFrame, keys: Sequence[str], max_edges: int = MAX_EDGES_IN_TASK
) -> DataFrame:
    """Return the ``community`` of each non-isolated ``node`` at each ``level_no``, starting at 1.

    A community's id is its smallest node id, and ``modularity`` is the graph's score at that level.
    At level 1, no single-node move improves modularity. Each subsequent level merges whole
    communities and has higher modularity. At the last level, no pairwise merge improves it.
    """
    result_ddl = "level_no int, community bigint, modularity double"
    return solve_by_size(
        edges.select(*keys, "src", "dst", "weight"),
        keys,
        lambda graphs: apply_per_graph(
            graphs, keys, _compute_levels_in_task, result_ddl
        ),
        lambda graphs: _compute_levels_with_joins(graphs, keys),
        max_edges,
    )


def _compute_levels_in_task(edges: pa.Table) -> dict[str, np.ndarray]:
    nodes, src, dst = index_arcs(edges)
    weights = np.tile(edges["weight"].to_numpy().astype(float), 2)
    community_ids = nodes
    membership = np.arange(len(nodes))
    strengths = np.bincount(src, weights)
    total_strength, levels = strengths.sum(), []
    for level_no in count(1):
        labels = _run_local_moving(community_ids, src, dst, weights, strengths)
        _, first_member, label_idx = np.unique(
            labels, return_index=True, return_inverse=True
        )
        representatives, new_idx = np.unique(
            first_member[label_idx], return_inverse=True
        )
        if len(representatives) == len(community_ids):
            break
        community_ids = community_ids[representatives]
        membership = new_idx[membership]
        strengths = np.bincount(new_idx, strengths)
        src, dst = new_idx[src], new_idx[dst]
        src, dst, weights = _merge_parallel_arcs(
            *(x[src != dst] for x in (src, dst, weights))
        )
        modularity = (
            1
            - weights.sum() / total_strength
            - ((strengths / total_strength) ** 2).sum()
        )
        levels.append(
            np.broadcast_arrays(
                nodes, np.int32(level_no), community_ids[membership], modularity
            )
        )
    columns = map(np.concatenate, zip(*levels))
    return dict(zip(("node", "level_no", "community", "modularity"), columns))


def _run_local_moving(
    node_ids: np.ndarray,
    src: np.ndarray,
    dst: np.ndarray,
    weights: np.ndarray,
    strengths: np.ndarray,
) -> np.ndarray:
    """Run local moving from singleton communities to convergence and return each node's label."""
    total_strength = strengths.sum()
    node_indices = np.arange(len(node_ids))
    move_order = np.argsort(node_ids % _PRIME * _GOLDEN % _PRIME, kind="stable")
    # Zero-weight self-loops ensure that each node's current community is always a candidate.
    self_loops = (node_indices, node_indices, np.zeros(len(node_ids)))
    src, dst, weights = map(np.append, (src, dst, weights), self_loops)
    labels = node_indices.copy()
    while True:
        node, candidate, link_weight = _merge_parallel_arcs(src, labels[dst], weights)
        is_current = candidate == labels[node]
        other_strength = (
            np.bincount(labels, strengths)[candidate] - is_current * strengths[node]
        )
        scores = link_weight - strengths[node] * other_strength / total_strength
        max_scores = np.maximum.reduceat(scores, node.searchsorted(node_indices))
        max_indices = np.flatnonzero(scores == max_scores[node])
        best_idx = max_indices[node[max_indices].searchsorted(node_indices)]
        gains = scores[best_idx] - scores[is_current]

        movers = move_order[(gains > _MIN_GAIN * strengths)[move_order]]
        if not len(movers):
            return labels
        moves = np.column_stack([labels[movers], candidate[best_idx[movers]]])
        is_compatible, preceding_strength = _check_move_conflicts(
            moves, strengths[movers]
        )
        adjusted_gains = (
            gains[movers] - strengths[movers] * preceding_strength / total_strength
        )
        is_accepted = is_compatible & (adjusted_gains > _MIN_GAIN * strengths[movers])
        labels[movers[is_accepted]] = moves[is_accepted, 1]


def _check_move_conflicts(
    moves: np.ndarray, strengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Check (current, target) community pairs, given in priority order, for conflicts.

    For each move, return whether it matches the direction (join or leave) set for both communities,
    and the summed strength of earlier moves that leave its current community or join its target.
    """
    direction = np.tile([0, 1], len(moves))
    move_strengths = np.repeat(strengths, 2)
    _, first_idx, communities = np.unique(
        moves.ravel(), return_index=True, return_inverse=True
    )
    group_ids = 2 * communities + direction
    order = np.argsort(group_ids, kind="stable")
    preceding_strength = np.empty(len(group_ids))
    prefix_sums = np.cumsum(move_strengths[order]) - move_strengths[order]
    preceding_strength[order] = (
        prefix_sums - prefix_sums[group_ids[order].searchsorted(group_ids[order])]
    )
    is_compatible = direction[first_idx][communities] == direction
    return is_compatible.reshape(-1, 2).all(axis=1), preceding_strength.reshape(
        -1, 2
    ).sum(axis=1)


def _merge_parallel_arcs(
    src: np.ndarray, dst: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct arcs sorted by (src, dst), summing the weights of parallel arcs."""
    arcs, arc_idx = np.unique(src << 32 | dst, return_inverse=True)
    return arcs >> 32, arcs & 0xFFFFFFFF, np.bincount(arc_idx, weights)


def _compute_levels_with_joins(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    with scratch_scope(edges.sparkSession) as store_result:
        totals = edges.groupBy(*keys).agg(F.expr("2D * sum(weight) AS total"))
        nodes = materialize(
            lookup_join(node_degrees(edges, keys).drop("degree"), totals, keys)
        )
        level, levels = nodes.selectExpr(*keys, "node", "node AS community"), []
        for level_no in count(1):
            members = _run_local_moving_with_joins(edges, nodes, keys)
            communities = members.groupBy(*keys, "total", "label").agg(
                *map(
                    F.expr,
                    (
                        "min(node) AS leader",
                        "sum(strength) AS strength",
                        "count(*) AS n",
                    ),
                )
            )
            active_graphs = communities.where("n > 1").select(*keys).distinct()
            communities = materialize(
                lookup_join(communities, active_graphs, keys, "left_semi")
            )
            if communities.isEmpty():
                return store_result(union_all(levels))

            community_ids = communities.select(*keys, "label", "leader")
            assignments = lookup_join(members, community_ids, [*keys, "label"], "inner")
            assignments = materialize(assignments.select(*keys, "node", "leader"))
            edges = materialize(_contract_graph(edges, assignments, keys))
            nodes = communities.selectExpr(*keys, "leader AS node", "strength", "total")
            parents = assignments.withColumnRenamed("node", "community")
            level = lookup_join(
                level, parents, [*keys, "community"], "inner"
            ).selectExpr(
                *keys, "node", f"{level_no} AS level_no", "leader AS community"
            )
            level = materialize(
                lookup_join(level, _compute_modularity(edges, nodes, keys), keys)
            )
            levels.append(level)


def _run_local_moving_with_joins(
    edges: DataFrame, nodes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    members = nodes.withColumn("label", F.col("node"))
    while True:
        with scratch_scope(edges.sparkSession) as store_result:
            moves = materialize(_find_best_moves(edges, members, keys))
            if moves.isEmpty():
                return members
            with_targets = members.join(
                _filter_compatible_moves(moves, keys), [*keys, "node"], "left"
            )
            members = store_result(
                with_targets.withColumn("label", F.coalesce("target", "label")).drop(
                    "target"
                )
            )


def _find_best_moves(
    edges: DataFrame, members: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the nodes whose best move improves modularity, with its ``target`` and ``gain``."""
    neighbour_labels = members.selectExpr(*keys, "node AS dst", "label AS option")
    self_loops = members.selectExpr(
        *keys, "node AS src", "label AS option", "0 AS weight"
    )
    link_weights = (
        lookup_join(symmetrize_edges(edges), neighbour_labels, [*keys, "dst"])
        .drop("dst")
        .unionByName(self_loops)
        .groupBy(*keys, F.col("src").alias("node"), "option")
        .agg(F.sum("weight").alias("tie"))
    )
    community_strengths = members.groupBy(*keys, F.col("label").alias("option")).agg(
        F.sum("strength").alias("mass")
    )
    score_expr = (
        "tie - double(strength) * (mass - IF(option = label, strength, 0)) / total"
    )
    return (
        lookup_join(
            lookup_join(link_weights, community_strengths, [*keys, "option"]),
            members,
            [*keys, "node"],
        )
        .withColumn("worth", F.expr(score_expr))
        .groupBy(members.columns)
        .agg(
            F.expr("min(struct(0D - worth, option)).option AS target"),
            F.expr("max(worth) - max(IF(option = label, worth, NULL)) AS gain"),
        )
        .where(F.col("gain") > _MIN_GAIN * F.col("strength"))
    )


def _filter_compatible_moves(moves: DataFrame, keys: Sequence[str]) -> DataFrame:
    endpoints = moves.selectExpr(
        "*",
        f"pmod(node, {_PRIME}) * {_GOLDEN} % {_PRIME} AS turn",
        "posexplode(array(label, target)) AS (enters, community)",
    )
    community_keys = [*keys, "community"]
    directions = endpoints.groupBy(community_keys).agg(
        F.expr("min(struct(turn, node, enters)).enters AS way")
    )
    running_totals = with_running_totals(
        endpoints, [*community_keys, "enters"], ["turn", "node"], ["strength"]
    )
    return (
        lookup_join(running_totals, directions, community_keys)
        .groupBy(moves.columns)
        .agg(
            F.expr("bool_and(way = enters) AS in_step"),
            F.expr("sum(strength_before) AS ahead"),
        )
        .where("in_step")
        .where(
            F.expr("gain - double(strength) * ahead / total")
            > _MIN_GAIN * F.col("strength")
        )
        .select(*keys, "node", "target")
    )


def _contract_graph(
    edges: DataFrame, assignments: DataFrame, keys: Sequence[str]
) -> DataFrame:
    endpoint_exprs = (
        "least(src_leader, dst_leader) AS src",
        "greatest(src_leader, dst_leader) AS dst",
    )
    community_edges = join_node_attributes(edges, assignments, keys).selectExpr(
        *keys, *endpoint_exprs, "weight"
    )
    return (
        community_edges.where("src < dst")
        .groupBy(*keys, "src", "dst")
        .agg(F.expr("sum(weight) weight"))
    )


def _compute_modularity(
    edges: DataFrame, nodes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute modularity from a contracted graph in which each node represents one community."""
    expected = nodes.groupBy(*keys, "total").agg(
        F.expr("sum(pow(strength / total, 2)) AS expected")
    )
    cut_weights = edges.groupBy(*keys).agg(F.expr("2 * sum(weight) AS crossing"))
    return expected.join(cut_weights, list(keys), "left").selectExpr(
        *keys, "1 - coalesce(crossing, 0) / total - expected AS modularity"
    )
