"""Weighted PageRank."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atrium.operators.graph import kernels
from atrium.operators.graph.edges import (
    MAX_EDGES_IN_TASK,
    apply_per_graph,
    symmetrize_edges,
    node_degrees,
    solve_by_size,
)
from atrium.operators.relational import lookup_join
from atrium.sources.workspace import materialize, short_lived_tables


def pagerank(
    edges: DataFrame,
    keys: Sequence[str],
    damping: float = 0.85,
    tolerance: float = 1e-13,
    max_edges: int = MAX_EDGES_IN_TASK,
) -> DataFrame:
    """Return the ``pagerank`` of each non-isolated ``node``. Ranks sum to 1 within each graph.

    ``tolerance`` is the target error relative to that of the uniform initial ranks.
    """
    steps = chebyshev_steps(damping, tolerance)
    kernel = partial(kernels.pagerank, damping=damping, steps=steps)
    return solve_by_size(
        edges.select(*keys, "src", "dst", "weight"),
        keys,
        lambda graphs: apply_per_graph(graphs, keys, kernel, "pagerank double"),
        lambda graphs: _iterate_with_joins(graphs, keys, damping, steps),
        max_edges,
    )


def chebyshev_steps(damping: float, tolerance: float) -> list[float]:
    """Return the extrapolation factors for Chebyshev semi-iteration (Golub and Varga, 1961).

    The transition matrix of an undirected graph has real eigenvalues, so these factors reach
    ``tolerance`` in a known number of iterations: under a third of what plain power iteration
    needs at damping 0.85.
    """
    if not 0 < damping < 1:
        raise ValueError("damping must lie strictly between 0 and 1")
    convergence_rate = damping / (1 + math.sqrt(1 - damping**2))
    steps = [1.0, 1 / (1 - damping**2 / 2)]
    while 2 * convergence_rate ** len(steps) > tolerance:
        steps.append(1 / (1 - damping**2 * steps[-1] / 4))
    return steps


def _iterate_with_joins(
    edges: DataFrame, keys: Sequence[str], damping: float, steps: Sequence[float]
) -> DataFrame:
    node_keys = [*keys, "node"]
    arcs = symmetrize_edges(edges).withColumnRenamed("src", "node")
    with short_lived_tables(edges.sparkSession) as store:
        nodes = store(node_degrees(edges, keys))
        uniform_ranks = nodes.groupBy(*keys).agg(F.expr("1 / count(*) AS uniform"))
        ranks = lookup_join(nodes, uniform_ranks, keys).selectExpr(
            *node_keys,
            "strength",
            "uniform",
            "uniform AS pagerank",
            "uniform AS former",
        )
        for factor in steps:
            outflow = ranks.selectExpr(*node_keys, "pagerank / strength AS per_weight")
            inflow = (
                lookup_join(arcs, outflow, node_keys, "inner")
                .groupBy(*keys, F.col("dst").alias("node"))
                .agg(F.expr("sum(weight * per_weight) AS inflow"))
            )
            power_step = (1 - damping) * F.col("uniform") + damping * F.col("inflow")
            extrapolated = F.col("former") + factor * (power_step - F.col("former"))
            updates = {"pagerank": extrapolated, "former": F.col("pagerank")}
            ranks = store(
                ranks.join(inflow, node_keys).withColumns(updates).drop("inflow")
            )
        return materialize(ranks.select(*node_keys, "pagerank"))
