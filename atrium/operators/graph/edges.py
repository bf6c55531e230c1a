"""Edge-table helpers and size-based dispatch between in-task and join-based solvers."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atrium.operators.graph import kernels
from atrium.operators.relational import lookup_join, hash_repartition
from atrium.sources.workspace import materialize

# Maximum edge count of a graph loaded into a single task. One million edges use about 200 MB.
MAX_EDGES_IN_TASK = 1_000_000

Solver = Callable[[DataFrame], DataFrame]


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions, swapping ``src*`` and ``dst*`` and keeping the rest."""
    endpoint_cols = [name for name in edges.columns if name.startswith(("src", "dst"))]
    opposite = {"src": "dst", "dst": "src"}
    forward = ", ".join(endpoint_cols)
    backward = ", ".join(
        f"{opposite[name[:3]]}{name[3:]} AS {name}" for name in endpoint_cols
    )
    other_cols = [name for name in edges.columns if name not in endpoint_cols]
    return edges.selectExpr(
        *other_cols, f"inline(array(struct({forward}), struct({backward})))"
    )


def node_degrees(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``degree`` and ``strength`` (weighted degree) of each non-isolated ``node``."""
    return (
        symmetrize_edges(edges)
        .groupBy(*keys, F.col("src").alias("node"))
        .agg(F.count("*").alias("degree"), F.sum("weight").alias("strength"))
    )


def join_node_attributes(
    edges: DataFrame, nodes: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Join per-``node`` attributes onto both endpoints as ``src_*`` and ``dst_*`` columns.

    Edges with an endpoint missing from ``nodes`` are dropped.
    """
    attribute_cols = [name for name in nodes.columns if name not in (*keys, "node")]
    for endpoint in ("src", "dst"):
        renames = {
            "node": endpoint,
            **{name: f"{endpoint}_{name}" for name in attribute_cols},
        }
        edges = lookup_join(
            edges, nodes.withColumnsRenamed(renames), [*keys, endpoint], "inner"
        )
    return edges


def solve_by_size(
    edges: DataFrame,
    keys: Sequence[str],
    task_solver: Solver,
    join_solver: Solver,
    max_edges: int,
) -> DataFrame:
    """Run ``task_solver`` on graphs of up to ``max_edges`` edges, ``join_solver`` on the rest."""
    oversized_keys = (
        edges.groupBy(*keys).count().where(F.col("count") > max_edges).drop("count")
    )
    if oversized_keys.isEmpty():
        return task_solver(edges)
    oversized_keys = materialize(oversized_keys)
    small_graphs = lookup_join(edges, oversized_keys, keys, "left_anti")
    large_graphs = materialize(lookup_join(edges, oversized_keys, keys, "left_semi"))
    return task_solver(small_graphs).unionByName(join_solver(large_graphs))


def apply_per_graph(
    edges: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[pa.Table], dict[str, np.ndarray]],
    result_ddl: str,
) -> DataFrame:
    """Apply ``kernel`` to each graph's edges. ``result_ddl`` declares its per-node columns."""

    def apply_kernel(graph: pa.Table) -> pa.Table:
        return kernels.build_node_table(graph, keys, kernel(graph))

    graphs = hash_repartition(edges, *keys).groupBy(*keys)
    return graphs.applyInArrow(apply_kernel, node_schema(edges, keys, result_ddl))


def node_schema(edges: DataFrame, keys: Sequence[str], result_ddl: str) -> str:
    """Return the DDL schema of a per-node result: the graph keys, ``node`` and ``result_ddl``."""
    dtypes = dict(edges.dtypes)
    return ", ".join(
        [*(f"{key} {dtypes[key]}" for key in keys), "node bigint", result_ddl]
    )
