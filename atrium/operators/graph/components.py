"""Connected components."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atrium.operators.graph import kernels
from atrium.operators.graph.edges import (
    MAX_EDGES_IN_TASK,
    apply_per_graph,
    symmetrize_edges,
    solve_by_size,
)
from atrium.operators.relational import lookup_join
from atrium.sources.workspace import materialize, short_lived_tables


def connected_components(
    edges: DataFrame, keys: Sequence[str], max_edges: int = MAX_EDGES_IN_TASK
) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component``, the smallest reachable node id."""
    return solve_by_size(
        edges.select(*keys, "src", "dst"),
        keys,
        lambda graphs: apply_per_graph(
            graphs, keys, kernels.components, "component bigint"
        ),
        lambda graphs: connected_components_with_joins(graphs, keys),
        max_edges,
    )


def connected_components_with_joins(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute connected components with joins, for graphs of any size.

    Alternates large-star and small-star steps (Kiveris et al., 2014). Links always point from a
    larger ``src`` to a smaller ``dst``. Each step preserves connectivity and shortens paths, so the
    number of steps grows with the logarithm of the graph size rather than with its diameter.
    """
    with short_lived_tables(edges.sparkSession) as store:
        links = edges.selectExpr(
            *keys, "greatest(src, dst) AS src", "least(src, dst) AS dst"
        )
        while not _is_star_forest(links, keys):
            arcs = _with_min_neighbour(symmetrize_edges(links), keys)
            links = store(
                arcs.where("dst > src")
                .selectExpr(*keys, "dst AS src", "least(src, lowest) AS dst")
                .distinct()
            )
            links = store(
                _with_min_neighbour(links, keys)
                .selectExpr(*keys, "IF(dst = lowest, src, dst) AS src", "lowest AS dst")
                .distinct()
            )
        members = links.selectExpr(
            *keys, "explode(array(src, dst)) AS node", "dst AS component"
        )
        return materialize(members.distinct())


def _with_min_neighbour(arcs: DataFrame, keys: Sequence[str]) -> DataFrame:
    min_neighbours = arcs.groupBy(*keys, "src").agg(F.min("dst").alias("lowest"))
    return lookup_join(arcs, min_neighbours, [*keys, "src"], "inner")


def _is_star_forest(links: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether every node linked to a smaller node has exactly one link."""
    by_node = symmetrize_edges(links).groupBy(*keys, "src")
    node_status = by_node.agg(
        F.expr("count(*) > 1 AND bool_or(dst < src) AS unsettled")
    )
    return node_status.where("unsettled").isEmpty()
