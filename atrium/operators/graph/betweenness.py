"""Shortest-path betweenness centrality, exact or estimated from a sample of source nodes.

Both follow Brandes (2001): a breadth-first search (BFS) from each source, then backward dependency
accumulation along the shortest paths. A node's contribution is scaled linearly by its distance from
the source (Geisberger, Sanders and Schultes, 2008). The contributions from a path's two endpoints
therefore sum to exactly 1, and a sampled source does not inflate the scores of its neighbours.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atrium.operators.graph import kernels
from atrium.operators.graph.components import connected_components
from atrium.operators.graph.edges import (
    MAX_EDGES_IN_TASK,
    symmetrize_edges,
    node_schema,
    solve_by_size,
)
from atrium.operators.relational import lookup_join, hash_repartition, union_all
from atrium.sources.workspace import materialize, short_lived_tables

# Number of sources that justifies a separate task, since each task needs its own copy of the graph.
SOURCES_PER_TASK = 128

# The join-based BFS processes sources in batches of roughly this many total edge visits.
EDGE_VISITS_PER_BATCH = 20_000_000_000


def betweenness(
    edges: DataFrame, keys: Sequence[str], max_edges: int = MAX_EDGES_IN_TASK
) -> DataFrame:
    """Return exact, unnormalised ``betweenness`` per non-isolated ``node``, ignoring weights."""
    members = materialize(connected_components(edges, keys, max_edges))
    return _accumulate_by_component(edges, keys, members, members, max_edges)


def estimate_betweenness(
    edges: DataFrame,
    keys: Sequence[str],
    error: float = 0.05,
    failure_prob: float = 0.01,
    max_edges: int = MAX_EDGES_IN_TASK,
) -> DataFrame:
    """Return an unbiased ``betweenness`` estimate per ``node`` and its component's ``group_size``.

    About ``ln(2 m / failure_prob) / (2 error^2)`` sources are sampled from a component of m nodes.
    At this sample size, all errors are within ``error * m (m - 1) / 2`` except with probability
    ``failure_prob`` (Brandes and Pich, 2007). Smaller components are solved exactly. Sampling is
    hash-based, so the estimates are deterministic for a given graph.
    """
    component_keys = [*keys, "component"]
    members = materialize(connected_components(edges, keys, max_edges))
    sizes = members.groupBy(component_keys).agg(F.count("*").alias("group_size"))
    sample_size = F.log(2 * F.col("group_size") / failure_prob) / (2 * error**2)
    hash_fraction = F.pmod(F.xxhash64("node"), F.lit(2**32)) / 2**32
    members_with_size = lookup_join(members, sizes, component_keys, "inner")
    sources = materialize(
        members_with_size.where(hash_fraction * F.col("group_size") < sample_size)
    )

    sample_counts = sizes.join(
        sources.groupBy(component_keys).agg(F.count("*").alias("n_sources")),
        component_keys,
        "left",
    )
    scores = _accumulate_by_component(edges, keys, members, sources, max_edges)
    return lookup_join(
        members.join(scores, [*keys, "node"], "left"), sample_counts, component_keys
    ).selectExpr(
        *keys,
        "node",
        "group_size",
        "coalesce(betweenness * (group_size / n_sources), 0) AS betweenness",
    )


def accumulate_dependencies(
    edges: DataFrame,
    keys: Sequence[str],
    sources: DataFrame,
    max_edges: int = MAX_EDGES_IN_TASK,
    visits_per_wave: int = EDGE_VISITS_PER_BATCH,
) -> DataFrame:
    """Sum each ``node``'s dependency scores over the shortest paths starting at ``sources``."""
    partial_scores = solve_by_size(
        edges.select(*keys, "src", "dst"),
        keys,
        lambda graphs: _run_brandes_in_tasks(graphs, keys, sources),
        lambda graphs: _run_brandes_with_joins(graphs, keys, sources, visits_per_wave),
        max_edges,
    )
    # Sum as decimals so the total does not depend on aggregation order.
    total = F.sum(F.col("betweenness").cast("decimal(38, 15)")).cast("double")
    return partial_scores.groupBy(*keys, "node").agg(total.alias("betweenness"))


def _accumulate_by_component(
    edges: DataFrame,
    keys: Sequence[str],
    members: DataFrame,
    sources: DataFrame,
    max_edges: int,
) -> DataFrame:
    """Accumulate dependencies per connected component, since paths never cross components."""
    component_keys = [*keys, "component"]
    labelled_edges = lookup_join(
        edges, members.withColumnRenamed("node", "src"), [*keys, "src"], "inner"
    )
    subgraphs = materialize(labelled_edges.select(*component_keys, "src", "dst"))
    return accumulate_dependencies(subgraphs, component_keys, sources, max_edges).drop(
        "component"
    )


def _run_brandes_in_tasks(
    edges: DataFrame, keys: Sequence[str], sources: DataFrame
) -> DataFrame:
    """Distribute each graph's sources round-robin across tasks to parallelise large graphs.

    Each graph is collected into one row and replicated at most once per cluster core.
    """
    n_cores = edges.sparkSession.sparkContext.defaultParallelism
    n_tasks = F.least(F.ceil(F.size("starts") / SOURCES_PER_TASK), F.lit(n_cores))
    graphs = edges.groupBy(*keys).agg(
        F.expr("sort_array(collect_list(struct(src, dst))) AS edges")
    )
    matched_sources = lookup_join(
        sources, edges.select(*keys).distinct(), keys, "left_semi"
    )
    source_lists = matched_sources.groupBy(*keys).agg(
        F.expr("sort_array(collect_list(node)) AS starts")
    )
    replicas = (
        graphs.join(source_lists, list(keys))
        .select(*keys, "edges.src", "edges.dst", "starts", n_tasks.alias("n_tasks"))
        .withColumn("task", F.expr("explode(sequence(0, n_tasks - 1))"))
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for replica in (row for batch in batches for row in batch.to_struct_array()):
            graph = pa.table(
                {endpoint: replica[endpoint].values for endpoint in ("src", "dst")}
            )
            task_sources = replica["starts"].values[
                replica["task"].as_py() :: replica["n_tasks"].as_py()
            ]
            scores = kernels.compute_path_dependencies(
                graph, pa.table({"node": task_sources})
            )
            key_table = pa.table({key: pa.repeat(replica[key], 1) for key in keys})
            yield from kernels.build_node_table(key_table, keys, scores).to_batches()

    schema = node_schema(edges, keys, "betweenness double")
    return hash_repartition(replicas, *keys, "task").mapInArrow(
        process_partition, schema
    )


def _run_brandes_with_joins(
    edges: DataFrame, keys: Sequence[str], sources: DataFrame, visits_per_wave: int
) -> DataFrame:
    edge_counts = edges.groupBy(*keys).agg(F.count("*").alias("n_edges"))
    sources = materialize(lookup_join(sources, edge_counts, keys, "inner"))
    total_visits = sources.agg(F.sum(F.col("n_edges").cast("double"))).first()[0] or 0
    n_batches = math.ceil(total_visits / visits_per_wave)
    arcs = symmetrize_edges(edges).withColumnRenamed("src", "node")
    scores = arcs.selectExpr(*keys, "node", "0D AS betweenness").distinct()
    for batch_id in range(n_batches):
        batch_sources = sources.where(
            F.pmod(F.hash("node"), F.lit(n_batches)) == batch_id
        )
        scores = _accumulate_source_batch(scores, arcs, keys, batch_sources)
    return scores


def _accumulate_source_batch(
    scores: DataFrame, arcs: DataFrame, keys: Sequence[str], sources: DataFrame
) -> DataFrame:
    """Run a level-synchronous BFS from all ``sources`` and add their dependencies to ``scores``.

    The forward pass counts the shortest ``paths`` from each source to each node. The backward pass
    computes ``per_path``, the dependency each of those paths accumulates from downstream nodes.
    """
    visit_keys = [*keys, "source", "node"]

    def sum_over_neighbours(level: DataFrame, value_col: str) -> DataFrame:
        messages = level.select(*visit_keys, value_col).join(arcs, [*keys, "node"])
        return (
            messages.withColumn("node", F.col("dst"))
            .groupBy(visit_keys)
            .agg(F.sum(value_col).alias(value_col))
        )

    with short_lived_tables(arcs.sparkSession) as store:
        levels = [sources.selectExpr(*keys, "node AS source", "node", "1D AS paths")]
        while True:
            # In an undirected graph, a neighbour is either unvisited or in the last two levels.
            reached = sum_over_neighbours(levels[-1], "paths")
            frontier = store(
                reached.join(union_all(levels[-2:]), visit_keys, "left_anti")
            )
            if frontier.isEmpty():
                break
            levels.append(frontier)

        partial_scores = [scores]
        successors = frontier.withColumn("per_path", F.lit(0.0))
        for distance in range(len(levels) - 1, 0, -1):
            dependencies = sum_over_neighbours(successors, "per_path")
            level = store(
                levels[distance]
                .join(dependencies, visit_keys, "left")
                .fillna({"per_path": 0.0})
            )
            contribution = F.expr(f"{distance} * paths * per_path AS betweenness")
            partial_scores.append(level.select(*keys, "node", contribution))
            successors = level.withColumn(
                "per_path", F.expr(f"per_path + 1 / ({distance} * paths)")
            )
        by_node = union_all(partial_scores).groupBy(*keys, "node")
        return materialize(by_node.agg(F.sum("betweenness").alias("betweenness")))
