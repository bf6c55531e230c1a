"""Community detection by weighted label propagation (Raghavan, Albert and Kumara, 2007)."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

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
from atrium.sources.workspace import materialize

# Number of iterations chained into one query plan before the labels are materialized.
_SWEEPS_PER_PLAN = 5


def label_propagation(
    edges: DataFrame,
    keys: Sequence[str],
    sweeps: int = 5,
    max_edges: int = MAX_EDGES_IN_TASK,
) -> DataFrame:
    """Return the ``label`` of each non-isolated ``node`` after ``sweeps`` iterations.

    Labels are initialised to node ids. In each iteration, all nodes synchronously adopt the label
    with the most votes, breaking ties by smallest label. Neighbours' votes are weighted by edge
    weight. Each node also votes for its own label with its maximum edge weight, which prevents
    two-node groups from oscillating.
    """
    if sweeps < 1:
        raise ValueError("sweeps must be at least 1")
    kernel = partial(kernels.labels, sweeps=sweeps)
    return solve_by_size(
        edges.select(*keys, "src", "dst", "weight"),
        keys,
        lambda graphs: apply_per_graph(graphs, keys, kernel, "label bigint"),
        lambda graphs: _propagate_labels_with_joins(graphs, keys, sweeps),
        max_edges,
    )


def _propagate_labels_with_joins(
    edges: DataFrame, keys: Sequence[str], sweeps: int
) -> DataFrame:
    arcs = symmetrize_edges(edges).selectExpr(
        *keys, "src AS voter", "dst AS node", "weight"
    )
    self_votes = arcs.groupBy(*keys, "node").agg(F.max("weight").alias("weight"))
    votes = materialize(arcs.unionByName(self_votes.withColumn("voter", F.col("node"))))

    labels = _select_majority_labels(votes.withColumn("label", F.col("voter")), keys)
    for iteration in range(1, sweeps):
        if iteration % _SWEEPS_PER_PLAN == 0:
            labels = materialize(labels)
        voter_labels = labels.withColumnRenamed("node", "voter")
        labels = _select_majority_labels(
            lookup_join(votes, voter_labels, [*keys, "voter"], "inner"), keys
        )
    return labels


def _select_majority_labels(votes: DataFrame, keys: Sequence[str]) -> DataFrame:
    vote_totals = votes.groupBy(*keys, "node", "label").agg(
        F.sum("weight").alias("votes")
    )
    return vote_totals.groupBy(*keys, "node").agg(
        F.expr("min(struct(-votes, label)).label AS label")
    )
