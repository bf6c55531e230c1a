"""Pareto dominance counts within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atrium.operators.ordering import with_positions
from atrium.operators.relational import lookup_join, hash_repartition
from atrium.sources.workspace import materialize

BLOCK_SIZE = 1024


def count_dominators(
    df: DataFrame, keys: Sequence[str], point_col: str, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Add ``n_beaten_by``, the number of rows in the same group that Pareto-dominate each row.

    ``point_col`` is an array of non-null doubles where higher is better. A point dominates another
    if it is at least as high in every dimension and strictly higher in at least one.

    Points are deduplicated, sorted in descending order and split into blocks, so a point can only
    be dominated from its own block or an earlier one. Min/max bounds resolve many block pairs as
    fully dominated or not dominated at all; only the remaining pairs are compared, as arrays
    distributed across the cluster. Row pairs are never generated. The input is read twice, so it
    should be materialized.
    """

    @F.pandas_udf("array<bigint>")
    def count_weak_dominators(
        blocks: pd.Series, candidate_blocks: pd.Series, candidate_counts: pd.Series
    ) -> pd.Series:
        counts = []
        for block, candidate_block, multiplicities in zip(
            blocks, candidate_blocks, candidate_counts
        ):
            candidates = candidate_block.reshape(len(multiplicities), -1)
            points = block.reshape(-1, candidates.shape[1])
            is_weakly_dominated = np.ones((len(points), len(candidates)), dtype=bool)
            for point_values, candidate_values in zip(points.T, candidates.T.copy()):
                is_weakly_dominated &= candidate_values >= point_values[:, None]
            counts.append(is_weakly_dominated @ multiplicities)
        return pd.Series(counts, dtype=object)

    distinct_points = df.groupBy(*keys, point_col).agg(F.count("*").alias("copies"))
    transpose_sql = f"transform(members[0].{point_col}, (x, i) -> transform(members, m -> m.{point_col}[i]))"
    blocks = materialize(
        with_positions(distinct_points, keys, [F.desc(point_col)])
        .groupBy(*keys, F.expr(f"position DIV {block_size} AS block"))
        .agg(
            F.collect_list(F.struct(point_col, "copies")).alias("members"),
            F.sum("copies").alias("size"),
        )
        .selectExpr(
            "*",
            *(
                f"transform({transpose_sql}, v -> array_{bound}(v)) AS {bound}s"
                for bound in ("min", "max")
            ),
        )
    )
    candidates = blocks.select(
        *keys, *(F.col(c).alias(f"rival_{c}") for c in blocks.drop(*keys).columns)
    )

    def join_on_block(
        left: DataFrame, lookup: DataFrame, block_col: str, *columns: str
    ) -> DataFrame:
        projected = lookup.select(*keys, block_col, *columns)
        return lookup_join(left, projected, [*keys, block_col], match_nulls=True)

    def weakly_dominates_sql(left_col: str, right_col: str) -> str:
        return f"NOT array_contains(zip_with({left_col}, {right_col}, (h, l) -> h >= l), false)"

    block_pairs = blocks.drop("members").selectExpr(
        "*", "explode(sequence(0L, block)) AS rival_block"
    )
    pair_bounds = join_on_block(
        block_pairs, candidates, "rival_block", "rival_mins", "rival_maxs", "rival_size"
    )
    dominates_all = F.expr(
        f"rival_block < block AND {weakly_dominates_sql('rival_mins', 'maxs')}"
    )
    full_dominance_counts = (
        pair_bounds.where(dominates_all)
        .groupBy(*keys, "block")
        .agg(F.sum("rival_size").alias("sure"))
    )
    unresolved_pairs = pair_bounds.where(
        ~dominates_all & F.expr(weakly_dominates_sql("rival_maxs", "mins"))
    )
    comparisons = join_on_block(
        unresolved_pairs.select(*keys, "block", "rival_block"),
        blocks,
        "block",
        "members",
    )
    comparisons = join_on_block(
        join_on_block(comparisons, full_dominance_counts, "block", "sure"),
        candidates,
        "rival_block",
        "rival_members",
    )
    flat_points, flat_candidates = (
        F.flatten(f"{side}.{point_col}") for side in ("members", "rival_members")
    )
    partial_counts = hash_repartition(
        comparisons, *keys, "block", "rival_block"
    ).withColumn(
        "n", count_weak_dominators(flat_points, flat_candidates, "rival_members.copies")
    )
    # Subtract each point's own copies, which dominate it weakly but not strictly.
    totals = (
        partial_counts.select(*keys, "sure", F.inline(F.arrays_zip("members", "n")))
        .groupBy(*keys, F.col(f"members.{point_col}").alias(point_col))
        .agg(
            F.expr(
                "sum(n) + coalesce(max(sure), 0) - max(members.copies) AS n_beaten_by"
            )
        )
    )
    return lookup_join(df, totals, [*keys, point_col], "inner", match_nulls=True)
