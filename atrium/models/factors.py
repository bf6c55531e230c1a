"""Implicit matrix factorisation by alternating least squares (Hu, Koren and Volinsky, 2008).

Spark ML's ALS supports only 32-bit ids and shuffles all pairs of an id to a single task. Here each
id's normal equations are plain sums with map-side aggregation, so hot keys do not cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atrium.operators.relational import lookup_join
from atrium.sources.workspace import materialize, short_lived_tables

# Factors are quantized to multiples of this, so sums of their products are exact in any order.
_RESOLUTION = 2.0**-16


@dataclass(frozen=True)
class ALSSettings:
    """ALS hyperparameters. Observed pairs have weight ``1 + confidence``, unobserved pairs 1.

    ``shrinkage`` scales the L2 penalty. At 1, it is just strong enough to suppress patterns that
    random pairs would produce.
    """

    rank: int = 8
    confidence: float = 3.0
    shrinkage: float = 1.0
    sweeps: int = 5

    def __post_init__(self) -> None:
        if (
            min(self.rank, self.sweeps) < 1
            or self.shrinkage <= 0
            or self.confidence < 0
        ):
            raise ValueError(
                "rank, sweeps and shrinkage must be positive, confidence not negative"
            )


def fit_implicit_als(
    pairs: DataFrame,
    left_col: str,
    right_col: str,
    settings: ALSSettings = ALSSettings(),
) -> tuple[DataFrame, DataFrame]:
    """Fit latent ``factors`` for the left and right ids of a materialized table of distinct pairs.

    Their inner products approximate 1 for observed pairs and 0 for all others. The result is
    deterministic for a given set of pairs.
    """
    counts = pairs.agg(
        F.count("*"), F.count_distinct(left_col), F.count_distinct(right_col)
    ).first()
    # The largest singular value of a random matrix with as many pairs per row and per column.
    noise_level = sum(math.sqrt(counts[0] / max(n_ids, 1)) for n_ids in counts[1:])
    penalty = settings.shrinkage * (1 + settings.confidence) * noise_level

    init_exprs = (
        f"(pmod(xxhash64({right_col}, {i}), 256) - 128) / 256"
        for i in range(settings.rank)
    )
    right_factors = (
        pairs.select(right_col)
        .distinct()
        .withColumn("factors", F.array(*map(F.expr, init_exprs)))
    )
    with short_lived_tables(pairs.sparkSession) as save_temp:
        for remaining_sweeps in reversed(range(settings.sweeps)):
            persist = save_temp if remaining_sweeps else materialize
            left_factors = persist(
                _update_factors(pairs, left_col, right_factors, settings, penalty)
            )
            right_factors = persist(
                _update_factors(pairs, right_col, left_factors, settings, penalty)
            )
    return left_factors, right_factors


def _update_factors(
    pairs: DataFrame,
    id_col: str,
    fixed_factors: DataFrame,
    settings: ALSSettings,
    penalty: float,
) -> DataFrame:
    """Solve for the factors of ``id_col``, holding the other side's ``fixed_factors`` constant.

    Unobserved pairs are never enumerated: the Gram matrix of all fixed factors accounts for them.
    """
    rank = settings.rank
    confidence = settings.confidence
    row_idx, col_idx = np.triu_indices(rank)
    gram_expr = _sum_terms_to_array(
        f"factors[{i}] * factors[{j}]" for i, j in zip(row_idx, col_idx)
    )
    normal_equations = (
        lookup_join(pairs, fixed_factors, fixed_factors.columns[:1])
        .groupBy(id_col)
        .agg(
            gram_expr.alias("known"),
            _sum_terms_to_array(f"factors[{i}]" for i in range(rank)).alias("aims"),
        )
        .withColumn("overall", fixed_factors.select(gram_expr).scalar())
    )

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            ids, *list_arrays = batch.columns
            observed_gram, rhs, global_gram = (
                x.flatten().to_numpy().reshape(len(ids), -1) for x in list_arrays
            )
            lhs = np.empty((len(ids), rank, rank))
            lhs[:, row_idx, col_idx] = lhs[:, col_idx, row_idx] = (
                global_gram + confidence * observed_gram
            )
            lhs += penalty * np.eye(rank)
            solution = np.linalg.solve(lhs, (1 + confidence) * rhs[..., None])
            quantized = np.rint(solution.ravel() / _RESOLUTION) * _RESOLUTION
            factors = pa.ListArray.from_arrays(
                np.arange(len(ids) + 1) * rank, quantized
            )
            yield pa.record_batch({id_col: ids, "factors": factors})

    return normal_equations.mapInArrow(
        solve_batches, f"{id_col} {dict(pairs.dtypes)[id_col]}, factors array<double>"
    )


def _sum_terms_to_array(terms: Iterator[str]) -> Column:
    return F.expr("array(" + ", ".join(f"sum({term})" for term in terms) + ")")
