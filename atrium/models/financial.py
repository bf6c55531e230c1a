"""Fixed-effects regression of sales density and occupancy cost ratio within malls.

The log of each target is fitted by least squares with an intercept per market (mall and currency).
Demeaning by market leaves normal equations with one row per term, regardless of the number of
stores or malls. Spark aggregates them, and only that system is solved on the driver with NumPy.
"""

from __future__ import annotations

from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atrium.models.explanation import LINEAR_NUMERIC_FEATURES
from atrium.models.runs import TrainingRun
from atrium.operators.relational import drop_null_rows, lookup_join
from atrium.session import run_concurrently
from atrium.sources.tables import create_local_df
from atrium.sources.workspace import materialize

TARGETS = ("sales_per_sqm", "ocr")

# The normal equations have an entry for every pair of categories: 128 MB at this limit.
MAX_CATEGORIES = 4000

_MARKET_KEYS = ["mall_id", "cur_code"]
_VARIABLES = ("outcome", *LINEAR_NUMERIC_FEATURES)
_COEFFICIENTS_SCHEMA = (
    "target string, term string, coefficient double, std_error double, n_stores bigint, "
    "within_r2 double"
)


class _Moments(NamedTuple):
    """Market-demeaned cross-products, ordered as outcome, numeric features, ``labels`` dummies."""

    products: np.ndarray
    labels: list[str]
    n_stores: int
    n_markets: int


def financial_drivers(
    stores: DataFrame, run: TrainingRun, max_labels: int = MAX_CATEGORIES
) -> DataFrame:
    """Return the coefficient, classical standard error and within R-squared per target and term.

    Category effects are relative to the most frequent category. Collinear terms get minimum-norm
    coefficients and null standard errors.

    Standard errors require inverting the full system, which takes several times
    ``8 * n_categories**2`` bytes of driver memory. More than ``max_labels`` categories therefore
    raise an error; ``models.effects`` handles any cardinality, but gives no standard errors.
    """
    active_stores = drop_null_rows(stores, *_MARKET_KEYS, "bl1_label").where(
        "gla > 0 AND sales_r12m > 0"
    )
    active_stores = materialize(active_stores.withColumn("log_gla", F.log("gla")))

    def fit_target(target: str) -> tuple[list[tuple], dict]:
        samples = active_stores.where(F.col(target) > 0).withColumn(
            "outcome", F.log(target)
        )
        moments = _compute_moments(samples, max_labels)
        if moments is None:
            return [], {"n_samples": 0, "n_features": 0, "rmse": None, "r2": None}
        coefficients, std_errors, fit_metrics = _solve_least_squares(moments)
        terms = [
            *LINEAR_NUMERIC_FEATURES,
            *(f"bl1={category}" for category in moments.labels),
        ]
        fit_summary = (moments.n_stores, fit_metrics["r2"])
        rows = [
            (target, *estimate, *fit_summary)
            for estimate in zip(terms, coefficients, std_errors)
        ]
        run.save_table(
            f"{target}_terms",
            create_local_df(run.spark, rows, _COEFFICIENTS_SCHEMA).coalesce(1),
        )
        run.save_table(
            f"{target}_intercepts", _intercepts(samples, coefficients, moments.labels)
        )
        return rows, {
            "n_samples": moments.n_stores,
            "n_features": len(terms),
            **fit_metrics,
        }

    rows_by_target, metrics = zip(*run_concurrently(run.spark, fit_target, TARGETS))
    run.record(
        {"targets": TARGETS, "intercept_per": _MARKET_KEYS}, dict(zip(TARGETS, metrics))
    )
    return create_local_df(
        run.spark,
        [row for rows in rows_by_target for row in rows],
        _COEFFICIENTS_SCHEMA,
    )


def _compute_moments(samples: DataFrame, max_labels: int) -> _Moments | None:
    # Use a constant column's value instead of avg(), so that its deviations are exactly 0.
    mean_exprs = (
        f"IF(min({name}) = max({name}), min({name}), avg({name}))"
        for name in _VARIABLES
    )
    market_means = samples.groupBy(_MARKET_KEYS).agg(
        F.expr(f"array({', '.join(mean_exprs)}) AS means")
    )
    demeaned_df = lookup_join(samples, market_means, _MARKET_KEYS).withColumns(
        {name: F.col(name) - F.col("means")[i] for i, name in enumerate(_VARIABLES)}
    )
    category_stats = demeaned_df.groupBy("bl1_label").agg(
        F.count("*").alias("n"),
        F.array(*map(F.sum, _VARIABLES)).alias("sums"),
        F.array(
            *(F.expr(f"sum({a} * {b})") for a, b in product(_VARIABLES, repeat=2))
        ).alias("both"),
    )
    category_rows = category_stats.orderBy(F.desc("n"), "bl1_label").take(
        max_labels + 1
    )
    if len(category_rows) > max_labels:
        raise ValueError(
            f"Over {max_labels} categories: raise max_labels if memory allows"
        )
    if not category_rows:
        return None

    category_counts = samples.groupBy(*_MARKET_KEYS, "bl1_label").agg(
        F.count("*").alias("n")
    )
    markets = category_counts.groupBy(_MARKET_KEYS).agg(
        F.sum("n").alias("size"), F.expr("collect_list(struct(bl1_label, n)) AS cells")
    )
    cooccurrence_df = (
        markets.selectExpr("size", "cells", "inline(cells) AS (left, n_left)")
        .selectExpr("*", "inline(cells) AS (right, n_right)")
        .groupBy("left", "right")
        .agg(F.expr("sum(double(n_left) * n_right / size)"))
    )
    categories = [row.bl1_label for row in category_rows]
    dummy_block = np.diag([float(row.n) for row in category_rows])
    *pair_arrays, cooccurrence = cooccurrence_df.toArrow().columns
    left_idx, right_idx = (
        pc.index_in(array, pa.array(categories)).to_numpy() for array in pair_arrays
    )
    dummy_block[left_idx, right_idx] -= cooccurrence.to_numpy()
    numeric_block = np.sum([row.both for row in category_rows], axis=0).reshape(
        len(_VARIABLES), -1
    )
    cross_block = np.array([row.sums for row in category_rows])[1:]
    cross_block[dummy_block.diagonal()[1:] == 0] = 0
    cross_products = np.block(
        [[numeric_block, cross_block.T], [cross_block, dummy_block[1:, 1:]]]
    )
    return _Moments(
        cross_products,
        categories[1:],
        sum(row.n for row in category_rows),
        market_means.count(),
    )


def _solve_least_squares(
    moments: _Moments,
) -> tuple[list[float], list[float | None], dict[str, float | None]]:
    total_ss = moments.products[0, 0]
    rhs = moments.products[0, 1:]
    gram = moments.products[1:, 1:]
    scales = np.sqrt(np.where(gram.diagonal() > 0, gram.diagonal(), 1))
    scale_matrix = np.outer(scales, scales)
    gram_pinv = (
        np.linalg.pinv(gram / scale_matrix, 1e-11, hermitian=True) / scale_matrix
    )
    coefficients = gram_pinv @ rhs
    residual_ss = max(total_ss - coefficients @ rhs, 0.0)

    # A diagonal entry is 1 if its term is identifiable, and the entries sum to the rank.
    projection_diag = (gram_pinv @ gram).diagonal()
    residual_dof = moments.n_stores - moments.n_markets - round(projection_diag.sum())
    std_errors = [
        (
            float(np.sqrt(residual_ss / residual_dof * variance))
            if residual_dof > 0 and identifiability > 1 - 1e-6
            else None
        )
        for variance, identifiability in zip(gram_pinv.diagonal(), projection_diag)
    ]
    rmse = float(np.sqrt(residual_ss / moments.n_stores))
    r2 = float(1 - residual_ss / total_ss) if total_ss else None
    return coefficients.tolist(), std_errors, {"rmse": rmse, "r2": r2}


def _intercepts(
    samples: DataFrame, coefficients: list[float], categories: list[str]
) -> DataFrame:
    numeric_effect = sum(
        F.col(name) * weight
        for name, weight in zip(LINEAR_NUMERIC_FEATURES, coefficients)
    )
    category_effects = zip(categories, coefficients[len(LINEAR_NUMERIC_FEATURES) :])
    effects_df = create_local_df(
        samples.sparkSession, category_effects, "bl1_label string, effect double"
    )
    residual = F.col("outcome") - numeric_effect - F.zeroifnull("effect")
    return (
        lookup_join(samples, effects_df, ["bl1_label"])
        .groupBy(_MARKET_KEYS)
        .agg(F.avg(residual).alias("intercept"))
    )
