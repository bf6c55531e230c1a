"""Cross-validation and hyperparameter tuning for capture rate models."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product
from statistics import fmean
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atrium.functions import measures
from atrium.models.features import (
    FOREST_ROWS_PER_TASK,
    build_feature_pipeline,
    fit_trees,
    repartition_deterministically,
)
from atrium.models.forests import predict_at_depths
from atrium.models.runs import TrainingRun
from atrium.session import run_concurrently
from atrium.sources.tables import create_local_df
from atrium.sources.workspace import checkpoint

TARGET = "capture_rate"
NUMERIC_FEATURES = ("gla",)
CATEGORICAL_FEATURES = ("bl1_label", "bl2_label")
SEED = 42

# Require several stores per leaf, so that trees cannot overfit to one faulty people counter.
FOREST_SETTINGS = {"minInstancesPerNode": 10, "featureSubsetStrategy": "0.6"}

MODEL_SETTINGS: dict[str, dict[str, Any]] = {
    "linear": {"regParam": 1e-3},
    "random_forest": {"numTrees": 40, "maxDepth": 6, "seed": SEED, **FOREST_SETTINGS},
    "boosted_trees": {
        "maxIter": 10,
        "maxDepth": 3,
        "stepSize": 0.15,
        "minInstancesPerNode": 10,
        "seed": SEED,
    },
}

_ESTIMATORS = {
    "linear": LinearRegression,
    "random_forest": RandomForestRegressor,
    "boosted_trees": GBTRegressor,
}
_SAMPLE_COLUMNS = [
    "store_code",
    "fold",
    TARGET,
    *NUMERIC_FEATURES,
    *CATEGORICAL_FEATURES,
]
_NO_HOLDOUT_FOLD = -1
_NULL_METRICS = {"rmse": None, "mae": None, "r2": None}


def regression_metrics(
    df: DataFrame,
    label: str,
    prediction_col: str = "prediction",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``rmse``, ``mae`` and ``r2`` per group, or over all rows if ``by`` is empty."""
    return df.groupBy(*by).agg(*measures.regression_metrics(label, prediction_col))


def scores(predictions: DataFrame, label: str = TARGET) -> dict[str, float | None]:
    """Return the ``regression_metrics`` over all rows as a dictionary."""
    return regression_metrics(predictions, label).first().asDict()


def compare_models(samples: DataFrame, run: TrainingRun) -> DataFrame:
    """Cross-validate a mean baseline and each model in ``MODEL_SETTINGS`` on the samples' folds.

    Folds are fitted concurrently. Each model except the baseline is also fitted on all samples
    and saved.
    """
    spark = samples.sparkSession
    samples, n_samples = repartition_deterministically(
        samples.select(_SAMPLE_COLUMNS), "store_code"
    )
    fold_sizes = dict(sorted(samples.groupBy("fold").count().collect()))
    cv_metrics = _cross_validate(samples, fold_sizes, run) if n_samples else {}

    rows = []
    for model_name in ("mean", *MODEL_SETTINGS):
        fold_rmses = [cv_metrics[model_name, fold]["rmse"] for fold in fold_sizes]
        mean_rmse = fmean(fold_rmses) if fold_rmses and None not in fold_rmses else None
        for fold, n_test in fold_sizes.items():
            fold_info = {"model": model_name, "fold": fold, "n_test": n_test}
            rows.append(
                {**fold_info, **cv_metrics[model_name, fold], "mean_rmse": mean_rmse}
            )
    run.record(
        {**_get_dataset_dimensions(n_samples), "models": MODEL_SETTINGS},
        {"folds": rows},
    )
    schema = (
        "model string, fold int, n_test bigint, rmse double, mae double, r2 double, "
        "mean_rmse double"
    )
    return create_local_df(spark, [row.values() for row in rows], schema)


def tune_forest(
    samples: DataFrame,
    run: TrainingRun,
    tree_counts: Sequence[int] = (50, 100, 200),
    depths: Sequence[int] = (5, 10, 15),
) -> DataFrame:
    """Grid-search random forest size and depth with fold 0 held out, and flag the best trial.

    Trees are independent, so a larger forest is a smaller one plus more trees. They are built
    level by level, so a shallow tree is a truncated deep one. Only the trees of the largest and
    deepest forest are therefore trained, and they are traversed once per held-out store.
    """
    spark = samples.sparkSession
    samples, n_samples = repartition_deterministically(
        samples.select(_SAMPLE_COLUMNS), "store_code", FOREST_ROWS_PER_TASK
    )
    n_test = samples.where("fold = 0").count()
    n_train = n_samples - n_test
    sizes = sorted(set(tree_counts))
    depths = sorted(set(depths))
    param_grid = list(product(sizes, depths))
    if n_train and n_test:
        metrics = _score_nested_forests(samples, sizes, depths)
    else:
        metrics = dict.fromkeys(param_grid, _NULL_METRICS)

    best_params = min(
        param_grid, key=lambda params: (metrics[params]["rmse"] or 0, params)
    )
    trials = [
        {"n_trees": n, "max_depth": depth, **metrics[n, depth]}
        for n, depth in param_grid
    ]
    run_params = {
        **_get_dataset_dimensions(n_samples),
        "n_train": n_train,
        "n_test": n_test,
        **FOREST_SETTINGS,
    }
    run.record(run_params, {"trials": trials, "best": best_params})
    rows = [
        (*p, n_train, n_test, metrics[p]["rmse"], metrics[p]["r2"], p == best_params)
        for p in param_grid
    ]
    schema = (
        "n_trees int, max_depth int, n_train bigint, n_test bigint, rmse double, r2 double, "
        "is_best boolean"
    )
    return create_local_df(spark, rows, schema)


def _cross_validate(
    samples: DataFrame, fold_sizes: dict[int, int], run: TrainingRun
) -> dict[tuple[str, int], dict]:
    """Return metrics per model and held-out fold. Fits with no holdout are saved, not scored."""
    spark = samples.sparkSession
    feature_model = build_feature_pipeline(
        NUMERIC_FEATURES, CATEGORICAL_FEATURES, one_hot=True
    ).fit(samples)
    encoded_df = feature_model.transform(samples)

    def fit_and_evaluate(task: tuple[str, int]) -> dict:
        model_name, fold = task
        train_df = samples.where(f"fold <> {fold}")
        test_df = samples.where(f"fold = {fold}")
        if set(fold_sizes) == {fold}:
            return _NULL_METRICS
        if model_name == "mean":
            return scores(
                test_df.withColumn("prediction", train_df.agg(F.avg(TARGET)).scalar())
            )
        estimator = _ESTIMATORS[model_name](
            labelCol=TARGET, **MODEL_SETTINGS[model_name]
        )
        if model_name == "linear":
            model = PipelineModel(
                [
                    *feature_model.stages,
                    estimator.fit(encoded_df.where(f"fold <> {fold}")),
                ]
            )
            predictions = model.stages[-1].transform(encoded_df.where(f"fold = {fold}"))
        else:
            model = fit_trees(
                estimator, NUMERIC_FEATURES, CATEGORICAL_FEATURES, train_df
            )
            predictions = model.transform(test_df)
        if fold != _NO_HOLDOUT_FOLD:
            return scores(predictions)
        run.save_model(model_name, model)
        return _NULL_METRICS

    tasks_slowest_first = product(
        reversed(MODEL_SETTINGS), [_NO_HOLDOUT_FOLD, *fold_sizes]
    )
    tasks = [*tasks_slowest_first, *product(["mean"], fold_sizes)]
    return dict(zip(tasks, run_concurrently(spark, fit_and_evaluate, tasks)))


def _score_nested_forests(
    samples: DataFrame, sizes: list[int], depths: list[int]
) -> dict[tuple[int, int], dict]:
    spark = samples.sparkSession
    train_df = samples.where("fold <> 0")
    test_df = samples.where("fold = 0")
    tree_increments = {
        size: size - prev_size for size, prev_size in zip(sizes, [0, *sizes])
    }

    def fit_subforest(size: int) -> PipelineModel:
        forest = RandomForestRegressor(
            labelCol=TARGET,
            numTrees=tree_increments[size],
            maxDepth=max(depths),
            seed=SEED + size,
            **FOREST_SETTINGS,
        )
        return fit_trees(forest, NUMERIC_FEATURES, CATEGORICAL_FEATURES, train_df)

    sizes_desc = sizes[::-1]
    subforests = dict(
        zip(sizes_desc, run_concurrently(spark, fit_subforest, sizes_desc))
    )
    # All subforests were fitted on the same rows, so their feature encodings are identical.
    predictions = PipelineModel(subforests[sizes[0]].stages[:-1]).transform(test_df)
    for size, subforest in subforests.items():
        predictions = predict_at_depths(
            subforest.stages[-1], predictions, depths, f"trees_{size}"
        )
    predictions = checkpoint(
        predictions.select(TARGET, *(f"trees_{size}" for size in sizes))
    )

    def evaluate(params: tuple[int, int]) -> dict:
        size = params[0]
        depth_idx = depths.index(params[1])
        included_sizes = [n for n in sizes if n <= size]
        mean_sql = " + ".join(
            f"trees_{n}[{depth_idx}] * {tree_increments[n]} / {size}"
            for n in included_sizes
        )
        return scores(predictions.withColumn("prediction", F.expr(mean_sql)))

    param_grid = list(product(sizes, depths))
    return dict(zip(param_grid, run_concurrently(spark, evaluate, param_grid)))


def _get_dataset_dimensions(n_samples: int) -> dict[str, int]:
    return {
        "n_samples": n_samples,
        "n_features": len(NUMERIC_FEATURES) + len(CATEGORICAL_FEATURES),
    }
