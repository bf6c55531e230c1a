"""Drivers of store capture rate: linear coefficients and random forest feature importances."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame

from atrium.models.evaluation import (
    FOREST_SETTINGS,
    CATEGORICAL_FEATURES,
    SEED,
    TARGET,
    scores,
)
from atrium.models.features import (
    FOREST_ROWS_PER_TASK,
    fit_trees,
    repartition_deterministically,
)
from atrium.models.runs import TrainingRun
from atrium.operators.relational import drop_null_rows
from atrium.sources.tables import create_local_df

LINEAR_NUMERIC_FEATURES = ("log_gla", "degree", "anchor_share")
FOREST_NUMERIC_FEATURES = ("gla", "degree", "anchor_share")

# No regularization. The tight tolerance is for the iterative solver that Spark falls back to when
# features are collinear.
OLS_SETTINGS = {"regParam": 0.0, "tol": 1e-15, "maxIter": 1000}

IMPORTANCE_FOREST_SETTINGS = {
    "numTrees": 100,
    "maxDepth": 10,
    "seed": SEED,
    **FOREST_SETTINGS,
}


def performance_drivers(
    samples: DataFrame, run: TrainingRun, target: str = TARGET
) -> DataFrame:
    """Fit OLS on size, network features and category, and return one row per ``term``.

    Coefficients are in the features' original units. Category effects are relative to the most
    frequent category.
    """
    columns = ["store_code", target, "bl1_label", *LINEAR_NUMERIC_FEATURES]
    samples, n_samples = repartition_deterministically(
        drop_null_rows(samples, *columns).select(columns), "store_code"
    )
    coefficients, metrics = {}, {}
    if n_samples:
        categories_by_frequency = (
            StringIndexer(inputCol="bl1_label").fit(samples).labels
        )
        dummy_terms = [f"bl1={category}" for category in categories_by_frequency[1:]]
        regression = LinearRegression(labelCol=target, **OLS_SETTINGS)
        model = Pipeline(
            stages=[*_build_design_matrix_stages(dummy_terms), regression]
        ).fit(samples)
        run.save_model("model", model)
        ols_model = model.stages[-1]
        terms = ["intercept", *LINEAR_NUMERIC_FEATURES, *dummy_terms]
        coefficients = dict(
            zip(
                terms, [ols_model.intercept, *ols_model.coefficients.toArray().tolist()]
            )
        )
        metrics = scores(model.transform(samples), target)
    dimensions = {"n_samples": n_samples, "n_features": max(len(coefficients) - 1, 0)}
    run.record({"target": target, **dimensions, **OLS_SETTINGS}, metrics)
    rows = [
        (term, coefficient, n_samples) for term, coefficient in coefficients.items()
    ]
    return create_local_df(
        run.spark, rows, "term string, coefficient double, n_stores bigint"
    )


def feature_importance(
    samples: DataFrame, run: TrainingRun, target: str = TARGET
) -> DataFrame:
    """Return impurity-based random forest feature importances, which include non-linear effects."""
    features = [*FOREST_NUMERIC_FEATURES, *CATEGORICAL_FEATURES]
    labelled_df = drop_null_rows(samples, target).select(
        "store_code", target, *features
    )
    samples, n_samples = repartition_deterministically(
        labelled_df, "store_code", FOREST_ROWS_PER_TASK
    )
    importances, metrics = [0.0] * len(features), {}
    if n_samples:
        forest = RandomForestRegressor(labelCol=target, **IMPORTANCE_FOREST_SETTINGS)
        model = fit_trees(
            forest, FOREST_NUMERIC_FEATURES, CATEGORICAL_FEATURES, samples
        )
        run.save_model("model", model)
        importances = model.stages[-1].featureImportances.toArray().tolist()
        metrics = {"train": scores(model.transform(samples), target)}
    rows = [
        (feature, importance, n_samples)
        for feature, importance in zip(features, importances)
    ]
    importance_df = create_local_df(
        run.spark, rows, "feature string, importance double, n_stores bigint"
    )
    saved_df = run.save_table("importance", importance_df)
    dimensions = {"n_samples": n_samples, "n_features": len(features)}
    run.record({"target": target, **dimensions, **IMPORTANCE_FOREST_SETTINGS}, metrics)
    return saved_df


def _build_design_matrix_stages(dummy_terms: list[str]) -> list:
    """Build stages for numeric features and dummy variables; other categories encode as all 0."""
    if not dummy_terms:
        return [
            VectorAssembler(
                inputCols=list(LINEAR_NUMERIC_FEATURES), outputCol="features"
            )
        ]
    return [
        SQLTransformer(
            statement="SELECT *, 'bl1=' || bl1_label AS bl1_term FROM __THIS__"
        ),
        StringIndexerModel.from_labels(
            dummy_terms, "bl1_term", "bl1_index", handleInvalid="keep"
        ),
        OneHotEncoder(inputCol="bl1_index", outputCol="bl1_flags"),
        VectorAssembler(
            inputCols=[*LINEAR_NUMERIC_FEATURES, "bl1_flags"], outputCol="features"
        ),
    ]
