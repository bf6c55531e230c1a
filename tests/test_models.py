"""Test that models recover known effects, beat baselines on held-out stores and are reproducible."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.regression import RandomForestRegressor

from atrium.models import evaluation, explanation, features, jobs, sales
from atrium.models.runs import TrainingRun, load_run_history
from atrium.models.segments import cluster_segments
from atrium.sources.tables import load_tables, create_local_df
from tests.support import assert_same_rows, collect_by_key, collect_rows

SAMPLE_SCHEMA = (
    "store_code bigint, gla double, degree bigint, anchor_share double, bl1_label string, "
    "bl2_label string, capture_rate double"
)


@pytest.fixture
def run(spark, tmp_path):
    return TrainingRun(spark, str(tmp_path))


def make_samples_df(spark, rows):
    df = create_local_df(spark, rows, SAMPLE_SCHEMA)
    return df.selectExpr("*", "ln(gla) AS log_gla", "int(store_code % 5) AS fold")


def test_linear_coefficients_match_numpy_least_squares(spark, sample_dir, tmp_path):
    result_df = jobs.performance_drivers(spark, sample_dir, str(tmp_path))
    tables = load_tables(spark, sample_dir)
    stores = features.with_network_features(
        features.build_capture_samples(tables), tables
    ).toPandas()
    stores = stores.dropna(subset="bl1_label")
    design = stores[list(explanation.LINEAR_NUMERIC_FEATURES)].assign(intercept=1)
    for label in set(stores.bl1_label) - {stores.bl1_label.mode()[0]}:
        design[f"bl1={label}"] = stores.bl1_label == label
    matrix = design.to_numpy(float)
    solution, residual, *_ = np.linalg.lstsq(matrix, stores.capture_rate, rcond=None)
    assert_same_rows(
        result_df, [(*term, len(stores)) for term in zip(design, solution.tolist())]
    )

    (run_record,) = load_run_history(spark, f"{tmp_path}/models/performance_drivers")
    assert run_record["metrics"]["rmse"] == pytest.approx(
        math.sqrt(residual[0] / len(stores))
    )
    assert run_record["parameters"]["n_features"] == len(solution) - 1
    saved_model = PipelineModel.load(run_record["artifacts"]["model"])
    assert saved_model.stages[-1].numFeatures == len(solution) - 1


def test_collinear_features_still_give_a_least_squares_fit(spark, run):
    # degree is collinear with the category, and anchor_share is zero for every store.
    rows = [
        (n, math.e**n, n % 2, 0.0, "AB"[n % 2], None, n / 10 + n % 2 * 0.3)
        for n in range(9)
    ]
    terms_df = explanation.performance_drivers(make_samples_df(spark, rows), run)
    coefs = collect_by_key(terms_df, "term", "coefficient")
    effects = (coefs["intercept"], coefs["log_gla"], coefs["degree"] + coefs["bl1=B"])
    assert effects == pytest.approx((0, 0.1, 0.3), abs=1e-6)


def test_feature_importance_detects_nonlinear_effect_and_is_deterministic(spark, run):
    rng = random.Random(0)
    areas = [rng.uniform(10, 90) for _ in range(300)]
    rows = [
        (
            n,
            area,
            rng.randrange(9),
            0.0,
            rng.choice(["A", "", None]),
            None,
            abs(area - 50) / 100,
        )
        for n, area in enumerate(areas)
    ]
    importance_df = explanation.feature_importance(make_samples_df(spark, rows), run)
    importances = collect_by_key(importance_df, "feature", "importance")
    assert (
        importances["gla"] > 0.8
        and importances["anchor_share"] == importances["bl2_label"] == 0
    )
    assert sum(importances.values()) == pytest.approx(1)

    shuffled_df = make_samples_df(spark, rows[::-1]).repartition(3)
    rerun_df = explanation.feature_importance(
        shuffled_df, TrainingRun(spark, run.experiment_dir)
    )
    assert collect_by_key(rerun_df, "feature", "importance") == importances
    history = load_run_history(spark, run.experiment_dir)
    assert [set(run_record["artifacts"]) for run_record in history] == [
        {"model", "importance"}
    ] * 2


def test_sales_predictions_beat_the_currency_mean_on_held_out_stores(
    spark, sample_dir, tmp_path
):
    stores = jobs.predict_store_sales(spark, sample_dir, str(tmp_path)).toPandas()
    assert ((stores.predicted_sales > 0) == stores.cur_code.notna()).all()
    test = stores[stores.data_split == "test"].assign(
        actual=lambda df: np.log(df.sales_r12m)
    )
    assert len(test) >= 50 and (test.store_code % 5 == 0).all()
    errors = test.actual - np.log(test.predicted_sales)
    baseline_errors = test.actual - test.groupby("cur_code").actual.transform("mean")
    assert np.linalg.norm(errors) <= 0.8 * np.linalg.norm(baseline_errors)

    (run_record,) = load_run_history(spark, f"{tmp_path}/models/predict_store_sales")
    assert run_record["metrics"]["test"]["rmse"] == pytest.approx(
        math.sqrt((errors**2).mean())
    )
    unseen_store_df = create_local_df(
        spark,
        [(80.0, None, "New", None, "", "XXX")],
        "gla double, daily_visits double, bl1_label string, bl2_label string, bl3_label string, "
        "cur_code string",
    )
    assert (
        sales.predict_sales(unseen_store_df, run_record["artifacts"]["model"])
        .first()
        .predicted_sales
        > 0
    )


def test_every_trained_model_beats_the_mean_baseline(spark, sample_dir, tmp_path):
    folds = jobs.compare_models(spark, sample_dir, str(tmp_path)).toPandas()
    mean_rmse = folds.groupby("model").rmse.mean()
    assert len(folds) == 20 and mean_rmse.idxmax() == "mean"
    assert np.allclose(folds.mean_rmse, folds.model.map(mean_rmse))

    stores = features.build_capture_samples(load_tables(spark, sample_dir)).toPandas()
    for row in folds[folds.model == "mean"].itertuples():
        held_out = stores.store_code % 5 == row.fold
        errors = stores.capture_rate[held_out] - stores.capture_rate[~held_out].mean()
        expected = (len(errors), math.sqrt((errors**2).mean()), errors.abs().mean())
        assert (row.n_test, row.rmse, row.mae) == pytest.approx(expected)
    (run_record,) = load_run_history(spark, f"{tmp_path}/models/compare_models")
    assert set(run_record["artifacts"]) == set(evaluation.MODEL_SETTINGS)
    assert len(run_record["metrics"]["folds"]) == 20


def test_best_forest_has_lowest_rmse_and_positive_r2_on_held_out_stores(
    spark, sample_dir, tmp_path
):
    trials = jobs.tune_forest(spark, sample_dir, str(tmp_path)).collect()
    (best,) = [trial for trial in trials if trial.is_best]
    assert len({(t.n_trees, t.max_depth) for t in trials}) == 9
    assert best.rmse == min(t.rmse for t in trials) and best.r2 > 0
    assert (
        len(
            load_run_history(spark, f"{tmp_path}/models/tune_forest")[0]["metrics"][
                "trials"
            ]
        )
        == 9
    )


def test_truncated_deep_forest_matches_forests_trained_at_each_depth(
    spark, run, monkeypatch
):
    rng = random.Random(3)
    rows = [
        (
            code,
            rng.uniform(20, 900),
            0,
            0.0,
            rng.choice("ABC"),
            f"{code % 15}",
            rng.random(),
        )
        for code in range(400)
    ]
    samples_df, _ = features.repartition_deterministically(
        make_samples_df(spark, rows), "store_code"
    )
    recorded_forests = []

    def fit_trees_spy(forest, *args):
        recorded_forests.append(forest)
        return features.fit_trees(forest, *args)

    monkeypatch.setattr(evaluation, "fit_trees", fit_trees_spy)
    rmse_by_depth = collect_by_key(
        evaluation.tune_forest(samples_df, run, [4], [1, 3, 9]), "max_depth", "rmse"
    )
    (deep_forest,) = recorded_forests
    assert (
        deep_forest.getNumTrees(),
        deep_forest.getMaxDepth(),
        deep_forest.getCacheNodeIds(),
    ) == (4, 9, True)
    assert len(set(rmse_by_depth.values())) == 3
    for depth, rmse in rmse_by_depth.items():
        settings = {
            **evaluation.FOREST_SETTINGS,
            "seed": deep_forest.getSeed(),
            "maxDepth": depth,
        }
        forest = RandomForestRegressor(
            labelCol=evaluation.TARGET, numTrees=4, **settings
        )
        train_df = samples_df.where("fold <> 0")
        test_df = samples_df.where("fold = 0")
        reference_model = features.fit_trees(
            forest,
            evaluation.NUMERIC_FEATURES,
            evaluation.CATEGORICAL_FEATURES,
            train_df,
        )
        assert rmse == pytest.approx(
            evaluation.scores(reference_model.transform(test_df))["rmse"], rel=1e-12
        )


def test_forest_partitions_fill_before_partition_count_grows(spark):
    def count_partitions(n_rows: int) -> int:
        df, _ = features.repartition_deterministically(
            spark.range(n_rows), "id", features.FOREST_ROWS_PER_TASK
        )
        return df.rdd.getNumPartitions()

    assert [count_partitions(n) for n in (3_000, 600_000, 2_000_000)] == [2, 8, 10]


def test_metrics_are_null_for_a_single_store(spark, run):
    single_store_df = make_samples_df(spark, [(5, 10.0, 0, 0.0, "A", None, 0.2)])
    comparison_df = evaluation.compare_models(single_store_df, run).drop("model")
    assert collect_rows(comparison_df) == [(0, 1, None, None, None, None)] * 4
    trials = evaluation.tune_forest(single_store_df, run).collect()
    assert [(t.n_trees, t.max_depth, t.rmse) for t in trials if t.is_best] == [
        (50, 5, None)
    ]


@pytest.mark.parametrize(
    "job", [jobs.performance_drivers, jobs.predict_store_sales, jobs.compare_models]
)
def test_models_return_finite_values_on_messy_data(spark, messy_dir, job):
    values = [value for row in job(spark, messy_dir).collect() for value in row]
    assert values and all(
        math.isfinite(value) for value in values if isinstance(value, float)
    )


@pytest.mark.parametrize(
    ("job", "k", "unexplained"),
    [(jobs.segment_stores, 6, 0.55), (jobs.segment_malls, 4, 0.65)],
)
def test_segments_are_compact_and_deterministic(spark, sample_dir, job, k, unexplained):
    rows = sorted(job(spark, sample_dir).collect())
    values = np.array([row[1:4] for row in rows])
    segments = np.array([row.segment for row in rows])
    points = (values - values.mean(axis=0)) / values.std(axis=0)
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(k)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= unexplained * (
        points**2
    ).sum()
    assert sorted(job(spark, sample_dir).collect()) == rows


def test_clustering_handles_fewer_distinct_points_than_segments(spark):
    points = [(1, 0.1, 5.0), (2, 0.1, 5.0), (3, 0.1, 1.0)]
    df = create_local_df(spark, points, "id int, a double, b double")
    segments_df = cluster_segments(df, "id", ["a", "b"], 4)
    assert collect_by_key(segments_df, "id", "segment") == {1: 1, 2: 1, 3: 0}
    assert {row.segment for row in cluster_segments(df, "id", ["a"], 4).collect()} == {
        0
    }
