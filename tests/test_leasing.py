"""Test that the retailer fit and new retailer models recover known effects in synthetic data."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from atrium.models import jobs
from atrium.models.factors import ALSSettings, fit_implicit_als
from atrium.models.leases import retailer_fit
from atrium.models.newcomers import new_retailer_impact
from atrium.models.runs import TrainingRun, load_run_history
from atrium.session import run_concurrently
from atrium.sources.tables import load_tables, create_local_df
from atrium.stores.kpis import stores_with_daily_traffic
from atrium.stores.peers import find_nearest_peers
from tests.support import assert_same_rows, collect_by_key, collect_rows

STORE_SCHEMA = (
    "store_code bigint, mall_id bigint, retailer_code bigint, bl1_label string, bl2_label string, "
    "bl3_label string, gla double, cur_code string, sales_r12m double, daily_visits double"
)


def test_als_factors_match_dense_solution_regardless_of_partitioning(spark):
    rng = np.random.default_rng(0)
    observed = rng.random((12, 30)) < np.where(
        np.add.outer(range(12), range(30)) % 2, 0.9, 0.15
    )
    pairs_df = create_local_df(
        spark, (np.argwhere(observed) * 2**40).tolist(), "mall long, retailer long"
    )
    settings = ALSSettings(rank=3, shrinkage=0.2, sweeps=2)

    def fit_factors(n_partitions: int) -> list[list]:
        factor_dfs = fit_implicit_als(
            pairs_df.repartition(n_partitions), "mall", "retailer", settings
        )
        return [
            [factors for _, factors in sorted(collect_rows(df))] for df in factor_dfs
        ]

    first_fit, second_fit = run_concurrently(spark, fit_factors, [1, 7])
    assert first_fit == second_fit
    mall_factors, retailer_factors = map(np.array, first_fit)
    penalty = (
        0.2 * 4 * (math.sqrt(observed.sum() / 12) + math.sqrt(observed.sum() / 30))
    )
    for factors, column in zip(retailer_factors, observed.T):
        weighted = mall_factors.T * (1 + 3 * column)
        expected = np.linalg.solve(
            weighted @ mall_factors + penalty * np.eye(3), weighted @ column
        )
        assert factors == pytest.approx(expected, abs=1e-4)


def test_retailer_fit_learns_mall_clusters_and_saved_model_reproduces_recommendations(
    spark, tmp_path
):
    rng = random.Random(0)
    leases = [
        (m, 100 * (m % 4) + r) for m in range(80) for r in rng.sample(range(50), 18)
    ]
    rng.shuffle(leases)
    raw_leases = [*leases, *leases[:50], (None, 1), (1, None)]
    rows = [(code, *lease) for code, lease in enumerate(raw_leases)]
    stores_df = create_local_df(
        spark, rows, "store_code bigint, mall_id bigint, retailer_code bigint"
    )
    actual = retailer_fit(stores_df, TrainingRun(spark, str(tmp_path))).collect()

    (run,) = load_run_history(spark, str(tmp_path))
    held_out = set(leases[::5])
    train_leases = set(leases) - held_out
    counts = Counter(retailer for _, retailer in train_leases)
    by_popularity = sorted(counts, key=lambda retailer: (-counts[retailer], retailer))
    candidates = (
        [(mall, r) for r in by_popularity if (mall, r) not in train_leases]
        for mall in range(80)
    )
    baseline_pairs = [pair for pairs in candidates for pair in pairs[:10]]
    assert all(
        row.is_hit == ((row.mall_id, row.retailer_code) in held_out) for row in actual
    )
    assert run["metrics"]["model_hits"] == sum(row.is_hit for row in actual)
    assert run["metrics"]["popularity_hits"] == len(
        held_out.intersection(baseline_pairs)
    )
    assert run["metrics"]["model_hits"] > 2 * run["metrics"]["popularity_hits"]

    mall_factors, retailer_factors = (
        dict(collect_rows(spark.read.parquet(path)))
        for path in run["artifacts"].values()
    )
    expected = []
    for mall, factors in mall_factors.items():
        non_tenants = set(retailer_factors) - {
            retailer for lease_mall, retailer in leases if lease_mall == mall
        }
        ranked = sorted(
            (-float(np.dot(factors, retailer_factors[r])), r) for r in non_tenants
        )[:10]
        expected += [
            ("all", mall, rank, r, -neg_score, False)
            for rank, (neg_score, r) in enumerate(ranked, 1)
        ]
    assert_same_rows([row for row in actual if row.fit == "all"], expected)


def ground_truth_metrics(mall: int, retailer: int, gla: float) -> tuple[float, float]:
    multiplier = (1 + mall % 3) * (1 + retailer % 4)
    return multiplier * gla**0.8 * (25_000 if mall % 2 else 1000), multiplier * gla**0.5


def test_new_retailer_impact_recovers_ground_truth_without_test_set_leakage(
    spark, tmp_path
):
    rng, stores = random.Random(1), []
    for code in range(1500):
        mall = rng.randrange(10)
        retailer = rng.randrange(20)
        gla = rng.choice([30.0, 90.0, 800.0])
        labels = [f"{retailer % 2}", None, "shop"]
        currency = "CZK" if mall % 2 else "EUR"
        metrics = ground_truth_metrics(mall, retailer, gla)
        stores.append((code, mall, retailer, *labels, gla, currency, *metrics))
    stores += [
        (2000, 50, 50, "unseen", None, None, 10.0, "SEK", 5.0, None),
        (2001, 51, 51, None, None, None, None, None, None, None),
    ]
    corrupted_stores = [(*s[:8], 1.0, 1.0) if s[0] % 5 == 0 else s for s in stores]
    proposals_df = create_local_df(
        spark, [(3, 7), (3, 51), (51, 7)], "mall_id long, retailer_code long"
    )

    def fit_and_predict(rows: list[tuple]) -> list:
        run = TrainingRun(spark, f"{tmp_path}/{rows is stores}")
        return new_retailer_impact(
            create_local_df(spark, rows, STORE_SCHEMA), proposals_df, run
        ).collect()

    actual, corrupted_result = run_concurrently(
        spark, fit_and_predict, [stores, corrupted_stores]
    )
    assert_same_rows(
        *(
            [row[:8] for row in rows if row.kind == "test"]
            for rows in (actual, corrupted_result)
        )
    )
    test_rows = {row.store_code: row for row in actual if row.kind == "test"}
    unseen_row = test_rows.pop(2000)
    assert unseen_row.predicted_sales is None and unseen_row.predicted_daily_visits > 0
    assert sorted(test_rows) == list(range(0, 1500, 5))
    assert all(
        row[6:8] == pytest.approx(stores[code][8:], rel=0.1)
        for code, row in test_rows.items()
    )

    proposed = {row[1:3]: row[3:] for row in actual if row.kind == "proposed"}
    sales, visits = ground_truth_metrics(3, 7, 90.0)
    sales_share = sales / sum(store[8] for store in stores if store[1] == 3)
    assert proposed[3, 7][:3] == (None, 90.0, "CZK")
    assert proposed[3, 7][3:] == pytest.approx((sales, visits, sales_share), rel=0.1)
    assert proposed[3, 51] == (None, None, "CZK", None, None, None)
    assert proposed[51, 7][:4] == (None, 90.0, None, None) and proposed[51, 7][4] > 0


def test_new_retailer_impact_beats_median_density_baseline_on_sample_data(
    spark, sample_dir, tmp_path
):
    result_df = jobs.new_retailer_impact(spark, sample_dir, str(tmp_path))
    (run,) = load_run_history(spark, f"{tmp_path}/models/new_retailer_impact")
    assert (
        result_df.count() == result_df.select(result_df.columns[:4]).distinct().count()
    )
    assert (
        len(run["parameters"]["n_samples"]) == len(run["parameters"]["n_features"]) == 4
    )

    stores = (
        stores_with_daily_traffic(load_tables(spark, sample_dir))
        .where("gla > 0")
        .toPandas()
    )
    test_stores = result_df.where("kind = 'test'").toPandas()
    targets = [("sales", "sales_r12m", "cur_code"), ("visits", "daily_visits", "kind")]
    for target, label_col, group_col in targets:
        labeled = stores[stores[label_col] > 0].assign(kind="test")
        labeled["density"] = np.log(labeled[label_col] / labeled.gla)
        train_medians = (
            labeled[~labeled.store_code.isin(test_stores.store_code)]
            .groupby(group_col)
            .density.median()
        )
        held_out = labeled.merge(test_stores[["store_code", group_col]])
        baseline_rmse = np.sqrt(
            ((held_out.density - held_out[group_col].map(train_medians)) ** 2).mean()
        )
        assert run["metrics"][f"log_{target}"]["rmse"] < baseline_rmse


def test_nearest_peers_and_benchmarks_match_hand_computed_values(spark):
    rows = [
        (1, "EUR", 10.0, None),
        (2, "EUR", 11.0, 0.0),
        (3, "EUR", 9.0, 400.0),
        (4, "EUR", 14.0, 1000.0),
        (5, "CZK", 6.0, 70.0),
        (6, None, 10.0, 5.0),
        (7, "EUR", None, 5.0),
    ]
    schema = (
        "store_code bigint, cur_code string, dwell_minutes double, sales_r12m double"
    )
    stores_df = create_local_df(spark, rows, schema).selectExpr(
        "*", "20D AS gla", "sales_r12m / 20 AS sales_per_sqm", "3D AS daily_visits"
    )
    peers_df = find_nearest_peers(stores_df, k=2)
    one_minute_distance = 1 / math.sqrt(34 / 5)
    expected = [
        (1, 1, 2, one_minute_distance, "EUR", 200.0, None),
        (1, 2, 3, one_minute_distance, "EUR", 200.0, None),
    ]
    assert_same_rows(peers_df.where("store_code = 1"), expected)
    assert collect_by_key(peers_df, "store_code", "sales_gap") == {
        1: None,
        2: -700,
        3: -100,
        4: 800,
    }
