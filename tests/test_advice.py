"""Test financial drivers and tenant mix recommendations against NumPy and pandas references."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import DecisionTreeRegressor

from atrium.mix.jobs import ideal_mix_by_profile
from atrium.models import features, jobs
from atrium.models.financial import financial_drivers
from atrium.models.runs import TrainingRun, load_run_history
from atrium.sources.tables import load_tables, create_local_df
from atrium.stores.kpis import stores_with_financials
from tests.support import assert_same_rows, collect_by_key


def test_financial_drivers_match_ols_with_market_fixed_effects(
    spark, sample_dir, tmp_path
):
    actual = jobs.financial_drivers(spark, sample_dir, str(tmp_path)).toPandas()
    (run,) = load_run_history(spark, f"{tmp_path}/models/financial_drivers")
    tables = load_tables(spark, sample_dir)
    stores = features.with_network_features(
        stores_with_financials(tables), tables
    ).toPandas()
    stores = stores.dropna(subset=["mall_id", "cur_code", "bl1_label"])

    for target in ("sales_per_sqm", "ocr"):
        rows = stores.query(f"gla > 0 and sales_r12m > 0 and {target} > 0")
        category_dummies = pd.get_dummies("bl1=" + rows.bl1_label).drop(
            columns=f"bl1={rows.bl1_label.mode()[0]}"
        )
        terms = category_dummies.assign(
            log_gla=np.log(rows.gla), degree=rows.degree, anchor_share=rows.anchor_share
        )
        market_dummies = pd.get_dummies(rows.groupby(["mall_id", "cur_code"]).ngroup())
        design = np.hstack([terms, market_dummies]).astype(float)
        outcome = np.log(rows[target])
        weights, (residual_ss,), *_ = np.linalg.lstsq(design, outcome)
        variances = (
            np.linalg.inv(design.T @ design).diagonal()
            * residual_ss
            / (len(rows) - len(weights))
        )
        within_ss = (
            (outcome - outcome.groupby([rows.mall_id, rows.cur_code]).transform("mean"))
            ** 2
        ).sum()

        effects = actual[actual.target == target].set_index("term")
        n_terms = terms.shape[1]
        assert set(effects.index) == set(terms) and set(effects.n_stores) == {len(rows)}
        assert list(effects.coefficient[terms.columns]) == pytest.approx(
            weights[:n_terms]
        )
        assert list(effects.std_error[terms.columns]) == pytest.approx(
            np.sqrt(variances[:n_terms])
        )
        assert list(effects.within_r2.unique()) == pytest.approx(
            [1 - residual_ss / within_ss]
        )
        intercepts = sorted(
            spark.read.parquet(run["artifacts"][f"{target}_intercepts"]).collect()
        )
        assert [row.intercept for row in intercepts] == pytest.approx(weights[n_terms:])


def test_financial_drivers_recover_known_coefficients_at_high_cardinality(
    spark, tmp_path
):
    stores = spark.range(3 * 2001).selectExpr(
        *(
            "id % 2001 AS label",
            "format_string('%04d', label) AS bl1_label",
            "'EUR' AS cur_code",
        ),
        *("pmod(hash(id), 40) AS mall_id", "10D + id % 7 AS gla", "id % 5 AS degree"),
        *("id % 11 / 10 AS anchor_share", "1D AS sales_r12m", "double(NULL) AS ocr"),
        "exp(label / 1000 + mall_id) * sqrt(gla) AS sales_per_sqm",
    )
    run = TrainingRun(spark, str(tmp_path))
    expected = {f"bl1={label:04d}": label / 1000 for label in range(1, 2001)}
    actual = collect_by_key(financial_drivers(stores, run), "term", "coefficient")
    expected |= {"log_gla": 0.5, "degree": 0, "anchor_share": 0}
    assert actual == pytest.approx(expected, abs=1e-8)
    with pytest.raises(ValueError, match="raise max_labels"):
        financial_drivers(stores, run, max_labels=2000)


@pytest.mark.parametrize("folder", ["messy_dir", "sample_dir"])
def test_ideal_mix_is_mean_share_of_top_malls_in_segment(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    segments = collect_by_key(jobs.segment_malls(spark, data_dir), "mall_id", "segment")
    stores = stores_with_financials(load_tables(spark, data_dir)).toPandas()
    eligible = stores[
        stores.mall_id.isin(segments) & stores.bl1_label.notna() & (stores.gla > 0)
    ]
    malls = {
        int(mall): mall_stores for mall, mall_stores in eligible.groupby("mall_id")
    }

    markets, top_malls = {}, {}
    for mall, mall_stores in malls.items():
        for currency in mall_stores.cur_code.mode()[:1]:
            if len(
                with_sales := mall_stores[
                    (mall_stores.cur_code == currency) & mall_stores.sales_r12m.notna()
                ]
            ):
                density = with_sales.sales_r12m.sum() / with_sales.gla.sum()
                markets.setdefault((segments[mall], currency), []).append(
                    (-density, mall)
                )
    for (segment, _), candidates in markets.items():
        top_malls.setdefault(segment, []).extend(
            m for _, m in sorted(candidates)[: math.ceil(len(candidates) / 4)]
        )

    expected = []
    for level in ("bl1_label", "bl2_label"):
        areas = pd.DataFrame(
            {
                m: mall_stores.groupby(level).gla.sum()
                for m, mall_stores in malls.items()
            }
        ).fillna(0)
        shares = (areas / areas.sum()).fillna(0)
        for mall in malls:
            if benchmarks := top_malls.get(segments[mall]):
                expected += [
                    (
                        mall,
                        level,
                        label,
                        segments[mall],
                        len(benchmarks),
                        current_share,
                        target_share,
                        areas[mall].sum() * (target_share - current_share),
                    )
                    for label, current_share, target_share in zip(
                        shares.index, shares[mall], shares[benchmarks].mean(axis=1)
                    )
                    if current_share or target_share
                ]
    assert expected
    assert_same_rows(ideal_mix_by_profile(spark, data_dir), expected)


def test_fit_trees_counts_each_row_once_when_all_categories_are_distinct(spark):
    schema = "gla double, kind string, label double"
    train_df = create_local_df(
        spark, [(1.0, "a", 0.0), (1.0, "b", 3.0), (1.0, None, 6.0)], schema
    )
    model = features.fit_trees(
        DecisionTreeRegressor(minInstancesPerNode=2), ["gla"], ["kind"], train_df
    )
    scored = model.transform(
        train_df.union(create_local_df(spark, [(1.0, "unseen", 0.0)], schema))
    )
    assert set(collect_by_key(scored, "kind", "prediction").values()) == {3.0}
