"""Tests for scenarios, GLA allocation, recommendations and the tenant mix optimizer."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import permutations

import pytest

from atrium.mix import jobs, recommendations
from atrium.sources.tables import create_local_df
from tests.support import assert_same_rows, get_final_plan, written_plans

STORE_COLUMNS = {
    "store_code": "bigint",
    "mall_id": "bigint",
    "retailer_code": "bigint",
    "bl1_label": "string",
    "bl2_label": "string",
    "gla": "double",
    "cur_code": "string",
    "sales_r12m": "double",
    "total_costs_r12m": "double",
    "visits": "bigint",
    "dwell_minutes": "double",
    "sri_score": "double",
}


def store_table(spark, stores: list[dict]):
    rows = [[store.get(name) for name in STORE_COLUMNS] for store in stores]
    df = create_local_df(
        spark, rows, ", ".join(f"{c} {dtype}" for c, dtype in STORE_COLUMNS.items())
    )
    return df.selectExpr(
        "*",
        "(gla >= 1500) IS TRUE AS is_anchor",
        "try_divide(sales_r12m, gla) AS sales_per_sqm",
    )


def shop(code: int, mall: int, label: str, sales: float, **overrides) -> dict:
    base_fields = {
        "store_code": code,
        "retailer_code": code,
        "mall_id": mall,
        "bl1_label": label,
    }
    return {
        **base_fields,
        "gla": 100.0,
        "cur_code": "EUR",
        "sales_r12m": sales,
        **overrides,
    }


@pytest.mark.parametrize("folder", ["messy_dir", "sample_dir"])
def test_gla_allocation_is_feasible_and_no_swap_improves_it(spark, request, folder):
    rows_by_mall_currency = defaultdict(list)
    for row in jobs.optimize_gla_allocation(
        spark, request.getfixturevalue(folder)
    ).collect():
        rows_by_mall_currency[row.mall_id, row.cur_code].append(row)
    assert rows_by_mall_currency
    for rows in rows_by_mall_currency.values():
        assert sum(r.planned_gla for r in rows) == pytest.approx(
            sum(r.gla for r in rows)
        )
        planned_sales = sum(r.planned_gla * r.sales_per_sqm for r in rows)
        for row in rows:
            assert 0.8 - 1e-9 <= row.planned_gla / row.gla <= 1.2 + 1e-9
            assert row.best_sales == pytest.approx(planned_sales)
        for source, target in permutations(rows, 2):
            can_shrink = source.planned_gla > 0.8 * source.gla + 1e-6
            if can_shrink and target.planned_gla < 1.2 * target.gla - 1e-6:
                assert source.sales_per_sqm >= target.sales_per_sqm


def test_recommend_additions_matches_brute_force_with_near_ties(spark):
    rng = random.Random(4)
    lifts = {("A", "A"): 1.0, ("B", "C"): 1e-8}
    stores = [
        {
            "mall_id": rng.choice([1, 1, 2, 3, None]),
            "retailer_code": code,
            "bl2_label": rng.choice("ABC"),
            "sri_score": rng.choice([20.0, 90.0, 93.0]) + code * 1e-11,
        }
        for code in range(120)
    ]
    label_by_mall = {1: "A", 2: "B", 3: "C", 4: "A"}
    stores += [
        {"mall_id": mall, "bl2_label": label_by_mall[mall], "gla": 10.0}
        for mall in label_by_mall
    ]
    affinity_df = create_local_df(
        spark,
        [("bl2_label", *pair, lift) for pair, lift in lifts.items()],
        "category_level string, category_a string, category_b string, lift double",
    )

    expected = []
    for mall, label in label_by_mall.items():
        scores = {
            s["retailer_code"]: lifts.get((label, s["bl2_label"]), 0)
            * s["sri_score"]
            / 100
            for s in stores[:120]
            if s["mall_id"] != mall
        }
        ranked = sorted((-round(score, 9), code) for code, score in scores.items())
        expected += [
            (mall, rank, code) for rank, (_, code) in enumerate(ranked[:3], start=1)
        ]
    result_df = recommendations.recommend_additions(
        store_table(spark, stores), affinity_df, k=3
    )
    assert_same_rows(result_df.select("mall_id", "rank_no", "retailer_code"), expected)


def test_optimized_mix_impact_avoids_broadcast_hash_joins(spark, messy_dir):
    with written_plans() as plans:
        impact_df = jobs.optimized_mix_impact(spark, messy_dir)
    assert not impact_df.isEmpty()
    assert not [
        plan
        for plan in (*plans, get_final_plan(impact_df))
        if "BroadcastHashJoin" in plan
    ]
