"""Check jobs against hand-computed results on synthetic data with ties, nulls and boundary values."""

from __future__ import annotations

from datetime import date

import pytest

from atrium.cli import discover_jobs
from atrium.session import run_concurrently
from tests.support import assert_same_rows, write_data_folder

BLOCK_COLUMNS = (
    "mall_id",
    "block_id",
    "store_code",
    "retailer_code",
    "bl1_label",
    "bl2_label",
    "bl3_label",
    "gla",
    "gla_category",
)
READING_COLUMNS = (
    "date",
    "mall_id",
    "block_id",
    "store_code",
    "people_in",
    "people_window_flow",
)

# Store 1 is exactly at the 1,500 sqm anchor threshold. Stores 2 and 3 are competitors of equal size.
PORTFOLIO = {
    "dim_malls": [(1, "FR", "North"), (1, "FR", "North"), (2, "FR", None)],
    "dim_blocks": [
        dict(zip(BLOCK_COLUMNS, row))
        for row in [
            (1, 10, 1, 1, "Home", "Decor", "Lamps", 1000.0, "LARGE"),
            (1, 9, 1, 1, "Home", "Decor", "Lamps", 500.0, "SMALL"),
            (1, 2, 2, 2, "Food", "Cafe", "Tea", 100.0, "SMALL"),
            (1, 2, 2, 2, "Food", "Cafe", "Tea", 100.0, "SMALL"),
            (1, 3, 3, 3, "Food", "Cafe", "Tea", 100.0, "SMALL"),
            (1, 4, 4, None, "Food", None, None, 100.0, "SMALL"),
            (2, 5, None, None, None, None, None, 50.0),
        ]
    ],
    "store_financials": [
        (1, "EUR", 3000.0, 300.0),
        *[(2, "EUR", 400.0, 100.0)] * 2,
        (3, "EUR", 0.0, 50.0),
    ],
    "fact_sri_scores": [
        (1, 100.0),
        (1, 101.0),
        (2, 0.0),
        (2, 40.0),
        (3, 60.0),
        (4, None),
    ],
    "cross_visits": [
        (1, 2, 30),
        (1, 2, 30),
        (2, 1, 20),
        (1, 3, 10),
        (2, 3, 10),
        (4, 4, 5),
        (1, 4, 0),
    ],
    "fact_stores": [
        dict(zip(READING_COLUMNS, row))
        for row in [
            ("1/1/2024", 1, 10, 1, 60, 100),
            ("01/01/2024", 1, 9, 1, 40, 100),
            ("8/1/2024", 1, 10, 1, 100, 200),
            ("1/1/2024", 1, 2, 2, 5, 20),
            ("7/1/2024", 1, 2, 2, 0, 20),
            ("8/1/2024", 1, 2, 2, 10, 20),
            ("8/1/2024", 1, 2, 2, 10, 20),
            ("8/1/2024", 1, 3, 3, 20, 200),
            ("31/2/2024", 1, None, 3, None, None),
            # Orphan store with Q1=10 and Q3=12: 7 is on the lower IQR fence, 16 is above the upper.
            *((None, None, 8, 99, people_in, 50) for people_in in (7, 10, 11, 12, 16)),
        ]
    ],
    "raw_csv_records": [
        ("f.csv", "fact_sri_scores", *record)
        for record in enumerate([b'"store_code",SRI', b'1,"2,5"', b"1", b"", b"1,2,"])
    ],
    "fact_malls": [
        *[("1/1/2024", 1, 100, 30.0)] * 2,
        ("2/1/2024", 1, 300, 60.0),
        ("2/1/2024", 2, None, None),
    ],
}

JAN_1, JAN_2, JAN_6, JAN_7, JAN_8 = (date(2024, 1, day) for day in (1, 2, 6, 7, 8))

# Maps each job name to (selected columns, filter condition, expected rows).
EXPECTED = {
    "named_malls": ("*", "true", [(1, "North")]),
    "clean_dim_malls": ("id, mall_name", "true", [(1, "North"), (2, None)]),
    "clean_fact_malls": ("mall_id, people_in", "true", [(1, 100), (1, 300), (2, None)]),
    "clean_store_financials": ("codstr", "true", [(1,), (2,), (3,)]),
    "clean_cross_visits": ("*", "total_cross_visits > 10", [(1, 2, 30), (2, 1, 20)]),
    "blocks_per_store": ("*", "true", [(1, 2), (2, 1), (3, 1), (99, 1)]),
    "avg_dwell_per_mall": ("*", "true", [(1, 40.0), (2, None)]),
    "retailers_per_mall": ("*", "true", [(1, 3), (2, 0)]),
    "daily_avg_footfall": ("*", "true", [(JAN_1, 100.0), (JAN_2, 300.0)]),
    "mall_footfall_series": (
        "mall_label, people_in, is_default",
        "mall_id = 2",
        [("Mall 2", None, False)],
    ),
    "coverage_gaps": (
        "gap_start, gap_end, n_days",
        "true",
        [(JAN_2, JAN_7, 6), (JAN_2, JAN_6, 5)],
    ),
    "validate_file_layout": (
        "*",
        "true",
        [("f.csv", "fact_sri_scores", 2, True, "sri_score", "SRI", 3, 1, 1)],
    ),
    "flag_outliers": (
        "people_in, lower_fence, upper_fence, side",
        "true",
        [(16, 7.0, 15.0, "high")],
    ),
    "validate_joins": (
        "child_rows, null_rows, orphan_rows, orphan_keys, unreferenced_keys, repeated_parent_keys",
        "child_column = 'fact_stores.store_code'",
        [(13, 0, 5, 1, 1, 1)],
    ),
    "total_footfall": (
        "mall_id, visitors, n_days",
        "grain = 'month'",
        [(1, 400, 2), (2, None, 0)],
    ),
    "category_performance": (
        "n_stores, gla, sales_per_sqm, ocr",
        "depth = 0",
        [(3, 1700.0, 2.0, 450 / 3400)],
    ),
    "cannibalization_risk": (
        "store_code, n_rivals, risk",
        "true",
        [(1, 0, 0.0), (2, 1, 0.25), (3, 1, 0.5)],
    ),
    "anchor_spillover": ("*", "true", [(1, 1, 1500.0, 2, 40, 40, 1.0)]),
    "anchor_halo": ("*", "true", [(1, 1, 1, 0.25, 0.1, 0.15)]),
    "recommend_replacements": (
        "store_code, strength, mall_median",
        "true",
        [(3, 20, 30.0)],
    ),
    "category_mix_gap": (
        "bl1_label, gla_share, gap",
        "true",
        [("Home", 5 / 6, 0.0), ("Food", 1 / 6, 0.0)],
    ),
    "impute_financials": (
        "store_code, cur_code, sales_r12m, total_costs_r12m",
        "sales_imputed OR costs_imputed",
        [(4, "EUR", 200.0, 75.0)],
    ),
    "occupancy_cost_ratio": (
        "store_code, ocr",
        "true",
        [(1, 0.1), (2, 0.25), (3, None)],
    ),
    "cross_visit_index": (
        "*",
        "true",
        [(1, 2, 40, 20.0), (2, 2, 40, 20.0), (3, 2, 20, 10.0)],
    ),
    "sustainability_score": (
        "store_code, n_scores, sri_score",
        "true",
        [(1, 1, 100.0), (2, 2, 20.0), (3, 1, 60.0), (4, 0, None)],
    ),
    "seasonal_profile": (
        "period_type, period_no, seasonal_index",
        "true",
        [("weekday", 1, 0.5), ("weekday", 2, 1.5), ("month", 1, 1.0)],
    ),
    "rolling_average": (
        "visit_date, avg_7d",
        "store_code = 2",
        [(JAN_1, 5.0), (JAN_7, 2.5), (JAN_8, 5.0)],
    ),
    "peer_ranking": (
        "store_code, gap, standing",
        "true",
        [(1, 0.0, "middle"), (2, 2.0, "over"), (3, -2.0, "under")],
    ),
    "covisit_edges": (
        "src, dst, weight",
        "src > dst",
        [(2, 1, 30), (3, 1, 10), (3, 2, 10)],
    ),
    "degree_centrality": (
        "store_code, centrality",
        "store_code > 2",
        [(3, 2 / 3), (4, 0.0)],
    ),
    "top_synergy_pairs": (
        "rank_no, store_a, store_b, lift",
        "true",
        [(1, 1, 2, 1.875), (2, 1, 3, 1.25), (3, 2, 3, 1.25)],
    ),
    "top_synergy_groups": ("*", "true", [(1, 1, 1, 2, 3, 10, 50, 1)]),
    "category_affinity": (
        "category_b, lift",
        "category_a = 'Cafe'",
        [("Cafe", 20 * 100 / (60 * 60)), ("Decor", 40 * 100 / (60 * 40))],
    ),
    "store_explorer": (
        "store_code, block_ids, partners, strength",
        "store_code <> 2",
        [(1, "9,10", "2,3", 40), (3, "3", "1,2", 20), (4, "4", "", 0)],
    ),
    "store_diagnosis": (
        "store_code, measure, mall_rank, peer_median, standing",
        "is_weakest",
        [
            (1, "sales_per_sqm", 0.5, 2.0, "middle"),
            (2, "sri_score", 0.0, 40.0, "under"),
            (3, "sales_per_sqm", 0.0, 2.0, "under"),
        ],
    ),
    "tenant_removal_impact": (
        "removed_store, store_code, role, visits_change, sales_change",
        "removed_store = 2 OR (removed_store = 1 AND store_code = 2)",
        [
            (1, 2, "complement", -15.0, -400.0),
            (2, 1, "complement", -30.0, -450.0),
            (2, 2, "removed", -15.0, -400.0),
            (2, 3, "substitute", 3.75, 100.0),
        ],
    ),
    "multi_block_store_units": ("block_id, gla", "true", [(9, 500.0), (10, 1000.0)]),
    "sustainability_leaders": (
        "*",
        "true",
        [
            (1, "Home", 100.0, 1, 100.0, 0.0, None, "middle"),
            (2, "Food", 20.0, 2, 40.0, -20.0, 0.0, "laggard"),
            (3, "Food", 60.0, 2, 40.0, 20.0, 1.0, "leader"),
        ],
    ),
    "size_class_performance": (
        "*",
        "true",
        [
            ("EUR", "LARGE", 1, 1500.0, 2.0, 0.1),
            ("EUR", "SMALL", 2, 200.0, 2.0, 150 / 400),
        ],
    ),
    "ocr_distribution": (
        "*",
        "true",
        [("Home", 1, *[0.1] * 6), ("Food", 1, *[0.25] * 6)],
    ),
    "sri_distribution": ("*", "true", [(1, 3, 20.0, 40.0, 60.0, 80.0, 100.0, 60.0)]),
    "sustainability_path": (
        "*",
        "true",
        [(1, 1, 2, 20.0, 40.0, 160_000 / 1700, None, None)],
    ),
    "category_trends": (
        "mall_id, week_start, n_pairs, growth_factor, trend_index",
        "bl2_label = 'Cafe'",
        [(mall_id, JAN_8, 1, 2.0, 2 * 105 / 110) for mall_id in (1, None)],
    ),
    "tenant_traffic_patterns": (
        "period_no, n_store_days, avg_people_in, seasonal_index",
        "member = 'Cafe' AND period_type = 'weekday'",
        [(1, 3, 35 / 3, 35 / 30), (7, 1, 0.0, 0.0)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict[str, list]:
    data_dir = write_data_folder(tmp_path_factory.mktemp("worked"), **PORTFOLIO)
    jobs = discover_jobs()

    def run_job(job_name: str) -> list:
        columns, condition, _ = EXPECTED[job_name]
        return (
            jobs[job_name](spark, data_dir)
            .where(condition)
            .select(columns.split(", "))
            .collect()
        )

    return dict(zip(EXPECTED, run_concurrently(spark, run_job, EXPECTED)))


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_hand_computed_result(results, name):
    assert_same_rows(results[name], EXPECTED[name][2])
