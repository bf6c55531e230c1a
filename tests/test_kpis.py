"""Test KPIs against hand-calculated values for a small portfolio."""

from __future__ import annotations

import pytest

from atrium.malls import jobs as mall_jobs
from atrium.malls import profiles
from atrium.network import jobs as network_jobs
from atrium.quality import jobs as quality_jobs
from atrium.sources.tables import load_tables, select_tables
from atrium.stores import jobs as store_jobs
from atrium.stores import kpis as stores
from tests.raw_files import write_all_raw_files
from tests.support import assert_same_rows, collect_by_key, snapshot_files


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return select_tables(
        load_tables(spark, write_all_raw_files(tmp_path_factory.mktemp("raw")))
    )


def test_multi_block_store_sales_are_not_double_counted(tables):
    store = stores.store_table(tables).where("store_code = 102").first()
    assert (store.gla, store.is_anchor, store.sales_per_sqm, store.ocr) == (
        1700,
        True,
        200,
        0.2,
    )
    assert (store.visits, store.capture_rate, store.dwell_minutes) == (80, 0.2, 17.5)


def test_anchor_threshold_is_configurable(tables):
    anchors = stores.store_table(tables, anchor_gla=500).where("is_anchor")
    assert {row.store_code for row in anchors.collect()} == {102, 103}


def test_cross_mall_average_weights_malls_equally(tables):
    footfall = profiles.avg_footfall_per_mall(tables["fact_malls"].distinct())
    actual = profiles.cross_mall_average(footfall, ["avg_footfall"])
    expected = [
        ("avg_footfall", *mall, 260 / 3) for mall in ((7, 200.0), (8, 50.0), (99, 10.0))
    ]
    assert_same_rows(actual, expected)


def test_categories_are_counted_at_requested_level(tables):
    counts = profiles.categories_per_mall(tables["dim_blocks"], "bl3_label")
    assert collect_by_key(counts, "mall_id", "nb_categories") == {7: 3, 8: 2, 9: 0}


@pytest.mark.parametrize(
    ("job", "target"),
    [
        (store_jobs.store_table, "processed/store_table.parquet"),
        (mall_jobs.mall_scorecard, "processed/mall_scorecard.parquet"),
        (network_jobs.covisit_edges, "processed/covisit_edges.parquet"),
        (quality_jobs.data_coverage_report, "reports/data_coverage.parquet"),
    ],
)
def test_publishing_overwrites_target_and_leaves_inputs_unchanged(
    spark, messy_dir, tmp_path, job, target
):
    spark.range(3).write.parquet(f"{tmp_path}/{target}")
    input_snapshot = snapshot_files(messy_dir)
    result = job(spark, messy_dir, str(tmp_path))
    assert_same_rows(spark.read.parquet(f"{tmp_path}/{target}"), result)
    assert snapshot_files(messy_dir) == input_snapshot
