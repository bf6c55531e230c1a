"""Tests that jobs scan large tables only once, with column pruning and predicate pushdown."""

from __future__ import annotations

import re

import pytest

from atrium.cli import discover_jobs
from atrium.dictionary import column_names
from tests.support import get_final_plan, session_settings


def get_table_scans(spark, job_name: str, data_dir: str, table_name: str) -> list[str]:
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(discover_jobs()[job_name](spark, data_dir))
    return [line for line in plan.splitlines() if f"/{table_name}.parquet" in line]


@pytest.mark.parametrize(
    ("job", "table", "columns"),
    [
        ("blocks_per_store", "fact_stores", ["block_id", "store_code"]),
        ("coverage_gaps", "fact_stores", ["date", "store_code"]),
        ("mall_profile", "fact_malls", ["mall_id", "people_in", "average_dwell_time"]),
        ("daily_avg_footfall", "fact_malls", ["date", "people_in"]),
        # These jobs compare full rows, so they need every column. One scan feeds both uses of the result.
        ("validate_joins", "fact_stores", column_names("fact_stores")),
        ("total_footfall", "fact_malls", column_names("fact_malls")),
        ("forecast_backtest", "fact_malls", column_names("fact_malls")),
    ],
)
def test_job_scans_table_once_and_prunes_columns(spark, messy_dir, job, table, columns):
    (scan,) = get_table_scans(spark, job, messy_dir, table)
    assert re.findall(r"(\w+):", scan.split("ReadSchema: ")[1]) == columns


def test_null_filters_are_pushed_down_through_deduplication(spark, messy_dir):
    (scan,) = get_table_scans(spark, "rolling_average", messy_dir, "fact_stores")
    assert "IsNotNull(store_code)" in scan and "IsNotNull(people_in)" in scan
