"""Tests for data profiling and the reports written by the data quality jobs."""

from __future__ import annotations

import json
import math

import pandas as pd
import pytest

from atrium.dictionary import SOURCE_TABLES
from atrium.quality import jobs, profiles
from atrium.sources.tables import load_tables, create_local_df
from tests.support import (
    assert_same_rows,
    get_final_plan,
    collect_rows,
    write_data_folder,
)


def test_shape_info_and_head_of_small_table(spark):
    df = create_local_df(
        spark, [(2, None), (None, ""), (1, None)], "id bigint, `mall name` string"
    )
    assert collect_rows(profiles.table_shape(df)) == [(3, 2)]
    columns = collect_rows(profiles.table_info(df))
    assert columns == [("id", 1, "bigint", 2), ("mall name", 2, "string", 1)]
    assert [row.id for row in profiles.head(df, 2, ["id"]).collect()] == [1, 2]


def test_grouped_profiles_are_numerically_stable_for_large_values(spark, as_if_large):
    rows = [("a", 1e12 + offset) for offset in (1, 2, 2, 7)] + [
        ("a", None),
        ("b", None),
        ("c", 5.0),
    ]
    profile_df = profiles.profile_columns(
        create_local_df(spark, rows, "g string, v double"), ["v"], ["g"]
    )
    minimum, maximum, mean, *quartiles = (
        1e12 + offset for offset in (1, 7, 3, 1.75, 2, 3.25)
    )
    expected = [
        ("a", "v", 5, 0.2, minimum, maximum, mean, math.sqrt(22 / 3), *quartiles),
        ("b", "v", 1, 1.0, *[None] * 7),
        ("c", "v", 1, 0.0, 5.0, 5.0, 5.0, None, 5.0, 5.0, 5.0),
    ]
    assert_same_rows(profile_df, expected)


@pytest.mark.parametrize("folder", ["messy_dir", "sample_dir"])
def test_approx_profiles_are_within_error_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    readings_by_mall = dict(
        list(pd.read_parquet(f"{data_dir}/fact_stores.parquet").groupby("mall_id"))
    )
    profile_rows = jobs.profile_columns_approx(spark, data_dir).collect()
    assert len(profile_rows) == 6 * len(readings_by_mall)
    for row in profile_rows:
        values = sorted(readings_by_mall[row.mall_id][row.column_name].dropna())
        n, n_distinct = len(values), len(set(values))
        assert row.n_filled == n
        assert abs(row.n_distinct - n_distinct) <= max(2, 0.1 * n_distinct)
        for p, estimate in ((0.25, row.q1), (0.5, row.median_value), (0.75, row.q3)):
            min_rank = max(math.floor((p - 0.01) * n), 1)
            max_rank = min(math.ceil((p + 0.01) * n + 1), n)
            assert (
                values[min_rank - 1] <= estimate <= values[max_rank - 1]
                if values
                else estimate is None
            )


def test_approx_profile_of_all_null_group_has_zero_counts_and_null_quartiles(table):
    readings_df = table("fact_stores", [{"mall_id": 1}, {"people_in": 3}])
    profile_df = profiles.profile_columns_approx(
        readings_df, ["people_in"], ["mall_id"]
    )
    assert collect_rows(profile_df) == [(1, "people_in", 0, None, None, None, 0)]


def test_blocks_per_store_is_sorted_by_count_descending(spark, sample_dir):
    counts = [
        row.n_blocks for row in jobs.blocks_per_store(spark, sample_dir).collect()
    ]
    assert counts == sorted(counts, reverse=True)


def test_table_overview_writes_five_preview_rows_per_table(spark, messy_dir, tmp_path):
    jobs.table_overview(spark, messy_dir, str(tmp_path))
    previews = collect_rows(spark.read.parquet(f"{tmp_path}/reports/previews.parquet"))
    expected = [(name, list(columns)) for name, columns in SOURCE_TABLES.items()] * 5
    assert_same_rows(
        [(name, list(json.loads(row))) for name, row in previews], expected
    )


def test_duplicate_report_contains_extra_copies_for_all_tables_except_fact_stores(
    spark, messy_dir, tmp_path
):
    jobs.duplicate_rows(spark, messy_dir, str(tmp_path))
    reports = load_tables(spark, tmp_path / "reports" / "duplicate_rows")
    assert set(reports) == set(SOURCE_TABLES) - {"fact_stores"}
    for name, duplicates_df in reports.items():
        source_rows = collect_rows(load_tables(spark, messy_dir)[name])
        assert_same_rows([*collect_rows(duplicates_df), *set(source_rows)], source_rows)


def test_key_conflict_reports_match_summary_counts(spark, messy_dir, tmp_path):
    summary = jobs.key_conflicts(spark, messy_dir, str(tmp_path)).collect()
    reports = load_tables(spark, tmp_path / "reports" / "key_conflicts")
    for row in summary:
        report_rows = collect_rows(reports[row.table_name])
        assert len(report_rows) == len(set(report_rows)) == row.conflicting_rows > 0


def test_invalid_fields_are_reported_with_file_name_and_record_number(spark, tmp_path):
    # Synthetic file with a non-numeric score, a non-integer code and an out-of-range score.
    lines = [b"code,score", b"1,B+", b"", b'2.5,"101"', b"3,100", b"4"]
    records = [
        ("x.csv", "fact_sri_scores", record_no, line)
        for record_no, line in enumerate(lines)
    ]
    data_dir = write_data_folder(tmp_path / "data", raw_csv_records=records)
    jobs.validate_values(spark, data_dir, str(tmp_path))
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/reports/faulty_fields.parquet").drop(
            "table_name"
        ),
        [
            ("sri_score", "x.csv", 1, "B+", "mistyped"),
            ("store_code", "x.csv", 3, "2.5", "mistyped"),
            ("sri_score", "x.csv", 3, "101", "out_of_range"),
        ],
    )


def test_table_overview_repartitions_before_aggregating_to_bound_task_size(
    spark, monkeypatch
):
    monkeypatch.setattr("atrium.operators.relational.ROWS_PER_TASK", 100)
    overview_df = profiles.table_overview(
        spark.range(0, 2000, 1, 1).selectExpr("id % 1990 AS code")
    )
    assert [(row.n_rows, row.n_surplus_rows) for row in overview_df.collect()] == [
        (2000, 10)
    ]
    _, repartition_marker, upstream_plan = get_final_plan(overview_df).partition(
        ", 20), REPARTITION_BY_NUM"
    )
    assert repartition_marker and "Aggregate" not in upstream_plan
