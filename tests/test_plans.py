"""Test crash recovery and idempotency of pipeline layers, versioned tables and updates.

Failures are simulated and bad records are synthetic.
"""

from __future__ import annotations

import logging
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from atrium.cli import main
from atrium.plans import jobs, layers, updates
from atrium.plans.compaction import compact
from atrium.plans.layers import Layers
from atrium.sources.files import CommitLog
from atrium.sources.raw import LayoutError
from atrium.sources.tables import load_tables, make_current, write_table
from atrium.sources.versioned import VersionedTable
from atrium.stores.jobs import store_table
from atrium.streaming.jobs import stream_ingest_files
from tests.raw_files import FILES, write_raw_file, write_all_raw_files
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    collect_by_key,
    snapshot_files,
    collect_rows,
    crash_on_call,
    write_data_folder,
    written_shuffles,
)

SUMMARY_SOURCES = ["dim_blocks", "fact_malls"]


def get_executed_stages(pipeline: Layers) -> set[str]:
    results = {**pipeline.clean(SUMMARY_SOURCES), "summary": pipeline.summarize()}
    return {name for name, result in results.items() if result.ran}


def test_cli_cleans_all_tables_and_logs_progress(spark, tmp_path, caplog, capsys):
    raw_dir = write_all_raw_files(tmp_path / "raw")
    raw_snapshot = snapshot_files(raw_dir)
    report_path = f"{tmp_path}/report.parquet"
    options = ["--out-dir", str(tmp_path), "--strict", "--save", report_path]
    with caplog.at_level(logging.INFO, "atrium"):
        main(["raw_to_intermediate", raw_dir, *options])

    rows_written = collect_by_key(
        spark.read.parquet(report_path), "table_name", "rows_written"
    )
    assert rows_written == dict(zip(FILES, [4, 9, 6, 5, 4, 4, 3]))
    assert "rows_written" in capsys.readouterr().out
    assert snapshot_files(raw_dir) == raw_snapshot
    for name in FILES:
        assert f"raw file(s) of {name}" in caplog.text
        assert f"Writing {tmp_path}/intermediate/{name}.csv" in caplog.text
    blocks_df = load_tables(spark, tmp_path / "intermediate")["dim_blocks"]
    assert collect_by_key(blocks_df, "block_id", "store_name")[1] == 'Café "Léo", bar'


def test_reruns_only_stages_with_changed_inputs_or_corrupt_outputs(spark, tmp_path):
    pipeline = Layers(
        spark, write_all_raw_files(tmp_path / "raw"), str(tmp_path), fmt="parquet"
    )
    assert get_executed_stages(pipeline) == {"dim_blocks", "fact_malls", "summary"}
    assert get_executed_stages(pipeline) == set()

    write_raw_file(
        tmp_path / "raw" / "later", "fact_malls", "a,b,c,d,e,f\n3/2/2024,9,70,1,1,1\n"
    )
    assert get_executed_stages(pipeline) == {"fact_malls", "summary"}
    next(tmp_path.glob("processed/*/part-*")).write_bytes(b"")
    assert get_executed_stages(pipeline) == {"summary"}
    assert collect_by_key(pipeline.summary(), "mall_id", "avg_footfall") == {
        7: 200,
        8: 50,
        9: 70,
        99: 10,
    }


def test_crashed_run_resumes_without_reingesting_or_duplicating_data(
    spark, messy_dir, tmp_path
):
    out_dir = str(tmp_path)
    with crash_on_call(layers, "mall_summary"), pytest.raises(SimulatedCrash):
        jobs.raw_to_mall_summary(spark, messy_dir, out_dir)
    raw_snapshot = snapshot_files(f"{out_dir}/raw")

    pipeline = Layers(spark, messy_dir, out_dir)
    assert get_executed_stages(pipeline) == {"summary"}
    assert snapshot_files(f"{out_dir}/raw") == raw_snapshot
    assert_same_rows(pipeline.summary(), jobs.raw_to_mall_summary(spark, messy_dir))


def test_stage_is_fully_rerun_after_crash_before_commit(spark, tmp_path):
    pipeline = Layers(spark, write_all_raw_files(tmp_path / "raw"), str(tmp_path))
    with crash_on_call(CommitLog, "append"), pytest.raises(SimulatedCrash):
        pipeline.clean(["cross_visits"])
    assert pipeline.clean(["cross_visits"])["cross_visits"].ran
    assert pipeline.intermediate("cross_visits").count() == 3


@pytest.mark.parametrize(
    "text",
    ["code,score,note\n", "code\n1\n", "code,score\n1,2,\n", 'code,score\n1,"2\n3,4\n'],
)
def test_strict_mode_rejects_invalid_layout_before_writing(spark, tmp_path, text):
    write_raw_file(tmp_path / "raw", "fact_sri_scores", text)
    with pytest.raises(LayoutError, match="fact_sri_scores_v1.csv"):
        Layers(spark, f"{tmp_path}/raw", str(tmp_path)).clean(
            ["fact_sri_scores"], strict=True
        )
    assert not (tmp_path / "intermediate").exists()


def test_rejected_records_are_quarantined_with_file_and_reason(spark, tmp_path):
    path = write_raw_file(
        tmp_path / "raw", "fact_sri_scores", "code,score\n1,B+\n2,3,4\n5\n"
    )
    pipeline = Layers(spark, f"{tmp_path}/raw", str(tmp_path))
    pipeline.clean(["fact_sri_scores"])
    quarantined = collect_rows(
        spark.read.parquet(f"{tmp_path}/quarantine/fact_sri_scores.parquet")
    )
    assert all(file.endswith(str(path)) for file, *_ in quarantined)
    reasons = {record: reason for _, reason, record in quarantined}
    assert reasons == {"1,B+": "mistyped_field", "2,3,4": "too_many_fields"}
    assert collect_rows(pipeline.intermediate("fact_sri_scores")) == [(5, None)]


def test_rejects_output_dir_inside_raw_dir(spark, tmp_path):
    raw_dir = write_all_raw_files(tmp_path)
    with pytest.raises(ValueError, match="overlaps the input"):
        jobs.raw_to_intermediate(spark, raw_dir, f"{raw_dir}/out")


def test_empty_raw_dir_raises_instead_of_truncating_tables(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    with pytest.raises(FileNotFoundError):
        jobs.raw_to_intermediate(spark, f"{tmp_path}/raw", str(tmp_path))


def test_cleaning_renames_columns_by_position_and_validates_column_count(
    spark, tmp_path
):
    scores_df = spark.range(2).selectExpr("7L AS code", "1D AS score")
    scores_df.write.parquet(f"{tmp_path}/fact_sri_scores.parquet")
    scores_df.write.parquet(f"{tmp_path}/fact_stores.parquet")
    cleaned_df = jobs.clean_fact_sri_scores(spark, str(tmp_path))
    assert [row.asDict() for row in cleaned_df.collect()] == [
        {"store_code": 7, "sri_score": 1}
    ]
    with pytest.raises(ValueError, match="Expected 11 columns"):
        jobs.clean_fact_stores(spark, str(tmp_path))


def test_parse_dates_splits_table_into_valid_and_quarantined_rows(
    spark, messy_dir, tmp_path
):
    with pytest.raises(ValueError, match="Invalid date"):
        jobs.parse_dates(spark, messy_dir, str(tmp_path), strict=True)
    assert not list(tmp_path.iterdir())

    report_df = jobs.parse_dates(spark, messy_dir, str(tmp_path)).where(
        "table_name = 'fact_malls'"
    )
    valid_df = spark.read.parquet(f"{tmp_path}/processed/dated_fact_malls.parquet")
    quarantined_df = spark.read.parquet(
        f"{tmp_path}/quarantine/undated_fact_malls.parquet"
    )
    source_df = load_tables(spark, messy_dir)["fact_malls"]
    assert dict(valid_df.dtypes)["date"] == "date"
    assert (
        valid_df.where("date IS NULL").count()
        == source_df.where("date IS NULL").count()
    )
    assert (
        quarantined_df.count()
        == report_df.where("NOT is_valid").groupBy().sum("n_rows").first()[0]
    )
    assert_same_rows(
        valid_df.drop("date").union(quarantined_df.drop("date")), source_df.drop("date")
    )


def test_fingerprints_differ_exactly_for_changed_malls(spark, messy_dir):
    fingerprints = jobs.table_fingerprint(spark, messy_dir).collect()
    old, new = (
        {
            r.mall_id: r.fingerprint
            for r in fingerprints
            if (r.table_name, r.scope) == (name, "mall")
        }
        for name in ("dim_blocks", "dim_blocks_v2")
    )
    changed_malls = {
        row.mall_id for row in jobs.snapshot_diff(spark, messy_dir).collect()
    }
    assert {
        mall for mall in {*old, *new} if old.get(mall) != new.get(mall)
    } == changed_malls
    row_counts = {
        row.table_name: row.n_rows for row in fingerprints if row.scope == "table"
    }
    assert row_counts == {
        name: load_tables(spark, messy_dir)[name].count() for name in row_counts
    }


def test_crash_during_publish_keeps_previous_version_current(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    table.publish(spark.range(2))
    v1_files = snapshot_files(tmp_path / "data")
    with crash_on_call(CommitLog, "append"), pytest.raises(SimulatedCrash):
        table.publish(spark.range(9))
    assert VersionedTable(spark, tmp_path).read().count() == 2

    assert table.publish(spark.range(0)) == 2
    table.revert(1)
    assert table.append(spark.range(3)) == 3
    assert [table.read(version).count() for version in (1, 2, 3, None)] == [2, 0, 5, 5]
    assert [entry["version"] for entry in table.history()] == [1, 2, 1, 3]
    assert v1_files <= snapshot_files(tmp_path / "data")
    with pytest.raises(LookupError):
        table.read(4)


def test_refresh_is_atomic_and_idempotent(spark, messy_dir, tmp_path):
    tables = load_tables(spark, messy_dir)
    block_table = updates.get_block_table(spark, str(tmp_path), tables["dim_blocks"])
    updates.publish_blocks(block_table, tables["dim_blocks"])
    with crash_on_call(CommitLog, "append"), pytest.raises(SimulatedCrash):
        updates.refresh_blocks(block_table, tables["dim_blocks_v2"])
    assert_same_rows(block_table.read(), tables["dim_blocks"].distinct())

    statuses = collect_by_key(
        updates.refresh_blocks(block_table, tables["dim_blocks_v2"]),
        "mall_id",
        "status",
    )
    assert (statuses[2], statuses[3], statuses[7]) == (
        "changed",
        "unchanged",
        "removed",
    )
    rerun_df = updates.refresh_blocks(block_table, tables["dim_blocks_v2"])
    assert {row.status for row in rerun_df.collect()} == {"unchanged"}
    assert_same_rows(block_table.read(), tables["dim_blocks_v2"].distinct())
    assert set(block_table.read(1).inputFiles()) & set(block_table.read().inputFiles())


def test_upsert_rewrites_only_affected_weeks_and_is_idempotent_after_crash(
    spark, table, tmp_path
):
    def make_readings_df(*rows):
        columns = ("date", "block_id", "people_in")
        return table(
            "fact_stores", [dict(zip(columns, row), store_code=1) for row in rows]
        )

    unchanged_rows = [("1/1/2024", 1, 10), ("1/2/2024", None, 11), ("soon", 1, 12)]
    traffic_table = updates.get_traffic_table(spark, str(tmp_path))
    traffic_table.publish(
        make_readings_df(*unchanged_rows, ("01/02/2024", 1, 20), ("01/02/2024", 1, 21))
    )
    incoming_rows = [("1/2/2024", 1, None), ("4/3/2024", 1, 30)]
    updates_df = make_readings_df(
        *incoming_rows, *incoming_rows, ("1/2/2024", None, 99)
    )

    with crash_on_call(CommitLog, "append"), pytest.raises(SimulatedCrash):
        updates.upsert_readings(traffic_table, updates_df)
    for _ in range(2):
        rejected_df = updates.upsert_readings(traffic_table, updates_df)
        assert_same_rows(
            traffic_table.read(), make_readings_df(*unchanged_rows, *incoming_rows)
        )
    assert collect_rows(rejected_df.select("people_in", "reason")) == [
        (99, "incomplete_key")
    ]
    reused_files = set(traffic_table.read(1).inputFiles()) & set(
        traffic_table.read().inputFiles()
    )
    assert {Path(file).parent.name for file in reused_files} == {
        "part=2024-01-01",
        "part=undated",
    }


def test_downstream_jobs_read_cleaned_streamed_merged_and_refreshed_data(
    spark, tmp_path
):
    records = [b"a,b,c,d,e,f,g,h,i,j,k", b"9/1/2024,7,1,101,1,1000"]
    data_dir = write_data_folder(
        tmp_path / "data",
        dim_blocks=[{"mall_id": 7, "store_code": 101, "gla": 50.0}],
        dim_blocks_v2=[{"mall_id": 7, "store_code": 101, "gla": 80.0}],
        fact_stores=[("1/1/2024", 7, 1, 101, 1, 1), ("2/1/2024", 7, 1, 101, 1, 10)],
        fact_stores_updates=[("2/1/2024", 7, 1, 101, 1, 200)],
        raw_csv_records=[
            ("a.csv", "fact_stores", *record) for record in enumerate(records)
        ],
    )
    cleaning_jobs = (
        jobs.clean_fact_stores,
        jobs.clean_dim_blocks,
        jobs.clean_store_financials,
        jobs.clean_fact_sri_scores,
    )
    for job in (
        *cleaning_jobs,
        stream_ingest_files,
        jobs.merge_store_traffic,
        jobs.refresh_changed_malls,
    ):
        job(spark, data_dir, f"{tmp_path}/out")
    stores_df = store_table(spark, f"{tmp_path}/out/intermediate")
    assert collect_rows(stores_df.select("gla", "visits")) == [(80, 1201)]


def test_partially_written_landing_dir_is_never_read(spark, tmp_path):
    rows = [
        (name, "fact_sri_scores", *r)
        for name in "ab"
        for r in enumerate([b"code,score", b"1,2"])
    ]
    pipeline = Layers(
        spark,
        write_data_folder(tmp_path / "data", raw_csv_records=rows),
        f"{tmp_path}/out",
    )
    with crash_on_call(layers, "land_records", after=True), pytest.raises(
        SimulatedCrash
    ):
        pipeline.clean(["fact_sri_scores"])
    next(tmp_path.glob("out/raw/**/part-*")).write_bytes(b"")
    assert (
        pipeline.clean(["fact_sri_scores"])["fact_sri_scores"].figures["rows_read"] == 2
    )


def test_late_row_is_checked_by_hash_without_reading_other_columns(
    spark, table, tmp_path
):
    traffic_table = updates.get_traffic_table(spark, str(tmp_path))
    traffic_table.publish(
        table("fact_stores", [("2/1/2024", 7, 1, store) for store in range(50)])
    )
    # Zero out every column except the hash and the day, so reading any of them fails.
    (file,) = tmp_path.glob("data/*/part=*/part-*")
    content = bytearray(file.read_bytes())
    row_group = pq.read_metadata(file).row_group(0)
    end_offset = (
        row_group.column(11).dictionary_page_offset
        or row_group.column(11).data_page_offset
    )
    content[4:end_offset] = bytes(end_offset - 4)
    file.write_bytes(content)
    file.with_name(f".{file.name}.crc").unlink()

    late_df = table("fact_stores", [("2/1/2024", 7, 1, 999)])
    traffic_table.append_unseen(late_df)
    assert_same_rows(traffic_table.added_since(1), late_df)


def test_compaction_leaves_one_dir_per_partition_and_preserves_rows(spark, tmp_path):
    versioned_table = VersionedTable(spark, tmp_path, "id % 2")
    for start in range(0, 10, 2):
        versioned_table.append(spark.range(start, start + 2), {"start": start})
    assert len(versioned_table.folders()) == 10
    assert compact(versioned_table) == {"0", "1"} and compact(versioned_table) == set()
    assert len(versioned_table.folders()) == 2 and versioned_table.current()[
        "notes"
    ] == {"start": 8}
    versioned_table.append_unseen(spark.range(11))
    assert_same_rows(versioned_table.read(), spark.range(11))
    assert_same_rows(versioned_table.added_since(3), spark.range(6, 11))


def test_readers_see_latest_job_output_even_if_job_was_a_no_op(spark, tmp_path):
    header = b"a,b,c,d,e,f,g,h,i,j,k"
    data_dir = write_data_folder(
        tmp_path / "data",
        dim_blocks=[{"mall_id": 1}],
        dim_blocks_v2=[{"mall_id": 2}],
        raw_csv_records=[
            ("a.csv", "dim_blocks", *record) for record in enumerate([header, b"3"])
        ],
    )

    def load_raw(*args) -> None:
        Layers(*args, fmt="parquet").clean(["dim_blocks"])

    writers = {1: jobs.clean_dim_blocks, 2: jobs.refresh_changed_malls, 3: load_raw}
    for mall in (2, 1, 2, 3, 1, 3, 2):
        writers[mall](spark, data_dir, f"{tmp_path}/out")
        blocks_df = load_tables(spark, f"{tmp_path}/out/intermediate")["dim_blocks"]
        assert collect_rows(blocks_df.select("mall_id")) == [(mall,)]


def test_ambiguous_table_format_raises_until_one_is_made_current(
    spark, table, tmp_path
):
    for code, fmt in enumerate(("csv", "parquet")):
        write_table(
            table("fact_sri_scores", [(code, 1.0)]), f"{tmp_path}/fact_sri_scores.{fmt}"
        )
    with pytest.raises(LookupError, match="make_current"):
        load_tables(spark, tmp_path)["fact_sri_scores"]
    make_current(spark, f"{tmp_path}/fact_sri_scores.csv")
    assert collect_rows(load_tables(spark, tmp_path)["fact_sri_scores"]) == [(0, 1.0)]


def test_refresh_avoids_rewriting_most_unchanged_malls(spark, table, tmp_path):
    old_df, new_df = (
        table(
            "dim_blocks",
            [{"mall_id": m, "gla": area if m % 4 == 0 else 1.0} for m in range(40)],
        )
        for area in (1.0, 2.0)
    )
    block_table = updates.get_block_table(spark, str(tmp_path), old_df)
    updates.publish_blocks(block_table, old_df)
    updates.refresh_blocks(block_table, new_df)
    assert block_table.added_since(1).where("gla = 1").count() < 15


def test_load_and_upsert_each_shuffle_stored_readings_once(
    spark, as_if_large, table, tmp_path
):
    unchanged_rows = [
        ("2/1/2024", 7, 1, 2, 1, 5),
        ("2/1/2024", 7, None, 1, 1, 5),
        ("x", 7, 1, 1, 1, 5),
    ]
    stale_rows = [("2/1/2024", 7, 1, 1, 1, people_in) for people_in in (5, 5, 6)]
    corrected_rows = [("02/01/2024", 7, 1, 1, 1, people_in) for people_in in (8, 9)]
    traffic_table = updates.get_traffic_table(spark, str(tmp_path))
    with written_shuffles() as shuffles:
        updates.load_base_readings(
            traffic_table, table("fact_stores", unchanged_rows + stale_rows)
        )
        updates.upsert_readings(traffic_table, table("fact_stores", corrected_rows))
    assert_same_rows(
        traffic_table.read(), table("fact_stores", unchanged_rows + corrected_rows)
    )
    assert [n for path, n in shuffles if path.startswith(traffic_table.path)] == [1, 1]


def test_upsert_matches_null_keys(spark, table, tmp_path):
    versioned_table = VersionedTable(spark, tmp_path)
    for scores in ([(None, 1.0), (None, 2.0), (1, 3.0)], [(None, 4.0)]):
        versioned_table.upsert(table("fact_sri_scores", scores), ["store_code"])
    assert_same_rows(versioned_table.read(), [(None, 4.0), (1, 3.0)])
