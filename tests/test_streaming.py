"""Test that streaming matches batch output across batching, failures and restarts (simulated)."""

from __future__ import annotations

import os
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from atrium.plans.compaction import compact
from atrium.sources.files import CommitLog
from atrium.sources.tables import load_tables
from atrium.sources.versioned import VersionedTable
from atrium.streaming import jobs, totals
from atrium.streaming.feeds import replay_as_stream, read_table_stream
from atrium.streaming.shares import compute_footfall_shares
from atrium.streaming.sinks import (
    DeduplicatedStream,
    process_available_batches,
    aggregate_distinct_rows,
)
from atrium.streaming.spells import reporting_spells
from tests import messy
from tests.raw_files import FILES, write_raw_file
from tests.support import (
    SimulatedCrash,
    make_arrow_table,
    assert_same_rows,
    collect_by_key,
    collect_rows,
    session_settings,
    crash_on_call,
    written_plans,
    written_shuffles,
)


def test_deduplicates_readings_even_after_checkpoint_loss(spark, table, tmp_path):
    def run_stream(*readings: tuple, checkpoint_name: str = "progress") -> dict:
        rows = [
            {"store_code": store_code, "people_in": people_in}
            for store_code, people_in in readings
        ]
        table("fact_stores", rows).write.parquet(f"{tmp_path}/feed", mode="append")
        stream_df = read_table_stream(spark, f"{tmp_path}/feed", "fact_stores")
        seen_table, kpi_table = (
            VersionedTable(spark, tmp_path / name) for name in ("seen", "kpis")
        )
        deduped_stream = DeduplicatedStream(
            stream_df, seen_table, f"{tmp_path}/{checkpoint_name}"
        )
        return collect_by_key(
            aggregate_distinct_rows(deduped_stream, totals.store_kpis(), kpi_table),
            "store_code",
            "visits",
        )

    assert run_stream((1, 10), (1, 10), (2, 5), (3, None)) == {1: 10, 2: 5, 3: None}
    assert run_stream((1, 10), (1, 7)) == {1: 17, 2: 5, 3: None}
    assert run_stream((3, 1), checkpoint_name="afresh") == {1: 17, 2: 5, 3: 1}


def test_ingests_only_new_files_regardless_of_modification_time(spark, tmp_path):
    def run_stream():
        return jobs.stream_ingest_files(spark, f"{tmp_path}/raw", f"{tmp_path}/out")

    header, first_row = FILES["fact_stores"].splitlines()[:2]
    write_raw_file(tmp_path / "raw" / "day 1", "fact_stores", FILES["fact_stores"])
    write_raw_file(tmp_path / "raw" / "day 1", "dim_malls", FILES["dim_malls"])
    assert run_stream().count() == 5

    reformatted_row = first_row.replace(",10,", ",10.0,")
    late_csv = f"{header}\n{reformatted_row}\n1/1/2020,7,1,101\n1/1/2020,seven\n"
    os.utime(
        write_raw_file(tmp_path / "raw" / "day 2", "fact_stores", late_csv), (1e9, 1e9)
    )
    assert run_stream().count() == run_stream().count() == 6
    assert (
        load_tables(spark, tmp_path / "out" / "intermediate")["fact_stores"].count()
        == 6
    )
    history = VersionedTable(
        spark, tmp_path / "out" / "intermediate" / "fact_stores"
    ).history()
    assert [commit["notes"]["n_files"] for commit in history] == [1, 1]
    quarantined_df = spark.read.parquet(f"{tmp_path}/out/quarantine/fact_stores_stream")
    assert collect_by_key(quarantined_df, "record", "reason") == {
        "1/1/2020,seven": "mistyped_field"
    }


def add_file(data_dir: Path, table_name: str, rows: list) -> None:
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


@pytest.mark.parametrize(
    ("job", "entries"),
    [
        (jobs.stream_daily_footfall, "total_people_in"),
        (jobs.stream_store_kpis, "visits"),
        (jobs.stream_category_traffic, "visits"),
        (jobs.stream_ingest_files, "people_in"),
    ],
)
def test_appends_to_single_file_table_are_processed_exactly_once_without_leaking_scratch_dirs(
    spark, tmp_path, job, entries
):
    data_dir = tmp_path / "data"
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))

    def add_reading(people_in: int) -> None:
        for table_name in ("fact_malls", "fact_stores"):
            add_file(
                data_dir,
                table_name,
                [
                    {
                        "date": "1/2/2024",
                        "mall_id": 7,
                        "store_code": 1,
                        "people_in": people_in,
                    }
                ],
            )
        records = enumerate(
            [b"a,b,c,d,e,f,g,h,i,j,k", b"1/2/2024,7,1,1,1,%d" % people_in]
        )
        add_file(
            data_dir,
            "raw_csv_records",
            [(f"{people_in}.csv", "fact_stores", *r) for r in records],
        )

    def run_stream() -> int:
        return sum(
            row[entries]
            for row in job(spark, str(data_dir), f"{tmp_path}/out").collect()
        )

    add_file(data_dir, "dim_blocks", [])
    add_reading(1)
    initial_scratch_dirs = set(checkpoint_dir.glob("atrium-scratch-*"))
    assert run_stream() == 1
    add_reading(20)
    add_reading(300)
    with crash_on_call(CommitLog, "append"), pytest.raises(
        (SimulatedCrash, StreamingQueryException)
    ):
        run_stream()
    assert run_stream() == 321
    assert set(checkpoint_dir.glob("atrium-scratch-*")) == initial_scratch_dirs


@pytest.mark.parametrize(
    ("job", "name", "key"),
    [
        (jobs.stream_store_kpis, "store_kpis", "store_code"),
        (jobs.stream_category_traffic, "category_traffic", "mall_id"),
    ],
)
def test_late_reading_rewrites_few_rows_of_large_aggregate_table(
    spark, tmp_path, job, name, key
):
    def run_stream(store_codes: range, people_in: int) -> dict:
        reading = {"date": "6/2/2024", "people_in": people_in}
        rows = [
            {**reading, "mall_id": code, "store_code": code} for code in store_codes
        ]
        add_file(tmp_path / "data", "fact_stores", rows)
        result_df = job(spark, f"{tmp_path}/data", f"{tmp_path}/out", n_buckets=32)
        return collect_by_key(result_df, key, "visits")

    add_file(tmp_path / "data", "dim_blocks", [])
    assert run_stream(range(600), 1) == dict.fromkeys(range(600), 1)
    assert run_stream(range(7, 8), 10) == {**dict.fromkeys(range(600), 1), 7: 11}
    output_table = VersionedTable(spark, tmp_path / "out" / "processed" / name)
    last_write = next(
        commit for commit in reversed(output_table.history()) if commit["added"]
    )
    assert 0 < output_table.added_since(last_write["version"] - 1).count() <= 40


def get_last_commit_folders(spark, table_path: Path) -> set[str]:
    return {
        Path(folder).name
        for folder in VersionedTable(spark, table_path).current()["added"]
    }


def test_late_rows_merge_spells_and_on_time_rows_do_not_rewrite_old_partitions(
    spark, table, tmp_path
):
    all_rows = []

    def run_stream(*readings: tuple) -> list[tuple]:
        rows = [
            dict(zip(("block_id", "date", "people_in"), reading))
            for reading in readings
        ]
        all_rows.extend(rows)
        add_file(tmp_path / "data", "fact_stores", rows)
        spells_df = jobs.stream_reporting_spells(
            spark, f"{tmp_path}/data", f"{tmp_path}/out"
        )
        assert_same_rows(spells_df, reporting_spells(table("fact_stores", all_rows)))
        return sorted(
            (row.block_id, f"{row.spell_start}", *row[3:])
            for row in spells_df.collect()
        )

    # The daylight saving time transition on 31 March 2024 must not split a spell.
    with session_settings(spark, {"spark.sql.session.timeZone": "Europe/Paris"}):
        old_readings = [
            (1, "7/1/2023", 1),
            (1, "9/1/2023", 20),
            (2, "8/1/2023", None),
            (2, "1/1/0001", 0),
        ]
        run_stream(*old_readings, (1, "30/3/2024", 300), (1, "31/3/2024", 300))
        assert (1, "2024-03-30", 3, 3, 900) in run_stream((1, "1/4/2024", 300))
        output_path = tmp_path / "out" / "processed" / "reporting_spells"
        assert get_last_commit_folders(spark, output_path) == {"part=2024-04-01_0"}
        assert run_stream(
            *old_readings,
            (1, "08/01/2023", None),
            (1, "07/01/2023", 1),
            (2, "2/1/0001", 0),
        ) == [
            (1, "2023-01-07", 3, 4, 22),
            (1, "2024-03-30", 3, 3, 900),
            (2, "0001-01-01", 2, 2, 0),
            (2, "2023-01-08", 1, 1, None),
        ]


@pytest.mark.parametrize("stores_first", [True, False])
def test_footfall_shares_are_independent_of_source_arrival_order(
    spark, tmp_path, stores_first
):
    def run_stream(table_name: str, *readings: tuple) -> dict:
        columns = ("date", "people_in", "mall_id", "store_code")
        add_file(
            tmp_path / "data",
            table_name,
            [dict(zip(columns, reading)) for reading in readings],
        )
        shares_df = jobs.stream_footfall_share(
            spark, f"{tmp_path}/data", f"{tmp_path}/out"
        )
        return {
            (row.store_code, row.visit_date.month): row[3:]
            for row in shares_df.collect()
        }

    batches = [
        (
            "fact_stores",
            ("1/1/2020", 10, 7, 1),
            ("1/6/2024", 30, 7, 1),
            ("1/6/2024", 5, 8, 2),
        ),
        ("fact_malls", ("01/01/2020", 100, 7), ("1/6/2024", 60, 7), ("1/6/2024", 0, 8)),
    ]
    first_batch, second_batch = batches if stores_first else batches[::-1]
    add_file(tmp_path / "data", second_batch[0], [])
    assert run_stream(*first_batch).get((1, 1)) == (
        (10, None, None) if stores_first else None
    )
    assert run_stream(*second_batch) == {
        (1, 1): (10, 100, 0.1),
        (1, 6): (30, 60, 0.5),
        (2, 6): (5, 0, None),
    }
    assert run_stream("fact_malls", ("01/01/2020", 100, 7), ("1/1/2020", 300, 7))[
        1, 1
    ] == (10, 200, 0.05)
    output_path = tmp_path / "out" / "processed" / "footfall_share"
    assert get_last_commit_folders(spark, output_path) == {"part=2019-12-30_0"}


def test_jobs_read_source_in_place_and_share_dedup_table_across_compaction(
    spark, table, tmp_path
):
    portfolio = messy.generate_portfolio(seed=2)
    data_dir = tmp_path / "data"
    out_dir = tmp_path / "out"
    for batch_index in (0, 1):
        for name in ("fact_stores", "fact_malls"):
            add_file(data_dir, name, portfolio[name][batch_index::2])
        spells_df = jobs.stream_reporting_spells(
            spark, str(data_dir), str(out_dir), n_buckets=3
        )
        seen_table = VersionedTable(
            spark, out_dir / "intermediate" / "seen_fact_stores"
        )
        assert bool(compact(seen_table)) == bool(batch_index)
        shares_df = jobs.stream_footfall_share(
            spark, str(data_dir), str(out_dir), n_buckets=3
        )

    stores_df, malls_df = (
        table(name, portfolio[name]) for name in ("fact_stores", "fact_malls")
    )
    assert_same_rows(spells_df, reporting_spells(stores_df))
    assert_same_rows(shares_df, compute_footfall_shares(stores_df, malls_df))
    assert [commit["action"] for commit in seen_table.history()] == [
        "publish",
        "append",
        "rewrite",
    ]
    assert not (out_dir / "feeds").exists()


@pytest.mark.parametrize("form", ["rewritten file", "versioned table", "raw files"])
def test_replays_each_source_format_exactly_once(spark, table, tmp_path, form):
    data_dir, received_rows = tmp_path / "data", []
    data_dir.mkdir()
    for scores in ([(1, 5.0)], [(1, 5.0), (1, 5.0), (2, 6.0)]):
        if form == "rewritten file":
            pq.write_table(
                make_arrow_table("fact_sri_scores", scores),
                data_dir / "fact_sri_scores.parquet",
            )
        elif form == "versioned table":
            source_table = VersionedTable(spark, data_dir / "fact_sri_scores")
            source_table.append(table("fact_sri_scores", scores[len(received_rows) :]))
        else:
            csv_body = "".join(
                f"{code},{score}\n" for code, score in scores[len(received_rows) :]
            )
            write_raw_file(
                data_dir / f"day {len(received_rows)}",
                "fact_sri_scores",
                f"code,score\n{csv_body}",
            )
        stream_df = replay_as_stream(
            load_tables(spark, data_dir), "fact_sri_scores", f"{tmp_path}/feed"
        )
        process_available_batches(
            stream_df,
            lambda batch_df, _: received_rows.extend(collect_rows(batch_df)),
            f"{tmp_path}/progress",
        )
        assert sorted(received_rows) == scores


def write_overlapping_files(data_dir: Path) -> str:
    """Write 20 days of readings for one store and its mall, in two files each with a 5-day overlap."""
    reading = {"mall_id": 7, "block_id": 1, "store_code": 1}
    for days in (range(1, 11), range(6, 21)):
        for table_name, people_in in (("fact_stores", 10), ("fact_malls", 40)):
            rows = [
                {**reading, "date": f"{day}/1/2024", "people_in": people_in}
                for day in days
            ]
            add_file(data_dir, table_name, rows)
    add_file(data_dir, "dim_blocks", [])
    return str(data_dir)


def test_micro_batch_updates_shares_with_at_most_one_shuffle(
    spark, as_if_large, tmp_path
):
    with written_shuffles() as shuffles:
        shares_df = jobs.stream_footfall_share(spark, write_overlapping_files(tmp_path))
    assert [row.footfall_share for row in shares_df.collect()] == [0.25] * 20
    assert {n for path, n in shuffles if "/footfall_share/" in path} <= {0, 1}
    assert [n for path, n in shuffles if "/seen_" in path] == [1] * 4


def test_micro_batch_materializes_spells_instead_of_daily_rows(
    spark, tmp_path, monkeypatch
):
    row_counts = []

    def record_row_count(df):
        row_counts.append(df.count())
        return df

    monkeypatch.setattr("atrium.streaming.spells.materialize", record_row_count)
    spells_df = jobs.stream_reporting_spells(spark, write_overlapping_files(tmp_path))
    assert [row[3:] for row in spells_df.collect()] == [(20, 20, 200)]
    assert set(row_counts) == {1}


def test_store_kpis_shuffle_full_rows_once(spark, as_if_large, tmp_path):
    with written_shuffles() as shuffles:
        kpis_df = jobs.stream_store_kpis(spark, write_overlapping_files(tmp_path))
    assert collect_by_key(kpis_df, "store_code", "visits") == {1: 200}
    assert [n for path, n in shuffles if "/seen_" in path] == [1, 1]


def test_category_traffic_shuffles_full_rows_once_when_duplicates_exceed_broadcast_limit(
    spark, as_if_large, tmp_path, monkeypatch
):
    monkeypatch.setattr("atrium.sources.versioned.MAX_BROADCAST_DIGESTS", 0)
    with written_shuffles() as shuffles:
        weekly_df = jobs.stream_category_traffic(
            spark, write_overlapping_files(tmp_path)
        )
    assert sorted(row.visits for row in weekly_df.collect()) == [60, 70, 70]
    assert [n for path, n in shuffles if "/seen_" in path] == [1, 1]


def make_week_of_readings(store_codes: range) -> list[dict]:
    return [
        {"date": f"{day}/1/2024", "mall_id": 7, "store_code": code, "people_in": 1}
        for day in range(1, 8)
        for code in store_codes
    ]


def test_large_weekly_partition_is_clustered_by_store_and_deduplicated_in_small_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("atrium.operators.relational.ROWS_PER_TASK", 100)
    for store_codes in (range(100), range(100, 200)):
        add_file(tmp_path / "data", "fact_stores", make_week_of_readings(store_codes))
    with written_plans() as plans:
        kpis_df = jobs.stream_store_kpis(spark, f"{tmp_path}/data", f"{tmp_path}/out")
    assert collect_by_key(kpis_df, "store_code", "visits") == dict.fromkeys(
        range(200), 7
    )

    files = list(tmp_path.glob("out/intermediate/seen_fact_stores/data/*/*/*.parquet"))
    n_store_file_pairs = sum(
        len(pq.read_table(file)["store_code"].unique()) for file in files
    )
    assert len(files) == 14 and n_store_file_pairs < 200 + len(files)
    assert "14" in re.findall(r"hashpartitioning\(_digest#\w+, (\d+)\)", "".join(plans))


def test_dedup_above_broadcast_limit_excludes_unmatched_stored_rows_from_shuffle(
    spark, tmp_path, monkeypatch
):
    row_counts = []
    original_arrange = VersionedTable.arrange

    def record_row_count(table, df, *args):
        row_counts.append(df.count())
        return original_arrange(table, df, *args)

    monkeypatch.setattr(VersionedTable, "arrange", record_row_count)
    monkeypatch.setattr("atrium.sources.versioned.MAX_BROADCAST_DIGESTS", 30)
    for store_codes in (range(100), range(90, 190)):
        add_file(tmp_path, "fact_stores", make_week_of_readings(store_codes))
    kpis_df = jobs.stream_store_kpis(spark, str(tmp_path))
    assert collect_by_key(kpis_df, "store_code", "visits") == dict.fromkeys(
        range(190), 7
    )
    assert row_counts[0] == 700 and 770 <= row_counts[1] < 800


def test_labels_are_looked_up_once_per_store_and_week(table, monkeypatch):
    row_counts = []
    original_lookup_join = totals.lookup_join

    def record_row_count(df, *args):
        row_counts.append(df.count())
        return original_lookup_join(df, *args)

    monkeypatch.setattr(totals, "lookup_join", record_row_count)
    aggregation = totals.category_traffic(
        table("dim_blocks", [{"store_code": 0, "bl1_label": "Food"}])
    )
    sums_df = aggregation.sums(table("fact_stores", make_week_of_readings(range(3))))
    assert_same_rows(
        sums_df.select("bl1_label", "n_rows", "visits"),
        [("Food", 7, 7), (None, 14, 14)],
    )
    assert row_counts == [3]
