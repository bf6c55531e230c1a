"""Tests for reading and writing files. The malformed records are synthetic."""

from __future__ import annotations

import csv
import random
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest

from atrium.dictionary import SOURCE_TABLES
from atrium.malls import jobs as malls
from atrium.sources import landing, raw
from atrium.sources.csv import read_csv, infer_types, normalize_nulls
from atrium.sources.files import CommitLog, exists
from atrium.sources.records import split_records, scan_lines
from atrium.sources.tables import load_tables, create_local_df, write_table
from atrium.sources.workspace import (
    JobOutputs,
    materialize,
    get_shared_root,
    short_lived_tables,
)
from atrium.stores import jobs as stores
from tests.raw_files import FILES, write_raw_file, write_all_raw_files
from tests.support import assert_same_rows, collect_by_key, session_settings


def read_with_pandas(path: Path) -> list[tuple]:
    pandas_df = pd.read_csv(path, encoding="latin-1").convert_dtypes()
    return [tuple(row.values()) for row in pandas_df.to_dict("records")]


def as_floats(rows) -> list[tuple]:
    return [tuple(float(v) if isinstance(v, int) else v for v in row) for row in rows]


@pytest.mark.parametrize("name", SOURCE_TABLES)
def test_raw_file_parsing_matches_pandas(spark, tmp_path, name):
    path = write_raw_file(tmp_path, name, FILES[name])
    expected = as_floats(read_with_pandas(path))
    assert_same_rows(as_floats(load_tables(spark, tmp_path)[name].collect()), expected)
    inferred_df = infer_types(read_csv(spark, str(path)))
    assert_same_rows(as_floats(inferred_df.collect()), expected)


def test_jobs_run_directly_on_raw_files(spark, tmp_path):
    raw_dir = write_all_raw_files(tmp_path)
    areas = collect_by_key(malls.mall_profile(spark, raw_dir), "mall_id", "total_gla")
    densities = collect_by_key(
        stores.sales_per_sqm(spark, raw_dir), "store_code", "sales_per_sqm"
    )
    assert areas == {7: 2600, 8: 400, 9: 0, 15: None}
    assert densities == {101: 500, 102: 200, 103: 0, 201: None, 202: None, 901: None}


def test_types_are_inferred_from_all_values_unless_overridden(spark):
    rows = [("1", "1", "1", "NA", "7"), ("-2", "2.0", "two", None, "x")]
    string_df = create_local_df(
        spark, rows, "a string, `b.c` string, d string, e string, f string"
    )
    typed_df = infer_types(string_df, {"f": "bigint"})
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "bigint",
        "double",
        "string",
        "double",
        "bigint",
    ]
    assert_same_rows(typed_df, [(1, 1.0, "1", None, 7), (-2, 2.0, "two", None, None)])
    assert normalize_nulls(string_df).where("e IS NULL").count() == 2


def test_csv_round_trip_preserves_all_values_except_empty_strings(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices('",\n\r\\ aé#\t\0', k=rng.randint(1, 5)))
        for _ in range(300)
    ]
    texts += ["NA", "x" * 100_000, "", None]
    rows = [
        (text, 2**63 - 1 - index, rng.random() * 1e-9)
        for index, text in enumerate(texts)
    ]
    df = create_local_df(spark, rows, "text string, id bigint, gla double").coalesce(1)
    written_df = write_table(df, f"{tmp_path}/blocks.csv")
    assert set(map(tuple, written_df.collect())) == {
        (text or None, *rest) for text, *rest in rows
    }

    with next(tmp_path.glob("blocks.csv/part-*")).open(
        encoding="utf-8", newline=""
    ) as file:
        assert [record[0] for record in csv.reader(file)] == [
            "text",
            *(t or "" for t in texts),
        ]


def test_large_files_parse_correctly_across_input_splits(spark, tmp_path):
    header = "id,country,mall_name,opening_hour,closing_hour\n"
    single_line_csv = (
        header
        + "".join(f'{n},FR,"Côté, {n}",9,20\n' for n in range(3000))
        + "1,2,3,4,5,\n"
    )
    multiline_csv = header + "".join(
        f'{n},ES,"upper\n""{n}""\n\nlevel",9,20\n' for n in range(3000)
    )
    write_raw_file(tmp_path / "plain [1]", "dim_malls", single_line_csv)
    write_raw_file(tmp_path / "with breaks", "dim_malls", multiline_csv)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        parsed = raw.parse_raw_files(scan_lines(spark, [tmp_path]), "dim_malls")
    expected = [(n, "FR", f"Côté, {n}", "9", "20") for n in range(3000)]
    expected += [(n, "ES", f'upper\n"{n}"\n\nlevel', "9", "20") for n in range(3000)]
    assert_same_rows(parsed.accepted(), expected)
    assert_same_rows(
        parsed.rejected().drop("file_name"), [(raw.TOO_MANY_FIELDS, "1,2,3,4,5,")]
    )


@pytest.mark.parametrize("n_copies", [1, 1200])
def test_edge_case_records_parse_consistently_for_any_file_size(
    spark, table, tmp_path, n_copies
):
    edge_cases = [
        *("   ", "\t", "", "7,FR", "8,FR,a,9,20,extra", "nine,FR"),
        '1,5" x,"up\ndown",9" y,20',
        '2,"a ""b""\r\n\n,c",' + "é" * 1800,
    ]
    records = ["id,country,name,open,close", *edge_cases * n_copies]
    path = write_raw_file(tmp_path, "dim_malls", "\r\n".join(records))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "100k"}):
        from_file = raw.parse_raw_files(scan_lines(spark, [path]), "dim_malls")
    rows = [
        ("f", "dim_malls", record_no, text.encode("latin-1"))
        for record_no, text in enumerate(records)
    ]
    from_table = raw.parse_stored_records(table("raw_csv_records", rows), "dim_malls")

    expected_accepted = [
        (7, "FR", None, None, None),
        (1, '5" x', "up\ndown", '9" y', "20"),
        (2, 'a "b"\r\n\n,c', "é" * 1800, None, None),
    ]
    assert_same_rows(from_file.accepted(), expected_accepted * n_copies)
    assert_same_rows(
        from_file.records.drop("file_name"), from_table.records.drop("file_name")
    )
    assert from_file.counts() == {
        "rows_read": 7 * n_copies,
        "rows_rejected": 4 * n_copies,
    }


def test_record_boundaries_match_sequential_parser_across_input_splits(spark, tmp_path):
    text = "".join(random.Random(1).choices('"",,\n\n\rab', k=3000)) + 'a"a'
    lines = text.splitlines(keepends=True)
    reader = csv.reader(lines)
    boundaries = [0, *(reader.line_num for _ in reader)]
    expected = [
        "".join(lines[start:end]).rstrip("\r\n")
        for start, end in zip(boundaries, boundaries[1:])
    ]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "40"}):
        records = split_records(
            scan_lines(spark, [write_raw_file(tmp_path, "dim_malls", text)])
        ).collect()
    assert [row.record for row in sorted(records)] == list(filter(None, expected))


@pytest.mark.parametrize("max_record_bytes", [1 << 20, 500])
def test_all_line_endings_produce_same_rows(
    spark, tmp_path, monkeypatch, max_record_bytes
):
    monkeypatch.setattr("atrium.sources.records.MAX_RECORD_BYTES", max_record_bytes)
    single_line_rows = [(n, "FR", f"Mall {n}", "9", "20") for n in range(200)]
    mixed_rows = [(-1, "a\rb", "c\nd", "e\r\n\r\nf", "\r"), *single_line_rows]
    for index, (newline, rows) in enumerate(
        product(["\r", "\n", "\r\n"], [single_line_rows, mixed_rows])
    ):
        lines = [
            "a,b,c,d,e",
            *(",".join(f'"{field}"' for field in row) for row in rows),
            "",
        ]
        write_raw_file(tmp_path / str(index), "dim_malls", newline.join(lines))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        parsed = raw.parse_raw_files(scan_lines(spark, [tmp_path]), "dim_malls")
    assert_same_rows(parsed.accepted(), (single_line_rows + mixed_rows) * 3)
    assert parsed.counts() == {"rows_read": 1203, "rows_rejected": 0}


@pytest.mark.parametrize(
    "ending", [[], ['5000",1', "6000,1"]], ids=["never closed", "closed late"]
)
def test_unclosed_quote_is_quarantined_line_by_line(
    spark, tmp_path, monkeypatch, ending
):
    monkeypatch.setattr(
        "atrium.sources.records.MAX_RECORD_BYTES", 500 if ending else 1 << 20
    )
    bad_lines = ['2,"7', *(f"{code},1" for code in range(3, 2000)), *ending[:1]]
    write_raw_file(
        tmp_path,
        "fact_sri_scores",
        "\n".join(["code,score", "1,1", *bad_lines, *ending[1:]]),
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        parsed = raw.parse_raw_files(scan_lines(spark, [tmp_path]), "fact_sri_scores")
    assert_same_rows(parsed.accepted(), [(1, 1.0), *[(6000, 1.0)] * bool(ending)])
    assert_same_rows(
        parsed.rejected().drop("file_name"),
        [(raw.UNCLOSED_QUOTE, x) for x in bad_lines],
    )
    assert parsed.counts()["rows_rejected"] == len(bad_lines)
    with pytest.raises(ValueError, match="unclosed quote"):
        read_csv(spark, str(tmp_path))


def test_header_only_file_with_wrong_column_count_is_rejected(spark, tmp_path):
    path = write_raw_file(tmp_path, "fact_sri_scores", "code;score|1;2|3;4")
    rejected_df = raw.parse_raw_files(
        scan_lines(spark, [path]), "fact_sri_scores"
    ).rejected()
    assert_same_rows(rejected_df.drop("file_name"), [(raw.WRONG_COLUMN_COUNT, None)])


def test_read_csv_supports_custom_separator_and_encoding(spark, tmp_path):
    (tmp_path / "other.csv").write_bytes('name|"a|b"\r"€\r|1"|2,5\rshort'.encode())
    df = read_csv(spark, str(tmp_path), sep="|", encoding="utf8")
    assert df.columns == ["name", "a|b"]
    assert_same_rows(df, [("€\r|1", "2,5"), ("short", None)])


def test_landed_part_files_match_stored_records(spark, messy_dir, tmp_path):
    records_df = load_tables(spark, messy_dir)["raw_csv_records"].where(
        "table_name = 'dim_blocks'"
    )
    landing.land_records(records_df, f"{tmp_path}/raw", records_per_file=20)
    part_files = list(tmp_path.rglob("part-*"))
    landed = raw.parse_raw_files(scan_lines(spark, [tmp_path / "raw"]), "dim_blocks")
    stored = raw.parse_stored_records(records_df, "dim_blocks")

    assert len(part_files) > records_df.select("file_name").distinct().count()
    assert any(
        "Côté".encode("latin-1") in p.read_bytes() for p in tmp_path.rglob("part-*")
    )
    assert_same_rows(landed.accepted(), stored.accepted())
    assert_same_rows(landed.rejected(), stored.rejected())
    expected_counts = {
        "rows_read": landed.records.count(),
        "rows_rejected": landed.rejected().count(),
    }
    assert landed.counts() == stored.counts() == expected_counts
    reasons = {row.reason for row in landed.rejected().collect()}
    assert reasons == {raw.WRONG_COLUMN_COUNT, raw.TOO_MANY_FIELDS, raw.MISTYPED_FIELD}


def test_loaded_tables_can_be_listed_and_registered_as_views(spark, tmp_path):
    write_raw_file(tmp_path, "cross_visits", FILES["cross_visits"])
    tables = load_tables(spark, tmp_path)
    tables.register_views()
    assert list(tables) == ["cross_visits"]
    assert (
        spark.sql("SELECT sum(total_cross_visits) FROM cross_visits").first()[0] == 74
    )
    with pytest.raises(KeyError, match="no table dim_malls"):
        tables["dim_malls"]


def test_materialize_uses_checkpoint_dir_and_temp_tables_are_deleted(spark):
    (path,) = materialize(spark.range(1).coalesce(1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path
    with short_lived_tables(spark) as write_temp_table:
        (path,) = write_temp_table(spark.range(1).coalesce(1)).inputFiles()
        assert exists(spark, path)
    assert not exists(spark, path)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_output_path_may_be_sibling_of_input_but_not_inside_it(spark, tmp_path):
    outputs = JobOutputs(spark, f"{tmp_path}/intermediate", str(tmp_path))
    assert outputs.path("processed", "x") == f"{tmp_path}/processed/x"
    with pytest.raises(ValueError, match="overlaps the input"):
        outputs.path("processed", "..", "intermediate", "x")


def test_default_output_dir_is_unique_and_allowed_inside_input(spark):
    first_path, second_path = (
        JobOutputs(spark, get_shared_root(spark)).path("x") for _ in range(2)
    )
    assert first_path != second_path and first_path.startswith(get_shared_root(spark))


def test_write_table_refuses_to_overwrite_non_spark_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_commit_log_rejects_stale_writer(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    commit_log.append({"step": "é"}, after=0)
    with pytest.raises(FileExistsError):
        commit_log.append({"step": "late"}, after=0)
    assert commit_log.entries() == [{"step": "é", "entry_no": 1}]
