"""Helpers for building test tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from atrium.dictionary import TABLES

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
}


def make_arrow_table(name: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build an Arrow table in the named table's schema from tuples or (possibly partial) dicts."""
    columns = TABLES[name]
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        records, pa.schema({c: ARROW_TYPES[t] for c, t in columns.items()})
    )


def write_data_folder(folder: Path, **tables: Iterable) -> str:
    """Write every table to a folder as Parquet; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def snapshot_files(folder: str | Path) -> set[tuple]:
    """Return the path, size and mtime of every file under a folder, for change detection."""
    files = filter(Path.is_file, Path(folder).rglob("*"))
    return {(file, file.stat().st_size, file.stat().st_mtime_ns) for file in files}


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over a folder's tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table.stem} AS FROM '{table}'")
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as plain tuples."""
    return [tuple(row) for row in df.collect()]


def collect_by_key(df: DataFrame, key: str, value: str) -> dict:
    """Collect a dict that maps the ``key`` column to the ``value`` column."""
    return dict(collect_rows(df.select(key, value)))


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs have the same rows in any order, within floating-point tolerance."""
    actual_rows, expected_rows = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    for row, other in zip(actual_rows, expected_rows):
        assert len(row) == len(other) and all(
            map(_values_match, row, other)
        ), f"{row} != {other}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every Parquet write in the block, including scratch tables."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(writer._df._jdf.queryExecution().sparkPlan().toString())
        original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", record_and_write):
        yield plans


@contextmanager
def written_shuffles() -> Iterator[list[tuple[str, int]]]:
    """Capture the output path and shuffle count of every Parquet write in the block."""
    shuffles = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, path: str, *args, **kwargs) -> None:
        plan = writer._df._jdf.queryExecution().executedPlan().toString()
        shuffles.append((path, plan.count("- Exchange ")))
        original_write(writer, path, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", record_and_write):
        yield shuffles


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark runtime settings, restoring the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


def crash_on_call(target: object, name: str, call_number: int = 1, after: bool = False):
    """Return a patch that makes a function raise ``SimulatedCrash`` on call ``call_number``.

    If ``after`` is true, that call completes before the exception is raised.
    """
    original = getattr(target, name)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) != call_number:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash

    return mock.patch.object(target, name, wrapper)


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        float(f"{value:.9g}") for value in row if isinstance(value, float)
    ]


def _values_match(value, other) -> bool:
    if isinstance(value, float) and isinstance(other, (int, float)):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-9)
    return value == other
