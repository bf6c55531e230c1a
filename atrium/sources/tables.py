"""Read and write the tables in a data folder, regardless of layer or storage format."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from atrium.dictionary import SOURCE_TABLES, TABLES, table_schema
from atrium.sources.csv import write_csv, read_exported_csv
from atrium.sources.files import (
    CommitLog,
    exists,
    list_files,
    list_names,
    escape_glob,
    filter_to_listed_files,
)
from atrium.sources.landing import extract_table_name
from atrium.sources.raw import parse_raw_files
from atrium.sources.records import filter_scan, scan_lines
from atrium.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

Tables = Mapping[str, DataFrame]


class DataFolder(Tables):
    """A mapping of table names to DataFrames, each loaded lazily with its declared schema.

    A table is stored as ``<name>.parquet``, as ``<name>.csv`` from the intermediate layer, or as a
    versioned table ``<name>``. If several formats exist, the one last passed to ``make_current``
    is used, so jobs see the latest cleaning, merge or refresh. If none exists, the table falls
    back to the accepted records of its raw files. Rows are never deduplicated.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(name, lambda df: df)
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return (name for name in TABLES if name in self)

    def __contains__(self, name: object) -> bool:
        return name in TABLES and bool(self.stored_at(name) or name in self._raw_tables)

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def stored_at(self, name: str) -> str | None:
        """Return a table's current storage path, or None if it is missing or has only raw files."""
        candidates = (f"{name}/journal", f"{name}.parquet", f"{name}.csv")
        existing = (
            candidate
            for candidate in candidates
            if exists(self.spark, f"{self.data_dir}/{candidate}")
        )
        locations = [candidate.removesuffix("/journal") for candidate in existing]
        if len(locations) > 1:
            current_location = (
                _get_current_version_log(self.spark, self.data_dir, name).last() or {}
            ).get("form")
            if current_location not in locations:
                raise LookupError(
                    f"{self.data_dir} holds {locations}; choose one with make_current"
                )
            locations = [current_location]
        return f"{self.data_dir}/{locations[0]}" if locations else None

    def files_of(self, name: str) -> DataFrame:
        """Return the ``list_files`` rows for a table's current data files."""
        path = self.stored_at(name)
        if path is None:
            return list_files(self.spark, [self.data_dir]).where(
                extract_table_name(F.col("path")) == name
            )
        is_versioned = path.endswith(name)
        folders = VersionedTable(self.spark, path).folders() if is_versioned else [path]
        return list_files(self.spark, folders)

    def rows_in(self, name: str, files_df: DataFrame) -> DataFrame:
        """Return a table's rows from the files in the stored listing ``files_df``."""
        return self._open(name, lambda df: filter_to_listed_files(df, files_df)).drop(
            "_metadata"
        )

    def as_stored(self, name: str) -> DataFrame:
        """Read a table, using the stored rather than the declared column names if it is Parquet."""
        path = self.stored_at(name)
        if path and path.endswith(".parquet"):
            return self.spark.read.parquet(escape_glob(path))
        return self[name]

    def register_views(self) -> None:
        """Register each table under its name as a temporary view for ``spark.sql``."""
        for name, df in self.items():
            df.createOrReplaceTempView(name)

    @cached_property
    def _raw_tables(self) -> set[str]:
        if not exists(self.spark, self.data_dir):
            return set()
        table_names_df = list_files(self.spark, [self.data_dir]).select(
            extract_table_name(F.col("path")).alias("name")
        )
        return {
            row.name
            for row in table_names_df.where(F.col("name").isin(*TABLES))
            .distinct()
            .collect()
        }

    def _open(
        self, name: str, file_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Load a table, applying ``file_filter`` to its file scan."""
        path = self.stored_at(name)
        if path and path.endswith(name):
            return file_filter(VersionedTable(self.spark, path).read())
        if path:
            return file_filter(read_table(self.spark, path, table_schema(name)))
        if name in self._raw_tables:
            parsed_records = parse_raw_files(
                filter_scan(scan_lines(self.spark, [self.data_dir]), file_filter), name
            )
            if n_rejected := parsed_records.counts()["rows_rejected"]:
                log.warning(
                    "Left out %d raw record(s) that do not fit %s", n_rejected, name
                )
            return parsed_records.accepted()
        raise KeyError(f"{self.data_dir} holds no table {name}")


def load_tables(spark: SparkSession, data_dir: str) -> DataFolder:
    """Open a data folder. Tables are loaded lazily on first access."""
    return DataFolder(spark, data_dir)


def select_tables(
    tables: Tables, names: Iterable[str] = SOURCE_TABLES
) -> dict[str, DataFrame]:
    """Select tables by name, defaulting to the seven source tables."""
    return {name: tables[name] for name in names}


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a table written by ``write_table``."""
    log.info("Reading %s", path)
    if path.endswith(".csv"):
        return read_exported_csv(spark, path, schema)
    return spark.read.schema(schema).parquet(escape_glob(path))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a table and read it back, using CSV for a ``.csv`` path and Parquet otherwise.

    Raises ``FileExistsError`` if the path contains anything other than previous Spark output.
    """
    if any(
        not name.startswith(("part-", "_", "."))
        for name in list_names(df.sparkSession, path)
    ):
        raise FileExistsError(
            f"{path} holds something other than a table written by Spark"
        )
    log.info("Writing %s", path)
    if path.endswith(".csv"):
        write_csv(df, path)
    else:
        df.write.parquet(path, mode="overwrite")
    return read_table(df.sparkSession, path, df.schema)


def make_current(spark: SparkSession, path: str) -> None:
    """Mark ``path`` as the table's current storage location for readers of the data folder.

    Every job that writes a source table calls this last, even if no data changed.
    """
    folder, _, location = str(path).rstrip("/").rpartition("/")
    version_log = _get_current_version_log(spark, folder, location.partition(".")[0])
    if (version_log.last() or {}).get("form") != location:
        version_log.append({"form": location})


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python rows.

    The result is a local relation, so it needs no Python worker and has a known size.
    """
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def build_data_dictionary(spark: SparkSession) -> DataFrame:
    """Return one row per source table column, with ``column_no`` starting at 1 for each table."""
    rows = [
        (table, column_no, name, data_type)
        for table, columns in SOURCE_TABLES.items()
        for column_no, (name, data_type) in enumerate(columns.items(), start=1)
    ]
    schema = "table_name string, column_no int, column_name string, data_type string"
    return create_local_df(spark, rows, schema)


def _get_current_version_log(
    spark: SparkSession, data_dir: str, name: str
) -> CommitLog:
    return CommitLog(spark, f"{data_dir}/_current/{name}")
