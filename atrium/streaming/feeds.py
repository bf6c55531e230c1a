"""Streaming sources over directories of incoming files."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atrium.dictionary import table_schema
from atrium.operators.relational import expand_range, snapshot_diff
from atrium.sources.files import (
    LISTING_SCHEMA,
    CommitLog,
    is_folder,
    list_files,
    list_names,
    escape_glob,
)
from atrium.sources.tables import DataFolder, read_table, write_table
from atrium.sources.workspace import materialize, scratch_scope

FILES_PER_BATCH = 10_000

# Staged rows are split into files of at most this many rows, and into enough files to fill the
# requested number of micro-batches.
_ROWS_PER_FILE = 1_000_000
_FILES_PER_SMALL_BATCH = 4

# By default, Spark ignores files that are much older than the newest one.
_MAX_FILE_AGE = "36500d"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_table_stream(
    spark: SparkSession,
    directory: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the rows of the Parquet files that arrive under a directory."""
    return _read_file_stream(
        spark, directory, "parquet", table_schema(table_name), files_per_batch
    )


def read_file_path_stream(
    spark: SparkSession, directory: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the ``path`` of each file that arrives under a directory, without opening it."""
    return _read_file_stream(
        spark, directory, "binaryFile", _BINARY_FILE_SCHEMA, files_per_batch
    ).select("path")


def try_stream_in_place(
    tables: DataFolder, table_name: str, n_batches: int = 3
) -> DataFrame | None:
    """Stream a table without copying it, or return None if it is not a Parquet directory.

    Each file is read once, so existing files must not be modified in place. New files may be
    added. If the directory is rewritten, all of its rows are emitted again.
    """
    path = tables.stored_at(table_name)
    if not (path and path.endswith(".parquet") and is_folder(tables.spark, path)):
        return None
    files_per_batch = min(
        math.ceil(tables.files_of(table_name).count() / n_batches), FILES_PER_BATCH
    )
    return read_table_stream(tables.spark, path, table_name, max(files_per_batch, 1))


def replay_as_stream(
    tables: DataFolder, table_name: str, staging_dir: str, n_batches: int = 3
) -> DataFrame:
    """Replay a stored table of any format and size as a stream that emits each row once.

    Each call copies the rows not yet staged to ``staging_dir`` and records the source file listing.
    If files were only added, just those are read. If any file was rewritten or removed, the table
    is diffed against the rows staged so far. Deletes are not propagated.
    """
    spark = tables.spark
    commit_log = CommitLog(tables.spark, f"{staging_dir}/intakes")
    with scratch_scope(spark):
        _stage_new_rows(tables, table_name, staging_dir, commit_log, n_batches)
    commits = commit_log.entries()
    files_per_batch = min(
        math.ceil(commits[-1]["n_files"] / n_batches), FILES_PER_BATCH
    )
    stream = read_table_stream(
        spark, f"{staging_dir}/rows", table_name, max(files_per_batch, 1)
    )
    uncommitted_dirs = set(list_names(spark, f"{staging_dir}/rows")) - {
        entry["name"] for entry in commits
    }
    parent_dir = F.split_part("_metadata.file_path", F.lit("/"), F.lit(-2))
    return (
        stream.where(~parent_dir.isin(*uncommitted_dirs))
        if uncommitted_dirs
        else stream
    )


def _stage_new_rows(
    tables: DataFolder,
    table_name: str,
    staging_dir: str,
    commit_log: CommitLog,
    n_batches: int,
) -> None:
    spark, commit_id = tables.spark, uuid.uuid4().hex
    current_files = materialize(tables.files_of(table_name))
    commits = commit_log.entries()
    if not commits:
        new_rows = tables.rows_in(table_name, current_files)
    else:
        previous_files = read_table(
            spark, f"{staging_dir}/files/{commits[-1]['name']}", LISTING_SCHEMA
        )
        file_changes = materialize(snapshot_diff(previous_files, current_files))
        if file_changes.isEmpty():
            return
        if file_changes.where("change_type = 'removed'").isEmpty():
            new_rows = tables.rows_in(table_name, file_changes)
        else:
            staged_paths = (
                escape_glob(f"{staging_dir}/rows/{entry['name']}") for entry in commits
            )
            staged_df = spark.read.schema(table_schema(table_name)).parquet(
                *staged_paths
            )
            added_df = snapshot_diff(
                staged_df, tables.rows_in(table_name, current_files)
            ).where("change_type = 'added'")
            exploded_df = expand_range(added_df, F.lit(0), F.col("n_copies"), "copy")
            new_rows = materialize(exploded_df.select(staged_df.columns))

    n_rows = new_rows.count()
    rows_per_file = min(
        math.ceil(n_rows / (n_batches * _FILES_PER_SMALL_BATCH)), _ROWS_PER_FILE
    )
    new_rows.write.option("maxRecordsPerFile", rows_per_file).parquet(
        f"{staging_dir}/rows/{commit_id}"
    )
    write_table(current_files, f"{staging_dir}/files/{commit_id}")
    n_files = list_files(spark, [f"{staging_dir}/rows/{commit_id}"]).count()
    commit_log.append({"name": commit_id, "n_files": n_files}, len(commits))


def _read_file_stream(
    spark: SparkSession,
    directory: str,
    file_format: str,
    schema: str,
    files_per_batch: int,
) -> DataFrame:
    reader = spark.readStream.format(file_format).schema(schema)
    return reader.options(
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
        maxFileAge=_MAX_FILE_AGE,
    ).load(escape_glob(directory))
