"""Incremental ingestion that cleans raw files as they arrive, reading each file once."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atrium.dictionary import table_schema
from atrium.operators.ordering import with_positions
from atrium.operators.relational import lookup_join
from atrium.sources.files import list_names, validate_no_path_overlap
from atrium.sources.landing import land_records, extract_table_name
from atrium.sources.raw import parse_raw_files
from atrium.sources.records import scan_lines
from atrium.sources.tables import create_local_df, write_table
from atrium.sources.versioned import VersionedTable
from atrium.streaming.feeds import FILES_PER_BATCH, read_file_path_stream
from atrium.streaming.sinks import process_available_batches


def incremental_clean(
    table_name: str,
    raw_dir: str,
    table: VersionedTable,
    quarantine_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    ignored_folders: Collection[str] = (),
) -> DataFrame:
    """Clean the unprocessed raw files, append their rows to ``table``, and return the table.

    The stream only tracks file paths; each micro-batch is parsed by the batch reader. Rows are
    appended only if their target partitions do not already contain them, so retries are idempotent.
    """
    spark = table.spark
    for output_path in (table.path, quarantine_dir, checkpoint_dir):
        validate_no_path_overlap(spark, output_path, raw_dir)

    def clean_batch(paths_df: DataFrame, batch_id: int) -> None:
        # Collects at most `files_per_batch` paths to the driver.
        path_rows = paths_df.where(
            extract_table_name(F.col("path")) == table_name
        ).collect()
        files = [
            path
            for (path,) in path_rows
            if set(path.split("/")).isdisjoint(ignored_folders)
        ]
        if not files:
            return
        parsed = parse_raw_files(scan_lines(spark, files), table_name)
        write_table(parsed.rejected(), f"{quarantine_dir}/batch={batch_id}")
        table.append_unseen(
            parsed.accepted(), {"batch_id": batch_id, "n_files": len(files)}
        )

    process_available_batches(
        read_file_path_stream(spark, raw_dir, files_per_batch),
        clean_batch,
        checkpoint_dir,
    )
    if table.current() is None:
        table.publish(create_local_df(spark, [], table_schema(table_name)))
    return table.read()


def land_in_batches(
    raw_csv_records: DataFrame, raw_dir: str, manifest: VersionedTable, n_batches: int
) -> Iterator[set[str]]:
    """Write the files missing from ``manifest`` to ``raw_dir`` in batches, ordered by file name.

    A batch is committed once its file names are appended to ``manifest``. An interrupted batch is
    rewritten to a new directory. Yields the names of the uncommitted directories after each batch,
    or once if there is nothing to write.
    """

    def list_uncommitted_dirs() -> set[str]:
        committed_dirs = {entry["notes"]["folder"] for entry in manifest.history()}
        return set(list_names(manifest.spark, raw_dir)) - committed_dirs

    pending_files = raw_csv_records.select("file_name").distinct()
    if manifest.current():
        pending_files = pending_files.join(manifest.read(), "file_name", "left_anti")
    ranked_files = with_positions(pending_files, [], ["file_name"])
    batch_count = min(ranked_files.count(), n_batches) or int(
        manifest.current() is None
    )
    for batch_index in range(batch_count):
        batch_files = ranked_files.where(
            F.expr(f"position * {batch_count} DIV group_size") == batch_index
        ).select("file_name")
        batch_dir = f"delivery_{len(manifest.history()) + 1}_{uuid.uuid4().hex[:8]}"
        land_records(
            lookup_join(raw_csv_records, batch_files, ["file_name"], "semi"),
            f"{raw_dir}/{batch_dir}",
        )
        manifest.append(batch_files, {"folder": batch_dir})
        yield list_uncommitted_dirs()
    if not batch_count:
        yield list_uncommitted_dirs()
