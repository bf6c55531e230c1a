"""File listing utilities and a JSON commit log for Hadoop file systems (HDFS, S3, local)."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator, Sequence
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LISTING_SCHEMA = "path string, size bigint, modified timestamp"


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its scheme, with ``..`` segments resolved."""
    return resolve_hadoop_path(spark, path)[1].toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing folder."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or ``[]`` if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Recursively list the ``path``, ``size`` and ``modified`` time of non-empty data files.

    Spark lists the files in parallel without opening them.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load([escape_glob(str(path)) for path in paths]).selectExpr(
        "_metadata.file_path AS path", "length AS size", "modificationTime AS modified"
    )


def listing_summary_aggs() -> list[Column]:
    """Return aggregate expressions that summarize the output of ``list_files``.

    The ``digest`` changes when any file's path, size or modification time changes.
    """
    hash_sum = "sum(CAST(xxhash64(path, size, modified) AS DECIMAL(38)))"
    return [
        F.expr("count(*) AS n_files"),
        F.expr("sum(size) AS n_bytes"),
        F.expr(f"md5(string(coalesce({hash_sum}, 0))) AS digest"),
    ]


def filter_to_listed_files(scan_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Filter a file scan to rows from the files in the stored listing ``files_df``.

    Files older than the oldest listed file are pruned without being opened.
    """
    min_modified = F.timestamp_micros(
        F.lit(files_df.agg(F.unix_micros(F.min("modified"))).first()[0] or 0)
    )
    recent_df = scan_df.where(
        F.col("_metadata.file_modification_time") >= min_modified
    ).select("*", "_metadata")
    return recent_df.join(
        files_df.select("path"), F.expr("_metadata.file_path = path"), "left_semi"
    )


def get_completion_time(spark: SparkSession, path: str) -> int | None:
    """Return a file's or table's write completion time in epoch milliseconds, or None if absent."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    success_marker = hadoop_path.suffix("/_SUCCESS")
    timestamp_path = (
        success_marker
        if file_system.isDirectory(hadoop_path) and file_system.exists(success_marker)
        else hadoop_path
    )
    return file_system.getFileStatus(timestamp_path).getModificationTime()


def describe_output(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Return a written table's file count, total size and completion time, or None if absent."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    summary = file_system.getContentSummary(hadoop_path)
    return {
        "n_files": summary.getFileCount(),
        "n_bytes": summary.getLength(),
        "finished": get_completion_time(spark, path),
    }


def validate_no_path_overlap(spark: SparkSession, target: str, source: str) -> None:
    """Raise ``ValueError`` if the output path equals, is inside or contains the input folder."""
    target_prefix, source_prefix = (
        qualify_path(spark, path).rstrip("/") + "/" for path in (target, source)
    )
    if target_prefix.startswith(source_prefix) or source_prefix.startswith(
        target_prefix
    ):
        raise ValueError(
            f"Refusing to write to {target}: it overlaps the input folder {source}"
        )


class CommitLog:
    """An append-only log that stores each JSON entry in a sequentially numbered file.

    Each entry is committed by renaming a single small file, so readers never see a partial
    entry, even on object stores.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def entries(self) -> list[dict[str, Any]]:
        """Return all entries, oldest first."""
        return list(self.newest_first())[::-1]

    def newest_first(self) -> Iterator[dict[str, Any]]:
        """Return an iterator that lazily reads entries from newest to oldest."""
        return map(self._read, range(self._count(), 0, -1))

    def last(self) -> dict[str, Any] | None:
        """Return the latest entry, or None if the log is empty."""
        return next(self.newest_first(), None)

    def append(self, entry: dict[str, Any], after: int | None = None) -> None:
        """Append an entry. If ``after`` is given, fail unless it is still the latest ``entry_no``."""
        entry_no = 1 + (self._count() if after is None else after)
        file_system, temp_path = resolve_hadoop_path(
            self.spark, f"{self.folder}/.draft-{uuid.uuid4().hex}"
        )
        stream = file_system.create(temp_path, False)
        try:
            stream.write(json.dumps({**entry, "entry_no": entry_no}, indent=1).encode())
        finally:
            stream.close()
        _, target_path = resolve_hadoop_path(self.spark, self._path(entry_no))
        if file_system.exists(target_path) or not file_system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(
                f"Cannot add {self._path(entry_no)}: another writer got there first"
            )

    def _path(self, entry_no: int) -> str:
        return f"{self.folder}/{entry_no:010d}.json"

    def _count(self) -> int:
        """Count entries by exponential search, which relies on contiguous entry numbers."""
        count, step = 0, 1
        while exists(self.spark, self._path(count + step)):
            count, step = count + step, 2 * step
        while step := step // 2:
            count += step * exists(self.spark, self._path(count + step))
        return count

    def _read(self, entry_no: int) -> dict[str, Any]:
        file_system, hadoop_path = resolve_hadoop_path(self.spark, self._path(entry_no))
        stream = file_system.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()
