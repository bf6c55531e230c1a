"""Binary file storage for Spark tasks, with byte-range reads.

Each task attempt writes uniquely named files, and a file is part of a dataset only once the
manifest lists it. Spark commits the manifest, so orphaned files from failed or retried attempts
are never read, and no file needs to be renamed.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import TypeVar

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from atrium.sources.files import exists, escape_glob, qualify_path

Row = TypeVar("Row", bound=tuple)


def prepare_dataset_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified output path, refusing to overwrite a committed dataset."""
    if exists(spark, f"{path}/manifest/_SUCCESS"):
        raise FileExistsError(f"{path} already holds a finished dataset")
    return qualify_path(spark, path)


def write_manifest(files: DataFrame, folder: str) -> None:
    """Commit a dataset by writing the manifest of its files."""
    files.write.parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the file manifest of a committed dataset."""
    if not exists(spark, f"{folder}/manifest/_SUCCESS"):
        raise FileNotFoundError(f"{folder} holds no finished dataset")
    return spark.read.parquet(escape_glob(f"{folder}/manifest"))


def unique_file_name(extension: str) -> str:
    return f"{uuid.uuid4().hex}.{extension}"


def create_file(folder: str, name: str) -> pa.NativeFile:
    """Open a new file for writing, from within a task."""
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    return filesystem.open_output_stream(
        f"{path}/{name}", compression=None, buffer_size=1 << 20
    )


def open_file(folder: str, name: str) -> pa.NativeFile:
    """Open a file for range reads, from within a task."""
    filesystem, path = _resolve_filesystem(folder)
    return filesystem.open_input_file(f"{path}/{name}")


def split_rows_by_size(
    sized_rows: Iterable[tuple[int, Row]], limit: int
) -> Iterator[Iterator[Row]]:
    """Split ``(size, row)`` pairs into per-file groups, rolling over once ``limit`` is reached."""
    file_index, file_size = 0, 0

    def assign_file(sized_row: tuple[int, Row]) -> int:
        nonlocal file_index, file_size
        if file_size >= limit:
            file_index, file_size = file_index + 1, 0
        file_size += sized_row[0]
        return file_index

    return ((row for _, row in group) for _, group in groupby(sized_rows, assign_file))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    if local_match := re.fullmatch(r"file:/*(/.*)", folder, re.DOTALL):
        return fs.LocalFileSystem(), local_match[1]
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", folder))
