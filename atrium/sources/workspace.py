"""Shared working directory for checkpoints, intermediate tables and default job outputs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from atrium.sources.files import (
    escape_glob,
    resolve_hadoop_path,
    validate_no_path_overlap,
)

_scope: ContextVar[Callable[[DataFrame], DataFrame] | None] = ContextVar(
    "scope", default=None
)


def get_shared_root(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, which every executor can reach.

    Only a local session that names none falls back to a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="atrium-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder under the shared root that is deleted on application exit."""
    folder = f"{get_shared_root(spark)}/atrium-scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back.

    This truncates lineage in a way that survives executor loss. It also gives the planner the
    actual size of the result, so joins broadcast it only when it is small enough. The data is
    kept until the innermost ``scratch_scope`` exits or, outside a scope, the application ends.
    """
    return (_scope.get() or _materialize_to_scratch)(df)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame. Unlike ``materialize``, this preserves partitioning and row order."""
    sc = df.sparkSession.sparkContext
    root = get_shared_root(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return df.checkpoint()


@contextmanager
def short_lived_tables(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``materialize`` function whose tables are deleted on exit, for use in long loops."""
    folder = create_scratch_folder(spark)
    try:
        yield lambda df: _write_and_read(spark, df, folder)
    finally:
        fs, hadoop_path = resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete all tables that this thread created with ``materialize`` inside the block.

    Yields the enclosing scope's ``materialize`` function, for results that must outlive the block.
    """
    outer_materialize_fn = _scope.get() or _materialize_to_scratch
    with short_lived_tables(spark) as materialize_fn:
        token = _scope.set(materialize_fn)
        try:
            yield outer_materialize_fn
        finally:
            _scope.reset(token)


def _materialize_to_scratch(df: DataFrame) -> DataFrame:
    return _write_and_read(df.sparkSession, df, create_scratch_folder(df.sparkSession))


def _write_and_read(spark: SparkSession, df: DataFrame, folder: str) -> DataFrame:
    path = f"{folder}/{uuid.uuid4().hex}"
    df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(path)
    return spark.read.schema(df.schema).parquet(escape_glob(path))


class JobOutputs:
    """Resolves job output paths under ``out_dir`` or, by default, a new shared root subfolder."""

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self._is_new = not out_dir
        root = out_dir or f"{get_shared_root(spark)}/atrium-output-{uuid.uuid4().hex}"
        self.root = str(root).rstrip("/")

    def path(self, *parts: str) -> str:
        """Build an output path. If ``out_dir`` was given, it must not overlap ``data_dir``."""
        path = "/".join((self.root, *parts))
        if not self._is_new:
            validate_no_path_overlap(self.spark, path, self.data_dir)
        return path
