"""Spark session configuration and job submission helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Lookup joins rely on adaptive query execution (AQE) to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing a Python call site for each expression costs several JVM calls.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs share many stages, so cache generated code and use one class loader for all sessions.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Kept low: a hash table is several times the size of its rows, and one plan may hold a dozen.
ADAPTIVE_BROADCAST_THRESHOLD_BYTES = 2 << 20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("atrium")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def measured_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Temporarily base automatic broadcast joins on AQE runtime statistics only.

    The planner's static estimate is a fraction of the compressed file size and ignores exploded
    rows, so it may broadcast a table hundreds of times larger than estimated.
    """
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.autoBroadcastJoinThreshold": ADAPTIVE_BROADCAST_THRESHOLD_BYTES,
    }
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    parallelism: int = 8,
) -> list[Result]:
    """Run independent Spark actions concurrently, so small jobs can use idle executors.

    Results preserve the order of ``items``. Each action inherits the caller's job group and tags.
    """
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
