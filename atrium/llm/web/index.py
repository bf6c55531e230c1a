"""A two-level index over sorted lines of text.

Lines are sorted into shards. Each shard is a file of gzip blocks plus a sparse block index that
stores each block's first line and byte range. The manifest stores each shard's first and last
line. A lookup binary-searches the manifest, then the block index, and reads only the blocks that
can contain a match.
"""

from __future__ import annotations

import gzip
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atrium.llm.storage import (
    create_file,
    split_rows_by_size,
    open_file,
    read_manifest,
    unique_file_name,
    write_manifest,
)
from atrium.llm.tasks import map_batches, iter_rows
from atrium.operators.ordering import with_positions
from atrium.operators.relational import lookup_join, hash_repartition

# Maximum number of line ranges to collect on the driver and send to every task.
MAX_ROUTES = 1 << 14

# Sorts after any character that can follow a search prefix.
_UPPER_BOUND_CHAR = "\x7f"

_SHARD_BOUND_COLUMNS = ("first_line", "last_line")


def write_index(
    lines_df: DataFrame, folder: str, block_lines: int, shard_lines: int
) -> None:
    """Index a column of ASCII lines, range-partitioning by whole line to avoid hot-key skew."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for shard_rows in split_rows_by_size(
            ((1, row) for row in iter_rows(batches)), shard_lines
        ):
            name = unique_file_name("cdxj.gz")
            first_line, last_line = _write_shard(
                f"{folder}/index", name, (row[0] for row in shard_rows), block_lines
            )
            yield [[name], [first_line], [last_line]]

    sorted_df = (
        lines_df.toDF("line").repartitionByRange("line").sortWithinPartitions("line")
    )
    shards_df = map_batches(
        sorted_df, write_partition, "file string, first_line string, last_line string"
    )
    write_manifest(shards_df, folder)


def search_index(
    requests: DataFrame, folder: str, prefixes_of: Callable[..., list[str]]
) -> DataFrame:
    """Return each indexed ``line`` that starts with any requested prefix, exactly once.

    Requests are routed to their candidate shards and sorted, so a task reads each block index and
    each required block only once. A manifest of up to ``MAX_ROUTES`` shards is sent to every task.
    A larger one is split into that many buckets of consecutive shards; only the bucket bounds are
    sent, and a join resolves buckets to shards.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for name, rows in groupby(iter_rows(batches), itemgetter(0)):
            lines = search_shard(
                f"{folder}/index", name, (prefix for _, prefix in rows)
            )
            while matches := list(islice(lines, 4096)):
                yield [matches]

    shards_df = read_manifest(requests.sparkSession, folder)
    if shards_df.count() <= MAX_ROUTES:
        routed_df = _route(requests, prefixes_of, shards_df, "file")
    else:
        bucket_id = F.expr(f"string(position * {MAX_ROUTES} DIV group_size)")
        shards_df = with_positions(
            shards_df, [], [*_SHARD_BOUND_COLUMNS, "file"]
        ).withColumn("run", bucket_id)
        buckets_df = shards_df.groupBy("run").agg(
            F.min("first_line"), F.max("last_line")
        )
        candidates_df = _route(
            requests, prefixes_of, buckets_df.toDF("run", *_SHARD_BOUND_COLUMNS), "run"
        )
        routed_df = (
            lookup_join(candidates_df, shards_df, ["run"], "inner")
            .where(F.col("last_line") >= F.col("prefix"))
            .where(F.col("first_line") < F.concat("prefix", F.lit(_UPPER_BOUND_CHAR)))
            .select("file", "prefix")
        )
    sorted_df = hash_repartition(routed_df, "file").sortWithinPartitions(
        "file", "prefix"
    )
    return map_batches(sorted_df, search_partition, "line string")


def search_shard(
    folder: str, name: str, sorted_prefixes: Iterable[str]
) -> Iterator[str]:
    """Yield the lines of one shard that start with any of the prefixes."""
    with open_file(folder, f"{name}.idx") as file:
        block_index = [
            entry.split("\t", 2) for entry in file.read().decode().splitlines()
        ]
    first_lines = [first_line for _, _, first_line in block_index]
    cached_block = None
    lines = []
    prev_prefix = _UPPER_BOUND_CHAR
    with open_file(folder, name) as file:
        for prefix in sorted_prefixes:
            if prefix.startswith(prev_prefix):
                continue
            prev_prefix, upper_bound = prefix, prefix + _UPPER_BOUND_CHAR
            first_block = max(bisect_left(first_lines, prefix) - 1, 0)
            for block in range(first_block, bisect_left(first_lines, upper_bound)):
                if block != cached_block:
                    offset, length, _ = block_index[block]
                    text = gzip.decompress(
                        file.read_at(int(length), int(offset))
                    ).decode()
                    cached_block, lines = block, text.splitlines()
                yield from lines[
                    bisect_left(lines, prefix) : bisect_left(lines, upper_bound)
                ]


def _route(
    requests: DataFrame,
    prefixes_of: Callable[..., list[str]],
    ranges: DataFrame,
    name: str,
) -> DataFrame:
    """Pair each ``prefix`` with the ``name`` column of every range that can contain a match.

    ``ranges`` is collected on the driver, so it must be small.
    """
    sorted_ranges = ranges.toArrow().sort_by(
        [(column, "ascending") for column in _SHARD_BOUND_COLUMNS]
    )
    range_ids, first_lines, last_lines = (
        sorted_ranges[column].to_pylist() for column in (name, *_SHARD_BOUND_COLUMNS)
    )

    def route_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            routes = [
                (range_id, prefix)
                for request in iter_rows([batch])
                for prefix in prefixes_of(*request)
                for range_id in range_ids[
                    bisect_left(last_lines, prefix) : bisect_left(
                        first_lines, prefix + _UPPER_BOUND_CHAR
                    )
                ]
            ]
            yield [
                [range_id for range_id, _ in routes],
                [prefix for _, prefix in routes],
            ]

    return map_batches(
        requests.distinct(), route_partition, f"{name} string, prefix string"
    )


def _write_shard(
    folder: str, name: str, lines: Iterator[str], block_lines: int
) -> tuple[str, str]:
    block_index, offset = [], 0
    with create_file(folder, name) as file:
        while block := list(islice(lines, block_lines)):
            length = file.write(
                gzip.compress("\n".join([*block, ""]).encode(), 6, mtime=0)
            )
            block_index.append((offset, length, block[0]))
            offset, last_line = offset + length, block[-1]
    with create_file(folder, f"{name}.idx") as file:
        file.write(
            "".join("{}\t{}\t{}\n".format(*entry) for entry in block_index).encode()
        )
    return block_index[0][2], last_line
