"""Partitioning of quantised vectors into bounded-size blocks, and block-wise cross joins.

A search compares every query block with every row block; each such pair is a tile. Both sides grow
with the table, so neither is broadcast, collected or replicated. Instead, each block is one
compressed file in the shared folder, and a tile is just a pair of file names. Disk usage therefore
scales with the number of vectors rather than with queries times rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atrium.functions.names import quoted
from atrium.llm.storage import create_file, open_file, unique_file_name
from atrium.llm.tasks import map_batches, map_groups, iter_rows
from atrium.sources.files import qualify_path
from atrium.sources.workspace import materialize, create_scratch_folder

# Components per block: 32 MB uncompressed. Smaller blocks are used only to occupy idle cores.
MAX_BLOCK_VALUES = 1 << 22
MIN_BLOCK_VALUES = 1 << 17


class VectorBlocks(NamedTuple):
    """A materialized table mapping ``block`` ids below ``count`` to a ``file`` in ``folder``."""

    table: DataFrame
    count: int
    folder: str


def quantise(
    rows: DataFrame, id_column: str, vector_column: str, scale: float, **carried: Column
) -> DataFrame:
    """Quantise and deduplicate vectors, returning ``id``, ``codes`` and the ``carried`` columns.

    Each component x becomes ``floor(scale * x)``, computed in double precision. Rows with a null
    id or vector, or with a null or non-finite component, are dropped.
    """
    projected = rows.select(
        F.col(quoted(id_column)).cast("bigint").alias("id"),
        F.col(quoted(vector_column)).cast("array<double>").alias("codes"),
        *(column.alias(name) for name, column in carried.items()),
    )
    # Spark orders NaN above infinity, and a null component makes the predicate null.
    is_finite = F.forall("codes", lambda x: F.abs(x) < math.inf)
    codes = F.transform("codes", lambda x: F.floor(x * float(scale)))
    return (
        projected.where(F.col("id").isNotNull() & is_finite)
        .withColumn("codes", codes)
        .distinct()
    )


def partition_into_blocks(
    vectors: DataFrame,
    block_values: int = MAX_BLOCK_VALUES,
    fill_cluster: bool = False,
    convert: Callable[[pa.RecordBatch], pa.RecordBatch] = lambda batch: batch,
) -> VectorBlocks:
    """Hash-partition vectors into blocks of about ``block_values`` components.

    ``vectors`` is the materialized output of ``quantise``. Each block is sorted by id, passed
    through ``convert`` and written to a file. Rows are distinct and hashed on all columns, so no
    label, id or repeated vector can skew a block. The files persist until the application ends,
    and orphaned files from failed tasks are never listed.
    """
    spark = vectors.sparkSession
    folder = qualify_path(spark, create_scratch_folder(spark))
    n_values = vectors.select(F.sum(F.size("codes") + 1)).first()[0] or 1
    n_blocks = math.ceil(n_values / block_values)
    if fill_cluster:
        cores = spark.sparkContext.defaultParallelism
        n_blocks = max(n_blocks, min(cores, n_values // MIN_BLOCK_VALUES))

    def write_group(rows: pa.RecordBatch) -> Iterator[Sequence]:
        yield rows["block"][:1], [
            _write_block(folder, convert(rows.drop_columns("block")))
        ]

    bucketed = vectors.withColumn(
        "block", F.pmod(F.xxhash64("*"), F.lit(n_blocks)).cast("int")
    )
    block_files = map_groups(
        bucketed, ["block"], ["id"], write_group, "block int, file string", n_blocks
    )
    return VectorBlocks(materialize(block_files), n_blocks, folder)


def map_tiles(
    queries: VectorBlocks,
    rows: VectorBlocks,
    func: Callable[[pa.RecordBatch, pa.RecordBatch], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to every pair of a query block and a row block.

    Each task processes a contiguous range of tiles that mostly share a query block. A downstream
    top-k per query can therefore prune map-side, so its shuffle size does not grow with the number
    of row blocks.
    """
    query_folder = queries.folder
    row_folder = rows.folder

    def process_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for query_file, tiles in groupby(iter_rows(batches), itemgetter(0)):
            query_block = _read_block(query_folder, query_file)
            for _, row_file in tiles:
                yield from func(query_block, _read_block(row_folder, row_file))

    def explode_tiles(
        blocks: VectorBlocks, side: str, others: VectorBlocks, tile_expr: str
    ) -> DataFrame:
        exploded = blocks.table.selectExpr(
            "*", f"explode(sequence(0L, {others.count - 1})) other"
        )
        return exploded.selectExpr(f"{tile_expr} AS tile", f"file AS {side}")

    tile_sides = explode_tiles(
        queries, "queries", rows, f"block * {rows.count}L + other"
    ).unionByName(
        explode_tiles(rows, "rows", queries, f"other * {rows.count} + block"),
        allowMissingColumns=True,
    )
    tiles = tile_sides.groupBy("tile").agg(
        *(F.max(side).alias(side) for side in ("queries", "rows"))
    )
    n_tiles = queries.count * rows.count
    n_tasks = min(
        n_tiles, int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    partitioned = tiles.repartitionById(
        n_tasks, F.expr(f"int(tile * {n_tasks} DIV {n_tiles})")
    )
    return map_batches(
        partitioned.sortWithinPartitions("tile").drop("tile"), process_tiles, schema
    )


def to_padded_matrix(
    lists: pa.ListArray, width: int | None = None, fill: int = 0
) -> np.ndarray:
    """Stack integer lists as rows, truncated or padded to ``width`` (default: the longest list)."""
    lengths = pc.list_value_length(lists).to_numpy()
    max_length = int(lengths.max(initial=0))
    matrix = np.full((len(lists), max(max_length, width or 0)), fill, np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix[:, :width]


def score_bound(queries: np.ndarray, rows: np.ndarray) -> float:
    """Return an upper bound on the magnitude of all inner products and their partial sums.

    Raises ``OverflowError`` if the bound does not fit in a signed 64-bit integer.
    """
    max_abs = np.maximum(
        rows.max(axis=0).astype(float), -rows.min(axis=0).astype(float)
    )
    bound = (np.abs(queries.astype(float)) @ max_abs).max()
    if bound >= 2.0**63:
        raise OverflowError("Scores would not fit 64 bits: use a smaller scale")
    return bound


def _write_block(folder: str, batch: pa.RecordBatch) -> str:
    name = unique_file_name("arrows")
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with create_file(folder, name) as file:
        with pa.ipc.new_stream(file, batch.schema, options=options) as writer:
            writer.write_batch(batch)
    return name


def _read_block(folder: str, name: str) -> pa.RecordBatch:
    with open_file(folder, name) as file:
        return pa.ipc.open_stream(file).read_next_batch()
