"""Exact top-k inner product search on a bit-sliced index.

The index splits rows into chunks (strips) and stores each quantised component as bitmaps. Query
scores are summed with bitmap operations and stay bit-sliced: the top rows are selected by scanning
the sum from its most significant slice down, and only their scores are decoded.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atrium.llm.search import bitslices
from atrium.llm.search.blocks import (
    MAX_BLOCK_VALUES,
    VectorBlocks,
    to_padded_matrix,
    partition_into_blocks,
    map_tiles,
    quantise,
    score_bound,
)
from atrium.operators.ordering import top_k
from atrium.sources.workspace import materialize

# Components per strip and scores per batch, sized so that the bitmaps stay in the CPU cache.
STRIP_VALUES = 1 << 17
MAX_BATCH_SCORES = 1 << 16


class BitSlicedIndex(NamedTuple):
    """Materialized blocks of bit-sliced strips, and the scale used to quantise their vectors."""

    blocks: VectorBlocks
    scale: float


def build_index(
    rows: DataFrame,
    scale: float = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_values: int = MAX_BLOCK_VALUES,
) -> BitSlicedIndex:
    """Build a bit-sliced index, quantising each component x to ``floor(scale * x)``.

    Rows with a null id or vector, or with a null or non-finite component, are dropped. Rows are
    deduplicated on id and quantised vector. Other columns are ignored.
    """
    vectors = materialize(quantise(rows, id_column, vector_column, scale))
    blocks = partition_into_blocks(
        vectors, block_values, fill_cluster=True, convert=_slice_block
    )
    return BitSlicedIndex(blocks, scale)


def search_index(
    index: BitSlicedIndex,
    queries: DataFrame,
    k: int = 5,
    skip_own: bool = True,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_values: int = MAX_BLOCK_VALUES,
) -> DataFrame:
    """Return up to ``k`` top rows per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is the inner product of the quantised vectors, and ties go to the smaller id. With
    ``skip_own``, rows with the query's id are excluded. Queries are filtered and quantised like
    indexed rows; different vectors with the same query id share one result list. Shorter or empty
    vectors are zero-padded. The result is empty if there are no queries or no indexed rows. Fails
    if scores could overflow 64 bits.

    Each tile emits at most ``k`` rows per query, regardless of ties.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    query_vectors = materialize(
        quantise(queries, id_column, vector_column, index.scale)
    )
    candidates = map_tiles(
        partition_into_blocks(query_vectors, block_values),
        index.blocks,
        partial(_search_tile, k=k, skip_own=skip_own),
        "query_id bigint, vec_id bigint, score bigint",
    )
    ranked = top_k(candidates, ["query_id"], [F.desc("score"), "vec_id"], k)
    return ranked.select("query_id", F.col("rank_no").alias("rank"), "vec_id", "score")


def _slice_block(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Bit-slice a block into one row per strip, storing components as offsets from ``lowest``."""
    ids = rows["id"].to_numpy()
    codes = to_padded_matrix(rows["codes"])
    if not codes.size:
        codes = np.zeros((len(ids), 1), np.int64)
    strip_size = max(STRIP_VALUES // codes.shape[1] // 64, 1) * 64
    strips = []
    for start in range(0, len(ids), strip_size):
        strip = codes[start : start + strip_size]
        lowest = strip.min(axis=0)
        highest = strip.max(axis=0)
        slices = bitslices.to_bit_slices(
            (strip - lowest).T.astype(np.uint64, order="C")
        )
        strips.append(
            (ids[start : start + strip_size], lowest, highest, slices.tobytes())
        )
    columns = [pa.array(column) for column in zip(*strips)]
    return pa.record_batch(columns, ["ids", "lowest", "highest", "slices"])


def _search_tile(
    queries: pa.RecordBatch, strips: pa.RecordBatch, k: int, skip_own: bool
) -> Iterator[Sequence]:
    top_hits = np.empty((3, 0), np.int64)
    for strip in strips.to_struct_array():
        candidates = np.hstack([top_hits, *_search_strip(queries, strip, k, skip_own)])
        query_indices, ids, scores = candidates
        order = np.lexsort((ids, -scores, query_indices))
        ranks = np.arange(len(order)) - np.searchsorted(
            query_indices[order], query_indices[order]
        )
        top_hits = candidates[:, order[ranks < k]]
    yield queries["id"].to_numpy()[top_hits[0]], top_hits[1], top_hits[2]


def _search_strip(
    queries: pa.RecordBatch, strip: pa.StructScalar, k: int, skip_own: bool
) -> Iterator[np.ndarray]:
    """Yield query indices, row ids and scores for each query's top ``k`` rows in one strip."""
    ids, lowest, highest = (
        strip[name].values.to_numpy() for name in ("ids", "lowest", "highest")
    )
    query_ids = queries["id"].to_numpy()
    weights = to_padded_matrix(queries["codes"], len(lowest))
    score_bound(weights, np.stack([lowest, highest]))

    slices = np.frombuffer(strip["slices"].as_py(), "<u8")
    sums = bitslices.WeightedSums(slices.reshape(-1, len(lowest), -(-len(ids) // 64)))
    batch_size = max(MAX_BATCH_SCORES // max(len(ids), 64), 1)
    for start in range(0, len(weights), batch_size):
        batch = slice(start, start + batch_size)
        totals, bias = sums.of(weights[batch])
        eligible = bitslices.to_bitmaps(
            (ids != query_ids[batch, None]) | (not skip_own)
        )
        query_indices, rows, values = bitslices.decode_selected_rows(
            totals, bitslices.top_k_bitmaps(totals, eligible, k)
        )
        relative_scores = (values - np.uint64(bias % 2**64)).view(np.int64)
        yield np.stack(
            [
                start + query_indices,
                ids[rows],
                relative_scores + (weights[batch] @ lowest)[query_indices],
            ]
        )
