"""Hard negative mining: find rows with a different label that score nearly as high as a positive.

Each positive of an anchor defines a score window, and these windows overlap. Their upper limits
split the score range into disjoint buckets (slots), so each candidate is assigned to one slot no
matter how many windows contain it. Each tile keeps the top k per slot. A window's negatives are
the top candidates from its own slot and then the lower slots, down to the window's lower limit.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atrium.functions.names import quoted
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
from atrium.operators.relational import drop_null_rows, lookup_join
from atrium.sources.workspace import materialize

# Number of scores held in memory per batch, and a sentinel lower than any valid score.
MAX_BATCH_SCORES = 1 << 18
SCORE_SENTINEL = np.iinfo(np.int64).min


@dataclass(frozen=True)
class MiningSettings:
    """Settings for hard negative mining.

    A negative must score from ``min_percent`` to ``max_percent`` (inclusive) of its positive.
    """

    n_positives: int = 5
    n_negatives: int = 3
    min_percent: int = 50
    max_percent: int = 95
    scale: float = 256
    block_values: int = MAX_BLOCK_VALUES

    def __post_init__(self) -> None:
        if min(self.n_positives, self.n_negatives) < 1:
            raise ValueError("Ask for at least one positive and one negative")
        if not 0 <= self.min_percent <= self.max_percent <= 100:
            raise ValueError("The window must lie between 0 and 100 percent")


def mine_negatives(
    rows: DataFrame,
    is_anchor: Column,
    settings: MiningSettings = MiningSettings(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Build training triplets from the top negatives in each anchor-positive pair's score window.

    Scores are inner products with the anchor, with each component x quantised to
    ``floor(scale * x)``. Rows are ranked by descending score, then ascending id. An anchor's
    positives are the top-ranked other rows with the same label. Returns ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped.
    Rows are deduplicated, and different anchors with the same id share their result lists. Shorter
    vectors are zero-padded. An empty window (e.g. for a positive scoring below zero) or an empty
    input produces no rows. Other columns are ignored. Fails if scores could overflow 64 bits.
    """
    extra_columns = {
        "label": F.col(quoted(label_column)).cast("string"),
        "is_anchor": is_anchor,
    }
    quantised = quantise(
        drop_null_rows(rows, label_column),
        id_column,
        vector_column,
        settings.scale,
        **extra_columns,
    )
    vectors = materialize(quantised)
    candidates = partition_into_blocks(
        vectors, settings.block_values, fill_cluster=True
    )
    anchors = vectors.where("is_anchor")

    windows = materialize(_build_score_windows(anchors, candidates, settings))
    limits = windows.select("id", F.col("windows.upper").alias("limits"))
    tile_negatives = map_tiles(
        partition_into_blocks(
            materialize(lookup_join(anchors, limits, ["id"], "inner")),
            settings.block_values,
        ),
        candidates,
        partial(_top_k_negatives_per_slot, k=settings.n_negatives),
        "id bigint, slot int, row_id bigint, score bigint",
    )
    slot_negatives = top_k(
        tile_negatives,
        ["id", "slot"],
        [F.desc("score"), "row_id"],
        settings.n_negatives,
    )
    return _merge_window_candidates(windows, slot_negatives, settings.n_negatives)


def _build_score_windows(
    anchors: DataFrame, candidates: VectorBlocks, settings: MiningSettings
) -> DataFrame:
    """Return each anchor's positives with ``lower`` and ``upper`` score limits, highest first."""
    tile_positives = map_tiles(
        partition_into_blocks(anchors, settings.block_values),
        candidates,
        partial(_top_k_positives, k=settings.n_positives),
        "id bigint, row_id bigint, score bigint",
    )
    positives = top_k(
        tile_positives, ["id"], [F.desc("score"), "row_id"], settings.n_positives
    )
    one_percent = "cast(score AS DECIMAL(19)) * 0.01BD"
    lower = f"bigint(ceil({one_percent} * {settings.min_percent})) AS lower"
    upper = f"bigint(floor({one_percent} * {settings.max_percent})) AS upper"
    window = f"struct(rank_no, row_id, score, {lower}, {upper})"
    return positives.groupBy("id").agg(
        F.expr(f"sort_array(collect_list({window})) AS windows")
    )


def _merge_window_candidates(
    windows: DataFrame, slot_negatives: DataFrame, k: int
) -> DataFrame:
    """Select each window's top ``k`` negatives from its own slot and the lower-scoring slots.

    Slots are disjoint, so concatenating them in order keeps the candidates sorted by score.
    """
    sorted_negatives = F.expr(
        "sort_array(collect_list(struct(slot, rank_no, row_id, score))) AS kept"
    )
    in_window = (
        "filter(kept, one -> one.slot >= first_slot AND one.score >= positive.lower)"
    )
    return (
        windows.join(slot_negatives.groupBy("id").agg(sorted_negatives), "id")
        .selectExpr("id", "kept", "posexplode(windows) AS (first_slot, positive)")
        .selectExpr(
            "id",
            "positive",
            f"posexplode(slice({in_window}, 1, {k})) AS (place, negative)",
        )
        .selectExpr(
            "id AS anchor_id",
            "positive.row_id AS positive_id",
            "place + 1 AS rank",
            "negative.row_id AS negative_id",
            "positive.score AS positive_score",
            "negative.score AS negative_score",
        )
    )


def _top_k_positives(
    anchors: pa.RecordBatch, rows: pa.RecordBatch, k: int
) -> Iterator[Sequence]:
    """Yield each anchor's top ``k`` other rows with its label, scoring only same-label pairs."""
    tile = _Tile(anchors, rows)
    for anchor_indices, row_indices in tile.by_label():
        row_ids = tile.row_ids[row_indices]
        for batch_indices, scores in tile.scores(anchor_indices, row_indices):
            scores[tile.anchor_ids[batch_indices, None] == row_ids] = SCORE_SENTINEL
            for matched, columns, values in _pop_top_k(scores, k):
                yield tile.anchor_ids[batch_indices[matched]], row_ids[columns], values


def _top_k_negatives_per_slot(
    anchors: pa.RecordBatch, rows: pa.RecordBatch, k: int
) -> Iterator[Sequence]:
    """Yield the top ``k`` rows with a different label for each anchor and slot.

    Slot ``j`` covers scores in ``(limits[j + 1], limits[j]]``; the last slot has no lower bound.
    """
    tile = _Tile(anchors, rows)
    limits = to_padded_matrix(anchors["limits"], fill=SCORE_SENTINEL)
    for batch_indices, scores in tile.scores(np.arange(len(anchors)), slice(None)):
        unassigned = tile.anchor_labels[batch_indices, None] != tile.row_labels
        results = []
        for slot in reversed(range(limits.shape[1])):
            in_slot = unassigned & (scores <= limits[batch_indices, slot, None])
            unassigned ^= in_slot
            for matched, columns, values in _pop_top_k(
                np.where(in_slot, scores, SCORE_SENTINEL), k
            ):
                slots = np.full(len(matched), slot, np.int32)
                results.append(
                    (
                        tile.anchor_ids[batch_indices[matched]],
                        slots,
                        tile.row_ids[columns],
                        values,
                    )
                )
        if results:
            yield [np.concatenate(column) for column in zip(*results)]


def _pop_top_k(scores: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Pop each row's maximum up to ``k`` times, yielding row indices, column indices and values.

    Ties go to the first column. Popped scores are overwritten in place with ``SCORE_SENTINEL``.
    """
    for _ in range(k):
        columns = scores.argmax(axis=1)
        values = scores[np.arange(len(scores)), columns]
        matched = np.flatnonzero(values != SCORE_SENTINEL)
        if not len(matched):
            return
        scores[matched, columns[matched]] = SCORE_SENTINEL
        yield matched, columns[matched], values[matched]


class _Tile:
    """An anchor block and a row block, sorted by id, with a shared label dictionary encoding."""

    def __init__(self, anchors: pa.RecordBatch, rows: pa.RecordBatch):
        self.anchor_ids = anchors["id"].to_numpy()
        self.row_ids = rows["id"].to_numpy()
        labels = pa.concat_arrays([anchors["label"], rows["label"]]).dictionary_encode()
        self.anchor_labels, self.row_labels = np.split(
            labels.indices.to_numpy(), [len(anchors)]
        )

        row_codes = to_padded_matrix(rows["codes"])
        anchor_codes = to_padded_matrix(anchors["codes"], row_codes.shape[1])
        # Floating-point multiplication is faster, and exact as long as all sums fit the mantissa.
        bound = score_bound(anchor_codes, row_codes)
        dtype = (
            np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else np.int64
        )
        self._anchors = anchor_codes.astype(dtype)
        self._rows = row_codes.astype(dtype)

    def by_label(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Return the anchor indices and row indices of each label present in both blocks."""
        split_labels = np.arange(1, self.anchor_labels.max() + 2)

        def group_indices(labels: np.ndarray) -> list[np.ndarray]:
            order = np.argsort(labels, kind="stable")
            return np.split(order, np.searchsorted(labels[order], split_labels))[:-1]

        pairs = zip(group_indices(self.anchor_labels), group_indices(self.row_labels))
        return ((anchors, rows) for anchors, rows in pairs if len(rows))

    def scores(
        self, anchors: np.ndarray, rows: np.ndarray | slice
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of anchor indices and their inner products with the given rows."""
        columns = self._rows[rows].T
        batch_size = max(MAX_BATCH_SCORES // columns.shape[1], 1)
        for start in range(0, len(anchors), batch_size):
            batch_indices = anchors[start : start + batch_size]
            yield batch_indices, (self._anchors[batch_indices] @ columns).astype(
                np.int64
            )
