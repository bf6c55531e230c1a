"""Co-occurrence statistics that map ids between two tokenizers, computed over an aligned corpus.

A link is a pair of one A token and one B token in the same alignment group. Links are never
enumerated individually: duplicate ids within a group are aggregated first, so a text that forms one
huge group with few distinct ids costs time proportional to its length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atrium.functions.names import quoted
from atrium.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    batch_slices,
    concat_ranges,
)
from atrium.llm.tasks import map_batches
from atrium.llm.tokens.alignment import Alignments
from atrium.operators.relational import lookup_join
from atrium.sources.workspace import materialize

# Maximum number of id pairs whose counts are broadcast (34 MB).
MAX_COMMON_PAIRS = 1 << 21

# Target number of links expanded per batch.
PORTION_LINKS = 1 << 20

# Two token ids and a text's index within its batch are packed into one 64-bit key.
ID_BITS = 21
_ID_MASK = (1 << ID_BITS) - 1
_LOW_32_MASK = (1 << 32) - 1


class _LinkBatch(NamedTuple):
    """The packed key, text index and link count of each distinct id pair in each group."""

    pairs: np.ndarray
    texts: np.ndarray
    n_links: np.ndarray


def count_links(aligned_df: DataFrame) -> DataFrame:
    """Count ``n_documents`` for each linked ``a_id`` and ``b_id`` in the ``align_tokens`` output.

    ``is_best`` flags the highest count for each A id, including ties. Duplicate rows are counted
    separately. Counts are pre-aggregated map-side, so even the most frequent pair shuffles only one
    row per task.
    """

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            for _, alignments in Alignments.in_portions(batch["alignment"]):
                for links in _iter_link_batches(alignments):
                    pair_text_keys, _ = _run_length_encode(
                        np.sort(links.pairs << ID_BITS | links.texts)
                    )
                    yield _run_length_encode(pair_text_keys >> ID_BITS)

    partial_df = map_batches(
        aligned_df.select("alignment"), count_pairs, "pair bigint, n bigint"
    )
    counts_df = partial_df.groupBy("pair").agg(F.sum("n").alias("n_documents"))
    # Each window partition is bounded by the size of B's vocabulary.
    max_count = F.max("n_documents").over(Window.partitionBy("a_id"))
    return counts_df.selectExpr(
        f"int(pair >> {ID_BITS}) AS a_id",
        f"int(pair & {_ID_MASK}) AS b_id",
        "n_documents",
    ).withColumn("is_best", F.col("n_documents") == max_count)


def score_links(
    aligned_df: DataFrame,
    counts_df: DataFrame,
    key: str = "doc_id",
    max_common_pairs: int = MAX_COMMON_PAIRS,
) -> DataFrame:
    """Aggregate the link metrics ``n_links``, ``n_best`` and ``count_sum`` by ``key``.

    ``n_best`` counts the links flagged ``is_best``, and ``count_sum`` sums ``n_documents`` over all
    links. ``counts_df`` is a materialized ``count_links`` result from this or another corpus; pairs
    missing from it count as 0. Rows without tokens produce zeros, and rows with the same key,
    including null, are summed.

    Up to ``max_common_pairs`` of the most frequent pairs are broadcast and looked up map-side. The
    rest are joined, and are too rare to cause skew. This limit does not affect the result.
    """
    common_pairs = aligned_df.sparkSession.sparkContext.broadcast(
        _collect_common_pairs(counts_df, max_common_pairs)
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            for batch_slice, alignments in Alignments.in_portions(batch["alignment"]):
                yield from _score_batch(
                    batch["key"][batch_slice], alignments, *common_pairs.value
                )

    keyed_df = aligned_df.select(F.col(quoted(key)).alias("key"), "alignment")
    metrics = ("n_links", "n_best", "count_sum")
    output_schema = f"key {keyed_df.dtypes[0][1]}, " + ", ".join(
        f"{c} bigint" for c in ("pair", *metrics)
    )
    partial_df = materialize(map_batches(keyed_df, score_partition, output_schema))

    rare_df = lookup_join(
        partial_df.where("pair >= 0"),
        counts_df.withColumn("pair", _pair_key()),
        ["pair"],
    )
    rare_scores_df = rare_df.selectExpr(
        "key",
        "n_links",
        "IF(is_best, n_links, 0) AS n_best",
        "n_links * coalesce(n_documents, 0) AS count_sum",
    )
    grouped = (
        partial_df.where("pair < 0")
        .drop("pair")
        .unionByName(rare_scores_df)
        .groupBy("key")
    )
    return grouped.agg(
        *(F.sum(name).alias(name) for name in metrics)
    ).withColumnRenamed("key", key)


def _collect_common_pairs(counts_df: DataFrame, limit: int) -> tuple[np.ndarray, ...]:
    """Collect the sorted keys, counts and ``is_best`` flags of the most frequent pairs.

    The count threshold is chosen so that at most ``limit`` pairs qualify. A sentinel larger than
    any key is appended so that binary searches always return a valid index.
    """
    bucket = F.floor(8 * F.log2("n_documents"))
    histogram = sorted(counts_df.groupBy(bucket).count().collect(), reverse=True)
    cumulative_sizes = accumulate(size for _, size in histogram)
    top_buckets = [
        bucket_id
        for (bucket_id, _), size in zip(histogram, cumulative_sizes)
        if size <= limit
    ]
    selected = (
        counts_df.where(bucket.isin(top_buckets))
        .select(_pair_key(), "n_documents", "is_best")
        .toArrow()
    )
    table = selected.sort_by(selected.column_names[0])
    sentinels = (np.iinfo(np.int64).max, 0, False)
    return tuple(
        np.append(column.to_numpy(), sentinel)
        for column, sentinel in zip(table.columns, sentinels)
    )


def _score_batch(
    keys: pa.Array,
    alignments: Alignments,
    common_pairs: np.ndarray,
    counts: np.ndarray,
    is_best: np.ndarray,
) -> Iterator[Sequence]:
    """Yield a row per text and rare pair, plus a row per text (pair -1) totaling its common pairs."""
    totals = np.zeros((3, len(keys)), np.int64)
    for links in _iter_link_batches(alignments):
        indices = np.searchsorted(common_pairs, links.pairs)
        is_common = common_pairs[indices] == links.pairs
        n_common = links.n_links * is_common
        for total, weight in zip(totals, (1, is_best[indices], counts[indices])):
            np.add.at(total, links.texts, n_common * weight)

        rare_links = _LinkBatch(*(column[~is_common] for column in links))
        pair_text_keys, inverse = np.unique(
            rare_links.pairs << ID_BITS | rare_links.texts, return_inverse=True
        )
        metrics = np.zeros((3, len(pair_text_keys)), np.int64)
        np.add.at(metrics[0], inverse, rare_links.n_links)
        yield keys.take(pair_text_keys & _ID_MASK), pair_text_keys >> ID_BITS, *metrics
    yield keys, np.full(len(keys), -1), *totals


def _iter_link_batches(alignments: Alignments) -> Iterator[_LinkBatch]:
    """Yield the links of the aligned texts in batches, keeping each A id within a single batch.

    An A id is paired with each B token at most once, so the batch size is bounded by the larger of
    ``PORTION_LINKS`` and the number of B tokens in the texts.
    """
    a_ids, b_ids, a_sizes, b_sizes = (field.values for field in alignments)
    groups = np.arange(len(a_sizes))
    group_to_text = offsets_to_segment_ids(alignments.a_sizes.offsets)
    a_keys, a_counts = _run_length_encode(
        np.sort(a_ids.astype(np.int64) << 32 | np.repeat(groups, a_sizes))
    )
    b_keys, b_counts = _run_length_encode(
        np.sort(np.repeat(groups, b_sizes) << 32 | b_ids)
    )
    n_distinct_b = np.bincount(b_keys >> 32, minlength=len(groups))
    b_starts = lengths_to_offsets(n_distinct_b)
    a_groups = a_keys & _LOW_32_MASK

    fanout = n_distinct_b[a_groups]
    id_starts = lengths_to_offsets(_run_length_encode(a_keys >> 32)[1])
    for id_slice in batch_slices(
        np.diff(lengths_to_offsets(fanout)[id_starts]), PORTION_LINKS
    ):
        key_slice = slice(id_starts[id_slice.start], id_starts[id_slice.stop])
        batch_fanout = fanout[key_slice]
        left = np.repeat(np.arange(key_slice.start, key_slice.stop), batch_fanout)
        right = concat_ranges(b_starts[a_groups[key_slice]], batch_fanout)
        pairs = a_keys[left] >> 32 << ID_BITS | b_keys[right] & _LOW_32_MASK
        yield _LinkBatch(
            pairs, group_to_text[a_groups[left]], a_counts[left] * b_counts[right]
        )


def _run_length_encode(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of a sorted array and their counts."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    boundaries = np.flatnonzero(is_boundary)
    return sorted_values[boundaries[:-1]], np.diff(boundaries)


def _pair_key() -> Column:
    return F.expr(f"shiftleft(bigint(a_id), {ID_BITS}) + b_id")
