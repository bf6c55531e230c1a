"""Detect evaluation benchmark contamination in training documents."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atrium.functions.names import quoted
from atrium.llm.arrays import (
    RaggedArray,
    spans_to_mask,
    get_lengths,
    offsets_to_segment_ids,
)
from atrium.llm.filters.wu_manber import WuManber
from atrium.llm.tasks import (
    map_texts,
    cache_per_worker,
    to_utf8_bytes,
    unique_column_name,
)
from atrium.operators.ordering import with_running_totals
from atrium.operators.relational import lookup_join, union_all
from atrium.sources.workspace import materialize

# Lowercases A-Z and maps every non-alphanumeric ASCII byte to a space.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()

# Sentinel token between documents; it cannot occur in normalized text.
_TEXT_SEPARATOR = b" \0 "

# Bytes of benchmark text per MB of memory per core. The search index is tens of times larger.
_BENCHMARK_BYTES_PER_MB = 4096


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_benchmark_bytes: int | None = None,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Flag the words in each document that are part of a passage from a benchmark item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A
    passage is ``window`` consecutive words of an item, or the whole item if it is shorter. Adds:

    - ``n_words``: the document's word count; 0 for null text.
    - ``hit_words``: the sorted, zero-based positions of words inside a matched passage.
    - ``item_ids``: the distinct IDs of items with a passage in the document, as sorted strings.

    Items with no words never match. An item with a null ID still flags words but is not listed.

    The benchmark is broadcast in chunks of at most ``max_benchmark_bytes`` plus one item; the
    default is based on executor memory per core. With a single chunk, no documents are shuffled.
    Each additional chunk rescans the texts and materializes only the hits, keyed by text hash.
    """
    max_benchmark_bytes = max_benchmark_bytes or _benchmark_chunk_size(
        docs.sparkSession
    )
    items = benchmark.select(
        F.col(quoted(item_id)).cast("string").alias("item"),
        to_utf8_bytes(item_text).alias("text"),
    )
    sized_items = items.distinct().withColumn(
        "size", F.length("text").cast("bigint") + 64
    )
    chunked_items = with_running_totals(
        sized_items, [], ["item", "text"], ["size"]
    ).withColumn("share", F.expr(f"size_before div {max_benchmark_bytes}"))
    first_chunk, *remaining_chunks = sorted(
        row.share for row in chunked_items.select("share").distinct().collect()
    ) or [0]

    matches = _match_passages(
        docs, chunked_items.where(F.col("share") == first_chunk), window, text
    )
    if not remaining_chunks:
        return matches

    join_key, extra_column = (
        unique_column_name(docs, name) for name in ("_key", "_further")
    )
    text_hash = F.unhex(F.sha2(to_utf8_bytes(text), 256))
    hit_columns = ("hit_words", "item_ids")

    def find_chunk_hits(chunk_id: int) -> DataFrame:
        chunk_items = chunked_items.where(F.col("share") == chunk_id)
        chunk_matches = _match_passages(
            docs.select(quoted(text)), chunk_items, window, text
        )
        hits = chunk_matches.where("size(hit_words) > 0").select(
            text_hash.alias(join_key), *hit_columns
        )
        return materialize(hits.distinct())

    collected_hits = F.struct(
        *(F.flatten(F.collect_list(name)).alias(name) for name in hit_columns)
    )
    extra_hits = (
        union_all(map(find_chunk_hits, remaining_chunks))
        .groupBy(join_key)
        .agg(collected_hits.alias(extra_column))
    )
    joined = lookup_join(
        matches.withColumn(join_key, text_hash), materialize(extra_hits), [join_key]
    )
    merged = (
        F.sort_array(F.array_union(name, f"{extra_column}.{name}"))
        for name in hit_columns
    )
    return joined.withColumns(
        dict(zip(hit_columns, map(F.coalesce, merged, hit_columns)))
    ).drop(join_key, extra_column)


def _benchmark_chunk_size(spark: SparkSession) -> int:
    executor_memory_mb = spark.sparkContext._jsc.sc().executorMemory()
    return (
        _BENCHMARK_BYTES_PER_MB
        * executor_memory_mb
        // int(spark.conf.get("spark.executor.cores", "1"))
    )


def _match_passages(
    docs: DataFrame, items: DataFrame, window: int, text: str
) -> DataFrame:
    table = items.select("item", "text").toArrow().sort_by("item")
    item_ids = table["item"].combine_chunks()
    texts = table["text"].to_pylist()
    get_index = cache_per_worker(
        docs.sparkSession, lambda: _PassageIndex(item_ids, texts, window)
    )
    schema = "n_words bigint, hit_words array<int>, item_ids array<string>"
    return map_texts(docs, text, lambda batch: get_index().search(batch), schema)


class _PassageIndex:
    """A search index over the distinct passages of a set of benchmark items."""

    def __init__(self, sorted_item_ids: pa.Array, texts: Sequence[bytes], window: int):
        encoded_items = sorted_item_ids.dictionary_encode()
        passage_to_id: dict[bytes, int] = {}
        passages_per_item = [
            [
                passage_to_id.setdefault(passage, len(passage_to_id))
                for passage in _extract_passages(text, window)
            ]
            for text in texts
        ]
        passage_ids = RaggedArray.of(passages_per_item).values
        item_indices = np.repeat(
            encoded_items.indices.fill_null(-1).to_numpy(),
            get_lengths(passages_per_item),
        )
        self._sources = _distinct_per_row(
            passage_ids[item_indices >= 0],
            item_indices[item_indices >= 0],
            len(passage_to_id),
        )
        self._names = encoded_items.dictionary
        self._matcher = WuManber(list(passage_to_id))

    def search(self, texts: Sequence[bytes]) -> list:
        """Return each text's word count, matched word positions and matched item IDs."""
        buffer = np.frombuffer(
            _TEXT_SEPARATOR.join(
                [b"", *(t.translate(_NORMALIZATION_TABLE) for t in texts), b""]
            ),
            "u1",
        )
        is_space = buffer == 32
        buffer = buffer[np.append(True, ~(is_space[1:] & is_space[:-1]))]
        spaces = np.flatnonzero(buffer == 32)[:-1]
        separators = np.flatnonzero(buffer[spaces + 1] == 0)

        starts, passage_ids = self._matcher.find(buffer.tobytes())
        start_words = np.searchsorted(spaces, starts)
        end_words = np.searchsorted(
            spaces, starts + self._matcher.lengths[passage_ids] - 1
        )
        hits = np.flatnonzero(spans_to_mask(start_words, end_words, len(spaces)))
        hit_offsets = np.searchsorted(hits, separators)
        positions = hits - separators[offsets_to_segment_ids(hit_offsets)] - 1

        matched_passages = _distinct_per_row(
            np.searchsorted(separators, start_words) - 1, passage_ids, len(texts)
        )
        source_items = self._sources.take(matched_passages.values).joined(
            matched_passages.offsets
        )
        matched_items = _distinct_per_row(
            offsets_to_segment_ids(source_items.offsets),
            source_items.values,
            len(texts),
        )
        return [
            np.diff(separators) - 1,
            RaggedArray(positions.astype(np.int32), hit_offsets).as_lists(),
            pa.ListArray.from_arrays(
                matched_items.offsets, self._names.take(matched_items.values)
            ),
        ]


def _extract_passages(text: bytes, window: int) -> list[bytes]:
    """Return an item's passages, padded with a space on each side so only whole words match."""
    words = text.translate(_NORMALIZATION_TABLE).split()
    n_passages = max(len(words) - window + 1, 1) if words else 0
    return [
        b" ".join([b"", *words[start : start + window], b""])
        for start in range(n_passages)
    ]


def _distinct_per_row(rows: np.ndarray, values: np.ndarray, n_rows: int) -> RaggedArray:
    """Group (row, value) pairs by row and return each row's sorted, distinct values."""
    pairs = np.unique(rows.astype(np.int64) << 32 | values)
    return RaggedArray(
        pairs & 0xFFFFFFFF, np.searchsorted(pairs >> 32, np.arange(n_rows + 1))
    )
