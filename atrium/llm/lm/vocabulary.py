"""Corpus word counts and subword tokenization."""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atrium.llm.arrays import (
    RaggedArray,
    get_lengths,
    lengths_to_offsets,
    batch_slices,
    sums,
)
from atrium.llm.tasks import BATCH_BYTES, map_batches, to_utf8_bytes
from atrium.llm.words import MAX_SHORT_WORD_BYTES, WordCache, WordIndex, split_words
from atrium.sources.workspace import materialize

# Output schema of ``SubwordEncoder.spell``, with one row per text.
ENCODED_TEXT_SCHEMA = (
    "n_words bigint, n_common bigint, common_sum double, rare array<binary>, ids binary"
)


@dataclass
class WordCounts:
    """A materialized ``table`` of ``(word, n)`` counts, and a local copy of its ``common`` rows.

    The counts include one end-of-document token per document, stored as the empty word.
    """

    table: DataFrame
    common: pa.Table
    n_documents: int
    n_tokens: int
    n_distinct: int
    n_bytes: int


def count_words(docs: DataFrame, text_column: str, max_common: int) -> WordCounts:
    """Count words, splitting on ASCII whitespace and lowercasing A-Z.

    At most ``max_common`` frequent words of bounded length are collected to the driver. They make
    up most of any text and are the hot keys that would skew a join.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            texts = batch.column(0).cast(pa.large_string(), safe=False)
            for chunk in batch_slices(
                pc.binary_length(texts).to_numpy(), 8 * BATCH_BYTES
            ):
                words = pc.ascii_split_whitespace(
                    pc.ascii_lower(texts[chunk])
                ).flatten()
                counts = pc.value_counts(words.cast(pa.binary()))
                yield counts.filter(pc.not_equal(counts.field("values"), b"")).flatten()
            yield [[b""], [len(batch)]]

    partial_counts = map_batches(
        docs.select(to_utf8_bytes(text_column)),
        count_partition,
        "word binary, n bigint",
    )
    table = materialize(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))

    # Bin the counts into at most 1,000 log-scale buckets. Collect whole buckets, highest first.
    bucketed = table.withColumn("level", F.expr("int(16 * log2(n))"))
    agg_exprs = (
        "count(*) AS words",
        "sum(n) AS tokens",
        "sum(IF(length(word) = 0, n, 0)) AS ends",
    )
    agg_exprs += ("sum(n * (length(word) + 1)) AS bytes",)
    buckets = sorted(
        bucketed.groupBy("level").agg(*map(F.expr, agg_exprs)).collect(), reverse=True
    )
    n_common_buckets = np.searchsorted(
        np.cumsum([row.words for row in buckets]), max_common, "right"
    )
    common = bucketed.where(
        F.col("level").isin([row.level for row in buckets[:n_common_buckets]])
        & F.length("word").between(1, MAX_SHORT_WORD_BYTES)
    )
    totals = (
        sum(row[name] for row in buckets)
        for name in ("ends", "tokens", "words", "bytes")
    )
    return WordCounts(table, common.select("word", "n").toArrow(), *totals)


def read_subwords(ranks_path: str) -> list[bytes]:
    """Read the token byte strings from a ``.tiktoken`` file, ordered by rank."""
    entries = (line.split() for line in Path(ranks_path).read_bytes().splitlines())
    ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in entries)
    return [token for _, token in ranked]


def token_id_dtype(subwords: Sequence[bytes]) -> str:
    """Return the NumPy dtype used to store token ids."""
    return "<u2" if len(subwords) <= 1 << 16 else "<u4"


class SubwordEncoder:
    """Encodes texts as subword ids and computes word statistics from the common-word counts."""

    def __init__(self, subwords: Sequence[bytes], common_counts: pa.Table):
        ranks = {token: rank for rank, token in enumerate(subwords)}
        self._bpe = tiktoken.Encoding(
            "words", pat_str=" ?[^ ]+", mergeable_ranks=ranks, special_tokens={}
        )
        self._sizes = get_lengths(subwords)
        self._id_type = token_id_dtype(subwords)
        self._common = WordIndex(
            split_words([b" ".join(common_counts["word"].to_numpy())])
        )
        self._log_counts = np.append(np.log10(common_counts["n"].to_numpy() + 1), 0)
        self._cache = WordCache(self._spell_new)

    def spell(self, texts: Sequence[bytes]) -> list:
        """Encode texts as the columns of ``ENCODED_TEXT_SCHEMA``.

        ``common_sum`` is the sum of log10(count + 1) over a text's common words.
        """
        words = split_words([text.lower() for text in texts])
        values, offsets = self._cache.lookup(words)
        common_indices = values[offsets[:-1]]
        is_id = np.ones(len(values), bool)
        is_id[offsets[:-1]] = False
        ids = RaggedArray(
            values[is_id].astype(self._id_type), offsets[words.offsets] - words.offsets
        )
        rare_positions = np.flatnonzero(common_indices < 0)
        return [
            np.diff(words.offsets),
            sums(common_indices >= 0, words.offsets),
            sums(self._log_counts[common_indices], words.offsets),
            pa.ListArray.from_arrays(
                np.searchsorted(rare_positions, words.offsets),
                words.strings(rare_positions),
            ),
            ids.as_bytes(),
        ]

    def _spell_new(self, words: list[bytes]) -> RaggedArray:
        """Encode each uncached word as its common-word index (or -1), followed by its token ids.

        Words are tokenized with a leading space.
        """
        joined = b" ".join([b"", *words])
        text = joined.decode(errors="replace")
        ids = self._bpe.encode_to_numpy(text, disallowed_special=()).view(np.int32)
        first_bytes = np.frombuffer(text.encode(), np.uint8)[
            lengths_to_offsets(self._sizes[ids])[:-1]
        ]
        starts = np.flatnonzero(first_bytes == ord(" "))

        values = np.insert(ids, starts, self._common.rows(split_words([joined])))
        return RaggedArray(
            values, np.append(starts + np.arange(len(words)), len(values))
        )
