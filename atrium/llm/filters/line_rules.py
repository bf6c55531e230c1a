"""Quality rules that remove per-host boilerplate lines and flag low-quality documents."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atrium.functions.names import quoted
from atrium.llm.arrays import RaggedArray, lengths_to_offsets, sums
from atrium.llm.filters.holders import signatures, find_frequent_lines
from atrium.llm.tasks import join_lookup, map_texts, to_utf8_bytes, unique_column_name
from atrium.llm.words import repeated_ngram_mask, split_words
from atrium.operators.relational import lookup_join
from atrium.sources.workspace import materialize, short_lived_tables

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

# This many line numbers use about as much memory as one row of a broadcast table.
_LINE_NUMBERS_PER_KEY = 16

_SPACES_AND_CONTINUATIONS = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"000000000")


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for boilerplate detection and document filtering.

    A line is boilerplate on a host if it appears in more than ``max_line_documents`` of that host's
    documents, regardless of the host's size. Documents count as one if their five-word shingles
    have an estimated Jaccard similarity of at least ``copy_similarity``. This is well below the
    near-duplicate threshold, so near-duplicates stay intact for deduplication to keep one of them.
    """

    max_line_documents: int = 5
    copy_similarity: float = 0.5
    min_words: int = 10
    max_repeat_percent: int = 20
    max_removed_percent: int = 50


def apply_quality_rules(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host: str = "source",
    text: str = "text",
) -> DataFrame:
    """Add the ``add_text_stats`` columns, the text with boilerplate removed, and quality flags.

    - ``n_removed_lines``, ``n_removed_words``: the number of boilerplate lines and words.
    - ``clean_text``: the remaining lines, unchanged; null for null text.
    - ``base_failed``: the original text has too few words or is too repetitive.
    - ``depleted``: boilerplate removal drops too large a fraction of the words, or leaves too few.
    - ``kept``: neither flag is set. Null and empty texts are never kept.

    Exact and near-duplicates count once per host, so they do not turn each other's lines into
    boilerplate. A null host is treated like any other. IDs are not used, and duplicate rows get
    identical results.
    """
    join_key, removed_column = (
        unique_column_name(docs, name) for name in ("_document", "_removed")
    )
    document_key = F.struct(
        F.xxhash64(quoted(host)).alias("host"),
        F.xxhash64(to_utf8_bytes(text)).alias("content"),
    )
    boilerplate = _find_boilerplate(
        docs.select(document_key.alias("document"), F.col(quoted(text)).alias("text")),
        thresholds,
    ).toDF(join_key, removed_column, "n_removed_words")

    docs_with_stats = add_text_stats(
        docs.drop("n_removed_words").withColumn(join_key, document_key), text
    )
    lines_sql = f"split({quoted(text)}, '\\n')"
    kept_indices_sql = f"array_except(sequence(0, size(lines) - 1), {removed_column})"
    kept_lines_sql = f"transform(array({lines_sql}), lines -> transform({kept_indices_sql}, number -> lines[number]))[0]"
    row_weight_sql = f"1 + size({removed_column}) / {_LINE_NUMBERS_PER_KEY}"
    cleaned = join_lookup(
        docs_with_stats, F.col(join_key), boilerplate, "left", row_weight_sql
    ).withColumns(
        {
            "n_removed_lines": F.expr(
                f"bigint(coalesce(array_size({removed_column}), 0))"
            ),
            "n_removed_words": F.expr("coalesce(n_removed_words, 0)"),
            "clean_text": F.expr(
                f"nvl2({removed_column}, array_join({kept_lines_sql}, '\\n'), {quoted(text)})"
            ),
        }
    )

    n_words = F.col("n_words")
    n_removed = F.col("n_removed_words")
    is_repetitive = (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    base_failed = (n_words < thresholds.min_words) | is_repetitive
    depleted = (100 * n_removed > thresholds.max_removed_percent * n_words) | (
        (n_removed > 0) & (n_words - n_removed < thresholds.min_words)
    )
    quality_flags = {
        "base_failed": base_failed,
        "depleted": depleted,
        "kept": ~base_failed & ~depleted,
    }
    return cleaned.withColumns(quality_flags).drop(join_key, removed_column)


def add_text_stats(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add per-document counts computed from the text alone; all are 0 for null or empty text.

    - ``n_words``, ``word_chars``: words split on ASCII whitespace, and their total code points.
    - ``n_symbols``: characters in ``SYMBOLS``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a 5-gram that occurs more than once in the text.
    """
    stat_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return map_texts(
        docs,
        text,
        _compute_text_stats,
        ", ".join(f"{name} bigint" for name in stat_columns),
    )


def _find_boilerplate(docs: DataFrame, thresholds: QualityThresholds) -> DataFrame:
    """Return the boilerplate line numbers and word count for each ``document`` that has any.

    Only hashes are shuffled. Line counts use map-side partial aggregation, so very common lines do
    not cause skew, and document signatures are only compared for lines above the limit.
    """
    schema = (
        "lines array<struct<line: bigint, number: int, n_words: int>>, signature binary"
    )
    limit = thresholds.max_line_documents
    line_key = ["host", "line"]
    with short_lived_tables(docs.sparkSession) as materialize_temp:
        hashed = map_texts(
            docs, "text", lambda batch: [_hash_lines(batch), signatures(batch)], schema
        )
        distinct_docs = materialize_temp(
            hashed.drop("text").dropDuplicates(["document"])
        )

        occurrences = distinct_docs.selectExpr(
            "document.host", "explode(array_distinct(lines.line)) AS line", "signature"
        )
        candidate_lines = materialize_temp(
            occurrences.groupBy(line_key).count().where(F.col("count") > limit)
        )
        candidate_occurrences = lookup_join(
            occurrences, candidate_lines, line_key, "inner"
        )
        frequent_lines = find_frequent_lines(
            candidate_occurrences, limit, thresholds.copy_similarity, materialize_temp
        )

        lines = distinct_docs.select("document", "document.host", F.inline("lines"))
        boilerplate_lines = lookup_join(
            lines, materialize_temp(frequent_lines), line_key, "left_semi"
        )
        return materialize(
            boilerplate_lines.groupBy("document").agg(
                F.collect_list("number").alias("numbers"),
                F.sum("n_words").alias("n_words"),
            )
        )


def _hash_lines(texts: list[bytes]) -> pa.ListArray:
    """Hash each non-blank line after normalizing case, whitespace and digits."""
    hashes = []
    line_numbers = []
    word_counts = []
    n_lines = []
    for text in texts:
        normalized = (
            text.decode(errors="replace").lower().encode().translate(_DIGITS_TO_ZERO)
        )
        start = len(hashes)
        for line_number, line in enumerate(normalized.split(b"\n")):
            if words := line.split():
                hashes.append(xxhash.xxh3_64_intdigest(b" ".join(words)))
                line_numbers.append(line_number)
                word_counts.append(len(words))
        n_lines.append(len(hashes) - start)
    fields = [
        np.array(hashes, "u8").view("i8"),
        np.array(line_numbers, "i4"),
        np.array(word_counts, "i4"),
    ]
    lines = pa.StructArray.from_arrays(fields, ["line", "number", "n_words"])
    return pa.ListArray.from_arrays(lengths_to_offsets(n_lines), lines)


def _compute_text_stats(texts: list[bytes]) -> list:
    words = split_words(texts)
    is_repeated = repeated_ngram_mask(
        RaggedArray(words.hashes(), words.offsets), REPEAT_WINDOW
    )
    lines_per_text = (list(filter(bytes.strip, text.split(b"\n"))) for text in texts)
    return [
        np.diff(words.offsets),
        [len(text.translate(None, _SPACES_AND_CONTINUATIONS)) for text in texts],
        [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        [len(lines) - len(set(lines)) for lines in lines_per_text],
        sums(is_repeated, words.offsets),
    ]
