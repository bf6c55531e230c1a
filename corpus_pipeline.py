"""From raw documents to training tokens: filter, strip, deduplicate, decontaminate and encode.

Run it as ``spark-submit corpus_pipeline.py <data_dir> <output>``. Each stage takes the previous
stage's output and ``sf_dir``, the data directory containing ``labels`` and ``benchmark``. All
stages except the last preserve the input columns. Empty input produces empty output, and no stage
truncates a text, regardless of its length.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atrium.functions.names import quoted
from atrium.llm.corpus import (
    MIN_QUALITY,
    PIECE_MODEL,
    train_corpus_quality_model,
    read_corpus_table,
)
from atrium.llm.dedup.jaccard import drop_near_duplicates
from atrium.llm.filters.classifier import score_quality
from atrium.llm.filters.decontamination import find_contamination
from atrium.llm.filters.line_rules import apply_quality_rules
from atrium.llm.storage import tokenizer_file
from atrium.llm.tokens.pieces import encode_pieces
from atrium.session import build_session
from atrium.sources.workspace import scratch_scope


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows that the classifier scores at 0.5 or more; a null text is scored as empty."""
    scored_df = score_quality(
        _pack_passthrough_columns(docs, "text"),
        train_corpus_quality_model(spark, sf_dir),
    )
    return scored_df.where(F.col("score") >= MIN_QUALITY).select("document.*")


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines repeated within a source, and update ``n_chars``.

    Texts that are null, short, repetitive or have too little left after stripping are dropped.
    Duplicate rows get the same result, and lines shared only by near-duplicates are not treated
    as boilerplate.
    """
    filtered_df = apply_quality_rules(
        _pack_passthrough_columns(docs, "text", "source", carry_text=False)
    ).where("kept")
    updated_columns = {
        "text": F.col("clean_text"),
        "n_chars": F.length("clean_text").cast("bigint"),
    }
    columns = (
        updated_columns.get(name, F.col(f"document.{quoted(name)}"))
        for name in docs.columns
    )
    return filtered_df.select(*columns).toDF(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near-duplicates, keeping the row with the smallest id in each cluster.

    All null, empty and blank texts form a single cluster.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the rows that contain a benchmark passage. Null and empty texts are kept."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    contamination_df = find_contamination(
        _pack_passthrough_columns(docs, "text"), benchmark
    )
    return contamination_df.where(F.size("hit_words") == 0).select("document.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add SentencePiece ``piece_ids`` and ``n_pieces`` columns; a null text has no pieces.

    Existing columns with these names are replaced.
    """
    encoded_df = encode_pieces(docs, tokenizer_file(PIECE_MODEL))
    return encoded_df.withColumn("n_pieces", F.size("piece_ids").cast("bigint"))


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("quality_rules", strip_boilerplate),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each stage's output as Parquet."""
    return _run_stages(spark, sf_dir, len(STAGES))


def _run_stages(spark: SparkSession, sf_dir: str, n_stages: int) -> DataFrame:
    """Run the first ``n_stages`` stages, deleting each intermediate once the next is written."""
    if not n_stages:
        return read_corpus_table(spark, sf_dir, "documents")
    _, stage = STAGES[n_stages - 1]
    with scratch_scope(spark) as materialize_result:
        return materialize_result(
            stage(spark, _run_stages(spark, sf_dir, n_stages - 1), sf_dir)
        )


def _pack_passthrough_columns(
    docs: DataFrame, *required_cols: str, carry_text: bool = True
) -> DataFrame:
    """Select ``required_cols`` and pack the row into a ``document`` struct that passes through."""
    passthrough_cols = (
        quoted(name) for name in docs.columns if carry_text or name != "text"
    )
    return docs.select(F.struct(*passthrough_cols).alias("document"), *required_cols)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)
