"""Corpus table loading and defaults shared by the corpus jobs and the pipeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atrium.llm.boosting.additive import AdditiveModel
from atrium.llm.filters.classifier import fit_quality_model
from atrium.sources.files import escape_glob

MIN_QUALITY = 0.5
PIECE_MODEL = "piece_bpe_32k.model"

# Spark's default batch sizes assume narrow rows. These suit rows that contain whole documents.
BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, first applying any ``BATCH_SETTINGS`` not set on the session."""
    for key, value in BATCH_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def fold(n_folds: int) -> Column:
    """Assign each document a fold from the CRC32 of its ID, so that any tool can reproduce it."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def is_quality_holdout() -> Column:
    return fold(3).eqNullSafe(1)


def train_corpus_quality_model(spark: SparkSession, data_dir: str) -> AdditiveModel:
    """Train the quality classifier on the labels in ``data_dir``, excluding the holdout set."""
    docs_df, labels_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return fit_quality_model(docs_df, labels_df.where(~is_quality_holdout()))
