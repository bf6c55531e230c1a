"""Document log-likelihood under a self-attention model and a unigram baseline."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atrium.functions.names import quoted
from atrium.llm.lm.attention import ModelConfig
from atrium.llm.lm.training import TrainingSchedule, SubwordModel, train
from atrium.llm.lm.vocabulary import (
    ENCODED_TEXT_SCHEMA,
    SubwordEncoder,
    WordCounts,
    count_words,
    read_subwords,
)
from atrium.llm.tasks import map_texts, cache_per_worker, to_utf8_bytes
from atrium.operators.relational import lookup_join
from atrium.sources.files import escape_glob
from atrium.sources.workspace import create_scratch_folder


@dataclass
class LanguageModel:
    subwords: list[bytes]
    counts: WordCounts
    attention: SubwordModel


def fit_and_score(
    docs: DataFrame,
    held_out: Column,
    ranks_path: str,
    config: ModelConfig = ModelConfig(),
    max_common_words: int = 1 << 19,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> tuple[LanguageModel, DataFrame]:
    """Train on every token of the documents that are not ``held_out``, and score all documents.

    Text is split into words on ASCII whitespace, with A-Z lowercased. For the attention model,
    words are tokenized into subwords using the ``.tiktoken`` file at ``ranks_path``. Returns the
    model and a DataFrame with one row per input row:

    - the id column and ``held_out``, with null treated as false;
    - ``n_tokens``: word count plus one end token, and ``n_known``: how many were seen in training;
    - ``base_score``: their log10 probability under a unigram model with add-one smoothing;
    - ``n_subwords``: subword count plus one end token, and ``score``: their log10 probability.

    A null or empty text has only the end token. Rows are not deduplicated. With no training
    documents, the subword distribution is uniform and ``base_score`` is 0. Results are independent
    of input partitioning and row order.
    """
    split_docs = _select_corpus_columns(
        docs, F.coalesce(held_out, F.lit(False)), id_column, text_column
    )
    subwords = read_subwords(ranks_path)
    counts = count_words(split_docs.where("NOT held_out"), "text", max_common_words)
    corpus = _spell(split_docs, subwords, counts)
    schedule = TrainingSchedule.for_text(counts.n_bytes)
    attention = train(corpus.where("phase >= 0"), subwords, config, schedule)
    model = LanguageModel(subwords, counts, attention)
    return model, _score_corpus(corpus, model, id_column)


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Score new documents, all marked as held out, with the output schema of ``fit_and_score``."""
    corpus = _spell(
        _select_corpus_columns(docs, F.lit(True), id_column, text_column),
        model.subwords,
        model.counts,
    )
    return _score_corpus(corpus, model, id_column)


def _select_corpus_columns(
    docs: DataFrame, held_out: Column, id_column: str, text_column: str
) -> DataFrame:
    return docs.select(quoted(id_column), held_out, quoted(text_column)).toDF(
        "id", "held_out", "text"
    )


def _spell(docs: DataFrame, subwords: list[bytes], counts: WordCounts) -> DataFrame:
    """Tokenize once and write Parquet partitioned by training ``phase`` (-1 for held-out rows)."""
    spark = docs.sparkSession
    common_words = counts.common
    get_encoder = cache_per_worker(
        spark, lambda: SubwordEncoder(subwords, common_words)
    )
    hashed = docs.withColumn("draw", F.xxhash64("id", to_utf8_bytes("text")))
    scheduled = TrainingSchedule.for_text(counts.n_bytes).assign(hashed)
    with_phase = scheduled.withColumn("phase", F.expr("IF(held_out, -1, phase)"))
    encoded = map_texts(
        with_phase,
        "text",
        lambda texts: get_encoder().spell(texts),
        ENCODED_TEXT_SCHEMA,
    )
    with_row_ids = encoded.drop("text").withColumn(
        "row", F.monotonically_increasing_id()
    )
    path = f"{create_scratch_folder(spark)}/corpus"
    with_row_ids.write.parquet(path, partitionBy="phase")
    return spark.read.schema(with_row_ids.schema).parquet(escape_glob(path))


def _score_corpus(corpus: DataFrame, model: LanguageModel, id_column: str) -> DataFrame:
    """Score a tokenized corpus with the attention model and the unigram baseline.

    Common words were looked up during tokenization, so only rare words are joined to the counts.
    """
    counts, attention = model.counts, model.attention
    rare_words = corpus.select("row", F.explode("rare").alias("word"))
    rare_stats = (
        lookup_join(rare_words, counts.table, ["word"], "inner")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("n") + 1)).alias("rare_sum"),
        )
    )
    bytes_per_id = np.dtype(attention.stored_as).itemsize
    with_lengths = corpus.withColumn(
        "n_subwords", F.expr(f"length(ids) div {bytes_per_id} + 1")
    )
    scored = map_texts(
        with_lengths,
        "ids",
        lambda ids: [attention.log10_probabilities(ids)],
        "score double",
    )

    n_tokens = F.col("n_words") + 1
    log_count_sum = (
        F.col("common_sum") + F.col("rare_sum") + math.log10(counts.n_documents + 1)
    )
    log_normalizer = math.log10(counts.n_tokens + counts.n_distinct + 1)
    return (
        scored.join(rare_stats, "row", "left")
        .fillna(0, ["n_rare", "rare_sum"])
        .select(
            F.col("id").alias(id_column),
            "held_out",
            n_tokens.alias("n_tokens"),
            (F.col("n_common") + F.col("n_rare") + min(counts.n_documents, 1)).alias(
                "n_known"
            ),
            (log_count_sum - n_tokens * log_normalizer).alias("base_score"),
            "n_subwords",
            "score",
        )
    )
