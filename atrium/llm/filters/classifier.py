"""An interpretable quality classifier based on an additive model of lookup tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atrium.functions.names import quoted
from atrium.llm.arrays import RaggedArray
from atrium.llm.boosting.additive import AdditiveModel, Term, fit_additive_model
from atrium.llm.boosting.histograms import sigmoid
from atrium.llm.filters.signals import SIGNALS, measure
from atrium.llm.tasks import map_texts
from atrium.sources.tables import create_local_df


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 100_000,
    id_column: str = "doc_id",
    text: str = "text",
) -> AdditiveModel:
    """Train a classifier for the 0/1 ``label`` on at most ``max_examples`` labelled documents.

    Examples are sampled by lowest ID hash, so the model does not depend on row order or
    partitioning. Features come from the text only. Null IDs and null labels are ignored, and
    conflicting labels resolve to the minimum. With no examples, every score is 0.5.
    """
    doc_id = F.col(quoted(id_column)).alias("id")
    sampled_labels = (
        labels.select(doc_id, F.col(quoted(label)).cast("int").alias("label"))
        .where("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.min("label").alias("label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_examples)
    )
    labelled_docs = docs.select(doc_id, F.col(quoted(text)).alias("text")).join(
        F.broadcast(sampled_labels), "id"
    )
    examples = (
        map_texts(labelled_docs, "text", _compute_signal_lists, "signals array<float>")
        .select(F.xxhash64("id").alias("draw"), "signals", "label")
        .orderBy("draw", "signals")
        .limit(max_examples)
        .toArrow()
    )
    features = (
        examples["signals"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(SIGNALS))
    )
    return fit_additive_model(features, examples["label"].to_numpy())


def score_quality(
    docs: DataFrame, model: AdditiveModel, text: str = "text"
) -> DataFrame:
    """Add ``score`` (probability of label 1) and ``weakest_term`` (the term that lowers it most).

    Runs in a single pass without a shuffle. Texts are never truncated; null or empty texts are
    scored with all signals set to 0.
    """
    term_names = np.array([_term_name(term) for term in model.terms], object)

    def score_batch(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        contributions = model.contributions(measure(texts))
        return (
            sigmoid(model.intercept + contributions.sum(axis=0)),
            term_names[contributions.argmin(axis=0)],
        )

    return map_texts(docs, text, score_batch, "score double, weakest_term string")


def describe_quality_model(spark: SparkSession, model: AdditiveModel) -> DataFrame:
    """Return one row per lookup table entry: its ``term``, bin ``upper_bounds`` and ``log_odds``."""
    entries = []
    for term in model.terms:
        bounds = [np.append(edges, np.inf).tolist() for edges in term.edges]
        for bin_indices, value in np.ndenumerate(term.table):
            entries.append(
                (
                    _term_name(term),
                    [b[i] for b, i in zip(bounds, bin_indices)],
                    float(value),
                )
            )
    return create_local_df(
        spark, entries, "term string, upper_bounds array<double>, log_odds double"
    )


def _compute_signal_lists(texts: list[bytes]) -> list:
    features = measure(texts)
    return [
        RaggedArray(
            features.ravel(), np.arange(len(features) + 1) * len(SIGNALS)
        ).as_lists()
    ]


def _term_name(term: Term) -> str:
    return " & ".join(SIGNALS[feature] for feature in term.features)
