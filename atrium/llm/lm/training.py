"""Distributed training of the attention network using local SGD with model averaging."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atrium.llm.arrays import from_bytes, sums
from atrium.llm.lm.attention import (
    AttentionNetwork,
    ModelConfig,
    Trainer,
    ContextWindows,
)
from atrium.llm.lm.members import HierarchicalSoftmax
from atrium.llm.lm.vocabulary import token_id_dtype
from atrium.llm.tasks import BATCH_BYTES, map_batches, map_groups, iter_text_batches
from atrium.operators.relational import expand_range, lookup_join
from atrium.sources.workspace import materialize, scratch_scope

# Learning rates from the first phase to the last. Training runs at least this many phases.
LEARNING_RATES = (0.02, 0.016, 0.012, 0.008, 0.004, 0.001)

# Bytes of text each model replica trains on before the replicas are averaged.
SHARD_BYTES = 8 << 20

_WINDOWS_PER_BATCH = 256

# Weight deltas are summed in fixed point, so the result is independent of summation order.
_FIXED_POINT_RESOLUTION = 2.0**-20

_ENTRY_SCHEMA = "place bigint, value bigint"


@dataclass(frozen=True)
class TrainingSchedule:
    """Maps shards to training phases: phase ``i`` covers ``[bounds[i], bounds[i + 1])``."""

    bounds: tuple[int, ...]

    @classmethod
    def for_text(cls, n_bytes: int) -> TrainingSchedule:
        """Build a schedule whose phases start with a single shard and grow geometrically.

        Early phases are small because untrained replicas would diverge too far to be averaged.
        """
        min_phases = len(LEARNING_RATES)
        n_shards = max(-(-n_bytes // SHARD_BYTES), min_phases)
        n_phases = min_phases + int(np.log2(n_shards / min_phases) / 2)
        ends = np.maximum(
            np.rint(np.geomspace(1, n_shards, n_phases)), np.arange(n_phases) + 1
        )
        return cls((0, *map(int, ends)))

    def assign(self, docs: DataFrame) -> DataFrame:
        """Add ``shard`` and ``phase`` columns derived from each document's ``draw`` hash."""
        phase = sum((F.col("shard") >= bound).cast("int") for bound in self.bounds[1:])
        return docs.withColumn("shard", F.pmod("draw", self.bounds[-1])).withColumn(
            "phase", phase
        )

    def learning_rates(self) -> list[float]:
        progress = np.linspace(0, len(LEARNING_RATES) - 1, len(self.bounds) - 1)
        return np.interp(progress, range(len(LEARNING_RATES)), LEARNING_RATES).tolist()


@dataclass(frozen=True)
class SubwordModel:
    """Network ``weights``, the class of each token id, and the within-class softmax ``trees``.

    By default, the trees are initialized from ``log_shares``, each token's log relative frequency
    within its class. The last token id is the document boundary marker.
    """

    shape: ModelConfig
    weights: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray
    stored_as: str
    trees: HierarchicalSoftmax | None = None

    def __post_init__(self) -> None:
        if self.trees is None:
            freqs = np.exp(self.log_shares)
            dtype = self.weights.dtype
            trees = HierarchicalSoftmax.untrained(
                self.classes, freqs, self.shape.hidden, dtype
            )
            object.__setattr__(self, "trees", trees)

    def network(self) -> AttentionNetwork:
        return AttentionNetwork(self.shape, len(self.classes), self.weights.copy())

    def windows(self, packed_ids: Sequence[bytes]) -> ContextWindows:
        return ContextWindows(
            from_bytes(packed_ids, self.stored_as), len(self.classes) - 1, self.shape
        )

    def log10_probabilities(self, packed_ids: Sequence[bytes]) -> np.ndarray:
        """Return each document's log10 probability, including its end-of-document token."""
        network = AttentionNetwork(self.shape, len(self.classes), self.weights)
        windows = self.windows(packed_ids)
        scores = []
        for inputs, ids, mask in windows.batches(
            np.arange(len(windows)), _WINDOWS_PER_BATCH
        ):
            class_log_probs = network.class_log_probs(inputs, self.classes[ids])
            scores.append(
                (class_log_probs + self.trees.log_probs(network.hidden, ids)) * mask
            )
        return sums(
            np.concatenate(scores), windows.offsets * self.shape.stride
        ) / np.log(10)


def train(
    corpus: DataFrame,
    subwords: Sequence[bytes],
    config: ModelConfig,
    schedule: TrainingSchedule,
    seed: int = 0,
) -> SubwordModel:
    """Train for one epoch on the ``ids`` of a materialized corpus, following ``schedule``.

    In each phase, every shard trains a model replica on its documents in ``draw`` order. Spark
    then sums the weight deltas, weighted by step count, so the driver collects only one
    model-sized vector. The result is independent of partitioning and task retries.
    """
    token_freqs = _compute_token_frequencies(
        corpus, len(subwords) + 1, token_id_dtype(subwords)
    )
    classes = _assign_subword_classes(subwords, token_freqs, config.n_classes)
    class_freqs = np.bincount(classes, token_freqs)
    config = replace(config, n_classes=len(class_freqs))
    weights = AttentionNetwork.untrained(
        config, len(token_freqs), class_freqs, seed
    ).weights
    in_class_log_freqs = np.log(token_freqs / class_freqs[classes])
    model = SubwordModel(
        config, weights, classes, in_class_log_freqs, token_id_dtype(subwords)
    )
    with scratch_scope(corpus.sparkSession):
        corpus = _reshuffle_duplicates(
            corpus.select("phase", "shard", "draw", "ids"), schedule
        )
        phases = zip(np.diff(schedule.bounds).tolist(), schedule.learning_rates())
        for phase, (n_shards, learning_rate) in enumerate(phases):
            documents = corpus.where(F.col("phase") == phase)
            model = _train_phase(
                documents, n_shards, model, token_freqs, learning_rate, seed
            )
    return model


def _reshuffle_duplicates(corpus: DataFrame, schedule: TrainingSchedule) -> DataFrame:
    """Salt the ``draw`` hash of duplicate rows so that they cannot skew a single shard."""
    duplicate_keys = materialize(corpus.groupBy("draw").count().where("count > 1"))
    if duplicate_keys.isEmpty():
        return corpus
    counts = (
        lookup_join(corpus, duplicate_keys, ["draw"], "left_semi")
        .groupBy("draw", "ids")
        .count()
    )
    copies = expand_range(counts, F.lit(0), F.col("count"), "copy")
    salted = schedule.assign(
        copies.select(F.xxhash64("draw", "copy").alias("draw"), "ids")
    )
    return lookup_join(corpus, duplicate_keys, ["draw"], "left_anti").unionByName(
        materialize(salted)
    )


def _train_phase(
    documents: DataFrame,
    n_shards: int,
    model: SubwordModel,
    token_freqs: np.ndarray,
    learning_rate: float,
    seed: int,
) -> SubwordModel:
    def train_shard(shard: pa.RecordBatch) -> Iterator[list]:
        network = model.network()
        rng = np.random.default_rng(seed)
        n_steps = 0
        trainer = Trainer(
            network,
            token_freqs * _WINDOWS_PER_BATCH * model.shape.window,
            learning_rate,
        )
        trees = replace(model.trees, weights=model.trees.weights.copy())
        for packed_ids in iter_text_batches(shard["ids"], 2 * BATCH_BYTES):
            windows = model.windows(packed_ids)
            order = rng.permutation(len(windows))
            for inputs, ids, mask in windows.batches(order, _WINDOWS_PER_BATCH):
                head = partial(
                    trees.learn, ids=ids, is_real=mask, learning_rate=learning_rate
                )
                trainer.step(inputs, model.classes[ids], mask, head)
                n_steps += 1
        deltas = np.append(
            network.weights - model.weights, trees.weights - model.trees.weights
        )
        yield _entries(
            np.append(np.rint(deltas / _FIXED_POINT_RESOLUTION).astype(np.int64), 1)
            * n_steps
        )

    tree_weights = model.trees.weights
    entries = map_groups(
        documents, ["shard"], ["draw"], train_shard, _ENTRY_SCHEMA, n_shards
    )
    totals = _sum_entries(entries, len(model.weights) + tree_weights.size + 1)
    mean_delta = totals[:-1] * _FIXED_POINT_RESOLUTION / max(totals[-1], 1)
    network_delta, tree_delta = np.split(
        mean_delta.astype(np.float32), [len(model.weights)]
    )
    trees = replace(
        model.trees, weights=tree_weights + tree_delta.reshape(tree_weights.shape)
    )
    return replace(model, weights=model.weights + network_delta, trees=trees)


def _compute_token_frequencies(
    corpus: DataFrame, vocab_size: int, id_dtype: str
) -> np.ndarray:
    """Return each token's relative frequency, with add-0.5 smoothing so that none is zero."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            counts[-1] += len(batch)
            for packed_ids in iter_text_batches(batch["ids"]):
                counts += np.bincount(
                    from_bytes(packed_ids, id_dtype).values, minlength=vocab_size
                )
        yield _entries(counts)

    counts = (
        _sum_entries(
            map_batches(corpus.select("ids"), count_tokens, _ENTRY_SCHEMA), vocab_size
        )
        + 0.5
    )
    return counts / counts.sum()


def _assign_subword_classes(
    subwords: Sequence[bytes], token_freqs: np.ndarray, n_classes: int
) -> np.ndarray:
    """Bucket subwords into lexicographic ranges of roughly equal total frequency.

    Predicting a class then amounts to predicting the next subword's prefix. The document boundary
    token gets its own class.
    """
    order = np.array(sorted(range(len(subwords)), key=subwords.__getitem__))
    midpoints = (np.cumsum(token_freqs[order]) - token_freqs[order] / 2) / token_freqs[
        order
    ].sum()
    classes = np.full(len(token_freqs), n_classes)
    classes[order] = midpoints * (n_classes - 1)
    return np.unique(classes, return_inverse=True)[1]


def _entries(vector: np.ndarray) -> list[np.ndarray]:
    """Convert an integer vector to sparse indices and values, to avoid shuffling zeros."""
    indices = np.flatnonzero(vector)
    return [indices, vector[indices]]


def _sum_entries(entries: DataFrame, size: int) -> np.ndarray:
    summed = entries.groupBy("place").sum("value")
    indices, values = (column.to_numpy() for column in summed.toArrow().columns)
    totals = np.zeros(size, np.int64)
    totals[indices] = values
    return totals
