"""The attention model is causal, normalised and trainable, and unigram counts are exact."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from atrium.llm import jobs
from atrium.llm.arrays import RaggedArray
from atrium.llm.lm.attention import AttentionNetwork, ModelConfig, ContextWindows
from atrium.llm.lm.members import HierarchicalSoftmax
from atrium.llm.lm.scoring import fit_and_score, score_documents
from atrium.llm.lm.training import TrainingSchedule, SubwordModel, train
from atrium.llm.storage import tokenizer_file
from atrium.session import run_concurrently
from tests.llm.corpora import EDGE_CASE_TEXTS, read_column_by_id, documents, prose
from tests.support import assert_same_rows, collect_by_key

SHAPE = ModelConfig(width=4, hidden=5, n_classes=3, stride=3, overlap=2)
N_IDS = 7
RANKS_FILE = "byte_bpe_50k.tiktoken"


@pytest.fixture
def network() -> AttentionNetwork:
    n_weights = len(AttentionNetwork.untrained(SHAPE, N_IDS, np.ones(3) / 3, 0).weights)
    return AttentionNetwork(
        SHAPE, N_IDS, np.random.default_rng(0).normal(0, 0.6, n_weights)
    )


def softmax(logits: np.ndarray) -> np.ndarray:
    return np.exp(logits) / np.exp(logits).sum()


def next_class_probabilities(
    network: AttentionNetwork, context: list[int]
) -> np.ndarray:
    """Return the next token's class probabilities, using only the token IDs in `context`."""
    params = network.part
    embedded = params["embedding"][context] + params["position"][: len(context)]
    attended = softmax(embedded @ (embedded[-1] @ params["query"])) @ embedded
    hidden = params["feed_forward"] @ np.append(embedded[-1], attended)
    return softmax(params["output"] @ hidden.clip(0) + params["output_bias"][:, 0])


def expected_base_rows(
    texts: dict[int, str | None], held_out: set[int]
) -> tuple[list[tuple], int]:
    tokens = {
        doc_id: [*(text or "").encode().lower().split(), None]
        for doc_id, text in texts.items()
    }
    counts = Counter(
        token for doc_id in texts.keys() - held_out for token in tokens[doc_id]
    )
    total = counts.total() + len(counts) + 1
    rows = [
        (
            doc_id,
            doc_id in held_out,
            len(doc_tokens),
            sum(t in counts for t in doc_tokens),
        )
        + (sum(math.log10((counts[t] + 1) / total) for t in doc_tokens),)
        for doc_id, doc_tokens in tokens.items()
    ]
    return rows, counts.total()


def test_each_token_and_eos_is_a_target_exactly_once():
    sequences = [list(range(size)) for size in range(9)]
    windows = ContextWindows(RaggedArray.of(sequences), 99, SHAPE)
    targets = [
        ids[mask] for _, ids, mask in windows.batches(np.arange(len(windows)), 4)
    ]
    assert np.concatenate(targets).tolist() == [
        token for sequence in sequences for token in [*sequence, 99]
    ]


def test_batched_masked_scores_match_per_position_scores(network):
    classes = np.array([0, 0, 0, 1, 1, 1, 2])
    in_class_probs = np.array([0.2, 0.3, 0.5, 0.1, 0.1, 0.8, 1])
    model = SubwordModel(SHAPE, network.weights, classes, np.log(in_class_probs), "<u2")
    sequences = [np.random.default_rng(size).integers(0, 6, size) for size in range(12)]

    def expected_log10_prob(ids: np.ndarray) -> float:
        padded, total = [6, 6, 6, *ids, 6], 0.0
        for i, target in enumerate(padded[3:]):
            class_probs = next_class_probabilities(network, padded[i - i % 3 : i + 3])
            total += math.log10(class_probs[classes[target]] * in_class_probs[target])
        return total

    scores = model.log10_probabilities(
        [ids.astype("<u2").tobytes() for ids in sequences]
    )
    assert scores == pytest.approx([expected_log10_prob(ids) for ids in sequences])


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(1)
    inputs = rng.integers(0, N_IDS, (4, SHAPE.window))
    classes = rng.integers(0, 3, 12)
    mask = np.arange(12) < 10
    dense_grads, input_grads = network.gradients(inputs, classes, mask)
    embedding_grads = np.zeros((N_IDS, SHAPE.width))
    np.add.at(embedding_grads, inputs, input_grads)

    def loss(delta: np.ndarray) -> float:
        perturbed = AttentionNetwork(SHAPE, N_IDS, network.weights + delta)
        return -perturbed.class_log_probs(inputs, classes)[mask].sum()

    numerical_grads = [
        (loss(step) - loss(-step)) / 2e-6
        for step in np.eye(len(network.weights)) * 1e-6
    ]
    assert np.append(dense_grads, embedding_grads) == pytest.approx(
        numerical_grads, abs=1e-5
    )


def test_no_state_leaks_between_batches(network):
    rng = np.random.default_rng(2)
    for n_windows in (4, 4, 1, 4):
        inputs = rng.integers(0, N_IDS, (n_windows, SHAPE.window))
        classes = rng.integers(0, 3, n_windows * SHAPE.stride)
        actual, expected = (
            np.append(*net.gradients(inputs, classes, classes > 0))
            for net in (network, AttentionNetwork(SHAPE, N_IDS, network.weights))
        )
        assert actual == pytest.approx(expected)


@pytest.mark.parametrize("max_common_words", [0, 30])
def test_unigram_scores_are_exact_regardless_of_common_word_limit(
    spark, as_if_large, max_common_words
):
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, prose(1), prose(2), prose(3, 60_000)]
        )
    )
    held_out = F.expr("nullif(doc_id % 4, 1) = 0")
    docs = documents(spark, texts.values())
    ranks_path = tokenizer_file(RANKS_FILE)
    model, scores = fit_and_score(
        docs, held_out, ranks_path, max_common_words=max_common_words
    )
    expected, n_tokens = expected_base_rows(
        texts, {doc_id for doc_id in texts if doc_id % 4 == 0}
    )
    rows = scores.collect()
    assert_same_rows([row[:5] for row in rows], expected)
    assert model.counts.n_tokens == n_tokens
    assert all(-math.inf < row.score < 0 for row in rows)


def test_attention_learns_dependency_beyond_previous_token(spark):
    rng = random.Random(0)

    def make_text(phrases: tuple[str, ...]) -> str:
        return " ".join(rng.choices(phrases, k=2000))

    correct = ("cat and then mouse", "dog and then bone")
    swapped = ("cat and then bone", "dog and then mouse")
    train_df = documents(spark, [make_text(correct) for _ in range(200)])
    model, _ = fit_and_score(train_df, F.lit(False), tokenizer_file(RANKS_FILE))
    test_scores = score_documents(
        documents(spark, [make_text(correct), make_text(swapped)]), model
    )
    per_phrase = collect_by_key(
        test_scores.withColumn("score", F.col("score") / 2000), "doc_id", "score"
    )
    # A bigram model has two 50/50 choices per phrase; with the whole phrase as context there is one.
    assert per_phrase[0] > 1.5 * math.log10(0.5)
    assert per_phrase[1] < 4 * math.log10(0.5)


def test_context_disambiguates_subwords_in_same_class(spark):
    def sample_packed_ids(pairs: list[list[int]], seed: int) -> bytes:
        return np.random.default_rng(seed).choice(pairs, 3000).astype("<u2").tobytes()

    correct = [[0, 2], [1, 3]]
    swapped = [[0, 3], [1, 2]]
    rows = [(seed, sample_packed_ids(correct, seed)) for seed in range(100)]
    schedule = TrainingSchedule.for_text(0)
    corpus = schedule.assign(spark.createDataFrame(rows, "draw bigint, ids binary"))
    model = train(corpus, [b"a", b"b", b"c", b"d"], ModelConfig(n_classes=2), schedule)
    assert len(set(model.classes[:4])) == 1
    per_pair = (
        model.log10_probabilities(
            [sample_packed_ids(correct, 100), sample_packed_ids(swapped, 100)]
        )
        / 3000
    )
    # A unigram model has four 50/50 choices per pair; with context there is one.
    assert per_pair[0] > 1.5 * math.log10(0.5)
    assert per_pair[1] < 5 * math.log10(0.5)


def test_hierarchical_softmax_is_normalised_and_backpropagates_to_network(network):
    rng = np.random.default_rng(3)
    classes = np.array([0, 0, 0, 0, 1, 1, 2])
    trees = HierarchicalSoftmax.untrained(
        classes, rng.uniform(0.1, 1, N_IDS), SHAPE.hidden, np.float64
    )
    trees.weights[:] = rng.normal(0, 0.6, trees.weights.shape)
    hidden_state = np.tile(rng.uniform(0, 2, (SHAPE.hidden, 1)), N_IDS)
    probs = np.exp(trees.log_probs(hidden_state, np.arange(N_IDS)))
    assert np.bincount(classes, probs) == pytest.approx(1)

    inputs = rng.integers(0, N_IDS, (4, SHAPE.window))
    ids = np.arange(12) % N_IDS
    mask = np.arange(12) < 10
    dense_grads, _ = network.gradients(
        inputs, classes[ids], mask, lambda hidden: trees.learn(hidden, ids, mask, 0)
    )

    def loss(delta: np.ndarray) -> float:
        perturbed = AttentionNetwork(SHAPE, N_IDS, network.weights + delta)
        class_log_probs = perturbed.class_log_probs(inputs, classes[ids])
        return -(class_log_probs + trees.log_probs(perturbed.hidden, ids))[mask].sum()

    steps = np.eye(len(dense_grads), len(network.weights)) * 1e-6
    assert dense_grads == pytest.approx(
        [(loss(step) - loss(-step)) / 2e-6 for step in steps], abs=1e-5
    )


def test_job_scores_corpus_using_training_fold_counts(spark, sample_dir):
    texts = read_column_by_id(sample_dir, "documents", "text")
    expected, n_tokens = expected_base_rows(
        texts, {doc_id for doc_id in texts if zlib.crc32(b"%d" % doc_id) % 7 == 2}
    )
    rows = jobs.language_model_scores(spark, sample_dir).collect()
    assert_same_rows([(*row[:4], row.base_score) for row in rows], expected)
    assert {row.train_tokens for row in rows} == {n_tokens}
    total_score, n_subwords = np.sum(
        [(row.score, row.n_subwords) for row in rows if row.held_out], axis=0
    )
    assert 10 ** (-total_score / n_subwords) < 200


def test_scores_are_independent_of_input_partitioning(spark, monkeypatch):
    monkeypatch.setattr("atrium.llm.lm.training.SHARD_BYTES", 20_000)
    docs = documents(spark, [prose(seed, 300) for seed in range(150)])
    docs = docs.union(
        docs.where("doc_id = 1").select("*", F.explode(F.lit([0] * 50))).drop("col")
    )

    def fit_with_partitions(n_partitions: int) -> tuple[bytes, dict]:
        repartitioned_df = docs.repartition(n_partitions)
        model, scores = fit_and_score(
            repartitioned_df, F.expr("doc_id % 7 = 2"), tokenizer_file(RANKS_FILE)
        )
        return model.attention.weights.tobytes(), collect_by_key(
            scores, "doc_id", "score"
        )

    (weights, scores), *others = run_concurrently(
        spark, fit_with_partitions, [1, 4, 32]
    )
    assert others == [(weights, pytest.approx(scores, rel=1e-6))] * 2


@pytest.mark.parametrize("n_bytes", [0, 10**8, 10**14])
def test_schedule_starts_with_one_shard_and_bounds_shard_size(n_bytes):
    bounds = TrainingSchedule.for_text(n_bytes).bounds
    assert bounds[:2] == (0, 1) and min(np.diff(bounds)) >= 1 and len(bounds) < 20
    assert n_bytes / bounds[-1] <= 8 << 20


def reference_log10_probability(model: SubwordModel, ids: list[int]) -> float:
    """Score `ids` one subword at a time, conditioning on the preceding subwords in its window."""
    config = model.shape
    trees = model.trees
    params = model.network().part
    boundary_id, total = len(model.classes) - 1, 0.0
    padded = [boundary_id] * (config.overlap + 1) + ids

    def softmax(logits: np.ndarray) -> np.ndarray:
        return np.exp(logits) / np.exp(logits).sum()

    for i, target in enumerate([*ids, boundary_id]):
        context = padded[i - i % config.stride : i + config.overlap + 1]
        embedded = (
            params["embedding"][context] + params["position"][: len(context)]
        ).astype(float)
        attended = softmax(embedded @ (embedded[-1] @ params["query"])) @ embedded
        hidden = np.maximum(
            params["feed_forward"] @ np.append(embedded[-1], attended), 0
        )
        prob = softmax(params["output"] @ hidden + params["output_bias"][:, 0])[
            model.classes[target]
        ]
        for step in range(trees.offsets[target], trees.offsets[target + 1]):
            log_odds = (
                trees.prior[trees.forks[step]]
                + trees.weights[trees.forks[step]] @ hidden
            )
            prob /= 1 + math.exp(-trees.sides[step] * log_odds)
        total += math.log10(prob)
    return total


def test_trained_model_scores_match_reference_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(seed, 400) for seed in range(40)),
        prose(50).replace(" ", ""),
    ]
    model, scores = fit_and_score(
        documents(spark, texts), F.lit(False), tokenizer_file(RANKS_FILE)
    )
    ranks = {subword: rank for rank, subword in enumerate(model.subwords)}
    bpe = tiktoken.Encoding(
        "plain", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
    )
    assert model.attention.trees.weights.any()
    for doc_id, *_, score in scores.where("doc_id NOT BETWEEN 18 AND 54").collect():
        words = (texts[doc_id] or "").encode().lower().split()
        ids = [
            token_id
            for word in words
            for token_id in bpe.encode_ordinary(" " + word.decode())
        ]
        assert score == pytest.approx(
            reference_log10_probability(model.attention, ids), rel=1e-4
        )
