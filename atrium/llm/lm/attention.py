"""A small causal self-attention network over subword ids, with backpropagation, in NumPy.

Each position attends to itself and to earlier positions in its window. With a single head, the
key and value projections are absorbed into the query and feed-forward matrices. The network
predicts the next token's class (Goodman, 2001), and its hidden state is also used to predict the
token within that class.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import prod

import numpy as np

from atrium.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges

# Scores are clipped to this magnitude to prevent overflow in exp().
_SCORE_LIMIT = 30

_CACHE_LINE = 64

# Maps a batch's hidden states to the gradient of an additional loss with respect to them.
Head = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class ModelConfig:
    """Model dimensions. A window has ``overlap`` context tokens followed by ``stride`` targets."""

    width: int = 8
    hidden: int = 16
    n_classes: int = 16
    stride: int = 12
    overlap: int = 4

    @property
    def window(self) -> int:
        return self.overlap + self.stride

    def layout(self, vocab_size: int) -> dict[str, tuple[int, ...]]:
        """Return the shape of each named parameter, in storage order."""
        return {
            "position": (self.window, self.width),
            "query": (self.width, self.width),
            "feed_forward": (self.hidden, 2 * self.width),
            "output": (self.n_classes, self.hidden),
            "output_bias": (self.n_classes, 1),
            "embedding": (vocab_size, self.width),
        }


class ContextWindows:
    """Sliding windows over documents, in which every token is a target exactly once.

    Each document is left-padded with ``boundary_id`` so that no window spans two documents. One
    more is appended as an end-of-document token, which is predicted like any other token.
    """

    def __init__(self, ids: RaggedArray, boundary_id: int, config: ModelConfig):
        n_windows = -(-(ids.lengths + 1) // config.stride)
        doc_offsets = lengths_to_offsets(n_windows * config.stride + config.overlap + 1)
        token_starts = doc_offsets[:-1] + config.overlap + 1
        run_bounds = np.column_stack([token_starts, token_starts + ids.lengths]).ravel()
        run_lengths = np.diff(run_bounds, prepend=0, append=doc_offsets[-1])
        stream = np.full(doc_offsets[-1], boundary_id, np.int32)
        stream[np.repeat(np.arange(len(run_lengths)) % 2 == 1, run_lengths)] = (
            ids.values
        )
        window_offsets = (
            concat_ranges(np.zeros_like(n_windows), n_windows) * config.stride
        )

        self.offsets = lengths_to_offsets(n_windows)
        self._shape = config
        self._spans = np.lib.stride_tricks.sliding_window_view(
            stream, config.window + 1
        )
        self._starts = np.repeat(doc_offsets[:-1], n_windows) + window_offsets
        self._n_targets = np.repeat(ids.lengths + 1, n_windows) - window_offsets

    def __len__(self) -> int:
        return len(self._starts)

    def batches(
        self, order: np.ndarray, batch_size: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield inputs, targets and a mask of non-padding targets per ``batch_size`` windows."""
        _raise_malloc_threshold()
        config = self._shape
        all_spans = self._spans[self._starts[order]]
        prefix_masks = np.tri(config.stride + 1, config.stride, -1, bool)
        is_real = prefix_masks.take(self._n_targets[order], axis=0, mode="clip")
        for start in range(0, len(order), batch_size):
            spans = all_spans[start : start + batch_size].astype(np.intp)
            targets = spans[:, config.overlap + 1 :].ravel()
            yield spans[:, :-1].copy(), targets, is_real[
                start : start + batch_size
            ].ravel()


class _BatchBuffers:
    """Activation and gradient buffers for ``n_windows`` windows, overwritten by each batch.

    Most have one column per target, so that softmax and masking run over long rows. The last row
    of ``hidden`` is fixed at 1 to apply the output bias.
    """

    def __init__(self, config: ModelConfig, n_windows: int, dtype: np.dtype):
        def allocate(count: int, *shape: int) -> list[np.ndarray]:
            return [_aligned_zeros(shape, dtype) for _ in range(count)]

        self.n_windows = n_windows
        n_targets = n_windows * config.stride
        input_shape = (n_windows, config.window, config.width)
        self.embedded, self.d_embedded, self.d_keys = allocate(3, *input_shape)
        self.own_rows, self.rows = allocate(2, n_targets, config.width)
        self.queries, self.d_queries, self.d_context = allocate(
            3, config.width, n_targets
        )
        self.attention, self.d_scores, self.visible = allocate(
            3, config.window, n_targets
        )
        self.own_and_context = _aligned_zeros((2 * config.width, n_targets), dtype)
        self.own, self.context = np.split(self.own_and_context, 2)
        self.hidden = _aligned_zeros((config.hidden + 1, n_targets), dtype)
        self.d_hidden = _aligned_zeros((config.hidden, n_targets), dtype)
        self.odds = _aligned_zeros((config.n_classes, n_targets), dtype)
        self.scale, self.zeros = allocate(2, n_targets)
        self._columns = np.arange(n_targets)
        self.visible[:] = np.tile(
            np.tri(config.stride, config.window, config.overlap).T, n_windows
        )
        self.hidden[-1] = 1

    def by_window(self, columns: np.ndarray) -> np.ndarray:
        """Return a view with one matrix per window, holding that window's target columns."""
        return columns.reshape(len(columns), self.n_windows, -1).swapaxes(0, 1)

    def cells(self, classes: np.ndarray) -> np.ndarray:
        """Return the flat index into ``odds`` of each target's class."""
        return classes * len(classes) + self._columns


class AttentionNetwork:
    """Single-head attention network whose parameters are views of one flat ``weights`` vector."""

    def __init__(self, config: ModelConfig, vocab_size: int, weights: np.ndarray):
        self.shape, self.weights = config, weights
        layout = config.layout(vocab_size)
        params = np.split(
            weights, np.cumsum([prod(shape) for shape in layout.values()])[:-1]
        )
        self.part = {
            name: param.reshape(layout[name]) for name, param in zip(layout, params)
        }
        self._identity = np.eye(config.width, dtype=weights.dtype)
        self._ones = np.ones(
            max(config.window, config.width, config.n_classes), weights.dtype
        )
        self._batch: _BatchBuffers | None = None

    @classmethod
    def untrained(
        cls, config: ModelConfig, vocab_size: int, class_priors: np.ndarray, seed: int
    ) -> AttentionNetwork:
        """Initialize a network that predicts ``class_priors`` for any input."""
        n_params = sum(map(prod, config.layout(vocab_size).values()))
        weights = np.random.default_rng(seed).normal(0, config.width**-0.5, n_params)
        network = cls(config, vocab_size, weights.astype(np.float32))
        network.part["output"][:] = 0
        network.part["output_bias"][:, 0] = np.log(class_priors)
        return network

    def class_log_probs(self, inputs: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each target's class."""
        batch = self._forward(inputs)
        return np.log(
            batch.odds.take(batch.cells(classes)) / self._column_sums(batch.odds)
        )

    @property
    def hidden(self) -> np.ndarray:
        """The hidden states of the latest batch, one column per target."""
        return self._batch.hidden[:-1]

    def gradients(
        self,
        inputs: np.ndarray,
        classes: np.ndarray,
        is_real: np.ndarray,
        head: Head | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return gradients of the summed loss for the non-embedding weights and embedded inputs.

        The second array is overwritten by the next call.
        """
        params = self.part
        width = self.shape.width
        batch = self._forward(inputs)
        w_input = params["feed_forward"][:, :width]
        w_context = params["feed_forward"][:, width:]
        embedded = batch.embedded
        by_window = batch.by_window

        d_logits = batch.odds
        loss_mask = is_real.astype(d_logits.dtype)
        d_logits *= loss_mask / self._column_sums(d_logits)
        np.subtract.at(d_logits.ravel(), batch.cells(classes), loss_mask)
        d_output = d_logits @ batch.hidden.T
        d_hidden = np.matmul(params["output"].T, d_logits, out=batch.d_hidden)
        if head:
            d_hidden += head(self.hidden)
        d_hidden *= batch.hidden[:-1] > 0
        d_feed_forward = d_hidden @ batch.own_and_context.T

        d_context = np.matmul(w_context.T, d_hidden, out=batch.d_context)
        d_context *= batch.scale
        d_scores = batch.d_scores
        d_queries = batch.d_queries
        np.matmul(embedded, by_window(d_context), out=by_window(d_scores))
        expected_grad = self._column_sums(
            np.multiply(d_context, batch.context, out=batch.context)
        )
        d_scores -= expected_grad + _score_penalty_gradient(batch.scale)
        d_scores *= batch.attention
        np.matmul(
            embedded.swapaxes(1, 2), by_window(d_scores), out=by_window(d_queries)
        )

        # Accumulate each input's gradient as a value, as a key and, past the overlap, as the input
        # to the query projection and feed-forward layer.
        d_embedded = batch.d_embedded
        rows = batch.rows.reshape(len(inputs), -1, width)
        np.matmul(d_context.T, self._identity, out=batch.rows)
        np.matmul(by_window(batch.attention), rows, out=d_embedded)
        np.matmul(batch.own_rows, params["query"], out=batch.rows)
        d_embedded += np.matmul(by_window(d_scores), rows, out=batch.d_keys)
        np.matmul(d_hidden.T, w_input, out=batch.rows)
        batch.rows += np.matmul(
            d_queries.T, params["query"].T.copy(), out=batch.own_rows
        )
        d_embedded[:, self.shape.overlap :] += rows

        d_position = d_embedded.sum(axis=0)
        d_query = batch.own @ d_queries.T
        dense_grads = (
            d_position,
            d_query,
            d_feed_forward,
            d_output[:, :-1],
            d_output[:, -1],
        )
        return np.concatenate(dense_grads, axis=None), d_embedded

    def _forward(self, inputs: np.ndarray) -> _BatchBuffers:
        """Run the forward pass.

        ``attention`` is left unnormalized; ``scale`` normalizes the smaller ``context`` instead.
        """
        if self._batch is None or self._batch.n_windows != len(inputs):
            self._batch = _BatchBuffers(self.shape, len(inputs), self.weights.dtype)
        params = self.part
        config = self.shape
        batch = self._batch
        embedded = batch.embedded
        attention = batch.attention
        by_window = batch.by_window

        params["embedding"].take(inputs, axis=0, out=embedded, mode="clip")
        embedded += params["position"]
        batch.own_rows.reshape(len(inputs), -1, config.width)[:] = embedded[
            :, config.overlap :
        ]
        np.matmul(self._identity, batch.own_rows.T, out=batch.own)
        np.matmul(params["query"].T, batch.own, out=batch.queries)

        np.matmul(embedded, by_window(batch.queries), out=by_window(attention))
        _exp_in_place(attention)
        attention *= batch.visible
        np.matmul(
            embedded.swapaxes(1, 2), by_window(attention), out=by_window(batch.context)
        )
        batch.context *= np.reciprocal(self._column_sums(attention), out=batch.scale)

        hidden = np.matmul(
            params["feed_forward"], batch.own_and_context, out=batch.hidden[:-1]
        )
        np.maximum(hidden, batch.zeros, out=hidden)
        w_output = np.concatenate([params["output"], params["output_bias"]], axis=1)
        _exp_in_place(np.matmul(w_output, batch.hidden, out=batch.odds))
        return batch

    def _column_sums(self, values: np.ndarray) -> np.ndarray:
        return self._ones[: len(values)] @ values


class Trainer:
    """Updates a network in place, using Adam for the dense weights and SGD for the embedding.

    A token's step size scales with the inverse square root of its expected count per batch. This
    approximates Adam without storing moment estimates for the whole vocabulary.
    """

    def __init__(
        self,
        network: AttentionNetwork,
        expected_per_batch: np.ndarray,
        learning_rate: float,
    ):
        self._network = network
        self._learning_rate = learning_rate
        self._dense = network.weights[: -network.part["embedding"].size]
        self._mean, self._square = np.zeros((2, len(self._dense)), np.float32)
        step_sizes = (-3 * learning_rate / np.sqrt(1 + expected_per_batch)).astype(
            np.float32
        )
        self._id_steps = np.repeat(step_sizes[:, None], network.shape.width, axis=1)
        self._n_steps = 0

    def step(
        self, inputs: np.ndarray, classes: np.ndarray, is_real: np.ndarray, head: Head
    ) -> None:
        d_dense, d_embedded = self._network.gradients(inputs, classes, is_real, head)
        self._n_steps += 1
        self._mean += 0.1 * (d_dense - self._mean)
        self._square += 0.01 * (d_dense * d_dense - self._square)
        bias_correction = (1 - 0.99**self._n_steps) ** 0.5 / (1 - 0.9**self._n_steps)
        self._dense -= (
            self._learning_rate
            * bias_correction
            * self._mean
            / (np.sqrt(self._square) + 1e-6)
        )

        ids = inputs.ravel()
        embedding = self._network.part["embedding"]
        updates = np.clip(d_embedded, -4, 4, out=d_embedded).reshape(len(ids), -1)
        updates *= self._id_steps.take(ids, axis=0)
        # Scatter-add costs the same for complex and real values, so pack two floats per element.
        view_dtype = np.complex64 if embedding.shape[1] % 2 == 0 else np.float32
        for column, update in zip(
            embedding.view(view_dtype).T, updates.view(view_dtype).T
        ):
            np.add.at(column, ids, update)


def _score_penalty_gradient(scale: np.ndarray) -> np.ndarray:
    """Return the gradient of a penalty on attention log-normalizers beyond half the score limit.

    Clipped scores no longer affect the loss, so they could otherwise grow without bound.
    """
    log_scale = np.log(scale)
    return (
        0.1 * scale * (log_scale - log_scale.clip(-_SCORE_LIMIT / 2, _SCORE_LIMIT / 2))
    )


def _raise_malloc_threshold() -> None:
    """Allocate and free a large block so glibc stops returning each batch's memory to the OS."""
    np.empty(30 << 20, np.uint8)


def _aligned_zeros(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate cache-line-aligned zeros, so that SIMD accesses do not cross cache lines."""
    n_bytes = prod(shape) * dtype.itemsize
    buffer = np.zeros(n_bytes + _CACHE_LINE, np.uint8)
    start = -buffer.ctypes.data % _CACHE_LINE
    return buffer[start : start + n_bytes].view(dtype).reshape(shape)


def _exp_in_place(scores: np.ndarray) -> None:
    scores.clip(-_SCORE_LIMIT, _SCORE_LIMIT, out=scores)
    np.exp(scores, out=scores)
