"""A small causal self-attention language model in NumPy, with backpropagation.

Each text is split into blocks of ``stride`` tokens. A block and its predecessor form a window, so
windows overlap by half, and each token is predicted once, in the window that ends with its block.
Positions are encoded as a learned relative position bias, which lets adjacent windows share their
keys and values.

A full-vocabulary softmax would cost a hundred times as much as the rest of the model. Instead, the
network predicts a token's frequency class, and corpus counts give its probability within that class
(Goodman, "Classes for fast maximum entropy training", 2001). The most frequent tokens each get
their own class.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import as_strided

from headcount.llm.words import Ragged, lengths_to_offsets

_TOKENS_PER_STEP = 4096
_TILE_ROWS = 256
# np.exp2 is twice as fast as np.exp.
_LOG2_E = math.log2(math.e)
# These bounds keep every exponential within the range of float32.
_MAX_SCORE = 30 * _LOG2_E
_MAX_WEIGHT = 64.0


class Weights(NamedTuple):
    """Views into the flat parameter vector that tasks exchange and the optimizer updates."""

    embeddings: np.ndarray
    queries: np.ndarray
    keys: np.ndarray
    values: np.ndarray
    distance_bias: np.ndarray
    output: np.ndarray


@dataclass(frozen=True)
class ModelShape:
    """Model dimensions.

    The ``embeddings // 2`` most frequent tokens each get their own embedding row. All other tokens
    share the remaining rows.
    """

    dimensions: int = 16
    stride: int = 16
    classes: int = 64
    embeddings: int = 2048

    def __post_init__(self):
        if self.dimensions % 2:
            raise ValueError("the number of dimensions must be even")

    @cached_property
    def _shapes(self) -> list[tuple[int, ...]]:
        projection = (self.dimensions, self.dimensions)
        embedding = (self.embeddings, self.dimensions)
        output = (self.dimensions, self.classes)
        return [
            embedding,
            projection,
            projection,
            projection,
            (2 * self.stride,),
            output,
        ]

    @cached_property
    def _bounds(self) -> list[int]:
        return lengths_to_offsets([math.prod(shape) for shape in self._shapes]).tolist()

    @cached_property
    def distances(self) -> np.ndarray:
        """Relative positions (query minus key) between a window's last block and the full window."""
        return (
            np.arange(self.stride)[:, None] + self.stride - np.arange(2 * self.stride)
        )

    @cached_property
    def embedding_cells(self) -> np.ndarray:
        """The flat index of each pair of values in the embedding table."""
        return np.arange(self.embeddings * self.dimensions // 2).reshape(
            self.embeddings, -1
        )

    def split(self, flat: np.ndarray) -> Weights:
        parts = zip(self._bounds, self._bounds[1:], self._shapes)
        return Weights(*(flat[start:end].reshape(shape) for start, end, shape in parts))

    def initial_weights(self, seed: int) -> np.ndarray:
        """Return random initial weights that predict the corpus unigram distribution."""
        flat = np.random.default_rng(seed).standard_normal(self._bounds[-1], np.float32)
        flat /= math.sqrt(self.dimensions)
        weights = self.split(flat)
        weights.output[:] = 0
        weights.distance_bias[:] = -np.log1p(np.arange(2 * self.stride))
        return flat


class _Windows(NamedTuple):
    """A batch of consecutive blocks. ``inputs`` has one extra leading block for context."""

    inputs: np.ndarray
    targets: np.ndarray
    is_real: np.ndarray
    starts_text: np.ndarray


@dataclass(frozen=True)
class Model:
    """A network's ``flat`` weights and the per-token lookup tables derived from corpus counts."""

    shape: ModelShape
    flat: np.ndarray
    start_id: int
    row_of: np.ndarray
    class_of: np.ndarray
    log_within_class: np.ndarray
    class_shares: np.ndarray

    @classmethod
    def untrained(
        cls, counts: np.ndarray, start_id: int, shape: ModelShape, seed: int = 0
    ) -> "Model":
        """Build a unigram model from token counts, with add-one smoothing."""
        probs = (counts + 1) / (counts + 1).sum()
        order = np.argsort(-probs, kind="stable")
        ranks = order.argsort()
        dedicated_rows = shape.embeddings // 2
        token_to_row = np.where(
            ranks < dedicated_rows, ranks, dedicated_rows + ranks % dedicated_rows
        )
        token_to_class = np.zeros(len(counts), np.intp)
        start = 0
        cdf = np.cumsum(probs[order])
        for class_id in range(shape.classes):
            token_to_class[order[start:]] = class_id
            assigned_mass = cdf[start - 1] if start else 0
            target_mass = assigned_mass + (1 - assigned_mass) / (
                shape.classes - class_id
            )
            start = min(len(counts), max(start + 1, np.searchsorted(cdf, target_mass)))
        class_priors = np.bincount(token_to_class, probs, shape.classes)
        log_within_class = np.log(probs / class_priors[token_to_class])
        flat = shape.initial_weights(seed)
        return cls(
            shape,
            flat,
            start_id,
            token_to_row,
            token_to_class,
            log_within_class,
            class_priors.astype(flat.dtype),
        )

    def log_chances(self, texts: Ragged) -> np.ndarray:
        """Return each token's natural log probability given the preceding tokens in its text."""
        class_log_probs = [
            _ForwardPass(self, batch).log_chances()[batch.is_real]
            for batch in self._windows(texts)
        ]
        return np.concatenate(class_log_probs) + self.log_within_class[texts.values]

    def gradients(self, texts: Ragged) -> Iterator[np.ndarray]:
        """Yield the gradient of each batch's summed loss, computed lazily at the current weights."""
        return (_ForwardPass(self, batch).gradient() for batch in self._windows(texts))

    def _windows(self, texts: Ragged) -> Iterator[_Windows]:
        stride = self.shape.stride
        block_offsets = lengths_to_offsets(-(-texts.lengths // stride))
        token_mask = np.ones((block_offsets[-1], stride), bool)
        token_mask[block_offsets[1:] - 1] = (
            np.arange(stride) <= (texts.lengths[:, None] - 1) % stride
        )
        token_mask = token_mask.ravel()
        starts_text = np.zeros(block_offsets[-1], bool)
        token_ids = np.zeros(len(token_mask), texts.values.dtype)
        token_ids[token_mask], starts_text[block_offsets[:-1]] = texts.values, True
        input_ids = np.concatenate(
            [np.zeros(stride + 1, token_ids.dtype), token_ids[:-1]]
        )
        input_ids[(block_offsets[:-1] + 1) * stride] = self.start_id
        blocks_per_step = max(1, _TOKENS_PER_STEP // stride)
        for block in range(0, len(starts_text), blocks_per_step):
            start = block * stride
            end = (block + blocks_per_step) * stride
            yield _Windows(
                self.row_of.take(input_ids[start : end + stride]),
                self.class_of.take(token_ids[start:end]),
                token_mask[start:end],
                starts_text[block : block + blocks_per_step],
            )


class Trainer:
    """An RMSProp optimizer that updates a model's weights in place."""

    def __init__(self, model: Model, rate: float, decay: float = 0.99):
        self.model = model
        self.rate = rate
        self.memory = decay
        self.squares = np.zeros_like(model.flat)
        self.steps = 0

    def learn(self, texts: Ragged) -> None:
        flat = self.model.flat
        clip_value = _MAX_WEIGHT / self.model.shape.dimensions
        for gradient in self.model.gradients(texts):
            self.steps += 1
            self.squares *= self.memory
            self.squares += np.square(gradient) + 1e-2
            effective_steps = (1 - self.memory**self.steps) / (1 - self.memory)
            gradient /= np.sqrt(self.squares)
            flat -= self.rate * math.sqrt(effective_steps) * gradient
            flat.clip(-clip_value, clip_value, out=flat)


class _ForwardPass:
    """A forward pass over a batch of windows, with activations cached for the backward pass.

    The key projection is folded into the queries and the value projection is applied after the
    weighted sum, so attention operates directly on the embeddings. Both softmax matrices are left
    unnormalised; their much smaller outputs are normalised instead.
    """

    def __init__(self, model: Model, windows: _Windows):
        self.model = model
        self.windows = windows
        shape = model.shape
        self.weights = weights = shape.split(model.flat)
        embedded = weights.embeddings.take(windows.inputs, axis=0)
        self.own = embedded[shape.stride :]
        self.context = self._overlapping(embedded)
        self.context_columns = self._overlapping(np.asfortranarray(embedded)).mT
        self.probes = self._blocks(
            self._times(self.own, weights.queries @ weights.keys.T)
        )

        scores = (self.probes * _LOG2_E) @ self.context_columns
        scores.clip(-_MAX_SCORE, _MAX_SCORE, out=scores)
        self.attention = np.exp2(scores, out=scores)
        self.attention *= np.exp(weights.distance_bias)[shape.distances] * (
            shape.distances >= 0
        )
        self.attention[windows.starts_text, :, : shape.stride] = 0
        self.scale = self._widened(1 / _row_sums(self._rows(self.attention)))
        self.mixed = self._rows(self.attention @ self.context)
        self.mixed *= self.scale

        preactivation = self._times(self.mixed, weights.values)
        preactivation += self.own
        self.hidden = np.tanh(preactivation, out=preactivation)
        logits = self._times(self.hidden, weights.output * _LOG2_E)
        self.odds = np.exp2(logits, out=logits)
        self.odds_sums = self.odds @ model.class_shares
        self.chosen = np.arange(0, logits.size, shape.classes) + windows.targets

    def log_chances(self) -> np.ndarray:
        priors = self.model.class_shares.take(self.windows.targets)
        return np.log(self.odds.take(self.chosen) * priors / self.odds_sums)

    def gradient(self) -> np.ndarray:
        """Run backpropagation. ``d_x`` is the gradient of the loss with respect to ``x``."""
        shape = self.model.shape
        weights = self.weights
        priors = self.model.class_shares
        flat_grads = np.zeros_like(self.model.flat)
        grads = shape.split(flat_grads)

        # Scaling the errors by the row factors and class priors gives the logit gradients.
        errors = self.odds
        factors = self._widened(self.windows.is_real / self.odds_sums)
        errors.reshape(-1)[self.chosen] -= self.odds_sums / priors.take(
            self.windows.targets
        )
        scaled_hidden = self.hidden * factors
        grads.output[:] = self._outer_sum(scaled_hidden, errors) * priors
        scaled_hidden *= self.hidden
        factors -= scaled_hidden
        d_preactivation = self._times(errors, (weights.output * priors).T)
        d_preactivation *= factors

        grads.values[:] = self._outer_sum(self.mixed, d_preactivation)
        d_mixed = self._times(d_preactivation, weights.values.T)
        d_mixed *= self.scale
        d_scores = self._blocks(d_mixed) @ self.context_columns
        ones = np.ones((shape.dimensions, 2 * shape.stride), flat_grads.dtype)
        d_scores -= self._blocks(self._times(d_mixed * self.mixed, ones))
        d_scores *= self.attention
        d_bias = _row_sums(d_scores.reshape(len(d_scores), -1).T)
        grads.distance_bias[:] = np.bincount(shape.distances.clip(0).ravel(), d_bias)

        d_probes = self._rows(d_scores @ self.context)
        d_query_key = self._outer_sum(self.own, d_probes)
        grads.queries[:] = d_query_key @ weights.keys
        grads.keys[:] = d_query_key.T @ weights.queries
        d_preactivation += self._times(d_probes, weights.keys @ weights.queries.T)
        d_embedded = np.zeros(
            (len(self.windows.inputs), shape.dimensions), flat_grads.dtype
        )
        d_embedded[shape.stride :] = d_preactivation
        for left, right in (
            (self.attention, self._blocks(d_mixed)),
            (d_scores, self.probes),
        ):
            d_embedded[: -shape.stride] += self._rows(
                left[:, :, : shape.stride].mT @ right
            )
            d_embedded[shape.stride :] += self._rows(
                left[:, :, shape.stride :].mT @ right
            )
        indices = shape.embedding_cells.take(self.windows.inputs, axis=0)
        np.add.at(
            _view_as_complex(grads.embeddings),
            indices.ravel(),
            _view_as_complex(d_embedded),
        )
        return flat_grads

    def _widened(self, per_token: np.ndarray) -> np.ndarray:
        return per_token.repeat(self.model.shape.dimensions).reshape(len(per_token), -1)

    def _times(self, rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        return self._rows(self._in_tiles(rows) @ np.ascontiguousarray(matrix))

    def _outer_sum(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (self._in_tiles(left).mT @ self._in_tiles(right)).sum(axis=0)

    @staticmethod
    def _in_tiles(rows: np.ndarray) -> np.ndarray:
        """Split rows into tiles, since BLAS multiplies small matrices directly but repacks tall ones."""
        return rows.reshape(-1, math.gcd(len(rows), _TILE_ROWS), rows.shape[1])

    def _blocks(self, rows: np.ndarray) -> np.ndarray:
        return rows.reshape(-1, self.model.shape.stride, rows.shape[1])

    def _overlapping(self, rows: np.ndarray) -> np.ndarray:
        """Return a zero-copy sliding window view of each block and its predecessor."""
        blocks = self._blocks(rows)
        num_blocks, stride, width = blocks.shape
        return as_strided(
            blocks, (num_blocks - 1, 2 * stride, width), blocks.strides, writeable=False
        )

    @staticmethod
    def _rows(blocks: np.ndarray) -> np.ndarray:
        return blocks.reshape(-1, blocks.shape[2])


def _row_sums(matrix: np.ndarray) -> np.ndarray:
    return matrix @ np.ones(matrix.shape[1], matrix.dtype)


def _view_as_complex(matrix: np.ndarray) -> np.ndarray:
    """Return a flat complex view of the matrix, which halves the iterations of a scatter-add."""
    return matrix.reshape(-1).view(np.result_type(matrix.dtype, np.complex64))
