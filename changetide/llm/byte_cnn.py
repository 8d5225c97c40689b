"""A small byte-level convolutional network, trained by backpropagation and implemented in NumPy.

Bytes are embedded and convolved, and the activations are max-pooled within chunks that overlap by
half. A dense layer encodes each chunk from those maxima, which indicate the patterns present, and
from the contrast between the maxima of its two halves, which approaches zero for repetitive text.
The hidden activations are mean- and max-pooled over a document's chunks to produce one probability.

Inference and training both process a few kilobytes of chunks at a time, regardless of text length.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from changetide.llm.arrays import lengths_to_offsets, flatten_bytes

EMBEDDING = 8
FILTER_WIDTH = 4
FILTERS = 48
HIDDEN = 24
# Distance between chunk starts; each chunk spans two strides. A multiple of the filter width.
STRIDE = 64

_PADDING = 256
_CHUNKS_AT_ONCE = 256
_KINDS = (
    ascii_lowercase.encode() + bytes(range(128, 256)),
    ascii_uppercase.encode(),
    digits.encode(),
)
_KIND_SPREAD, _BYTE_SPREAD = 2.0, 0.3
# The contrast is a sum over the filters, scaled to weigh about as much as all their maxima together.
_CONTRAST_SCALE = 0.2


class _ChunkBatch(NamedTuple):
    """A batch of consecutive chunks, with the ``symbols`` of the strides they cover."""

    symbols: np.ndarray
    halves: np.ndarray
    """Two rows of stride indices: each chunk's own stride and its adjacent stride."""
    owners: np.ndarray
    """Index of the text that each chunk belongs to."""

    @property
    def texts(self) -> slice:
        return slice(self.owners[0], self.owners[-1] + 1)

    def per_text(self, combine: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce per-chunk values to one row for each text in ``texts``."""
        return combine.reduceat(
            values,
            np.searchsorted(
                self.owners, np.arange(self.owners[0], self.owners[-1] + 1)
            ),
        )


class _ChunkLayout(NamedTuple):
    """Concatenated texts, each padded to two or more whole strides, with one chunk per stride."""

    symbols: np.ndarray
    chunk_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _ChunkLayout:
        data, offsets = flatten_bytes(texts)
        chunk_bounds = lengths_to_offsets(
            np.maximum((np.diff(offsets) + FILTER_WIDTH - 1) // STRIDE + 1, 2)
        )
        symbols = np.full(chunk_bounds[-1] * STRIDE + FILTER_WIDTH, _PADDING, np.int16)
        # Left-pad each text so that the previous text's last windows do not overlap it.
        for start, end, dest_start in zip(
            offsets, offsets[1:], chunk_bounds * STRIDE + FILTER_WIDTH - 1
        ):
            symbols[dest_start : dest_start + end - start] = data[start:end]
        return cls(symbols, chunk_bounds)

    def stretches(self) -> Iterator[_ChunkBatch]:
        """Yield chunk batches in order. Each stride pairs with the next, or with the previous at the end of a text."""
        n_chunks = self.chunk_bounds[-1]
        for batch_start in range(0, n_chunks, _CHUNKS_AT_ONCE):
            chunks = np.arange(
                batch_start, min(batch_start + _CHUNKS_AT_ONCE, n_chunks)
            )
            text_indices = np.searchsorted(self.chunk_bounds, chunks, side="right") - 1
            halves = np.array(
                [
                    chunks,
                    np.where(
                        chunks + 1 < self.chunk_bounds[text_indices + 1],
                        chunks + 1,
                        chunks - 1,
                    ),
                ]
            )
            start, end = halves.min(), halves.max() + 1
            yield _ChunkBatch(
                self.symbols[start * STRIDE : end * STRIDE + FILTER_WIDTH],
                halves - start,
                text_indices,
            )


class ByteCnn(NamedTuple):
    """Model weights. Gradients and optimiser moments share the same structure."""

    embedding: np.ndarray
    filters: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def initial(cls, rng: np.random.Generator) -> ByteCnn:
        """Initialise the weights, giving bytes of the same character class similar embeddings.

        This helps the model generalise from a few examples to other words and scripts.
        """
        embedding = rng.normal(0, _KIND_SPREAD, (_PADDING + 1, EMBEDDING))
        for char_class in _KINDS:
            embedding[list(char_class)] = embedding[char_class[0]] + rng.normal(
                0, _BYTE_SPREAD, (len(char_class), EMBEDDING)
            )
        fan_in = FILTER_WIDTH * EMBEDDING
        weights = [
            embedding - embedding[list(_KINDS[0])].mean(axis=0),
            rng.normal(0, fan_in**-0.5, (fan_in, FILTERS)),
            rng.normal(0, FILTERS**-0.5, (FILTERS + 1, HIDDEN)),
            np.zeros(HIDDEN),
            np.zeros(2 * HIDDEN),
            np.zeros(1),
        ]
        return cls(*(param.astype(np.float32) for param in weights))

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict one probability per text, independent of the other texts in the batch."""
        return self._probabilities(self._summaries(_ChunkLayout.of(texts)))

    def centre_on(self, texts: pa.Array) -> None:
        """Set the dense layer's biases so that each unit starts out active for about half of these texts' chunks."""
        layout = _ChunkLayout.of(texts)
        maxima = (
            self._responses(batch).max(axis=0)[batch.halves]
            for batch in layout.stretches()
        )
        mean = (
            sum(_pool_features(*halves).sum(axis=0) for halves in maxima)
            / layout.chunk_bounds[-1]
        )
        self.dense_bias[:] = -mean @ self.dense

    def gradients(
        self, texts: pa.Array, labels: np.ndarray, sample_weights: np.ndarray
    ) -> tuple[ByteCnn, np.ndarray]:
        """Return the gradients of the weighted sum of cross-entropies, and each text's absolute error.

        The backward pass recomputes each chunk batch's activations instead of keeping them all in memory.
        """
        layout = _ChunkLayout.of(texts)
        text_features = self._summaries(layout)
        errors = self._probabilities(text_features) - labels
        d_logits = (errors * sample_weights).astype(np.float32)
        d_mean, d_max = np.split(np.outer(d_logits, self.output), 2, axis=1)
        d_mean /= np.diff(layout.chunk_bounds)[:, None]

        d_dense = d_dense_bias = byte_gradients = 0
        for batch in layout.stretches():
            activations = self._responses(batch)
            stride_max, adjacent_max = activations.max(axis=0)[batch.halves]
            pooled = _pool_features(stride_max, adjacent_max)
            hidden = self._hidden(pooled)

            # Split the max-pool gradient among tied chunks, only in the first batch that reaches the text's maximum.
            max_mask = (hidden == text_features[batch.owners, HIDDEN:]).astype(
                np.float32
            )
            tie_counts = batch.per_text(np.add, max_mask)
            tie_weights = (
                max_mask / np.maximum(tie_counts, 1)[batch.owners - batch.owners[0]]
            )
            d_hidden = (d_mean[batch.owners] + tie_weights * d_max[batch.owners]) * (
                hidden > 0
            )
            d_max[batch.texts] *= tie_counts == 0

            d_dense += pooled.T @ d_hidden
            d_dense_bias += d_hidden.sum(axis=0)
            byte_gradients += _accumulate_byte_gradients(
                batch,
                activations.argmax(axis=0),
                np.sign(stride_max - adjacent_max),
                d_hidden @ self.dense.T,
            )

        gradients = ByteCnn(
            embedding=np.einsum(
                "psf,pef->se",
                byte_gradients,
                self.filters.reshape(FILTER_WIDTH, EMBEDDING, FILTERS),
            ),
            filters=(self.embedding.T @ byte_gradients).reshape(self.filters.shape),
            dense=d_dense,
            dense_bias=d_dense_bias,
            output=text_features.T @ d_logits,
            output_bias=d_logits.sum(keepdims=True),
        )
        return gradients, np.abs(errors)

    def _summaries(self, layout: _ChunkLayout) -> np.ndarray:
        """Return each text's mean-pooled hidden activations, followed by its max-pooled ones."""
        counts = np.diff(layout.chunk_bounds)
        sums, maxima = np.zeros((2, len(counts), HIDDEN))
        for batch in layout.stretches():
            hidden = self._hidden(
                _pool_features(*self._responses(batch).max(axis=0)[batch.halves])
            )
            sums[batch.texts] += batch.per_text(np.add, hidden)
            maxima[batch.texts] = np.maximum(
                maxima[batch.texts], batch.per_text(np.maximum, hidden)
            )
        return np.hstack([sums / counts[:, None], maxima])

    def _responses(self, batch: _ChunkBatch) -> np.ndarray:
        """Return the convolution activations, indexed by (position in stride, stride, filter)."""
        embedded = self.embedding.take(batch.symbols[:-1], axis=0)
        windows = np.lib.stride_tricks.sliding_window_view(
            embedded.ravel(), len(self.filters)
        )[::EMBEDDING]
        return (
            windows.reshape(-1, STRIDE, len(self.filters)).swapaxes(0, 1) @ self.filters
        )

    def _hidden(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled @ self.dense + self.dense_bias, 0)

    def _probabilities(self, text_features: np.ndarray) -> np.ndarray:
        return _sigmoid(text_features @ self.output + self.output_bias)


# Adam learning rates, roughly proportional to the scale of each parameter.
LEARNING_RATES = ByteCnn(
    embedding=0.05,
    filters=0.005,
    dense=0.004,
    dense_bias=0.01,
    output=0.03,
    output_bias=0.03,
)


def train(
    texts: pa.Array, labels: np.ndarray, steps: int, batch_size: int = 16, seed: int = 0
) -> ByteCnn:
    """Train with Adam. Unless both classes are present, the model always predicts the smoothed label mean.

    Importance sampling favours texts whose latest error is high, and shorter texts because they are
    cheaper. Gradients are weighted by inverse sampling probability, so the scores remain probabilities.
    """
    rng = np.random.default_rng(seed)
    model = ByteCnn.initial(rng)
    model.output_bias[:] = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    if len(set(labels.tolist())) < 2:
        return model

    model.centre_on(texts.take(rng.choice(len(labels), 4 * batch_size)))
    length_weights = (np.diff(flatten_bytes(texts)[1]) + 16 * STRIDE) ** -0.5
    errors = np.abs(labels - labels.mean())
    first_moments, second_moments = (
        [np.zeros_like(param) for param in model] for _ in range(2)
    )
    for step in range(1, steps + 1):
        sampling_probs = (errors + 0.02) * length_weights
        sampling_probs /= sampling_probs.sum()
        batch = rng.choice(len(labels), batch_size, p=sampling_probs)
        sample_weights = 1 / (sampling_probs[batch] * len(labels) * batch_size)
        gradients, errors[batch] = model.gradients(
            texts.take(batch), labels[batch], sample_weights
        )
        lr_scale = (
            min(1, 2 * (1 - step / steps)) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        )
        for param, gradient, m, v, lr in zip(
            model, gradients, first_moments, second_moments, LEARNING_RATES
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            param -= lr * lr_scale * m / (np.sqrt(v) + 1e-6)
    return model


def _pool_features(stride_max: np.ndarray, adjacent_max: np.ndarray) -> np.ndarray:
    """Build the dense layer's input from the per-filter maxima of each chunk's two halves."""
    return np.column_stack(
        [
            np.maximum(stride_max, adjacent_max),
            np.abs(stride_max - adjacent_max).sum(axis=1) * _CONTRAST_SCALE,
        ]
    )


def _accumulate_byte_gradients(
    batch: _ChunkBatch,
    max_positions: np.ndarray,
    diff_sign: np.ndarray,
    d_pooled: np.ndarray,
) -> np.ndarray:
    """Sum gradients by (offset in window, byte, filter). Only the window at each argmax position contributes."""
    d_maxima, d_contrast = np.split(d_pooled, [FILTERS], axis=1)
    d_stride_max = (
        d_maxima * (diff_sign >= 0) + d_contrast * diff_sign * _CONTRAST_SCALE
    )
    d_activations = np.zeros(max_positions.shape, d_stride_max.dtype)
    d_activations[batch.halves[0]] = d_stride_max
    np.add.at(d_activations, batch.halves[1], d_maxima - d_stride_max)

    window_offsets = np.arange(FILTER_WIDTH)[:, None, None]
    windows = batch.symbols[
        max_positions + np.arange(len(max_positions))[:, None] * STRIDE + window_offsets
    ]
    flat_indices = (window_offsets * (_PADDING + 1) + windows) * FILTERS + np.arange(
        FILTERS
    )
    byte_gradients = np.bincount(
        flat_indices.ravel(),
        np.tile(d_activations.ravel(), FILTER_WIDTH),
        FILTER_WIDTH * (_PADDING + 1) * FILTERS,
    )
    return byte_gradients.reshape(FILTER_WIDTH, _PADDING + 1, FILTERS).astype(
        np.float32
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
