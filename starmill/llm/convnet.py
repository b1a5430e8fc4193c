"""A small byte-level convolutional network, with training and inference in NumPy.

The bytes of a fixed-length window are embedded, convolved with filters of several widths and
max-pooled. A softmax layer turns the pooled features into class probabilities (Kim, 2014).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from starmill.llm.buffers import flatten_bytes, sizes_to_offsets, concatenate_ranges

PADDING_ID = 256
WINDOWS_PER_BATCH = 32


@dataclass(frozen=True)
class ConvNetConfig:
    """Network architecture and training hyperparameters."""

    window_bytes: int = 128
    widths: tuple[int, ...] = (1, 2, 3, 5)
    filters_per_width: int = 16
    embedding_size: int = 8
    steps: int = 600
    batch_size: int = 64
    learning_rate: float = 0.02
    seed: int = 0


class ByteWindows:
    """Fixed-length sliding windows over texts, overlapping so that filters cover every position.

    The last window is aligned to the end of the text. A short or empty text is one padded window.
    """

    def __init__(self, texts: pa.Array, design: ConvNetConfig):
        data, offsets = flatten_bytes(texts)
        self._length = length = design.window_bytes
        stride = length - max(design.widths) + 1
        max_starts = np.maximum(np.diff(offsets) - length, 0)
        self.counts = 1 - (-max_starts // stride)
        self.firsts = sizes_to_offsets(self.counts)[:-1]
        rows = np.repeat(np.arange(len(texts)), self.counts)
        self._starts = offsets[rows] + np.minimum(
            concatenate_ranges(0, self.counts) * stride, max_starts[rows]
        )
        self._sizes = np.minimum(np.diff(offsets), length)[rows]
        self._all_windows = sliding_window_view(np.pad(data, (0, length)), length)

    def take(
        self, indices: np.ndarray | slice, max_lengths: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the selected windows as padded byte rows, truncated to ``max_lengths`` if set."""
        sizes = (
            self._sizes[indices]
            if max_lengths is None
            else np.minimum(self._sizes[indices], max_lengths)
        )
        valid_mask = np.arange(self._length) < sizes[:, None]
        return np.where(
            valid_mask, self._all_windows[self._starts[indices]], np.int16(PADDING_ID)
        )

    def batches(self) -> Iterator[np.ndarray]:
        """Yield all windows in batches that fit in the CPU cache."""
        for start in range(0, len(self._starts), WINDOWS_PER_BATCH):
            yield self.take(slice(start, start + WINDOWS_PER_BATCH))

    def mean_per_text(self, values: np.ndarray) -> np.ndarray:
        """Average the per-window rows of ``values`` into one row per text."""
        return (
            np.add.reduceat(values, self.firsts, dtype=np.float64)
            / self.counts[:, None]
        )


class ByteConvNet:
    """Classifies windows. ``fit`` labels each window with the class of its text."""

    def __init__(self, n_classes: int, design: ConvNetConfig):
        self.design = design
        rng = np.random.default_rng(design.seed)
        widths = np.repeat(design.widths, design.filters_per_width)
        patch_size = max(design.widths) * design.embedding_size
        # All filters are columns of one matrix, with narrower filters zero-padded at the end.
        self._in_filter = (
            np.arange(patch_size)[:, None] < widths * design.embedding_size
        )
        filters = rng.normal(size=self._in_filter.shape) * self._in_filter
        self._weights = [
            weights.astype(np.float32)
            for weights in (
                rng.normal(scale=0.5, size=(PADDING_ID + 1, design.embedding_size)),
                filters / np.sqrt(self._in_filter.sum(axis=0)),
                np.zeros(len(widths)),
                rng.normal(scale=0.05, size=(len(widths), n_classes)),
                np.zeros(n_classes),
            )
        ]

    def probabilities(self, windows: ByteWindows) -> np.ndarray:
        """Return the class probabilities for each window."""
        pooled = [self._convolve(batch)[1].max(axis=0) for batch in windows.batches()]
        return self._classify(np.concatenate(pooled))[1]

    def fit(
        self, windows: ByteWindows, labels: np.ndarray, truncation_prob: float = 0
    ) -> None:
        """Minimize cross-entropy with Adam. Random truncation helps generalize to short texts."""
        design = self.design
        rng = np.random.default_rng(self.design.seed)
        first_moments = [np.zeros_like(weights) for weights in self._weights]
        second_moments = [np.zeros_like(weights) for weights in self._weights]
        for step in range(1, design.steps + 1):
            text_indices = rng.integers(len(labels), size=design.batch_size)
            max_lengths = rng.integers(
                max(design.widths), design.window_bytes // 2, len(text_indices)
            )
            max_lengths[rng.random(len(text_indices)) >= truncation_prob] = (
                design.window_bytes
            )
            window_indices = windows.firsts[text_indices] + rng.integers(
                windows.counts[text_indices]
            )
            gradients = self.gradients(
                windows.take(window_indices, max_lengths), labels[text_indices]
            )
            learning_rate = design.learning_rate * min(
                1, 2 * (1 - (step - 1) / design.steps)
            )
            for weights, gradient, m, v in zip(
                self._weights, gradients, first_moments, second_moments
            ):
                m += 0.1 * (gradient - m)
                v += 0.01 * (gradient**2 - v)
                scale = np.sqrt(v / (1 - 0.99**step)) + 1e-6
                weights -= learning_rate * m / (1 - 0.9**step) / scale

    def gradients(self, batch: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradient of the batch's mean cross-entropy for each weight array."""
        embedding, filters, _, output_weights, _ = self._weights
        patches, feature_maps = self._convolve(batch)
        max_positions = feature_maps.argmax(axis=0)
        rows = np.arange(len(batch))[:, None]
        hidden, grad_logits = self._classify(feature_maps.max(axis=0))
        grad_logits[rows[:, 0], labels] -= 1
        grad_logits /= len(batch)

        # Max pooling propagates the gradient only to each filter's argmax position.
        grad_pooled = grad_logits @ output_weights.T * (hidden > 0)
        grad_filters = (
            np.einsum("wfi,wf->if", patches[max_positions, rows], grad_pooled)
            * self._in_filter
        )
        patch_bytes = self._padded(batch)[
            rows[..., None],
            max_positions[..., None] + np.arange(max(self.design.widths)),
        ]
        grad_per_byte = (grad_pooled[..., None] * filters.T).reshape(
            -1, embedding.shape[1]
        )
        grad_embedding = np.column_stack(
            [
                np.bincount(patch_bytes.ravel(), column, len(embedding))
                for column in grad_per_byte.T
            ]
        )
        return [
            grad_embedding,
            grad_filters,
            grad_pooled.sum(0),
            hidden.T @ grad_logits,
            grad_logits.sum(0),
        ]

    def _padded(self, batch: np.ndarray) -> np.ndarray:
        padding = np.full(
            (len(batch), max(self.design.widths) - 1), PADDING_ID, dtype=batch.dtype
        )
        return np.concatenate([batch, padding], axis=1)

    def _convolve(self, batch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input patches and feature maps, both indexed by position and window."""
        embedding, filters = self._weights[:2]
        embedded = embedding.take(self._padded(batch), axis=0).reshape(len(batch), -1)
        patches = sliding_window_view(embedded, len(filters), axis=1)[
            :, :: embedding.shape[1]
        ]
        patches = np.ascontiguousarray(patches.swapaxes(0, 1))
        return patches, patches @ filters

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        _, _, filter_bias, output_weights, output_bias = self._weights
        hidden = np.maximum(pooled + filter_bias, 0)
        logits = hidden @ output_weights + output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)
