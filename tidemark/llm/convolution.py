"""A convolutional sequence classifier: embeddings, filters of several widths, max pooling and softmax."""

from collections.abc import Iterable, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tidemark.llm.arrays import counts_to_offsets, owners, concat_ranges

PADDING = 0

_POSITIONS_PER_BATCH = 2048
_ADAM_BETAS = 0.9, 0.99


def split_into_windows(
    symbols: np.ndarray, counts: np.ndarray, stride: int, overlap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split sequences into padded windows, and return the windows with their per-sequence offsets.

    ``symbols`` has one row per position. Each window covers ``stride`` positions plus the next ``overlap``, so a filter
    is applied exactly once at every position. An empty sequence gets one window.
    """
    window_counts = np.maximum(1, -(-counts // stride))
    padded_offsets = counts_to_offsets(window_counts * stride + overlap)
    padded = np.full((padded_offsets[-1], symbols.shape[1]), PADDING, symbols.dtype)
    padded[concat_ranges(padded_offsets[:-1], counts)] = symbols
    window_starts = np.repeat(
        padded_offsets[:-1], window_counts
    ) + stride * concat_ranges(0, window_counts)
    return sliding_window_view(padded, stride + overlap, axis=0)[
        window_starts
    ], counts_to_offsets(window_counts)


class ConvNet:
    """Classifier for examples made up of consecutive windows from ``split_into_windows``.

    The input vector at each position is the sum of its symbols' embeddings. Filters are stored as the columns of one
    matrix, with narrower filters zero-padded at the end.
    """

    def __init__(
        self,
        embeddings: np.ndarray,
        widths: Sequence[int],
        filters_per_width: int,
        num_classes: int,
        rng: np.random.Generator,
    ) -> None:
        self.embeddings = embeddings.astype(np.float32)
        self.embeddings[PADDING] = 0
        self.widest = max(widths)
        fan_ins = np.repeat(widths, filters_per_width) * embeddings.shape[1]
        self.taps = np.arange(fan_ins.max())[:, None] < fan_ins
        self.filters = (
            rng.normal(size=self.taps.shape) * self.taps / np.sqrt(fan_ins)
        ).astype(np.float32)
        self.filter_bias = np.zeros(len(fan_ins), np.float32)
        self.weights = rng.normal(scale=0.01, size=(len(fan_ins), num_classes)).astype(
            np.float32
        )
        self.bias = np.zeros(num_classes, np.float32)

    def probabilities(
        self, windows: np.ndarray, offsets: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the class probabilities of each example. Without ``offsets``, each window is a separate example."""
        pooled = np.concatenate(
            [activations.max(axis=0) for activations in self._responses(windows)]
        )
        return self._classify(
            pooled if offsets is None else np.maximum.reduceat(pooled, offsets[:-1])
        )[1]

    def train(
        self,
        batches: Iterable[tuple[np.ndarray, ...]],
        steps: int,
        rate: float,
        embedding_rate: float,
    ) -> None:
        """Train with Adam on (windows, offsets, labels) batches. Only embeddings selected by max pooling are updated."""
        parameters = (
            self.embeddings,
            self.filters,
            self.filter_bias,
            self.weights,
            self.bias,
        )
        moments = [
            (np.zeros_like(parameter), np.zeros_like(parameter))
            for parameter in parameters
        ]
        beta1, beta2 = _ADAM_BETAS
        for step, batch in zip(range(1, steps + 1), batches, strict=False):
            embedding_rows, gradients = self.gradients(*batch)
            lr_scale = (
                (1 - step / (steps + 1)) * (1 - beta2**step) ** 0.5 / (1 - beta1**step)
            )
            for parameter, (exp_avg, exp_avg_sq), gradient in zip(
                parameters, moments, gradients, strict=True
            ):
                rows, lr = (
                    (embedding_rows, embedding_rate)
                    if parameter is self.embeddings
                    else (slice(None), rate)
                )
                exp_avg[rows] = beta1 * exp_avg[rows] + (1 - beta1) * gradient
                exp_avg_sq[rows] = beta2 * exp_avg_sq[rows] + (1 - beta2) * gradient**2
                parameter[rows] -= (
                    lr * lr_scale * exp_avg[rows] / (np.sqrt(exp_avg_sq[rows]) + 1e-6)
                )

    def gradients(
        self, windows: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, list]:
        """Return the embedding rows used, and the mean cross-entropy gradients for those rows and the other parameters."""
        batch_results = [
            (activations.max(axis=0), activations.argmax(axis=0))
            for activations in self._responses(windows)
        ]
        window_max, window_argmax = map(
            np.concatenate, zip(*batch_results, strict=True)
        )
        pooled = np.maximum.reduceat(window_max, offsets[:-1])
        is_max = window_max == pooled[owners(np.diff(offsets))]
        window_idx = np.maximum.reduceat(
            is_max * np.arange(len(windows))[:, None], offsets[:-1]
        )
        positions = np.take_along_axis(window_argmax, window_idx, axis=0)[
            ..., None
        ] + np.arange(self.widest)
        selected_symbols = windows[window_idx[..., None], :, positions]

        hidden, grad_logits = self._classify(pooled)
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)
        grad_pooled = (grad_logits @ self.weights.T) * (hidden > 0)
        patches = (
            self.embeddings[selected_symbols].sum(axis=3).reshape(*pooled.shape, -1)
        )
        grad_filters = np.einsum("ef,eft->tf", grad_pooled, patches) * self.taps
        grad_patches = (grad_pooled[..., None] * self.filters.T).reshape(
            -1, self.embeddings.shape[1]
        )
        rows, inverse = np.unique(selected_symbols.ravel(), return_inverse=True)
        grad_by_dim = [
            np.bincount(inverse, np.repeat(column, selected_symbols.shape[3]))
            for column in grad_patches.T
        ]
        grad_embeddings = np.column_stack(grad_by_dim) * (rows != PADDING)[:, None]
        return rows, [
            grad_embeddings,
            grad_filters,
            grad_pooled.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    def _responses(self, windows: np.ndarray) -> Iterable[np.ndarray]:
        """Yield the convolution outputs for each batch of windows, with shape (positions, windows, filters)."""
        batch_size = max(1, _POSITIONS_PER_BATCH // windows.shape[2])
        for start in range(0, len(windows), batch_size):
            symbols = windows[start : start + batch_size].transpose(1, 0, 2)
            vectors = self.embeddings.take(symbols[0], axis=0)
            for channel in symbols[1:]:
                vectors += self.embeddings.take(channel, axis=0)
            patches = sliding_window_view(
                vectors.reshape(len(vectors), -1), len(self.filters), axis=1
            )
            patches = patches[:, :: vectors.shape[2]].transpose(1, 0, 2)
            yield (patches.reshape(-1, len(self.filters)) @ self.filters).reshape(
                *patches.shape[:2], -1
            )

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0).astype(np.float64)
        logits = hidden @ self.weights + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)
