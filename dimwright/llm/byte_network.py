"""A small byte-level CNN classifier with multiple filter widths, max pooling and softmax."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

WINDOW_BYTES = 128
FILTER_WIDTHS = (1, 2, 3, 5)
FILTERS_PER_WIDTH = 12

_SPAN = max(FILTER_WIDTHS)
_EMBEDDING_SIZE = 8
_PADDING = 256
# Small enough for a batch's activations to fit in the CPU cache.
_WINDOWS_PER_BATCH = 16


def extract_windows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return one column of bytes per window, padded so the widest filter fits at every position."""
    position = np.arange(WINDOW_BYTES + _SPAN - 1)[:, None]
    symbols = data.take(starts + position, mode="clip").astype(np.int16)
    return np.where(position < lengths, symbols, _PADDING)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _filter_mask() -> np.ndarray:
    """Return the mask that zero-pads narrower filters in the shared weight matrix."""
    widths = np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
    return np.repeat(np.arange(_SPAN), _EMBEDDING_SIZE)[:, None] < widths


class ByteNetwork(NamedTuple):
    """Model weights: about 4,000 parameters, plus 49 per class."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def _convolve(self, windows: np.ndarray) -> np.ndarray:
        """Return activations with shape (positions, windows, filters)."""
        patches = self.embedding.take(
            sliding_window_view(windows, _SPAN, axis=0), axis=0
        )
        activations = patches.reshape(-1, len(self.filters)) @ self.filters
        return activations.reshape(WINDOW_BYTES, windows.shape[1], -1)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each window."""
        pooled = [
            self._convolve(windows[:, start : start + _WINDOWS_PER_BATCH]).max(axis=0)
            for start in range(0, windows.shape[1], _WINDOWS_PER_BATCH)
        ]
        features = np.maximum(np.concatenate(pooled) + self.filter_bias, 0)
        return _softmax(features @ self.output + self.output_bias)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss for each weight array."""
        window_idx = np.arange(len(labels))
        activations = self._convolve(windows)
        features = np.maximum(activations.max(axis=0) + self.filter_bias, 0)
        grad_logits = _softmax(features @ self.output + self.output_bias)
        grad_logits[window_idx, labels] -= 1
        grad_logits /= len(labels)
        grad_features = (grad_logits @ self.output.T) * (features > 0)
        # Max pooling backpropagates the gradient only to the argmax position.
        spans = sliding_window_view(windows, _SPAN, axis=0)
        argmax_spans = spans[activations.argmax(axis=0), window_idx[:, None]]
        patches = self.embedding[argmax_spans].reshape(*grad_features.shape, -1)
        grad_patches = (grad_features[:, :, None] * self.filters.T).reshape(
            -1, _EMBEDDING_SIZE
        )
        grad_embedding = np.stack(
            [
                np.bincount(argmax_spans.ravel(), g, _PADDING + 1)
                for g in grad_patches.T
            ],
            1,
        )
        grad_embedding[_PADDING] = 0
        return [
            grad_embedding,
            np.einsum("wfp,wf->pf", patches, grad_features) * _filter_mask(),
            grad_features.sum(axis=0),
            features.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]


def init_network(n_classes: int, rng: np.random.Generator) -> ByteNetwork:
    mask = _filter_mask()
    weights = (
        np.pad(rng.normal(size=(_PADDING, _EMBEDDING_SIZE)), ((0, 1), (0, 0))) / 2,
        rng.normal(size=mask.shape) * mask / np.sqrt(mask.sum(axis=0)),
        np.zeros(mask.shape[1]),
        rng.normal(size=(mask.shape[1], n_classes)) / 10,
        np.zeros(n_classes),
    )
    return ByteNetwork(*(array.astype(np.float32) for array in weights))


def train_network(
    data: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    *,
    steps: int,
    seed: int,
    batch_size: int = 64,
    learning_rate: float = 0.02,
) -> ByteNetwork:
    """Train with Adam on random windows of texts, given as concatenated bytes and offsets.

    Half of the windows are truncated so that the network also learns to classify short texts.
    """
    rng = np.random.default_rng(seed)
    network = init_network(labels.max() + 1, rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    text_lengths = np.diff(offsets)
    for step in range(1, steps + 1):
        text_idx = rng.integers(len(labels), size=batch_size)
        target_lengths = (
            WINDOW_BYTES * 2 ** rng.uniform(-4.5, 4.5, batch_size)
        ).astype(int)
        lengths = np.minimum(
            text_lengths[text_idx], np.minimum(target_lengths, WINDOW_BYTES)
        )
        starts = offsets[text_idx] + rng.integers(text_lengths[text_idx] - lengths + 1)
        gradients = network.gradients(
            extract_windows(data, starts, lengths), labels[text_idx]
        )
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, gradient, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network
