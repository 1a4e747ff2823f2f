"""A small convolutional classifier over byte windows, implemented in numpy.

The network consists of a byte embedding, convolution filters of several widths, global max pooling,
and a softmax layer that outputs class probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from touchline.llm.batches import run_indices_and_positions

PADDING = 256
_FORWARD_BATCH_SIZE = 32


@dataclass(frozen=True)
class NetworkConfig:
    """Architecture and training hyperparameters."""

    window_bytes: int = 128
    embedding_size: int = 8
    widths: tuple[int, ...] = (2, 3, 5)
    filters_per_width: int = 16
    steps: int = 600
    batch_windows: int = 64
    learning_rate: float = 0.02
    seed: int = 0

    @property
    def span(self) -> int:
        """The window size plus the trailing bytes the widest filter reads at its last position."""
        return self.window_bytes + max(self.widths) - 1


def split_into_windows(
    data: np.ndarray, offsets: np.ndarray, config: NetworkConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return padded windows covering the concatenated texts, and each window's text index."""
    text_idx, window_idx = run_indices_and_positions(
        -(-np.diff(offsets) // config.window_bytes)
    )
    starts = offsets[text_idx] + window_idx * config.window_bytes
    return (
        extract_padded_windows(data, starts, offsets[text_idx + 1], config.span),
        text_idx,
    )


def extract_padded_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, span: int
) -> np.ndarray:
    """Extract `span` bytes at each start offset, filling with `PADDING` from its end offset on."""
    windows = sliding_window_view(np.pad(data, (0, span)), span)[starts].astype(
        np.int16
    )
    windows[np.arange(span) >= (ends - starts)[:, None]] = PADDING
    return windows


class ByteNetwork:
    """A byte-level CNN. All filters share one weight matrix, with narrower filters zero-padded."""

    def __init__(self, config: NetworkConfig, n_classes: int):
        self.shape = config
        rng = np.random.default_rng(config.seed)
        fan_in = (
            np.repeat(config.widths, config.filters_per_width) * config.embedding_size
        )
        self._taps = np.arange(fan_in.max())[:, None] < fan_in
        initial_weights = {
            "embedding": rng.normal(size=(PADDING + 1, config.embedding_size)),
            "filters": rng.normal(size=self._taps.shape) * self._taps / np.sqrt(fan_in),
            "filter_bias": np.zeros(len(fan_in)),
            "output": rng.normal(size=(len(fan_in), n_classes)) / len(fan_in),
            "output_bias": np.zeros(n_classes),
        }
        self.weights = {
            name: value.astype(np.float32) for name, value in initial_weights.items()
        }

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Predict class probabilities for each window, in batches that fit in the CPU cache."""
        pooled = np.empty((len(windows), self._taps.shape[1]), np.float32)
        for start in range(0, len(windows), _FORWARD_BATCH_SIZE):
            batch = slice(start, start + _FORWARD_BATCH_SIZE)
            pooled[batch] = self._responses(self._patches(windows[batch])).max(axis=0)
        return self._classify(pooled)[1]

    def fit(self, windows: np.ndarray, labels: np.ndarray) -> None:
        """Train with Adam, using class-balanced sampling.

        About half of the windows are randomly truncated so the model generalizes to short texts.
        """
        config = self.shape
        rng = np.random.default_rng(self.shape.seed)
        sample_weights = 1 / np.bincount(labels)[labels]
        size = (config.steps, config.batch_windows)
        batches = rng.choice(len(labels), size, p=sample_weights / sample_weights.sum())
        exp_avg = {name: np.zeros_like(value) for name, value in self.weights.items()}
        exp_avg_sq = {
            name: np.zeros_like(value) for name, value in self.weights.items()
        }
        for step, batch in enumerate(batches, 1):
            pad_mask = np.arange(config.span) >= rng.integers(
                8, 2 * config.span, (len(batch), 1)
            )
            lr = config.learning_rate * (1 - (step - 1) / config.steps)
            lr *= (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
            gradients = self.gradients(
                np.where(pad_mask, PADDING, windows[batch]), labels[batch]
            )
            for name, gradient in gradients.items():
                exp_avg[name] += 0.1 * (gradient - exp_avg[name])
                exp_avg_sq[name] += 0.001 * (gradient**2 - exp_avg_sq[name])
                self.weights[name] -= (
                    lr * exp_avg[name] / (np.sqrt(exp_avg_sq[name]) + 1e-8)
                )

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss.

        Max pooling backpropagates only through each filter's argmax position.
        """
        patches = self._patches(windows)
        responses = self._responses(patches)
        max_idx = responses.argmax(axis=0)
        rows = np.arange(len(windows))
        features, d_logits = self._classify(responses.max(axis=0))
        d_logits[rows, labels] -= 1
        d_logits /= len(windows)
        d_pooled = d_logits @ self.weights["output"].T * (features > 0)
        byte_ids = windows[
            rows[:, None, None], max_idx[:, :, None] + np.arange(max(self.shape.widths))
        ]
        d_patches = (d_pooled[:, :, None] * self.weights["filters"].T).reshape(
            byte_ids.size, -1
        )
        d_embedding = [
            np.bincount(byte_ids.ravel(), grad, PADDING + 1) for grad in d_patches.T
        ]
        return {
            "embedding": np.stack(d_embedding, axis=1),
            "filters": np.einsum(
                "wfi,wf->if", patches[max_idx, rows[:, None]], d_pooled
            )
            * self._taps,
            "filter_bias": d_pooled.sum(axis=0),
            "output": features.T @ d_logits,
            "output_bias": d_logits.sum(axis=0),
        }

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """Extract embedding patches sized for the widest filter, indexed by position and window."""
        embedded = (
            self.weights["embedding"].take(windows, axis=0).reshape(len(windows), -1)
        )
        patches = sliding_window_view(embedded, len(self._taps), axis=1)
        return np.ascontiguousarray(
            patches[:, :: self.shape.embedding_size].swapaxes(0, 1)
        )

    def _responses(self, patches: np.ndarray) -> np.ndarray:
        flat_responses = patches.reshape(-1, len(self._taps)) @ self.weights["filters"]
        return flat_responses.reshape(*patches.shape[:2], -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.weights["filter_bias"], 0)
        logits = features @ self.weights["output"] + self.weights["output_bias"]
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)
