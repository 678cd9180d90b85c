"""A small byte-level CNN: embedding, convolution, max pooling and softmax.

The architecture follows Kim, "Convolutional Neural Networks for Sentence Classification" (2014).
"""

from collections.abc import Iterable
from typing import NamedTuple, Self

import numpy as np

KERNEL_WIDTHS = (1, 2, 3, 5)
FILTERS_PER_WIDTH = 16
EMBEDDING_SIZE = 8
MAX_KERNEL_WIDTH = max(KERNEL_WIDTHS)

_LEARNING_RATE = 0.02
_MOMENTUM, _SQUARE_MOMENTUM = 0.9, 0.99


class ByteNetwork(NamedTuple):
    """Model parameters. Filters are zero-padded to :data:`MAX_KERNEL_WIDTH`; padding stays zero.

    A batch of windows is a byte array of shape ``(window_length, batch_size)``.
    """

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def random(cls, num_classes: int, rng: np.random.Generator) -> Self:
        """Create an untrained network with randomly initialized weights."""
        mask = _build_kernel_mask()
        params = (
            rng.normal(0, 1, (EMBEDDING_SIZE, 256)),
            rng.normal(0, 1, mask.shape)
            * mask
            / np.sqrt(mask.sum(axis=1, keepdims=True)),
            np.zeros((len(mask), 1)),
            rng.normal(0, 0.01, (num_classes, len(mask))),
            np.zeros((num_classes, 1)),
        )
        return cls(*(param.astype(np.float32) for param in params))

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities of shape ``(num_classes, batch_size)``."""
        patches = self._patches(windows)
        pooled = self.filters @ patches[0]
        for patch in patches[1:]:
            np.maximum(pooled, self.filters @ patch, out=pooled)
        return self._classify(pooled)[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> Self:
        """Return the gradient of the mean cross-entropy loss with respect to each parameter."""
        patches = self._patches(windows)
        batch_idx = np.arange(len(labels))
        feature_maps = self.filters @ patches
        pooled = feature_maps.max(axis=0)
        hidden, grad_logits = self._classify(pooled)
        grad_logits[labels, batch_idx] -= 1
        grad_logits /= len(labels)
        grad_pooled = (self.output.T @ grad_logits) * (hidden > 0)

        # Max pooling backpropagates the gradient only to each filter's argmax position.
        max_idx = (feature_maps == pooled).argmax(axis=0)
        grad_filters = (grad_pooled[:, None, :] @ patches[max_idx, :, batch_idx])[
            :, 0
        ] * _build_kernel_mask()
        argmax_bytes = windows[
            max_idx[:, None, :] + np.arange(MAX_KERNEL_WIDTH)[:, None], batch_idx
        ].ravel()
        kernel_weights = self.filters.reshape(
            -1, MAX_KERNEL_WIDTH, EMBEDDING_SIZE
        ).transpose(2, 0, 1)
        grad_embedding = [
            np.bincount(
                argmax_bytes,
                (weights[:, :, None] * grad_pooled[:, None, :]).ravel(),
                256,
            )
            for weights in kernel_weights
        ]
        return type(self)(
            np.array(grad_embedding),
            grad_filters,
            grad_pooled.sum(axis=1, keepdims=True),
            grad_logits @ hidden.T,
            grad_logits.sum(axis=1, keepdims=True),
        )

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """Return a zero-copy view of the byte embeddings in each position's receptive field."""
        embedded = np.stack([row.take(windows) for row in self.embedding], axis=1)
        shape = (
            len(windows) - MAX_KERNEL_WIDTH + 1,
            MAX_KERNEL_WIDTH * EMBEDDING_SIZE,
            windows.shape[1],
        )
        return np.lib.stride_tricks.as_strided(
            embedded, shape, embedded.strides, writeable=False
        )

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = self.output @ hidden + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=0))
        return hidden, exp_logits / exp_logits.sum(axis=0)


def train(
    network: ByteNetwork, batches: Iterable[tuple[np.ndarray, np.ndarray]], steps: int
) -> None:
    """Train ``network`` in place with Adam, decaying the learning rate to zero over ``steps``."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step, (windows, labels) in zip(range(1, steps + 1), batches):
        bias_correction = (1 - _SQUARE_MOMENTUM**step) ** 0.5 / (1 - _MOMENTUM**step)
        step_size = _LEARNING_RATE * (1 - (step - 1) / steps) * bias_correction
        gradients = network.gradients(windows, labels)
        for param, grad, m, v in zip(network, gradients, first_moments, second_moments):
            m += (1 - _MOMENTUM) * (grad - m)
            v += (1 - _SQUARE_MOMENTUM) * (grad**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)


def _build_kernel_mask() -> np.ndarray:
    """Return a boolean mask of the weights within each filter's kernel width."""
    widths = np.repeat(KERNEL_WIDTHS, FILTERS_PER_WIDTH)
    return (
        np.arange(MAX_KERNEL_WIDTH * EMBEDDING_SIZE) < widths[:, None] * EMBEDDING_SIZE
    )
