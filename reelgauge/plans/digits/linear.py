"""Per-batch probabilities, loss and gradient for ten-class softmax regression on pixels.

Weights are stored as a flat vector: for each class, one weight per pixel followed by a bias.
"""

import numpy as np

from reelgauge.plans.digits.images import (
    NUM_CLASSES,
    PIXEL_MEAN,
    PIXEL_STDDEV,
    NUM_PIXELS,
    MAX_PIXEL_VALUE,
)

WEIGHT_COUNT = NUM_CLASSES * (NUM_PIXELS + 1)


def _standardise(pixels: np.ndarray) -> np.ndarray:
    values = pixels * (1 / (MAX_PIXEL_VALUE * PIXEL_STDDEV))
    values -= PIXEL_MEAN / PIXEL_STDDEV
    return values


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def probabilities(weights: np.ndarray, pixels: np.ndarray) -> np.ndarray:
    """Return the class probabilities, one row per image."""
    weight_matrix = weights.reshape(NUM_CLASSES, -1)
    # Unlike matmul, einsum gives an image identical logits regardless of its position in the batch.
    products = np.einsum("np,cp->nc", _standardise(pixels), weight_matrix[:, :-1])
    return np.exp(_log_softmax(products + weight_matrix[:, -1]))


def loss_and_gradient(
    weights: np.ndarray, pixels: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the cross-entropy loss summed over the batch, and its gradient."""
    inputs = _standardise(pixels)
    weight_matrix = weights.reshape(NUM_CLASSES, -1)
    log_probs = _log_softmax(inputs @ weight_matrix[:, :-1].T + weight_matrix[:, -1])
    one_hot = labels[:, None] == np.arange(NUM_CLASSES)
    error = np.exp(log_probs) - one_hot
    return (
        -log_probs[one_hot].sum(),
        np.column_stack([error.T @ inputs, error.sum(axis=0)]).ravel(),
    )
