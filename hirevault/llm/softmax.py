"""Multinomial logistic regression: FTRL-Proximal updates and temperature calibration.

See McMahan et al., "Ad click prediction: a view from the trenches" (2013), and Guo et al., "On
calibration of modern neural networks" (2017).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

TEMPERATURES = np.geomspace(0.01, 100, 201)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer with per-coordinate learning rates and elastic-net regularization.

    The state holds two accumulators per feature and class: ``state[0]`` is the sum of adjusted
    gradients, and ``state[1]`` is the sum of squared gradients.
    """

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.005
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Compute the weights, which are exactly 0 where ``abs(state[0]) <= l1``."""
        grad_sums, sq_sums = state
        thresholded = np.clip(grad_sums, -self.l1, self.l1) - grad_sums
        return thresholded / ((self.beta + np.sqrt(sq_sums)) / self.alpha + self.l2)

    def step(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update ``state`` in place from one sparse example."""
        grad_sums, sq_sums = active_state = state.take(features, axis=1)
        weights = self.weights(active_state)
        error = np.exp(log_softmax(values @ weights))
        error[label] -= 1
        gradients = np.outer(values, error)
        new_sq_sums = sq_sums + gradients**2
        sigma = (np.sqrt(new_sq_sums) - np.sqrt(sq_sums)) / self.alpha
        state[0, features], state[1, features] = (
            grad_sums + gradients - sigma * weights,
            new_sq_sums,
        )


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Compute log-probabilities along the last axis."""
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss on held-out examples, or 1 if there are none.

    Labels are smoothed with a pseudo-count of one, so that a perfectly classified sample does not
    make the model overconfident.
    """
    if not len(labels):
        return 1.0
    smoothing = 1 / (len(labels) + 1)
    n_classes = logits.shape[1]
    targets = np.eye(n_classes)[labels] * (1 - smoothing) + smoothing / n_classes
    return float(
        max(TEMPERATURES, key=lambda t: (targets * log_softmax(logits / t)).sum())
    )
