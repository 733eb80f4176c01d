"""Sparse multinomial logistic regression trained with follow-the-regularised-leader (FTRL), and temperature scaling.

The update is FTRL-Proximal with per-coordinate learning rates (McMahan et al., "Ad Click Prediction: a View from
the Trenches", KDD 2013).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class Example(NamedTuple):
    """A sparse feature vector and its class index. The indices in `features` must be unique."""

    features: np.ndarray
    values: np.ndarray
    label: int


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal trainer.

    `alpha` and `beta` set the learning rates. `l1` and `l2` are elastic net penalties, which drive most weights to 0.
    """

    alpha: float = 0.5
    beta: float = 0.05
    l1: float = 0.02
    l2: float = 0.02
    epochs: int = 2

    def fit(
        self, examples: Sequence[Example], num_features: int, num_classes: int
    ) -> np.ndarray:
        """Train on `examples` in the given order and return a (`num_features`, `num_classes`) weight matrix."""
        linear_terms = np.zeros((num_features, num_classes), dtype=np.float32)
        grad_sq_sums = np.zeros_like(linear_terms)
        for _ in range(self.epochs):
            for indices, values, label in examples:
                old_sq_sums = grad_sq_sums[indices]
                weights = self._weights(linear_terms[indices], old_sq_sums)
                error = softmax(values @ weights)
                error[label] -= 1
                gradient = np.outer(values, error)
                grad_sq_sums[indices] = new_sq_sums = old_sq_sums + gradient**2
                linear_terms[indices] += (
                    gradient
                    - (np.sqrt(new_sq_sums) - np.sqrt(old_sq_sums))
                    / self.alpha
                    * weights
                )
        return self._weights(linear_terms, grad_sq_sums)

    def _weights(
        self, linear_terms: np.ndarray, grad_sq_sums: np.ndarray
    ) -> np.ndarray:
        return (np.clip(linear_terms, -self.l1, self.l1) - linear_terms) / (
            (self.beta + np.sqrt(grad_sq_sums)) / self.alpha + self.l2
        )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes cross-entropy on held-out `logits`, or 1 if there are none.

    The targets are smoothed as if one extra example of an unknown class had been seen. Otherwise a perfectly
    classified set would drive the temperature to zero.
    """
    if not len(labels):
        return 1.0
    num_examples, num_classes = logits.shape
    targets = (num_examples * np.eye(num_classes)[labels] + 1 / num_classes) / (
        num_examples + 1
    )
    # The loss is convex in the inverse temperature, so bisect on the sign of its derivative.
    low, high = 0.01, 100.0
    for _ in range(40):
        middle = (low * high) ** 0.5
        is_overconfident = ((softmax(logits / middle) - targets) * logits).sum() > 0
        low, high = (middle, high) if is_overconfident else (low, middle)
    return high
