"""Logistic regression on a bounded sample."""

from __future__ import annotations

import numpy as np

_MAX_ITERATIONS = 100
_TOLERANCE = 1e-4


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(log_odds / 2))


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    penalty: float | np.ndarray,
    prior: np.ndarray | None = None,
) -> np.ndarray:
    """Fit weights that minimize log loss with an L2 ``penalty`` toward ``prior`` (default zero)."""
    n_features = features.shape[1]
    prior = np.zeros(n_features) if prior is None else np.asarray(prior, float)
    penalty = np.broadcast_to(penalty, n_features)

    def compute_loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        return (np.logaddexp(0, log_odds) - labels * log_odds).sum() + penalty @ (
            weights - prior
        ) ** 2 / 2

    weights, loss = prior, compute_loss(prior)
    for _ in range(_MAX_ITERATIONS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (probs - labels) + penalty * (weights - prior)
        scaled = features * np.sqrt(probs * (1 - probs))[:, None]
        step = np.linalg.solve(scaled.T @ scaled + np.diag(penalty), gradient)
        if gradient @ step < _TOLERANCE:
            break
        while (new_loss := compute_loss(weights - step)) > loss:
            step /= 2
        weights, loss = weights - step, new_loss
    return weights
