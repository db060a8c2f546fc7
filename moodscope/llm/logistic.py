"""Binary logistic regression on a bounded sample, with calibrated probabilities."""

from __future__ import annotations

import numpy as np


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit(features: np.ndarray, labels: np.ndarray, penalty: float = 1e-3, steps: int = 300) -> np.ndarray:
    """Weights, the intercept last, that minimise the mean log loss plus an L2 penalty.

    Accelerated gradient descent; the step follows from the largest singular
    value of the features. No rows, or labels of one kind, give an intercept alone.
    """
    x = np.hstack([features, np.ones((len(features), 1), dtype=features.dtype)])
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    weights = np.zeros(x.shape[1], dtype=x.dtype)
    weights[-1] = np.log(share / (1 - share))
    if len(np.unique(labels)) < 2:
        return weights
    probe = np.random.default_rng(0).normal(size=x.shape[1]).astype(x.dtype)
    for _ in range(10):
        probe = x.T @ (x @ (probe / np.linalg.norm(probe)))
    rate = 1 / (0.3 * np.linalg.norm(probe) / len(x) + penalty)
    ahead = weights
    for step in range(steps):
        slope = x.T @ (sigmoid(x @ ahead) - labels).astype(x.dtype) / len(x)
        slope[:-1] += penalty * ahead[:-1]
        before, weights = weights, ahead - rate * slope
        ahead = weights + step / (step + 3) * (weights - before)
    return weights


def calibrate(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn raw scores of rows the model has not seen into log odds."""
    if len(np.unique(labels)) < 2:
        return 1.0, 0.0
    scale = np.std(scores) or 1.0
    slope, offset = fit((scores / scale)[:, None], labels, penalty=1e-3, steps=500)
    return float(slope / scale), float(offset)
