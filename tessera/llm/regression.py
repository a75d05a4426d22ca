"""Logistic regression on a bounded sample, fitted on the driver."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def fit_logistic(rows: np.ndarray, labels: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights that make ``labels`` (0 or 1) likeliest given ``rows``, by Newton's method."""
    weights = np.zeros(rows.shape[1])
    for _ in range(30):
        chance = sigmoid(rows @ weights)
        slope = rows.T @ (chance - labels) + ridge * weights
        curve = (rows * (chance * (1 - chance))[:, None]).T @ rows + ridge * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights
