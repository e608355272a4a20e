"""Logistic regression on a few columns."""

from __future__ import annotations

import numpy as np


def train_logistic(rows: np.ndarray, good: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights for the measures and a constant, by Newton's method."""
    middle, width = rows.mean(0), rows.std(0) + 1e-9
    scaled = np.column_stack([(rows - middle) / width, np.ones(len(rows))])
    weights = np.zeros(scaled.shape[1])
    penalty = np.append(np.full(rows.shape[1], ridge), 1e-3)
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(scaled @ weights, -30, 30)))
        slope = scaled.T @ (good - chance) - penalty * weights
        curve = (scaled * (chance * (1 - chance))[:, None]).T @ scaled + np.diag(penalty)
        weights = weights + np.linalg.solve(curve, slope)
    return np.append(weights[:-1] / width, weights[-1] - (weights[:-1] * middle / width).sum())
