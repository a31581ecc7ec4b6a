"""Logistic regression for small models (a few dozen weights) fitted on a bounded sample."""

import numpy as np

_MAX_STEPS, _TOLERANCE = 100, 1e-7


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0.0, -log_odds))


def fit_logistic_regression(
    features: np.ndarray, penalty: float, sample_weights: np.ndarray | None = None
) -> np.ndarray:
    """Return the weights that minimize logistic loss, treating every row as a positive example.

    Pass negative examples with their features negated. ``sample_weights`` weights each row, and
    ``penalty`` is the L2 regularization strength. Uses Newton's method, halving each step until
    the loss no longer increases.
    """
    sample_weights = (
        np.ones(len(features)) if sample_weights is None else sample_weights
    )

    def loss(weights: np.ndarray) -> float:
        return (
            sample_weights @ np.logaddexp(0.0, -(features @ weights))
            + penalty * (weights @ weights) / 2
        )

    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_STEPS):
        residuals = sigmoid(-(features @ weights))
        hessian = (
            features.T * (sample_weights * residuals * (1 - residuals))
        ) @ features
        gradient = penalty * weights - features.T @ (sample_weights * residuals)
        step = np.linalg.solve(hessian + penalty * np.eye(len(weights)), gradient)
        if step @ gradient < _TOLERANCE:
            break
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return weights
