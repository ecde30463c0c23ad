"""Logistic regression for small feature sets, regularized toward prior weights."""

import numpy as np

NEWTON_STEPS = 50


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 * (1 + np.tanh(0.5 * log_odds))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray, l2_penalty: float = 1.0
) -> np.ndarray:
    """Fit MAP weights under a Gaussian prior with mean ``prior``. Empty input returns the prior weights."""
    weights = prior.astype(float)
    for _ in range(NEWTON_STEPS):
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (labels - predicted) - l2_penalty * (weights - prior)
        hessian = (
            features.T * (predicted * (1 - predicted))
        ) @ features + l2_penalty * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        # Limit the step size: a full Newton step can overshoot when probabilities are close to 0 or 1.
        weights += step / max(1.0, np.abs(step).max())
    return weights
