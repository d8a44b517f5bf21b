"""Logistic regression for training tables of bounded size."""

import numpy as np

_NEWTON_STEPS = 50


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit L2-regularized weights to ``targets`` in [0, 1] by Newton's method, with ``counts`` as sample weights."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            counts @ (np.logaddexp(0, logits) - targets * logits)
            + ridge / 2 * weights @ weights
        )

    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - targets)) + ridge * weights
        hessian = (
            features.T * (counts * predicted * (1 - predicted))
        ) @ features + ridge * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-7:
            break
    return weights
