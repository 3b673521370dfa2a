"""Optimisation routines for fitting small models."""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_LBFGS_HISTORY_SIZE = 10
_SUFFICIENT_DECREASE = 1e-4


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def _descent_direction(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        direction = (
            direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        )
    return direction


def minimize(
    objective: Objective, num_weights: int, penalty: float, max_steps: int = 100
) -> np.ndarray:
    """Return the weights that minimise a convex loss plus an L2 ``penalty``, using L-BFGS initialised at zero.

    ``objective`` returns the loss and its gradient.
    """

    def penalized_objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = objective(weights)
        return loss + penalty * (weights @ weights) / 2, gradient + penalty * weights

    weights, history = np.zeros(num_weights), deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = penalized_objective(weights)
    for _ in range(max_steps):
        step = _descent_direction(gradient, history)
        while (expected_decrease := -(gradient @ step)) > 1e-6 * max(loss, 1):
            next_loss, next_gradient = penalized_objective(weights + step)
            if next_loss <= loss - _SUFFICIENT_DECREASE * expected_decrease:
                break
            step = step / 2
        else:
            break
        history.append((step, next_gradient - gradient))
        weights, loss, gradient = weights + step, next_loss, next_gradient
    return weights


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit an L2-regularised logistic regression and return its weights."""

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ weights
        return np.sum(np.logaddexp(0, logits) - labels * logits), features.T @ (
            sigmoid(logits) - labels
        )

    return minimize(objective, features.shape[1], penalty)
