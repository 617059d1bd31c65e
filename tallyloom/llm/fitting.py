"""Optimisation routines for fitting small models on a bounded sample."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

from tallyloom.llm.arrays import sigmoid

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_HISTORY_SIZE = 6
_SUFFICIENT_DECREASE = 1e-4
_CONVERGENCE_TOLERANCE = 1e-5


def minimise(objective: Objective, x0: np.ndarray, max_steps: int = 100) -> np.ndarray:
    """Minimise a smooth convex function with L-BFGS. ``objective`` returns (value, gradient)."""
    x, (value, gradient) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY_SIZE)
    for _ in range(max_steps):
        direction = -_apply_inverse_hessian(history, gradient)
        for step_size in 0.5 ** np.arange(30):
            next_value, next_gradient = objective(x + step_size * direction)
            if next_value <= value + _SUFFICIENT_DECREASE * step_size * (
                gradient @ direction
            ):
                break
        else:
            return x
        step = step_size * direction
        grad_diff = next_gradient - gradient
        if value - next_value <= _CONVERGENCE_TOLERANCE * abs(value):
            return x + step
        if step @ grad_diff > 0:
            history.append((step, grad_diff))
        x = x + step
        value = next_value
        gradient = next_gradient
    return x


def cross_entropy(
    logits: np.ndarray, targets: np.ndarray, weights: np.ndarray | float = 1.0
) -> tuple[float, np.ndarray]:
    """Return the total logistic loss for target probabilities and its gradient w.r.t. the logits."""
    losses = np.logaddexp(0, logits) - targets * logits
    return float(np.sum(weights * losses)), weights * (sigmoid(logits) - targets)


def _apply_inverse_hessian(history: deque, gradient: np.ndarray) -> np.ndarray:
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    result, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ result / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        result += (alpha - grad_diff @ result / (step @ grad_diff)) * step
    return result
