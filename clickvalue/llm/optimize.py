"""An optimiser for the smooth, convex loss functions of small models fitted on samples."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_HISTORY_SIZE = 10
_SUFFICIENT_DECREASE = 1e-4


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def minimize(
    objective: Objective,
    initial_point: np.ndarray,
    max_steps: int = 100,
    tolerance: float = 1e-7,
) -> np.ndarray:
    """Minimise ``objective`` using L-BFGS with a backtracking line search.

    ``objective`` must return the loss and its gradient at a given point.
    """
    point = np.asarray(initial_point, float)
    loss, gradient = objective(point)
    history = deque(maxlen=_HISTORY_SIZE)
    for _ in range(max_steps):
        step = -_lbfgs_direction(gradient, history)
        for _ in range(40):
            new_loss, new_gradient = objective(point + step)
            if new_loss <= loss + _SUFFICIENT_DECREASE * (gradient @ step):
                break
            step = step / 2
        else:
            return point
        point = point + step
        if loss - new_loss <= tolerance * abs(loss):
            break
        if step @ (grad_delta := new_gradient - gradient) > 0:
            history.append((step, grad_delta))
        loss, gradient = new_loss, new_gradient
    return point


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = gradient, []
    for step, grad_delta in reversed(history):
        alphas.append((step @ direction) / (step @ grad_delta))
        direction = direction - alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction = direction * (step @ grad_delta) / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction = (
            direction + (alpha - (grad_delta @ direction) / (step @ grad_delta)) * step
        )
    return direction
