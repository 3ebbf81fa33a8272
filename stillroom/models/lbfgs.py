"""Orthant-wise L-BFGS (OWL-QN; Andrew and Gao, 2007) for an objective aggregated by Spark."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator, Sequence

import numpy as np

_HISTORY_SIZE = 20
_STEP_SIZES = 0.4 ** np.arange(20)

SmoothObjective = Callable[[np.ndarray], tuple[float, np.ndarray]]
Preconditioner = Callable[[np.ndarray], np.ndarray]


def _quasi_newton_step(
    grad: np.ndarray,
    precondition: Preconditioner,
    history: Sequence[tuple[np.ndarray, np.ndarray]],
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the two-loop recursion.

    ``history`` holds pairs of parameter differences ``s`` and gradient differences ``y``.
    """
    alphas, scale = [], 1.0
    for s, y in reversed(history):
        alphas.append(s @ grad / (s @ y))
        grad = grad - alphas[-1] * y
    if history:
        s, y = history[-1]
        scale = s @ y / (y @ precondition(y))
    step = precondition(scale * grad)
    for (s, y), alpha in zip(history, reversed(alphas)):
        step += (alpha - y @ step / (s @ y)) * s
    return step


def iterate_descent(
    objective: SmoothObjective,
    l1: np.ndarray,
    precondition: Preconditioner,
    params: np.ndarray,
) -> Iterator[tuple[np.ndarray, float, np.ndarray]]:
    """Yield the parameters, objective value and pseudo-gradient until the line search fails.

    The first iterate is the initial ``params``.
    """
    history = deque(maxlen=_HISTORY_SIZE)
    value, grad = objective(params)
    value += l1 @ np.abs(params)
    while True:
        grad_at_zero = np.sign(grad) * np.maximum(np.abs(grad) - l1, 0)
        pseudo_grad = np.where(params == 0, grad_at_zero, grad + l1 * np.sign(params))
        yield params, value, pseudo_grad
        step = _quasi_newton_step(pseudo_grad, precondition, history)
        orthant = np.where(params == 0, -pseudo_grad, params)
        for step_size in _STEP_SIZES:
            new_params = params - step_size * step
            new_params[(l1 > 0) & (new_params * orthant <= 0)] = 0
            new_value, new_grad = objective(new_params)
            new_value += l1 @ np.abs(new_params)
            if new_value <= value + 1e-4 * pseudo_grad @ (new_params - params):
                break
        else:
            return
        grad_diff = (new_grad - grad) * (new_params != params)
        if (new_params - params) @ grad_diff > 0:
            history.append((new_params - params, grad_diff))
        params = new_params
        value = new_value
        grad = new_grad


def minimise(
    objective: SmoothObjective,
    l1: np.ndarray,
    curvature: np.ndarray,
    max_iter: int,
    tolerance: float,
    precondition: Preconditioner | None = None,
) -> tuple[np.ndarray, bool]:
    """Minimise a convex objective plus an L1 penalty; return the solution and a convergence flag.

    ``objective`` returns the value and gradient of the smooth part, and ``curvature`` approximates
    its Hessian diagonal. The search converges when every coordinate's estimated distance from its
    optimum is below ``tolerance``. ``precondition`` overrides the default diagonal preconditioner,
    which divides the gradient by ``curvature``.
    """
    iterates = iterate_descent(
        objective,
        l1,
        precondition or (lambda grad: grad / curvature),
        np.zeros(len(l1)),
    )
    for iteration, (params, _, pseudo_grad) in enumerate(iterates):
        if iteration == max_iter:
            break
        if np.abs(pseudo_grad / curvature).max() < tolerance:
            return params, True
    return params, False
