"""Linear SVM classification and regression, training all folds in the same passes over the data.

Both losses are the sum of two hinges: one penalises outputs below a threshold and the other outputs
above a threshold. Gradient methods need hundreds of passes on a non-smooth loss, so the hinges are
smoothed with a progressively smaller width. Each stage warm-starts from the previous solution, and
convergence is checked on the unsmoothed objective.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

import numpy as np

from stillroom.models.blocks import RowBlock, BlockDataset
from stillroom.models.lbfgs import iterate_descent
from stillroom.models.linear import Solution
from stillroom.options import StudentOptions

log = logging.getLogger(__name__)

# Stop when the next smoothing stage would improve a model's objective by less than this fraction.
TOLERANCE = 1e-4

_INITIAL_SMOOTHING_WIDTHS = {"classification": 0.8, "regression": 0.1}
_WIDTH_DECAY_FACTOR = 4
# A stage ends when the total improvement over this many iterations is within the tolerance.
_WINDOW = 4


def _hinge_terms(target: np.ndarray, task: str, epsilon: float) -> list[tuple]:
    """Return each hinge's penalised direction (as a sign), threshold and cost per unit past it."""
    if task == "classification":
        return [(-1, 1, target), (1, -1, 1 - target)]
    return [(-1, target - epsilon, 1), (1, target + epsilon, 1)]


def fit_linear_svms(
    blocks: BlockDataset,
    held_out_folds: Sequence[int],
    task: str,
    options: StudentOptions,
) -> list[Solution]:
    """Fit one SVM per held-out fold, minimising ``0.5 * ||coef||^2 + c * loss`` on the other folds.

    The loss is the weighted hinge loss, or the epsilon-insensitive loss for regression.
    """
    folds = np.array(held_out_folds)
    shape = (len(held_out_folds), blocks.width)
    l2 = np.tile(np.append(np.full(blocks.width - 1, 1 / options.c), 0), len(folds))
    curvature = np.tile(blocks.squares(), len(folds)) + l2
    objectives = []

    def evaluate_smoothed(width: float, params: np.ndarray) -> tuple[float, np.ndarray]:
        def evaluate_block(block: RowBlock) -> np.ndarray:
            outputs = block.outputs(params.reshape(shape))
            weights = block.weights_without(folds)
            exact_loss = smooth_loss = output_grads = 0
            for sign, threshold, cost in _hinge_terms(
                block.target, task, options.epsilon
            ):
                excess = sign * (outputs - threshold)
                weight = cost * weights
                slope = (excess / width + 0.5).clip(0, 1)
                grad = weight * slope
                exact_loss += np.sum(weight * np.maximum(excess, 0), dtype=np.float64)
                smooth_loss += np.sum(
                    grad * (excess + (1 - slope) * (width / 2)), dtype=np.float64
                )
                output_grads += sign * grad
            return np.append(
                [exact_loss, smooth_loss], block.feature_sums(output_grads)
            )

        sums = blocks.total(evaluate_block, len(folds))
        penalty = l2 @ params**2 / 2
        objectives.append(sums[0] + penalty)
        return sums[1] + penalty, sums[2:] + l2 * params

    params, width, n_iterations = np.zeros(len(l2)), _INITIAL_SMOOTHING_WIDTHS[task], 0
    prev_objective, converged, tol = np.inf, False, TOLERANCE / len(folds)
    while not converged and n_iterations < options.max_iter:
        losses = []
        steps = iterate_descent(
            partial(evaluate_smoothed, width),
            np.zeros(len(l2)),
            lambda x: x / curvature,
            params,
        )
        for params, loss, gradient in steps:
            losses.append(loss)
            improvement = (
                losses[-1 - _WINDOW] - loss if len(losses) > _WINDOW else np.inf
            )
            if stage_converged := improvement <= tol * loss or not gradient.any():
                break
            if n_iterations == options.max_iter:
                break
            n_iterations += 1
        else:
            stage_converged = True
        converged = (
            stage_converged
            and prev_objective - objectives[-1] <= _WIDTH_DECAY_FACTOR * tol * loss
        )
        prev_objective, width = objectives[-1], width / _WIDTH_DECAY_FACTOR
    log.info("%d machines took %d passes", len(folds), len(objectives))
    return [
        (coef[:-1], float(coef[-1]), bool(converged)) for coef in params.reshape(shape)
    ]
