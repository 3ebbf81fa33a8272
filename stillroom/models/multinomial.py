"""Multinomial logistic regression student, with one row of coefficients per class.

Spark ML accepts only hard labels, so every row would have to be duplicated per class, and it spends
hundreds of passes on rare terms. Here tasks aggregate the loss and gradient directly against the
soft labels, and the fit converges in a few dozen passes.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa

from stillroom.models import conditioning
from stillroom.models.base import Student, TrainingSet, build_prediction_columns
from stillroom.models.blocks import RowBlock, BlockDataset, in_blocks
from stillroom.models.lbfgs import Preconditioner, minimise
from stillroom.models.linear import get_l1_ratio
from stillroom.models.sparse import SparseRows, to_arrow_column, to_matrix, log_softmax
from stillroom.options import StudentOptions

# At this tolerance, probabilities match the exact optimum's to about five decimal places.
TOLERANCE = 5e-5


@dataclass(eq=False)
class MultinomialStudent(Student):
    """A softmax regression model, with ``coef`` of shape (n_classes, n_features)."""

    coef: np.ndarray
    intercepts: np.ndarray
    converged: bool = True
    model_type: str = "linear"
    task: str = "classification"

    @classmethod
    def from_weights(
        cls, weights: pa.Table, positions: np.ndarray
    ) -> MultinomialStudent:
        """Build from the saved table and each row's feature vector position (-1 for intercepts)."""
        params = to_matrix(weights["coef"])[np.argsort(positions)].T
        return cls(params[:, 1:], params[:, 0])

    @property
    def n_classes(self) -> int:
        return len(self.intercepts)

    def log_probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return log probabilities of shape (n_rows, n_classes)."""
        logits = (
            np.column_stack([rows.dot(coef) for coef in self.coef]) + self.intercepts
        )
        return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)

    def predict(self, rows: SparseRows) -> dict[str, np.ndarray]:
        return build_prediction_columns(np.exp(self.log_probabilities(rows)))

    def tables(self, model_id: str, feature_ids: np.ndarray) -> dict[str, pa.Table]:
        weights = {
            "feature_id": pa.array([None, *feature_ids], pa.int64()),
            "coef": to_arrow_column(np.vstack([self.intercepts, self.coef.T])),
        }
        return {"class_weights": pa.table(weights)}

    def info(self) -> dict[str, Any]:
        return {"n_coefficients": int(np.count_nonzero(self.coef))}

    def importances(self, n_features: int) -> np.ndarray:
        return np.abs(self.coef).mean(axis=0)


def _params_to_student(
    params: np.ndarray, n_classes: int, converged: bool = True
) -> MultinomialStudent:
    class_params = params.reshape(n_classes, -1)
    return MultinomialStudent(class_params[:, :-1], class_params[:, -1], converged)


def _loss_and_gradient(
    blocks: BlockDataset, params: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute the weighted cross-entropy over all rows, and its gradient."""
    coefs = params.reshape(-1, blocks.width)

    def aggregate_block(block: RowBlock) -> np.ndarray:
        log_probs = log_softmax(block.outputs(coefs).T).T
        weighted_targets = block.target * block.weight
        residuals = np.exp(log_probs) * weighted_targets.sum(axis=0) - weighted_targets
        return np.append(
            -np.sum(weighted_targets * log_probs), block.feature_sums(residuals)
        )

    sums = blocks.total(aggregate_block, len(coefs))
    return sums[0], sums[1:]


def _build_centred_preconditioner(
    blocks: BlockDataset, curvature: np.ndarray, variance: float
) -> Preconditioner:
    """Build a class-centred preconditioner, as a shift in all classes affects only the penalty."""
    precondition = conditioning.build_preconditioner(blocks, curvature, variance)

    def centre(values: np.ndarray) -> np.ndarray:
        by_class = values.reshape(-1, blocks.width)
        return (by_class - by_class.mean(axis=0)).ravel()

    return lambda grad: centre(precondition(centre(grad)))


def fit_multinomial(
    training: TrainingSet, options: StudentOptions
) -> MultinomialStudent:
    """Minimise the penalty plus ``c`` times the weighted cross-entropy against the soft labels."""
    strength = 0.0 if options.penalty == "none" else 1 / options.c
    reg_weights = np.tile(
        np.append(np.full(training.n_features, strength), 0), training.n_classes
    )
    l1 = reg_weights * get_l1_ratio(options)
    l2 = reg_weights * (1 - get_l1_ratio(options))
    class_variances = training.mean_target * (1 - training.mean_target)
    with in_blocks(training) as blocks:
        curvature = np.maximum(
            np.outer(class_variances, blocks.squares()).ravel() + l2, 1e-9
        )

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            loss, grad = _loss_and_gradient(blocks, params)
            return loss + l2 @ params**2 / 2, grad + l2 * params

        precondition = None
        if (
            training.n_rows >= conditioning.MIN_ROWS
            and class_variances.all()
            and not l1.any()
        ):
            precondition = _build_centred_preconditioner(
                blocks, curvature, class_variances.mean()
            )
        params, converged = minimise(
            objective, l1, curvature, options.max_iter, TOLERANCE, precondition
        )
    return _params_to_student(params, training.n_classes, converged)
