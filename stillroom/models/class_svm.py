"""One-vs-rest SVM student for any number of classes.

Uses squared hinge loss. Plain hinge loss only learns whether a class probability exceeds 0.5, and
with soft labels over many classes often none does; squared hinge preserves their ranking. It is
also smooth, so the SVMs for all classes and calibration folds train in the same few dozen passes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any

import numpy as np
import pyarrow as pa

from stillroom.functions.hashing import seeded_fold
from stillroom.models import conditioning
from stillroom.models.base import Student, TrainingSet, build_prediction_columns
from stillroom.models.blocks import RowBlock, BlockDataset, in_blocks
from stillroom.models.kernels import Kernel, KernelFeatures
from stillroom.models.lbfgs import minimise
from stillroom.models.sparse import SparseRows, log_softmax
from stillroom.models.svm import SvmStudent, solution_to_svm
from stillroom.options import StudentOptions

TOLERANCE = 5e-4
# The solver stores 40 vectors of this length, so larger problems are solved in batches.
MAX_COEFFICIENTS_AT_ONCE = 1_000_000

# Calibration grid of margin-to-logit scale factors; adjacent values are 4% apart.
_CANDIDATE_SLOPES = 2 ** np.linspace(-3, 7, 161)


@dataclass(eq=False)
class MulticlassSvmStudent(Student):
    """One-vs-rest SVMs predicting ``softmax(slope * margins)``. The first stores the landmarks."""

    machines: list[SvmStudent]
    slope: float
    converged: bool = True
    model_type: str = "svm"
    task: str = "classification"

    @classmethod
    def from_machines(cls, table: pa.Table) -> MulticlassSvmStudent:
        """Build from the saved table, which has one row per class."""
        table = table.sort_by("class_no")
        rows = (table.slice(class_idx, 1) for class_idx in range(len(table)))
        svms = [SvmStudent.from_machine(row, "classification") for row in rows]
        return cls(svms, svms[0].curve[0])

    @property
    def n_classes(self) -> int:
        return len(self.machines)

    def margins(self, rows: SparseRows) -> np.ndarray:
        """Return margins of shape (n_rows, n_classes), evaluating the kernel only once."""
        margins = np.column_stack(
            [rows.dot(svm.coef) + svm.intercept for svm in self.machines]
        )
        kernel = self.machines[0].kernel
        landmarks = self.machines[0].landmarks
        if landmarks is None:
            return margins
        kernel_terms = np.column_stack(
            [kernel.emptiness(rows), *kernel.higher_terms(rows, landmarks)]
        )
        coef = [
            np.append(svm.emptiness_coef, svm.landmark_coef) for svm in self.machines
        ]
        return margins + kernel_terms @ np.transpose(coef)

    def predict(self, rows: SparseRows) -> dict[str, np.ndarray]:
        return build_prediction_columns(
            np.exp(log_softmax(self.slope * self.margins(rows)))
        )

    def tables(self, model_id: str, feature_ids: np.ndarray) -> dict[str, pa.Table]:
        rows = [
            replace(svm, curve=(self.slope, 0.0)).tables(model_id, feature_ids)[
                "saved_machine"
            ]
            for svm in self.machines
        ]
        class_indices = pa.array(range(self.n_classes), pa.int32())
        return {
            "class_machines": pa.concat_tables(rows).append_column(
                "class_no", class_indices
            )
        }

    def info(self) -> dict[str, Any]:
        return self.machines[0].info()

    def importances(self, n_features: int) -> np.ndarray | None:
        class_importances = [svm.importances(n_features) for svm in self.machines]
        return (
            None if class_importances[0] is None else np.mean(class_importances, axis=0)
        )


def _losses_and_gradients(
    blocks: BlockDataset, coefs: np.ndarray, holdout_folds: Sequence[int]
) -> np.ndarray:
    """Return the training loss followed by its gradient, for each held-out fold and class."""
    coef_matrix = coefs.reshape(-1, blocks.width)

    def aggregate_block(block: RowBlock) -> np.ndarray:
        margins = np.split(block.outputs(coef_matrix), len(holdout_folds))
        losses = []
        margin_grads = []
        pos_probs = block.target
        neg_probs = 1 - block.target
        for margin, weight in zip(
            margins, block.weights_without(np.array(holdout_folds))
        ):
            pos_hinge = np.maximum(1 - margin, 0)
            neg_hinge = np.maximum(1 + margin, 0)
            weighted_pos = pos_probs * pos_hinge
            weighted_neg = neg_probs * neg_hinge
            losses.append(
                (weighted_pos * pos_hinge + weighted_neg * neg_hinge) @ weight
            )
            margin_grads.append(2 * weight * (weighted_neg - weighted_pos))
        return np.column_stack(
            [np.concatenate(losses), block.feature_sums(np.vstack(margin_grads))]
        )

    return blocks.total(aggregate_block, len(coef_matrix))


def _solve_coefficients(
    blocks: BlockDataset,
    holdout_folds: Sequence[int],
    n_classes: int,
    squares: np.ndarray,
    options: StudentOptions,
) -> tuple[np.ndarray, bool]:
    """Return coefficients per held-out fold and class (intercept last) and a convergence flag."""
    shape = (len(holdout_folds), n_classes, blocks.width)
    l2 = np.broadcast_to(
        np.append(np.full(blocks.width - 1, 1 / options.c), 0), shape
    ).ravel()
    curvature = np.broadcast_to(2 * squares, shape).ravel() + l2

    def objective(coefs: np.ndarray) -> tuple[float, np.ndarray]:
        sums = _losses_and_gradients(blocks, coefs.reshape(shape), holdout_folds)
        return sums[:, 0].sum() + l2 @ coefs**2 / 2, sums[:, 1:].ravel() + l2 * coefs

    l1 = np.zeros(len(l2))
    is_large = blocks.n_rows >= conditioning.MIN_ROWS
    preconditioner = (
        conditioning.build_preconditioner(blocks, curvature, 2) if is_large else None
    )
    coefs, converged = minimise(
        objective, l1, curvature, options.max_iter, TOLERANCE, preconditioner
    )
    return coefs.reshape(shape), converged


def _find_best_slope(blocks: BlockDataset, fold_coefs: np.ndarray) -> float:
    """Return the calibration slope that minimises out-of-fold cross-entropy."""

    def aggregate_block(block: RowBlock) -> np.ndarray:
        weighted_targets = block.target * block.weight
        folds = enumerate(fold_coefs)
        margins = sum(
            block.outputs(coefs) * (block.fold_no == fold) for fold, coefs in folds
        )
        margins -= margins.max(axis=0)
        log_sum_exp = np.log(
            [np.exp(slope * margins).sum(axis=0) for slope in _CANDIDATE_SLOPES]
        )
        return log_sum_exp @ weighted_targets.sum(axis=0) - _CANDIDATE_SLOPES * np.sum(
            weighted_targets * margins
        )

    return float(_CANDIDATE_SLOPES[blocks.total(aggregate_block).argmin()])


def fit_class_svm(
    training: TrainingSet, options: StudentOptions
) -> MulticlassSvmStudent:
    """Fit one SVM per class, minimising half the squared L2 norm plus ``c`` * squared hinge loss.

    Each row counts as a positive weighted by its target probability p, and as a negative weighted
    by 1 - p. Probabilities are calibrated on held-out margins unless ``calibration_folds`` is 1.
    """
    kernel = Kernel.for_training(training, options)
    n_folds = options.calibration_folds
    features = (
        None
        if kernel.name == "linear"
        else KernelFeatures.fit(training, kernel, options)
    )
    holdout_folds = range(-1, n_folds if n_folds > 1 else 0)
    n_classes = training.n_classes
    with in_blocks(
        training, features, seeded_fold("review_id", options.seed, n_folds)
    ) as blocks:
        squares = blocks.squares()
        batch_size = max(1, MAX_COEFFICIENTS_AT_ONCE // (n_classes * len(squares)))
        batches = (
            holdout_folds[i : i + batch_size]
            for i in range(0, len(holdout_folds), batch_size)
        )
        batch_coefs, converged = zip(
            *(
                _solve_coefficients(blocks, batch, n_classes, squares, options)
                for batch in batches
            )
        )
        coefs = np.concatenate(batch_coefs)
        slope = _find_best_slope(blocks, coefs[-n_folds:])

    solutions = ((coef[:-1], float(coef[-1]), all(converged)) for coef in coefs[0])
    first, *others = (
        solution_to_svm("classification", solution, features) for solution in solutions
    )
    svms = [first, *(replace(svm, landmarks=None) for svm in others)]
    return MulticlassSvmStudent(svms, slope, all(converged))
