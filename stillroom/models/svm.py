"""Support vector classifiers and regressors with linear, RBF, polynomial or sigmoid kernels."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stillroom.functions.hashing import seeded_fold
from stillroom.functions.sql import to_columns
from stillroom.models.base import Student, TrainingSet, build_prediction_columns
from stillroom.models.blocks import in_blocks
from stillroom.models.hinge import fit_linear_svms
from stillroom.models.kernels import Kernel, KernelFeatures
from stillroom.models.linear import Solution
from stillroom.models.sparse import SparseRows, map_features, sigmoid
from stillroom.operators.frame import expand_soft_labels
from stillroom.options import StudentOptions

_MIN_PLATT_SLOPE = 1e-3


@dataclass(eq=False)
class SvmStudent(Student):
    """An SVM with linear coefficients, plus one per landmark for higher-order kernel terms.

    ``curve`` holds the Platt scaling slope and offset that map a classifier's margin to log odds.
    """

    task: str
    coef: np.ndarray
    intercept: float
    kernel: Kernel = Kernel()
    emptiness_coef: float = 0.0
    landmarks: SparseRows | None = None
    landmark_coef: np.ndarray = field(default_factory=lambda: np.zeros(0))
    curve: tuple[float, float] = (1.0, 0.0)
    kernel_error: float = 0.0
    converged: bool = True
    model_type: str = "svm"

    @classmethod
    def from_machine(cls, model_table: pa.Table, task: str) -> SvmStudent:
        """Load a model from its saved single-row table."""
        [record] = model_table.to_pylist()
        indices = pa.array(record["landmark_positions"], pa.list_(pa.int64()))
        values = pa.array(record["landmark_values"], pa.list_(pa.float64()))
        return cls(
            task=task,
            coef=np.array(record["coef"]),
            intercept=record["intercept"],
            kernel=Kernel(**record["kernel"]),
            emptiness_coef=record["emptiness_coef"],
            landmarks=(
                SparseRows(indices, values, len(record["coef"]))
                if len(values)
                else None
            ),
            landmark_coef=np.array(record["landmark_coef"]),
            curve=tuple(record["curve"]),
            kernel_error=record.get("kernel_error", 0.0),
        )

    def similarities(self, rows: SparseRows) -> list[np.ndarray]:
        """Return the higher-order kernel terms for each row, as one array per landmark."""
        return (
            list(self.kernel.higher_terms(rows, self.landmarks))
            if self.landmarks
            else []
        )

    def raw_scores(
        self, rows: SparseRows, similarities: list[np.ndarray]
    ) -> np.ndarray:
        """Evaluate the decision function using precomputed ``similarities``."""
        scores = rows.dot(self.coef) + self.intercept
        scores += self.emptiness_coef * self.kernel.emptiness(rows)
        return scores + sum(
            coef * column for coef, column in zip(self.landmark_coef, similarities)
        )

    def predict(self, rows: SparseRows) -> dict[str, np.ndarray]:
        scores = self.raw_scores(rows, self.similarities(rows))
        if self.task == "regression":
            return {**build_prediction_columns(scores.clip(0, 1)), "raw_score": scores}
        return {
            "raw_score": scores,
            "prob_1": sigmoid(self.curve[0] * scores + self.curve[1]),
            "student_class": (scores > 0).astype(np.int32),
        }

    def tables(self, model_id: str, feature_ids: np.ndarray) -> dict[str, pa.Table]:
        indices, values = [], []
        if self.landmarks is not None:
            indices = np.split(self.landmarks.feature, self.landmarks.row_bounds[1:-1])
            values = np.split(self.landmarks.value, self.landmarks.row_bounds[1:-1])
        columns = {
            "model_id": [model_id],
            "kernel": [asdict(self.kernel)],
            "coef": [self.coef],
            "intercept": [self.intercept],
            "emptiness_coef": [self.emptiness_coef],
            "landmark_positions": pa.array([indices], pa.list_(pa.list_(pa.int64()))),
            "landmark_values": pa.array([values], pa.list_(pa.list_(pa.float64()))),
            "landmark_coef": [self.landmark_coef],
            "curve": [list(self.curve)],
            "kernel_error": [self.kernel_error],
        }
        return {"saved_machine": pa.table(columns)}

    def info(self) -> dict[str, Any]:
        approximation = {
            "n_landmarks": len(self.landmark_coef),
            "kernel_error": self.kernel_error,
        }
        return {"kernel": self.kernel.name, "gamma": self.kernel.gamma, **approximation}

    def importances(self, n_features: int) -> np.ndarray | None:
        return np.abs(self.coef) if self.kernel.name == "linear" else None


def _fit_platt_scaling(margins_df: DataFrame) -> tuple[float, float]:
    """Fit a weighted logistic regression on ``raw_score`` and return its slope and offset.

    Spark aggregates the rows into at most 4,001 narrow margin bins, on which Newton's method runs.
    """
    sum_exprs = (f"sum(sample_weight * {x})" for x in ("1D", "raw_score", "target"))
    bins = margins_df.groupBy(
        *to_columns("rint(2000 * raw_score / (1 + abs(raw_score)))")
    )
    _, weight, score_sum, target_sum = (
        x.to_numpy() for x in bins.agg(*to_columns(*sum_exprs)).toArrow().columns
    )
    inputs = np.array(
        [score_sum / np.where(weight > 0, weight, 1), np.ones(len(weight))]
    )
    # A small L2 penalty keeps the parameters finite when the classes are perfectly separated.
    ridge, params = 1e-9 * weight.sum(), np.zeros(2)

    def loss(candidate: np.ndarray) -> float:
        logits = candidate @ inputs
        return (
            weight @ np.logaddexp(0, logits)
            - target_sum @ logits
            + ridge * (candidate @ candidate) / 2
        )

    for _ in range(50):
        probs = sigmoid(params @ inputs)
        gradient = inputs @ (weight * probs - target_sum) + ridge * params
        hessian = (inputs * weight * probs * (1 - probs)) @ inputs.T + ridge * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        params = min(
            (params - step * step_size for step_size in (1, 0.5, 0.1, 0.01, 0)),
            key=loss,
        )
    return float(params[0]), float(params[1])


def solution_to_svm(
    task: str, solution: Solution, features: KernelFeatures | None
) -> SvmStudent:
    """Convert a linear solution to an SVM, using the explicit kernel feature map if given."""
    coef, intercept, converged = solution
    if features is None:
        return SvmStudent(task, coef, intercept, converged=converged)
    n_terms = features.landmarks.n_features
    return SvmStudent(
        task=task,
        coef=math.sqrt(features.kernel.slope) * coef[:n_terms],
        intercept=intercept,
        kernel=features.kernel,
        emptiness_coef=float(coef[n_terms]),
        landmarks=features.landmarks,
        landmark_coef=features.whitening @ coef[n_terms + 1 :],
        kernel_error=features.error,
        converged=converged,
    )


def _fit_fold_svms(
    training: TrainingSet,
    options: StudentOptions,
    task: str,
    fold_expr: str = "0",
    held_out_folds: Sequence[int] = (-1,),
) -> list[SvmStudent]:
    """Fit one SVM per held-out fold on shared features. Holding out fold -1 trains on all rows."""
    if not held_out_folds:
        return []
    kernel = Kernel.for_training(training, options)
    features = (
        None
        if kernel.name == "linear"
        else KernelFeatures.fit(training, kernel, options)
    )
    # float32 halves the data read per pass, with rounding error far below the solver's tolerance.
    with in_blocks(training, features, fold_expr, np.float32) as blocks:
        solutions = fit_linear_svms(blocks, held_out_folds, task, options)
    return [solution_to_svm(task, solution, features) for solution in solutions]


@dataclass(frozen=True)
class CrossFitResult:
    """A classifier fitted on all rows, plus one per fold fitted with that fold held out."""

    student: SvmStudent
    without_fold: list[SvmStudent]
    fold_no: str

    def held_out(self, df: DataFrame) -> DataFrame:
        """Replace ``features`` with ``fold_no`` and the out-of-fold margin ``raw_score``."""
        models = self.without_fold
        reference_model = max(models, key=lambda model: len(model.landmark_coef))

        def compute_margins(rows: SparseRows) -> list[dict]:
            similarities = reference_model.similarities(rows)
            fold_scores = [model.raw_scores(rows, similarities) for model in models]
            return [{"by_fold": np.column_stack(fold_scores)}]

        with_fold_df = df.selectExpr("*", f"{self.fold_no} AS fold_no")
        scored_df = map_features(with_fold_df, compute_margins, "by_fold array<double>")
        return scored_df.selectExpr(
            "* EXCEPT (by_fold)", "by_fold[fold_no] AS raw_score"
        )


def cross_fit(
    training: TrainingSet, options: StudentOptions, labels_df: DataFrame | None = None
) -> CrossFitResult:
    """Fit a classifier and calibrate its probabilities on out-of-fold margins.

    In-sample margins are overconfident, so a calibration curve fitted on them would be too steep.
    A model whose training rows lack either class predicts margin 0. ``labels_df`` has ``review_id``
    and ``label``; by default, a row gets every label with nonzero probability in its soft target.
    """
    n_folds = options.calibration_folds
    task = "classification"
    fold_expr = seeded_fold("review_id", options.seed, n_folds)
    labels_df = expand_soft_labels(training.rows) if labels_df is None else labels_df
    fold_labels = labels_df.selectExpr(fold_expr, "label").distinct().collect()
    folds = range(-1, n_folds if n_folds > 1 else 0)
    valid_folds = [
        held_out
        for held_out in folds
        if len({label for fold, label in fold_labels if fold != held_out}) > 1
    ]
    models = dict(
        zip(
            valid_folds, _fit_fold_svms(training, options, task, fold_expr, valid_folds)
        )
    )
    student, *fold_models = (
        models.get(fold) or SvmStudent(task, np.zeros(training.n_features), 0.0)
        for fold in folds
    )
    result = CrossFitResult(student, fold_models or [student], fold_expr)
    slope, offset = _fit_platt_scaling(result.held_out(training.rows))
    student.curve = (
        max(slope, _MIN_PLATT_SLOPE) if options.rising_curve else slope,
        offset,
    )
    return result


def fit_svm(training: TrainingSet, options: StudentOptions, task: str) -> SvmStudent:
    """Fit a linear SVM, using an explicit feature map for nonlinear kernels."""
    if task == "classification":
        return cross_fit(training, options).student
    return _fit_fold_svms(training, options, task)[0]
