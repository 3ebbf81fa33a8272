"""Gaussian naive Bayes, fitted with a single aggregation over the non-zero features.

Spark ML's version has a fixed variance smoothing and scores every feature of every row.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa

from stillroom.models.base import Student, TrainingSet, build_prediction_columns
from stillroom.models.sparse import (
    SparseRows,
    to_arrow_column,
    to_matrix,
    log_softmax,
    sum_batch_matrices,
    sigmoid,
    sum_by_group,
)
from stillroom.options import StudentOptions


@dataclass(eq=False)
class NaiveBayesStudent(Student):
    """Binary Gaussian naive Bayes, with the class 1 prior and moments of shape (2, n_features)."""

    prior_1: float
    means: np.ndarray
    variances: np.ndarray
    model_type: str = "naive_bayes"
    task: str = "classification"

    @classmethod
    def from_moments(
        cls, moments: pa.Table, positions: np.ndarray, prior_1: float
    ) -> NaiveBayesStudent:
        """Build from the saved table and each row's feature vector position."""
        moments = moments.take(np.argsort(positions))
        means = np.array([moments["mean_0"], moments["mean_1"]])
        return cls(
            prior_1, means, np.array([moments["variance_0"], moments["variance_1"]])
        )

    def predict(self, rows: SparseRows) -> dict[str, np.ndarray]:
        """Predict from the log odds of an all-zero row plus a quadratic per non-zero feature."""
        [quad_coef] = np.diff(-0.5 / self.variances, axis=0)
        [linear_coef] = np.diff(self.means / self.variances, axis=0)
        constants = np.diff(
            -0.5 * (self.means**2 / self.variances + np.log(self.variances)), axis=0
        )
        delta = rows.value * (
            linear_coef[rows.feature] + quad_coef[rows.feature] * rows.value
        )
        baseline = math.log(self.prior_1 / (1 - self.prior_1)) + constants.sum()
        log_odds = baseline + sum_by_group(rows.row, delta, rows.n_rows)
        return {
            "raw_score": log_odds,
            "prob_1": sigmoid(log_odds),
            "student_class": (log_odds > 0).astype(np.int32),
        }

    def tables(self, model_id: str, feature_ids: np.ndarray) -> dict[str, pa.Table]:
        columns = [feature_ids, *self.means, *self.variances]
        names = ["feature_id", "mean_0", "mean_1", "variance_0", "variance_1"]
        return {"saved_moments": pa.table(columns, names=names)}

    def info(self) -> dict[str, Any]:
        return {"prior_0": 1 - self.prior_1, "prior_1": self.prior_1}


def fit_naive_bayes(
    training: TrainingSet, options: StudentOptions
) -> NaiveBayesStudent:
    """Compute weighted moments per class, treating ``target`` as the probability of class 1."""
    prior_1 = training.mean_target
    if not 0 < prior_1 < 1:
        raise ValueError("naive Bayes needs weight in both classes")
    weights = ("sample_weight * (1D - target)", "sample_weight * target", "1D")
    totals = np.array(
        [training.weight * (1 - prior_1), training.weight * prior_1, training.n_rows]
    )
    sums = training.feature_sums(
        *(f"{w} * {power}" for power in ("x", "x * x") for w in weights)
    )
    means, mean_squares = np.reshape(sums, (2, len(weights), -1)) / totals[:, None]
    variances = np.maximum(mean_squares - means**2, 0)
    smoothing = options.var_smoothing * (variances[2].max() or 1.0)
    return NaiveBayesStudent(prior_1, means[:2], variances[:2] + smoothing)


@dataclass(eq=False)
class MulticlassNaiveBayesStudent(Student):
    """Multiclass Gaussian naive Bayes, with moments of shape (n_classes, n_features)."""

    priors: np.ndarray
    means: np.ndarray
    variances: np.ndarray
    model_type: str = "naive_bayes"
    task: str = "classification"

    @classmethod
    def from_moments(
        cls, moments: pa.Table, positions: np.ndarray, priors: list[float]
    ) -> MulticlassNaiveBayesStudent:
        """Build from the saved table and each row's feature vector position."""
        moments = moments.take(np.argsort(positions))
        return cls(
            np.array(priors), *(to_matrix(moments[x]).T for x in ("means", "variances"))
        )

    @property
    def n_classes(self) -> int:
        return len(self.priors)

    def predict(self, rows: SparseRows) -> dict[str, np.ndarray]:
        """Predict from the log-likelihood of an all-zero row, adjusted for non-zero features."""
        baseline = -0.5 * (
            self.means**2 / self.variances + np.log(self.variances)
        ).sum(axis=1)
        logits = np.full((rows.n_rows, self.n_classes), -np.inf)
        for label in np.flatnonzero(self.priors):
            mean = self.means[label, rows.feature]
            variance = self.variances[label, rows.feature]
            delta = sum_by_group(
                rows.row, rows.value * (mean - rows.value / 2) / variance, rows.n_rows
            )
            logits[:, label] = math.log(self.priors[label]) + baseline[label] + delta
        return build_prediction_columns(np.exp(log_softmax(logits)))

    def tables(self, model_id: str, feature_ids: np.ndarray) -> dict[str, pa.Table]:
        moments = {
            "means": to_arrow_column(self.means.T),
            "variances": to_arrow_column(self.variances.T),
        }
        return {"class_moments": pa.table({"feature_id": feature_ids, **moments})}

    def info(self) -> dict[str, Any]:
        return {
            f"prior_{label}": float(prior) for label, prior in enumerate(self.priors)
        }


def fit_class_bayes(
    training: TrainingSet, options: StudentOptions
) -> MulticlassNaiveBayesStudent:
    """Compute the moments of all classes in one pass. A zero-weight class is never predicted."""

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        rows = SparseRows.of(batch["features"])
        weighted_targets = (
            to_matrix(batch["target"]).T * batch["sample_weight"].to_numpy()
        )
        weights = [*weighted_targets, np.ones(rows.n_rows)]
        return np.array(
            [rows.column_sums(w, power) for power in (1, 2) for w in weights]
        )

    totals = np.append(training.weight * training.mean_target, training.n_rows)
    sums = sum_batch_matrices(training.rows, aggregate_batch).reshape(
        2, len(totals), -1
    )
    means, mean_squares = sums / np.where(totals > 0, totals, 1)[:, None]
    variances = np.maximum(mean_squares - means**2, 0)
    smoothing = options.var_smoothing * (variances[-1].max() or 1.0)
    return MulticlassNaiveBayesStudent(
        training.mean_target, means[:-1], variances[:-1] + smoothing
    )
