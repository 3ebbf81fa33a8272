"""Logistic and ridge students, fitted with Spark ML.

Spark ML minimises a mean loss, while ``c`` and ``ridge_alpha`` weigh a summed loss against the
penalty. The parameters are converted so that both have the same optimum on unscaled features.

Even with ``standardization=False`` Spark ML optimises over features divided by their standard
deviation. This is near zero for a rare term, which magnifies its L2 penalty and costs hundreds of
extra passes over the data. The fits therefore add synthetic rows with very large values and tiny
weights. These contribute to the feature variances just as the penalty contributes to the curvature,
and move the optimum by less than the tolerance.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stillroom.functions import probability
from stillroom.functions.sql import literal
from stillroom.models.base import Student, TrainingSet, build_prediction_columns
from stillroom.models.sparse import SparseRows, sigmoid, sum_by_group
from stillroom.operators.frame import expand_soft_labels
from stillroom.options import StudentOptions
from stillroom.sources.files import checkpoint_df

log = logging.getLogger(__name__)

# The smooth tolerance matches the exact optimum's probabilities to about six decimal places. An L1
# penalty has many near-optimal solutions; its tolerance gets within 0.01% of the minimum objective.
SMOOTH_TOLERANCE = 1e-7
L1_TOLERANCE = 1e-4
# Spark ML processes this many rows in about the time it takes to launch a task.
MIN_ROWS_PER_JVM_TASK = 25_000

Solution = tuple[np.ndarray, float, bool]

_PENALTY_ROW_SCALE = 1e8
# Typical second derivative of a row's classification loss with respect to its margin.
_LOSS_CURVATURE = 0.2


@dataclass(eq=False)
class LinearStudent(Student):
    """A logistic regression, or for the regression task a ridge regression clipped to [0, 1]."""

    task: str
    coef: np.ndarray
    intercept: float
    converged: bool = True
    model_type: str = "linear"

    @classmethod
    def from_weights(
        cls, weights: pa.Table, positions: np.ndarray, size: int
    ) -> LinearStudent:
        """Build from one model's ``saved_weights`` and each row's feature vector position."""
        coef = weights["coef"].to_numpy()
        is_term = positions >= 0
        intercept = coef[weights["feature_id"].is_null().to_numpy()].sum()
        task = weights["task_type"][0].as_py()
        return cls(
            task,
            sum_by_group(positions[is_term], coef[is_term], size),
            float(intercept),
        )

    def predict(self, rows: SparseRows) -> dict[str, np.ndarray]:
        raw_score = rows.dot(self.coef) + self.intercept
        prob_1 = (
            sigmoid(raw_score)
            if self.task == "classification"
            else raw_score.clip(0, 1)
        )
        return {**build_prediction_columns(prob_1), "raw_score": raw_score}

    def score(self, documents: DataFrame, *extra_cols: str) -> DataFrame:
        return score_linear(documents, {"": self}, *extra_cols).drop("scored_by")

    def explain(self, rows: SparseRows, n_terms: int) -> dict[str, np.ndarray]:
        """Return each row's top ``n_terms`` contributions by magnitude, ties in feature order."""
        contribution = rows.value * self.coef[rows.feature]
        entry_idx = np.flatnonzero(contribution)
        magnitude = np.abs(contribution[entry_idx]).round(12)
        entry_idx = entry_idx[np.lexsort((-magnitude, rows.row[entry_idx]))]
        row = rows.row[entry_idx]
        rank = (
            np.arange(len(row)) - np.searchsorted(row, np.arange(rows.n_rows))[row] + 1
        )
        top_idx = entry_idx[rank <= n_terms]
        return {
            "row": rows.row[top_idx],
            "place": rank[rank <= n_terms],
            "position": rows.feature[top_idx],
            "contribution": contribution[top_idx],
        }

    def tables(self, model_id: str, feature_ids: np.ndarray) -> dict[str, pa.Table]:
        nonzero_idx = np.flatnonzero(self.coef)
        weights = {
            "model_id": pa.repeat(model_id, len(nonzero_idx) + 1),
            "task_type": pa.repeat(self.task, len(nonzero_idx) + 1),
            "feature_id": pa.array([*feature_ids[nonzero_idx], None], pa.int64()),
            "coef": np.append(self.coef[nonzero_idx], self.intercept),
        }
        return {"saved_weights": pa.table(weights)}

    def info(self) -> dict[str, Any]:
        return {"n_coefficients": int(np.count_nonzero(self.coef))}

    def importances(self, n_features: int) -> np.ndarray:
        return np.abs(self.coef)


def score_linear(
    documents: DataFrame, students: Mapping[str, LinearStudent], *extra_cols: str
) -> DataFrame:
    """Score in the JVM, returning one row per document and student, identified by ``scored_by``."""
    passthrough_cols = documents.drop("features").columns
    stack_args = []
    for i, (model_id, student) in enumerate(students.items()):
        product_col = f"products_{i}"
        coef = Vectors.dense(student.coef)
        scaler = ElementwiseProduct(
            scalingVec=coef, inputCol="features", outputCol=product_col
        )
        documents = scaler.transform(documents).withColumn(
            product_col, F.unwrap_udt(product_col)
        )
        score_expr = f"aggregate({product_col}.values, 0D, (a, b) -> a + b) + {literal(student.intercept)}"
        stack_args.append(
            f"{literal(model_id)}, {student.task == 'classification'}, {score_expr}"
        )
    stack_expr = f"stack({len(stack_args) or 1}, {', '.join(stack_args) or 'string(NULL), false, 0D'})"
    links = (
        link("raw_score")
        for link in (probability.sigmoid, probability.clipped_probability)
    )
    return (
        documents.select(
            *passthrough_cols,
            F.expr(f"{stack_expr} AS (scored_by, is_logistic, raw_score)"),
        )
        .filter("scored_by IS NOT NULL")
        .withColumn("prob_1", F.expr(f"if(is_logistic, {', '.join(links)})"))
        .withColumn("probs", F.expr("array(1D - prob_1, prob_1)"))
        .select(*passthrough_cols, "scored_by", *extra_cols, "prob_1")
        .selectExpr("*", "int(prob_1 > 0.5D) AS student_class")
    )


def extract_solution(
    model: Any, n_iterations: int, options: StudentOptions
) -> Solution:
    """Return a Spark ML model's coefficients, intercept and whether it beat ``max_iter``."""
    log.info("%s took %d iterations", type(model).__name__, n_iterations)
    return (
        model.coefficients.toArray(),
        model.intercept,
        n_iterations < options.max_iter,
    )


def get_l1_ratio(options: StudentOptions) -> float:
    """Return the elastic net mixing parameter: 0 for pure L2, 1 for pure L1."""
    return {"l1": 1.0, "elasticnet": float(options.l1_ratio)}.get(options.penalty, 0.0)


def penalty(coef: np.ndarray, options: StudentOptions) -> float:
    """Return the regularisation term that is added to ``c`` times the weighted log loss."""
    if options.penalty == "none":
        return 0.0
    l1_ratio = get_l1_ratio(options)
    return float(l1_ratio * np.abs(coef).sum() + (1 - l1_ratio) * (coef @ coef) / 2)


def _add_penalty_rows(
    df: DataFrame, vectors_df: DataFrame, sum_sq: float, label: float
) -> DataFrame:
    """Append penalty rows that increase their features' weighted sums of squares by ``sum_sq``."""
    if not sum_sq:
        return df
    weight = literal(sum_sq / _PENALTY_ROW_SCALE**2)
    penalty_df = vectors_df.selectExpr(
        "features", f"{literal(label)} AS label", f"{weight} AS weight"
    )
    return df.selectExpr(*penalty_df.columns).union(penalty_df)


def _coalesce_partitions(df: DataFrame, training: TrainingSet) -> DataFrame:
    return df.coalesce(math.ceil(training.n_rows / MIN_ROWS_PER_JVM_TASK))


def build_classifier_rows(training: TrainingSet, l2_strength: float) -> DataFrame:
    """Build Spark ML classifier input (``features``, ``label``, ``weight``) for this L2 penalty."""
    penalty_vector = array_to_vector(
        F.expr(f"array_repeat({_PENALTY_ROW_SCALE}D, {training.n_features})")
    )
    vector_df = training.rows.sparkSession.range(0, 1, 1, 1).select(
        penalty_vector.alias("features")
    )
    df = expand_soft_labels(training.rows)
    majority_label = float(training.mean_target > 0.5)
    return _coalesce_partitions(
        _add_penalty_rows(df, vector_df, l2_strength / _LOSS_CURVATURE, majority_label),
        training,
    )


def fit_logistic(training: TrainingSet, options: StudentOptions) -> LinearStudent:
    """Minimise the penalty plus ``c`` times the weighted cross-entropy against the soft targets."""
    strength = 0.0 if options.penalty == "none" else 1 / options.c
    estimator = LogisticRegression(
        family="binomial",
        weightCol="weight",
        standardization=False,
        regParam=strength / training.weight,
        elasticNetParam=get_l1_ratio(options),
        maxIter=options.max_iter,
        tol=L1_TOLERANCE if get_l1_ratio(options) else SMOOTH_TOLERANCE,
    )
    model = estimator.fit(
        build_classifier_rows(training, strength * (1 - get_l1_ratio(options)))
    )
    return LinearStudent(
        "classification",
        *extract_solution(model, model.summary.totalIterations, options),
    )


def fit_ridge(training: TrainingSet, options: StudentOptions) -> LinearStudent:
    """Minimise the weighted squared error plus ``ridge_alpha`` times the squared coefficients."""
    # Add one synthetic row per feature, whose squared error equals that feature's L2 penalty.
    df = training.rows.selectExpr(
        "features", "target AS label", "sample_weight AS weight"
    )
    n_features = training.n_features
    basis = [
        (Vectors.sparse(n_features, [i], [_PENALTY_ROW_SCALE]),)
        for i in range(n_features)
    ]
    vectors_df = df.sparkSession.createDataFrame(
        basis, StructType().add("features", VectorUDT())
    )
    df = _add_penalty_rows(
        df, checkpoint_df(vectors_df), options.ridge_alpha, training.mean_target
    )
    estimator = LinearRegression(
        solver="l-bfgs",
        weightCol="weight",
        maxIter=options.max_iter,
        tol=SMOOTH_TOLERANCE,
    )
    model = estimator.fit(_coalesce_partitions(df, training))
    return LinearStudent(
        "regression", *extract_solution(model, model.summary.totalIterations, options)
    )
