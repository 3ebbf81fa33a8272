"""The training set and scoring interface shared by all student models."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from types import MappingProxyType
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from stillroom.functions.sql import to_columns, literal, literal_list
from stillroom.models.sparse import SparseRows, map_features, sum_by_group

# Below this row count, task startup overhead exceeds the cost of one training pass.
MIN_ROWS_PER_TASK = 3000

OUTPUT_TYPES = {
    "prob_1": "double",
    "probs": "array<double>",
    "student_class": "int",
    "raw_score": "double",
    "leaf_id": "bigint",
    "path_length": "int",
    "votes_1": "int",
}


@dataclass(frozen=True)
class TrainingSet:
    """Training data with ``review_id``, ``features``, ``target`` and ``sample_weight`` columns.

    For binary classification the target is the probability of class 1. Otherwise it is an array of
    class probabilities, and ``mean_target`` has one entry per class.
    """

    rows: DataFrame
    n_features: int
    n_rows: int
    weight: float
    mean_target: float | np.ndarray

    @classmethod
    def of(
        cls,
        df: DataFrame,
        n_features: int,
        stats: tuple[int, float, float] | None = None,
    ) -> TrainingSet:
        """Build a training set from a DataFrame.

        ``stats`` holds the row count, total weight and weighted target sum, and is computed if
        omitted. Training scans the data many times, so the features should be checkpointed.
        """
        target_expr = "double(target)"
        weighted_sum_expr = "sum(sample_weight * target)"
        if isinstance(df.schema["target"].dataType, ArrayType):
            min_classes, n_classes = df.selectExpr(
                "min(size(target))", "max(size(target))"
            ).first()
            if min_classes != n_classes:
                raise ValueError(
                    f"targets have from {min_classes} to {n_classes} classes"
                )
            if n_classes in (2, None):
                target_expr = "double(target[1])"
            else:
                sums = (
                    f"sum(sample_weight * target[{class_idx}])"
                    for class_idx in range(n_classes)
                )
                target_expr = "cast(target AS array<double>)"
                weighted_sum_expr = f"array({', '.join(sums)})"
        columns = (
            "review_id",
            "features",
            f"{target_expr} AS target",
            "double(sample_weight)",
        )
        train_df = df.selectExpr(*columns)
        agg_exprs = ("count(*)", "sum(sample_weight)", weighted_sum_expr)
        n_rows, weight, target_sums = stats or train_df.selectExpr(*agg_exprs).first()
        if not n_rows:
            raise ValueError("no training review has a usable teacher output")
        if not n_features:
            raise ValueError("the training reviews hold no terms")
        train_df = train_df.coalesce(math.ceil(n_rows / MIN_ROWS_PER_TASK))
        mean = (
            np.array(target_sums) / weight
            if isinstance(target_sums, list)
            else target_sums / weight
        )
        return cls(train_df, n_features, n_rows, weight, mean)

    @property
    def n_classes(self) -> int:
        """The number of classes."""
        return len(self.mean_target) if np.ndim(self.mean_target) else 2

    def balanced(self) -> TrainingSet:
        """Rescale soft targets and sample weights so that the classes have equal total weight."""
        if self.n_classes != 2:
            is_present = self.mean_target > 0
            mean = is_present / is_present.sum()
            class_weights = literal_list(
                mean / np.where(is_present, self.mean_target, 1)
            )
            scaled_expr = f"zip_with(target, array({class_weights}), (share, factor) -> share * factor)"
            total_expr = f"aggregate({scaled_expr}, 0D, (a, b) -> a + b)"
            target_expr = f"transform({scaled_expr}, share -> share / total)"
        elif 0 < self.mean_target < 1:
            positive_expr = f"target * {literal(0.5 / self.mean_target)}"
            total_expr = f"{positive_expr} + (1D - target) * {literal(0.5 / (1 - self.mean_target))}"
            target_expr = f"{positive_expr} / total"
            mean = 0.5
        else:
            return self
        balanced_df = self.rows.selectExpr("*", f"{total_expr} AS total").selectExpr(
            "review_id",
            "features",
            f"{target_expr} AS target",
            "sample_weight * total AS sample_weight",
        )
        return replace(self, rows=balanced_df, mean_target=mean)

    def feature_sums(self, *exprs: str) -> list[np.ndarray]:
        """Sum each SQL expression per feature over its non-zero values, available as column ``x``."""
        entries_df = self.rows.withColumn(
            "features", F.unwrap_udt("features")
        ).selectExpr(
            "target",
            "sample_weight",
            "inline(arrays_zip(features.indices, features.values)) AS (position, x)",
        )
        sums_df = entries_df.groupBy("position").agg(
            *to_columns(*(f"sum({expr})" for expr in exprs))
        )
        positions, *columns = (
            column.to_numpy() for column in sums_df.toArrow().columns
        )
        return [sum_by_group(positions, column, self.n_features) for column in columns]


class Student(ABC):
    """A fitted student model. Its size depends on its options and vocabulary, not on corpus size."""

    model_type: str
    task: str
    # The training hyperparameters, and whether the solver converged within tolerance.
    settings: Mapping[str, Any] = MappingProxyType({})
    converged: bool = True
    # Optional class names.
    classes: tuple[str, ...] = ()

    @property
    def n_classes(self) -> int:
        """The number of classes."""
        return 2

    @abstractmethod
    def predict(self, rows: SparseRows) -> dict[str, np.ndarray]:
        """Return the ``build_prediction_columns`` output plus any other supported ``OUTPUT_TYPES``."""

    def outputs(self, rows: SparseRows) -> dict[str, np.ndarray]:
        """Return the predictions, including ``probs`` even for binary models."""
        predictions = self.predict(rows)
        if "probs" not in predictions:
            predictions["probs"] = np.column_stack(
                [1 - predictions["prob_1"], predictions["prob_1"]]
            )
        return predictions

    @staticmethod
    def schema(*names: str) -> str:
        """Return the DDL schema string for the given output columns."""
        return ", ".join(
            f"{name} {OUTPUT_TYPES[name]}" for name in dict.fromkeys(names)
        )

    @abstractmethod
    def tables(self, model_id: str, feature_ids: np.ndarray) -> dict[str, pa.Table]:
        """Return the model parameters as tables to save, keyed by table name."""

    @abstractmethod
    def info(self) -> dict[str, Any]:
        """Return statistics on the model's size and structure."""

    def describe(self) -> dict[str, Any]:
        """Return the model's type, task, settings, size and structure."""
        fit_info = {"settings": dict(self.settings), "converged": self.converged}
        if self.classes or self.n_classes != 2:
            fit_info |= {"n_classes": self.n_classes, "classes": list(self.classes)}
        return {
            "model_type": self.model_type,
            "task": self.task,
            **fit_info,
            **self.info(),
        }

    def score(self, docs_df: DataFrame, *extra_cols: str) -> DataFrame:
        """Replace ``features`` with ``extra_cols`` and the ``build_prediction_columns`` output."""
        output_cols = (
            *extra_cols,
            "prob_1" if self.n_classes == 2 else "probs",
            "student_class",
        )
        return map_features(
            docs_df, lambda rows: [self.outputs(rows)], self.schema(*output_cols)
        )

    def importances(self, n_features: int) -> np.ndarray | None:
        """Return feature importances, or None if the model does not provide them."""
        return None


def build_prediction_columns(probability: np.ndarray) -> dict[str, np.ndarray]:
    """Return ``prob_1`` (or ``probs``, one column per class) and the predicted ``student_class``."""
    if probability.ndim == 2:
        return {
            "probs": probability,
            "student_class": probability.argmax(axis=1).astype(np.int32),
        }
    return {
        "prob_1": probability,
        "student_class": (probability > 0.5).astype(np.int32),
    }


def score_students(
    docs_df: DataFrame, students: Mapping[str, Student], *extra_cols: str
) -> DataFrame:
    """Score all students in one pass, like ``Student.score`` with a row per document and ``model_id``."""
    if any(student.n_classes != 2 for student in students.values()):
        raise ValueError("only students of two classes can be scored side by side")

    def predict(rows: SparseRows) -> Iterator[dict[str, Any]]:
        for model_id, student in students.items():
            yield {"model_id": model_id, **student.predict(rows)}

    output_schema = Student.schema(*extra_cols, "prob_1", "student_class")
    return map_features(docs_df, predict, f"model_id string, {output_schema}")
