"""Fidelity metrics that measure how closely student predictions match the teacher's."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row

from stillroom.functions.probability import cross_entropy, sigmoid_with_temperature
from stillroom.functions.sql import to_columns
from stillroom.operators.metrics import (
    CONFUSION_CONDITIONS,
    EMPTY_METRICS,
    full_metrics,
)
from stillroom.operators.ordering import top_n_per_key

AGREEMENT = "try_divide(count_if(student_class = teacher_class), count(*)) AS agreement"
EMPTY_SIDE_METRICS = {**EMPTY_METRICS, "test_agreement": 0.0}

_MSE = "avg((prob_1 - teacher_prob_1) * (prob_1 - teacher_prob_1))"
_GAP = "abs(prob_1 - teacher_prob_1) AS gap"

# Aggregate expressions that require the columns added by with_teacher_predictions.
FIDELITY_METRIC_EXPRS = (
    AGREEMENT,
    f"{_MSE} AS mse",
    f"avg({cross_entropy('teacher_prob_1', 'prob_1')}) AS cross_entropy",
    "avg((prob_1 - teacher_class) * (prob_1 - teacher_class)) AS hard_mse",
    f"avg({cross_entropy('teacher_class', 'prob_1')}) AS hard_cross_entropy",
)
REGRESSION_METRIC_EXPRS = (
    f"sqrt({_MSE}) AS rmse",
    f"""if(min(teacher_prob_1) < max(teacher_prob_1),
        1D - try_divide({_MSE}, var_pop(teacher_prob_1)), NULL) AS r2""",
)


def with_teacher_predictions(df: DataFrame, temperature: float) -> DataFrame:
    """Add ``teacher_prob_1`` and ``teacher_class``, derived from the teacher's ``margin``."""
    prob_expr = sigmoid_with_temperature("margin", temperature)
    return df.selectExpr(
        "*", f"{prob_expr} AS teacher_prob_1", "int(margin > 0) AS teacher_class"
    )


def compare_teacher_and_student(
    predictions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute metrics for each ``side`` (teacher and student) from predictions with ``margin``."""
    # Unpivot to one row per side, using the other side's class as the reference for agreement.
    stack_expr = """stack(2,
        'teacher', margin, int(margin > 0), student_class,
        'student', prob_1, student_class, int(margin > 0)
    ) AS (side, score, student_class, teacher_class)"""
    metrics = full_metrics(
        predictions.selectExpr(*keys, "label", stack_expr), [*keys, "side"], "score"
    )
    return metrics.withColumnRenamed("agreement", "test_agreement")


def build_evaluation_report(metric_rows: Iterable[Row | dict]) -> dict:
    """Build an evaluation report from one student's ``compare_teacher_and_student`` rows."""
    report = {"teacher": {"metrics": {}}, "student": {"metrics": {}}, "fidelity": {}}
    columns = (
        "accuracy",
        "precision_1",
        "recall_1",
        "f1",
        "roc_auc",
        *CONFUSION_CONDITIONS,
    )
    for row in metric_rows:
        report[row["side"]]["metrics"] = {
            name.removesuffix("_1"): row[name] for name in columns
        }
        report["fidelity"]["test_agreement"] = row["test_agreement"]
    return report


def agreement_by_group(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute agreement per model for each value of each string column in ``group_cols``."""
    group_structs = ", ".join(
        f"struct('{name}' AS group_kind, {name} AS group_value)" for name in group_cols
    )
    return (
        predictions.selectExpr(
            "model_id",
            "student_class",
            "teacher_class",
            f"inline(array({group_structs}))",
        )
        .groupBy("model_id", "group_kind", "group_value")
        .agg(
            *to_columns(
                "count(*) AS n",
                AGREEMENT,
                "sum(teacher_class) AS teacher_positive",
                "sum(student_class) AS student_positive",
            )
        )
    )


def get_top_disagreements(predictions: DataFrame, n: int) -> DataFrame:
    """Return each model's top ``n`` disagreements with the teacher by probability ``gap``."""
    disagreements = predictions.filter("student_class != teacher_class").selectExpr(
        "*", _GAP
    )
    return top_n_per_key(
        disagreements, ["model_id"], "round(gap, 9) DESC, review_id", n
    )


def gap_quantiles(predictions: DataFrame) -> DataFrame:
    """Compute each model's maximum gap, and its p50, p90 and p99 gaps from a mergeable sketch."""
    quantiles_expr = (
        "percentile_approx(gap, array(0.5D, 0.9D, 0.99D), 2000) AS quantiles"
    )
    return (
        predictions.selectExpr("model_id", _GAP)
        .groupBy("model_id")
        .agg(*to_columns("count(*) AS n", "max(gap) AS max_gap", quantiles_expr))
        .selectExpr(
            "* EXCEPT (quantiles)",
            "quantiles[0] AS gap_p50",
            "quantiles[1] AS gap_p90",
            "quantiles[2] AS gap_p99",
        )
    )
