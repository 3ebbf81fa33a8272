"""Jobs that evaluate logged student scores against the labels and the teacher."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stillroom.functions.probability import is_finite
from stillroom.functions.sql import to_columns
from stillroom.operators import fidelity, metrics
from stillroom.options import DEFAULTS, Options
from stillroom.plans.inputs import JobInputs


def _join_labels(inputs: JobInputs, *splits: str) -> DataFrame:
    return inputs.predictions().join(inputs.labelled(*splits), "review_id")


def _join_teacher(inputs: JobInputs) -> DataFrame:
    teacher = fidelity.with_teacher_predictions(
        inputs.margins(), inputs.options.distill.temperature
    )
    return inputs.predictions().join(teacher, "review_id")


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each student's confusion matrix and derived metrics on the test set."""
    predictions = _join_labels(JobInputs(spark, data_dir), "test")
    return metrics.classification_metrics(predictions, ["model_id"])


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each student's exact area under the ROC curve on the test set."""
    return metrics.exact_auc(
        _join_labels(JobInputs(spark, data_dir), "test"), ["model_id"]
    )


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each student's ROC AUC per split to within 0.005, without sorting its scores."""
    predictions = _join_labels(JobInputs(spark, data_dir), "train", "test")
    return metrics.approx_auc(predictions, ["model_id", "split"])


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each student's full ROC curve on the test set."""
    return metrics.roc_points(
        _join_labels(JobInputs(spark, data_dir), "test"), ["model_id"]
    )


def calibration_bins(spark: SparkSession, data_dir: str, n_bins: int = 10) -> DataFrame:
    """Measure each student's calibration per probability bin on the test set."""
    return metrics.calibration(
        _join_labels(JobInputs(spark, data_dir), "test"), ["model_id"], n_bins
    )


def fidelity_metrics(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Measure each student's agreement, MSE and cross-entropy against the teacher."""
    count_exprs = ("count(*) AS n", f"count_if(NOT {is_finite('score')}) AS n_repaired")
    pairs = _join_teacher(JobInputs(spark, data_dir, options))
    return pairs.groupBy("model_id").agg(
        *to_columns(*count_exprs, *fidelity.FIDELITY_METRIC_EXPRS)
    )


def regression_metrics(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Compute each regression student's RMSE and R2 against the teacher's softened probability."""
    count_exprs = ("count(*) AS n", "count_if(score != prob_1) AS n_clipped")
    pairs = _join_teacher(JobInputs(spark, data_dir, options)).filter("is_regression")
    return pairs.groupBy("model_id").agg(
        *to_columns(*count_exprs, *fidelity.REGRESSION_METRIC_EXPRS)
    )


def fidelity_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each student's agreement with the teacher by genre and by film."""
    inputs = JobInputs(spark, data_dir)
    reviews = inputs.reviews(
        "coalesce(nullif(lower(trim(genre)), ''), 'unknown') AS genre",
        "coalesce(string(film_id), 'unknown') AS film",
    )
    teacher = fidelity.with_teacher_predictions(
        reviews.join(inputs.margins(), "review_id"), 1
    )
    pairs = inputs.predictions().join(teacher, "review_id")
    return fidelity.agreement_by_group(pairs, ["genre", "film"])


def top_disagreements(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS, n_reviews: int = 20
) -> DataFrame:
    """List the reviews on which each student disagrees most strongly with the teacher."""
    pairs = _join_teacher(JobInputs(spark, data_dir, options))
    return fidelity.get_top_disagreements(pairs, n_reviews).selectExpr(
        "model_id",
        "place",
        "review_id",
        "prob_1 AS student_prob_1",
        "teacher_prob_1",
        "gap",
    )


def fidelity_gap_quantiles(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Estimate quantiles of the probability gap between each student and the teacher."""
    return fidelity.gap_quantiles(_join_teacher(JobInputs(spark, data_dir, options)))
