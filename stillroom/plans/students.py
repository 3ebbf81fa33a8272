"""One job per student model type. Each fits on the full training split and saves the student.

The jobs differ in their preset options and in what they return; any option can be overridden.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stillroom.functions.probability import logistic_loss, sigmoid, clipped_neg_log
from stillroom.functions.sql import literal
from stillroom.models.base import TrainingSet
from stillroom.models.catalog import TextModel, score_models, get_model_params
from stillroom.models.distillation import DistillationResult, DistillationData, save_run
from stillroom.models.linear import penalty
from stillroom.models.svm import cross_fit
from stillroom.operators.fidelity import (
    REGRESSION_METRIC_EXPRS,
    with_teacher_predictions,
)
from stillroom.operators.frame import build_distillation_frame
from stillroom.operators.metrics import calibration
from stillroom.options import DEFAULTS, Options
from stillroom.plans.inputs import JobInputs
from stillroom.session import map_concurrently
from stillroom.sources import files

_REGRESSION = DEFAULTS.override(distill={"task": "regression"})

SHALLOW_TREE = DEFAULTS.override(
    student={"max_depth": 6, "min_samples_split": 50, "min_samples_leaf": 20}
)
ENTROPY_TREE = DEFAULTS.override(student={"criterion": "entropy", "max_features": None})
REGRESSION_TREE = _REGRESSION
FOREST = DEFAULTS.override(student={"model_type": "random_forest"})
REGRESSION_FOREST = _REGRESSION.override(student={"model_type": "random_forest"})
LOGISTIC = DEFAULTS.override(student={"model_type": "linear"})
LASSO = LOGISTIC.override(student={"penalty": "l1", "c": 10.0})
RIDGE = _REGRESSION.override(student={"model_type": "linear"})
RBF_SVM = DEFAULTS.override(student={"model_type": "svm"})
LINEAR_SVM = RBF_SVM.override(student={"kernel": "linear"})
CALIBRATED_SVM = LINEAR_SVM.override(student={"rising_curve": False})
REGRESSION_SVM = _REGRESSION.override(student={"model_type": "svm"})
NAIVE_BAYES = DEFAULTS.override(student={"model_type": "naive_bayes"})


def fit_and_save(inputs: JobInputs, out_dir: str | None) -> DistillationResult:
    """Distil on the training split, and save the student and the options to a run directory."""
    out_dir = files.output_dir(inputs.spark, out_dir)
    options = inputs.with_stop_words()
    result = DistillationData.of(
        inputs.labelled("train"), inputs.margins(), options
    ).distil(options)
    save_run(inputs.spark, out_dir, result.model, options)
    return result


def fit_and_save_variants(
    inputs: JobInputs, out_dir: str, variants: Mapping[str, Mapping[str, Mapping]]
) -> dict[str, TextModel]:
    """Distil one student per variant on shared features, saving each to ``out_dir/<name>``."""
    options = inputs.with_stop_words()
    data = DistillationData.of(inputs.labelled("train"), inputs.margins(), options)

    def fit_variant(name: str) -> TextModel:
        variant_options = options.override(**variants[name])
        model = data.distil(variant_options).model
        save_run(inputs.spark, f"{out_dir}/{name}", model, variant_options)
        return model

    models = map_concurrently(
        inputs.spark, fit_variant, variants, options.execution.concurrent_fits
    )
    return dict(zip(variants, models))


def _fit_and_score_test_split(
    inputs: JobInputs, out_dir: str | None, raw_score_column: str | None = None
) -> DataFrame:
    """Fit a student and score the test split. For a regressor, also write R2 and RMSE."""
    out_dir = files.output_dir(inputs.spark, out_dir)
    model = fit_and_save(inputs, out_dir).model
    test_df = inputs.labelled("test").drop("split")
    if raw_score_column is None:
        scored_df = model.score(test_df)
    else:
        scored_df = model.score(test_df, "raw_score").withColumnRenamed(
            "raw_score", raw_score_column
        )
    if model.student.task == "regression":
        scored_df = files.checkpoint_df(scored_df)
        joined_df = scored_df.join(inputs.margins(), "review_id")
        joined_df = with_teacher_predictions(
            joined_df, inputs.options.distill.temperature
        )
        metrics = joined_df.selectExpr(*REGRESSION_METRIC_EXPRS).first().asDict()
        files.write_json(inputs.spark, f"{out_dir}/metrics.json", metrics)
    return scored_df


def _fit_and_list_tree_nodes(inputs: JobInputs, out_dir: str | None) -> DataFrame:
    if inputs.options.student.model_type != "decision_tree":
        raise ValueError("only a decision tree can be listed node by node")
    model = fit_and_save(inputs, out_dir).model
    return inputs.spark.createDataFrame(
        model.student.forest.outline(model.vectorizer.terms)
    )


def student_tree_shallow(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: Options = SHALLOW_TREE,
) -> DataFrame:
    """Distil a shallow, interpretable decision tree and list its nodes."""
    return _fit_and_list_tree_nodes(JobInputs(spark, data_dir, options), out_dir)


def student_tree_regression(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: Options = REGRESSION_TREE,
) -> DataFrame:
    """Distil a tree that predicts the teacher's softened probability, and list its nodes."""
    return _fit_and_list_tree_nodes(JobInputs(spark, data_dir, options), out_dir)


def student_tree_entropy(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: Options = ENTROPY_TREE,
) -> DataFrame:
    """Distil a tree by information gain over all features; score the training and test reviews."""
    inputs = JobInputs(spark, data_dir, options)
    extra_columns = ("leaf_id", "path_length")
    result = fit_and_save(inputs, out_dir)
    scored_test_df = result.model.score(inputs.labelled("test"), *extra_columns)
    scored_train_df = result.scored_frame(*extra_columns)
    scored_train_df = scored_train_df.selectExpr(
        "*", "'train' AS split", "hard_label AS label"
    )
    return scored_test_df.union(scored_train_df.selectExpr(*scored_test_df.columns))


def student_forest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: Options = FOREST,
) -> DataFrame:
    """Distil a random forest classifier and score the test set."""
    return _fit_and_score_test_split(JobInputs(spark, data_dir, options), out_dir)


def student_forest_regression(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: Options = REGRESSION_FOREST,
) -> DataFrame:
    """Distil a forest that predicts the teacher's softened probability, and score the test set."""
    return _fit_and_score_test_split(JobInputs(spark, data_dir, options), out_dir)


def student_logistic(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: Options = LOGISTIC,
) -> DataFrame:
    """Distil an L2 logistic regression and score the test set."""
    return _fit_and_score_test_split(JobInputs(spark, data_dir, options), out_dir)


def student_logistic_sparse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: Options = LASSO,
) -> DataFrame:
    """Distil an L1 logistic regression and list the terms with non-zero coefficients.

    The intercept is listed as the empty term.
    """
    result = fit_and_save(JobInputs(spark, data_dir, options), out_dir)
    student = result.model.student
    terms = result.model.vectorizer.terms
    loss_expr = f"target * {logistic_loss('raw_score')} + (1D - target) * {logistic_loss('-raw_score')}"
    scored_train_df = result.scored_frame("raw_score")
    [loss] = scored_train_df.selectExpr(f"sum(sample_weight * ({loss_expr}))").first()
    objective = penalty(student.coef, options.student) + options.student.c * loss
    nonzero_indices = np.flatnonzero(student.coef)
    coefficients = {
        "term": ["", *(terms[index] for index in nonzero_indices)],
        "coef": [student.intercept, *student.coef[nonzero_indices]],
    }
    return spark.createDataFrame(pa.table(coefficients)).selectExpr(
        "*",
        f"{literal(objective)} AS objective",
        f"{literal(result.pairing.n_paired)} AS n_fit",
    )


def student_ridge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: Options = RIDGE,
) -> DataFrame:
    """Distil a ridge regression on the teacher's softened probability and score the test set."""
    return _fit_and_score_test_split(
        JobInputs(spark, data_dir, options), out_dir, "raw_score"
    )


def student_svm_linear(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: Options = LINEAR_SVM,
) -> DataFrame:
    """Distil a linear support vector classifier with probabilities and score the test set."""
    return _fit_and_score_test_split(
        JobInputs(spark, data_dir, options), out_dir, "margin"
    )


def student_svm_rbf(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: Options = RBF_SVM,
) -> DataFrame:
    """Distil a support vector classifier with an RBF kernel and score the test set."""
    return _fit_and_score_test_split(
        JobInputs(spark, data_dir, options), out_dir, "margin"
    )


def student_svm_regression(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: Options = REGRESSION_SVM,
) -> DataFrame:
    """Distil a support vector regressor on the softened probability and score the test set."""
    return _fit_and_score_test_split(
        JobInputs(spark, data_dir, options), out_dir, "raw_score"
    )


def student_svm_other_kernels(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: Options = RBF_SVM,
) -> DataFrame:
    """Distil support vector students with polynomial and sigmoid kernels; score the test set."""
    inputs = JobInputs(spark, data_dir, options)
    variants = {
        kernel: {"student": {"kernel": kernel}} for kernel in ("poly", "sigmoid")
    }
    models = fit_and_save_variants(inputs, files.output_dir(spark, out_dir), variants)
    scored_df = score_models(inputs.labelled("test"), models, "raw_score")
    return scored_df.selectExpr(
        "model_id AS kernel",
        "review_id",
        "label",
        "raw_score AS margin",
        "prob_1",
        "student_class",
    )


def svm_cross_calibration(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: Options = CALIBRATED_SVM,
) -> DataFrame:
    """Cross-validate an SVM student and calibrate its probabilities on the out-of-fold margins.

    Returns out-of-fold margins for training reviews and the final student's for test reviews.
    """
    inputs = JobInputs(spark, data_dir, options)
    out_dir = files.output_dir(spark, out_dir)
    options = inputs.with_stop_words()
    data = DistillationData.of(inputs.labelled("train"), inputs.margins(), options)
    train_df = build_distillation_frame(data.featured, data.pairing, options.distill)
    labelled_df = train_df.selectExpr(
        "review_id", "'train' AS split", "hard_label AS label", "features"
    )
    cv_result = cross_fit(
        TrainingSet.of(train_df, data.vectorizer.size), options.student, labelled_df
    )
    cv_result.student.settings = get_model_params(options.student, "classification")
    model = TextModel(data.vectorizer, cv_result.student)
    save_run(spark, out_dir, model, options)

    scored_test_df = files.checkpoint_df(
        model.score(inputs.labelled("test"), "raw_score")
    )
    [log_loss] = scored_test_df.selectExpr(
        f"avg({clipped_neg_log('if(label = 1, prob_1, 1D - prob_1)')})"
    ).first()
    [ece] = calibration(scored_test_df, ["split"]).selectExpr("max(ece)").first()
    files.write_json(
        spark, f"{out_dir}/metrics.json", {"log_loss": log_loss, "ece": ece}
    )

    slope, intercept = map(literal, cv_result.student.curve)
    return (
        cv_result.held_out(labelled_df)
        .unionByName(scored_test_df, allowMissingColumns=True)
        .selectExpr(
            *("review_id", "split", "label", "fold_no", "raw_score AS margin"),
            f"{sigmoid(f'{slope} * raw_score + {intercept}')} AS prob_1",
            f"{slope} AS slope",
            f"{intercept} AS intercept",
        )
    )


def student_naive_bayes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: Options = NAIVE_BAYES,
) -> DataFrame:
    """Distil a Gaussian naive Bayes student and score the test set."""
    return _fit_and_score_test_split(
        JobInputs(spark, data_dir, options), out_dir, "log_odds"
    )
