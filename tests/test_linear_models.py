"""Tests comparing linear and kernel students with the exact solutions of their objectives."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from stillroom.models.catalog import DEFAULT_MODEL_ID
from stillroom.models.kernels import Kernel, KernelFeatures
from stillroom.options import StudentOptions
from tests import brute_force

PROBLEM = brute_force.SyntheticDataset(120, 20)
X = PROBLEM.features
TARGETS = PROBLEM.targets
WEIGHTS = PROBLEM.weights
GAMMA = 1 / (X.shape[1] * X.var())
GRAM_MATRICES = {
    "linear": X @ X.T,
    "rbf": np.exp(-GAMMA * ((X[:, None] - X) ** 2).sum(axis=2)),
    "poly": (GAMMA * X @ X.T) ** 3,
}


@pytest.fixture(scope="module")
def training(spark):
    return PROBLEM.on_spark(spark, n_partitions=2)


@pytest.fixture(scope="module")
def fit(training):
    def fit_student(model_type, task="classification", **overrides):
        return DEFAULT_MODEL_ID(training, StudentOptions(model_type, **overrides), task)

    return fit_student


def assert_coefficients_close(student, expected):
    actual = np.append(student.coef, student.intercept)
    np.testing.assert_allclose(actual, np.append(*expected), atol=1e-5)


@pytest.mark.parametrize("c", [0.1, 10.0])
def test_logistic_regression_matches_newton_solution(fit, c):
    assert_coefficients_close(
        fit("linear", c=c), brute_force.logistic(X, TARGETS, WEIGHTS, c)
    )


def test_balanced_class_weights_apply_to_both_classes_of_soft_targets(fit):
    weights_by_class = [WEIGHTS * (1 - TARGETS), WEIGHTS * TARGETS]
    weights = np.concatenate(
        [w * WEIGHTS.sum() / (2 * w.sum()) for w in weights_by_class]
    )
    expected = brute_force.logistic(
        np.vstack([X, X]), np.repeat([0, 1], len(X)), weights
    )
    assert_coefficients_close(fit("linear", class_weight="balanced"), expected)


@pytest.mark.parametrize("alpha", [0.1, 2.5, 100.0])
def test_ridge_regression_matches_closed_form(fit, alpha):
    student = fit("linear", "regression", ridge_alpha=alpha)
    assert_coefficients_close(student, brute_force.ridge(X, TARGETS, WEIGHTS, alpha))


def test_ridge_regression_fits_constant_target_with_intercept_only(training):
    constant_df = training.rows.withColumn("target", F.lit(0.3))
    constant_training = replace(training, rows=constant_df, mean_target=0.3)
    student = DEFAULT_MODEL_ID(
        constant_training, StudentOptions("linear"), "regression"
    )
    assert_coefficients_close(student, (np.zeros(X.shape[1]), 0.3))


@pytest.mark.parametrize(
    ("penalty", "l1", "l2"), [("l1", 1, 0), ("elasticnet", 0.5, 0.5), ("none", 0, 0)]
)
def test_non_l2_penalties_satisfy_optimality_conditions(fit, penalty, l1, l2):
    student = fit("linear", penalty=penalty, c=2.0)
    residuals = (
        2.0
        * WEIGHTS
        * (brute_force.sigmoid(X @ student.coef + student.intercept) - TARGETS)
    )
    gradient = X.T @ residuals + l2 * student.coef
    nonzero = student.coef != 0
    np.testing.assert_allclose(
        gradient[nonzero], -l1 * np.sign(student.coef[nonzero]), atol=0.01
    )
    assert (np.abs(gradient[~nonzero]) <= l1 + 0.01).all() and abs(
        residuals.sum()
    ) < 0.02


@pytest.mark.parametrize("name", ["rbf", "poly"])
def test_features_reproduce_kernel_when_all_rows_are_landmarks(training, name):
    options = StudentOptions(kernel=name, n_landmarks=len(X))
    feature_map = KernelFeatures.fit(
        training, Kernel.for_training(training, options), options
    )
    rows = sorted(
        feature_map.transform(training).rows.collect(), key=lambda row: row.review_id
    )
    mapped = np.array([row.features.toArray() for row in rows])
    centering_matrix = np.eye(len(X)) - 1 / len(X)
    difference = (
        centering_matrix @ (mapped @ mapped.T - GRAM_MATRICES[name]) @ centering_matrix
    )
    assert np.abs(difference).max() < 1e-4


@pytest.mark.parametrize("kernel", ["linear", "rbf"])
def test_svm_classifier_approximates_exact_solution(fit, kernel):
    student = fit("svm", kernel=kernel, calibration_folds=1)
    actual = student.predict(PROBLEM.rows)
    ones = np.ones(len(X))
    expected = brute_force.solve_kernel_svm(
        GRAM_MATRICES[kernel], ones, WEIGHTS * TARGETS, -ones, WEIGHTS * (1 - TARGETS)
    )
    assert np.corrcoef(actual["raw_score"], expected)[0, 1] > 0.99
    assert np.abs(actual["raw_score"] - expected).mean() < 0.04 and student.converged
    residuals = WEIGHTS * (actual["prob_1"] - TARGETS)
    np.testing.assert_allclose(
        [residuals.sum(), residuals @ actual["raw_score"]], 0, atol=0.05
    )


@pytest.mark.parametrize("kernel", ["linear", "rbf"])
def test_svm_regressor_approximates_exact_solution(fit, kernel):
    actual = fit("svm", "regression", kernel=kernel).predict(PROBLEM.rows)["raw_score"]
    epsilon_tube = (TARGETS - 0.1, WEIGHTS, TARGETS + 0.1, WEIGHTS)
    expected = brute_force.solve_kernel_svm(GRAM_MATRICES[kernel], *epsilon_tube)
    assert (
        np.corrcoef(actual, expected)[0, 1] > 0.99
        and np.abs(actual - expected).mean() < 0.02
    )


def test_svm_regressor_ignores_errors_within_epsilon(training):
    df = training.rows.withColumn("target", 0.402 + 0.196 * F.round("target"))
    mean = np.average(0.402 + 0.196 * TARGETS.round(), weights=WEIGHTS)
    options = StudentOptions("svm", kernel="linear")
    student = DEFAULT_MODEL_ID(
        replace(training, rows=df, mean_target=mean), options, "regression"
    )
    assert np.abs(student.coef).max() < 0.003 and student.intercept == pytest.approx(
        0.5, abs=0.003
    )


@pytest.mark.parametrize("model_type", ["linear", "svm"])
def test_fit_reports_non_convergence_at_max_iter(fit, caplog, model_type):
    assert not fit(model_type, kernel="linear", max_iter=2).describe()["converged"]
    assert "max_iter=2" in caplog.text


def test_naive_bayes_applies_var_smoothing_and_rejects_regression(fit):
    student = fit("naive_bayes", var_smoothing=0.1)
    weights = WEIGHTS * TARGETS
    variance = np.average((X - np.average(X, 0, weights)) ** 2, 0, weights)
    np.testing.assert_allclose(
        student.variances[1], variance + 0.1 * X.var(axis=0).max()
    )
    with pytest.raises(ValueError, match="regression"):
        fit("naive_bayes", "regression")
