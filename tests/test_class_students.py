"""Test multiclass SVM and naive Bayes student models against dense NumPy references."""

from dataclasses import replace

import numpy as np
import pytest

from stillroom.functions.hashing import seeded_fold
from stillroom.models import class_svm
from stillroom.models.base import TrainingSet
from stillroom.models.catalog import DEFAULT_MODEL_ID, load_student, save_student
from stillroom.options import StudentOptions
from stillroom.sources.files import checkpoint_df
from tests import brute_force
from tests.support import to_indexed_pandas

DATASET = brute_force.SyntheticDataset(160, 12)
X, WEIGHTS = DATASET.features, DATASET.weights
# The targets are soft enough that every class probability is below 0.5 and no margin reaches a
# hinge point, and noisy enough that in-sample calibration is clearly overconfident on unseen rows.
CLASS_SHARES = np.random.default_rng(0).dirichlet(np.ones(4), 160) + 0.3 * X[:, :4] + 1
CLASS_SHARES /= CLASS_SHARES.sum(axis=1, keepdims=True)


@pytest.fixture(scope="module")
def training(spark):
    targets_df = spark.createDataFrame(
        zip(range(-3, 160), CLASS_SHARES.tolist()), ["review_id", "target"]
    )
    train_df = checkpoint_df(
        DATASET.on_spark(spark).rows.drop("target").join(targets_df, "review_id")
    )
    return replace(TrainingSet.of(train_df, 12), rows=train_df)


def reference_margins(gram, train_mask):
    """Compute margins in closed form; within (-1, 1) the squared hinge reduces to squared error."""
    regularized_gram = gram[np.ix_(train_mask, train_mask)] + np.diag(
        0.5 / WEIGHTS[train_mask]
    )
    ones = np.ones((len(regularized_gram), 1))
    rhs = np.vstack([2 * CLASS_SHARES[train_mask] - 1, np.zeros(4)])
    solution = np.linalg.solve(np.block([[regularized_gram, ones], [ones.T, 0]]), rhs)
    return gram[:, train_mask] @ solution[:-1] + solution[-1]


def assert_save_load_round_trip(spark, model_dir, student):
    feature_ids = np.arange(12)[::-1] * 7
    save_student(spark, str(model_dir), student, feature_ids)
    reloaded = load_student(spark, str(model_dir), feature_ids)
    assert reloaded.describe() == student.describe()
    np.testing.assert_allclose(
        *(x.predict(DATASET.rows)["probs"] for x in (reloaded, student))
    )


def test_linear_svm_matches_reference_and_is_calibrated_out_of_fold(
    spark, training, tmp_path, monkeypatch
):
    monkeypatch.setattr(class_svm, "MAX_COEFFICIENTS_AT_ONCE", 2 * 4 * 13)
    options = StudentOptions("svm", kernel="linear", calibration_folds=2)
    student = DEFAULT_MODEL_ID(training, options, "classification")
    gram = X @ X.T
    in_sample_margins = reference_margins(gram, np.full(160, True))
    np.testing.assert_allclose(
        student.margins(DATASET.rows), in_sample_margins, atol=0.005
    )
    assert (
        student.converged
        and CLASS_SHARES.max() < 0.5
        and np.abs(in_sample_margins).max() < 1
    )

    fold_expr = f"{seeded_fold('review_id', options.seed, 2)} AS fold_no"
    folds = to_indexed_pandas(
        training.rows.selectExpr("review_id", fold_expr)
    ).fold_no.to_numpy()
    held_out_margins = np.choose(
        folds[:, None], [reference_margins(gram, folds != fold) for fold in (0, 1)]
    )

    def find_best_slope(margins):
        def loss(slope):
            return -WEIGHTS @ (
                CLASS_SHARES * np.log(brute_force.softmax(slope * margins))
            ).sum(axis=1)

        return min(np.linspace(0.1, 5, 500), key=loss)

    assert student.slope == pytest.approx(find_best_slope(held_out_margins), rel=0.04)
    assert student.slope < 0.9 * find_best_slope(in_sample_margins)
    coef = np.linalg.lstsq(np.column_stack([X, np.ones(160)]), in_sample_margins)[0][
        :-1
    ]
    np.testing.assert_allclose(
        student.importances(12), np.abs(coef).mean(axis=1), atol=0.002
    )
    assert_save_load_round_trip(spark, tmp_path, student)


def test_rbf_svm_matches_reference_with_all_rows_as_landmarks(
    spark, training, tmp_path
):
    options = StudentOptions(
        "svm", kernel="rbf", gamma=1.0, n_landmarks=160, calibration_folds=1
    )
    student = DEFAULT_MODEL_ID(training, options, "classification")
    expected = reference_margins(
        np.exp(-((X[:, None] - X) ** 2).sum(axis=2)), np.full(160, True)
    )
    np.testing.assert_allclose(student.margins(DATASET.rows), expected, atol=0.005)
    assert student.importances(12) is None
    assert_save_load_round_trip(spark, tmp_path, student)


def test_naive_bayes_matches_dense_reference_and_skips_empty_class(
    spark, training, tmp_path
):
    train_df = training.rows.selectExpr(
        "* EXCEPT (target)", "array_append(target, 0D) AS target"
    )
    options = StudentOptions("naive_bayes", var_smoothing=0.01)
    student = DEFAULT_MODEL_ID(TrainingSet.of(train_df, 12), options, "classification")
    logits = []
    for weights in CLASS_SHARES.T * WEIGHTS:
        squared_diffs = (X - np.average(X, 0, weights)) ** 2
        variance = np.average(squared_diffs, 0, weights) + 0.01 * X.var(axis=0).max()
        logits.append(
            np.log(weights.sum())
            - (squared_diffs / variance + np.log(variance)).sum(1) / 2
        )
    expected = np.column_stack(
        [brute_force.softmax(np.transpose(logits)), np.zeros(160)]
    )
    np.testing.assert_allclose(
        student.predict(DATASET.rows)["probs"], expected, atol=1e-9
    )
    assert_save_load_round_trip(spark, tmp_path, student)
