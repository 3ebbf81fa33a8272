"""Test SVM probability calibration on out-of-fold margins."""

import hashlib

import numpy as np
import pytest

from stillroom.models.base import TrainingSet
from stillroom.models.catalog import TextModel
from stillroom.models.svm import cross_fit
from stillroom.options import StudentOptions
from stillroom.plans import students
from stillroom.plans.inputs import JobInputs
from tests import brute_force
from tests.support import to_indexed_pandas, load_json


def calibration_error(labels, probabilities):
    bins = np.minimum(10 * probabilities, 9).astype(int)
    return np.abs(np.bincount(bins, labels - probabilities)).sum() / len(labels)


def test_calibration_curve_is_fitted_on_out_of_fold_margins(spark, tiny, tmp_path):
    predictions = to_indexed_pandas(
        students.svm_cross_calibration(spark, tiny, str(tmp_path))
    )
    train = predictions.query("split == 'train'")
    test = predictions.query("split == 'test'")
    digests = (
        hashlib.md5(f"{review_id}:42".encode()).hexdigest() for review_id in train.index
    )
    assert list(train.fold_no) == [int(digest[:8], 16) % 5 for digest in digests]

    corpus = brute_force.Corpus(tiny)
    features = brute_force.Tfidf(corpus.train.text, corpus.stop_words)(
        corpus.taught.text
    )
    targets = corpus.targets()
    weights = brute_force.balanced_weights(corpus.taught.label)
    ones = np.ones(len(train))
    is_held_out = (train.fold_no == 2).to_numpy()
    hinge_args = (
        ones,
        weights * targets * ~is_held_out,
        -ones,
        weights * (1 - targets) * ~is_held_out,
    )
    expected_margins = brute_force.solve_kernel_svm(features @ features.T, *hinge_args)
    assert (
        np.corrcoef(train.margin[is_held_out], expected_margins[is_held_out])[0, 1]
        > 0.95
    )
    residuals = weights * (train.prob_1 - targets)
    np.testing.assert_allclose(
        [residuals.sum(), residuals @ train.margin], 0, atol=1e-3
    )

    metrics = load_json(tmp_path / "metrics.json")
    assert metrics["ece"] == pytest.approx(calibration_error(test.label, test.prob_1))
    rescored_df = TextModel.load(spark, str(tmp_path)).score(
        JobInputs(spark, tiny).labelled("test")
    )
    np.testing.assert_allclose(to_indexed_pandas(rescored_df).prob_1, test.prob_1)


def test_out_of_fold_calibration_generalizes_better_than_in_sample(spark):
    dataset = brute_force.SyntheticDataset(1200, 200)
    labels = (dataset.targets > 0.5).astype(int)
    train_df = dataset.on_spark(spark, 1).rows.where("review_id < 147")
    hard_label_df = train_df.selectExpr(
        "review_id", "features", "target > 0.5 AS target", "1 AS sample_weight"
    )
    training = TrainingSet.of(hard_label_df, 200)
    ece_by_folds = {}
    for n_folds in (1, 3):
        options = StudentOptions(
            kernel="linear", c=10, max_iter=30, calibration_folds=n_folds
        )
        probabilities = cross_fit(training, options).student.predict(dataset.rows)[
            "prob_1"
        ]
        ece_by_folds[n_folds] = calibration_error(labels[150:], probabilities[150:])
    assert ece_by_folds[3] < ece_by_folds[1] / 2

    single_class_fit = cross_fit(
        training, options, hard_label_df.selectExpr("review_id", "1 AS label")
    )
    assert single_class_fit.held_out(training.rows).where("raw_score != 0").isEmpty()
    assert np.isfinite(single_class_fit.student.curve).all()
