"""Test that the SVMs for all folds are fitted in shared passes over one copy of the data."""

import numpy as np
import pytest

from stillroom.models import blocks, kernels
from stillroom.models.catalog import DEFAULT_MODEL_ID
from stillroom.models.svm import cross_fit
from stillroom.options import StudentOptions
from stillroom.sources.files import checkpoint_root
from tests import brute_force
from tests.support import to_indexed_pandas, local

PROBLEM = brute_force.SyntheticDataset(120, 20)


@pytest.fixture(scope="module")
def training(spark):
    return PROBLEM.on_spark(spark, n_partitions=2)


def test_cross_fit_matches_reference_svm_with_few_spark_jobs(spark, training):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "machines")
    fitted = cross_fit(training, StudentOptions(kernel="linear"))
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("machines")) < 150

    folds = to_indexed_pandas(
        training.rows.selectExpr("review_id", f"{fitted.fold_no} AS fold")
    ).fold
    gram = PROBLEM.features @ PROBLEM.features.T
    ones = np.ones(120)
    for fold in (0, 4):
        weights = PROBLEM.weights * (folds != fold).to_numpy()
        hinge_params = (
            ones,
            weights * PROBLEM.targets,
            -ones,
            weights * (1 - PROBLEM.targets),
        )
        actual = fitted.without_fold[fold].predict(PROBLEM.rows)["raw_score"]
        assert (
            np.abs(actual - brute_force.solve_kernel_svm(gram, *hinge_params)).mean()
            < 0.02
        )


def test_held_out_margins_evaluate_kernel_once_for_all_folds(
    spark, training, monkeypatch
):
    fitted = cross_fit(
        training, StudentOptions(kernel="poly", n_landmarks=8, max_iter=2)
    )
    row_counter = spark.sparkContext.accumulator(0)
    original_higher_terms = kernels.Kernel.higher_terms

    def counting_higher_terms(kernel, rows, landmarks):
        row_counter.add(rows.n_rows)
        return original_higher_terms(kernel, rows, landmarks)

    monkeypatch.setattr(kernels.Kernel, "higher_terms", counting_higher_terms)
    actual = to_indexed_pandas(fitted.held_out(training.rows))
    assert row_counter.value == 120
    fold_scores = [
        model.predict(PROBLEM.rows)["raw_score"] for model in fitted.without_fold
    ]
    np.testing.assert_allclose(
        actual.raw_score, np.choose(actual.fold_no.to_numpy(), fold_scores)
    )


def test_regressor_maps_features_in_blocks_and_leaves_no_checkpoints(
    spark, training, monkeypatch
):
    original_parts = kernels.KernelFeatures.parts
    checkpoint_dir = local(checkpoint_root(spark))

    def size_limited_parts(features, rows):
        if rows.n_rows > 25:
            raise MemoryError
        return original_parts(features, rows)

    monkeypatch.setattr(blocks, "ROWS_PER_BLOCK", 25)
    monkeypatch.setattr(kernels, "N_PROBES", 25)
    monkeypatch.setattr(kernels.KernelFeatures, "parts", size_limited_parts)
    initial_checkpoints = set(checkpoint_dir.iterdir())
    student = DEFAULT_MODEL_ID(
        training, StudentOptions("svm", max_iter=10), "regression"
    )
    assert (
        np.corrcoef(student.predict(PROBLEM.rows)["raw_score"], PROBLEM.targets)[0, 1]
        > 0.8
    )
    assert set(checkpoint_dir.iterdir()) <= initial_checkpoints
