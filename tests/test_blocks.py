"""Test training-block products against a dense matrix, and the solver that iterates over blocks."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from stillroom.models import conditioning
from stillroom.models.blocks import BlockDataset, in_blocks
from stillroom.models.catalog import DEFAULT_MODEL_ID
from stillroom.options import StudentOptions
from tests import brute_force

DATASET = brute_force.SyntheticDataset(600, 30)
X = np.column_stack([DATASET.features, np.ones(600)])


@pytest.fixture(scope="module")
def training(spark):
    return DATASET.on_spark(spark, n_partitions=2)


@pytest.mark.parametrize("n_rows", [600, 1])
def test_block_products_match_dense_matrix_products(training, n_rows):
    coefs = np.random.default_rng(0).normal(size=(5, 31))
    dense = X[:n_rows]
    subset_df = training.rows.filter(f"review_id < {n_rows - 3}")
    with in_blocks(replace(training, rows=subset_df)) as blocks:
        actual = blocks.total(
            lambda block: block.feature_sums(block.outputs(coefs) * block.weight)
        )
        np.testing.assert_allclose(
            blocks.squares(), DATASET.weights[:n_rows] @ dense**2
        )
    np.testing.assert_allclose(
        actual, coefs @ dense.T * DATASET.weights[:n_rows] @ dense
    )
    assert not blocks.packed.is_cached


@pytest.mark.parametrize("model_type", ["svm", "linear"])
def test_preconditioning_converges_to_same_model_in_fewer_passes(
    training, monkeypatch, model_type
):
    target_expr = "array(0.6D * target + 0.1D, 0.7D - 0.6D * target, 0.2D)"
    mean = training.mean_target
    train_df = training.rows.withColumn("target", F.expr(target_expr))
    means = np.array([0.6 * mean + 0.1, 0.7 - 0.6 * mean, 0.2])
    multiclass_set = replace(training, rows=train_df, mean_target=means)
    original_total = BlockDataset.total
    passes = []
    options = StudentOptions(model_type, kernel="linear", c=100, calibration_folds=1)

    def fit_predict(min_rows):
        monkeypatch.setattr(conditioning, "MIN_ROWS", min_rows)
        monkeypatch.setattr(
            BlockDataset,
            "total",
            lambda *args: passes.append(min_rows) or original_total(*args),
        )
        return DEFAULT_MODEL_ID(multiclass_set, options, "classification").predict(
            DATASET.rows
        )["probs"]

    np.testing.assert_allclose(fit_predict(1), fit_predict(1000), atol=2e-3)
    assert passes.count(1) < passes.count(1000)
