"""Test multiclass distillation against dense NumPy references and the binary jobs."""

from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest

from stillroom.models.base import TrainingSet
from stillroom.models.catalog import DEFAULT_MODEL_ID
from stillroom.models.cut_points import GRID_SIZE, CutPoints
from stillroom.models.lbfgs import minimise
from stillroom.operators import frame
from stillroom.operators.teacher_outputs import MARGIN_COLUMNS
from stillroom.options import StudentOptions
from stillroom.sources.files import checkpoint_df
from stillroom.sources.stored import current_version
from tests import brute_force

PROBLEM = brute_force.SyntheticDataset(300, 12)
CLASS_WEIGHTS = (
    np.random.default_rng(0).dirichlet(np.ones(4), 300) + PROBLEM.features[:, :4]
)
CLASS_WEIGHTS /= CLASS_WEIGHTS.sum(axis=1, keepdims=True)


@pytest.fixture(scope="module")
def training(spark):
    targets_df = spark.createDataFrame(
        zip(range(-3, 300), CLASS_WEIGHTS.tolist()), ["review_id", "target"]
    )
    train_df = PROBLEM.on_spark(spark).rows.drop("target").join(targets_df, "review_id")
    return TrainingSet.of(checkpoint_df(train_df), 12)


@pytest.mark.parametrize("criterion", ["gini", "entropy"])
def test_multiclass_tree_selects_optimal_splits(training, criterion):
    def weighted_impurity(indices):
        class_probs = np.average(CLASS_WEIGHTS[indices], 0, PROBLEM.weights[indices])
        impurity = (
            1 - class_probs @ class_probs
            if criterion == "gini"
            else -class_probs @ np.log2(class_probs)
        )
        return PROBLEM.weights[indices].sum() * impurity

    def split_indices(indices, feature, threshold):
        left_mask = PROBLEM.features[indices, feature] <= threshold
        return indices[left_mask], indices[~left_mask]

    options = StudentOptions(criterion=criterion, max_depth=2, max_features=None)
    tree = DEFAULT_MODEL_ID(training, options, "classification").forest
    cut_points = CutPoints.of(training, options.max_bins)
    queue = [(0, np.arange(300))]
    assert len(tree.tree) == 7
    for node, indices in queue:
        mean = np.average(CLASS_WEIGHTS[indices], 0, PROBLEM.weights[indices])
        np.testing.assert_allclose(tree.value[node], mean)
        if not tree.is_leaf[node]:
            selected_split = split_indices(
                indices, tree.feature[node], tree.threshold[node]
            )
            splits = (
                split_indices(indices, key // GRID_SIZE, key % GRID_SIZE / GRID_SIZE)
                for key in cut_points.keys
            )
            min_impurity = min(
                sum(map(weighted_impurity, x)) for x in splits if min(map(len, x)) >= 10
            )
            assert sum(map(weighted_impurity, selected_split)) == pytest.approx(
                min_impurity
            )
            queue += zip((tree.left[node], tree.right[node]), selected_split)


def test_multiclass_supported_by_balanced_forest_and_rejected_by_regressor(training):
    options = StudentOptions("random_forest", "balanced", n_estimators=40, max_depth=1)
    student = DEFAULT_MODEL_ID(training, options, "classification")
    np.testing.assert_allclose(student.predict(PROBLEM.rows)["probs"].sum(axis=1), 1)
    np.testing.assert_allclose(student.forest.value[:40].mean(axis=0), 0.25, atol=0.01)
    with pytest.raises(ValueError, match="two classes"):
        DEFAULT_MODEL_ID(training, replace(options, model_type="svm"), "regression")


@pytest.mark.parametrize(("l1", "l2"), [(0, 1), (0, 0), (0.5, 0), (0.3, 0.3)])
def test_solver_meets_optimality_conditions_in_few_evaluations(l1, l2):
    features, gradients = PROBLEM.features, []

    def loss_and_gradient(coef):
        probs = brute_force.softmax(features @ coef.reshape(12, 4))
        gradients.append((features.T @ (probs - CLASS_WEIGHTS)).ravel() + l2 * coef)
        return (
            l2 * coef @ coef / 2 - np.sum(CLASS_WEIGHTS * np.log(probs)),
            gradients[-1],
        )

    curvature = 0.2 * (features**2).sum(axis=0).repeat(4) + l2 + 1e-9
    coef, converged = minimise(loss_and_gradient, np.full(48, l1), curvature, 100, 1e-6)
    np.testing.assert_allclose(
        gradients[-1][coef != 0], -l1 * np.sign(coef[coef != 0]), atol=1e-4
    )
    assert converged and len(gradients) < 50 and np.abs(gradients[-1]).max() < l1 + 1e-4
    assert not minimise(loss_and_gradient, np.full(48, l1), curvature, 2, 1e-6)[1]
