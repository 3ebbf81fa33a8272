"""Validate tree training against an exhaustive split search on a dense matrix."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.ml.linalg import Vectors

from stillroom.models import tree_growth, tree_histograms
from stillroom.models.base import TrainingSet
from stillroom.models.binned_rows import BinnedRows, bin_training_set
from stillroom.models.cut_points import GRID_SIZE, CutPoints
from stillroom.models.forest import TreeStudent
from stillroom.models.tree_growth import grow_forests, n_candidates
from stillroom.models.tree_histograms import (
    CandidateFeatures,
    splitmix64,
    bootstrap_counts,
)
from stillroom.options import StudentOptions
from tests import brute_force

PROBLEM = brute_force.SyntheticDataset(600, 30)
TREE_OPTIONS = StudentOptions(
    max_depth=4, min_samples_split=40, min_samples_leaf=8, max_features=None
)
FOREST_OPTIONS = replace(
    TREE_OPTIONS, model_type="random_forest", n_estimators=20, max_features="sqrt"
)


@pytest.fixture(scope="module")
def training(spark):
    return PROBLEM.on_spark(spark)


@pytest.fixture(scope="module")
def forest(training):
    return grow_forests(training, [FOREST_OPTIONS])[0]


def compute_weighted_impurity(rows, criterion):
    total_weight = PROBLEM.weights[rows].sum()
    positive_rate = PROBLEM.weights[rows] @ PROBLEM.targets[rows] / total_weight
    if criterion == "gini":
        return total_weight * 2 * positive_rate * (1 - positive_rate)
    return -total_weight * sum(
        p * np.log2(p) for p in (positive_rate, 1 - positive_rate) if p > 0
    )


def split_rows(rows, feature, threshold):
    left_mask = PROBLEM.features[rows, feature] <= threshold
    return rows[left_mask], rows[~left_mask]


@pytest.mark.parametrize("criterion", ["gini", "entropy"])
def test_every_node_has_correct_statistics_and_best_split(training, criterion):
    [tree] = grow_forests(training, [replace(TREE_OPTIONS, criterion=criterion)])
    [leaf_indices], stack = tree.leaves(PROBLEM.rows), [(0, np.arange(training.n_rows))]
    assert tree.depth.max() == TREE_OPTIONS.max_depth
    cut_points = CutPoints.of(training, TREE_OPTIONS.max_bins)
    while stack:
        node, rows = stack.pop()
        weights = PROBLEM.weights[rows]
        assert tree.n_samples[node] == len(rows)
        assert tree.weight[node] == pytest.approx(weights.sum())
        assert tree.value[node] == pytest.approx(
            weights @ PROBLEM.targets[rows] / weights.sum()
        )
        assert tree.impurity[node] == pytest.approx(
            compute_weighted_impurity(rows, criterion) / weights.sum()
        )
        splits = (
            split_rows(rows, key // GRID_SIZE, key % GRID_SIZE / GRID_SIZE)
            for key in cut_points.keys
        )
        valid_splits = [
            split
            for split in splits
            if min(map(len, split)) >= TREE_OPTIONS.min_samples_leaf
        ]
        can_split = (
            len(rows) >= TREE_OPTIONS.min_samples_split
            and tree.depth[node] < TREE_OPTIONS.max_depth
        )
        assert tree.is_leaf[node] == (not (can_split and valid_splits))
        if tree.is_leaf[node]:
            assert (leaf_indices[rows] == node).all()
            continue
        chosen_split = split_rows(rows, tree.feature[node], tree.threshold[node])
        impurities = [
            sum(compute_weighted_impurity(x, criterion) for x in split)
            for split in (chosen_split, *valid_splits)
        ]
        assert impurities[0] == pytest.approx(min(impurities[1:]))
        stack += zip((tree.left[node], tree.right[node]), chosen_split)


def test_histogram_subtraction_aggregates_only_smaller_children_and_preserves_trees(
    training, monkeypatch
):
    options = replace(FOREST_OPTIONS, n_estimators=3, max_depth=3, max_features=None)
    sample_counts = []

    def spy_histogram_cells(rows, frontiers, *args):
        sample_counts.append(
            sum(x.forest.n_samples[x.is_counted].sum() for x in frontiers)
        )
        return tree_histograms.histogram_cells(rows, frontiers, *args)

    def skip_subtraction(forest, is_open):
        return is_open, np.full(len(is_open), -1)

    monkeypatch.setattr(tree_growth, "histogram_cells", spy_histogram_cells)
    with monkeypatch.context() as patch:
        patch.setattr(tree_growth, "_HISTOGRAMS_PER_LOT", 7)
        [with_subtraction] = grow_forests(training, [options])
    monkeypatch.setattr(tree_growth, "_sparing_the_larger", skip_subtraction)
    [without_subtraction] = grow_forests(training, [options])
    assert sum(sample_counts[1:3]) < sum(sample_counts[4:]) / 2
    for name, values in without_subtraction.arrays().items():
        np.testing.assert_allclose(
            getattr(with_subtraction, name), values, atol=1e-9, err_msg=name
        )


def test_forests_with_different_leaf_sizes_share_histograms_for_identical_nodes(
    training, monkeypatch
):
    param_grid = [
        replace(FOREST_OPTIONS, max_depth=3, min_samples_leaf=size) for size in (25, 2)
    ]
    independent_fits = [grow_forests(training, [options])[0] for options in param_grid]
    node_counts = []

    def spy_histogram_cells(rows, frontiers, *args):
        node_counts.append(sum(x.is_counted.sum() for x in frontiers))
        return tree_histograms.histogram_cells(rows, frontiers, *args)

    monkeypatch.setattr(tree_growth, "histogram_cells", spy_histogram_cells)
    monkeypatch.setattr(tree_histograms, "MIN_TREES_FOR_ARCS", 1)
    monkeypatch.setattr(tree_histograms, "_N_ARCS", 8)
    for actual, expected in zip(grow_forests(training, param_grid), independent_fits):
        for name in expected.arrays().keys() - {"node_id"}:
            np.testing.assert_allclose(
                getattr(actual, name), getattr(expected, name), atol=1e-9
            )
    assert node_counts[0] == FOREST_OPTIONS.n_estimators and len(
        independent_fits[0].tree
    ) < len(independent_fits[1].tree)


def test_cut_points_are_per_feature_quantiles(training):
    features, steps = np.divmod(CutPoints.of(training, 5).keys, GRID_SIZE)
    assert list(steps[features == 29]) == [0]
    for feature in (0, 10):
        values = PROBLEM.features[:, feature]
        quantile_levels = [
            np.mean(values[values > 0] <= threshold)
            for threshold in steps[features == feature] / GRID_SIZE
        ]
        np.testing.assert_allclose(quantile_levels, [0, 0.25, 0.5, 0.75], atol=0.03)


def test_binned_rows_store_lower_bin_edges_and_reach_same_leaves(training, forest):
    cut_keys = CutPoints.of(training, FOREST_OPTIONS.max_bins).keys.astype(int)
    binned_table = (
        bin_training_set(training, FOREST_OPTIONS.max_bins)
        .rows.toArrow()
        .sort_by("review_id")
    )
    packed = binned_table["features"].combine_chunks()
    assert sum(map(len, packed.to_pylist())) == 2 * np.count_nonzero(PROBLEM.features)
    rows = BinnedRows(packed, training.n_features)
    expected = [
        (
            row,
            feature,
            cut_keys[
                cut_keys < (feature + PROBLEM.features[row, feature]) * GRID_SIZE
            ].max()
            % GRID_SIZE,
        )
        for row, feature in zip(*PROBLEM.features.nonzero())
    ]
    assert list(zip(rows.row, rows.feature, rows.step)) == expected
    expected_leaves = forest.leaves(PROBLEM.rows)
    for row_slice in (slice(None), slice(1, 3), slice(5, 200)):
        actual_leaves = forest.leaves(
            BinnedRows(packed[row_slice], training.n_features)
        )
        np.testing.assert_array_equal(actual_leaves, expected_leaves[:, row_slice])


def test_fit_on_binned_data_does_not_recompute_cut_points(training, monkeypatch):
    stump_options = replace(TREE_OPTIONS, max_depth=1)
    [expected] = grow_forests(training.balanced(), [stump_options])
    binned_training = bin_training_set(training, TREE_OPTIONS.max_bins)
    monkeypatch.delattr(CutPoints, "of")
    [tree] = grow_forests(binned_training.balanced(), [stump_options])
    for name, values in expected.arrays().items():
        np.testing.assert_allclose(getattr(tree, name), values, atol=1e-9, err_msg=name)
    with pytest.raises(ValueError, match="32 bins, not 4"):
        grow_forests(binned_training, [replace(stump_options, max_bins=4)])


def test_explicit_zeros_and_negative_values_are_routed_like_implicit_zeros(spark):
    values = [-0.5, -0.25, 0.0, 0.5, 3.0] * 8
    rows = [
        (k, Vectors.sparse(100, [99], [x]), float(x > 0), 1.0)
        for k, x in enumerate(values)
    ]
    df = spark.createDataFrame(
        rows, ["review_id", "features", "target", "sample_weight"]
    )
    [tree] = grow_forests(
        TrainingSet.of(df, 100), [replace(TREE_OPTIONS, min_samples_split=2)]
    )
    assert (tree.feature[0], tree.threshold[0]) == (99, 0)
    assert list(tree.n_samples) == [40, 24, 16] and list(tree.value[1:]) == [0, 1]


def test_finds_split_near_top_of_feature_range(spark):
    values = np.linspace(0.8, 0.99, 20).tolist()
    rows = [
        (k, Vectors.sparse(1, [0], [x]), float(x > 0.905), 1.0)
        for k, x in enumerate(values)
    ]
    df = spark.createDataFrame(
        rows, ["review_id", "features", "target", "sample_weight"]
    )
    [tree] = grow_forests(
        TrainingSet.of(df, 1), [replace(TREE_OPTIONS, min_samples_split=2)]
    )
    assert 0.9 <= tree.threshold[0] < 0.91 and list(tree.value[1:]) == [0, 1]


def test_forest_bootstraps_respects_min_samples_and_fits_training_data(forest):
    in_bag_fractions = forest.n_samples[forest.roots] / len(PROBLEM.targets)
    assert len(set(in_bag_fractions)) > 5 and in_bag_fractions.mean() == pytest.approx(
        1 - 1 / np.e, abs=0.02
    )
    assert len(set(forest.feature[forest.roots])) > 3
    assert forest.n_samples[forest.is_leaf].min() >= FOREST_OPTIONS.min_samples_leaf
    assert forest.n_samples[~forest.is_leaf].min() >= FOREST_OPTIONS.min_samples_split
    student = TreeStudent("random_forest", "classification", forest)
    assert (
        brute_force.auc(PROBLEM.targets > 0.5, student.predict(PROBLEM.rows)["prob_1"])
        > 0.85
    )
    assert student.importances(30).sum() == pytest.approx(1)


def test_partitioning_and_early_flushes_do_not_change_forest(
    spark, forest, monkeypatch
):
    monkeypatch.setattr(tree_histograms, "MAX_CELLS_PER_TASK", 100)
    [refitted] = grow_forests(PROBLEM.on_spark(spark, n_partitions=1), [FOREST_OPTIONS])
    for name, values in forest.arrays().items():
        np.testing.assert_allclose(
            getattr(refitted, name), values, atol=1e-9, err_msg=name
        )


def test_task_retries_do_not_change_forest(training, forest, tmp_path, monkeypatch):
    original_add = tree_histograms._Histogram.add

    def fail_on_first_attempt(histogram, *args):
        if len(histogram.keys) and TaskContext.get().attemptNumber() == 0:
            (tmp_path / "failed").touch()
            raise InterruptedError
        original_add(histogram, *args)

    monkeypatch.setattr(tree_histograms._Histogram, "add", fail_on_first_attempt)
    [stumps] = grow_forests(training, [replace(FOREST_OPTIONS, max_depth=1)])
    assert (tmp_path / "failed").exists()
    np.testing.assert_array_equal(stumps.n_samples, forest.n_samples[forest.depth <= 1])
    np.testing.assert_allclose(stumps.value, forest.value[forest.depth <= 1])


def test_pruned_forest_matches_fit_with_stricter_options(training, forest):
    strict_options = replace(
        FOREST_OPTIONS, n_estimators=5, max_depth=3, min_samples_split=120
    )
    _, strict_forest = grow_forests(
        training, [replace(strict_options, min_samples_leaf=30), strict_options]
    )
    subforest = forest.trees(0, 5)
    pruned_predictions = subforest.value[subforest.cut_back(3, 120)][
        subforest.leaves(PROBLEM.rows)
    ]
    np.testing.assert_allclose(
        pruned_predictions, strict_forest.value[strict_forest.leaves(PROBLEM.rows)]
    )


def test_constant_target_produces_single_node_tree(training):
    df = training.rows.selectExpr("* EXCEPT (target)", "0.3D AS target")
    [tree] = grow_forests(replace(training, rows=df, mean_target=0.3), [TREE_OPTIONS])
    assert tree.text([]).startswith("|--- weights:") and len(tree.node_id) == 1


@pytest.mark.parametrize(
    ("max_features", "expected"),
    [
        ("sqrt", 70),
        ("log2", 12),
        (None, 5000),
        (1, 1),
        (1.0, 5000),
        (0.1, 500),
        (9999, 5000),
    ],
)
def test_candidate_feature_count(max_features, expected):
    assert n_candidates(max_features, 5000) == expected


@pytest.mark.parametrize("width", [1, 4, 9])
def test_candidate_list_matches_membership_check(width):
    indices = np.arange(9)
    candidates = CandidateFeatures(np.random.default_rng(0).permutation(indices), width)
    for slot, slot_features in enumerate(candidates.of(indices)):
        assert list(np.flatnonzero(candidates.include(slot, indices))) == sorted(
            slot_features
        )


def test_bootstrap_counts_are_poisson_and_independent_across_trees():
    keys = splitmix64(np.arange(4))
    plans = np.array(
        [(key, True) for key in keys], [("key", np.uint64), ("bootstrap", bool)]
    )
    counts = bootstrap_counts(
        plans, pa.array(splitmix64(np.arange(50_000)).view(np.int64))
    )
    np.testing.assert_allclose(counts.mean(axis=1), 1, atol=0.02)
    np.testing.assert_allclose(np.cov(counts), np.eye(4), atol=0.03)
