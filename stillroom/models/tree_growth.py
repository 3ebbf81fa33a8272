"""Tree training on soft targets and sparse features, with one Spark query per level.

Spark ML's trees are unsuitable here: they densify every sparse row, have no minimum node size for
splitting, compute entropy only over hard labels, and merge sibling leaves that predict the same
class, which discards the probabilities being distilled.

Feature values are binned once. Each task then aggregates the non-zero entries of its rows into
histogram cells keyed by node, feature and bin. A single shuffle co-locates cells with the same key,
and the tasks that merge them select the best splits. Zeros are never counted; their statistics are
derived by subtraction from the node totals. A cell stores one sum per class, or only the sum for
class 1 in the binary case.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stillroom.functions.sql import literal
from stillroom.models.base import MIN_ROWS_PER_TASK, TrainingSet
from stillroom.models.binned_rows import bin_training_set
from stillroom.models.cut_points import GRID_SIZE, CutPoints
from stillroom.models.forest import TREES_PER_GROUP, Forest
from stillroom.models.sparse import to_matrix
from stillroom.models.tree_histograms import (
    CandidateFeatures,
    Frontier,
    histogram_cells,
    splitmix64,
    bootstrap_counts,
)
from stillroom.models.tree_splits import (
    CELLS_SCHEMA,
    BEST_SPLIT_MARKER,
    HistogramCells,
    HistogramPartitioner,
    SplitSearch,
    deserialize_cells,
    select_best_splits,
    impurity,
    joined,
)
from stillroom.operators.ordering import summed
from stillroom.options import StudentOptions
from stillroom.sources.files import checkpoint_df
from stillroom.sources.tables import MAX_MODEL_ROWS

# Target number of partial histograms (one per task, node and feature) per shuffle partition.
_HISTOGRAMS_PER_LOT = 100_000
_TREE_PLAN_DTYPE = [
    ("key", np.uint64),
    ("bootstrap", bool),
    ("max_depth", np.int64),
    ("min_split", np.int64),
    ("min_leaf", np.int64),
]


def n_trees(options: StudentOptions) -> int:
    """Return the number of trees in a student model."""
    return options.n_estimators if options.model_type == "random_forest" else 1


def n_candidates(max_features: str | float | None, n_features: int) -> int:
    """Return the number of candidate features sampled for each split."""
    by_name = {
        None: n_features,
        "sqrt": math.isqrt(n_features),
        "log2": math.log2(n_features),
    }
    if max_features in by_name:
        requested = by_name[max_features]
    else:
        requested = (
            max_features if isinstance(max_features, int) else max_features * n_features
        )
    return min(max(int(requested), 1), n_features)


def _root_sums(rows: DataFrame, training: TrainingSet, plans: np.ndarray) -> np.ndarray:
    """Return the count, weight and weighted class sums (axis 0) of each tree's sample."""
    dataset_sums = np.append(
        [training.n_rows, training.weight], training.weight * training.mean_target
    )
    if not plans["bootstrap"].any():
        return np.outer(dataset_sums, np.ones(len(plans)))
    groups = np.array_split(plans, math.ceil(len(plans) / TREES_PER_GROUP))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(plans), len(dataset_sums)))
        for batch in batches:
            unweighted = np.column_stack(
                [np.ones(batch.num_rows), to_matrix(batch["target"])]
            )
            weighted = batch["sample_weight"].to_numpy()[:, None] * unweighted
            counts = (bootstrap_counts(group, batch["row_hash"]) for group in groups)
            sums += np.vstack(
                [np.column_stack([(x > 0).sum(axis=1), x @ weighted]) for x in counts]
            )
        yield pa.record_batch({"place": np.arange(sums.size), "total": sums.ravel()})

    partial_sums = rows.drop("features").mapInArrow(
        sum_partition, "place bigint, total double"
    )
    totals = summed(partial_sums, ["place"]).toArrow().sort_by("place")["total"]
    return totals.to_numpy().reshape(len(plans), -1).T


def _build_leaves(
    first_id: int,
    tree: np.ndarray,
    sums: np.ndarray,
    criterion: str,
    mean_target: float | np.ndarray,
) -> dict:
    """Build leaf node arrays from ``sums``. Empty leaves predict the global ``mean_target``."""
    count, weight = sums[:2]
    probs = (sums[2:] / np.where(weight > 0, weight, 1)).clip(0, 1)
    value = probs.T.reshape(len(tree), *np.shape(mean_target))
    value[weight == 0] = mean_target
    return {
        "node_id": first_id + np.arange(len(tree)),
        "tree": tree,
        **{name: np.full(len(tree), -1) for name in ("left", "right", "feature")},
        "threshold": np.zeros(len(tree)),
        "impurity": impurity(criterion, sums),
        "n_samples": count.astype(np.int64),
        "weight": weight,
        "value": value,
    }


def _apply_splits(
    forest: Forest, splits: HistogramCells, criterion: str, cuts: CutPoints
) -> Forest:
    """Return the forest with all new left children appended, followed by all new right children."""
    parents = splits.node
    right_sums = splits.sums[:-1]
    sums = np.hstack([forest.sums[:, parents] - right_sums, right_sums])
    trees = forest.tree[parents]
    children = _build_leaves(
        len(forest.tree), np.tile(trees, 2), sums, criterion, forest.value[0]
    )
    nodes = {
        name: np.concatenate([old, children[name]])
        for name, old in forest.arrays().items()
    }
    nodes["left"][parents], nodes["right"][parents] = children["node_id"].reshape(
        2, len(parents)
    )
    nodes["feature"][parents] = splits.feature
    nodes["threshold"][parents] = cuts.thresholds(
        splits.feature, splits.keys % GRID_SIZE
    )
    return Forest(**nodes)


def _sparing_the_larger(
    forest: Forest, is_open: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Plan histogram subtraction, which derives the larger sibling instead of aggregating it.

    Return a mask of the nodes to aggregate, and each node's derived child (-1 if none).
    """
    left_is_larger = forest.n_samples[forest.left] >= forest.n_samples[forest.right]
    larger, smaller = np.where(
        left_is_larger, [forest.left, forest.right], [forest.right, forest.left]
    )
    can_subtract = ~forest.is_leaf & is_open[larger]
    is_counted = is_open.copy()
    is_counted[larger[can_subtract]], is_counted[smaller[can_subtract]] = False, True
    return is_counted, np.where(can_subtract, larger, -1)


def _find_equivalent_nodes(
    equiv_ids: np.ndarray, is_open: np.ndarray, min_leaf: np.ndarray
) -> np.ndarray:
    """Return the open nodes (axis 0) that use each node's histogram, padded with -1.

    Nodes with equal ``equiv_ids`` have the same rows and candidate features, so they all use the
    histogram of the one with the smallest ``min_leaf``.
    """
    nodes = np.flatnonzero(is_open)
    nodes = nodes[np.lexsort((min_leaf[nodes], equiv_ids[nodes]))]
    group_start = np.searchsorted(equiv_ids[nodes], equiv_ids[nodes])
    rank = np.arange(len(nodes)) - group_start
    equiv_nodes = np.full((rank.max() + 1, len(equiv_ids)), -1)
    equiv_nodes[rank, nodes[group_start]] = nodes
    return equiv_nodes


def _assign_group_ids(*columns: np.ndarray) -> np.ndarray:
    """Assign a zero-based id to each distinct combination of column values."""
    return np.unique(np.column_stack(columns), axis=0, return_inverse=True)[1].ravel()


def _build_tree_plans(options: StudentOptions) -> list[tuple]:
    tree_ids = np.arange(n_trees(options), dtype=np.uint64)
    keys = splitmix64(tree_ids ^ splitmix64(np.array([options.seed])))
    bootstrap = options.model_type == "random_forest"
    min_split = max(options.min_samples_split, 2 * options.min_samples_leaf)
    limits = (options.max_depth, min_split, options.min_samples_leaf)
    return [(key, bootstrap, *limits) for key in keys]


def shared_settings(options: StudentOptions) -> tuple:
    """Return the settings that must match for students to be trained together."""
    return options.criterion, options.max_features, options.max_bins, options.seed


def grow_forests(
    training: TrainingSet,
    students: Sequence[StudentOptions],
    on_level: Callable[[], None] = lambda: None,
) -> list[Forest]:
    """Grow the trees of several students in shared passes over the data.

    Each result is the same as if the student were trained alone. ``on_level`` is called once the
    roots are built, and again after each split search. Fits on the same features can reuse the
    output of ``bin_training_set``.
    """
    settings = set(map(shared_settings, students))
    if len(settings) != 1:
        raise ValueError(
            "students grown together must share criterion, features, bins and seed"
        )
    [(criterion, max_features, max_bins, seed)] = settings
    training = bin_training_set(training, max_bins)
    n_features = training.n_features
    subset_size = n_candidates(max_features, n_features)
    plans = np.array(
        [plan for options in students for plan in _build_tree_plans(options)],
        _TREE_PLAN_DTYPE,
    )
    row_hash = f"xxhash64(review_id, {literal(seed)}) AS row_hash"
    rows = training.rows.selectExpr("* EXCEPT (review_id)", row_hash)
    max_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitions_per_node = (
        math.ceil(training.n_rows / MIN_ROWS_PER_TASK)
        * subset_size
        / _HISTOGRAMS_PER_LOT
    )

    family = np.arange(len(plans))
    sums = _root_sums(rows, training, plans)
    forest = Forest(**_build_leaves(0, family, sums, criterion, training.mean_target))
    path_hash = plans["key"]
    n_levels = plans["max_depth"].max()
    parent_cells = None
    partitioner = None
    # With histogram subtraction, every tree needs its own histograms to pass on to child nodes.
    equiv_ids = (
        family
        if subset_size == n_features
        else _assign_group_ids(plans["key"], plans["bootstrap"])
    )
    on_level()
    for depth in range(n_levels):
        plan = plans[forest.tree]
        is_open = (forest.depth == depth) & (depth < plan["max_depth"])
        is_open &= (forest.n_samples >= plan["min_split"]) & (forest.impurity > 1e-12)
        if not (n_open := int(is_open.sum())):
            break
        if len(forest.tree) + 2 * n_open > MAX_MODEL_ROWS:
            raise ValueError(
                f"the trees would exceed {MAX_MODEL_ROWS:,} nodes; set lower limits"
            )
        equiv_nodes = _find_equivalent_nodes(equiv_ids, is_open, plan["min_leaf"])
        is_counted, larger_child = equiv_nodes[0] >= 0, np.full(len(is_open), -1)
        if parent_cells is not None:
            is_counted, larger_child = _sparing_the_larger(forest, is_open)
        candidates = CandidateFeatures(
            np.random.default_rng([seed, depth]).permutation(n_features), subset_size
        )
        first_slot = (path_hash % np.uint64(n_features)).astype(np.int64)
        frontiers = [
            Frontier(
                group,
                plan[ids[group.roots]],
                is_counted[ids],
                first_slot[ids],
                candidates,
            )
            for group in forest.leading_to(is_counted).groups()
            if is_counted[ids := group.node_id].any()
        ]
        level_partitioner = HistogramPartitioner.for_families(
            n_open, partitions_per_node, max_partitions
        )
        partitioner = partitioner or level_partitioner
        cells = histogram_cells(rows, frontiers, n_features, family, partitioner)
        cells = cells if parent_cells is None else cells.union(parent_cells)
        shuffled = cells.repartitionById(partitioner.n, "lot")

        # A histogram is only guaranteed to cover the children's candidates if it has all features.
        partitioner = (
            level_partitioner
            if subset_size == n_features and depth + 1 < n_levels
            else None
        )
        node_arrays = (
            forest.sums,
            plan["min_leaf"],
            is_open,
            family,
            larger_child,
            equiv_nodes,
        )
        results = shuffled.mapInArrow(
            SplitSearch(criterion, *node_arrays, partitioner).in_lot, CELLS_SCHEMA
        )
        if partitioner:
            results = checkpoint_df(results)
            parent_cells = results.filter(f"lot != {BEST_SPLIT_MARKER}")
        if partition_splits := list(
            deserialize_cells(results.filter(f"lot = {BEST_SPLIT_MARKER}").toArrow())
        ):
            splits = select_best_splits(joined(partition_splits))
            forest = _apply_splits(forest, splits, criterion, training.cuts)
            parent_hash = path_hash[splits.node]
            path_hash = np.concatenate(
                [path_hash, splitmix64(parent_hash), splitmix64(~parent_hash)]
            )
            family = np.concatenate([family, splits.node, splits.node])
            left_equiv_ids = len(equiv_ids) + _assign_group_ids(
                equiv_ids[splits.node], splits.feature, splits.keys % GRID_SIZE
            )
            equiv_ids = np.concatenate(
                [equiv_ids, left_equiv_ids, left_equiv_ids + len(left_equiv_ids)]
            )
        on_level()

    ends = np.cumsum([n_trees(options) for options in students])
    return [
        forest.trees(end - n_trees(options), end)
        for options, end in zip(students, ends)
    ]
