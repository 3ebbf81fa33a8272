"""Decision trees and random forests stored as flat node arrays."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, fields
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructType

from stillroom.models.base import Student, build_prediction_columns
from stillroom.models.sparse import SparseRows, to_arrow_column, to_matrix, sum_by_group

# Number of trees a task processes at a time, which bounds the size of its temporary arrays.
TREES_PER_GROUP = 16
# A split is "busy" if at least this fraction of its tree's rows reach it. Below that, fewer rows
# reach the split than are likely to contain its term.
_BUSY_SHARE = 0.05

RULES_SCHEMA = (
    StructType()
    .add("leaf_id", LongType())
    .add("terms", ArrayType(StringType()))
    .add("thresholds", ArrayType(DoubleType()))
    .add("turns", StringType())
)


@dataclass(eq=False)
class Forest:
    """Node arrays for one or more trees, with each node's zero-based tree index in ``tree``.

    ``left`` and ``right`` are indices into these arrays, or -1 for leaves. Feature values at or
    below ``threshold`` go left. ``value`` is the weighted mean target of the node's training rows:
    the probability of class 1 for binary models, otherwise a row of class probabilities.
    """

    node_id: np.ndarray
    tree: np.ndarray
    left: np.ndarray
    right: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    impurity: np.ndarray
    n_samples: np.ndarray
    weight: np.ndarray
    value: np.ndarray

    def __post_init__(self) -> None:
        self.is_leaf = self.left < 0
        is_root = np.ones(len(self.tree), bool)
        is_root[self.left[~self.is_leaf]] = is_root[self.right[~self.is_leaf]] = False
        self.roots = np.flatnonzero(is_root)[np.argsort(self.tree[is_root])]

        self.depth = np.zeros(len(self.tree), np.int32)
        self.splits_by_depth = []
        nodes = self.roots
        while len(splits := nodes[~self.is_leaf[nodes]]):
            self.splits_by_depth.append(splits)
            nodes = np.concatenate([self.left[splits], self.right[splits]])
            self.depth[nodes] = len(self.splits_by_depth)

        # Precompute the first leaf or non-busy split that an all-zero row reaches from each node.
        is_busy = self.n_samples >= _BUSY_SHARE * self.n_samples[self.roots][self.tree]
        self._busy_by_depth = [
            splits[is_busy[splits]] for splits in self.splits_by_depth
        ]
        self._default_exit = np.arange(len(self.tree))
        default_child = np.where(self.threshold >= 0, self.left, self.right)
        for splits in reversed(self._busy_by_depth):
            self._default_exit[splits] = self._default_exit[default_child[splits]]

    @classmethod
    def from_nodes(cls, nodes: pa.Table, feature_indices: np.ndarray) -> Forest:
        """Build a forest from one model's ``saved_nodes`` and each node's feature vector index."""
        is_leaf = nodes["is_leaf"].to_numpy()

        def get_child_indices(column: str) -> np.ndarray:
            indices = (
                pc.index_in(nodes[column], nodes["node_id"]).fill_null(-1).to_numpy()
            )
            return np.where(is_leaf, -1, indices)

        return cls(
            node_id=nodes["node_id"].to_numpy(),
            tree=np.unique(nodes["tree_no"].to_numpy(), return_inverse=True)[1],
            left=get_child_indices("left_id"),
            right=get_child_indices("right_id"),
            feature=feature_indices,
            threshold=nodes["threshold"].to_numpy(),
            impurity=nodes["impurity"].to_numpy(),
            n_samples=nodes["n_samples"].to_numpy(),
            weight=nodes["weight"].to_numpy(),
            value=to_matrix(nodes["mean_target"]),
        )

    @property
    def n_trees(self) -> int:
        """The number of trees."""
        return len(self.roots)

    @property
    def sums(self) -> np.ndarray:
        """Per-node sample counts, weights and weighted target sums, stacked on the first axis."""
        return np.vstack([self.n_samples, self.weight, self.weight * self.value.T])

    def arrays(self) -> dict[str, np.ndarray]:
        """Return the arrays that define the forest, keyed by field name."""
        return {field.name: getattr(self, field.name) for field in fields(self)}

    def trees(self, start: int, stop: int) -> Forest:
        """Return the trees in ``[start, stop)`` as a new forest, preserving ``node_id``."""
        in_range = (self.tree >= start) & (self.tree < stop)
        subset = {name: values[in_range] for name, values in self.arrays().items()}
        new_indices = np.append(np.cumsum(in_range) - 1, -1)
        subset["left"] = new_indices[subset["left"]]
        subset["right"] = new_indices[subset["right"]]
        subset["tree"] -= start
        return Forest(**subset)

    def groups(self) -> list[Forest]:
        """Split the forest into groups of at most ``TREES_PER_GROUP`` trees."""
        starts = range(0, self.n_trees, TREES_PER_GROUP)
        return [self.trees(start, start + TREES_PER_GROUP) for start in starts]

    def leading_to(self, leaf_mask: np.ndarray) -> Forest:
        """Keep only trees and splits on paths to the selected leaves, preserving ``node_id``."""
        keep_mask = leaf_mask.copy()
        for splits in reversed(self.splits_by_depth):
            keep_mask[splits] = (
                keep_mask[self.left[splits]] | keep_mask[self.right[splits]]
            )
        is_split = keep_mask & ~self.is_leaf
        keep_mask[self.left[is_split]] = keep_mask[self.right[is_split]] = True
        subset = {name: values[keep_mask] for name, values in self.arrays().items()}
        for side in ("left", "right"):
            subset[side] = np.where(
                is_split[keep_mask], np.cumsum(keep_mask)[subset[side]] - 1, -1
            )
        subset["tree"] = np.unique(subset["tree"], return_inverse=True)[1]
        return Forest(**subset)

    def leaves(self, rows: SparseRows) -> np.ndarray:
        """Return the leaf index for each tree and row, with shape ``(n_trees, n_rows)``."""
        reached = self._past_busy_splits(rows)
        flat_idx = np.flatnonzero(~self.is_leaf[reached])
        node = reached[flat_idx]
        row = flat_idx % rows.n_rows
        while len(flat_idx):
            goes_left = rows.at(row, self.feature[node]) <= self.threshold[node]
            reached[flat_idx] = node = np.where(
                goes_left, self.left[node], self.right[node]
            )
            active = np.flatnonzero(~self.is_leaf[node])
            flat_idx = flat_idx[active]
            node = node[active]
            row = row[active]
        return reached.reshape(self.n_trees, rows.n_rows)

    def _past_busy_splits(self, rows: SparseRows) -> np.ndarray:
        """Return the first leaf or non-busy split on the decision path for each tree and row.

        All rows start at the default exit and each split reroutes those that contain its term, so
        the cost scales with the occurrences of the tested terms rather than rows times depth.
        """
        exits = self._default_exit
        reached = np.repeat(exits[self.roots], rows.n_rows)
        visited = np.zeros(len(self.tree), bool)
        visited[exits[self.roots]] = True
        for level in self._busy_by_depth:
            splits = level[visited[exits[level]]]
            split_idx, entry_idx = rows.in_columns(self.feature[splits])
            flat_idx = (self.tree[splits] * rows.n_rows)[split_idx] + rows.row[
                entry_idx
            ]
            active = np.flatnonzero(reached[flat_idx] == exits[splits][split_idx])
            split = splits[split_idx[active]]
            goes_left = rows.value[entry_idx[active]] <= self.threshold[split]
            node = exits[np.where(goes_left, self.left[split], self.right[split])]
            reached[flat_idx[active]] = node
            visited[node] = True
        return reached

    def cut_back(self, max_depth: int, min_samples_split: int) -> np.ndarray:
        """Map each node to itself, or to the ancestor it collapses into under stricter limits."""
        node_map = np.arange(len(self.tree))
        for depth, splits in enumerate(self.splits_by_depth):
            pruned = splits[
                (self.n_samples[splits] < min_samples_split) | (depth >= max_depth)
            ]
            node_map[self.left[pruned]] = node_map[self.right[pruned]] = node_map[
                pruned
            ]
        return node_map

    def top(self, max_depth: int, min_samples_split: int) -> Forest:
        """Return the forest pruned to the given limits, preserving ``node_id``."""
        keep_mask = self.cut_back(max_depth, min_samples_split) == np.arange(
            len(self.tree)
        )
        is_split = (~self.is_leaf & keep_mask[self.left])[keep_mask]
        subset = {name: values[keep_mask] for name, values in self.arrays().items()}
        for side in ("left", "right"):
            subset[side] = np.where(
                is_split, np.cumsum(keep_mask)[subset[side]] - 1, -1
            )
        subset["feature"][~is_split], subset["threshold"][~is_split] = -1, 0
        return Forest(**subset)

    def _walk(self) -> Iterator[tuple[int, list[int], str]]:
        """Yield each node in preorder, with its ancestors and its L/R path from the root."""
        stack = [(root, [], "") for root in self.roots[::-1]]
        while stack:
            node, ancestors, path = stack.pop()
            yield node, ancestors, path
            if not self.is_leaf[node]:
                stack.append((self.right[node], [*ancestors, node], path + "R"))
                stack.append((self.left[node], [*ancestors, node], path + "L"))

    def rules(self, terms: Sequence[str]) -> pa.Table:
        """Return one rule per leaf: the terms, thresholds and L/R branches on its decision path."""
        rules = [
            {
                "leaf_id": self.node_id[node],
                "terms": [terms[feature] for feature in self.feature[ancestors]],
                "thresholds": self.threshold[ancestors],
                "turns": path,
            }
            for node, ancestors, path in self._walk()
            if self.is_leaf[node]
        ]
        return pa.Table.from_pylist(rules, to_arrow_schema(RULES_SCHEMA))

    def outline(self, terms: Sequence[str]) -> pa.Table:
        """Return one row per node with its path, split condition and training statistics."""
        nodes, paths = map(list, zip(*((node, path) for node, _, path in self._walk())))
        split_terms = [
            None if self.is_leaf[node] else terms[self.feature[node]] for node in nodes
        ]
        return pa.table(
            {
                "node_path": paths,
                "term": pa.array(split_terms, pa.string()),
                "threshold": pa.array(self.threshold[nodes], mask=self.is_leaf[nodes]),
                "n_reviews": self.n_samples[nodes],
                "weight": self.weight[nodes],
                "prob_1": self.value[nodes],
            }
        )

    def text(self, terms: Sequence[str], classes: Sequence[str] = ()) -> str:
        """Render the trees as indented text, with the class weights of every leaf."""
        lines = []
        for node, ancestors, path in self._walk():
            if ancestors:
                term = terms[self.feature[ancestors[-1]]]
                threshold = self.threshold[ancestors[-1]]
                condition = (
                    f"{term} {'<=' if path[-1] == 'L' else '> '} {threshold:.4f}"
                )
                lines.append(f"{'|   ' * (len(ancestors) - 1)}|--- {condition}")
            if self.is_leaf[node]:
                value = self.value[node]
                probs = value if np.ndim(value) else np.array([1 - value, value])
                weights = ", ".join(
                    f"{weight:.2f}" for weight in self.weight[node] * probs
                )
                label = classes[probs.argmax()] if classes else probs.argmax()
                lines.append(
                    f"{'|   ' * len(ancestors)}|--- weights: [{weights}] class: {label}"
                )
        return "\n".join(lines)


@dataclass(eq=False)
class TreeStudent(Student):
    """A decision tree, or a forest that averages leaf probabilities across its trees."""

    model_type: str
    task: str
    forest: Forest

    def __post_init__(self) -> None:
        self._groups = self.forest.groups()

    @property
    def n_classes(self) -> int:
        return self.forest.value.shape[1] if self.forest.value.ndim == 2 else 2

    def predict(self, rows: SparseRows) -> dict[str, np.ndarray]:
        if self.model_type == "decision_tree":
            [leaf] = self.forest.leaves(rows)
            return {
                **build_prediction_columns(self.forest.value[leaf]),
                "leaf_id": self.forest.node_id[leaf],
                "path_length": self.forest.depth[leaf] + 1,
            }
        prob_sum = np.zeros((rows.n_rows, *self.forest.value.shape[1:]))
        votes = np.zeros(prob_sum.shape, np.int32)
        for group in self._groups:
            for probs in group.value[group.leaves(rows)]:
                prob_sum += probs
                votes += probs > 0.5
        return {
            **build_prediction_columns(prob_sum / self.forest.n_trees),
            "votes_1": votes,
        }

    def tables(self, model_id: str, feature_ids: np.ndarray) -> dict[str, pa.Table]:
        forest = self.forest
        n_nodes = len(self.forest.tree)
        nodes = {
            "node_id": forest.node_id,
            "model_id": pa.repeat(model_id, n_nodes),
            "model_type": pa.repeat(self.model_type, n_nodes),
            "task_type": pa.repeat(self.task, n_nodes),
            "tree_no": forest.tree.astype(np.int32),
            "is_leaf": forest.is_leaf,
            "left_id": np.where(forest.is_leaf, -1, forest.node_id[forest.left]),
            "right_id": np.where(forest.is_leaf, -1, forest.node_id[forest.right]),
            "feature_id": np.where(forest.is_leaf, -1, feature_ids[forest.feature]),
            "threshold": np.where(forest.is_leaf, -1.0, forest.threshold),
            "impurity": forest.impurity,
            "n_samples": forest.n_samples,
            "weight": forest.weight,
            "mean_target": to_arrow_column(forest.value),
        }
        return {
            "saved_nodes" if self.n_classes == 2 else "class_nodes": pa.table(nodes)
        }

    def info(self) -> dict[str, Any]:
        return {
            "n_trees": self.forest.n_trees,
            "n_nodes": len(self.forest.tree),
            "n_leaves": int(self.forest.is_leaf.sum()),
            "max_depth": int(self.forest.depth.max()),
        }

    def importances(self, n_features: int) -> np.ndarray:
        """Return each feature's impurity decrease, normalised per tree and averaged over trees."""
        forest = self.forest
        splits = np.flatnonzero(~self.forest.is_leaf)
        impurity = forest.weight * forest.impurity
        gain = (
            impurity[splits]
            - impurity[forest.left[splits]]
            - impurity[forest.right[splits]]
        )
        splits, gain = splits[gain > 0], gain[gain > 0]
        gain_per_tree = sum_by_group(forest.tree[splits], gain, forest.n_trees)
        contributions = (
            gain / gain_per_tree[forest.tree[splits]] / np.count_nonzero(gain_per_tree)
        )
        return sum_by_group(forest.feature[splits], contributions, n_features)
