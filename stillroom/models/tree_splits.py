"""Merging partial histograms and finding the best split for each node.

Histograms are shuffled by partition id (the ``lot`` column). Each partition holds a subset of the
features for a subset of the sibling pairs. When every node considers all features, histogram
subtraction applies: only the smaller sibling is aggregated, and the larger sibling's histogram is
the parent's minus the smaller's. A split on a term sends few rows to the right, so levels below
the root read the entries of only a small fraction of the rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stillroom.models.sparse import stable_argsort

# Unit-length features lie in [0, 1]. A power of two makes scaling them to the grid exact.
GRID_SIZE = 2**10
CELLS_SCHEMA = "lot int, keys binary, sums binary"
# Sentinel partition id for rows that contain best splits rather than histogram cells.
BEST_SPLIT_MARKER = -1
# Minimum number of cells a task buffers before merging them into its histogram.
_CELLS_PER_MERGE = 2_000_000
_FEATURE_BITS = 28


def impurity(criterion: str, sums: np.ndarray) -> np.ndarray:
    """Compute impurity from a count, a weight and weighted class sums (axis 0).

    A single class sum is treated as class 1 of a binary target. Its decrease in Gini impurity is
    exactly twice the decrease in squared error, so Gini also works for regression trees.
    """
    probs = (sums[2:] / np.where(sums[1] > 0, sums[1], 1)).clip(0, 1)
    if len(probs) == 1:
        probs = np.vstack([probs, 1 - probs])
    if criterion == "gini":
        return (probs * (1 - probs)).sum(axis=0)
    return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=0)


def cell_keys(node: np.ndarray, feature: np.ndarray, bin_idx: np.ndarray) -> np.ndarray:
    """Pack node, feature and bin into integer keys that sort in that order."""
    return (node.astype(np.int64) << _FEATURE_BITS | feature) * GRID_SIZE + bin_idx


class HistogramCells(NamedTuple):
    """Cells of a sparse histogram with their count, weight and weighted class sums (axis 0)."""

    keys: np.ndarray
    sums: np.ndarray

    @property
    def node(self) -> np.ndarray:
        """The node id of each cell."""
        return self.keys // GRID_SIZE >> _FEATURE_BITS

    @property
    def feature(self) -> np.ndarray:
        """The feature index of each cell."""
        return self.keys // GRID_SIZE & (1 << _FEATURE_BITS) - 1

    def taken(self, selector: np.ndarray) -> HistogramCells:
        """Select cells by index array or boolean mask."""
        indices = np.flatnonzero(selector) if selector.dtype == bool else selector
        return HistogramCells(self.keys[indices], self.sums.take(indices, axis=1))

    def at_nodes(self, node: np.ndarray) -> HistogramCells:
        """Reassign the cells to the given nodes, dropping those mapped to -1."""
        return HistogramCells(
            cell_keys(node, self.feature, self.keys % GRID_SIZE), self.sums
        ).taken(node >= 0)

    def rows(self, partition_ids: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Serialize the cells into one row per partition id."""
        order = np.argsort(partition_ids.astype(np.int16), kind="stable")
        for indices in np.split(
            order, np.flatnonzero(np.diff(partition_ids[order])) + 1
        )[: len(order)]:
            columns = [
                partition_ids[indices[:1]].astype(np.int32),
                *([x.tobytes()] for x in self.taken(indices)),
            ]
            yield pa.record_batch(columns, ["lot", "keys", "sums"])


def deserialize_cells(rows: pa.RecordBatch | pa.Table) -> Iterator[HistogramCells]:
    """Deserialize the cells written by ``HistogramCells.rows``."""
    for keys, sums in zip(rows["keys"].to_pylist(), rows["sums"].to_pylist()):
        yield HistogramCells(
            np.frombuffer(keys, np.int64),
            np.frombuffer(sums).reshape(-1, len(keys) // 8),
        )


def joined(parts: Iterable[HistogramCells]) -> HistogramCells:
    """Concatenate sets of cells without merging duplicate keys."""
    keys, sums = zip(*parts)
    return HistogramCells(np.concatenate(keys), np.hstack(sums))


def added(parts: Iterable[HistogramCells]) -> HistogramCells:
    """Sum histograms by key and return the cells in key order."""
    keys, sums = joined(parts)
    order = stable_argsort(keys)
    keys, cell_idx = keys[order], np.empty(len(keys), np.int64)
    is_first = np.diff(keys, prepend=-1) > 0
    cell_idx[order] = np.cumsum(is_first) - 1
    return HistogramCells(
        keys[is_first],
        np.array([np.bincount(cell_idx, values) for values in sums], float),
    )


def merge_histograms(batches: Iterable[pa.RecordBatch]) -> HistogramCells | None:
    """Incrementally sum serialized histograms. Return None if there are no rows."""
    parts, n_buffered = [], 0
    for part in (part for batch in batches for part in deserialize_cells(batch)):
        parts.append(part)
        n_buffered += len(part.keys)
        if n_buffered > max(_CELLS_PER_MERGE, len(parts[0].keys)):
            parts, n_buffered = [added(parts)], 0
    return added(parts) if parts else None


def select_best_splits(splits: HistogramCells) -> HistogramCells:
    """Select each node's split with the lowest cost (``sums[-1]``), breaking ties by lowest key."""
    splits = splits.taken(np.lexsort((splits.keys, splits.sums[-1], splits.node)))
    return splits.taken(np.diff(splits.node, prepend=-1) > 0)


class HistogramPartitioner(NamedTuple):
    """Assigns the cells of one level to ``n`` shuffle partitions.

    The features of each sibling group (``family``) are distributed over ``spread`` partitions.
    """

    n: int
    spread: int

    @classmethod
    def for_families(
        cls, n_families: int, partitions_per_family: float, max_partitions: int
    ) -> HistogramPartitioner:
        """Size a partitioner so that even a single root's histogram is merged in parallel."""
        n = min(
            math.ceil(n_families * partitions_per_family),
            max_partitions,
            np.iinfo(np.int16).max,
        )
        return cls(n, math.ceil(n / n_families))

    def of(self, family: np.ndarray, feature: np.ndarray) -> np.ndarray:
        """Return each cell's partition id. ``family`` is the parent node id, or a root's own id."""
        return (family * self.spread + feature % self.spread) % self.n


@dataclass(frozen=True, eq=False)
class SplitSearch:
    """Split search for one tree level. All arrays are indexed by node.

    A ``larger_child`` other than -1 was not aggregated and is derived by subtraction. If
    ``next_lots`` is set, the merged histograms are also emitted, co-partitioned with those of each
    node's children. Each row of ``twins`` holds one of the equivalent nodes that use a node's
    histogram, or -1; none of them has a smaller ``min_leaf`` than that node.
    """

    criterion: str
    sums: np.ndarray
    min_leaf: np.ndarray
    is_open: np.ndarray
    family: np.ndarray
    larger_child: np.ndarray
    twins: np.ndarray
    next_lots: HistogramPartitioner | None

    def in_lot(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Incrementally merge the histograms of one partition and yield its best splits."""
        if merged := merge_histograms(batches):
            cells = self._of_open_nodes(merged)
            best = self._best_splits(cells)
            yield from best.rows(np.full(len(best.keys), BEST_SPLIT_MARKER))
            if self.next_lots:
                yield from cells.rows(self.next_lots.of(cells.node, cells.feature))

    def _of_open_nodes(self, cells: HistogramCells) -> HistogramCells:
        node = cells.node
        if self.is_open[node].all():
            return cells
        parent_cells = cells.at_nodes(self.larger_child[node])
        sibling = np.where(
            self.family[node] == node, -1, self.larger_child[self.family[node]]
        )
        derived = added(
            [parent_cells, HistogramCells(cells.keys, -cells.sums).at_nodes(sibling)]
        )
        return joined(
            [cells.taken(self.is_open[node]), derived.taken(derived.sums[0] > 0)]
        )

    def _best_splits(self, cells: HistogramCells) -> HistogramCells:
        """Return the best split for each node that has one with positive gain.

        The key holds the right child's lowest bin. The sums are the right child's, then the cost.
        """
        starts = np.flatnonzero(np.diff(cells.keys // GRID_SIZE, prepend=-1))
        sizes = np.diff(starts, append=len(cells.keys))
        meets_min_leaf = (
            np.add.reduceat(cells.sums[0], starts) >= self.min_leaf[cells.node[starts]]
        )
        (keys, right), sizes = (
            cells.taken(meets_min_leaf.repeat(sizes)),
            sizes[meets_min_leaf],
        )
        idx = np.cumsum(sizes) - 1
        split_keys = np.roll(keys, 1) + 1
        split_keys[idx + 1 - sizes] = keys[idx] - keys[idx] % GRID_SIZE
        while (has_more := sizes > 1).any():
            idx = idx[has_more] - 1
            sizes = sizes[has_more] - 1
            right[:, idx] += right[:, idx + 1]

        node = HistogramCells(keys, right).node
        parent = self.sums.take(node, axis=1)
        left = parent - right
        weighted_impurity = [
            sums[1] * impurity(self.criterion, sums) for sums in (parent, left, right)
        ]
        # Round gains to 12 decimal places so that floating-point summation order cannot break ties.
        cost = -np.rint(
            (weighted_impurity[0] - weighted_impurity[1] - weighted_impurity[2])
            / parent[1]
            * 1e12
        )
        has_gain = (cost < 0) & (np.minimum(left[1], right[1]) > 0)
        smaller_count = np.minimum(left[0], right[0])
        splits = HistogramCells(split_keys, np.vstack([right, cost]))
        results = []
        for equiv_node in self.twins:
            is_valid = has_gain & (
                smaller_count
                >= np.where(equiv_node < 0, np.inf, self.min_leaf[equiv_node])[node]
            )
            min_cost = np.zeros(len(self.is_open))
            np.minimum.at(min_cost, node[is_valid], cost[is_valid])
            best = splits.taken(is_valid & (cost == min_cost[node]))
            results.append(best.at_nodes(equiv_node[best.node]))
        return select_best_splits(joined(results))
