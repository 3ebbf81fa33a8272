"""Map-side aggregation of binned rows into histogram cells for tree training.

All randomness comes from hashes of row ids and tree paths. Tasks are therefore stateless between
levels, failed tasks can be retried safely, and the result does not depend on the partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stillroom.models.binned_rows import BinnedRows
from stillroom.models.cut_points import GRID_SIZE
from stillroom.models.forest import Forest
from stillroom.models.sparse import SparseRows, to_matrix, expand_ranges, stable_argsort
from stillroom.models.tree_splits import (
    CELLS_SCHEMA,
    HistogramCells,
    HistogramPartitioner,
    added,
    cell_keys,
)

# Maximum number of cells a task buffers before flushing to the shuffle.
MAX_CELLS_PER_TASK = 4_000_000
# Minimum number of trees for which bucketing each row's entries in a _RingIndex is worthwhile.
MIN_TREES_FOR_ARCS = 64
_N_ARCS = 256

# Inverse CDF lookup table from a uniform 16-bit integer to a Poisson(1) count.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(10)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.int8)


def splitmix64(keys: np.ndarray) -> np.ndarray:
    """Hash integers to well-mixed 64-bit values with SplitMix64."""
    keys = keys.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def bootstrap_counts(plans: np.ndarray, row_hashes: pa.Array) -> np.ndarray:
    """Return the number of times each row is sampled for each tree (axis 0)."""
    hashes = row_hashes.to_numpy().view(np.uint64) * (
        plans["key"][:, None] | np.uint64(1)
    )
    counts = _POISSON_LOOKUP[(hashes >> np.uint64(48)).view(np.int64)]
    counts[~plans["bootstrap"]] = 1
    return counts


@dataclass(eq=False)
class CandidateFeatures:
    """Candidate split features for the nodes of one level.

    The features are shuffled into a circular array (the ring). Each node takes ``width``
    consecutive features, starting at a slot determined by its path hash. Because this sample is
    independent of all other nodes, a tree grown under looser limits contains the tree grown under
    stricter limits.
    """

    feature_at: np.ndarray
    width: int

    def __post_init__(self) -> None:
        self.slot_of = np.argsort(self.feature_at)

    def of(self, first_slots: np.ndarray) -> np.ndarray:
        """Return the candidate features of each node (axis 0)."""
        return self.feature_at.take(
            first_slots[:, None] + np.arange(self.width), mode="wrap"
        )

    def include(self, first_slots: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Return whether each feature is in the candidate window starting at the matching slot."""
        offset = self.slot_of[features] - first_slots
        wrapped = offset < self.width - len(self.feature_at)
        return (offset < self.width) & (offset >= 0) | wrapped


class _RingIndex:
    """Index of a batch's entries by row and by bucket of consecutive slots in the feature ring.

    The start of the ring is repeated after its end to handle wraparound.
    """

    def __init__(self, rows: SparseRows, candidates: CandidateFeatures) -> None:
        self._width = candidates.width
        self._length = math.ceil(rows.n_features / _N_ARCS)
        self._per_row = (rows.n_features + self._width) // self._length + 1
        slot = candidates.slot_of[rows.feature]
        wrapped = np.flatnonzero(slot < self._width)
        entry = np.append(np.arange(len(slot)), wrapped)
        slot = np.append(slot, slot[wrapped] + rows.n_features)
        bucket = rows.row[entry] * self._per_row + slot // self._length
        order = stable_argsort(bucket)
        self._entry = entry[order]
        self._slot = slot[order]
        sizes = np.bincount(bucket + 1, minlength=rows.n_rows * self._per_row + 1)
        self._bounds = np.cumsum(sizes, dtype=np.int32)
        # Cost of one row lookup, expressed as the equivalent number of columns scanned per row.
        self.reach = (
            self._width
            + self._length
            + 2 * rows.n_features * rows.n_rows / (len(bucket) + 1)
        )

    def among(
        self, row: np.ndarray, first_slot: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return indices into ``row`` and entry indices for entries in each candidate window."""
        first = first_slot // self._length
        last = (first_slot + self._width - 1) // self._length
        start = row * self._per_row
        row_idx, position = expand_ranges(
            self._bounds[start + first], self._bounds[start + last + 1]
        )
        offset = self._slot[position] - first_slot[row_idx]
        matches = np.flatnonzero((offset >= 0) & (offset < self._width))
        return row_idx[matches], self._entry[position[matches]]


@dataclass(eq=False)
class Frontier:
    """A group of trees with their plans, the nodes to aggregate, and each node's candidates."""

    forest: Forest
    plans: np.ndarray
    is_counted: np.ndarray
    first_slot: np.ndarray
    candidates: CandidateFeatures

    def entries(
        self, rows: SparseRows, is_sampled: np.ndarray, ring_index: _RingIndex | None
    ) -> np.ndarray:
        """Return (node, entry) pairs (axis 0) for each aggregated node's rows and candidates."""
        out_of_bag = len(self.is_counted)
        leaf_ids = np.where(is_sampled, self.forest.leaves(rows), out_of_bag)
        # Scanning candidate columns is cheaper for large nodes, and scanning rows for small ones.
        sizes = np.bincount(leaf_ids.ravel(), minlength=out_of_bag + 1)
        row_cost = ring_index.reach if ring_index else rows.n_features
        is_large = sizes * row_cost > rows.n_rows * self.candidates.width
        is_counted = np.append(self.is_counted, False)
        by_column = self._through_columns(
            rows, leaf_ids, np.flatnonzero(is_counted & is_large)
        )
        return np.hstack(
            [
                by_column,
                self._through_rows(rows, leaf_ids, is_counted & ~is_large, ring_index),
            ]
        )

    def _through_columns(
        self, rows: SparseRows, at: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        col_idx, entry = rows.in_columns(
            self.candidates.of(self.first_slot[nodes]).ravel()
        )
        node = np.repeat(nodes.astype(at.dtype), self.candidates.width)
        flat_idx = (self.forest.tree[node] * rows.n_rows)[col_idx] + rows.row[entry]
        matches = np.flatnonzero(at.ravel()[flat_idx] == node[col_idx])
        return np.array([node[col_idx[matches]], entry[matches]])

    def _through_rows(
        self,
        rows: SparseRows,
        at: np.ndarray,
        node_mask: np.ndarray,
        ring_index: _RingIndex | None,
    ) -> np.ndarray:
        flat_idx = np.flatnonzero(node_mask[at])
        node = at.ravel()[flat_idx]
        if ring_index:
            row_idx, entry = ring_index.among(
                flat_idx % rows.n_rows, self.first_slot[node]
            )
            return np.array([node[row_idx], entry])
        row_idx, entry = rows.in_rows(flat_idx % rows.n_rows)
        is_candidate = self.candidates.include(
            self.first_slot[node][row_idx], rows.feature[entry]
        )
        matches = np.flatnonzero(is_candidate)
        return np.array([node[row_idx[matches]], entry[matches]])


class _Histogram:
    """Per-task cell buffer for a frontier. Uses compact keys, which sort faster, until flushed."""

    def __init__(self, frontier: Frontier) -> None:
        self.frontier = frontier
        self._n_features = len(frontier.candidates.feature_at)
        self._held: list[HistogramCells] = []

    def __len__(self) -> int:
        return sum(len(cells.keys) for cells in self._held)

    @property
    def keys(self) -> np.ndarray:
        return self._held[0].keys if self._held else np.zeros(0, np.int64)

    def add(
        self, batch: pa.RecordBatch, rows: BinnedRows, ring_index: _RingIndex | None
    ) -> None:
        sample_counts = bootstrap_counts(self.frontier.plans, batch["row_hash"])
        node, entry = self.frontier.entries(rows, sample_counts > 0, ring_index)
        row = rows.row[entry]
        tree = self.frontier.forest.tree[node]
        weight = batch["sample_weight"].to_numpy()[row] * sample_counts[tree, row]
        sums = np.vstack(
            [np.ones(len(row)), weight, weight * to_matrix(batch["target"])[row].T]
        )
        keys = (node * self._n_features + rows.feature[entry]) * GRID_SIZE + rows.step[
            entry
        ]
        self._held.append(HistogramCells(keys, sums))
        # Buffer new cells until they outnumber the merged ones, to avoid frequent re-sorting.
        if len(self) > 2 * len(self.keys):
            self._held = [added(self._held)]

    def drain(
        self, family: np.ndarray, partitioner: HistogramPartitioner
    ) -> Iterator[pa.RecordBatch]:
        if self._held:
            (keys, sums), self._held = added(self._held), []
            node, feature = np.divmod(keys // GRID_SIZE, self._n_features)
            node = self.frontier.forest.node_id[node]
            cells = HistogramCells(cell_keys(node, feature, keys % GRID_SIZE), sums)
            yield from cells.rows(partitioner.of(family[node], feature))


def histogram_cells(
    rows: DataFrame,
    frontiers: list[Frontier],
    n_features: int,
    family: np.ndarray,
    partitioner: HistogramPartitioner,
) -> DataFrame:
    """Compute each task's sums per node, feature and bin, serialized by shuffle partition."""
    max_cells = MAX_CELLS_PER_TASK / frontiers[0].forest.value[0].size
    n_trees = sum(frontier.forest.n_trees for frontier in frontiers)
    candidates = frontiers[0].candidates
    use_ring_index = (
        n_trees >= MIN_TREES_FOR_ARCS and 4 * candidates.width <= n_features
    )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        histograms = [_Histogram(frontier) for frontier in frontiers]
        for batch in batches:
            binned_rows = BinnedRows(batch["features"], n_features)
            ring_index = _RingIndex(binned_rows, candidates) if use_ring_index else None
            for histogram in histograms:
                histogram.add(batch, binned_rows, ring_index)
                if sum(map(len, histograms)) > max_cells:
                    yield from max(histograms, key=len).drain(family, partitioner)
        for histogram in histograms:
            yield from histogram.drain(family, partitioner)

    return rows.mapInArrow(aggregate_partition, CELLS_SCHEMA)
