"""Candidate split thresholds for trees, computed from quantiles of each feature's non-zero values.

Spark counts values exactly on a fine grid, so unlike sketch-based quantiles the result does not
depend on partitioning. Every feature's first cut point is 0, which tests for term presence. Counts
are shuffled as packed histograms partitioned by feature, never as one row per value.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from stillroom.models.base import TrainingSet
from stillroom.models.sparse import SparseRows
from stillroom.models.tree_splits import (
    CELLS_SCHEMA,
    GRID_SIZE,
    HistogramCells,
    HistogramPartitioner,
    added,
    merge_histograms,
)

# Maximum number of counts a task buffers before flushing them to the shuffle.
MAX_COUNTS_PER_TASK = 1_000_000
# Target number of input rows per shuffle partition.
_ROWS_PER_LOT = 15_000


def get_key_dtype(n_features: int) -> np.dtype:
    """Return the smallest little-endian dtype that can hold any cut point key."""
    return np.min_scalar_type(n_features * GRID_SIZE).newbyteorder("<")


def _grid_keys(rows: SparseRows) -> np.ndarray:
    """Return the key of the first grid point at or above each positive entry."""
    steps = np.ceil(rows.value * GRID_SIZE).clip(1, GRID_SIZE).astype(np.int64)
    return (rows.feature * GRID_SIZE + steps).astype(get_key_dtype(rows.n_features))


def _build_value_histograms(
    batches: Iterator[pa.RecordBatch], buffer_limit: int
) -> Iterator[HistogramCells]:
    """Yield histograms of the positive values, binning each at the grid point below it."""
    buffer = []
    for batch in batches:
        rows = SparseRows.of(batch["features"])
        keys, counts = np.unique(_grid_keys(rows)[rows.value > 0], return_counts=True)
        buffer.append(HistogramCells(keys.astype(np.int64) - 1, counts[None]))
        if sum(len(cells.keys) for cells in buffer) > buffer_limit:
            yield added(buffer)
            buffer = []
    if buffer:
        yield added(buffer)


def _quantile_keys(cells: HistogramCells, n_bins: int) -> np.ndarray:
    """Return the cut point keys that divide each feature's values into equal-frequency bins."""
    counts = cells.sums[0].astype(np.int64)
    _, offsets, feature_idx = np.unique(
        cells.feature, return_index=True, return_inverse=True
    )
    cumsum = np.cumsum(counts)
    totals = np.add.reduceat(counts, offsets)[feature_idx]
    feature_cumsum = cumsum - (cumsum - counts)[offsets][feature_idx]
    is_bin_edge = (
        feature_cumsum * n_bins // totals > (feature_cumsum - counts) * n_bins // totals
    )
    return cells.keys[is_bin_edge & (feature_cumsum < totals)] + 1


@dataclass(frozen=True, eq=False)
class CutPoints:
    """Cut points for all features, encoded as ascending ``keys`` of feature * GRID_SIZE + step."""

    keys: np.ndarray
    max_bins: int

    @classmethod
    def of(cls, training: TrainingSet, max_bins: int) -> CutPoints:
        """Compute cut points per feature: one bin for zeros and up to ``max_bins`` - 1 others."""
        max_partitions = int(
            training.rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        partitioner = HistogramPartitioner.for_families(
            1, training.n_rows / _ROWS_PER_LOT, max_partitions
        )

        def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for cells in _build_value_histograms(batches, MAX_COUNTS_PER_TASK):
                yield from cells.rows(partitioner.of(0, cells.feature))

        def find_cuts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if cells := merge_histograms(batches):
                yield pa.record_batch({"key": _quantile_keys(cells, max_bins - 1)})

        counts_df = training.rows.select("features").mapInArrow(
            count_values, CELLS_SCHEMA
        )
        cuts_df = counts_df.repartitionById(partitioner.n, "lot").mapInArrow(
            find_cuts, "key bigint"
        )
        cut_keys = cuts_df.toArrow()["key"].to_numpy()
        zero_keys = np.arange(training.n_features) * GRID_SIZE
        return cls(
            np.union1d(cut_keys, zero_keys).astype(get_key_dtype(training.n_features)),
            max_bins,
        )

    def below(self, rows: SparseRows) -> np.ndarray:
        """For each positive entry, return the key of its feature's largest cut point below it."""
        return self.keys[np.searchsorted(self.keys, _grid_keys(rows)) - 1]

    def thresholds(self, features: np.ndarray, steps: np.ndarray) -> np.ndarray:
        """Return each feature's first cut point at or above the given grid step."""
        return (
            self.keys[np.searchsorted(self.keys, features * GRID_SIZE + steps)]
            % GRID_SIZE
            / GRID_SIZE
        )
