"""Block storage of training rows for iterative solvers that fit many linear models at once.

Rows are packed once into blocks cached on the executors. Features present in most rows, such as
kernel landmarks, form a dense matrix; the rest are stored sparsely, both by row and by feature. Each
pass then needs no conversion and only a few matrix products per block, for any number of models.
"""

from __future__ import annotations

import math
import operator
import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel

from stillroom.models.base import TrainingSet
from stillroom.models.kernels import KernelFeatures
from stillroom.models.sparse import SparseRows, to_matrix

ROWS_PER_BLOCK = 5000

_MAX_ROWS_PER_TASK = 250_000
# A feature is stored densely if it is present in more than this fraction of a block's rows.
_DENSITY_THRESHOLD = 0.3
# Sized so that the gathered coefficients fit in the CPU cache.
_GATHER_CHUNK_BYTES = 2**18
# Above this total size, task results are partially aggregated on the executors first.
_MAX_COLLECTED_BYTES = 2**25

# A sparse matrix as padded chunks of similar-length rows: (row indices, column indices, values).
SparseChunks = list[tuple[np.ndarray, np.ndarray, np.ndarray]]


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _build_sparse_chunks(
    row_idx: np.ndarray, place: np.ndarray, value: np.ndarray
) -> SparseChunks:
    order = np.argsort(_downcast(row_idx), kind="stable")
    lengths = np.bincount(row_idx)
    place = np.pad(_downcast(place)[order], (0, 1))
    value = np.pad(value[order], (0, 1))
    starts = np.cumsum(lengths) - lengths
    nonempty_rows = np.flatnonzero(lengths)
    length_buckets = np.ceil(3 * np.log2(lengths[nonempty_rows]))
    chunks = []
    for bucket in np.unique(length_buckets):
        rows = nonempty_rows[length_buckets == bucket]
        offsets = np.arange(lengths[rows].max())
        entry_idx = np.where(
            offsets < lengths[rows, None], starts[rows, None] + offsets, -1
        )
        chunks.append((rows, place[entry_idx], value[entry_idx][:, None]))
    return chunks


def _sparse_matmul(
    chunks: SparseChunks, n_lines: int, matrix: np.ndarray
) -> np.ndarray:
    product = np.zeros((n_lines, matrix.shape[1]), matrix.dtype)
    for rows, cols, values in chunks:
        batch_size = math.ceil(_GATHER_CHUNK_BYTES / (cols.shape[1] * matrix[0].nbytes))
        for start in range(0, len(rows), batch_size):
            batch = slice(start, start + batch_size)
            product[rows[batch]] = (values[batch] @ matrix.take(cols[batch], axis=0))[
                :, 0
            ]
    return product


@dataclass(frozen=True, eq=False)
class RowBlock:
    """A block of training rows. A multiclass ``target`` has the classes on its first axis.

    Features are ordered as term features, kernel features, then a constant for the intercept.
    """

    target: np.ndarray
    weight: np.ndarray
    fold_no: np.ndarray
    is_dense: np.ndarray
    dense: np.ndarray
    by_row: SparseChunks
    by_feature: SparseChunks

    def outputs(self, coefs: np.ndarray) -> np.ndarray:
        """Return outputs of shape (n_models, n_rows). Each model's last coefficient is its intercept."""
        coefs = coefs.T.astype(self.dense.dtype, order="C")
        outputs = (
            _sparse_matmul(self.by_row, len(self.weight), coefs)
            + self.dense @ coefs[self.is_dense]
        )
        return np.ascontiguousarray(outputs.T)

    def feature_sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of each feature for each set of row weights (first axis)."""
        weights = weights.T.astype(self.dense.dtype, order="C")
        sums = _sparse_matmul(self.by_feature, len(self.is_dense), weights)
        sums[self.is_dense] = self.dense.T @ weights
        return sums.T.astype(np.float64, copy=False)

    def squares(self) -> np.ndarray:
        """Return the weighted sum of squares of each feature."""
        squared = [
            (features, rows, values**2) for features, rows, values in self.by_feature
        ]
        block = replace(self, dense=self.dense**2, by_feature=squared)
        return block.feature_sums(self.weight[None])[0]

    def weights_without(self, folds: np.ndarray) -> np.ndarray:
        """Return the row weights for each fold (first axis), with its held-out rows set to 0."""
        return self.weight * (self.fold_no != folds[:, None])


def _build_block(
    batch: pa.RecordBatch, kernel: KernelFeatures | None, kind: type
) -> RowBlock:
    rows = SparseRows.of(batch["features"])
    value, kernel_features = (
        kernel.parts(rows) if kernel else (rows.value, np.zeros((rows.n_rows, 0)))
    )
    is_dense = (
        np.bincount(rows.feature, minlength=rows.n_features)
        > _DENSITY_THRESHOLD * rows.n_rows
    )
    dense_mask = is_dense[rows.feature]
    dense_col_idx = np.cumsum(is_dense) - 1
    dense_terms = np.zeros((rows.n_rows, is_dense.sum()))
    dense_terms[rows.row[dense_mask], dense_col_idx[rows.feature[dense_mask]]] = value[
        dense_mask
    ]
    row = rows.row[~dense_mask]
    feature = rows.feature[~dense_mask]
    value = value[~dense_mask].astype(kind)
    return RowBlock(
        target=to_matrix(batch["target"]).T.astype(kind, order="C"),
        weight=batch["sample_weight"].to_numpy().astype(kind),
        fold_no=batch["fold_no"].to_numpy(),
        is_dense=np.append(is_dense, np.full(kernel_features.shape[1] + 1, True)),
        dense=np.hstack(
            [dense_terms, kernel_features, np.ones((rows.n_rows, 1))], dtype=kind
        ),
        by_row=_build_sparse_chunks(row, feature, value),
        by_feature=_build_sparse_chunks(feature, row, value),
    )


@dataclass(frozen=True)
class BlockDataset:
    """A training set as an RDD of ``RowBlock`` fields. ``width`` is the coefficient count per model."""

    packed: RDD[dict]
    n_rows: int
    width: int

    def total(
        self, block_fn: Callable[[RowBlock], np.ndarray], n_models: int = 1
    ) -> np.ndarray:
        """Sum ``block_fn`` over all blocks. Each result should hold about ``width`` values per model."""
        n_bytes = 8 * self.width * n_models * self.packed.getNumPartitions()
        depth = 1 if n_bytes <= _MAX_COLLECTED_BYTES else 2
        partials_rdd = self.packed.map(lambda fields: block_fn(RowBlock(**fields)))
        return partials_rdd.treeReduce(operator.add, depth)

    def squares(self) -> np.ndarray:
        """Return the weighted sum of squares of each feature."""
        return self.total(lambda block: block.squares())


@contextmanager
def in_blocks(
    training: TrainingSet,
    kernel: KernelFeatures | None = None,
    fold_no: str = "0",
    kind: type = np.float64,
) -> Iterator[BlockDataset]:
    """Yield the rows as blocks of dtype ``kind``, persisted until exit. Lost blocks are recomputed."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_PER_BLOCK):
                block = _build_block(batch.slice(start, ROWS_PER_BLOCK), kernel, kind)
                yield pa.record_batch({"block": [pickle.dumps(vars(block))]})

    n_cores = training.rows.sparkSession.sparkContext.defaultParallelism
    n_partitions = n_cores * max(
        2, math.ceil(training.n_rows / _MAX_ROWS_PER_TASK / n_cores)
    )
    df = training.rows.selectExpr(
        "features", "target", "sample_weight", f"{fold_no} AS fold_no"
    )
    pickled_rdd = df.coalesce(n_partitions).mapInArrow(pack, "block binary").rdd
    blocks_rdd = pickled_rdd.map(lambda row: pickle.loads(row.block))
    n_kernel_features = 1 + kernel.whitening.shape[1] if kernel else 0
    blocks_rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield BlockDataset(
            blocks_rdd, training.n_rows, training.n_features + n_kernel_features + 1
        )
    finally:
        blocks_rdd.unpersist()
