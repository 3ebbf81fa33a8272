"""Tests comparing sparse row-landmark kernel values with a dense reference."""

import numpy as np
import pyarrow as pa

from stillroom.models.kernels import Kernel
from stillroom.models.sparse import SparseRows
from tests import brute_force

KERNEL = Kernel("rbf", gamma=1.5, slope=0.2)
DENSE_FEATURES = np.vstack(
    [np.zeros(20), brute_force.SyntheticDataset(60, 20).features]
)


def to_sparse_rows(dense):
    indices = pa.array([np.flatnonzero(row) for row in dense], pa.list_(pa.int64()))
    return SparseRows(
        indices, pa.array([row[row > 0] for row in dense]), dense.shape[1]
    )


def higher_terms(rows, landmarks):
    return np.array(
        list(KERNEL.higher_terms(to_sparse_rows(rows), to_sparse_rows(landmarks)))
    )


def test_each_term_is_looked_up_once_across_landmarks(monkeypatch):
    requested_columns = []
    original_in_columns = SparseRows.in_columns
    monkeypatch.setattr(
        SparseRows,
        "in_columns",
        lambda *args: requested_columns.extend(args[1]) or original_in_columns(*args),
    )
    dot_products = DENSE_FEATURES[:9] @ DENSE_FEATURES.T
    expected = np.exp(3 * (dot_products - 1)) - np.exp(-3) - 0.2 * dot_products
    np.testing.assert_allclose(
        higher_terms(DENSE_FEATURES, DENSE_FEATURES[:9]), expected, atol=1e-14
    )
    assert sorted(requested_columns) == list(
        np.flatnonzero(DENSE_FEATURES[:9].any(axis=0))
    )


def test_kernel_values_are_identical_across_batch_sizes():
    unbatched = np.hstack(
        [higher_terms(row[None], DENSE_FEATURES[:9]) for row in DENSE_FEATURES]
    )
    np.testing.assert_array_equal(
        unbatched, higher_terms(DENSE_FEATURES, DENSE_FEATURES[:9])
    )
    assert not higher_terms(DENSE_FEATURES, DENSE_FEATURES[:1]).any()
