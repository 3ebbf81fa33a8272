"""Binned training data for tree models: each value is rounded down to a cut point once and stored.

Tree training scans the rows once per level and only needs to know which cut points lie below each
value. Each row is therefore stored as one byte string holding the key of the highest such cut point
per value. This is a third of the size of a vector, reaches Python as a single buffer, and means
tasks need neither the cut point table nor a search through it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillroom.models.base import TrainingSet
from stillroom.models.cut_points import GRID_SIZE, CutPoints, get_key_dtype
from stillroom.models.sparse import SparseRows
from stillroom.sources.files import checkpoint_df


class BinnedRows(SparseRows):
    """A batch of packed rows. ``step`` is the grid index of each entry's cut point.

    Each ``value`` lies just above its cut point, so a split at any cut point routes it to the same
    branch as the original value.
    """

    def __init__(self, packed: pa.Array, n_features: int) -> None:
        packed = packed.cast(pa.large_binary())
        key_dtype = get_key_dtype(n_features)
        _, offsets_buffer, data = packed.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(packed) + 1, 8 * packed.offset
        )
        keys = np.frombuffer(data[offsets[0] : offsets[-1]], key_dtype)
        offsets = pa.array((offsets - offsets[0]) // key_dtype.itemsize)
        self.step = (keys % GRID_SIZE).astype(np.int64)
        entries = (keys // GRID_SIZE, (self.step + 1) / GRID_SIZE)
        super().__init__(
            *(pa.LargeListArray.from_arrays(offsets, x) for x in entries), n_features
        )


def bin_features(df: DataFrame, cuts: CutPoints) -> DataFrame:
    """Replace ``features`` vectors with packed rows. Values <= 0 exceed no cut point and are dropped."""

    def pack(vectors: pa.Array) -> pa.Array:
        sparse = SparseRows.of(vectors)
        is_positive = sparse.value > 0
        keys = cuts.below(sparse)[is_positive]
        offsets = (
            np.append(0, np.cumsum(is_positive))[sparse.row_bounds] * keys.itemsize
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(keys)]
        return pa.Array.from_buffers(pa.large_binary(), sparse.n_rows, buffers).cast(
            pa.binary()
        )

    return df.withColumn(
        "features", F.arrow_udf(pack, "binary")(F.unwrap_udt("features"))
    )


@dataclass(frozen=True)
class BinnedTrainingSet(TrainingSet):
    """A training set with packed ``features`` and the cut points used to bin them."""

    cuts: CutPoints


def bin_training_set(training: TrainingSet, max_bins: int) -> BinnedTrainingSet:
    """Bin and checkpoint a training set unless already binned. Any tree model can reuse the result."""
    if isinstance(training, BinnedTrainingSet):
        if training.cuts.max_bins != max_bins:
            raise ValueError(
                f"the stored rows have {training.cuts.max_bins} bins, not {max_bins}"
            )
        return training
    cuts = CutPoints.of(training, max_bins)
    binned_df = checkpoint_df(bin_features(training.rows, cuts))
    return BinnedTrainingSet(**vars(training) | {"rows": binned_df}, cuts=cuts)
