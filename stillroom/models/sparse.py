"""Process Spark's sparse feature vectors as NumPy arrays, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

# Size of each row's single-hash Bloom filter, which lets most feature lookups skip the search.
_N_FLAGS = 512
_ENTRY_TYPES = {"indices": np.dtype("<i4"), "values": np.dtype("<f8")}


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert margins to probabilities with a numerically stable sigmoid."""
    odds = np.exp(-np.abs(margins))
    return np.where(margins >= 0, 1.0, odds) / (1.0 + odds)


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to log probabilities."""
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def sum_by_group(groups: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    """Sum the values by group index, for each of ``n_groups`` groups."""
    return np.bincount(groups, values, n_groups).astype(np.float64, copy=False)


def to_arrow_column(values: np.ndarray) -> pa.Array:
    """Convert a NumPy array to an Arrow column; the rows of a matrix become lists."""
    if np.ndim(values) == 1:
        return pa.array(values)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, values.ravel())


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column to a NumPy array; the inverse of ``to_arrow_column``."""
    if not pa.types.is_nested(column.type):
        return column.to_numpy()
    return pc.list_flatten(column).to_numpy().reshape(len(column), -1)


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and element indices."""
    lengths = stops - starts
    range_idx = np.repeat(np.arange(len(starts)), lengths)
    return range_idx, (stops - np.cumsum(lengths))[range_idx] + np.arange(
        len(range_idx)
    )


def _expand_selected_ranges(
    offsets: np.ndarray, selected: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return expand_ranges(offsets[selected], offsets[selected + 1])


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the stable argsort of non-negative keys, bit-packing small keys with their indices."""
    n_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + n_bits > 63:
        return np.argsort(keys, kind="stable")
    return (
        np.sort(keys.astype(np.int64) << n_bits | np.arange(len(keys)))
        & (1 << n_bits) - 1
    )


def _to_binary_array(offsets: np.ndarray, entries: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets * entries.itemsize), pa.py_buffer(entries)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _to_list_array(column: pa.Array, dtype: np.dtype) -> pa.Array:
    if pa.types.is_nested(column.type):
        return column
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    entries = np.frombuffer(data_buffer[offsets[0] : offsets[-1]], dtype)
    return pa.LargeListArray.from_arrays(
        (offsets - offsets[0]) // dtype.itemsize, entries
    )


class SparseRows:
    """A batch of sparse rows in COO format: parallel arrays ``row``, ``feature`` and ``value``."""

    def __init__(
        self, indices: pa.ListArray, values: pa.ListArray, n_features: int
    ) -> None:
        offsets = indices.offsets.to_numpy().astype(np.int64)
        self.n_rows = len(indices)
        self.n_features = n_features
        self.row_bounds = offsets - offsets[0]
        self.row = np.repeat(np.arange(self.n_rows), np.diff(offsets))
        self.feature = indices.flatten().to_numpy().astype(np.int64)
        self.value = values.flatten().to_numpy()
        self._columns: tuple[np.ndarray, np.ndarray] | None = None
        self._lookup: tuple[np.ndarray, np.ndarray] | None = None

    @classmethod
    def of(cls, vectors: pa.StructArray) -> SparseRows:
        """Build from a non-empty Arrow column of Spark ML vectors, which may be ``packed``."""
        if vectors.field("indices").null_count:
            raise ValueError("features must be sparse vectors")
        n_features = vectors.field("size")[0].as_py()
        entries = (
            _to_list_array(vectors.field(name), dtype)
            for name, dtype in _ENTRY_TYPES.items()
        )
        return cls(*entries, n_features)

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return each row's inner product with a dense vector."""
        return sum_by_group(self.row, self.value * weights[self.feature], self.n_rows)

    def column_sums(self, weights: np.ndarray, power: int = 1) -> np.ndarray:
        """Return each feature's weighted sum of ``value**power``, given one weight per row."""
        return sum_by_group(
            self.feature, self.value**power * weights[self.row], self.n_features
        )

    def in_rows(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index into ``rows`` and the entry index for each entry in those rows."""
        return _expand_selected_ranges(self.row_bounds, rows)

    def in_columns(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index into ``features`` and the entry index for each of their entries."""
        if self._columns is None:
            sizes = np.bincount(self.feature, minlength=self.n_features)
            sort_keys = self.feature.astype(np.min_scalar_type(self.n_features))
            self._columns = np.append(0, np.cumsum(sizes)), np.argsort(
                sort_keys, kind="stable"
            )
        offsets, entry_idx = self._columns
        column_idx, positions = _expand_selected_ranges(offsets, features)
        return column_idx, entry_idx[positions]

    def at(self, rows: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Look up the value of each (row, feature) pair, returning zero for missing entries."""
        if self._lookup is None:
            bloom_filter = np.zeros(self.n_rows * _N_FLAGS, bool)
            bloom_filter[self.row * _N_FLAGS + (self.feature & _N_FLAGS - 1)] = True
            self._lookup = bloom_filter, self.row << 32 | self.feature
        (bloom_filter, keys), values = self._lookup, np.zeros(len(rows))
        candidates = np.flatnonzero(
            bloom_filter[rows * _N_FLAGS + (features & _N_FLAGS - 1)]
        )
        lookup_keys = rows[candidates] << 32 | features[candidates]
        entry_idx = np.searchsorted(keys, lookup_keys, "right") - 1
        values[candidates] = np.where(
            keys[entry_idx] == lookup_keys, self.value[entry_idx], 0
        )
        return values


def packed(documents: DataFrame) -> DataFrame:
    """Pack the indices and values of ``features`` into two binary fields, for repeated reads.

    Spark serialises an array to Python element by element, but a binary value in a single copy.
    """

    def pack(vectors: pa.Array) -> pa.Array:
        rows = SparseRows.of(vectors)
        entries = zip((rows.feature, rows.value), _ENTRY_TYPES.values())
        arrays = [
            _to_binary_array(rows.row_bounds, data.astype(dtype))
            for data, dtype in entries
        ]
        return pa.StructArray.from_arrays(
            [vectors.field("size"), *arrays], ["size", *_ENTRY_TYPES]
        )

    pack_udf = F.arrow_udf(pack, "size int, indices binary, values binary")
    return documents.withColumn("features", pack_udf(F.unwrap_udt("features")))


def build_unit_vectors(
    row: np.ndarray,
    feature: np.ndarray,
    value: np.ndarray,
    n_rows: int,
    n_features: int,
) -> pa.StructArray:
    """Build L2-normalised Spark ML vectors, matching the output of ``Normalizer``.

    Entries must be sorted by row, then by feature.
    """
    vector_type = to_arrow_type(VectorUDT())
    norms = np.sqrt(sum_by_group(row, value * value, n_rows))
    normalised = value / np.where(norms == 0, 1, norms)[row]
    offsets = pa.array(np.searchsorted(row, np.arange(n_rows + 1)), pa.int32())
    arrays = [
        pa.repeat(pa.scalar(0, pa.int8()), n_rows),
        pa.repeat(pa.scalar(n_features, pa.int32()), n_rows),
        pa.ListArray.from_arrays(
            offsets, feature.astype(np.int32), vector_type["indices"].type
        ),
        pa.ListArray.from_arrays(offsets, normalised, vector_type["values"].type),
    ]
    return pa.StructArray.from_arrays(arrays, fields=list(vector_type))


def extend_vectors(
    vectors: pa.StructArray,
    rows: SparseRows,
    values: np.ndarray,
    extra_features: np.ndarray,
) -> pa.StructArray:
    """Replace the vectors' values and append the columns of ``extra_features``.

    ``rows`` must be the ``SparseRows`` view of ``vectors``.
    """
    n_extra = extra_features.shape[1]
    row_ends = np.repeat(rows.row_bounds[1:], n_extra)
    extra_indices = np.tile(rows.n_features + np.arange(n_extra), rows.n_rows)
    indices = np.insert(rows.feature, row_ends, extra_indices).astype(np.int32)
    values = np.insert(values, row_ends, extra_features.ravel())
    offsets = pa.array(
        rows.row_bounds + n_extra * np.arange(rows.n_rows + 1), pa.int32()
    )
    arrays = [
        vectors.field("type"),
        pa.repeat(pa.scalar(rows.n_features + n_extra, pa.int32()), rows.n_rows),
        pa.ListArray.from_arrays(offsets, indices, vectors.type["indices"].type),
        pa.ListArray.from_arrays(offsets, values, vectors.type["values"].type),
    ]
    return pa.StructArray.from_arrays(arrays, fields=list(vectors.type))


def map_features(
    documents: DataFrame,
    compute: Callable[[SparseRows], Iterable[Mapping[str, Any]]],
    result_ddl: str,
) -> DataFrame:
    """Replace ``features`` with the columns declared in the DDL schema ``result_ddl``.

    ``compute`` yields any number of results per batch. Each maps every new column to an array or a
    scalar. An optional ``row`` key holds the indices of the input rows it applies to (default all).
    """
    result_schema = StructType.fromDDL(result_ddl)
    result_arrow_schema = to_arrow_schema(result_schema)
    schema = StructType([*documents.drop("features").schema, *result_schema])
    names = schema.fieldNames()

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.drop_columns("features").columns
            for result in compute(SparseRows.of(batch["features"])):
                row_idx = result.get("row")
                columns = [
                    col if row_idx is None else col.take(row_idx) for col in passthrough
                ]
                for field in result_arrow_schema:
                    values = result[field.name]
                    if np.isscalar(values):
                        n_rows = batch.num_rows if row_idx is None else len(row_idx)
                        columns.append(pa.repeat(pa.scalar(values, field.type), n_rows))
                    else:
                        columns.append(to_arrow_column(values).cast(field.type))
                yield pa.record_batch(columns, names=names)

    return documents.mapInArrow(transform_batches, schema)


def sum_batch_matrices(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Sum one matrix per batch on the executors, collecting only the total to the driver."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(batch_fn, batches))
        if np.ndim(total):
            yield pa.record_batch(
                {"row_no": np.arange(len(total)), "sums": to_arrow_column(total)}
            )

    partial_df = df.mapInArrow(sum_partition, "row_no bigint, sums array<double>")
    sums = vector_to_array(Summarizer.sum(array_to_vector(partial_df["sums"]))).alias(
        "sums"
    )
    return to_matrix(
        partial_df.groupBy("row_no").agg(sums).toArrow().sort_by("row_no")["sums"]
    )
