"""Utilities for running NumPy and Arrow code over a column in size-bounded slices."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from typing import Any, Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from stillroom.llm.frames import TEXT_OR_EMPTY

Built = TypeVar("Built")

# Intermediate arrays are about ten times the size of the input text.
SLICE_SIZE = 6 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes and value offsets of a string or binary array with no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from the segments of ``data`` between ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment delimited by ``offsets``; empty segments sum to 0."""
    sums = np.add.reduceat(np.append(values, values.dtype.type(0)), offsets[:-1])
    return sums * (np.diff(offsets) > 0)


def tally(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum values by key, returning the distinct keys in ascending order and their totals."""
    order = np.argsort(keys)
    keys = keys[order]
    group_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[group_starts], np.add.reduceat(
        values[order], group_starts, dtype=np.int64
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning a flat array of words and per-text offsets."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    return (
        parts.values.filter(is_word),
        lengths_to_offsets(is_word)[parts.offsets.to_numpy()],
    )


def slices_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield row slices totalling at most ``max_size``; an oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def iter_slices(values: pa.Array, max_size: int = SLICE_SIZE) -> Iterator[slice]:
    """Split an array with no nulls into slices bounded by byte count or list element count."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return slices_by_size(length_fn(values).to_numpy(), max_size)


def release_memory() -> None:
    """Release freed memory to the OS; an idle worker would otherwise retain hundreds of MB."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)


def sliced_arrow_column(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    input_expr: str = TEXT_OR_EMPTY,
    slice_size: int = SLICE_SIZE,
) -> Column:
    """Apply ``func`` slice by slice in an Arrow UDF. ``input_expr`` must never evaluate to null."""

    @F.arrow_udf(return_type)
    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch, slice_size):
                yield func(batch[row_slice])
            del batch
        release_memory()

    return apply_in_slices(F.expr(input_expr))


class WorkerSingleton(Generic[Built]):
    """An object built lazily from broadcast data once per Python worker and reused across tasks.

    The object may cache state, provided a new instance would produce the same results.
    """

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Built], *arguments: Any
    ):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Built:
        """Return this worker's instance, building it on first access."""
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["arguments"])
        return cache["built"]
