"""Bulk-synchronous best-fit bin packing of known-length items into fixed-capacity sequences.

Each round range-partitions and sorts the unassigned items together with the gaps (the remaining
capacity of open sequences) by descending size, then scans all partitions in parallel. During the
scan, each gap pushes *slots* onto a stack and each item pops the top slot, which belongs to the
smallest gap it fits. Items competing for a gap are ranked by sort order, with later items taking
the slots below. An item and its slot thus share a stack height, which each partition can compute
from a single starting offset. Gaps then shrink by the size of their assigned items, and the next
round begins.

A gap provides ``max(gap size // longest unassigned item, 1)`` slots, so it cannot overflow. New
sequences are opened only when a lower bound proves them necessary. Items and gaps stay distributed;
only counts per partition and size are collected to the driver.
"""

from __future__ import annotations

from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillroom.llm.frames import compact_checkpoint

# An entry is an item or a gap (identified by its sequence id). Gaps sort before equal-sized items.
_ENTRY_COLUMNS = ("is_gap", "size", "id")


class _RoundPlan(NamedTuple):
    n_new: int
    new_seats: int
    runs: pa.Table
    places_all: bool


def min_sequences_needed(item_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the number of new sequences, given item and gap counts by size.

    Items of at least a given size only fit gaps of at least that size. Those gaps must provide
    both enough total capacity and enough slots of that size.
    """
    capacity = len(item_counts) - 1
    sizes = np.flatnonzero(item_counts)

    def suffix_sum(counts: np.ndarray) -> np.ndarray:
        return np.cumsum(counts[::-1])[::-1]

    capacity_deficit = suffix_sum((item_counts - gap_counts) * np.arange(capacity + 1))[
        sizes
    ]
    cumulative_gaps = suffix_sum(gap_counts)
    slot_deficit = suffix_sum(item_counts)[sizes] - [
        cumulative_gaps[size::size].sum() for size in sizes
    ]
    return int(
        max(
            0,
            -(-capacity_deficit // capacity).min(),
            -(-slot_deficit // (capacity // sizes)).min(),
        )
    )


def _range_partition(entries: DataFrame) -> DataFrame:
    """Range-partition and sort entries, adding ``range_no`` and ``place``.

    ``range_no`` is the partition id; ``place`` is a row id that is consecutive within a partition.
    """
    sort_keys = [F.desc("size"), F.desc("is_gap"), "id"]
    sorted_entries = entries.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    position_exprs = (
        "spark_partition_id() AS range_no",
        "monotonically_increasing_id() AS place",
    )
    return sorted_entries.selectExpr(*_ENTRY_COLUMNS, *position_exprs)


def _plan_round(partitioned: DataFrame, capacity: int) -> _RoundPlan | None:
    """Compute the number of sequences to open and the stack height at the start of each run.

    A run groups entries with the same partition, type and size. Returns None if no items remain.
    """
    grouped = partitioned.groupBy("range_no", "is_gap", "size")
    runs = grouped.agg(F.min("place").alias("first_place"), F.count("*").alias("n"))
    runs = runs.toArrow().sort_by("first_place")
    is_gap, size, run_lengths = (
        runs[name].to_numpy() for name in ("is_gap", "size", "n")
    )
    if is_gap.all():
        return None
    counts = np.zeros((2, capacity + 1), np.int64)
    np.add.at(counts, (is_gap.astype(int), size), run_lengths)
    n_new = min_sequences_needed(*counts)
    max_item_size = int(size[~is_gap].max())
    slot_deltas = np.where(is_gap, np.maximum(size // max_item_size, 1), -1)

    # Popping an empty stack is a no-op, so the height never drops below zero.
    slot_balance = np.cumsum(
        np.append(n_new * (capacity // max_item_size), run_lengths * slot_deltas)
    )
    heights = slot_balance - np.minimum.accumulate(np.minimum(slot_balance, 0))
    derived_columns = {
        "seats": slot_deltas.astype(np.int64),
        "height": heights[:-1],
        "never_taken": np.minimum.accumulate(heights[::-1])[::-1][1:],
        "is_useful": size >= size[~is_gap].min(),
    }
    for name, values in derived_columns.items():
        runs = runs.append_column(name, pa.array(values))
    return _RoundPlan(
        n_new, capacity // max_item_size, runs, bool(slot_balance.min() >= 0)
    )


def _match_items_to_gaps(
    partitioned: DataFrame, plan: _RoundPlan, n_opened: int, capacity: int
) -> DataFrame:
    """Return items and usable gaps, including new ones, with ``sequence_id`` null if unmatched."""
    spark = partitioned.sparkSession
    # Small enough to broadcast: at most two runs per size, plus one per partition.
    runs = F.broadcast(spark.createDataFrame(plan.runs).filter("is_useful"))
    existing_entries = partitioned.join(
        runs, ["range_no", "is_gap", "size"]
    ).selectExpr(
        *_ENTRY_COLUMNS,
        "place",
        "seats",
        "never_taken",
        "height + (place - first_place) * seats AS height",
    )
    new_gaps = spark.range(plan.n_new).selectExpr(
        "true",
        f"{capacity}",
        f"id + {n_opened}",
        "-1",
        f"{plan.new_seats}",
        "0",
        f"id * {plan.new_seats}",
    )
    min_level = "greatest(height, never_taken) + 1"
    levels = f"""CASE WHEN NOT is_gap THEN if(height > 0, array(height), NULL)
        WHEN {min_level} <= height + seats THEN sequence({min_level}, height + seats) END"""
    with_levels = existing_entries.union(new_gaps).selectExpr(
        *_ENTRY_COLUMNS, "place", f"explode_outer({levels}) AS level"
    )
    # Within a level, slots and items alternate at most once per size. Entries with a null level
    # are partitioned by ``place`` to avoid skew.
    window_spec = "PARTITION BY level, if(level IS NULL, place, 0) ORDER BY place"
    sequence_id_expr = f"if(is_gap, id, lag(id) OVER ({window_spec})) AS sequence_id"
    return with_levels.selectExpr(*_ENTRY_COLUMNS, sequence_id_expr)


def _get_remaining_entries(matches: DataFrame) -> DataFrame:
    """Return the unassigned items and the gaps that still have capacity, with updated sizes."""
    remaining_size = F.expr("int(max(size) - sum(if(is_gap, 0, size))) AS size")
    gaps = (
        matches.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(remaining_size)
    )
    unassigned = matches.filter("sequence_id IS NULL").select(*_ENTRY_COLUMNS)
    return unassigned.union(
        gaps.filter("size > 0").selectExpr("true", "size", "sequence_id")
    )


def place(items: DataFrame, capacity: int) -> DataFrame:
    """Assign each item a ``sequence_id`` and an ``offset`` within that sequence.

    Each row must have a unique ``item_id`` and a ``length`` between 1 and ``capacity``. Sequences
    are numbered from 0 and filled contiguously, longest item first, with ties broken by id.
    """
    length_error = F.raise_error(F.lit(f"lengths must be between 1 and {capacity}"))
    size = F.when(F.col("length").between(1, capacity), F.col("length")).otherwise(
        length_error
    )
    entries = items.select(
        F.lit(False), size.cast("int"), F.col("item_id").cast("long")
    )
    entries = entries.toDF(*_ENTRY_COLUMNS)
    n_opened = 0
    assignments = [entries.selectExpr(*_ENTRY_COLUMNS, "id AS sequence_id").limit(0)]
    checkpoint = partial(compact_checkpoint, expected_rows=items.count())
    while plan := _plan_round(
        partitioned := checkpoint(_range_partition(entries)), capacity
    ):
        matches = checkpoint(
            _match_items_to_gaps(partitioned, plan, n_opened, capacity)
        )
        assignments.append(matches.filter("NOT is_gap AND sequence_id IS NOT NULL"))
        if plan.places_all:
            break
        entries = _get_remaining_entries(matches)
        n_opened = n_opened + plan.n_new
    cumulative_size = "sum(size) OVER (PARTITION BY sequence_id ORDER BY size DESC, id)"
    return reduce(DataFrame.union, assignments).selectExpr(
        "id AS item_id", "sequence_id", f"{cumulative_size} - size AS offset"
    )
