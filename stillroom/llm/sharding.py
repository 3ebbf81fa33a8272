"""Hash sharding with a fixed number of virtual slots.

Each record's key always hashes to the same one of several thousand slots. A small versioned map
assigns slots to shards. Rebalancing by size or changing the shard count updates the map, and only
records in reassigned slots have to move. Records are processed entirely with DataFrame functions;
only one total per slot is collected to the driver.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stillroom.llm.frames import TEXT_OR_EMPTY, constant_array
from stillroom.sources import files, stored

N_SLOTS = 8192
KEY_BYTES = 8
_NO_SHARD = -1
_MAP_FILE = "slot_map.json"


@dataclass(frozen=True)
class SlotMap:
    """A versioned slot-to-shard map: records whose ``key`` hashes to slot s go to ``shards[s]``."""

    version: int
    key: str
    n_shards: int
    shards: list[int]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SlotMap:
        """Load the latest map under ``path``, or a specific one if ``path`` is a version folder."""
        return cls(
            **files.read_json(spark, f"{stored.resolve(spark, path)}/{_MAP_FILE}")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save this map as the latest version. Earlier versions remain readable."""
        with stored.new_version(spark, path) as folder:
            files.write_json(spark, f"{folder}/{_MAP_FILE}", asdict(self))

    def slot(self) -> Column:
        """Return an expression for each record's slot. Null keys are hashed like any other."""
        return F.pmod(F.xxhash64(self.key), F.lit(len(self.shards))).cast("int")

    def totals(self, records: DataFrame, value_col: Column) -> list[int]:
        """Return the sum of ``value_col`` for each slot."""
        sums = dict(records.groupBy(self.slot()).agg(F.sum(value_col)).collect())
        return [sums.get(slot) or 0 for slot in range(len(self.shards))]

    def edited(
        self, slot_bytes: Sequence[int], n_shards: int, tolerance: float
    ) -> SlotMap:
        """Return the next version, with slots reassigned from overloaded and removed shards.

        Empty slots are balanced by count so that future records are also evenly distributed.
        Returns ``self`` if nothing changes.
        """
        nonempty_weights = {slot: size for slot, size in enumerate(slot_bytes) if size}
        empty_weights = {slot: 1 for slot, size in enumerate(slot_bytes) if not size}
        shards = list(self.shards)
        for weights in (nonempty_weights, empty_weights):
            for slot, shard in _plan_moves(self.shards, weights, n_shards, tolerance):
                shards[slot] = shard
        if (shards, n_shards) == (self.shards, self.n_shards):
            return self
        return replace(self, version=self.version + 1, n_shards=n_shards, shards=shards)


def _plan_moves(
    slot_to_shard: Sequence[int],
    weights: dict[int, int],
    n_shards: int,
    tolerance: float,
) -> Iterable[tuple[int, int]]:
    """Yield (slot, shard) moves that send excess or unassigned slots to the least-loaded shard."""
    loads = dict.fromkeys(range(n_shards), 0)
    for slot, weight in weights.items():
        if slot_to_shard[slot] in loads:
            loads[slot_to_shard[slot]] += weight
    target_load = sum(weights.values()) / n_shards
    is_skewed = any(
        abs(load - target_load) > tolerance * target_load for load in loads.values()
    )

    slots_to_move = []
    for slot in sorted(weights, key=weights.get, reverse=True):
        if slot_to_shard[slot] not in loads:
            slots_to_move.append(slot)
        elif is_skewed and loads[slot_to_shard[slot]] - weights[slot] >= target_load:
            loads[slot_to_shard[slot]] -= weights[slot]
            slots_to_move.append(slot)

    load_heap = sorted((load, shard) for shard, load in loads.items())
    for slot in slots_to_move:
        load, shard = load_heap[0]
        heapq.heapreplace(load_heap, (load + weights[slot], shard))
        yield slot, shard


def with_size(docs: DataFrame) -> DataFrame:
    """Add ``size``: the text length in UTF-8 bytes (0 if null) plus ``KEY_BYTES``."""
    return docs.withColumn(
        "size", F.expr(f"bigint(octet_length({TEXT_OR_EMPTY})) + {KEY_BYTES}")
    )


def rebalance(
    records: DataFrame,
    path: str,
    n_shards: int,
    key: str = "doc_id",
    n_slots: int = N_SLOTS,
    tolerance: float = 0.02,
) -> SlotMap:
    """Create or update the slot map at ``path`` to balance total ``size`` across shards.

    Nothing moves while every shard is within ``tolerance`` of the mean load. Records with the same
    key share a shard: hashing ``doc_id`` spreads out a large group of duplicates, while
    ``key="text"`` co-locates them at the cost of skew. For an empty table, slots are distributed
    evenly. Records are never split, so one larger than the mean load produces an oversized shard.
    """
    if not 1 <= n_shards <= n_slots:
        raise ValueError(f"n_shards must be between 1 and the {n_slots} slots")
    spark = records.sparkSession
    current = SlotMap(0, key, 0, [_NO_SHARD] * n_slots)
    if stored.current_version(spark, path):
        current = SlotMap.load(spark, path)
    if (current.key, len(current.shards)) != (key, n_slots):
        raise ValueError(
            f"the map at {path} hashes {current.key} to {len(current.shards)} slots"
        )
    updated = current.edited(
        current.totals(records, F.col("size")), n_shards, tolerance
    )
    if updated is not current:
        updated.save(spark, path)
    return updated


def assign_shards(records: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add or overwrite the ``virtual_slot`` and ``shard`` columns without a shuffle."""
    with_slot = records.withColumn("virtual_slot", slot_map.slot())
    shard_col = constant_array(slot_map.shards)[F.col("virtual_slot")]
    return with_slot.withColumn("shard", shard_col.cast("int"))


def assign_positions(records: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Assign shards and add ``position``, a contiguous zero-based index within each shard.

    Rows are ordered by slot, then by key with nulls first, so no task sorts more than one slot at
    a time. Duplicate rows are retained and get adjacent positions.
    """
    shard_counts = [0] * slot_map.n_shards
    slot_offsets = []
    for shard, n_rows in zip(slot_map.shards, slot_map.totals(records, F.lit(1))):
        slot_offsets.append(shard_counts[shard])
        shard_counts[shard] += n_rows
    slot_position = (
        F.row_number().over(Window.partitionBy("virtual_slot").orderBy(slot_map.key))
        - 1
    )
    position = constant_array(slot_offsets)[F.col("virtual_slot")] + slot_position
    return assign_shards(records, slot_map).withColumn("position", position)


def get_records_to_move(
    records: DataFrame, old_map: SlotMap, new_map: SlotMap
) -> DataFrame:
    """Return records whose shard differs between two map versions, with ``old_shard`` added."""
    with_old_shard = assign_shards(records, old_map).withColumn(
        "old_shard", F.col("shard")
    )
    return assign_shards(with_old_shard, new_map).filter("shard != old_shard")


def write_shards(records: DataFrame, slot_map: SlotMap, path: str) -> DataFrame:
    """Write records partitioned by shard, using multiple tasks per shard, and read them back."""
    sort_cols = ["shard", "virtual_slot", slot_map.key]
    sorted_df = (
        assign_shards(records, slot_map)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    return stored.store(sorted_df, path, ["shard"])
