"""Count all frequent phrases exactly, without materializing strings for the many rare ones.

Texts are distributed into blocks of bounded size. In the first pass, each block shuffles short hash
keys of its phrases to hash partitions. Each partition merges them into a Misra-Gries summary whose
capacity exceeds its total count divided by the threshold, so no frequent phrase is dropped. The
candidate keys are then sent back to the blocks they came from. In the second pass, blocks count
only the candidate phrases, by their actual words, so hash collisions add a little work but never
change a count.

Blocks and partitions grow in number with the input, never in size, and nothing is broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stillroom.llm import misra_gries
from stillroom.llm.batches import (
    binary_array,
    byte_view,
    lengths_to_offsets,
    release_memory,
)
from stillroom.llm.frames import TEXT_OR_EMPTY
from stillroom.llm.misra_gries import Summary
from stillroom.llm.phrase_blocks import Block
from stillroom.operators.ordering import summed
from stillroom.sources.files import stage_as_parquet

UNKNOWN_LANG = "und"
BLOCK_BYTES = 8 << 20

_BLOCKS_PER_TASK = 8
_KEY_DTYPE = np.dtype("<u4")
_KEY_BITS = 8 * _KEY_DTYPE.itemsize
# Number of keys buffered between merges, as a multiple of the summary's capacity.
_BUFFER_FACTOR = 4


def _is_in(keys: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(keys, pa.array(value_set)).to_numpy(zero_copy_only=False)


def _unpack_keys(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = byte_view(table["keys"].combine_chunks())
    return data.view(_KEY_DTYPE), offsets // _KEY_DTYPE.itemsize


@dataclass(frozen=True)
class _PhraseCountPasses:
    """Executor-side logic. A phrase's address packs its partition (high bits) and key (low bits)."""

    min_count: int
    max_words: int
    n_partitions: int

    def _addresses(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(self.n_partitions << _KEY_BITS)).view(np.int64)

    def summarise(self, texts: pa.Table) -> pa.Table:
        """Return a block's key counts per partition, capped as only reaching the threshold matters."""
        count_type = np.min_scalar_type(self.min_count)
        addresses = []
        counts = []
        for level in Block(texts).levels(self.max_words):
            addresses.append(self._addresses(level.hashes))
            counts.append(np.minimum(level.counts, self.min_count).astype(count_type))
        addresses = np.concatenate(addresses)
        counts = np.concatenate(counts)
        partition_ids = (addresses >> _KEY_BITS).astype(
            np.min_scalar_type(self.n_partitions)
        )
        order = np.argsort(partition_ids, kind="stable")
        partitions, sizes = np.unique(partition_ids, return_counts=True)
        offsets = lengths_to_offsets(sizes)
        columns = {
            "block": pa.repeat(texts["block"][0], len(partitions)),
            "partition": partitions.astype(np.int32),
            "keys": binary_array(addresses.astype(_KEY_DTYPE)[order], offsets).cast(
                pa.binary()
            ),
            "counts": binary_array(counts[order], offsets).cast(pa.binary()),
        }
        return pa.table(columns)

    def sift(self, summaries: pa.Table) -> pa.Table:
        """Merge one partition's summaries and return the candidate keys for each block."""
        keys, offsets = _unpack_keys(summaries)
        counts = byte_view(summaries["counts"].combine_chunks())[0]
        counts = counts.view(np.min_scalar_type(self.min_count))
        capacity = misra_gries.required_capacity(
            int(counts.sum(dtype=np.int64)), self.min_count
        )
        summary = Summary(keys[:0], np.zeros(0, np.int64))
        batch_size = _BUFFER_FACTOR * capacity
        for start in range(0, len(keys), batch_size):
            batch = Summary(
                keys[start : start + batch_size], counts[start : start + batch_size]
            )
            summary = misra_gries.merge_summaries([summary, batch], capacity)
        is_candidate = _is_in(keys, summary.survivors(self.min_count))
        candidate_offsets = np.searchsorted(np.flatnonzero(is_candidate), offsets)
        candidate_keys = binary_array(keys[is_candidate], candidate_offsets).cast(
            pa.binary()
        )
        candidates = summaries.select(["block", "partition"]).append_column(
            "keys", candidate_keys
        )
        return candidates.filter(np.diff(candidate_offsets) > 0)

    def count(self, texts: pa.Table, candidates: pa.Table) -> pa.Table:
        """Return exact counts for a block's candidate phrases."""
        addresses = np.zeros(0, np.int64)
        if candidates.num_rows:
            keys, offsets = _unpack_keys(candidates)
            partition_ids = (
                candidates["partition"]
                .to_numpy()
                .astype(np.int64)
                .repeat(np.diff(offsets))
            )
            addresses = partition_ids << _KEY_BITS | keys
        block = Block(texts)
        levels = block.levels(
            self.max_words, lambda hashes: _is_in(self._addresses(hashes), addresses)
        )
        phrase_counts = block.spelled(levels)
        release_memory()
        return phrase_counts


def count_frequent_phrases(
    docs: DataFrame, min_count: int, max_words: int, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Count phrases of up to ``max_words`` words occurring at least ``min_count`` times in a language.

    Returns ``lang``, ``phrase`` and ``count``. ASCII letters are lowercased. Words are split on
    spaces and tabs, and phrases never span a line break or any of ``.,;:!?``. Overlapping
    occurrences are counted, and the empty phrase holds the total word count. A null language
    becomes 'und'; null or empty text has no words; rows are not deduplicated; ids and other columns
    are ignored. A very long text is read whole and only increases the size of its block.
    """
    if min_count < 1 or max_words < 1:
        raise ValueError("min_count and max_words must be at least 1")
    # Hashing by row position spreads even duplicates. Staging gives both passes the same blocks.
    texts = stage_as_parquet(
        docs.selectExpr(
            f"coalesce(string(lang), '{UNKNOWN_LANG}') AS lang",
            f"{TEXT_OR_EMPTY} AS text",
            f"octet_length({TEXT_OR_EMPTY}) + 16 AS size",
            "hash(monotonically_increasing_id()) AS draw",
        )
    )
    n_blocks = 1 + (texts.selectExpr("sum(size)").first()[0] or 0) // block_bytes
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    n_tasks = n_cores * -(-n_blocks // (n_cores * _BLOCKS_PER_TASK))
    n_blocks = max(n_blocks, n_tasks)
    passes = _PhraseCountPasses(min_count, max_words, n_partitions=n_blocks)

    def repartition_and_group(df: DataFrame, key: str):
        return df.repartitionById(n_tasks, key).groupBy(key)

    blocks = repartition_and_group(
        texts.selectExpr("lang", "text", f"pmod(draw, {n_blocks}) AS block"), "block"
    )
    schema = "block int, partition int, keys binary"
    summaries = blocks.applyInArrow(
        lambda x: passes.summarise(x), f"{schema}, counts binary"
    )
    candidates = repartition_and_group(summaries, "partition").applyInArrow(
        lambda x: passes.sift(x), schema
    )
    counts = blocks.cogroup(repartition_and_group(candidates, "block")).applyInArrow(
        lambda left, right: passes.count(left, right),
        "lang string, phrase string, count bigint",
    )
    return stage_as_parquet(
        summed(counts, ["lang", "phrase"]).filter(f"count >= {min_count}")
    )
