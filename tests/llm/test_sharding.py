"""Test that shards are balanced, positions are contiguous and rebalancing moves little data."""

import zlib
from collections import Counter, defaultdict

import pytest
import xxhash

from stillroom.llm import queries, sharding
from stillroom.llm.sharding import SlotMap
from tests.llm import corpus


@pytest.fixture(scope="module")
def records(spark):
    return spark.range(30_000).selectExpr(
        "id AS doc_id", "10 + pmod(hash(id), 1000) AS size"
    )


def get_shard_sizes(records, slot_map):
    return dict(
        sharding.assign_shards(records, slot_map).groupBy("shard").sum("size").collect()
    )


def assert_contiguous_positions(pairs):
    positions_by_shard = defaultdict(list)
    for shard, position in pairs:
        positions_by_shard[shard].append(position)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_shards_are_balanced_when_a_third_of_rows_are_duplicates(
    spark, small, tmp_path
):
    texts = [text for _, text in corpus.read_docs(small)]
    texts += [*corpus.EDGE_CASE_TEXTS, *[corpus.generate_text(9, 400)] * 500]
    result_df = queries.shard_assignments(
        spark, corpus.write_data_dir(tmp_path, list(enumerate(texts)))
    )
    actual = sorted(result_df.collect())
    shard_sizes = Counter()
    for row, text in zip(actual, texts, strict=True):
        content = (text or "").encode()
        assert row[1:4] == (len(content) + 8, zlib.crc32(content), "bytes")
        shard_sizes[row.shard] += row.size
    assert sorted(shard_sizes) == list(range(24))
    assert max(shard_sizes.values()) < 1.01 * min(shard_sizes.values())
    assert_contiguous_positions((row.shard, row.slot) for row in actual)
    assert (
        "Python" not in corpus.get_physical_plan(result_df)
        and corpus.get_physical_plan(result_df).count("Exchange") == 1
    )


def test_rebalance_assigns_largest_slots_first_to_least_loaded_shard(records, tmp_path):
    slot_by_doc = {}
    slot_sizes = Counter()
    shard_sizes = [0] * 5
    shard_by_slot = {}
    for doc_id, size in records.collect():
        slot_by_doc[doc_id] = (
            xxhash.xxh64_intdigest(doc_id.to_bytes(8, "little"), 42) % sharding.N_SLOTS
        )
        slot_sizes[slot_by_doc[doc_id]] += size
    for slot in sorted(slot_sizes, key=lambda slot: (-slot_sizes[slot], slot)):
        shard_by_slot[slot] = shard_sizes.index(min(shard_sizes))
        shard_sizes[shard_by_slot[slot]] += slot_sizes[slot]
    assigned_df = sharding.assign_shards(
        records, sharding.rebalance(records, str(tmp_path), 5)
    )
    expected = [
        (doc_id, slot, shard_by_slot[slot]) for doc_id, slot in slot_by_doc.items()
    ]
    assert assigned_df.select("doc_id", "virtual_slot", "shard").collect() == expected


def test_changing_shard_count_minimizes_data_movement(spark, records, tmp_path):
    map_8 = sharding.rebalance(records, str(tmp_path), 8)
    assert sharding.rebalance(records, str(tmp_path), 8) == map_8
    map_9 = sharding.rebalance(records, str(tmp_path), 9)
    move_counts = Counter(
        row.shard
        for row in sharding.get_records_to_move(records, map_8, map_9).collect()
    )
    assert (
        move_counts.total() < records.count() / 8
        and move_counts[8] > 0.95 * move_counts.total()
    )

    map_7 = sharding.rebalance(records, str(tmp_path), 7)
    assert {
        row.old_shard
        for row in sharding.get_records_to_move(records, map_9, map_7).collect()
    } == {7, 8}
    for version, slot_map in enumerate((map_8, map_9, map_7), 1):
        sizes = get_shard_sizes(records, slot_map)
        assert (slot_map.version, len(sizes)) == (version, slot_map.n_shards)
        assert max(sizes.values()) < 1.01 * min(sizes.values())
    assert SlotMap.load(spark, str(tmp_path)) == map_7
    assert SlotMap.load(spark, str(min(tmp_path.iterdir()))) == map_8
    with pytest.raises(ValueError, match="8192 slots"):
        sharding.rebalance(records, str(tmp_path), 7, n_slots=100)


def test_slot_map_from_empty_input_balances_later_records(records, tmp_path):
    sizes = get_shard_sizes(
        records, sharding.rebalance(records.limit(0), str(tmp_path), 4)
    )
    assert len(sizes) == 4 and max(sizes.values()) < 1.1 * min(sizes.values())


def test_null_and_duplicate_ids_are_assigned_positions_and_written(spark, tmp_path):
    docs_df = sharding.with_size(corpus.frame(spark, corpus.NULL_AND_DUPLICATE_ID_DOCS))
    slot_map = sharding.rebalance(docs_df, str(tmp_path / "map"), 3)
    assigned_df = sharding.assign_positions(docs_df, slot_map)
    assert_contiguous_positions(corpus.rows(assigned_df, "shard", "position"))
    written_df = sharding.write_shards(docs_df, slot_map, str(tmp_path / "shards"))
    assert corpus.rows(written_df, "doc_id", "text") == corpus.sort_rows(
        corpus.NULL_AND_DUPLICATE_ID_DOCS
    )
    assert corpus.rows(written_df, "doc_id", "shard") == corpus.rows(
        assigned_df, "doc_id", "shard"
    )
