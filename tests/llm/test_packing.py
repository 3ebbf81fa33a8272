"""Test that sequence packing is valid, lossless and close to sequential best-fit decreasing."""

import zlib
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from stillroom.llm import best_fit, packing, queries
from tests.llm import corpus

RNG = np.random.default_rng(0)
LENGTHS = {
    "uniform": RNG.integers(1, 101, 3000),
    "short": RNG.integers(1, 20, 3000),
    "one_hot_length": np.append(np.ones(2000, int), RNG.integers(20, 90, 1000)),
    "thirds": np.repeat([34, 33, 26], 300),
}


def reference_best_fit(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def count_sequences(packed, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(packed, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def pack_lengths(spark, lengths, capacity):
    return packing.pack(
        spark.createDataFrame(pa.table({"length": lengths})), capacity
    ).collect()


@pytest.mark.parametrize("name", LENGTHS)
def test_sequence_count_is_close_to_sequential_best_fit(spark, name):
    packed = pack_lengths(spark, LENGTHS[name], 100)
    assert sorted(row.length for row in packed) == sorted(LENGTHS[name])
    assert count_sequences(packed, 100) <= 1.01 * reference_best_fit(LENGTHS[name], 100)


def test_overhead_is_small_for_lengths_near_quarter_capacity(spark):
    lengths = np.random.default_rng(1).integers(150, 401, 20_000)
    packed = pack_lengths(spark, lengths, 1024)
    assert sorted(row.length for row in packed) == sorted(lengths)
    assert count_sequences(packed, 1024) <= 1.025 * reference_best_fit(lengths, 1024)


def test_competing_items_are_assigned_to_tightest_gaps_by_rank(spark):
    sequences = defaultdict(list)
    for row in pack_lengths(spark, [51, 60, 70, 80, 29, 28], 100):
        insort(sequences[row.sequence_id], row.length)
    assert sorted(sequences.values()) == [[28, 60], [29, 70], [51], [80]]


def test_lower_bound_accounts_for_total_length_and_item_count():
    def compute_lower_bound(items, gaps):
        return best_fit.min_sequences_needed(
            *(np.bincount(x, minlength=11) for x in (items, gaps))
        )

    assert compute_lower_bound([6, 6, 6], [5, 5]) == 3
    assert compute_lower_bound([4] * 5, [9]) == 2
    assert compute_lower_bound([5, 5, 1], [0]) == 2
    assert compute_lower_bound([3, 3], [7]) == 0


def test_documents_are_split_into_pieces_from_the_end(spark, tmp_path):
    docs = [*corpus.EDGE_CASE_DOCS, *((n, " a" * n) for n in (1022, 1023, 1024, 2047))]
    expected = []
    for doc_id, text in docs:
        ids = corpus.reference_token_ids(text)
        ends = sorted(range(len(ids), 0, -1024))
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            checksum = zlib.crc32(np.array(ids[start:end], "<u4"))
            expected.append((doc_id, piece, start, end - start, checksum))
    packed = queries.packing_plan(
        spark, corpus.write_data_dir(tmp_path, docs)
    ).collect()
    assert sorted(row[:5] for row in packed) == sorted(expected)
    assert count_sequences(packed, 1024) == reference_best_fit(
        [x[3] for x in expected], 1024
    )


def test_build_sequences_preserves_rows_with_null_and_duplicate_ids(spark):
    docs_df = corpus.frame(spark, corpus.NULL_AND_DUPLICATE_ID_DOCS).coalesce(1)
    pieces_df = packing.cut(docs_df, queries.load_corpus_tokenizer(spark)).selectExpr(
        "*", "'x' AS offset"
    )
    [sequence] = packing.build_sequences(packing.pack(pieces_df)).collect()
    parts = np.split(np.frombuffer(sequence.ids, "<u4"), sequence.offsets[1:])
    actual = zip(sequence.doc_ids, (part.tolist() for part in parts))
    expected = [
        (doc_id, corpus.reference_token_ids(text))
        for doc_id, text in corpus.NULL_AND_DUPLICATE_ID_DOCS
    ]
    assert corpus.sort_rows(actual) == corpus.sort_rows(expected)


@pytest.mark.parametrize("length", [0, 11, None])
def test_rejects_null_or_out_of_range_length(spark, length):
    with pytest.raises(Exception, match="between 1 and 10"):
        pack_lengths(spark, [3, length], 10)
