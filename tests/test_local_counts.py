"""Test that each task counts terms in buckets, so no single hash table holds every term."""

from collections import Counter

import pyarrow as pa

from stillroom.operators import vocabulary


def test_term_counts_are_exact_when_merged_in_small_buckets(monkeypatch):
    merge_sizes = []
    original_merge = vocabulary._added
    monkeypatch.setattr(
        vocabulary,
        "_added",
        lambda x: merge_sizes.append(sum(map(len, x))) or original_merge(x),
    )
    terms = ["w" * (i % 20) + str(i % 300) for i in range(1000)]
    [actual] = vocabulary._partial_term_counts(
        3 * [pa.record_batch({"terms": [terms, []]})]
    )
    assert dict(
        zip(actual["term"].to_pylist(), actual["n_sum"].to_pylist())
    ) == Counter(3 * terms)
    assert len(actual) == 300 and max(merge_sizes) < sum(merge_sizes) / 10
