"""Test Misra-Gries summaries against exact counts, and collocations against a brute-force reference."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stillroom.llm import collocations, frequent_phrases, misra_gries, queries
from stillroom.llm.misra_gries import Summary
from tests.llm import corpus


def reference_counts(docs):
    counts = defaultdict(Counter)
    for lang, text in docs:
        lang_counts = counts["und" if lang is None else lang]
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", text or ""):
            words = corpus.words(segment, lower=True)
            lang_counts[()] += len(words)
            for n in range(1, 5):
                lang_counts.update(zip(*(words[offset:] for offset in range(n))))
    return counts


def reference_collocations(docs, min_count=30, per_lang=2000):
    rows = []
    for lang, counts in reference_counts(docs).items():
        candidates = {
            phrase: n
            for phrase, n in counts.items()
            if len(phrase) > 1 and n >= min_count
        }
        subsumed = {
            longer[start:stop]
            for longer, n in candidates.items()
            for start in range(len(longer))
            for stop in range(start + 2, len(longer) + 1)
            if stop - start < len(longer) and 100 * n >= 80 * counts[longer[start:stop]]
        }
        scored = []
        for phrase in candidates.keys() - subsumed:
            splits = [
                (k, counts[phrase[:k]], counts[phrase[k:]])
                for k in range(1, len(phrase))
            ]
            score, _, *part_counts = min(
                (2_000_000 * counts[phrase] // sum(split[1:]), *split)
                for split in splits
            )
            scored.append(
                (" ".join(phrase), counts[phrase], *part_counts, counts[()], score)
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        rows += [(lang, rank, *row) for rank, row in enumerate(scored[:per_lang], 1)]
    return sorted(rows)


def frame(spark, docs):
    df = spark.createDataFrame(docs, "lang string, text string")
    return df.selectExpr(
        "*", *(f"NULL AS {x}" for x in "doc_id block size draw phrase".split())
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 30)), min_size=2), st.integers(1, 9), st.randoms()
)
def test_heavy_hitters_are_retained_in_any_merge_order(streams, threshold, rng):
    exact = Counter(key for stream in streams for key in stream)
    capacity = misra_gries.required_capacity(exact.total(), threshold)
    summaries = [
        Summary(np.array(keys, int), np.ones(len(keys), int)) for keys in streams
    ]
    while len(summaries) > 1:
        rng.shuffle(summaries)
        summaries[:2] = [misra_gries.merge_summaries(summaries[:2], capacity)]
    [summary] = summaries
    estimates = dict(zip(summary.keys, summary.counts))
    assert len(estimates) <= capacity
    assert all(
        0 <= n - estimates.get(key, 0) <= summary.error for key, n in exact.items()
    )
    assert {key for key, n in exact.items() if n >= threshold} <= set(
        summary.survivors(threshold)
    )


def test_survivors_raises_when_capacity_is_too_small():
    with pytest.raises(ValueError, match="capacity"):
        misra_gries.merge_summaries(
            [Summary(np.arange(5), np.full(5, 3))], 2
        ).survivors(3)


def test_top_collocations_query_matches_reference(spark, small):
    docs = (
        spark.read.parquet(f"{small}/documents.parquet")
        .select("lang", "text")
        .collect()
    )
    expected = reference_collocations(docs)
    assert len(expected) > 100
    assert (
        sorted(map(tuple, queries.top_collocations(spark, small).collect())) == expected
    )


def test_edge_case_rows_match_reference_with_small_blocks(spark):
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        corpus.VERY_LONG_TEXT,
        *["New  York\tCity, ÉTÉ 😀 ～ z. x y"] * 3,
    ]
    docs = [(lang, text) for lang in (None, "en") for text in texts] + [("", "a b")] * 3
    result_df = collocations.mine_collocations(
        frame(spark, docs), 3, per_lang=700, block_bytes=40_000
    )
    assert sorted(map(tuple, result_df.collect())) == reference_collocations(
        docs, 3, 700
    )
    assert "Broadcast" not in corpus.get_physical_plan(result_df)


def test_hash_collisions_do_not_change_counts(spark, monkeypatch):
    def force_collisions(self, hashes):
        return (hashes % np.uint64(50)).view(np.int64)

    monkeypatch.setattr(
        frequent_phrases._PhraseCountPasses, "_addresses", force_collisions
    )
    docs = [("en", corpus.generate_text(seed, 200)) for seed in range(20)]
    result_df = frequent_phrases.count_frequent_phrases(
        frame(spark, docs), 2, 4
    ).select("phrase", "count")
    expected = {
        " ".join(phrase): n
        for phrase, n in reference_counts(docs)["en"].items()
        if n >= 2
    }
    assert dict(result_df.collect()) == expected


def test_scores_are_exact_beyond_64_bits(spark):
    joint = 2**62 + 1
    left = 2**63 - 1
    right = 2**63 - 2
    counts = [
        ("en", "", left),
        ("en", "x", left),
        ("en", "y", right),
        ("en", "x y", joint),
    ]
    counts_df = spark.createDataFrame(
        counts, "lang string, phrase string, count bigint"
    )
    score = 2_000_000 * joint // (left + right)
    assert collocations.rank_collocations(counts_df).collect() == [
        ("en", 1, "x y", joint, left, right, left, score)
    ]
