"""Vocabulary drift monitoring, and frequent term estimation without shuffling every rare term."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from stillroom.functions.sql import to_columns, literal
from stillroom.operators.vectorizer import Vectorizer, with_terms
from stillroom.options import VectorizerOptions
from stillroom.sources.tables import collect_bounded

# Number of counters a task buffers before it emits the frequent terms and resets.
MAX_COUNTERS = 4_000_000
# Count terms in shards, because a hash table uses several times the memory of its counters.
_N_SHARDS = 32


def compute_coverage(
    docs_df: DataFrame, vectorizer: Vectorizer, group_col: str
) -> DataFrame:
    """Compute vocabulary coverage for each group of deduplicated documents."""
    vocab_df = vectorizer.lookup(docs_df.sparkSession).selectExpr(
        "term", "true AS is_known"
    )
    tokens = "filter(terms, term -> NOT contains(term, ' '))"
    features_df = vectorizer.weigh(
        with_terms(docs_df.select(group_col, "text"), vectorizer.options).selectExpr(
            "*", f"{tokens} AS tokens"
        )
    ).withColumn("features", F.unwrap_udt("features"))
    # Count each document once: on its first token's row, or on its only row if it has no tokens.
    token_counts_df = (
        features_df.selectExpr(
            group_col, "size(features.indices) = 0 AS is_empty", "tokens"
        )
        .selectExpr(group_col, "is_empty", "posexplode_outer(tokens) AS (i, term)")
        .groupBy(group_col, "term")
        .agg(
            *to_columns(
                "count(term) AS n",
                "count_if(coalesce(i, 0) = 0) AS n_reviews",
                "count_if(coalesce(i, 0) = 0 AND is_empty) AS n_empty",
            )
        )
    )
    is_unknown = "term IS NOT NULL AND is_known IS NULL"
    return (
        token_counts_df.join(F.broadcast(vocab_df), "term", "left")
        .groupBy(group_col)
        .agg(
            *to_columns(
                "sum(n_reviews) AS n_reviews",
                "sum(n) AS n_tokens",
                "sum(if(is_known, n, 0)) AS n_known",
                "try_divide(sum(if(is_known, n, 0)), sum(n)) AS coverage",
                "sum(n_empty) AS n_empty",
                f"min_by(term, struct(-n, term)) FILTER (WHERE {is_unknown}) AS top_unknown",
            )
        )
    )


def with_term_positions(docs_df: DataFrame, vectorizer: Vectorizer) -> DataFrame:
    """Replace ``text`` with the vector ``positions`` of the vocabulary terms it contains."""
    features_df = vectorizer.transform(docs_df)
    return features_df.withColumn(
        "positions", F.unwrap_udt("features")["indices"]
    ).drop("features")


def document_frequencies(docs_df: DataFrame) -> DataFrame:
    """Count the deduplicated documents containing each ``position``; -1 holds the total."""
    positions_df = docs_df.selectExpr(
        "explode(array_append(positions, -1)) AS position"
    )
    return positions_df.groupBy("position").agg(*to_columns("count(*) AS doc_count"))


def _count_terms_by_shard(
    terms: pa.Array, n_shards: int
) -> Iterator[tuple[int, pa.Table]]:
    shards = pc.binary_length(terms).to_numpy() % n_shards
    for shard in np.flatnonzero(np.bincount(shards)):
        counts = pc.value_counts(terms.filter(shards == shard))
        yield shard, pa.table(counts.flatten(), names=["term", "n"])


def _partial_term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield exact term counts for consecutive chunks of a partition."""
    pending, n_counters = defaultdict(list), 0
    batches = iter(batches)
    first_batches = list(islice(batches, 2))
    # A single batch needs no sharding. This preserves term order, which affects an unmerged sketch.
    n_shards = _N_SHARDS if len(first_batches) > 1 else 1
    for batch in chain(first_batches, batches):
        for shard, counts in _count_terms_by_shard(batch["terms"].flatten(), n_shards):
            pending[shard].append(counts)
            n_counters += len(counts)
        if n_counters >= MAX_COUNTERS:
            yield pa.concat_tables(_flush_pending_counts(pending))
            n_counters = 0
        pa.default_memory_pool().release_unused()
    if pending:
        yield pa.concat_tables(_flush_pending_counts(pending))


def _flush_pending_counts(pending: dict[int, list[pa.Table]]) -> Iterator[pa.Table]:
    for shard in sorted(pending):
        yield _added(pending.pop(shard))
        pa.default_memory_pool().release_unused()


def _added(counts: list[pa.Table]) -> pa.Table:
    return (
        pa.concat_tables(counts)
        .group_by("term", use_threads=False)
        .aggregate([("n", "sum")])
    )


def frequent_terms(
    docs_df: DataFrame, options: VectorizerOptions, relative_error: float = 1e-6
) -> DataFrame:
    """Estimate the most frequent terms in deduplicated documents using lossy counting.

    Each task emits only the terms that exceed a ``relative_error`` fraction of its input, plus its
    local top ``max_features``. The long tail of rare n-grams is never shuffled, and
    ``count_estimate`` undercounts by at most ``relative_error * total_count``.
    """
    n_terms = options.max_features

    def summarize_counts(counts: pa.Table) -> Iterator[pa.RecordBatch]:
        n = counts["n_sum"].to_numpy()
        is_frequent = n > relative_error * n.sum()
        if is_frequent.sum() < n_terms:
            is_frequent[np.argsort(-n, kind="stable")[:n_terms]] = True
        yield pa.record_batch({"term": [""], "n": [n.sum()], "is_frequent": [True]})
        summary = pa.table({"term": counts["term"], "n": n, "is_frequent": is_frequent})
        yield from summary.to_batches()

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return chain.from_iterable(map(summarize_counts, _partial_term_counts(batches)))

    # The HLL sketch ignores duplicates, so task retries cannot distort this observation.
    observation = Observation()
    ranked_df = (
        with_terms(docs_df.select("text"), options)
        .mapInArrow(summarize_partition, "term string, n bigint, is_frequent boolean")
        .observe(
            observation,
            *to_columns("hll_sketch_estimate(hll_sketch_agg(term, 15)) AS n_distinct"),
        )
        .filter("is_frequent")
        .groupBy("term")
        .agg(*to_columns("sum(n) AS count_estimate"))
        .orderBy(*to_columns("-count_estimate", "term"))
    )
    top = collect_bounded(ranked_df.limit(n_terms + 1), "terms")
    total = top["count_estimate"][0].as_py() if top.num_rows else 0
    return (
        docs_df.sparkSession.createDataFrame(top)
        .filter("term != ''")
        .selectExpr(
            "*",
            f"{literal(total)} AS total_count",
            f"{literal(observation.get['n_distinct'] if total else 0)} AS distinct_estimate",
        )
    )
