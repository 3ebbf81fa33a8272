"""Exact counts of frequent terms, without materializing or shuffling the many rare ones.

The first pass counts term occurrences per hash bucket. A bucket's total is an upper bound on the
count of any term in it, so the second pass only needs to count terms in the largest buckets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stillroom.models.sparse import sum_batch_matrices
from stillroom.operators.ordering import summed
from stillroom.operators.token_batches import to_token_lists
from stillroom.options import VectorizerOptions

# Enough buckets per vocabulary term that rare terms add far less to a bucket than a frequent one.
_BUCKETS_PER_TERM = 64
_MAX_BUCKETS = 2**22
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class _TokenBatch:
    """A batch's flattened tokens, each with a ``document`` index and a ``code`` into ``words``."""

    def __init__(self, tokens: pa.Array) -> None:
        tokens = to_token_lists(tokens)
        encoded = tokens.flatten().dictionary_encode()
        self.words = encoded.dictionary
        self.code = encoded.indices.to_numpy()
        self.document = np.repeat(np.arange(len(tokens)), np.diff(tokens.offsets))

    def terms(
        self, options: VectorizerOptions, n_buckets: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each n-gram length with the start indices and hash buckets of its n-grams."""
        token_hashes = pd.util.hash_array(self.words.to_numpy(False), categorize=False)[
            self.code
        ]
        hashes = np.zeros(len(token_hashes) + 1, np.uint64)
        for offset in range(options.max_words):
            hashes = (hashes[:-1] + token_hashes[offset:]) * _HASH_MULTIPLIER
            if offset + 1 >= options.min_words:
                starts = np.flatnonzero(
                    self.document[: len(hashes)] == self.document[offset:]
                )
                yield offset + 1, starts, (hashes[starts] >> np.uint64(24)).view(
                    np.int64
                ) % n_buckets

    def statistics(self, n_words: int, starts: np.ndarray) -> pa.Table:
        """Return corpus and document counts for the n-grams of length ``n_words`` at ``starts``."""
        codes = {
            f"word_{offset}": self.code[starts + offset] for offset in range(n_words)
        }
        occurrences = pa.table({**codes, "document": self.document[starts]})
        aggregations = [("document", "count"), ("document", "count_distinct")]
        counts = occurrences.group_by(list(codes), use_threads=False).aggregate(
            aggregations
        )
        words = (self.words.take(counts[name]) for name in codes)
        terms = pc.binary_join_element_wise(*words, pa.scalar(" ", self.words.type))
        columns = [terms, counts["document_count"], counts["document_count_distinct"]]
        return pa.table(columns, ["term", "corpus_count", "doc_count"])


def bucket_totals(tokens_df: DataFrame, options: VectorizerOptions) -> np.ndarray:
    """Count term occurrences per hash bucket. Requires at least one document with ``tokens``."""
    n_buckets = min(_BUCKETS_PER_TERM * options.max_features, _MAX_BUCKETS)

    def count_by_bucket(batch: pa.RecordBatch) -> np.ndarray:
        terms = _TokenBatch(batch["tokens"]).terms(options, n_buckets)
        totals = sum(
            np.bincount(buckets, minlength=n_buckets) for _, _, buckets in terms
        )
        return totals.astype(np.float64).reshape(_BUCKETS_PER_TERM, -1)

    return sum_batch_matrices(tokens_df.select("tokens"), count_by_bucket).ravel()


def bucket_statistics(
    tokens_df: DataFrame, options: VectorizerOptions, bucket_mask: np.ndarray
) -> DataFrame:
    """Compute ``term_statistics`` for the empty term and all terms in the selected buckets."""

    def count_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = _TokenBatch(batch["tokens"])
            n_docs = [batch.num_rows]
            yield pa.record_batch(
                {"term": [""], "corpus_count": n_docs, "doc_count": n_docs}
            )
            for n_words, starts, buckets in tokens.terms(options, len(bucket_mask)):
                yield from tokens.statistics(
                    n_words, starts[bucket_mask[buckets]]
                ).to_batches()

    schema = "term string, corpus_count bigint, doc_count bigint"
    return summed(
        tokens_df.select("tokens").mapInArrow(count_candidates, schema), ["term"]
    )
