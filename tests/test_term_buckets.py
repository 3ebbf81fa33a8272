"""Pruning rare terms by hash bucket does not change the vocabulary."""

import numpy as np
import pyarrow as pa
import pytest

from stillroom.operators import term_buckets, vectorizer
from stillroom.operators.vectorizer import Vectorizer
from stillroom.options import VectorizerOptions


@pytest.fixture(scope="module")
def documents(spark):
    """Return synthetic documents with a long tail of rare words and a run of null texts."""
    rng = np.random.default_rng(3)
    texts = [
        " ".join(f"é{n}" for n in rng.zipf(1.3, rng.integers(25))) for _ in range(500)
    ]
    return spark.createDataFrame(
        pa.table({"text": [None] * 299 + ["alone", *texts]})
    ).coalesce(2)


@pytest.mark.parametrize(
    ("options", "max_buckets"),
    [
        (VectorizerOptions(60), 2**22),
        (VectorizerOptions(60, min_words=2, max_words=3), 256),
        (VectorizerOptions(9000), 64),
    ],
)
def test_vocabulary_is_exact_despite_hash_collisions(
    documents, monkeypatch, options, max_buckets
):
    expected = Vectorizer.fit(documents, options).vocabulary.to_pylist()
    monkeypatch.setattr(vectorizer, "MAX_DOCUMENTS_COUNTED_WHOLE", 0)
    monkeypatch.setattr(term_buckets, "_MAX_BUCKETS", max_buckets)
    assert Vectorizer.fit(documents, options).vocabulary.to_pylist() == expected


def test_rare_terms_are_pruned_before_shuffle(documents, monkeypatch):
    row_counts = []
    original_from_statistics = Vectorizer.from_statistics

    def spy_from_statistics(statistics, options):
        row_counts.append(statistics.count())
        return original_from_statistics(statistics, options)

    monkeypatch.setattr(Vectorizer, "from_statistics", spy_from_statistics)
    for limit in (1000, 0):
        monkeypatch.setattr(vectorizer, "MAX_DOCUMENTS_COUNTED_WHOLE", limit)
        Vectorizer.fit(documents, VectorizerOptions(20))
    assert sum(row_counts[1:]) < row_counts[0] / 5
