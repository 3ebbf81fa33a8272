"""Tests for TF-IDF features and the approximate vocabulary."""

import math

import numpy as np
import pytest

from stillroom.operators import vocabulary
from stillroom.operators.vectorizer import Vectorizer
from stillroom.options import VectorizerOptions
from stillroom.plans import features
from stillroom.plans.inputs import JobInputs
from stillroom.sources.tables import create_local_df
from tests import brute_force
from tests.support import assert_same_rows, to_indexed_pandas

TEXTS = ["Good, the good plot", "bad plot", "good", None, "the"]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [{"doc": doc_id, "text": text} for doc_id, text in enumerate(TEXTS)]
    return create_local_df(spark, rows, "doc int, text string")


def test_tfidf_matches_hand_computed_values(documents):
    vectorizer = Vectorizer.fit(documents, VectorizerOptions(3, stop_words=("the",)))
    assert vectorizer.terms == ["bad", "good", "plot"]
    rare_idf = math.log(6 / 2) + 1
    common_idf = math.log(6 / 3) + 1
    unnormalized = np.array(
        [[0, 2, 1], [rare_idf, 0, common_idf], [0, 1, 0], [0, 0, 0], [0, 0, 0]]
    )
    actual = [
        row.features.toArray() for row in vectorizer.transform(documents).collect()
    ]
    np.testing.assert_allclose(actual, brute_force.normalize_rows(unnormalized))


def test_save_load_preserves_vectorizer_options(spark, documents, tmp_path):
    options = VectorizerOptions(
        9, min_words=2, max_words=3, lowercase=False, stop_words=("bad",)
    )
    vectorizer = Vectorizer.fit(documents, options)
    assert "Good the good" in vectorizer.terms and "plot" not in vectorizer.terms
    vectorizer.save(spark, str(tmp_path))
    reloaded = Vectorizer.load(spark, str(tmp_path))
    columns = ["doc", "term", "tfidf"]
    assert reloaded.options == options
    assert_same_rows(
        *(x.long_form(documents).select(columns) for x in (reloaded, vectorizer))
    )


def test_texts_without_terms_produce_empty_vocabulary(documents):
    vectorizer = Vectorizer.fit(
        documents.where("doc > 2"), VectorizerOptions(stop_words=("the",))
    )
    assert vectorizer.size == 0
    assert [row.term for row in vectorizer.long_form(documents).collect()] == [
        ""
    ] * len(TEXTS)


def test_applying_a_missing_vectorizer_fails(spark, tiny, tmp_path):
    with pytest.raises(FileNotFoundError, match="no saved vectorizer"):
        features.tfidf_saved_apply(spark, tiny, model_dir=str(tmp_path))


def test_lossy_counting_stays_within_error_bound(spark, small, monkeypatch):
    monkeypatch.setattr(vocabulary, "MAX_COUNTERS", 5000)
    exact_counts = brute_force.Tfidf(brute_force.Corpus(small).train.text, ()).totals
    train_df = JobInputs(spark, small).labelled("train")
    relative_error = 3e-4
    actual = to_indexed_pandas(
        vocabulary.frequent_terms(train_df, VectorizerOptions(300), relative_error),
        "term",
    )
    error_bound = math.ceil(relative_error * exact_counts.total())
    undercounts = [
        exact_counts[term] - count for term, count in actual.count_estimate.items()
    ]
    assert (
        len(actual) == 300
        and min(undercounts) >= 0
        and 0 < max(undercounts) <= error_bound
    )
    max_excluded_count = max(
        count for term, count in exact_counts.items() if term not in actual.index
    )
    assert (
        max_excluded_count
        <= min(exact_counts[term] for term in actual.index) + error_bound
    )
    assert set(actual.total_count) == {exact_counts.total()}
    assert actual.distinct_estimate.iloc[0] == pytest.approx(
        len(exact_counts), rel=0.05
    )


def test_small_corpus_counts_are_exact(spark, awkward_dir):
    corpus = brute_force.Corpus(awkward_dir)
    actual = to_indexed_pandas(
        features.vocabulary_approx(spark, awkward_dir), "term"
    ).count_estimate
    assert (
        actual.to_dict()
        == brute_force.Tfidf(corpus.train.text, corpus.stop_words).totals
    )
