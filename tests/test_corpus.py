"""Tests for corpus ingestion, sampling and preparation."""

import numpy as np
import pyarrow.parquet as pq

from stillroom.options import DEFAULTS
from stillroom.plans import corpus
from stillroom.sources.stored import VersionedTable, current_version
from tests import brute_force
from tests.support import append_table_file, assert_same_rows, to_indexed_pandas, local


def test_ingest_is_idempotent_and_preserves_text(spark, awkward_dir, tmp_path):
    first_run_df = corpus.corpus_ingest(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        corpus.corpus_ingest(spark, awkward_dir, str(tmp_path)), first_run_df
    )
    partition_dirs = local(current_version(spark, f"{tmp_path}/corpus")).glob("split=*")
    assert {x.name for x in partition_dirs} == {
        "split=train",
        "split=test",
        "split=unsupervised",
    }
    stored = to_indexed_pandas(VersionedTable(spark, f"{tmp_path}/corpus").read())
    assert stored.text.equals(
        brute_force.Corpus(awkward_dir).reviews.text[stored.index]
    )
    quarantine = to_indexed_pandas(
        VersionedTable(spark, f"{tmp_path}/quarantine").read()
    )
    assert set(quarantine.status) == {"bad_split", "bad_label"}


def test_smaller_sample_is_prefix_of_larger_sample_and_feeds_stratified_split(
    spark, small
):
    options = DEFAULTS.override(data={"n_train": 700, "n_test": 7})
    full_sample_df = corpus.sample_seeded(spark, small)
    prefix = full_sample_df.where("place <= if(split = 'train', 700, 7)").toArrow()
    assert_same_rows(corpus.sample_seeded(spark, small, options), prefix)
    folds = to_indexed_pandas(corpus.split_stratified(spark, small, options))
    assert folds.index.equals(to_indexed_pandas(prefix).query("split == 'train'").index)
    for _, label_group in folds.groupby("label"):
        assert (label_group.fold == "val").sum() == (len(label_group) + 5) // 10


def test_too_few_reviews_leave_the_validation_fold_empty(spark, tmp_path):
    rows = [{"review_id": i, "split": "train", "label": i % 2} for i in range(8)]
    folds = to_indexed_pandas(
        corpus.split_stratified(spark, append_table_file(tmp_path, "reviews", rows * 3))
    )
    assert list(folds.fold) == ["fit"] * 8


def test_dataset_prepare_fits_vectorizer_on_fit_fold_only(spark, tiny):
    actual = to_indexed_pandas(corpus.dataset_prepare(spark, tiny))
    reference = brute_force.Corpus(tiny)
    reviews = reference.reviews.dropna(subset="fold")
    vectorizer = brute_force.Tfidf(
        reviews.text[reviews.fold == "fit"], reference.stop_words
    )
    features = vectorizer(reviews.text)
    tokenizer = brute_force.subword_tokenizer(
        pq.read_table(f"{tiny}/word_pieces.parquet")
    )
    assert actual.fold.equals(reviews.fold)
    assert list(actual.n_features) == list(np.count_nonzero(features, axis=1))
    np.testing.assert_allclose(actual.feature_sum, features.sum(axis=1))
    lengths = [min(128, len(tokenizer.encode(text or ""))) for text in reviews.text]
    assert list(actual.n_positions) == lengths
