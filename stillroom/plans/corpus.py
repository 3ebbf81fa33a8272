"""Jobs that validate, sample, split and prepare the review corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stillroom.operators import corpus
from stillroom.operators.subwords import WordPieces, encode
from stillroom.operators.vectorizer import Vectorizer
from stillroom.options import DEFAULTS, Options
from stillroom.plans.inputs import JobInputs
from stillroom.session import run_concurrently
from stillroom.sources.corpus_table import CorpusTable
from stillroom.sources.files import output_dir
from stillroom.sources.stored import new_version, store
from stillroom.sources.tables import read_validated_table, read_table

# 10,000 reviews to fit plus 1,000 to validate, and 1,000 to test.
SAMPLE_OPTIONS = DEFAULTS.override(data={"n_train": 11_000, "n_test": 1_000})


def corpus_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: Options = DEFAULTS,
) -> DataFrame:
    """Load raw reviews into a corpus table partitioned by split, and quarantine invalid rows.

    The table is bucketed by review ID. Jobs with ``data.corpus_dir`` set to ``out_dir`` read it
    instead of the raw reviews, which avoids shuffling the text.
    """
    out_dir = output_dir(spark, out_dir)
    reviews = corpus.with_status(read_validated_table(spark, data_dir, "reviews"))
    accepted = corpus.deduplicate_with_counts(reviews.filter(corpus.IS_ACCEPTED))
    rejected = corpus.deduplicate_with_counts(
        reviews.filter(f"NOT {corpus.IS_ACCEPTED}")
    )
    table = CorpusTable(
        spark, f"{out_dir}/corpus", n_buckets=options.execution.n_buckets
    )
    written, quarantined = run_concurrently(
        spark,
        lambda: table.replace(accepted).read(),
        lambda: store(rejected, f"{out_dir}/quarantine"),
    )
    return (
        written.drop("delivery")
        .unionByName(quarantined)
        .selectExpr(
            "review_id",
            "split",
            "label",
            "status",
            "copies",
            "coalesce(length(text), 0L) AS n_chars",
        )
    )


def sample_seeded(
    spark: SparkSession, data_dir: str, options: Options = SAMPLE_OPTIONS
) -> DataFrame:
    """Draw reproducible train and test samples; a smaller sample is a prefix of a larger one."""
    sample_sizes = {"train": options.data.n_train, "test": options.data.n_test}
    if None in sample_sizes.values():
        raise ValueError("a sample needs both data.n_train and data.n_test")
    return corpus.seeded_sample(
        read_table(spark, data_dir, "reviews"), sample_sizes, options.data.seed
    )


def split_stratified(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Split the training reviews into fit and validation folds, stratified by label."""
    train = JobInputs(spark, data_dir, options).labelled("train")
    fold_expr = corpus.stratified_fold_expr(train, options.data)
    return train.selectExpr("review_id", "label", f"{fold_expr} AS fold")


def split_hash(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Split the training reviews by hash, so fold assignments stay stable as the corpus grows."""
    train = JobInputs(spark, data_dir, options).labelled("train")
    return train.selectExpr(
        "review_id", "label", f"{corpus.hash_fold_expr(options.data)} AS fold"
    )


def class_weights(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Compute class counts and balanced class weights for each split."""
    return corpus.class_balance(
        JobInputs(spark, data_dir, options).labelled("train", "test")
    )


def dataset_prepare(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: Options = DEFAULTS,
) -> DataFrame:
    """Write the fit, validation and test folds with teacher inputs and student features.

    The vectorizer is fitted on the fit fold only, then saved and reloaded to compute all features.
    """
    inputs = JobInputs(spark, data_dir, options)
    out_dir = output_dir(spark, out_dir)
    folds = inputs.folded()
    vectorizer = Vectorizer.fit(
        corpus.select_fold_reviews(folds, "fit"), inputs.with_stop_words().vectorizer
    )
    with new_version(spark, f"{out_dir}/vectorizer") as version_dir:
        vectorizer.save(spark, version_dir)

    reviews = corpus.select_fold_reviews(folds, "fit", "val", "test").selectExpr(
        "*", "text AS kept_text"
    )
    encoded = encode(
        reviews, WordPieces.from_table(inputs.word_pieces()), options.encoding
    )
    saved_vectorizer = Vectorizer.load(spark, version_dir)
    prepared = saved_vectorizer.transform(
        encoded.withColumnRenamed("kept_text", "text")
    )
    written = store(prepared, f"{out_dir}/folds", partition_by=["fold"])
    return written.withColumn("features", F.unwrap_udt("features")).selectExpr(
        "review_id",
        "fold",
        "label",
        "size(features.values) AS n_features",
        "aggregate(features.values, 0D, (total, x) -> total + x) AS feature_sum",
        "n_positions",
    )
