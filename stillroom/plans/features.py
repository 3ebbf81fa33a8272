"""Jobs that convert review text to terms, TF-IDF features and subword sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stillroom.functions.utc import utc_month
from stillroom.operators import vocabulary
from stillroom.operators.subwords import WordPieces, encode
from stillroom.operators.vectorizer import Vectorizer, term_occurrences
from stillroom.options import DEFAULTS, Options
from stillroom.plans.inputs import JobInputs
from stillroom.sources.files import output_dir
from stillroom.sources.stored import new_version


def term_counts(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Count the unigrams and bigrams in each review, excluding stop words."""
    inputs = JobInputs(spark, data_dir, options)
    occurrences = term_occurrences(
        inputs.reviews("text"), inputs.with_stop_words().vectorizer
    )
    counts = occurrences.filter("term IS NOT NULL")
    n_words_expr = (
        "octet_length(term) - octet_length(replace(term, ' ')) + 1 AS n_words"
    )
    return counts.selectExpr("review_id", "term", n_words_expr, "term_count")


def vectorizer_fit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: Options = DEFAULTS,
) -> DataFrame:
    """Fit the vectorizer on the training split and save its vocabulary and IDF weights."""
    inputs = JobInputs(spark, data_dir, options)
    vectorizer = Vectorizer.fit(
        inputs.labelled("train"), inputs.with_stop_words().vectorizer
    )
    with new_version(spark, f"{output_dir(spark, out_dir)}/vectorizer") as version_dir:
        vectorizer.save(spark, version_dir)
    columns = ("term", "position AS feature_no", "corpus_count", "doc_count", "idf")
    return vectorizer.lookup(spark).selectExpr(*columns)


def tfidf_features(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Fit the vectorizer on the training split and compute TF-IDF features for the whole corpus."""
    inputs = JobInputs(spark, data_dir, options)
    vectorizer = Vectorizer.fit(
        inputs.labelled("train"), inputs.with_stop_words().vectorizer
    )
    features = vectorizer.long_form(inputs.reviews("text"))
    return features.selectExpr("review_id", "term", "position AS feature_no", "tfidf")


def tfidf_saved_apply(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute TF-IDF features for the whole corpus with a saved vectorizer, without refitting."""
    vectorizer = Vectorizer.load(spark, model_dir or data_dir)
    features = vectorizer.long_form(JobInputs(spark, data_dir).reviews("text"))
    return features.selectExpr("review_id", "term", "feature_id", "tfidf")


def encode_subwords(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Encode each review as WordPiece token IDs and an attention mask for the teacher."""
    inputs = JobInputs(spark, data_dir)
    subword_vocab = WordPieces.from_table(inputs.word_pieces())
    encoded = encode(inputs.reviews("text"), subword_vocab, options.encoding)
    return encoded.selectExpr(
        "review_id", "input_ids", "attention_mask", "n_pieces", "n_unknown"
    )


def vocabulary_coverage(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the saved vectorizer's vocabulary coverage of the reviews posted each month."""
    month_expr = f"coalesce({utc_month('posted_at')}, 'unknown') AS posted_month"
    reviews = JobInputs(spark, data_dir).reviews("text", month_expr)
    vectorizer = Vectorizer.load(spark, model_dir or data_dir)
    return vocabulary.compute_coverage(reviews, vectorizer, "posted_month")


def vocabulary_approx(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Build the vocabulary from cheaper approximate counts, within 1e-6 of total occurrences."""
    inputs = JobInputs(spark, data_dir, options)
    return vocabulary.frequent_terms(
        inputs.labelled("train"), inputs.with_stop_words().vectorizer
    )
