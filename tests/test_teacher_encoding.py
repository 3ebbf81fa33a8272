"""Tests for teacher feature hashing against Spark ML, and the storage format read each epoch."""

import numpy as np
import pytest
from pyspark.ml.feature import HashingTF, Normalizer

from stillroom.models.teacher import HashedWords, MiniBatches, Teacher
from stillroom.operators.vectorizer import with_terms
from stillroom.options import TeacherOptions, VectorizerOptions

# Synthetic texts with words covering every byte length modulo four.
TEXTS = [
    "an odd film, truly an ODD one",
    None,
    "",
    "très été 映画 ΟΔΟΣ x_1",
    "long" * 300 + "er",
]


@pytest.fixture(scope="module")
def reviews(spark):
    rows = [
        (review_id, "fit", review_id % 2, text) for review_id, text in enumerate(TEXTS)
    ]
    return spark.createDataFrame(
        rows, "review_id long, fold string, label int, text string"
    )


@pytest.mark.parametrize("size", [7, 2**18])
def test_hashed_features_match_spark_ml(reviews, size):
    hasher = HashingTF(
        inputCol="terms", outputCol="hashed", numFeatures=size, binary=True
    )
    hashed_df = hasher.transform(with_terms(reviews, VectorizerOptions(max_words=1)))
    normalized_df = Normalizer(inputCol="hashed", outputCol="features").transform(
        hashed_df
    )
    expected = normalized_df.drop("terms", "hashed").collect()
    for df in (reviews, reviews.coalesce(1)):
        assert HashedWords(size).transform(df).collect() == expected


def test_stored_features_have_no_arrays_and_preserve_margins(reviews):
    teacher = Teacher(HashedWords(64), np.random.default_rng(0).normal(size=65))
    stored_df = MiniBatches.of(reviews, teacher, TeacherOptions()).table
    assert "array" not in stored_df.schema["features"].dataType.json()
    actual, expected = (
        sorted(row.margin for row in teacher.margins(df).collect())
        for df in (stored_df, teacher.encoder.transform(reviews))
    )
    assert actual == expected
