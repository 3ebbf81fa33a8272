"""Tests for Spark ML pipelines as teachers, and for distillation and boosting as pipeline stages."""

import re

import numpy as np
import pytest
from pyspark.ml import Pipeline, classification, feature
from pyspark.ml.functions import vector_to_array
from stillroom.models.catalog import ModelStore, TextModel
from stillroom.plans.inputs import JobInputs
from stillroom.sources.files import checkpoint_df
from stillroom.sources.tables import read_table
from tests.support import to_indexed_pandas

CLASSIFIERS = {
    "binomial": lambda: classification.LogisticRegression(maxIter=2),
    "multinomial": lambda: classification.LogisticRegression(
        maxIter=2, family="multinomial"
    ),
    "bayes": lambda: classification.NaiveBayes(labelCol="third"),
    "boosted": lambda: classification.GBTClassifier(maxIter=1, maxDepth=1),
    "forest": lambda: classification.RandomForestClassifier(
        maxDepth=1, labelCol="third"
    ),
}


@pytest.fixture(scope="module")
def taught(spark, awkward_dir):
    inputs = JobInputs(spark, awkward_dir)
    joined_df = inputs.labelled("train").join(inputs.margins(), "review_id")
    columns = ("review_id", "label", "text", "array(0D, margin) AS logits")
    return checkpoint_df(joined_df.selectExpr(*columns).coalesce(1))


def probabilities(scored_df):
    probs_df = scored_df.select(
        "review_id", vector_to_array("probability").alias("shares")
    )
    return np.stack(to_indexed_pandas(probs_df).shares)


def fit_pipeline(reviews_df, classifier):
    tokenizer = feature.Tokenizer(inputCol="body", outputCol="words")
    hashing_tf = feature.HashingTF(
        inputCol="words", outputCol="features", numFeatures=16
    )
    train_df = reviews_df.selectExpr(
        "*", "coalesce(text, '') AS body", "pmod(review_id, 3) AS third"
    )
    return Pipeline(stages=[tokenizer, hashing_tf, classifier]).fit(train_df), train_df


def test_modifying_saved_forest_changes_digest(spark, tiny):
    store = ModelStore.open(spark, tiny)
    model = TextModel(store.vectorizer, store.trees("random_forest").popitem()[1])
    original_digest = model.digest()
    model.student.forest.value = model.student.forest.value + 1e-12
    assert model.digest() != original_digest
