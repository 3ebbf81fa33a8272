"""Compare vectors built from token IDs with those Spark ML builds from term strings."""

import pytest

from stillroom.operators.vectorizer import Vectorizer, with_tokens
from stillroom.options import VectorizerOptions

# Synthetic texts. Some adjacent texts would form a bigram across the document boundary.
TEXTS = [
    "good film, very good film; a very good",
    "film of the year: good, good, good",
    None,
    "",
    "of the",
    "Très BON film très bon 映画 映画 good",
    "film",
    "very odd good unheard film",
]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(
        list(enumerate(TEXTS)), "id int, text string"
    ).coalesce(1)


@pytest.mark.parametrize(
    ("min_words", "max_words", "max_features"),
    [(1, 1, 3), (1, 2, 9), (2, 2, 4), (2, 4, 100)],
)
def test_transform_batches_matches_spark_ml(
    documents, min_words, max_words, max_features
):
    options = VectorizerOptions(
        min_words=min_words,
        max_words=max_words,
        max_features=max_features,
        stop_words=("of", "the"),
    )
    vectorizer = Vectorizer.fit(documents.filter("id < 7"), options)
    for df in (documents, documents.filter("id IN (2, 3)")):
        assert (
            vectorizer.transform_batches(df).collect()
            == vectorizer.transform(df).collect()
        )


def test_weighting_training_documents_does_not_build_bigram_strings(documents, capsys):
    options = VectorizerOptions()
    _, features_df = Vectorizer.fit_and_weigh(with_tokens(documents, options), options)
    features_df.explain()
    assert "concat" not in capsys.readouterr().out
