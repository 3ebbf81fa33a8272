"""Compare batch tokenization with Spark's regex tokenization."""

import pyarrow as pa
import pytest

from stillroom.operators import vectorizer
from stillroom.operators.vectorizer import Vectorizer, with_joined_tokens, with_tokens
from stillroom.options import VectorizerOptions

# Synthetic test data.
TEXTS = [
    "The GOOD film,\tthe good_film; a 7 of 10<br />x2",
    "“Très” BON—É é Ÿ×ŸŸ…¼½ ЁЛКА Я\x00ok",
    "ΟΔΟΣ İSTANBUL The 映画 🎬good\U0001d400\U0001d401 été",
    None,
    "",
    " the a . ",
    "Ж, " * 20_000,
]


def assert_tokenization_matches(documents, options):
    expected = with_tokens(documents, options).selectExpr(
        "array_join(tokens, ' ') AS tokens"
    )
    actual = with_joined_tokens(documents, options)
    assert actual.toArrow().to_pydict() == expected.toArrow().to_pydict()


@pytest.mark.parametrize("lowercase", [True, False])
def test_tokenization_matches_spark_across_character_classes(spark, lowercase):
    codepoint_texts = [f"{x} {x}{x} Ab{x}Cd {x}" for x in map(chr, range(0x2200))]
    documents = spark.createDataFrame(pa.table({"text": TEXTS + codepoint_texts}))
    # Synthetic invalid UTF-8 that ends with a truncated multibyte sequence.
    invalid_utf8_df = spark.sql("SELECT string(X'4162FF4364C3') AS text")
    options = VectorizerOptions(lowercase=lowercase, stop_words=("the", "of", "très"))
    assert_tokenization_matches(documents.union(invalid_utf8_df), options)


@pytest.mark.parametrize("text", [None, "", "a"])
def test_handles_batch_without_tokens(spark, text):
    assert_tokenization_matches(
        spark.createDataFrame([(text,)], "text string"), VectorizerOptions()
    )


@pytest.mark.parametrize("counted_whole", [0, 100])
def test_joined_tokens_produce_same_vocabulary_and_features(
    spark, monkeypatch, counted_whole
):
    documents = spark.createDataFrame(pa.table({"text": TEXTS}))
    options = VectorizerOptions(20)
    expected = Vectorizer.from_tokens(with_tokens(documents, options), options)
    monkeypatch.setattr(vectorizer, "MAX_DOCUMENTS_COUNTED_WHOLE", counted_whole)
    actual, features_df = Vectorizer.fit_and_weigh(
        with_joined_tokens(documents, options), options
    )
    assert actual.vocabulary.to_pydict() == expected.vocabulary.to_pydict()
    assert features_df.collect() == expected.transform(documents).collect()


def test_tokenizer_and_vectorizer_udfs_are_chained_in_one_arrow_eval(spark, capsys):
    documents = spark.createDataFrame(pa.table({"text": TEXTS}))
    Vectorizer.fit(documents, VectorizerOptions()).transform_batches(
        documents
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "vectors(joined(" in plan
