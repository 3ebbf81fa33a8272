"""End-to-end pipeline tests on synthetic cases, and tests of every query on an empty corpus."""

import hashlib

import numpy as np
import pytest

import corpus_pipeline
from stillroom.llm import queries
from stillroom.sources.stored import VersionedTable
from tests.llm import corpus

# The trailing email address is synthetic test data.
LONGEST_TEXT = f"{corpus.VERY_LONG_TEXT} {'y' * 50_000} jo@example.org"
QUERIES = [
    queries.near_duplicate_groups,
    queries.quality_scores,
    queries.bpe_round_trip,
    queries.quality_verdicts,
    queries.stored_token_ids,
    queries.language_model_scores,
    queries.packing_plan,
    queries.personal_data_spans,
    queries.shard_assignments,
    queries.license_statements,
    queries.top_collocations,
    queries.tokenizer_agreement,
    corpus_pipeline.run,
]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # The spam and the email address are synthetic. The spam passes every quality rule.
    clean = {k: corpus.generate_text(k, 150) for k in range(60)} | {
        60: corpus.generate_text(60, 3000)
    }
    spam = {
        k: corpus.generate_text(k, 150).replace(".", " buy now!")
        for k in range(100, 140)
    }
    duplicates = {200: clean[1], 201: clean[60] + " more"}
    pii = {300: corpus.generate_text(300, 150) + " Write to jo [at] example [dot] org."}
    low_quality = {400: None, 401: "", 402: "la " * 400}
    texts = (
        clean
        | spam
        | duplicates
        | pii
        | low_quality
        | {None: corpus.generate_text(500, 150)}
    )
    docs = [*texts.items(), (2, clean[2])]
    input_dir = corpus.write_data_dir(
        tmp_path, docs, dict.fromkeys(clean, 1) | dict.fromkeys(spam, 0)
    )
    packed_df = corpus_pipeline.run(spark, input_dir, str(tmp_path / "out"))

    retained_ids = [*clean, *pii, None]
    expected = [
        [*retained_ids, *duplicates, *spam, 2],
        [*retained_ids, *duplicates, 2],
        retained_ids,
        retained_ids,
    ]
    for (name, _), doc_ids in zip(corpus_pipeline.STAGES, expected):
        stage_df = VersionedTable(spark, f"{tmp_path}/out/{name}").read()
        assert (
            stage_df.dtypes
            == spark.read.parquet(f"{input_dir}/documents.parquet").dtypes
        )
        assert corpus.rows(stage_df, "doc_id") == corpus.sort_rows(
            (doc_id,) for doc_id in doc_ids
        )
        assert stage_df.filter("n_chars != length(text)").isEmpty()

    texts[300] = texts[300].replace("jo [at] example [dot] org", "[EMAIL]")
    actual = {doc_id: [] for doc_id in retained_ids}
    for row in packed_df.orderBy("piece").collect():
        actual[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    assert actual == {
        doc_id: corpus.reference_token_ids(texts[doc_id]) for doc_id in retained_ids
    }


@pytest.mark.parametrize("query", QUERIES)
def test_empty_corpus_returns_no_rows(spark, tmp_path, query):
    assert query(spark, corpus.write_data_dir(tmp_path, [])).collect() == []


@pytest.mark.parametrize(
    ("query", "measure", "expected"),
    [
        (queries.quality_scores, "score", 0.5),
        (
            queries.bpe_round_trip,
            "decoded_sha256",
            hashlib.sha256(LONGEST_TEXT.encode()).hexdigest(),
        ),
        (queries.quality_verdicts, "n_words", 60_002),
        (queries.language_model_scores, "n_tokens", 60_003),
        (
            queries.packing_plan,
            "max(start + length)",
            len(corpus.reference_token_ids(LONGEST_TEXT)),
        ),
        (
            queries.personal_data_spans,
            "spans",
            f"email:{len(LONGEST_TEXT) - 14}:{len(LONGEST_TEXT)}",
        ),
        (queries.shard_assignments, "size", len(LONGEST_TEXT.encode()) + 8),
    ],
)
def test_very_long_text_is_not_truncated(spark, tmp_path, query, measure, expected):
    result_df = query(spark, corpus.write_data_dir(tmp_path, [(1, LONGEST_TEXT)]))
    assert result_df.selectExpr(measure).collect() == [(expected,)]
