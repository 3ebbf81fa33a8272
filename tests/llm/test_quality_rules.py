"""Test text statistics against a Python reference, and each quality rule on a failing text."""

from collections import Counter

import pytest

from stillroom.llm import quality_rules, queries, queries_sql
from stillroom.llm.quality_rules import Rule
from tests.llm import corpus
from tests.support import assert_same_rows, run_duckdb_query

CLEAN_TEXT = corpus.generate_text(7, 240)
CLEAN_LINES = CLEAN_TEXT.split("\n")
# Synthetic texts, each built to fail one rule.
FAILING_TEXT_BY_RULE = {
    "length": corpus.generate_text(7, 49),
    "repeated_phrases": " ".join(CLEAN_LINES * 2),
    "word_length": CLEAN_TEXT + " " + "w" * 3000,
    "symbols": CLEAN_TEXT.replace("ren", "ren#"),
    "letterless_words": CLEAN_TEXT + " " + " ".join(map(str, range(150))),
    "capitals": CLEAN_TEXT.upper(),
    "stop_words": " ".join(word for word in CLEAN_TEXT.split() if len(word) > 4),
    "repeated_lines": CLEAN_TEXT + "\nMenu" * 25,
    "bullet_lines": "\n".join(f"- {line}" for line in CLEAN_LINES),
    "ellipsis_lines": "\n".join(f"{line}.." for line in CLEAN_LINES),
}


def plain_counts(text):
    words = corpus.words(text)
    lines = [line for line in (text or "").split("\n") if corpus.words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            i + k
            for i, x in enumerate(trigrams)
            if trigram_counts[x] > 1
            for k in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_counts_match_reference_on_edge_and_boundary_cases(spark, tiny, tmp_path):
    unique_words = [f"w{k}" for k in range(50)]
    boundary_texts = [
        "a a a",
        "a a a a",
        " ".join(unique_words),
        " ".join(unique_words + ["a"] * 50),
    ]
    boundary_texts += [
        " ".join(unique_words + ["a"] * 51),
        *FAILING_TEXT_BY_RULE.values(),
    ]
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *boundary_texts,
        *(text for _, text in corpus.read_docs(tiny)),
    ]
    result_df = queries.quality_verdicts(
        spark, corpus.write_data_dir(tmp_path, list(enumerate(texts)))
    )
    actual = sorted(result_df.collect())
    assert [tuple(row[1:7]) for row in actual] == list(map(plain_counts, texts))
    assert not any(row.kept and row.base_failed for row in actual)
    assert not {"Exchange", "Generate", "ArrowEvalPython"} & set(
        corpus.get_physical_plan(result_df).split()
    )


def test_verdicts_match_sql_reference(spark, small, tmp_path):
    docs = [
        *corpus.EDGE_CASE_DOCS,
        *corpus.NULL_AND_DUPLICATE_ID_DOCS,
        *enumerate(FAILING_TEXT_BY_RULE.values()),
    ]
    input_dir = corpus.write_data_dir(tmp_path, docs + corpus.read_docs(small))
    expected = run_duckdb_query(input_dir, queries_sql.QUALITY_VERDICTS)
    assert_same_rows(queries.quality_verdicts(spark, input_dir), expected)


def test_each_rule_flags_only_its_own_violation(spark):
    docs_df = corpus.frame(
        spark, list(enumerate([CLEAN_TEXT, *FAILING_TEXT_BY_RULE.values()]))
    )
    actual = quality_rules.evaluate_rules(docs_df).orderBy("doc_id").collect()
    assert [row.failed_rules for row in actual] == [
        [],
        *([name] for name in FAILING_TEXT_BY_RULE),
    ]
    assert [rule.name for rule in quality_rules.RULES] == list(FAILING_TEXT_BY_RULE)


def test_filter_preserves_columns_null_ids_and_duplicate_rows(spark):
    docs_df = corpus.frame(
        spark, [*corpus.NULL_AND_DUPLICATE_ID_DOCS, (5, CLEAN_TEXT), (5, CLEAN_TEXT)]
    )
    passing_df = quality_rules.keep_passing(docs_df)
    assert passing_df.columns == docs_df.columns
    assert corpus.rows(passing_df, "doc_id", "kept") == [
        (5, "x"),
        (5, "x"),
        (None, "x"),
    ]


def test_custom_rules_and_stop_words(spark):
    docs_df = corpus.frame(spark, [(1, "och ${x} it's"), (2, "nej nej nej"), (3, None)])
    rules = [Rule("it's odd", "n_stop_words", "n_words", at_least=0.5)]
    passing_df = quality_rules.keep_passing(docs_df, rules, ["och", "${x}", "it's"])
    assert corpus.rows(passing_df, "doc_id") == [(1,), (3,)]
    assert quality_rules.keep_passing(docs_df, [], []).count() == 3
    with pytest.raises(ValueError, match="n_typos"):
        quality_rules.compile_rules([Rule("typos", "n_typos", at_most=1)])


def test_verdicts_agree_with_labels(spark, small):
    labels_df = spark.read.parquet(f"{small}/labels.parquet")
    verdicts_df = (
        queries.quality_verdicts(spark, small)
        .filter("n_words >= 50")
        .join(labels_df, "doc_id")
    )
    assert verdicts_df.selectExpr("avg(int(int(kept) = quality))").first()[0] > 0.98
