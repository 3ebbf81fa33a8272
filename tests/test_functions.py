"""Tests for the SQL expression builders, using inputs with known results."""

import json
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stillroom.functions import json_values, probability, text, utc
from stillroom.functions.sql import literal, literal_list
from stillroom.sources.tables import create_local_df
from tests.support import INF, NAN


def evaluate_expr(spark, expression):
    return spark.range(1).selectExpr(expression).collect()[0][0]


def evaluate_sql_expression(spark, values, data_type, expression):
    df = create_local_df(spark, [{"x": value} for value in values], f"x {data_type}")
    return [row[0] for row in df.selectExpr(expression).collect()]


def compute_softmax(spark, rows, temperature):
    sanitized_expr = f"transform(x, entry -> {probability.sanitize_logit('entry')})"
    return evaluate_sql_expression(
        spark, rows, "array<double>", probability.softmax(sanitized_expr, temperature)
    )


def test_softmax_matches_closed_form_and_flattens_with_temperature(spark):
    logits = np.array([[1.0, 2.0], [3.0, 1.0]])
    probs, softened_probs = (
        np.array(compute_softmax(spark, logits.tolist(), t)) for t in (1, 2)
    )
    np.testing.assert_allclose(
        probs, np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)
    )
    np.testing.assert_allclose(softened_probs.sum(axis=1), 1)
    assert (softened_probs.max(axis=1) < probs.max(axis=1)).all()


def test_softmax_handles_edge_case_logits_and_temperatures(spark):
    actual = compute_softmax(
        spark, [[NAN, INF], [None, -INF], [1e30, -1e30], [], None], 4
    )
    np.testing.assert_allclose(
        actual[:3], [[0.0759, 0.9241], [0.9241, 0.0759], [1, 0]], atol=1e-4
    )
    assert actual[3:] == [[], None]
    for temperature in (0, -1):
        assert compute_softmax(spark, [[1.0, 2.0]], temperature) == compute_softmax(
            spark, [[1.0, 2.0]], 1
        )


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.floats(-1e4, 1e4), min_size=1, max_size=6), st.floats(-100, 100))
def test_softmax_sums_to_one_and_is_shift_invariant(spark, logits, shift):
    probs, shifted_probs = compute_softmax(
        spark, [logits, [logit + shift for logit in logits]], 3
    )
    assert sum(probs) == pytest.approx(1)
    np.testing.assert_allclose(probs, shifted_probs, atol=1e-9)


def test_literals_round_trip(spark):
    strings = ["it's", "back\\slash\\n", "${spark.app.name}", "line\nend", "50%_", ""]
    assert evaluate_expr(spark, f"array({literal_list(strings)})") == strings
    numbers = [0.1 + 0.2, -1e-300, INF]
    assert evaluate_expr(spark, f"array({literal_list(numbers)})") == numbers
    assert evaluate_expr(spark, literal(-(2**63))) == -(2**63)


def test_tokens_are_runs_of_two_or_more_word_characters(spark):
    texts = ["The Movie was good good, café!", "good x plot_2 naïve", None]
    assert evaluate_sql_expression(
        spark, texts, "string", text.tokenize("x", ["was"])
    ) == [
        ["the", "movie", "good", "good", "café"],
        ["good", "plot_2", "naïve"],
        [],
    ]


def test_ngrams_of_short_and_long_token_lists(spark):
    actual = evaluate_sql_expression(
        spark, [[], ["a"], list("abcd")], "array<string>", text.ngrams("x", 2, 3)
    )
    assert actual == [[], [], ["a b", "b c", "c d", "a b c", "b c d"]]


def test_calendar_fields_ignore_the_session_time_zone(spark):
    timestamp = "TIMESTAMP '2025-03-01 02:30:59.999999Z'"
    assert evaluate_expr(spark, utc.utc_stamp(timestamp)) == "20250301_023059"
    assert evaluate_expr(spark, utc.utc_month(timestamp)) == "2025-03"


_JSON_STRINGS = st.text('NaInfity"\\{}:, -', max_size=9) | st.sampled_from(
    ["NaN", "-Infinity"]
)
_JSON_SCALARS = (
    st.none()
    | st.booleans()
    | st.floats()
    | st.integers(-(2**53), 2**53)
    | _JSON_STRINGS
)
_JSON_OBJECTS = st.dictionaries(
    _JSON_STRINGS, _JSON_SCALARS | st.lists(_JSON_SCALARS, max_size=2), max_size=5
)


@settings(max_examples=12, deadline=None, database=None)
@given(st.lists(_JSON_OBJECTS, min_size=1, max_size=8))
def test_extract_finite_numbers_matches_python(spark, documents):
    actual = evaluate_sql_expression(
        spark,
        map(json.dumps, documents),
        "string",
        json_values.extract_finite_numbers("x"),
    )
    assert actual == [
        {
            k: v
            for k, v in document.items()
            if type(v) in (int, float) and math.isfinite(v)
        }
        for document in documents
    ]


def test_parses_large_json_document(spark):
    document = json.dumps(
        {"log": ['a"\\b'] * 50_000, "text": '\\"' * 50_000, "x": NAN, "y": 2}
    )
    assert evaluate_sql_expression(
        spark, [document], "string", json_values.extract_finite_numbers("x")
    ) == [{"y": 2}]


def test_parse_json_as_strings_preserves_scalar_formatting(spark):
    parsed = json_values.parse_json_as_strings(
        literal('{"a": 1e-09, "b": 10.0, "c": NaN}')
    )
    actual = evaluate_expr(spark, f"cast({parsed} AS map<string, string>)")
    assert actual == {"a": "1e-09", "b": "10.0", "c": "NaN"}
