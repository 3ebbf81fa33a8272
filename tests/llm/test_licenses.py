"""Test license detection against a brute-force reference and hand-written overlap cases."""

import random
import re
from re import _parser

import pytest

from stillroom.llm import licenses, queries
from stillroom.llm.license_rules import RULES, Rule
from tests.llm import corpus

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
STATEMENTS = [
    ("Released under the MIT License.", ["mit"], 0.9),
    (
        "// SPDX-License-Identifier: Apache-2.0 WITH LLVM-exception",
        ["apache-2-llvm"],
        1.0,
    ),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        ["gpl-3"],
        0.9,
    ),
    ("See the GNU Lesser General Public License, v2.1", ["lgpl-2.1"], 0.9),
    ("Photo: CC BY-NC-SA 4.0", ["cc-by-nc-sa"], 0.9),
    ("https://creativecommons.org/licenses/by-sa/3.0/", ["cc-by-sa"], 0.95),
    ("Tous droits réservés. Code: GPLv2", ["all-rights-reserved", "gpl-2"], 0.9),
    ("It uses the new BSD license", ["bsd-3-clause"], 0.7),
    ("This is not licensed under the MIT License.", [], 0.0),
    ("Er kam mit dem Rad; she got her driving licence at MIT.", [], 0.0),
    ("under the KMIT license, submit license, éapache license version 2", [], 0.0),
]


def split_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def example(parsed, rng):
    """Generate a random string that matches a parsed regex."""
    parts = []
    for opcode, argument in parsed:
        match str(opcode):
            case "LITERAL":
                parts.append(chr(argument))
            case "RANGE":
                parts.append(chr(rng.randint(*argument)))
            case "IN":
                parts.append(example([rng.choice(argument)], rng))
            case "BRANCH":
                parts.append(example(rng.choice(argument[1]), rng))
            case "SUBPATTERN":
                parts.append(example(argument[3], rng))
            case _:
                parts += [
                    example(argument[2], rng) for _ in range(rng.randint(*argument[:2]))
                ]
    return "".join(parts)


def reference_detections(text):
    normalized = f" {' '.join(split_words(text))} "
    detections = sorted(
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            rule_no,
        )
        for rule_no, rule in enumerate(RULES)
        for match in re.finditer(f" ({rule.pattern})(?= )", normalized)
    )

    def is_suppressed_by(detection, other):
        span = set(range(*detection[:2]))
        other_span = set(range(*other[:2]))
        return span < other_span or bool(
            span & other_span and not other_span < span and other[2] < detection[2]
        )

    return [
        (*detection, any(is_suppressed_by(detection, other) for other in detections))
        for detection in detections
    ]


def test_prefilter_and_context_window_miss_no_detections(spark):
    rng = random.Random(1)
    examples = [
        example(_parser.parse(rule.pattern), rng) for rule in RULES for _ in range(4)
    ]
    mixed = [" ".join(rng.choices(examples, k=rng.randint(2, 30))) for _ in range(60)]
    texts = [*examples, *mixed]
    result_df = licenses.detect_licenses(corpus.frame(spark, list(enumerate(texts))))
    matched_rules = set()
    for text, detections in result_df.select("text", "detections").collect():
        assert [(*x[:3], x.suppressed) for x in detections] == reference_detections(
            text
        )
        matched_rules |= {x.rule_no for x in detections}
    assert len(matched_rules) == len(RULES) > 250


def test_overlapping_detections_are_resolved(spark):
    docs_df = corpus.frame(spark, [(k, case[0]) for k, case in enumerate(STATEMENTS)])
    actual = (
        licenses.detect_licenses(docs_df)
        .orderBy("doc_id")
        .select("text", "labels", "score")
        .collect()
    )
    assert list(map(tuple, actual)) == STATEMENTS


def test_earlier_rule_takes_precedence_on_partial_overlap(spark):
    rules = [Rule("late", "B c", 0.4), Rule("early", "a B", 0.8)]
    docs_df = corpus.frame(spark, [(1, "a b c")])
    assert licenses.detect_licenses(docs_df, rules).first().labels == ["late"]
    assert licenses.detect_licenses(docs_df, rules[::-1]).first().labels == ["early"]
    with pytest.raises(ValueError, match="no keyword"):
        licenses.detect_licenses(docs_df, [Rule("x", "a b", 1.0)])


def test_license_statements_query_matches_reference(spark, tiny, tmp_path):
    license_texts = [
        *(case[0] for case in STATEMENTS),
        "CC-BY-NC " * 20_000,
        "cc\x00by\x7fnc[cc]by`nc",
    ]
    docs = [
        *corpus.read_docs(tiny),
        *corpus.EDGE_CASE_DOCS,
        *corpus.NULL_AND_DUPLICATE_ID_DOCS,
        *enumerate(license_texts),
    ]
    docs.append((77, f"{corpus.VERY_LONG_TEXT} Apache License, Version 2.0"))
    expected = []
    for doc_id, text in docs:
        words = split_words(text)
        matches = {
            start: label
            for phrase, label in PHRASES.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        }
        position_bounds = (min(matches, default=None), max(matches, default=None))
        labels = ",".join(sorted(set(matches.values())))
        expected.append((doc_id, len(words), len(matches), *position_bounds, labels))
    result_df = queries.license_statements(spark, corpus.write_data_dir(tmp_path, docs))
    actual = result_df.collect()
    assert corpus.sort_rows(row[:6] for row in actual) == corpus.sort_rows(expected)
    for row in actual:
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0 <= row.score <= 1
    assert not re.search("Python|Exchange", corpus.get_physical_plan(result_df))
    assert corpus.get_physical_plan(result_df).count("translate(") == 1
