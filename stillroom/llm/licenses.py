"""Finding licence statements by ordered signature rules, in one projection of SQL functions.

The rules travel as one constant array, so the plan does not grow with their number. A text's words
are first looked up among all keywords; only the rules whose keyword is there run their pattern.
Where detections overlap, one that lies inside another gives way to it, and otherwise the later rule
gives way to the earlier. Nothing is shuffled.
"""

from __future__ import annotations

import json
import string
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillroom.functions.sql import literal
from stillroom.llm.frames import TEXT_OR_EMPTY, let, with_struct_fields
from stillroom.llm.license_rules import RULES, Rule

_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())
_RULE_TYPE = """struct<rule_no: int, label: string, confidence: double, pattern: string,
    keywords: array<string>>"""


def _array_literal(values: list, element_type: str) -> str:
    return f"from_json({literal(json.dumps(values))}, 'array<{element_type}>')"


def _words(text: str) -> str:
    before = literal(string.ascii_uppercase + _SEPARATORS)
    after = literal(string.ascii_lowercase + " " * len(_SEPARATORS))
    return f"array_remove(split(translate({text}, {before}, {after}), ' '), '')"


def _rule_table(rules: Sequence[Rule]) -> str:
    if ungated := [rule.signature for rule in rules if not rule.keywords]:
        raise ValueError(f"the signature {ungated[0]!r} has no keyword in capitals")
    rows = [
        {
            "rule_no": rule_no,
            "label": rule.label,
            "confidence": rule.confidence,
            "pattern": f" ({rule.pattern})(?= )",
            "keywords": rule.keywords,
        }
        for rule_no, rule in enumerate(rules)
    ]
    return _array_literal(rows, _RULE_TYPE)


def _find_matches(line: str, rule: str) -> str:
    """Every match of one rule. Brackets, which no word holds, carry its ends through the split."""

    def places(test: str) -> str:
        return f"array_remove(transform(marked, (word, i) -> if({test}, i, 0)), 0)"

    firsts = places("startswith(word, '[')")
    lasts = places("endswith(word, ']')")
    match = f"""struct(opening - 1 AS start, closing AS stop, {rule}.rule_no AS rule_no,
        {rule}.label AS label, {rule}.confidence AS confidence)"""
    marked = f"split(regexp_replace({line}, {rule}.pattern, ' [$1]'), ' ')"
    return let(
        "marked", marked, f"zip_with({firsts}, {lasts}, (opening, closing) -> {match})"
    )


def _flag_suppressed(found: str, n_rules: str) -> str:
    """Flag the suppressed ones among matches in text order.

    A rule starts at most one match per word, so only a bounded stretch of neighbours can overlap a
    match, and a text full of statements takes linear time.
    """

    def inside(a: str, b: str) -> str:
        return f"({b}.start <= {a}.start AND {a}.stop <= {b}.stop)"

    gives_way = f"""own.start < other.stop AND other.start < own.stop AND if(
        {inside("own", "other")} = {inside("other", "own")},
        other.rule_no < own.rule_no, {inside("own", "other")})"""
    neighbours = f"slice({found}, greatest(1, i + 1 - reach), 2 * reach + 1)"
    flagged = f"""transform({found}, (own, i) -> struct(own.start AS start, own.stop AS stop,
        own.rule_no AS rule_no, own.label AS label, own.confidence AS confidence,
        exists({neighbours}, other -> {gives_way}) AS suppressed))"""
    longest = f"array_max(transform({found}, own -> own.stop - own.start))"
    return let("reach", f"{n_rules} * {longest}", flagged)


def _detections_expr(words: str, rules: Sequence[Rule]) -> str:
    keywords = _array_literal(
        sorted({word for rule in rules for word in rule.keywords}), "string"
    )
    passes = "arrays_overlap(rule.keywords, present) AND line RLIKE rule.pattern"
    found = f"sort_array(flatten(transform(fired, rule -> {_find_matches('line', 'rule')})))"
    resolved = let("found", found, _flag_suppressed("found", "size(fired)"))
    tried = let("fired", f"filter({_rule_table(rules)}, rule -> {passes})", resolved)
    searched = let("line", f"concat(' ', array_join({words}, ' '), ' ')", tried)
    present = f"array_intersect({words}, {keywords})"
    return let("present", present, f"if(size(present) = 0, array(), {searched})")


def detect_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add ``n_words``, ``detections``, ``labels`` and ``score``, in place of columns so named.

    Words end at any ASCII character but letters and digits. A detection has the words from
    ``start`` up to ``stop``, its rule's ``rule_no``, ``label`` and ``confidence``, and whether it
    is ``suppressed``. ``labels`` are the sorted distinct labels of the others, and ``score`` is
    their highest confidence, or 0.

    Every row is handled alone, repeated rows and null ids included, and texts of any length are
    read whole. A null or empty text has no words and no detections.
    """
    verdict = """struct(bigint(size(words)) AS n_words, detections AS detections,
        array_sort(array_distinct(standing.label)) AS labels,
        coalesce(array_max(standing.confidence), 0D) AS score)"""
    standing = "filter(detections, own -> NOT own.suppressed AND own.label IS NOT NULL)"
    judged = let(
        "detections",
        _detections_expr("words", rules),
        let("standing", standing, verdict),
    )
    return with_struct_fields(docs, F.expr(let("words", _words(TEXT_OR_EMPTY), judged)))
