"""Rule-based quality filtering that compiles threshold rules into a single SQL projection.

Nothing is shuffled or exploded and no Python runs on the executors. A word is a run of characters
other than ASCII whitespace, and only lines containing a word are counted.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillroom.functions.sql import literal, literal_list
from stillroom.llm.frames import TEXT_OR_EMPTY, let, with_struct_fields


class Rule(NamedTuple):
    """Inclusive bounds on the count ``measure``, optionally divided by the count ``per``."""

    name: str
    measure: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None


RULES = (
    Rule("length", "n_words", at_least=50),
    Rule("repeated_phrases", "n_repeat_words", "n_words", at_most=0.5),
    Rule("word_length", "word_chars", "n_words", at_least=2, at_most=12),
    Rule("symbols", "n_symbols", "n_words", at_most=0.1),
    Rule("letterless_words", "n_letterless_words", "n_words", at_most=0.3),
    Rule("capitals", "n_capitals", "word_chars", at_most=0.5),
    Rule("stop_words", "n_stop_words", "n_words", at_least=0.03),
    Rule("repeated_lines", "n_dup_lines", "n_lines", at_most=0.5),
    Rule("bullet_lines", "n_bullet_lines", "n_lines", at_most=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", "n_lines", at_most=0.3),
)

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = """
    the of and to a in is that it for was on with as be by are this at from have not
    der die und den von zu das sich mit auf des für ist im nicht dem ein eine als
    de la le et les en un du une que pour est par avec qui dans sur pas au
    el y los las se del por con no una su para es al lo
""".split()

PHRASE_WORDS = 3

# In Java regexes, \s matches exactly the ASCII whitespace characters.
_WORD = literal(r"\S+")
_LETTERLESS_WORD = literal(r"(?<!\S)[^\s\p{L}]++(?!\S)")
_SYMBOL = literal("[#*$%&|<>]")
_CAPITAL = literal(r"\p{Lu}")
_BULLET = literal(r"^\s*+[-*•‣◦▪]")
_ELLIPSIS = literal(r"(\.\.\.|…)\s*+\z")


def _filter_adjacent_duplicates(values: str, key: str) -> str:
    """Build SQL to sort ``values`` and keep those with a duplicate ``key`` ({} is the element)."""
    current_key, prev_key, next_key = map(
        key.format, ("x", "get(sorted, k - 1)", "get(sorted, k + 1)")
    )
    duplicates = f"filter(sorted, (x, k) -> {current_key} = {prev_key} OR {current_key} = {next_key})"
    return let("sorted", f"sort_array({values})", duplicates)


def _count_repeated_words() -> str:
    """Build SQL that counts the words covered by a phrase occurring more than once.

    Each phrase is packed into a long (32 bits of hash, 32 of position), which sorts cheaply and
    leaves few candidates. Their words are then compared exactly to rule out hash collisions.
    """
    phrase = ", ".join(f"words[i + {k}]" for k in range(PHRASE_WORDS))
    sort_keys = f"""transform(sequence(0, size(words) - {PHRASE_WORDS}),
        i -> shiftleft(xxhash64({phrase}), 32) | i)"""
    starts = f"transform({_filter_adjacent_duplicates(sort_keys, 'shiftright({}, 32)')}, x -> x & {2**31 - 1})"
    candidates = f"""transform(cast({starts} AS array<int>),
        i -> struct(concat_ws(' ', {phrase}) AS phrase, i AS start))"""
    positions = f"""flatten(transform({_filter_adjacent_duplicates(candidates, "{}.phrase")},
        x -> sequence(x.start, x.start + {PHRASE_WORDS - 1})))"""
    return f"if(size(words) > {PHRASE_WORDS}, size(array_distinct({positions})), 0)"


def _count_exprs(stop_words: Iterable[str]) -> dict[str, str]:
    """Return the counts available to rules, as SQL over ``body``, ``words`` and ``lines``."""
    stop_list = literal_list(sorted({"", *stop_words}))
    return {
        "n_words": "size(words)",
        "word_chars": "length(array_join(words, ''))",
        "n_symbols": f"regexp_count(body, {_SYMBOL})",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _count_repeated_words(),
        "n_stop_words": f"size(filter(words, word -> lower(word) IN ({stop_list})))",
        "n_letterless_words": f"regexp_count(body, {_LETTERLESS_WORD})",
        "n_capitals": f"regexp_count(body, {_CAPITAL})",
        "n_lines": "size(lines)",
        "n_bullet_lines": f"size(filter(lines, line -> line RLIKE {_BULLET}))",
        "n_ellipsis_lines": f"size(filter(lines, line -> line RLIKE {_ELLIPSIS}))",
    }


def _rule_name_if_failed(rule: Rule) -> str:
    value = f"counts.{rule.measure}"
    if rule.per:
        value = f"try_divide({value}, counts.{rule.per})"
    bounds = (("<", rule.at_least), (">", rule.at_most))
    violations = [
        f"{value} {op} {literal(bound)}" for op, bound in bounds if bound is not None
    ]
    return f"if({' OR '.join(violations) or 'false'}, {literal(rule.name)}, NULL)"


def compile_rules(
    rules: Sequence[Rule] = RULES, stop_words: Iterable[str] = STOP_WORDS
) -> str:
    """Compile rules to a SQL struct over ``text`` of all counts, ``failed_rules`` and ``kept``."""
    counts = _count_exprs(stop_words)
    if unknown := {name for rule in rules for name in (rule.measure, rule.per)} - {
        None,
        *counts,
    }:
        raise ValueError(
            f"rules can use {', '.join(counts)}; not {', '.join(sorted(unknown))}"
        )
    metrics = f"struct({', '.join(f'bigint({sql}) AS {name}' for name, sql in counts.items())})"
    metrics = let("words", f"regexp_extract_all(body, {_WORD}, 0)", metrics)
    metrics = let(
        "lines", f"filter(split(body, chr(10)), line -> line RLIKE {_WORD})", metrics
    )
    failed = f"array_compact(array({', '.join(['string(NULL)', *map(_rule_name_if_failed, rules)])}))"
    count_fields = ", ".join(f"counts.{name} AS {name}" for name in counts)
    result = f"struct({count_fields}, failed AS failed_rules, size(failed) = 0 AS kept)"
    return let(
        "counts", let("body", TEXT_OR_EMPTY, metrics), let("failed", failed, result)
    )


def evaluate_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Add each text's counts, its ``failed_rules``, and a ``kept`` flag set when no rule fails.

    Rows are evaluated independently, including duplicates and null ids. Bounds are inclusive and a
    ratio with a zero denominator passes, so null or empty text fails only the length rule. Existing
    columns with the same names are replaced. Long texts are not truncated.
    """
    return with_struct_fields(docs, F.expr(compile_rules(rules, stop_words)))


def keep_passing(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Filter to rows that pass ``evaluate_rules``, leaving their columns unchanged."""
    return docs.filter(f"{compile_rules(rules, stop_words)}.kept")
