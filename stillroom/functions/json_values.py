"""Typed access to JSON strings with an unknown schema.

Objects are parsed as ``map<string, variant>``, which distinguishes numbers from numeric strings.
Unquoted ``NaN`` and ``Infinity`` are also accepted because Python's JSON encoder emits them.
"""

from __future__ import annotations

from stillroom.functions.sql import literal

_STRING = r'"(?:[^"\\]++|\\.)*+"'
# Each pattern resumes at the end of its previous match and skips string literals, so it only
# finds unquoted text. Group 1 captures the skipped prefix.
_BARE_NAN = rf'\G((?:[^"N]++|{_STRING})*+)NaN'
_BARE_INFINITY = rf'\G((?:[^"I]++|{_STRING})*+)(?<![\d.])Infinity'
_BARE_SCALAR = rf'\G((?:[\s{{}}\[\]:,]++|{_STRING})*+)([^\s{{}}\[\]:,"]++)'


def _regexp_replace(text: str, pattern: str, replacement: str) -> str:
    return f"regexp_replace({text}, {literal(pattern)}, {literal(replacement)})"


def parse_json(text: str) -> str:
    """Parse JSON into a variant, reading NaN as null. Returns null for malformed JSON."""
    normalized = _regexp_replace(
        _regexp_replace(text, _BARE_NAN, "$1null"), _BARE_INFINITY, r"$1\1e999 "
    )
    # The parser ignores content after the first value, so append a sentinel to detect it.
    items = f"""try_cast(try_parse_json(concat('[', {normalized}, ',"end"]')) AS array<variant>)"""
    return (
        f"transform(array({items}), items -> "
        "if(size(items) = 2 AND try_cast(get(items, 1) AS string) = 'end', items[0], NULL))[0]"
    )


def parse_json_as_strings(text: str) -> str:
    """Parse well-formed JSON into a variant, preserving each scalar's original text as a string."""
    all_quoted = _regexp_replace(text, _BARE_SCALAR, '$1"$2"')
    return f"try_parse_json({all_quoted})"


def at(value: str, path: str) -> str:
    """Return the variant at a dotted key path, or null if the path is missing."""
    return f"try_variant_get({value}, {literal(f'$.{path}')})"


def as_object(value: str) -> str:
    """Cast a variant to a map of its fields, or null if it is not an object."""
    return f"try_cast({value} AS map<string, variant>)"


def as_string(value: str) -> str:
    """Return a variant's string value, or null if it is not a string."""
    return (
        f"if(schema_of_variant({value}) = 'STRING', try_cast({value} AS string), NULL)"
    )


def as_scalar(value: str) -> str:
    """Cast a numeric or boolean variant to double (true = 1, false = 0); null for other types."""
    number = f"try_cast({value} AS double)"
    return f"if({number} IS NOT NULL AND schema_of_variant({value}) != 'STRING', {number}, NULL)"


def as_finite_number(value: str) -> str:
    """Return a variant's numeric value if it is finite and unquoted, otherwise null."""
    return f"double(regexp_substr(to_json({value}), '^-?[0-9].*'))"


def extract_finite_numbers(text: str) -> str:
    """Extract finite top-level numeric fields as a map; empty if the JSON is not an object."""
    fields = as_object(parse_json(text))
    numbers = (
        f"transform_values({fields}, (name, member) -> {as_finite_number('member')})"
    )
    return (
        f"coalesce(map_filter({numbers}, (name, number) -> number IS NOT NULL), map())"
    )
