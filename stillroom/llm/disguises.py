"""Transducers that deobfuscate text and track each character's source offset."""

from __future__ import annotations

import html
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from typing import NamedTuple
from urllib.parse import unquote

import regex

# Cyrillic and Greek letters, dashes and dots that look like ASCII but do not normalize to it.
HOMOGLYPHS = {
    **dict(zip("авекмнорстухіјѕԁ", "abekmhopctyxijsd")),
    **dict(zip("АВЕКМНОРСТУХІЈЅ", "ABEKMHOPCTYXIJS")),
    **dict(zip("αεικνορτυχ", "aeikvoptux")),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEZHIKMNOPTYX")),
    **dict.fromkeys("‐‑‒–−", "-"),
    **dict.fromkeys("。｡·", "."),
}

# The names of the digits 0 to 9.
DIGIT_NAMES = {
    "en": "zero one two three four five six seven eight nine".split(),
    "de": "null eins zwei drei vier fünf sechs sieben acht neun".split(),
    "fr": "zéro un deux trois quatre cinq six sept huit neuf".split(),
    "es": "cero uno dos tres cuatro cinco seis siete ocho nueve".split(),
}
_DIGIT_BY_NAME = {
    name: str(digit)
    for names in DIGIT_NAMES.values()
    for digit, name in enumerate(names)
}
_ANY_DIGIT_NAME = f"(?:{'|'.join(_DIGIT_BY_NAME)})"
_ENGLISH_DIGIT_NAME = f"(?:{'|'.join(DIGIT_NAMES['en'])})"
_REPEAT_COUNTS = {"double": 2, "triple": 3}
# ASCII letters that look like digits inside a number.
_LETTER_TO_DIGIT = str.maketrans("OolI", "0011")

# HTML character references, and the URL-encoded forms of + . and @.
_ESCAPE = (
    r"(?i:&#(?:[0-9]{1,7}|x[0-9a-f]{1,6});|%(?:2B|2E|40))|&(?:commat|period|plus|nbsp);"
)

# Inside brackets, also match the German, French and Spanish words for "at" and "dot".
_OPEN, _CLOSE = r"[\[({<] ?", r" ?[\])}>]"
_AT = rf"(?: ?{_OPEN}(?:at|ät|arobase|arroba|@){_CLOSE} ?| @ )"
_DOT = rf"(?: ?{_OPEN}(?:dot|punkt|point|punto|\.){_CLOSE} ?|_dot_| dot )"
_DOMAIN_LABEL = "[a-z0-9-]{1,63}+"
# A bare "at" is a common word, so match it only before an obfuscated dot or between a dotted
# name and a domain. "_at_" also occurs in file names, so it requires a following "_dot_".
_BARE_AT = (
    rf" at (?=(?:{_DOMAIN_LABEL}\.){{0,8}}{_DOMAIN_LABEL}{_DOT}[a-z])"
    rf"| at (?<=[a-z]\.[a-z][a-z0-9]{{0,63}} at )(?={_DOMAIN_LABEL}\.[a-z])"
    rf"|_at_(?={_DOMAIN_LABEL}_dot_[a-z])"
)

_ACCENTED = r"[\xC0-\xD6\xD8-\xF6\xF8-\u024F\u0300-\u036F]"

# Self-contained numeric identifiers: a card number without separators, or an IP address.
_CARD_OR_IP = r"\b(?:[0-9]{16,19}|[0-9]{1,3}(?:\.[0-9]{1,3}){3})\b"

# RE2 prefilter: text with no digit or @ can contain an obfuscated identifier only if it matches.
OBFUSCATION_HINT_PATTERN = (
    rf"[^\x00-\x7F\xC0-\xFF]|{_ESCAPE}"
    rf"|(?i:{_AT}|{_DOT}| at [a-z-]+\.[a-z]"
    rf"|\b{_ENGLISH_DIGIT_NAME}\b|\b{_ANY_DIGIT_NAME}[ -]{_ANY_DIGIT_NAME}\b)"
)


class _Edit(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int


class OffsetMap:
    """Maps offsets in rewritten text back to the source text. Only edited spans are stored."""

    def __init__(self, edits: list[_Edit]):
        self._edits = [_Edit(0, 0, 0, 0), *edits]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span back to its source span. End offsets are exclusive."""
        return self._source_of(start)[0], self._source_of(end - 1)[1]

    def _source_of(self, position: int) -> tuple[int, int]:
        edit = self._edits[
            bisect_right(self._edits, position, key=lambda edit: edit.start) - 1
        ]
        if position < edit.end:
            return edit.source_start, edit.source_end
        source_position = edit.source_end + position - edit.end
        return source_position, source_position + 1


class Transducer:
    """Rewrites the matches of a pattern from left to right, leaving other text unchanged."""

    def __init__(self, pattern: str, rewrite: Callable[[str], str]):
        self._pattern = regex.compile(pattern)
        self._rewrite = rewrite

    def __call__(self, text: str) -> tuple[str, OffsetMap]:
        edits: list[_Edit] = []

        def replace_and_record(match: regex.Match) -> str:
            replacement = self._rewrite(match[0])
            if (len(replacement), len(match[0])) != (1, 1):
                start = match.start() + (
                    edits[-1].end - edits[-1].source_end if edits else 0
                )
                edits.append(_Edit(start, start + len(replacement), *match.span()))
            return replacement

        return self._pattern.sub(replace_and_record, text), OffsetMap(edits)


def _normalize_character(character: str) -> str:
    if character in HOMOGLYPHS:
        return HOMOGLYPHS[character]
    if character.isdecimal():
        return str(unicodedata.decimal(character))
    if unicodedata.category(character) == "Cf":
        return ""
    normalized = unicodedata.normalize("NFKC", character)
    return normalized if normalized.isascii() else character


def _strip_accent(letter: str) -> str:
    """Return the ASCII base letter, or an arbitrary placeholder letter if there is none."""
    base = unicodedata.normalize("NFD", letter)[0]
    return base if base.isascii() else "x"


def _names_to_digits(names: str) -> str:
    return "".join(
        _DIGIT_BY_NAME.get(name, name)
        for name in names.casefold().replace("-", " ").split()
    )


def _expand_repeated_digit(phrase: str) -> str:
    word, digit = phrase.casefold().split()
    return digit * _REPEAT_COUNTS[word] if word in _REPEAT_COUNTS else phrase


TRANSDUCERS = (
    Transducer(_ESCAPE, lambda escape: html.unescape(unquote(escape))),
    Transducer(r"[^\x00-\x7F\xC0-\xFF]", _normalize_character),
    # Ignore isolated non-English digit names, which are often ordinary words such as "un".
    Transducer(
        rf"(?i)\b(?:{_ANY_DIGIT_NAME}(?:[ -]{_ANY_DIGIT_NAME}\b)+|{_ENGLISH_DIGIT_NAME}\b)",
        _names_to_digits,
    ),
    Transducer(
        rf"(?i)(?:(?<=[0-9]) )?\b(?:{'|'.join(_REPEAT_COUNTS)}) [0-9]",
        _expand_repeated_digit,
    ),
    Transducer(
        r"(?<=[0-9])[OolI]{1,3}(?=[0-9])",
        lambda letters: letters.translate(_LETTER_TO_DIGIT),
    ),
    Transducer(rf"(?i){_AT}|{_BARE_AT}", lambda _: "@"),
    Transducer(rf"(?i){_DOT}", lambda _: "."),
    Transducer(
        rf"{_ACCENTED}(?:(?=[\w.%+-]{{0,64}}@)|(?<=@[\w.-]{{1,255}}))", _strip_accent
    ),
    # A space-delimited plus after a number or variable means addition, so leave it unchanged.
    Transducer(
        r"(?i)(?:\bplus|\+) (?=[0-9])(?<!(?:[0-9)]|\b[b-z]) ?(?:plus|\+) )",
        lambda _: "+",
    ),
    # Insert a delimiter so an adjacent number cannot merge with an identifier and break validation.
    Transducer(
        rf" (?<=[0-9] )(?={_CARD_OR_IP})| (?=[0-9])(?<={_CARD_OR_IP} )", lambda _: ";"
    ),
)


class DeobfuscatedText:
    """Source-mapped ``text`` with homoglyphs, spelled-out digits and at/dot obfuscation decoded."""

    def __init__(self, source: str):
        self.text = source
        self._alignments = []
        for transducer in TRANSDUCERS:
            self.text, offset_map = transducer(self.text)
            self._alignments.append(offset_map)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a span of ``text`` back to its span in the source."""
        for offset_map in reversed(self._alignments):
            start, end = offset_map.source_span(start, end)
        return start, end
