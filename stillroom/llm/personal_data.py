"""Detect and redact PII: e-mail addresses, IP addresses, card numbers and phone numbers.

Each text is searched as is, and again after deobfuscation. Matches found only in the second pass
face stricter validation and are mapped back to source offsets. A vectorised prefilter skips texts
that cannot contain PII. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from stillroom.llm import disguises
from stillroom.llm.batches import sliced_arrow_column, lengths_to_offsets

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, disguised: boolean>>"
_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "disguised": pa.bool_(),
    }
)

# Some obfuscations also occur in ordinary prose. False positives are filtered using common generic
# top-level domains, words that are neither user nor domain names, and file extensions.
_AMBIGUOUS_OBFUSCATION = regex.compile(r"(?i)\w (?:at|dot|@) \w")
_GENERIC_TLDS = frozenset(
    """app biz blog cloud com dev edu email example gov info int mil name net online org pro shop
    site store tech xyz""".split()
)
_FUNCTION_WORDS = frozenset(
    """a an and any are as at be by do each every for he her his if in is it its me my no of on one
    or our she so some that the their these they this those to up us was we with you your""".split()
)
_FILE_EXTENSIONS = tuple(
    f".{x}" for x in "csv doc exe gz html jpg js md pdf png py txt zip".split()
)


class Span(NamedTuple):
    """The location of a PII match in code points; ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    disguised: bool


def _is_ip_address(found: str) -> bool:
    octets = [octet.lstrip("0") for octet in found.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(found: str) -> bool:
    digits = [int(char) for char in reversed(found) if char.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(found: str) -> bool:
    return 8 <= sum(map(str.isdigit, found)) <= 15


# A match may start only at the beginning of a run of its leading character class, or where the
# previous match ended. This finds the same matches as trying every position, but in linear time.
_DETECTORS = {
    "email": (
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
        ),
        bool,
    ),
    "ip": (regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ip_address),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9]++)+"), _is_card),
    "phone": (regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}
KINDS = tuple(_DETECTORS)


def _detect(text: str) -> Iterator[tuple[str, int, int]]:
    for kind, (pattern, is_valid) in _DETECTORS.items():
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _is_likely_email(deobfuscated: str, original: str) -> bool:
    user, _, domain = deobfuscated.lower().partition("@")
    *labels, tld = domain.split(".")
    if not (tld.isalpha() and len(tld) > 1):
        return False
    if not _AMBIGUOUS_OBFUSCATION.search(original):
        return True
    is_cctld = len(tld) == 2 and (
        tld not in _FUNCTION_WORDS or len(labels) > 1 or "." in user
    )
    has_valid_names = _FUNCTION_WORDS.isdisjoint([user, *labels]) and not user.endswith(
        _FILE_EXTENSIONS
    )
    return has_valid_names and (is_cctld or tld in _GENERIC_TLDS)


def find_pii_spans(text: str) -> list[Span]:
    """Return the PII spans in a text, sorted by kind (in ``KINDS`` order) and then by start."""
    matches = dict.fromkeys(_detect(text), False)
    deobfuscated = disguises.DeobfuscatedText(text)
    if deobfuscated.text != text:
        for kind, start, end in _detect(deobfuscated.text):
            source_span = deobfuscated.source_span(start, end)
            if kind != "email" or _is_likely_email(
                deobfuscated.text[start:end], text[slice(*source_span)]
            ):
                matches.setdefault((kind, *source_span), True)
    spans = [Span(*match, is_obfuscated) for match, is_obfuscated in matches.items()]
    return sorted(
        spans, key=lambda span: (KINDS.index(span.kind), span.start, span.end)
    )


def redact_text(text: str) -> str:
    """Replace each PII span with a tag such as ``[EMAIL]``. Overlapping spans share one tag."""
    parts, cursor = [], 0
    for span in sorted(find_pii_spans(text), key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _may_contain_pii(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(
        texts, f"[0-9@]|{disguises.OBFUSCATION_HINT_PATTERN}"
    )


def _find_spans_batch(texts: pa.Array) -> pa.Array:
    is_candidate = _may_contain_pii(texts)
    span_lists = [
        find_pii_spans(text) for text in texts.filter(is_candidate).to_pylist()
    ]
    lengths = np.zeros(len(texts), np.int64)
    lengths[is_candidate.to_numpy(zero_copy_only=False)] = [
        len(spans) for spans in span_lists
    ]
    flat_spans = pa.array(
        [tuple(span) for spans in span_lists for span in spans], _SPAN_ARROW_TYPE
    )
    return pa.ListArray.from_arrays(lengths_to_offsets(lengths), flat_spans)


def _redact_batch(texts: pa.Array) -> pa.Array:
    is_candidate = _may_contain_pii(texts)
    redacted = [redact_text(text) for text in texts.filter(is_candidate).to_pylist()]
    return pc.replace_with_mask(texts, is_candidate, pa.array(redacted, texts.type))


def find(docs: DataFrame) -> DataFrame:
    """Add or replace the ``spans`` column with the PII spans of each text.

    Unobfuscated spans are the leftmost non-overlapping matches of each kind; a match that fails
    validation is dropped without retrying its substrings. These spans are always reported, along
    with any obfuscated (``disguised``) ones. Rows are processed independently, including duplicates
    and null ids. Null or empty text has no spans; long text is searched in full, in linear time.
    """
    return docs.withColumn("spans", sliced_arrow_column(_find_spans_batch, SPANS_TYPE))


def redact(docs: DataFrame) -> DataFrame:
    """Replace PII in ``text`` with tags. All rows are preserved, and null text becomes empty."""
    return docs.withColumn("text", sliced_arrow_column(_redact_batch, "string"))
