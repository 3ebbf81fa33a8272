"""Vectorized tokenization of text batches into one space-delimited string per document.

Unicode regex matching and per-token object overhead dominate the cost of tokenizing in Spark.
Instead, two lookup tables convert case and replace non-word characters with spaces, and each
document's tokens are stored and transferred as a single string.

The tables only cover characters whose category and lowercase form are independent of context and
Unicode version. Spark pre-tokenizes texts with any other character, and those tokens pass through
unchanged.
"""

from __future__ import annotations

import re
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stillroom.options import VectorizerOptions

# Latin without the dotted capital I, Cyrillic, and typographic spaces, dashes and quotes.
_COMMON = r"\x00-\u012F"
_RARER = r"\u0131-\u017F\u0400-\u0481\u2000-\u203F"
PLAIN_TEXT_PATTERN = rf"\A(?:[{_COMMON}]+|[{_RARER}])*+\z"


def _normalize_character(character: str, lowercase: bool) -> bytes:
    """Return the normalized character as UTF-8, preserving its byte length."""
    if not re.fullmatch(f"[{_COMMON}{_RARER}]", character):
        return character.encode()
    if character != "_" and unicodedata.category(character)[0] not in "LN":
        return b" " * len(character.encode())
    return (character.lower() if lowercase else character).encode()


class BatchTokenizer:
    """A tokenizer with stop word removal and lookup tables for one- and two-byte characters."""

    def __init__(self, options: VectorizerOptions) -> None:
        normalized = b"".join(
            _normalize_character(chr(code), options.lowercase) for code in range(0x800)
        )
        self._singles = normalized[:0x80] + bytes(range(0x80, 0x100))
        self._doubles = np.frombuffer(normalized[0x80:], np.uint8).reshape(-1, 2)
        self._stop_words = pa.array(options.stop_words or (), pa.large_string())

    def _respelled(self, texts: pa.LargeStringArray) -> pa.LargeStringArray:
        _, offsets, data = texts.buffers()
        raw = np.frombuffer(bytearray(data).translate(self._singles), np.uint8)
        lead_idx = np.flatnonzero(raw >= 0xC0)
        punct_idx = lead_idx[(raw[lead_idx] == 0xE2) & (raw[lead_idx + 1] == 0x80)]
        two_byte_idx = lead_idx[raw[lead_idx] < 0xE0]
        codes = (raw[two_byte_idx].astype(np.int64) & 0x1F) << 6 | raw[
            two_byte_idx + 1
        ] & 0x3F
        raw[two_byte_idx], raw[two_byte_idx + 1] = self._doubles[codes - 0x80].T
        raw[punct_idx] = raw[punct_idx + 1] = raw[punct_idx + 2] = ord(" ")
        buffers = [None, offsets, pa.py_buffer(raw)]
        return pa.Array.from_buffers(
            texts.type, len(texts), buffers, offset=texts.offset
        )

    def joined(self, texts: pa.Array) -> pa.Array:
        """Tokenize each text into a space-delimited string.

        Texts must match ``PLAIN_TEXT_PATTERN`` or already be space-delimited tokens.
        """
        word_lists = pc.ascii_split_whitespace(
            self._respelled(texts.cast(pa.large_string()))
        )
        words = word_lists.flatten()
        has_min_length = pc.greater(pc.utf8_length(words), 1)
        is_token = pc.and_not(has_min_length, pc.is_in(words, self._stop_words))
        token_idx = np.flatnonzero(is_token.to_numpy(False))
        tokens = pa.ListArray.from_arrays(
            np.searchsorted(token_idx, word_lists.offsets), words.take(token_idx)
        )
        return pc.binary_join(tokens, pa.scalar(" ", words.type)).cast(texts.type)


def to_token_lists(tokens: pa.Array) -> pa.ListArray:
    """Return tokens as lists, splitting strings if needed. A null list means no tokens."""
    if pa.types.is_nested(tokens.type):
        return tokens
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(tokens, ""), None, tokens))
