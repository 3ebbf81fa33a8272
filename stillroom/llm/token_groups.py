"""Align two tokenizations of the same text by byte offset.

Side A is a byte-level BPE tokenizer from the ``tokenizers`` library, and side B is a SentencePiece
model. Token boundaries shared by both sides split a text into groups. Within a group, every A token
is linked to every B token.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from stillroom.llm.batches import binary_array, byte_view, lengths_to_offsets, row_sums
from stillroom.llm.chunks import ChunkEncoder
from stillroom.llm.tokenizer import load_text_encoder

_SPACE_MARK = "▁"
# Byte-level vocabularies map these bytes to themselves and the rest to code points from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Separator after a token id: within a side, after side A, after side B, and at the end of a text.
_SEPARATORS = (",", "|", ";", "")


class TokenizerSide(NamedTuple):
    """A tokenizer's encoder for space-prefixed texts and its id-to-bytes lookup table."""

    encode: Callable[[pa.Array], pa.ListArray]
    spellings: pa.Array

    def restores(self, ids: pa.ListArray, texts: pa.Array) -> pa.Array:
        """Return whether each text's token ids decode back to its original bytes."""
        data, offsets = byte_view(self.spellings.take(ids.values))
        return pc.equal(
            binary_array(data, offsets[ids.offsets]), texts.cast(pa.large_binary())
        )


def load_byte_level_side(definition: dict) -> TokenizerSide:
    """Load side A from a parsed tokenizer file."""
    non_printable = sorted(set(range(256)) - set(_PRINTABLE))
    unicode_to_byte = {256 + i: byte for i, byte in enumerate(non_printable)}
    added_tokens = {
        token["id"]: token["content"].encode() for token in definition["added_tokens"]
    }
    id_to_bytes = added_tokens | {
        token_id: token.translate(unicode_to_byte).encode("latin-1", "replace")
        for token, token_id in definition["model"]["vocab"].items()
    }
    token_bytes = [
        id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
    ]
    return TokenizerSide(
        load_text_encoder(definition), pa.array(token_bytes, pa.large_binary())
    )


def _cuts_before_spaces(data: np.ndarray) -> np.ndarray:
    is_space = data == ord(" ")
    return np.concatenate([[False], is_space[1:] & ~is_space[:-1], [False]])


def load_sentencepiece_side(model: bytes) -> TokenizerSide:
    """Load side B from a serialized SentencePiece model, which adds the leading space itself."""
    processor = SentencePieceProcessor(model_proto=model)
    pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
    token_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if processor.is_byte(token_id)
            else piece.replace(_SPACE_MARK, " ").encode()
        )
        for token_id, piece in enumerate(pieces)
    ]

    def encode(text: str) -> list[int]:
        return processor.encode(text[1:]) or [processor.piece_to_id(_SPACE_MARK)]

    def encode_unchunked(texts: pa.Array) -> pa.ListArray:
        return pa.array(map(encode, texts.to_pylist()), pa.list_(pa.int32()))

    # Words can be encoded independently if the model does not normalize text and no piece has a
    # space after a non-space character.
    probe = "  ﬁ \t\x00 A\U0010fffd  "
    can_chunk = (
        b"".join(token_bytes[token_id] for token_id in encode(probe)) == probe.encode()
    )
    can_chunk &= not any(
        re.search(f"[^{_SPACE_MARK}]{_SPACE_MARK}", piece) for piece in pieces
    )
    encoder = ChunkEncoder(
        encode, list(map(len, token_bytes)), safe_cuts=_cuts_before_spaces
    )
    return TokenizerSide(
        encoder if can_chunk else encode_unchunked,
        pa.array(token_bytes, pa.large_binary()),
    )


class _GroupedTokens(NamedTuple):
    """One side's flattened token ids and the offsets of its group boundaries."""

    ids: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def distinct(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the group index, token id and count for each distinct token in each group."""
        group_ids = np.arange(len(self.bounds) - 1).repeat(self.sizes)
        keys, counts = np.unique(group_ids << 32 | self.ids, return_counts=True)
        return (keys >> 32).astype(np.int32), keys.astype(np.int32), counts


@dataclass(frozen=True)
class TokenGroups:
    """Alignment groups for a batch of texts. ``offsets`` indexes each text's first group."""

    a: _GroupedTokens
    b: _GroupedTokens
    offsets: np.ndarray

    def figures(self) -> dict[str, np.ndarray]:
        """Return the number of A tokens, B tokens, groups and links for each text."""
        return {
            "n_a": np.diff(self.a.bounds[self.offsets]),
            "n_b": np.diff(self.b.bounds[self.offsets]),
            "n_groups": np.diff(self.offsets),
            "n_links": row_sums(self.a.sizes * self.b.sizes, self.offsets),
        }

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, A id, B id and link count for each distinct pair in each group.

        Links are aggregated because a long run of one character can form a single group with
        billions of links but few distinct ids.
        """
        a_groups, a_ids, a_counts = self.a.distinct()
        b_groups, b_ids, b_counts = self.b.distinct()
        b_sizes = np.bincount(b_groups)
        fan_out = b_sizes[a_groups]
        a_idx = np.arange(len(a_ids), dtype=np.int32).repeat(fan_out)
        b_idx = (
            np.arange(len(a_idx))
            + (
                lengths_to_offsets(b_sizes)[a_groups] - lengths_to_offsets(fan_out)[:-1]
            )[a_idx]
        )
        text_idx = np.arange(len(self.offsets) - 1, dtype=np.int32).repeat(
            np.diff(self.offsets)
        )
        return (
            text_idx[a_groups][a_idx],
            a_ids[a_idx],
            b_ids[b_idx],
            a_counts[a_idx] * b_counts[b_idx],
        )


@dataclass
class Aligner:
    """Aligns the output of two tokenizers within a task."""

    a: TokenizerSide
    b: TokenizerSide

    def __call__(self, texts: pa.Array) -> TokenGroups:
        """Align each text, prefixed with a space. Texts that fail to round-trip have no groups."""
        # SentencePiece treats its space marker as a space, so texts containing it never round-trip.
        sanitized = pc.if_else(
            pc.match_substring(texts, _SPACE_MARK), "", texts.cast(pa.string())
        )
        prefixed = pc.binary_join_element_wise(" ", sanitized, "")
        sides, is_valid = (self.a, self.b), pc.not_equal(sanitized, "")
        encoded = [side.encode(prefixed) for side in sides]
        for side, ids in zip(sides, encoded):
            is_valid = pc.and_(is_valid, side.restores(ids, prefixed))
        a_ids, b_ids = (ids.filter(is_valid).flatten().to_numpy() for ids in encoded)
        a_ends, b_ends = (
            lengths_to_offsets(pc.binary_length(side.spellings).to_numpy()[ids])
            for side, ids in zip(sides, (a_ids, b_ids))
        )
        boundary_counts = np.zeros(a_ends[-1] + 1, np.uint8)
        boundary_counts[a_ends] = 1
        boundary_counts[b_ends] += 1
        a_bounds, b_bounds = (
            np.flatnonzero(boundary_counts[ends] == 2) for ends in (a_ends, b_ends)
        )
        text_ends = lengths_to_offsets(
            pc.if_else(is_valid, pc.binary_length(prefixed), 0).to_numpy()
        )
        offsets = np.searchsorted(a_ends[a_bounds], text_ends)
        return TokenGroups(
            _GroupedTokens(a_ids, a_bounds), _GroupedTokens(b_ids, b_bounds), offsets
        )

    def written(self, groups: TokenGroups) -> pa.Array:
        """Serialize each text's groups in the format ``a1,a2|b1;a3|b2,b3``."""
        a = groups.a
        b = groups.b
        stride = len(_SEPARATORS)
        indices = np.empty(len(a.ids) + len(b.ids), np.int32)
        indices[np.arange(len(a.ids)) + b.bounds[:-1].repeat(a.sizes)] = a.ids * stride
        indices[np.arange(len(b.ids)) + a.bounds[1:].repeat(b.sizes)] = b.ids * stride
        bounds = a.bounds + b.bounds
        indices[a.bounds[1:] + b.bounds[:-1] - 1] += 1
        indices[bounds[1:] - 1] += 2
        indices[np.unique(bounds[groups.offsets])[1:] - 1] += 1
        data, offsets = byte_view(self._numerals.take(indices))
        serialized = binary_array(data, offsets[bounds[groups.offsets]])
        return serialized.view(pa.large_string()).cast(pa.string())

    @cached_property
    def _numerals(self) -> pa.Array:
        ids = range(max(len(self.a.spellings), len(self.b.spellings)))
        return pa.array(
            [f"{token_id}{sep}" for token_id in ids for sep in _SEPARATORS],
            pa.large_string(),
        )
