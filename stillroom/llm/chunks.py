"""Speed up byte-level tokenization of a corpus by encoding each distinct word only once.

Texts are split where ``SPLIT_PATTERN`` is guaranteed to start a new match: before the last
whitespace character preceding a word, and between a letter and a period or comma. The resulting
chunks can be encoded independently, and nearly all of them are cache hits.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stillroom.llm.batches import binary_array, byte_view, lengths_to_offsets

# Pre-tokenization pattern that byte-level BPE applies before merging bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

CACHE_BYTES = 24 << 20
_CHUNKS_PER_CALL = 32

SafeCutFinder = Callable[[np.ndarray], np.ndarray]

# Lookup tables for bytes that cannot start a UTF-8 whitespace character, and for ASCII letters.
_STARTS_WORD = ~np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))


def _safe_cuts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte positions where a match starts regardless of context."""
    is_cut = np.zeros(len(data) + 1, bool)
    whitespace = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    is_cut[whitespace] = _STARTS_WORD[data[whitespace + 1]]
    before_punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    is_cut[before_punctuation + 1] = _IS_LETTER[data[before_punctuation]]
    return is_cut


def _split_into_chunks(
    texts: pa.Array, safe_cuts: SafeCutFinder
) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all chunks in order, and each text's offset into that array."""
    data, offsets = byte_view(texts)
    is_cut = safe_cuts(data)
    is_cut[offsets] = True
    cuts = np.flatnonzero(is_cut)
    return binary_array(data, cuts), np.searchsorted(cuts, offsets)


def _concat_chunks(chunks: pa.Array, safe_cuts: SafeCutFinder) -> list[str]:
    """Concatenate chunks into fewer strings, joining only where the boundary is a safe cut."""
    data, offsets = byte_view(chunks)
    is_break = ~safe_cuts(data)[offsets]
    is_break[::_CHUNKS_PER_CALL] = True
    return binary_array(data, offsets[is_break]).view(pa.large_string()).to_pylist()


class ChunkEncoder:
    """Encodes texts as lists of token ids, calling ``encode`` only for uncached chunks.

    ``token_bytes`` holds each token's byte length, used to split the ids of concatenated chunks.
    When the cache exceeds ``max_bytes``, the least frequently used chunks are evicted. Tokenizers
    with different splitting rules must supply their own ``safe_cuts``.
    """

    def __init__(
        self,
        encode: Callable[[str], list[int]],
        token_bytes: Sequence[int],
        max_bytes: int = CACHE_BYTES,
        safe_cuts: SafeCutFinder = _safe_cuts,
    ):
        self._safe_cuts = safe_cuts
        self._encode = encode
        self._token_bytes = np.array(token_bytes)
        self._max_bytes = max_bytes
        self._chunks = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int32)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        chunks, text_offsets = _split_into_chunks(texts, self._safe_cuts)
        dict_encoded = chunks.dictionary_encode()
        cache_indices = self._entries_of(dict_encoded.dictionary)
        ids = self._ids.take(cache_indices[dict_encoded.indices.to_numpy()])
        self._evict()
        return pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)

    def _entries_of(self, distinct_chunks: pa.Array) -> np.ndarray:
        """Return each chunk's cache index, encoding and caching any misses."""
        input_indices = (
            pc.index_in(self._chunks, value_set=distinct_chunks)
            .fill_null(-1)
            .to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        self._uses[hits] += 1
        cache_indices = np.full(len(distinct_chunks), -1)
        cache_indices[input_indices[hits]] = hits
        if len(misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[misses] = len(self._chunks) + np.arange(len(misses))
            new_chunks = distinct_chunks.take(misses)
            self._ids = pa.concat_arrays([self._ids, self._encode_chunks(new_chunks)])
            self._chunks = pa.concat_arrays([self._chunks, new_chunks])
            self._uses = np.pad(self._uses, (0, len(misses)))
        return cache_indices

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        concatenated = _concat_chunks(chunks, self._safe_cuts)
        ids = np.fromiter(
            chain.from_iterable(map(self._encode, concatenated)), np.int32
        )
        offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), byte_view(chunks)[1]
        )
        return pa.ListArray.from_arrays(offsets, ids)

    def _evict(self) -> None:
        while self._chunks.nbytes + self._ids.nbytes > self._max_bytes:
            most_used = np.argsort(-self._uses, kind="stable")[
                : 2 * len(self._uses) // 3
            ]
            self._chunks, self._ids = self._chunks.take(most_used), self._ids.take(
                most_used
            )
            self._uses = self._uses[most_used]
