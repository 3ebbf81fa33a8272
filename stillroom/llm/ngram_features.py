"""Hashed binary features for word n-grams and word-shape n-grams.

Case and punctuation are preserved. A word's shape encodes which character classes it contains and
whether it repeats the previous word, which lets a model generalize to unseen words.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from stillroom.llm.batches import byte_view, lengths_to_offsets, split_words
from stillroom.llm.perfect_hash import splitmix64

FEATURE_BITS = 18
N_FEATURES = 1 << FEATURE_BITS
WORD_ORDER = 2
SHAPE_ORDER = 3

_HASH_BASE = np.uint64(0x100000001B3)
_SHAPE_SEED = 1
_CHARACTER_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:'\"()-",
    b"!?",
)
_OTHER_CHARACTER_BIT = 1 << len(_CHARACTER_CLASSES)
_REPEATED_WORD_BIT = 2 * _OTHER_CHARACTER_BIT


def _class_bits() -> np.ndarray:
    bits = np.full(256, _OTHER_CHARACTER_BIT, np.uint8)
    for class_idx, chars in enumerate(_CHARACTER_CLASSES):
        bits[list(chars)] = 1 << class_idx
    return bits


def _hashes_and_shapes(
    words: pa.Array, row_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's polynomial hash and shape hash, scanning each distinct word only once."""
    encoded = words.dictionary_encode()
    data, offsets = byte_view(encoded.dictionary)
    starts = offsets[:-1]
    lengths = np.diff(offsets)
    word_idx = encoded.indices.to_numpy()
    powers = np.cumprod(np.full(lengths.max(initial=0), _HASH_BASE))
    terms = powers[np.arange(len(data)) - np.repeat(starts, lengths)] * data
    shapes = np.bitwise_or.reduceat(_class_bits()[data], starts)[word_idx]
    shapes[1:][
        (word_idx[1:] == word_idx[:-1]) & (row_ids[1:] == row_ids[:-1])
    ] |= _REPEATED_WORD_BIT
    return (
        splitmix64(np.add.reduceat(terms, starts))[word_idx],
        splitmix64(np.arange(256), _SHAPE_SEED)[shapes],
    )


def _ngram_flat_indices(
    hashes: np.ndarray, row_ids: np.ndarray, order: int
) -> Iterator[np.ndarray]:
    """Yield the flat n-gram indices (row * N_FEATURES + feature) for n from 1 to ``order``."""
    ngram_hashes = hashes
    for n in range(order):
        if n:
            ngram_hashes = splitmix64(ngram_hashes[:-1] * _HASH_BASE + hashes[n:])
        features = (ngram_hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
        yield (row_ids[n:] * N_FEATURES + features)[
            row_ids[n:] == row_ids[: len(ngram_hashes)]
        ]


def indicators(texts: pa.Array) -> pa.ListArray:
    """Return the sorted, distinct feature indices for each text."""
    words, offsets = split_words(texts)
    row_ids = np.repeat(np.arange(len(texts)), np.diff(offsets))
    hashes, shapes = _hashes_and_shapes(words, row_ids)
    flat_indices = np.concatenate(
        [
            *_ngram_flat_indices(hashes, row_ids, WORD_ORDER),
            *_ngram_flat_indices(shapes, row_ids, SHAPE_ORDER),
        ]
    )
    flat_indices.sort()
    row_ids, features = np.divmod(
        flat_indices[np.diff(flat_indices, prepend=-1) > 0], N_FEATURES
    )
    offsets = lengths_to_offsets(np.bincount(row_ids, minlength=len(texts)))
    return pa.ListArray.from_arrays(offsets, features.astype(np.int32))
