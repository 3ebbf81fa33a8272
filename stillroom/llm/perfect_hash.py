"""A minimal perfect hash function over 64-bit keys, built from levels of bit arrays.

At each level the remaining keys hash into twice as many bits. A key with no collision sets its bit,
and colliding keys move to the next level (Limasset et al., 2017). A key's index is its rank: the
number of set bits before its own. Lookups visit 1.6 levels on average; a key costs about 3.3 bits.
"""

from __future__ import annotations

import numpy as np

_BITS_PER_KEY = 2
_WORD_DTYPE = np.dtype("<u8")


def splitmix64(keys: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finaliser; distinct keys never collide."""
    mixed = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ mixed >> np.uint64(31)


def _bit_index(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
    return (splitmix64(keys, level) % np.uint64(64 * n_words)).astype(np.int64)


class PerfectHash:
    """Maps n distinct keys to the indices 0 to n - 1 without storing the keys."""

    def __init__(self, level_words: list[int], words: np.ndarray):
        self._level_words = level_words
        self._words = words
        popcounts = np.bitwise_count(words)
        self._set_before = np.cumsum(popcounts, dtype=np.int64) - popcounts

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build the hash function for a set of keys. The result is independent of key order."""
        keys, levels = np.unique(keys), []
        while len(keys):
            n_words = -(-_BITS_PER_KEY * len(keys) // 64)
            bit_indices = _bit_index(keys, len(levels), n_words)
            is_unique = np.bincount(bit_indices, minlength=64 * n_words) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view(_WORD_DTYPE))
            keys = keys[~is_unique[bit_indices]]
        return cls(
            [len(level) for level in levels],
            np.concatenate([np.zeros(0, _WORD_DTYPE), *levels]),
        )

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's index. An unknown key maps to -1 or to another key's index."""
        indices = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        word_offset = 0
        for level, n_words in enumerate(self._level_words):
            word, bit = np.divmod(
                _bit_index(keys[pending], level, n_words) + 64 * word_offset, 64
            )
            prefix_bits = self._words[word] << (63 - bit).astype(np.uint64)
            found = prefix_bits >= np.uint64(1 << 63)
            ranks = self._set_before[word] + np.bitwise_count(prefix_bits) - 1
            indices[pending[found]] = ranks[found]
            pending = pending[~found]
            word_offset = word_offset + n_words
            if not len(pending):
                break
        return indices

    def to_bytes(self) -> bytes:
        """Serialise as little-endian 64-bit words: level count, level sizes, then bit arrays."""
        header = np.array([len(self._level_words), *self._level_words], _WORD_DTYPE)
        return header.tobytes() + self._words.tobytes()

    @classmethod
    def from_bytes(cls, payload: bytes) -> PerfectHash:
        """Deserialise a hash function written by ``to_bytes``."""
        words = np.frombuffer(payload, _WORD_DTYPE)
        n_levels = int(words[0])
        return cls(words[1 : 1 + n_levels].tolist(), words[1 + n_levels :])
