"""Count the distinct n-grams in a block of texts, one level per n-gram length.

Each n-gram is a prefix plus one word, so a pair of indices identifies it exactly. Phrase strings
are materialised only on demand.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from stillroom.llm.batches import binary_array, byte_view, lengths_to_offsets
from stillroom.llm.perfect_hash import splitmix64

# N-grams never cross a byte in _STOPS; bytes in _BLANKS only separate words.
_STOPS, _BLANKS = b".,;:!?\n\x0b\x0c\r", b" \t"
_IS_PHRASE_BOUNDARY = np.isin(np.arange(256), list(_STOPS))
_IS_WORD_BYTE = ~np.isin(np.arange(256), list(_STOPS + _BLANKS))


class NgramLevel(NamedTuple):
    """N-grams of one length. ``prefix`` indexes the previous level (the languages for unigrams)."""

    prefix: np.ndarray
    last_word: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray


def _hash_values(values: pa.Array) -> np.ndarray:
    byte_strings = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(values)
    )


class Block:
    """Dictionary-encoded, ASCII-lowercased words from a batch of ``lang`` and ``text`` rows."""

    def __init__(self, rows: pa.Table):
        terminated = pc.binary_join_element_wise(pc.ascii_lower(rows["text"]), ".", "")
        data, offsets = byte_view(terminated.combine_chunks())
        in_word = _IS_WORD_BYTE[data]
        starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
        words = binary_array(
            data[in_word], lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        langs = rows["lang"].combine_chunks().dictionary_encode()
        segment_ids = np.searchsorted(np.flatnonzero(_IS_PHRASE_BOUNDARY[data]), starts)
        self.words = words.dictionary.view(pa.large_string())
        self.langs = langs.dictionary
        self._word_at = words.indices.to_numpy()
        self._lang_at = langs.indices.to_numpy().repeat(
            np.diff(np.searchsorted(starts, offsets))
        )
        self._goes_on = np.diff(segment_ids, append=-1) == 0

    def levels(
        self,
        max_words: int,
        hash_filter: Callable[[np.ndarray], np.ndarray] | None = None,
    ) -> Iterator[NgramLevel]:
        """Yield levels 1 to ``max_words``, pruning n-grams whose hashes fail ``hash_filter``."""
        hashes = _hash_values(self.langs)
        word_hashes = _hash_values(self.words)
        vocab_size = max(len(self.words), 1)
        positions = np.arange(len(self._word_at))
        ngram_ids = self._lang_at.astype(np.int64)
        for _ in range(max_words):
            pairs = ngram_ids * vocab_size + self._word_at[positions]
            pairs, ngram_ids, counts = np.unique(
                pairs, return_inverse=True, return_counts=True
            )
            prefix, word = np.divmod(pairs, vocab_size)
            level = NgramLevel(
                prefix,
                word,
                splitmix64(splitmix64(hashes[prefix]) ^ word_hashes[word]),
                counts,
            )
            can_extend = self._goes_on[positions]
            if hash_filter:
                keep_mask = hash_filter(level.hashes)
                level = NgramLevel(*(column[keep_mask] for column in level))
                can_extend &= keep_mask[ngram_ids]
                ngram_ids = (np.cumsum(keep_mask) - 1)[ngram_ids]
            yield level
            positions = positions[can_extend] + 1
            ngram_ids = ngram_ids[can_extend]
            hashes = level.hashes

    def spelled(self, levels: Iterator[NgramLevel]) -> pa.Table:
        """Decode levels to ``lang``, ``phrase`` and ``count``. Empty phrases hold word totals."""
        langs = self.langs
        phrases = pa.repeat("", len(self.langs))
        counts = np.bincount(self._lang_at, minlength=len(langs))
        separator = ""
        tables = [pa.table({"lang": langs, "phrase": phrases, "count": counts})]
        for level in levels:
            words = self.words.take(level.last_word).cast(pa.string())
            phrases = pc.binary_join_element_wise(
                phrases.take(level.prefix), words, separator
            )
            langs, separator = langs.take(level.prefix), " "
            tables.append(
                pa.table({"lang": langs, "phrase": phrases, "count": level.counts})
            )
        return pa.concat_tables(tables)
