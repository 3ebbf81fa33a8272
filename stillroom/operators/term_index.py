"""TF-IDF vectors computed directly from tokens, without building n-gram strings.

Nearly all n-grams are out of vocabulary, yet concatenating and hashing them dominates the cost of
vectorizing a document. Instead, each token is looked up once, and an n-gram is extended by word ID
only while it remains a prefix of some vocabulary term.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stillroom.models.sparse import build_unit_vectors
from stillroom.options import VectorizerOptions


def _places(values: pa.Array, lookup: pa.Array) -> np.ndarray:
    return (
        pc.index_in(values, lookup.cast(values.type))
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )


class TermIndex:
    """A prefix index that assigns IDs to a vocabulary's words and term prefixes of each length."""

    def __init__(
        self, terms: Sequence[str], idf: np.ndarray, options: VectorizerOptions
    ) -> None:
        split_terms = [term.split(" ") for term in terms]
        words = sorted({word for term_words in split_terms for word in term_words})
        word_to_id = {word: word_id for word_id, word in enumerate(words)}
        prefix_maps = [{} for _ in range(options.max_words - 1)]
        sizes = [len(words), *(len(terms) for _ in prefix_maps)]
        self._positions = [np.full(size, -1, np.int32) for size in sizes]
        for position, (first, *rest) in enumerate(split_terms):
            if options.min_words <= 1 + len(rest) <= options.max_words:
                prefix_id = word_to_id[first]
                for ids, word in zip(prefix_maps, rest):
                    prefix_id = ids.setdefault(
                        prefix_id * len(words) + word_to_id[word], len(ids)
                    )
                self._positions[len(rest)][prefix_id] = position
        self._words = pa.array(words, pa.string())
        self._idf = idf
        self._runs = [pa.array(list(ids), pa.int64()) for ids in prefix_maps]

    def _known_runs(self, tokens: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length, yield the start indices and IDs of n-grams that match a term prefix."""
        word_ids = np.append(_places(tokens, self._words), -1)
        starts = np.flatnonzero(word_ids >= 0)
        prefix_ids = word_ids[starts]
        yield starts, prefix_ids
        for offset, keys in enumerate(self._runs, 1):
            next_ids = word_ids[starts + offset]
            prefix_ids = _places(
                pa.array(prefix_ids * len(self._words) + next_ids, mask=next_ids < 0),
                keys,
            )
            starts = starts[prefix_ids >= 0]
            prefix_ids = prefix_ids[prefix_ids >= 0]
            yield starts, prefix_ids

    def vectors(self, tokens: pa.ListArray) -> pa.StructArray:
        """Return each document's L2-normalized sparse vector, bit-identical to Spark ML's."""
        size = len(self._idf)
        n_documents = len(tokens)
        flat_indices = []
        doc_ids = np.repeat(np.arange(n_documents), np.diff(tokens.offsets))
        for offset, (starts, prefix_ids) in enumerate(
            self._known_runs(tokens.flatten())
        ):
            start_docs = doc_ids[starts]
            cols = self._positions[offset][prefix_ids]
            flat_indices.append(
                (start_docs * size + cols)[
                    (cols >= 0) & (start_docs == doc_ids[starts + offset])
                ]
            )
        flat_indices, counts = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        rows, cols = np.divmod(flat_indices, size)
        return build_unit_vectors(
            rows, cols, counts * self._idf[cols], n_documents, size
        )
