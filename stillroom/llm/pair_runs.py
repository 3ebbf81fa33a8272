"""Sorted, zstd-compressed runs of pair-document records, and their k-way merge.

A pair packs an A id (high bits) and a B id into one integer. Pairs are partitioned by the low bits
of A, so all pairs with the same A id are contiguous within a single merge. Runs are columnar: the
distinct ``pairs``, their record ``counts``, and for each record the document index (``docs``) and
the number of ``times`` that document links the pair. Merges read only the first two columns.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import zstandard

from stillroom.llm.batches import tally

RADIX_BITS = 6
ID_BITS = 20
# Limits the documents per spill so that a pair and a document index fit into one sort key.
DOC_BITS = 63 - RADIX_BITS - 2 * ID_BITS

PairCounts = tuple[np.ndarray, np.ndarray]


def packed(values: np.ndarray) -> bytes:
    """Encode non-negative integers as a zstd frame, byte-shuffled for better compression."""
    width = np.min_scalar_type(int(values.max(initial=0))).itemsize
    byte_planes = values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
    return zstandard.compress(bytes([width]) + byte_planes.tobytes(), 1)


def unpacked(frame: bytes) -> np.ndarray:
    """Decode the integers in a frame produced by ``packed``."""
    payload = zstandard.decompress(frame)
    byte_planes = np.frombuffer(payload, np.uint8, offset=1).reshape(payload[0], -1)
    return byte_planes.T.copy().view(f"<u{payload[0]}").ravel().astype(np.int64)


def encode_counts(pairs: np.ndarray, counts: np.ndarray) -> dict[str, bytes]:
    """Encode ascending pairs and their counts as the first two columns of a run."""
    return {"pairs": packed(np.diff(pairs, prepend=0)), "counts": packed(counts)}


def decode_counts(run: dict) -> PairCounts:
    """Decode a run's pairs and their counts."""
    return unpacked(run["pairs"]).cumsum(), unpacked(run["counts"])


def _bounds(values: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of groups of equal values in a sorted, non-negative array."""
    return np.flatnonzero(np.diff(values, prepend=-1, append=-1))


def build_spill_runs(
    doc_indices: np.ndarray,
    a_ids: np.ndarray,
    b_ids: np.ndarray,
    link_counts: np.ndarray,
    n_docs: int,
) -> Iterator[dict]:
    """Yield one sorted run of links per non-empty ``radix``. Document indices start at 0."""
    keys = (a_ids % (1 << RADIX_BITS)).astype(np.int64)
    for column, n_bits in ((a_ids, ID_BITS), (b_ids, ID_BITS), (doc_indices, DOC_BITS)):
        keys <<= n_bits
        keys |= column
    keys, link_counts = tally(keys, link_counts)
    radix_starts = np.searchsorted(
        keys, np.arange(1 << RADIX_BITS) << 2 * ID_BITS + DOC_BITS
    )
    for radix, (start, stop) in enumerate(pairwise([*radix_starts, len(keys)])):
        if start < stop:
            pairs = keys[start:stop] >> DOC_BITS & (1 << 2 * ID_BITS) - 1
            doc_deltas = (
                np.diff(keys[start:stop] & (1 << DOC_BITS) - 1, prepend=0) % n_docs
            )
            bounds = _bounds(pairs)
            yield {
                "radix": radix,
                "n_docs": n_docs,
                **encode_counts(pairs[bounds[:-1]], np.diff(bounds)),
                "docs": packed(doc_deltas),
                "times": packed(link_counts[start:stop]),
            }


def _group_by_a_id(run: dict) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    pairs, counts = decode_counts(run)
    a_ids = pairs >> ID_BITS
    for start, stop in pairwise(_bounds(a_ids).tolist()):
        yield int(a_ids[start]), pairs[start:stop], counts[start:stop]


def merge_runs(runs: Iterable[dict]) -> dict[str, bytes]:
    """Sum pair counts across runs and flag the pairs with the highest count for each A id.

    The heap merge yields groups in A id order, so each id's maximum is known as soon as the next
    id is reached.
    """
    sorted_groups = heapq.merge(*map(_group_by_a_id, runs), key=itemgetter(0))
    merged = []
    for _, a_id_groups in groupby(sorted_groups, itemgetter(0)):
        _, pairs, counts = zip(*a_id_groups)
        pairs, counts = tally(np.concatenate(pairs), np.concatenate(counts))
        merged.append((pairs, counts, counts == counts.max()))
    pairs, counts, is_best = map(np.concatenate, zip(*merged))
    return {**encode_counts(pairs, counts), "is_best": packed(is_best)}


def compute_doc_contributions(runs: Iterable[dict], totals: dict) -> Iterator[dict]:
    """Yield each run's partial ``n_best`` and ``count_sum`` per document, given the final merge."""
    all_pairs, all_counts = decode_counts(totals)
    metric_weights = {"n_best": unpacked(totals["is_best"]), "count_sum": all_counts}
    for run in runs:
        pairs, n_records = decode_counts(run)
        pair_indices = np.searchsorted(all_pairs, pairs)
        doc_indices = unpacked(run["docs"]).cumsum() % run["n_docs"]
        link_counts = unpacked(run["times"])
        contributions = {"spill": run["spill"]}
        for metric, weights in metric_weights.items():
            sums = np.zeros(run["n_docs"], np.int64)
            np.add.at(
                sums, doc_indices, weights[pair_indices].repeat(n_records) * link_counts
            )
            contributions[metric] = packed(sums)
        yield contributions
