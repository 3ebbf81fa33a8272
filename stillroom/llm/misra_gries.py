"""Mergeable Misra-Gries heavy-hitter summaries (Agarwal et al., "Mergeable Summaries", 2012)."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from stillroom.llm.batches import tally


class Summary(NamedTuple):
    """Counters that underestimate the true counts by at most ``error``; missing keys count as 0.

    Regardless of merge order, ``error`` is at most ``total_count / (capacity + 1)``.
    """

    keys: np.ndarray
    counts: np.ndarray
    error: int = 0

    def survivors(self, threshold: int) -> np.ndarray:
        """Return candidate keys whose true count may reach ``threshold`` (no false negatives)."""
        if self.error >= threshold:
            raise ValueError("the summary's capacity was too small for this threshold")
        return self.keys[self.counts + self.error >= threshold]


def required_capacity(total_count: int, threshold: int) -> int:
    """Return a capacity that retains every key occurring at least ``threshold`` times."""
    return total_count // threshold + 1


def merge_summaries(summaries: Sequence[Summary], capacity: int) -> Summary:
    """Sum counters by key; if over capacity, subtract the (capacity + 1)-th largest from all."""
    keys, counts, errors = zip(*summaries)
    keys, counts = tally(np.concatenate(keys), np.concatenate(counts))
    decrement = (
        int(np.partition(counts, -capacity - 1)[-capacity - 1])
        if len(keys) > capacity
        else 0
    )
    keep_mask = counts > decrement
    return Summary(
        keys[keep_mask], counts[keep_mask] - decrement, sum(errors) + decrement
    )
