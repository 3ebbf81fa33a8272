"""Deterministic pseudo-random values from hashed row ids, independent of partitioning and order."""

from __future__ import annotations

from stillroom.functions.sql import literal


def seeded_digest(row_id: str, seed: int | str) -> str:
    """Return the hex MD5 of ``<id>:<seed>``, usable as a pseudo-random sort key."""
    return f"md5(concat(string({row_id}), {literal(f':{seed}')}))"


def _digest_prefix_int(row_id: str, seed: int | str) -> str:
    return f"bigint(conv(left({seeded_digest(row_id, seed)}, 8), 16, 10))"


def seeded_fraction(row_id: str, seed: int | str) -> str:
    """Map the first 32 bits of the digest to a uniform value in [0, 1)."""
    return f"({_digest_prefix_int(row_id, seed)} / 4294967296D)"


def seeded_fold(row_id: str, seed: int | str, n_folds: int) -> str:
    """Map the first 32 bits of the digest to a fold index in [0, ``n_folds``)."""
    return f"int({_digest_prefix_int(row_id, seed)} % {n_folds})"
