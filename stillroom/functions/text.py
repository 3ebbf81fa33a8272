"""SQL expressions for tokenisation and word n-grams."""

from __future__ import annotations

from collections.abc import Sequence

from stillroom.functions.sql import literal, literal_list

# A token is two or more consecutive Unicode letters, numbers or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def tokenize(
    text: str, stop_words: Sequence[str] | None = None, lowercase: bool = True
) -> str:
    """Split text into tokens and remove stop words. Null text yields an empty array."""
    text = f"coalesce({text}, '')"
    if lowercase:
        text = f"lower({text})"
    tokens = f"regexp_extract_all({text}, {literal(TOKEN_PATTERN)}, 0)"
    if not stop_words:
        return tokens
    return f"filter({tokens}, token -> token NOT IN ({literal_list(stop_words)}))"


def ngrams(tokens: str, min_n: int, max_n: int) -> str:
    """Build all space-separated n-grams of ``min_n`` to ``max_n`` tokens.

    ``tokens`` is evaluated for every n-gram, so it must be a column name, not a computed value.
    """
    return f"concat({', '.join(_runs(tokens, n) for n in range(min_n, max_n + 1))})"


def _runs(tokens: str, n: int) -> str:
    if n == 1:
        return tokens
    prefix = ", ".join(f"{tokens}[i + {offset}], ' '" for offset in range(n - 1))
    last_tokens = f"slice({tokens}, {n}, size({tokens}))"
    return f"transform({last_tokens}, (ending, i) -> concat({prefix}, ending))"
