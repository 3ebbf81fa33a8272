"""Collocation mining: find frequent phrases whose parts rarely occur apart, at any split point."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stillroom.functions.sql import to_columns
from stillroom.llm.frequent_phrases import BLOCK_BYTES, count_frequent_phrases
from stillroom.operators.ordering import top_n_per_key

MIN_COUNT = 30
MAX_WORDS = 4
SUBSUMPTION_PERCENT = 80
MAX_PHRASES_PER_LANG = 2000

_N_SALTS = 128
_RANK_ORDER = "score DESC, a DESC, phrase"


def _wide_multiply(factor: int, count: str) -> str:
    """Build SQL that multiplies as a decimal to avoid 64-bit overflow."""
    return f"{factor} * cast({count} AS decimal(20))"


def _subphrase(start: str, n_words: str) -> str:
    return f"array_join(slice(words, {start}, {n_words}), ' ')"


def _min_split_scores(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Return each candidate's minimum ``score`` and that split's part counts, ``l`` and ``r``."""
    parts_expr = f"stack(2, true, {_subphrase('1', 'k')}, false, {_subphrase('k + 1', 'size(words)')})"
    parts = candidates.selectExpr(
        "*", "explode(sequence(1, size(words) - 1)) AS k"
    ).selectExpr("* EXCEPT (words)", f"{parts_expr} AS (is_first, part)")
    # Common words appear in many candidates, so look them up once per salt to avoid join skew.
    part_counts = counts.selectExpr("lang", "phrase AS part", "count")
    salted_counts = (
        parts.select("lang", "part", "salt")
        .distinct()
        .join(part_counts, ["lang", "part"])
    )
    count_exprs = (
        "max(if(is_first, count, NULL)) AS l",
        "max(if(is_first, NULL, count)) AS r",
    )
    score_expr = f"({_wide_multiply(2_000_000, 'a')}) DIV ({_wide_multiply(1, 'l')} + r) AS score"
    return (
        parts.join(salted_counts, ["lang", "part", "salt"])
        .repartition("lang", "phrase")
        .groupBy("lang", "phrase", "a", "salt", "k")
        .agg(*to_columns(*count_exprs))
        .groupBy("lang", "phrase", "a", "salt")
        .agg(*to_columns(f"min(struct({score_expr}, k, l, r)) AS cut"))
        .selectExpr("* EXCEPT (cut)", "cut.l", "cut.r", "cut.score")
    )


def rank_collocations(
    counts: DataFrame,
    per_lang: int = MAX_PHRASES_PER_LANG,
    subsumption_percent: int = SUBSUMPTION_PERCENT,
) -> DataFrame:
    """Rank the top collocations per language from materialized ``count_frequent_phrases`` output."""
    # Force a sort-merge join: the table grows with the corpus, however small it is on disk.
    counts = counts.hint("merge")
    candidates = counts.filter("contains(phrase, ' ')").selectExpr(
        "lang",
        "phrase",
        "count AS a",
        "split(phrase, ' ') AS words",
        f"pmod(xxhash64(phrase), {_N_SALTS}) AS salt",
    )
    # A phrase is never more frequent than its parts, so checking one-word extensions is enough.
    subphrases_expr = (
        f"array({_subphrase('1', 'size(words) - 1')}, {_subphrase('2', 'size(words)')})"
    )
    extensions = (
        candidates.filter("size(words) > 2")
        .selectExpr("lang", f"explode({subphrases_expr}) AS phrase", "a")
        .groupBy("lang", "phrase")
        .agg(*to_columns("max(a) AS longer"))
    )
    is_subsumed = (
        f"{_wide_multiply(100, 'longer')} >= {_wide_multiply(subsumption_percent, 'a')}"
    )
    scored = _min_split_scores(candidates, counts).join(
        extensions, ["lang", "phrase"], "left"
    )
    not_subsumed = scored.filter(f"({is_subsumed}) IS NOT TRUE")
    top_per_salt = top_n_per_key(
        not_subsumed, ["lang", "salt"], _RANK_ORDER, per_lang
    ).drop("place")
    word_totals = counts.filter("phrase = ''").selectExpr("lang", "count AS n")
    top_per_lang = top_n_per_key(top_per_salt, ["lang"], _RANK_ORDER, per_lang).join(
        word_totals, "lang"
    )
    return top_per_lang.selectExpr(
        "lang", "bigint(place) AS rank", "phrase", "a", "l", "r", "n", "score"
    )


def mine_collocations(
    docs: DataFrame,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    per_lang: int = MAX_PHRASES_PER_LANG,
    subsumption_percent: int = SUBSUMPTION_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find the top ``per_lang`` phrases of 2 to ``max_words`` words in ``text`` for each ``lang``.

    Returns ``lang``, ``rank``, ``phrase``, its count ``a``, the counts ``l`` and ``r`` of its two
    parts, the language's total word count ``n``, and ``score``: the Dice coefficient of the parts
    in integer millionths. The lowest-scoring split is used, with ties going to the leftmost. A
    phrase is excluded if a single longer frequent phrase accounts for at least
    ``subsumption_percent`` of its occurrences. Equal scores are ranked by count, then phrase bytes.

    Edge cases are handled as in ``count_frequent_phrases``. The result is empty if there are no
    frequent phrases.
    """
    counts = count_frequent_phrases(docs, min_count, max_words, block_bytes)
    return rank_collocations(counts, per_lang, subsumption_percent)
