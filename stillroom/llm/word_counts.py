"""Compute exact token counts for a corpus and look them up for the tokens of other texts.

A text's tokens are its ASCII-lowercased words followed by an end-of-text token. The counts table
grows with the corpus and stays distributed. A size-bounded subset of frequent words is sent to the
tasks, so only rare words need a join. Join keys that are skewed in the other texts are salted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillroom.functions.sql import literal_list
from stillroom.llm.batches import iter_slices, split_words
from stillroom.llm.frames import TEXT_OR_EMPTY
from stillroom.sources.files import stage_as_parquet

# Words are never empty, so the empty string is a safe end-of-text sentinel.
END_WORD = ""
MAX_FREQUENT_BYTES = 8 << 20

_ENTRY_BYTES = 12
_WORDS_PER_MERGE = 1_000_000
# The fraction of lookups that makes a word a hot key, and the number of salts per hot key.
_HOT_SHARE, _N_SALTS = 0.002, 256


def tokenize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened words, without end-of-text tokens, and the offsets of each text."""
    return split_words(pc.ascii_lower(texts))


def _count_partition_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        groups = pa.concat_tables(tables).group_by("word", use_threads=False)
        return (
            groups.aggregate([("n", "sum")]).rename_columns({"n_sum": "n"}).to_batches()
        )

    partial_counts = []
    for texts in (
        batch["text"][rows] for batch in batches for rows in iter_slices(batch["text"])
    ):
        words, counts = tokenize_words(texts)[0].value_counts().flatten()
        partial_counts.append(pa.table({"word": words.cast(pa.string()), "n": counts}))
        partial_counts.append(pa.table({"word": [END_WORD], "n": [len(texts)]}))
        if sum(map(len, partial_counts)) > _WORDS_PER_MERGE:
            yield from merge_counts(partial_counts)
            partial_counts = []
    if partial_counts:
        yield from merge_counts(partial_counts)


@dataclass(frozen=True)
class WordCounts:
    """A ``table`` of (``word``, ``n``) counts, with totals and a local copy of the frequent words."""

    table: DataFrame
    n_tokens: int
    n_distinct: int
    frequent: pa.Table

    @classmethod
    def of_texts(
        cls, docs_df: DataFrame, max_frequent_bytes: int = MAX_FREQUENT_BYTES
    ) -> WordCounts:
        """Count the tokens in the ``text`` column, pre-aggregating each partition before the shuffle."""
        texts_df = docs_df.selectExpr(f"{TEXT_OR_EMPTY} AS text")
        partial_counts_df = texts_df.mapInArrow(
            _count_partition_words, "word string, n bigint"
        )
        counts_df = stage_as_parquet(
            partial_counts_df.groupBy("word").agg(F.sum("n").alias("n"))
        )
        return cls.of_table(counts_df, max_frequent_bytes)

    @classmethod
    def of_table(
        cls, counts_df: DataFrame, max_frequent_bytes: int = MAX_FREQUENT_BYTES
    ) -> WordCounts:
        """Compute the totals and collect the frequent words from an existing counts table.

        The histogram is safe to collect: N tokens yield fewer than sqrt(2N) distinct counts.
        """
        size_col = F.sum(F.octet_length("word") + _ENTRY_BYTES).alias("size")
        histogram = (
            counts_df.groupBy("n").agg(F.count("*").alias("words"), size_col).toArrow()
        )
        histogram = histogram.sort_by([("n", "descending")])
        counts, n_words, sizes = (
            histogram[name].to_numpy() for name in ("n", "words", "size")
        )
        count_threshold = counts[np.cumsum(sizes) > max_frequent_bytes].max(initial=0)
        frequent = counts_df.filter(F.col("n") > int(count_threshold)).toArrow()
        return cls(counts_df, int(counts @ n_words), int(n_words.sum()), frequent)

    def looked_up(self, occurrences_df: DataFrame) -> DataFrame:
        """Inner join (``row_no``, ``word``) rows to their count ``n``, salting hot keys."""
        hashes_df = occurrences_df.selectExpr("xxhash64(word) AS digest")
        [hot_hashes] = hashes_df.freqItems(["digest"], _HOT_SHARE).first()
        n_salts = (
            f"if(xxhash64(word) IN ({literal_list(hot_hashes or [0])}), {_N_SALTS}, 1)"
        )
        salted_words_df = occurrences_df.selectExpr(
            "*", f"int(pmod(xxhash64(row_no), {n_salts})) AS salt"
        )
        salted_counts_df = self.table.selectExpr(
            "*", f"explode(sequence(0, {n_salts} - 1)) AS salt"
        )
        # Force a sort-merge join: Spark underestimates the size of exploded rows and may broadcast them.
        return salted_words_df.hint("merge").join(salted_counts_df, ["word", "salt"])

    def commonest(self, n_words: int) -> pa.Table:
        """Return the end-of-text token, then the most frequent words, breaking ties by byte order."""
        ranked_df = self.table.orderBy(F.col("word") != END_WORD, F.desc("n"), "word")
        top_words = ranked_df.limit(n_words).toArrow()
        return (
            top_words
            if len(top_words)
            else pa.table({"word": [END_WORD], "n": [0]}, top_words.schema)
        )
