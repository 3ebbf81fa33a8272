"""Score whole documents with a GRU language model trained on the corpus.

The most frequent words form the vocabulary and each have a dedicated output unit. All other words
are hashed by spelling: the last two bytes select the class, the first three the unit within that
class, and the length and last five bytes a second input embedding. Rare and even unseen words
therefore get their own inputs and are predicted from context. Words that share a unit split its
probability by their add-one smoothed counts, with one pseudocount reserved for unseen words. Each
text is also scored with an add-one unigram model as a baseline.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass
from functools import partial
from math import log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stillroom.functions.sql import to_columns, literal
from stillroom.llm import gru_training
from stillroom.llm.batches import (
    WorkerSingleton,
    binary_array,
    byte_view,
    sliced_arrow_column,
    lengths_to_offsets,
    row_sums,
)
from stillroom.llm.frames import with_struct_fields
from stillroom.llm.gru import END, Network, NetworkShape
from stillroom.llm.gru_training import TOKEN_DTYPE, Schedule
from stillroom.llm.perfect_hash import splitmix64
from stillroom.llm.word_counts import MAX_FREQUENT_BYTES, WordCounts, tokenize_words
from stillroom.sources import files, stored

_ENCODED_SCHEMA = (
    "tokens binary, n_known bigint, logs double, rare_logs double, others array<string>"
)


def rare_tokens(words: pa.Array, shape: NetworkShape) -> np.ndarray:
    """Return hashed token ids for out-of-vocabulary words."""
    data, offsets = byte_view(words)
    first_idx = offsets[:-1]
    last_idx = offsets[1:] - 1

    def hash_to_bucket(
        n_buckets: int, positions: list[np.ndarray], key: np.ndarray | int = 0
    ) -> np.ndarray:
        for position in positions:
            key = key << 8 | data[position.clip(first_idx, last_idx)].astype(np.int64)
        return (splitmix64(key) % np.uint64(n_buckets)).astype(np.int64)

    class_ids = shape.n_classes + hash_to_bucket(
        shape.n_rare_classes, [last_idx - 1, last_idx]
    )
    unit_offsets = hash_to_bucket(shape.class_size, [first_idx + i for i in range(3)])
    embedding_ids = 1 + hash_to_bucket(
        shape.n_hashed, [last_idx - i for i in range(5)], last_idx - first_idx
    )
    return embedding_ids * shape.n_units + class_ids * shape.class_size + unit_offsets


@dataclass(frozen=True)
class _Encoder:
    """Encodes texts as token ids and looks up word counts in the worker's in-memory tables.

    ``logs`` is the sum of log10(count + 1) over a text's tokens, and ``rare_logs`` is the sum of
    each rare word's log10 probability within its unit. Words missing from the tables get a
    provisional count of 0 and are returned in ``others`` for a later lookup.
    """

    named: pa.Table
    frequent: pa.Table
    unit_totals: np.ndarray
    shape: NetworkShape

    def __call__(self, texts: pa.Array) -> pa.Array:
        words, offsets = tokenize_words(texts)
        lookup = pa.concat_tables([self.named, self.frequent])
        word_idx = (
            pc.index_in(words, value_set=lookup["word"])
            .fill_null(len(lookup))
            .to_numpy()
        )
        counts = np.append(lookup["n"].to_numpy(), 0)
        log_counts = np.log10(counts + 1.0)
        is_rare = word_idx >= len(self.named)
        is_missing = word_idx == len(lookup)
        tokens = word_idx.astype(TOKEN_DTYPE)
        tokens[is_rare] = rare_tokens(words.filter(is_rare), self.shape)
        log_probs = (
            log_counts[word_idx]
            - np.log10(self.unit_totals.clip(1))[tokens % self.shape.n_units]
        )
        tokens = np.insert(tokens, offsets[1:], END)
        n_missing = row_sums(is_missing, offsets)
        fields = {
            "tokens": binary_array(tokens, offsets + np.arange(len(offsets))).cast(
                pa.binary()
            ),
            "n_known": np.diff(offsets) - n_missing + (counts[END] > 0),
            "logs": row_sums(log_counts[word_idx], offsets) + log_counts[END],
            "rare_logs": row_sums(log_probs * is_rare, offsets),
            "others": pa.ListArray.from_arrays(
                lengths_to_offsets(n_missing), words.filter(is_missing)
            ),
        }
        return pa.record_batch(fields).to_struct_array()


class LanguageModel:
    """Word counts and a GRU network. Equivalent to an add-one unigram model until trained."""

    def __init__(self, counts: WordCounts, shape: NetworkShape = NetworkShape()):
        self.counts, self.shape = counts, shape
        self._named = counts.commonest(shape.n_named).combine_chunks()
        # Add-one smoothing: one pseudocount per distinct token, plus one for unknown words.
        self._total = counts.n_tokens + counts.n_distinct + 1
        self._unit_totals = self._smoothed_units()
        self.parameters = shape.initial(self._unit_totals / self._unit_totals.sum())

    def _smoothed_units(self) -> np.ndarray:
        shape, vocab = self.shape, self._named

        def to_unit_ids(words: pa.Array) -> pa.Array:
            ids = (
                pc.index_in(words, vocab["word"])
                .fill_null(-1)
                .to_numpy()
                .astype(np.int64)
            )
            ids[ids < 0] = rare_tokens(words.filter(ids < 0), shape) % shape.n_units
            return pa.array(ids)

        word_units = self.counts.table.withColumn(
            "unit", sliced_arrow_column(to_unit_ids, "bigint", "word")
        )
        unit_ids, unit_counts = (
            word_units.groupBy("unit").agg(F.expr("sum(n + 1)")).toArrow().columns
        )
        totals = (np.arange(shape.n_units) >= shape.n_named).astype(np.int64)
        totals[unit_ids.to_numpy()] += unit_counts.to_numpy()
        totals[END] = max(totals[END], 1)
        return totals

    @classmethod
    def fit_and_score(
        cls,
        docs: DataFrame,
        held_out: str = "false",
        shape: NetworkShape = NetworkShape(),
        schedule: Schedule = Schedule(),
        max_frequent_bytes: int = MAX_FREQUENT_BYTES,
    ) -> tuple[LanguageModel, DataFrame]:
        """Train on rows where the SQL predicate ``held_out`` is not true, then score all rows.

        Returns the model and the output of ``score`` with an extra ``held_out`` column. Texts are
        scanned twice, for counting and encoding, and never shuffled. Training rows are not
        deduplicated.
        """
        held_out = f"coalesce({held_out}, false)"
        model = cls(
            WordCounts.of_texts(docs.filter(f"NOT {held_out}"), max_frequent_bytes),
            shape,
        )
        encoded = model._encoded(
            docs.selectExpr("doc_id", f"{held_out} AS held_out", "text")
        )
        training = encoded.filter("NOT held_out")
        model.parameters = gru_training.train(
            training, shape, model.parameters, schedule
        )
        return model, model._scored(encoded, "doc_id", "held_out")

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

        ``base_score`` and ``score`` are log10 probabilities of the whole text under the unigram
        baseline and this model. Null or empty text is scored as just the end token. Duplicate rows
        and null ids are scored normally, and other columns are ignored. The hidden state is carried
        through the whole text, regardless of length.
        """
        return self._scored(self._encoded(docs.select("doc_id", "text")), "doc_id")

    def save(self, path: str) -> None:
        """Save the model as a new version under ``path``."""
        spark = self.counts.table.sparkSession
        with stored.new_version(spark, path) as version_dir:
            self.counts.table.write.parquet(f"{version_dir}/counts")
            files.write_json(spark, f"{version_dir}/shape.json", asdict(self.shape))
            files.write_bytes(
                spark, f"{version_dir}/parameters.f32", self.parameters.tobytes()
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load the latest model version under ``path``."""
        version_dir = stored.resolve(spark, path)
        counts = WordCounts.of_table(spark.read.parquet(f"{version_dir}/counts"))
        model = cls(
            counts, NetworkShape(**files.read_json(spark, f"{version_dir}/shape.json"))
        )
        content = files.read_bytes(spark, f"{version_dir}/parameters.f32")
        model.parameters = np.frombuffer(content, np.float32)
        return model

    def _encoded(self, docs: DataFrame) -> DataFrame:
        tables = (self._named, self.counts.frequent.combine_chunks())
        build_encoder = partial(_Encoder, shape=self.shape)
        encoder = WorkerSingleton(
            docs.sparkSession, build_encoder, *tables, self._unit_totals
        )
        encoded = with_struct_fields(
            docs,
            sliced_arrow_column(lambda texts: encoder.get()(texts), _ENCODED_SCHEMA),
        )
        with_row_ids = encoded.drop("text").withColumn(
            "row_no", F.monotonically_increasing_id()
        )
        return files.stage_as_parquet(with_row_ids)

    def _scored(self, encoded: DataFrame, *keys: str) -> DataFrame:
        network = WorkerSingleton(
            encoded.sparkSession, _build_network, asdict(self.shape), self.parameters
        )

        def log10_likelihoods(documents: pa.Array) -> pa.Array:
            data, offsets = byte_view(documents)
            tokens = data.view(TOKEN_DTYPE)
            offsets = offsets // TOKEN_DTYPE.itemsize
            return pa.array(network.get().log_likelihoods(tokens, offsets) / log(10))

        missing_words = encoded.selectExpr("row_no", "explode(others) AS word")
        agg_exprs = to_columns(
            "count(*) AS more_known", "sum(log10(n + 1)) AS more_logs"
        )
        corrections = (
            self.counts.looked_up(missing_words).groupBy("row_no").agg(*agg_exprs)
        )
        predictions = encoded.withColumns(
            {
                "network_score": sliced_arrow_column(
                    log10_likelihoods, "double", "tokens"
                ),
                "n_tokens": F.expr(f"length(tokens) DIV {TOKEN_DTYPE.itemsize}"),
            }
        )
        joined = predictions.join(corrections, "row_no", "left").fillna(
            0, ["more_known", "more_logs"]
        )
        return joined.selectExpr(
            *keys,
            "n_tokens",
            "n_known + more_known AS n_known",
            f"logs + more_logs - n_tokens * {literal(log10(self._total))} AS base_score",
            "network_score + rare_logs + more_logs AS score",
        )


def _build_network(sizes: dict[str, int], parameters: np.ndarray) -> Network:
    return Network(NetworkShape(**sizes), parameters)
