"""TF-IDF features: fitting a vocabulary, saving it, and applying it without a shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stillroom.functions.sql import to_columns, literal
from stillroom.functions.text import ngrams, tokenize
from stillroom.operators.term_buckets import bucket_statistics, bucket_totals
from stillroom.operators.term_index import TermIndex
from stillroom.operators.token_batches import (
    PLAIN_TEXT_PATTERN,
    BatchTokenizer,
    to_token_lists,
)
from stillroom.options import VectorizerOptions
from stillroom.sources import files
from stillroom.sources.stored import resolve
from stillroom.sources.tables import collect_bounded, read_table, table_path

# Up to this many documents, counting every term is cheaper than pruning the rare ones first.
MAX_DOCUMENTS_COUNTED_WHOLE = 20_000


def with_stop_words(
    spark: SparkSession, data_dir: str, options: VectorizerOptions
) -> VectorizerOptions:
    """Return options with stop words loaded from the ``stop_words`` table, unless already set."""
    if options.stop_words is not None:
        return options
    words = collect_bounded(
        read_table(spark, data_dir, "stop_words"), "stop words", 100_000
    )
    return replace(options, stop_words=tuple(sorted(words["word"].to_pylist())))


def with_tokens(docs_df: DataFrame, options: VectorizerOptions) -> DataFrame:
    """Replace ``text`` with ``tokens``, which take far less space than their n-grams."""
    tokens = tokenize("text", options.stop_words, options.lowercase)
    return docs_df.selectExpr("* EXCEPT (text)", f"{tokens} AS tokens")


def with_joined_tokens(docs_df: DataFrame, options: VectorizerOptions) -> DataFrame:
    """Replace ``text`` with space-delimited ``tokens``.

    Faster than ``with_tokens``, but adds a Python UDF to the plan.
    """
    tokenizer = BatchTokenizer(options)

    def tokenize_batch(texts: pa.Array) -> pa.Array:
        return tokenizer.joined(texts)

    pretokenized = (
        f"array_join({tokenize('text', options.stop_words, options.lowercase)}, ' ')"
    )
    texts = F.expr(
        f"if(text RLIKE {literal(PLAIN_TEXT_PATTERN)}, text, {pretokenized})"
    )
    return docs_df.withColumn(
        "tokens", F.arrow_udf(tokenize_batch, "string")(texts)
    ).drop("text")


def tokens_to_terms(tokens_df: DataFrame, options: VectorizerOptions) -> DataFrame:
    """Replace ``tokens`` (array or string) with ``terms``, an array of all term occurrences."""
    if isinstance(tokens_df.schema["tokens"].dataType, StringType):
        tokens_df = tokens_df.withColumn(
            "tokens", F.expr("array_remove(split(tokens, ' '), '')")
        )
    terms = ngrams("tokens", options.min_words, options.max_words)
    return tokens_df.selectExpr("* EXCEPT (tokens)", f"{terms} AS terms")


def with_terms(docs_df: DataFrame, options: VectorizerOptions) -> DataFrame:
    """Replace ``text`` with ``terms``."""
    return tokens_to_terms(with_tokens(docs_df, options), options)


def term_occurrences(docs_df: DataFrame, options: VectorizerOptions) -> DataFrame:
    """Return one row per document and ``term``, with its ``term_count``.

    A document without terms gets one row with nulls. Counts come from run-length encoding each
    document's sorted terms, so a task keeps no state between documents.
    """
    bounds = "filter(sequence(0, size(terms)), i -> NOT (get(terms, i) <=> get(terms, i - 1)))"
    run = "struct(terms[bounds[i]] AS term, bigint(stop - bounds[i]) AS term_count)"
    runs = f"transform(slice(bounds, 2, size(bounds)), (stop, i) -> {run})"
    # A plain inline makes Spark add a filter on the array, which would repeat the tokenization.
    return (
        with_terms(docs_df, options)
        .selectExpr("* EXCEPT (terms)", "sort_array(terms) AS terms")
        .selectExpr("*", f"{bounds} AS bounds")
        .selectExpr("* EXCEPT (terms, bounds)", f"inline_outer({runs})")
    )


def term_statistics(docs_df: DataFrame) -> DataFrame:
    """Compute each term's ``corpus_count`` and ``doc_count`` from documents with ``terms``.

    Sorting a document's terms identifies each first occurrence, so both counts need only one
    pre-aggregated shuffle. An empty sentinel term is added to every document to count documents.
    """
    return (
        docs_df.selectExpr("sort_array(array_append(terms, '')) AS terms")
        .selectExpr("terms", "posexplode_outer(terms) AS (i, term)")
        .selectExpr("term", "NOT (term <=> get(terms, i - 1)) AS is_first")
        .groupBy("term")
        .agg(*to_columns("count(*) AS corpus_count", "count_if(is_first) AS doc_count"))
    )


def _build_count_vectorizer(
    vocabulary: Sequence[str], terms: str, counts: str
) -> CountVectorizerModel:
    # CountVectorizerModel.from_vocabulary calls the JVM once per term, which takes seconds.
    # Terms never contain newlines, so pass them as a single newline-delimited string.
    jvm = SparkContext._jvm
    java_vocab = getattr(jvm, "org.apache.commons.lang3.StringUtils").split(
        "\n".join(vocabulary), "\n"
    )
    model = getattr(jvm, "org.apache.spark.ml.feature.CountVectorizerModel")(java_vocab)
    return CountVectorizerModel(model).setInputCol(terms).setOutputCol(counts)


def count_terms(docs_df: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Replace ``terms`` with ``term_counts``, a sparse vector in vocabulary order."""
    return (
        _build_count_vectorizer(vocabulary, "terms", "term_counts")
        .transform(docs_df)
        .drop("terms")
    )


@dataclass(frozen=True)
class Vectorizer:
    """A fitted vocabulary with its settings.

    ``vocabulary`` has ``feature_id``, ``term`` and ``idf``, sorted by term in code point order. A
    term's row number is its position in the feature vectors.
    """

    options: VectorizerOptions
    vocabulary: pa.Table

    @classmethod
    def fit(cls, docs_df: DataFrame, options: VectorizerOptions) -> Vectorizer:
        """Fit a vocabulary of the most frequent terms in deduplicated documents with ``text``."""
        tokens_df = files.stage_as_parquet(
            with_joined_tokens(docs_df.select("text"), options)
        )
        return cls.from_tokens(tokens_df, options)

    @classmethod
    def fit_and_weigh(
        cls, tokens_df: DataFrame, options: VectorizerOptions, condition: str = "true"
    ) -> tuple[Vectorizer, DataFrame]:
        """Fit on materialized ``tokens`` matching ``condition``, then vectorize all rows."""
        vectorizer = cls.from_tokens(tokens_df.filter(condition), options)
        return vectorizer, vectorizer.weigh_tokens(tokens_df)

    @classmethod
    def from_tokens(
        cls, tokens_df: DataFrame, options: VectorizerOptions
    ) -> Vectorizer:
        """Fit on materialized ``tokens``, pruning hash buckets whose total is below a threshold.

        The result is exact if its rarest term also meets the threshold. Otherwise, that term's
        count is a lower bound for every top term and becomes the threshold for one more pass.
        """
        if tokens_df.count() <= MAX_DOCUMENTS_COUNTED_WHOLE:
            terms_df = tokens_to_terms(tokens_df, options)
            return cls.from_statistics(term_statistics(terms_df), options)
        totals = bucket_totals(tokens_df, options)
        threshold = np.sort(totals)[-3 * options.max_features :][0]
        while True:
            stats_df = bucket_statistics(tokens_df, options, totals >= threshold)
            vectorizer = cls.from_statistics(stats_df, options)
            is_full = vectorizer.size == options.max_features
            min_count = (
                pc.min(vectorizer.vocabulary["corpus_count"]).as_py() if is_full else 1
            )
            if min_count >= threshold:
                return vectorizer
            threshold = min_count

    @classmethod
    def from_statistics(
        cls, stats_df: DataFrame, options: VectorizerOptions
    ) -> Vectorizer:
        """Fit on the top terms in ``term_statistics``, breaking ties by code point order."""
        ranked_df = stats_df.orderBy(*to_columns("term != ''", "-corpus_count", "term"))
        top = collect_bounded(
            ranked_df.limit(options.max_features + 1), "terms"
        ).sort_by("term")
        n_documents = top["doc_count"][0].as_py() if top.num_rows else 0
        vocabulary = top.slice(1)
        idf = np.log((1 + n_documents) / (1 + vocabulary["doc_count"].to_numpy())) + 1
        vocabulary = vocabulary.append_column(
            "feature_id", pa.array(np.arange(vocabulary.num_rows))
        )
        return cls(options, vocabulary.append_column("idf", pa.array(idf)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Vectorizer:
        """Load from a folder with ``saved_terms`` and ``stop_words`` tables."""
        folder = resolve(spark, path)
        if not files.exists(spark, table_path(folder, "saved_terms")):
            raise FileNotFoundError(f"no saved vectorizer in {path}")
        settings_path = f"{folder}/vectorizer.json"
        has_settings = files.exists(spark, settings_path)
        options = VectorizerOptions(
            **files.read_json(spark, settings_path) if has_settings else {}
        )
        terms = collect_bounded(read_table(spark, folder, "saved_terms"), "saved terms")
        return cls(with_stop_words(spark, folder, options), terms.sort_by("term"))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the vocabulary, stop words and settings to a folder."""
        settings = asdict(self.options)
        stop_words = pa.table(
            {"word": pa.array(settings.pop("stop_words") or (), pa.string())}
        )
        files.write_small_table(
            spark, table_path(folder, "saved_terms"), self.vocabulary
        )
        files.write_small_table(spark, table_path(folder, "stop_words"), stop_words)
        files.write_json(spark, f"{folder}/vectorizer.json", settings)

    @property
    def terms(self) -> list[str]:
        """The terms, ordered by vector position."""
        return self.vocabulary["term"].to_pylist()

    @property
    def feature_ids(self) -> np.ndarray:
        """The feature IDs, ordered by vector position."""
        return self.vocabulary["feature_id"].to_numpy()

    @property
    def size(self) -> int:
        """The number of features."""
        return self.vocabulary.num_rows

    def positions(self, feature_ids: pa.ChunkedArray) -> np.ndarray:
        """Return the vector position of each feature ID, or -1 if it is not in the vocabulary."""
        return (
            pc.index_in(feature_ids, self.vocabulary["feature_id"])
            .fill_null(-1)
            .to_numpy()
        )

    def lookup(self, spark: SparkSession) -> DataFrame:
        """Return the vocabulary with ``position`` as an in-memory, broadcastable DataFrame."""
        positions = pa.array(np.arange(self.size, dtype=np.int32))
        return spark.createDataFrame(
            self.vocabulary.append_column("position", positions)
        )

    def transform(self, docs_df: DataFrame) -> DataFrame:
        """Replace ``text`` with sparse, L2-normalized ``features``; all zeros if no terms match."""
        return self.weigh(with_terms(docs_df, self.options))

    def transform_batches(self, docs_df: DataFrame) -> DataFrame:
        """Vectorize like ``transform``, but faster, for plans that allow Python UDFs."""
        return self.weigh_tokens(with_joined_tokens(docs_df, self.options))

    def weigh_tokens(self, tokens_df: DataFrame) -> DataFrame:
        """Replace ``tokens`` with TF-IDF ``features``, one Arrow batch at a time."""
        if not self.size:
            return self.weigh(tokens_to_terms(tokens_df, self.options))
        index = TermIndex(self.terms, self.vocabulary["idf"].to_numpy(), self.options)

        def vectorize_batch(tokens: pa.Array) -> pa.Array:
            return index.vectors(to_token_lists(tokens))

        features = F.arrow_udf(vectorize_batch, VectorUDT())("tokens")
        return tokens_df.withColumn("features", features).drop("tokens")

    def weigh(self, docs_df: DataFrame) -> DataFrame:
        """Replace ``terms`` with TF-IDF ``features``."""
        intermediate_cols = ("terms", "term_counts", "raw_values")
        stages = self.weighing_stages(*intermediate_cols, "features")
        return PipelineModel(stages).transform(docs_df).drop(*intermediate_cols)

    def weighing_stages(
        self, terms: str, counts: str, raw: str, scaled: str
    ) -> list[Transformer]:
        """Build the Spark ML count, IDF and normalization stages for the given column names."""
        # Spark ML rejects an empty vocabulary, so use a placeholder term that never occurs.
        idf = Vectors.dense(self.vocabulary["idf"].to_numpy() if self.size else [1.0])
        return [
            _build_count_vectorizer(self.terms or [" "], terms, counts),
            ElementwiseProduct(scalingVec=idf, inputCol=counts, outputCol=raw),
            Normalizer(inputCol=raw, outputCol=scaled),
        ]

    def long_form(self, docs_df: DataFrame) -> DataFrame:
        """Return one row per document and matching vocabulary term, with its ``tfidf``.

        A document with no matches keeps one row, with an empty term and the value 0.
        """
        entries_df = (
            self.transform(docs_df)
            .withColumn("features", F.unwrap_udt("features"))
            .selectExpr(
                "* EXCEPT (features)",
                "inline_outer(arrays_zip(features.indices, features.values)) AS (position, tfidf)",
            )
        )
        joined_df = entries_df.join(
            F.broadcast(self.lookup(docs_df.sparkSession)), "position", "left"
        )
        return joined_df.fillna({"term": "", "tfidf": 0.0})
