"""Streaming jobs for reviews. Text is processed before deduplication to avoid shuffling it."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stillroom.functions.sql import literal
from stillroom.models.base import score_students
from stillroom.models.catalog import ModelStore
from stillroom.operators.corpus import labelled
from stillroom.operators.ordering import summed
from stillroom.operators.vectorizer import Vectorizer
from stillroom.operators.vocabulary import document_frequencies, with_term_positions
from stillroom.options import DEFAULTS, Options
from stillroom.sources.files import checkpoint_df, output_dir
from stillroom.sources.stored import VersionedTable
from stillroom.sources.tables import read_stream
from stillroom.streaming.runner import for_each_batch, run_available_now


def stream_score_reviews(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: Options = DEFAULTS,
    model_dir: str | None = None,
) -> DataFrame:
    """Score incoming reviews with the saved decision trees, writing each score exactly once."""
    out_dir = output_dir(spark, out_dir)
    store = ModelStore.open(spark, model_dir or data_dir)
    stream_df = read_stream(
        spark, data_dir, "reviews", options.execution.files_per_batch
    )
    features_df = store.vectorizer.transform(
        stream_df.selectExpr("review_id", "posted_at", "text")
    )
    scored_df = score_students(features_df, store.trees("decision_tree"), "leaf_id")
    deduplicated_df = scored_df.dropDuplicates(["model_id", "review_id"])
    output_df = deduplicated_df.selectExpr("model_id", "* EXCEPT (model_id)")
    output_path = f"{out_dir}/scores"
    run_available_now(
        output_df.writeStream.format("parquet").option("path", output_path), out_dir
    )
    return spark.read.schema(output_df.schema).parquet(output_path)


def stream_idf_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: Options = DEFAULTS,
    model_dir: str | None = None,
) -> DataFrame:
    """Update the saved vocabulary's document frequencies and IDF to detect a stale vectorizer."""
    out_dir = output_dir(spark, out_dir)
    vectorizer = Vectorizer.load(spark, model_dir or data_dir)
    schema = "position int, doc_count bigint"
    sum_by_key = partial(summed, keys=["position"])
    counts_table = VersionedTable(spark, f"{out_dir}/doc_counts", schema, sum_by_key)
    stream_df = read_stream(
        spark, data_dir, "reviews", options.execution.files_per_batch
    )

    def append_counts(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch to commit deduplication state, even if its output is already stored.
        counts_table.append(checkpoint_df(document_frequencies(batch_df)), batch_id)

    train_df = with_term_positions(
        labelled(stream_df, "train").select("review_id", "text"), vectorizer
    )
    for_each_batch(train_df.dropDuplicates(["review_id"]), out_dir, append_counts)
    total_row = counts_table.read().filter("position = -1").first()
    n_reviews = literal(total_row.doc_count if total_row else 0)
    terms_df = vectorizer.lookup(spark).join(counts_table.read(), "position", "left")
    return terms_df.fillna({"doc_count": 0}).selectExpr(
        "feature_id",
        "term",
        f"{n_reviews} AS n_reviews",
        "doc_count",
        "idf AS saved_idf",
        f"ln((1 + {n_reviews}) / (1 + doc_count)) + 1 AS new_idf",
    )
