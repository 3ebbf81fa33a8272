"""Transform raw documents into packed training data.

Each stage consumes the output of the previous stage. Outputs are written to Parquet and read back
to truncate lineage, so an executor failure only recomputes the current stage. Every stage except
the last preserves its input columns, and all stages accept an empty table. Additional columns may
have any name, and texts are never truncated.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stillroom.llm import packing, personal_data, quality_rules, queries, simhash
from stillroom.session import build_session
from stillroom.sources import files, stored
from stillroom.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule. Null and empty texts fail the minimum length."""
    return quality_rules.keep_passing(docs)


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by the quality classifier; null text is scored as empty text.

    Trains on the raw corpus because the rules have removed most negative examples from ``docs``.
    """
    return queries.fit_corpus_classifier(spark, sf_dir).keep_passing(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest id in each cluster (nulls last)."""
    return simhash.deduplicate(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with tags and recompute ``n_chars``. Keeps all rows; null text becomes empty."""
    return personal_data.redact(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents into chunks, each with its token ids and position in a training sequence.

    Null or empty text yields only the end-of-text token; long text yields multiple chunks.
    Duplicate rows and null ids are packed normally. Other input columns are dropped.
    """
    packed = packing.pack(packing.cut(docs, queries.load_corpus_tokenizer(spark)))
    return packed.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each output under the stage's name."""
    base_dir = files.output_dir(spark, out_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored.store(stage(spark, docs, sf_dir), f"{base_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder of the documents and labels tables"
    )
    parser.add_argument(
        "--out", required=True, help="folder for the result of each stage"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.out)
