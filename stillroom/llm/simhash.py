"""Near-duplicate detection using SimHash fingerprints, anchor edges and connected components.

Fingerprints are computed map-side, so clustering shuffles fingerprints rather than text. Identical
fingerprints are deduplicated before comparison, and the join back to documents is salted, so
duplicate groups of any size are handled without skew.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stillroom.llm import anchors, components
from stillroom.llm.batches import sliced_arrow_column
from stillroom.llm.frames import TEXT_OR_EMPTY, temp_column_name
from stillroom.sources.files import stage_as_parquet

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return a signed 64-bit SimHash: the bits set in more than half of the XXH64 shingle hashes.

    Words are split on ASCII whitespace and only A-Z are lowercased. Every occurrence of a shingle
    counts. A text with too few words forms a single shingle, and one with no words hashes to 0.
    """
    words = text.lower().split()
    shifted_words = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return an expression that computes the SimHash of the ``text`` column."""

    def hash_texts(texts: pa.Array) -> pa.Array:
        encoded_texts = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [simhash(text, shingle_words) for text in encoded_texts], pa.int64()
        )

    return sliced_arrow_column(hash_texts, "bigint")


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Cluster rows by ``fingerprint``, adding each cluster's min ``doc_id`` as ``component_id``."""
    docs = components.add_salt(
        stage_as_parquet(fingerprints.select("doc_id", "fingerprint")), "doc_id"
    )
    min_ids = docs.groupBy("fingerprint", "salt").agg(F.min("doc_id").alias("first_id"))
    edges = anchors.build_spanning_edges(
        docs.select("fingerprint").distinct(), max_distance
    )
    roots = components.roots(edges, docs.count()).withColumnRenamed(
        "node", "fingerprint"
    )
    with_root = min_ids.join(roots, "fingerprint", "left")
    with_root = with_root.withColumn("root", F.coalesce("root", "fingerprint"))
    labels = with_root.join(
        components.min_per_key(with_root, "root", "first_id"), ["root", "salt"]
    )
    labeled_docs = docs.join(labels, ["fingerprint", "salt"])
    return labeled_docs.selectExpr("doc_id", "fingerprint", "least AS component_id")


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return only ``doc_id``, ``fingerprint`` and ``component_id`` for every input row.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``, and
    each connected component is labeled with its minimum id. Null and empty texts have fingerprint 0
    and are matched like any other. Duplicate rows are retained. Rows with a null id are clustered
    too, but never supply the label. All shingles are used, regardless of text length.
    """
    fingerprints = docs.select(
        "doc_id", fingerprint(shingle_words).alias("fingerprint")
    )
    return cluster_fingerprints(fingerprints, max_distance)


def deduplicate(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate component, with its columns unchanged.

    The row with the lowest id is kept. Null ids sort last, and ties are broken by the lowest MD5 of
    the text. Ids need not be unique: rows are keyed by id and text, so unrelated texts that share
    an id are all retained, and exact duplicates are reduced to one row.
    """
    key_col = temp_column_name()
    key_expr = f"struct(doc_id IS NULL AS unnamed, doc_id, unhex(md5({TEXT_OR_EMPTY})) AS digest)"
    keyed_docs = docs.withColumn(key_col, F.expr(key_expr))
    fingerprints = keyed_docs.select(
        F.col(key_col).alias("doc_id"), fingerprint(shingle_words).alias("fingerprint")
    )
    canonical = cluster_fingerprints(fingerprints, max_distance).filter(
        "doc_id = component_id"
    )
    # Staged keys are read back with nullable fields. Cast now to avoid an extra shuffle in the join.
    keyed_docs = keyed_docs.withColumn(
        key_col, F.col(key_col).cast(canonical.schema["doc_id"].dataType)
    )
    # Duplicates are dropped map-side, ahead of the single shuffle that the join already requires.
    deduped = keyed_docs.dropDuplicates([key_col]).join(
        canonical.selectExpr(f"doc_id AS {key_col}"), key_col, "semi"
    )
    return deduped.drop(key_col)
