"""Bin-pack documents into training sequences, splitting only those that exceed the capacity.

Token ids are stored as little-endian unsigned 32-bit integers in the binary column ``ids``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillroom.llm import best_fit
from stillroom.llm.batches import sliced_arrow_column, lengths_to_offsets
from stillroom.llm.frames import temp_column_name
from stillroom.llm.tokenizer import DocumentTokenizer, ids_to_binary
from stillroom.sources.files import stage_as_parquet

CAPACITY = 1024

_PIECES_TYPE = "array<struct<piece: int, start: bigint, length: bigint, ids: binary>>"


def cut(
    docs: DataFrame, tokenizer: DocumentTokenizer, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenise documents into rows of ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Every piece of a document except the first has exactly ``capacity`` tokens. Null or empty text
    yields one piece containing the end token id. All rows are processed, including duplicates and
    rows with null ids; other columns are ignored.
    """

    def split_into_pieces(texts: pa.Array) -> pa.Array:
        ids, offsets = tokenizer(texts)
        n_pieces = -(-np.diff(offsets) // capacity)
        piece_offsets = lengths_to_offsets(n_pieces)
        doc_idx = np.repeat(np.arange(len(texts)), n_pieces)
        piece_idx = np.arange(piece_offsets[-1]) - piece_offsets[doc_idx]
        bounds = np.append(
            0, offsets[doc_idx + 1] - (n_pieces[doc_idx] - 1 - piece_idx) * capacity
        )
        fields = {
            "piece": piece_idx.astype(np.int32),
            "start": bounds[:-1] - offsets[doc_idx],
            "length": np.diff(bounds),
            "ids": ids_to_binary(ids, bounds),
        }
        return pa.ListArray.from_arrays(
            piece_offsets, pa.record_batch(fields).to_struct_array()
        )

    return docs.select(
        "doc_id", F.inline_outer(sliced_arrow_column(split_into_pieces, _PIECES_TYPE))
    )


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Bin-pack rows by ``length``, adding or replacing ``sequence_id`` and ``offset``.

    Each row is placed separately, including duplicates; ties on length are broken by row order.
    The other columns are staged while the lengths are packed, so they are shuffled only once.
    """
    id_col = temp_column_name()
    indexed = pieces.drop("sequence_id", "offset")
    indexed = stage_as_parquet(
        indexed.withColumn(id_col, F.monotonically_increasing_id())
    )
    placements = best_fit.place(
        indexed.select(F.col(id_col).alias("item_id"), "length"), capacity
    )
    return indexed.join(placements.withColumnRenamed("item_id", id_col), id_col).drop(
        id_col
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` and per-piece ``doc_ids`` and ``offsets``.

    Null and duplicate document ids are preserved, and other columns are ignored. Sequence length is
    bounded by the capacity regardless of document length. Empty input yields no sequences.
    """
    members = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "members"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(members)
        .selectExpr(
            "sequence_id",
            "aggregate(members.ids, binary(''), (whole, ids) -> concat(whole, ids)) AS ids",
            "members.doc_id AS doc_ids",
            "members.offset AS offsets",
        )
    )
