"""Shuffle-free byte-level BPE encoding and decoding of a corpus using a rank file."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from stillroom.llm import utf8
from stillroom.llm.batches import WorkerSingleton, sliced_arrow_column
from stillroom.llm.bpe_transducer import Transducer, parse_ranks
from stillroom.llm.chunks import SPLIT_PATTERN, ChunkEncoder
from stillroom.llm.frames import with_struct_fields
from stillroom.sources import files


def text_encoder(tokens: Sequence[bytes]) -> ChunkEncoder:
    """Build a batch text encoder that runs each split-pattern match through the transducer."""
    transducer = Transducer(tokens)
    pre_tokenize = regex.compile(SPLIT_PATTERN).findall

    def encode(text: str) -> list[int]:
        ids: list[int] = []
        for piece in pre_tokenize(text):
            transducer.encode(piece.encode(), ids)
        return ids

    return ChunkEncoder(encode, [len(token) for token in tokens])


class ByteBpe:
    """Byte-level BPE tokeniser for DataFrames, with no special tokens.

    Rows are processed independently, including duplicates and rows with null ids. Null or empty
    text yields no tokens, and a null or empty id array decodes to an empty string. Output columns
    overwrite existing columns of the same name.
    """

    def __init__(self, spark: SparkSession, tokens: Sequence[bytes]):
        self.tokens = tokens
        self._encoder = WorkerSingleton(spark, text_encoder, tokens)
        self._decoder = WorkerSingleton(spark, utf8.TokenDecoder, tokens)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ByteBpe:
        """Load the vocabulary from a ``.tiktoken`` rank file."""
        return cls(spark, parse_ranks(files.read_bytes(spark, path)))

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenise ``text`` of any length into an ``ids`` column; empty for null or empty text."""
        encoder = self._encoder
        return docs.withColumn(
            "ids", sliced_arrow_column(lambda texts: encoder.get()(texts), "array<int>")
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode ``ids`` into a ``decoded`` column, replacing invalid UTF-8 with U+FFFD.

        Null elements are skipped. An out-of-vocabulary id raises an error.
        """
        decoder = self._decoder
        ids_expr = "coalesce(array_compact(ids), array())"
        return df.withColumn(
            "decoded",
            sliced_arrow_column(lambda x: decoder.get()(x), "string", ids_expr),
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and decode ``text`` in a single UDF pass, adding ``ids`` and ``decoded``."""
        encoder, decoder = self._encoder, self._decoder

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = encoder.get()(texts)
            return pa.StructArray.from_arrays(
                [ids, decoder.get()(ids)], ["ids", "decoded"]
            )

        return with_struct_fields(
            docs,
            sliced_arrow_column(encode_and_decode, "ids array<int>, decoded string"),
        )

    def decode_stream(self, ids: Iterable[int]) -> Iterator[str]:
        """Decode token ids incrementally, yielding the characters completed by each token."""
        return utf8.decode_stream(self.tokens[token_id] for token_id in ids)
