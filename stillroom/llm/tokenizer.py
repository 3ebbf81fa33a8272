"""Encode text as token IDs using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from stillroom.llm.batches import WorkerSingleton, binary_array
from stillroom.llm.chunks import ChunkEncoder
from stillroom.sources import files

END_ID = 2


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: the local TOKENIZER_DIR)."""
    if directory is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "name the folder of the vocabulary files, or set TOKENIZER_DIR"
        )
    return f"{directory or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"


def ids_to_binary(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``ids`` at ``offsets`` and serialize each sequence as little-endian uint32 values."""
    return binary_array(ids.astype("<u4"), offsets).cast(pa.binary())


def _is_plain_byte_level_bpe(definition: dict) -> bool:
    """Return whether the tokenizer is a plain byte-level BPE, which allows chunked encoding."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or definition.get("normalizer"))
        and not any(model.get(name) for name in unsupported_options)
        and all(token["special"] for token in definition.get("added_tokens", []))
    )


def _build_text_encoder(
    definition: str, by_chunk: bool
) -> Callable[[pa.Array], pa.ListArray]:
    # Disable tokenizer parallelism by default because Spark already runs one worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True

    def encode(text: str) -> list[int]:
        return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    if not by_chunk:
        return lambda texts: pa.array(
            map(encode, texts.to_pylist()), pa.list_(pa.int32())
        )
    # Byte-level tokens use one character per byte, so string length equals byte length.
    tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    return ChunkEncoder(encode, [len(token or "") for token in tokens])


def load_text_encoder(definition: dict) -> Callable[[pa.Array], pa.ListArray]:
    """Build a text encoder from a parsed tokenizer file. The encoder adds no special tokens."""
    return _build_text_encoder(
        json.dumps(definition), _is_plain_byte_level_bpe(definition)
    )


@dataclass(frozen=True)
class DocumentTokenizer:
    """Tokenizes whole documents inside Spark tasks and appends ``end_id`` to each.

    No other special tokens are added. Special-token strings in the input are encoded as plain text.
    """

    n_ids: int
    end_id: int
    _encoder: WorkerSingleton[Callable[[pa.Array], pa.ListArray]]

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, end_id: int = END_ID
    ) -> DocumentTokenizer:
        """Read a tokenizer file and distribute it to the executors."""
        definition = files.read_json(spark, path)
        json_str = json.dumps(definition)
        n_ids = max(end_id, *Tokenizer.from_str(json_str).get_vocab().values()) + 1
        encoder = WorkerSingleton(
            spark, _build_text_encoder, json_str, _is_plain_byte_level_bpe(definition)
        )
        return cls(n_ids, end_id, encoder)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and the offsets that delimit each document."""
        encoded = self._encoder.get()(texts)
        offsets = encoded.offsets.to_numpy()
        ids = np.insert(encoded.values.to_numpy(), offsets[1:], self.end_id)
        return ids, offsets + np.arange(len(offsets))
