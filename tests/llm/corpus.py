"""Small test corpora and shared helpers. All texts, addresses and numbers are synthetic."""

from __future__ import annotations

import os
import random
import re
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

_SYLLABLES = "ka lo mi ren tas vé ul or pen shi".split()
_FUNCTION_WORDS = "the of and to in is".split()


def generate_text(seed: int, n_words: int, words_per_line: int = 12) -> str:
    """Generate deterministic lines of synthetic words mixed with English function words."""
    rng = random.Random(seed)
    words = [
        (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
        )
        for _ in range(n_words)
    ]
    starts = range(0, n_words, words_per_line)
    return "\n".join(
        " ".join(words[i : i + words_per_line]).capitalize() + "." for i in starts
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "\n\n\n",
    "Word",
    "two Words",
    "ÀB ÀB àb AB ab",
    "a b  c　 d\x1ce \x85f\x00g",
    "ends with spaces   ",
    "  it's 12345, isn't it?\r\n\r\nWe'll see...  \n ",
    "日本語のテキスト 😀👩‍👩‍👧 é <|endoftext|>",
    "same line\nsame line\n \n \nother\nsame line",
    "la " * 400,
    "x" * 30_000,
    generate_text(1, 60),
    generate_text(1, 60),
    generate_text(2, 12_000),
]
VERY_LONG_TEXT = generate_text(5, 60_000)
EDGE_CASE_DOCS = [(3 * index - 7, text) for index, text in enumerate(EDGE_CASE_TEXTS)]
# Rows that violate the usual key constraints: null ids, duplicate rows, and one id with two texts.
NULL_AND_DUPLICATE_ID_DOCS = [
    (None, generate_text(3, 70)),
    (None, None),
    (900, "twice"),
    (900, "twice"),
]
NULL_AND_DUPLICATE_ID_DOCS += [
    (901, "zebra"),
    (901, "aardvark"),
    (2**63 - 1, "last"),
    (-(2**63), "first"),
]

_CONFLICTING_COLUMNS = (
    """fingerprint component_id salt score predicted kept n_words ids decoded spans root
    sections size shard position virtual_slot length offset piece sequence_id tokens words lines
    body counts leaves label held_out row_no bucket detections labels rule own found line spill
    groups radix""".split()
)


def table(docs: list[tuple]) -> pa.Table:
    """Convert (doc_id, text) pairs to an Arrow table."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    return pa.Table.from_pylist([dict(zip(schema.names, doc)) for doc in docs], schema)


def frame(spark: SparkSession, docs: list[tuple]) -> DataFrame:
    """Create a documents DataFrame whose extra columns collide with output and temporary columns."""
    return spark.createDataFrame(table(docs)).selectExpr(
        "*", *(f"'x' AS {x}" for x in _CONFLICTING_COLUMNS)
    )


def write_data_dir(
    data_dir: Path, docs: list[tuple], labels: dict[int, int] | None = None
) -> str:
    """Write the ``labels`` and ``documents`` tables, adding conflicting columns to ``documents``."""
    lengths = pa.array([text and len(text) or 0 for _, text in docs], pa.int64())
    documents = table(docs).append_column("n_chars", lengths)
    for name in ("lang", *_CONFLICTING_COLUMNS):
        documents = documents.append_column(name, pa.repeat("en", len(docs)))
    pq.write_table(documents, data_dir / "documents.parquet")
    labels = labels or {}
    schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    labels_table = pa.table([list(labels), list(labels.values())], schema=schema)
    pq.write_table(labels_table, data_dir / "labels.parquet")
    return str(data_dir)


def read_docs(data_dir: str) -> list[tuple]:
    """Read the documents in a data directory as (doc_id, text) pairs."""
    documents = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(documents["doc_id"].to_pylist(), documents["text"].to_pylist()))


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples in a deterministic, null-safe order."""
    return sort_rows(map(tuple, df.select(*columns).collect()))


def sort_rows(tuples) -> list[tuple]:
    """Sort tuples by ``repr``, matching the order returned by ``rows``."""
    return sorted(tuples, key=repr)


def words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters."""
    text = (
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        if lower
        else text or ""
    )
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def vocabulary_file(name: str) -> Path:
    """Return the path of a public tokenizer file in ``TOKENIZER_DIR``."""
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def _load_reference_tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(str(vocabulary_file(name)))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(text: str | None, name: str = "byte_bpe_50k.json") -> list[int]:
    """Encode the full text directly with the tokenizers library and append the EOS token id."""
    return [
        *_load_reference_tokenizer(name)
        .encode(text or "", add_special_tokens=False)
        .ids,
        2,
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return (
        df._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    )
