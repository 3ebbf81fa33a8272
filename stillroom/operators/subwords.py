"""WordPiece tokenization and batch inference for the teacher model.

Spark SQL has neither Unicode decomposition nor longest-match lookup, so tokenization runs on Arrow
batches. Arrow splits the texts, each distinct word is tokenized once, and ids are gathered in bulk.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from stillroom.functions.sql import to_columns, literal
from stillroom.options import EncodingOptions
from stillroom.sources.files import checkpoint_df

# Maps piece ids and attention masks, both of shape (batch, sequence), to two logits per text.
BatchTeacher = Callable[[np.ndarray, np.ndarray], np.ndarray]

SPECIAL_PIECES = ("[PAD]", "[UNK]", "[CLS]", "[SEP]")
MAX_WORD_LENGTH = 100
# Tokenization uses about 15x the memory of the text, so batches are split into chunks of this size.
TEXT_BYTES_AT_ONCE = 2**21
# Maximum entries in each of the two generations of a task's tokenization cache.
MAX_REMEMBERED = 60_000

# Characters treated as separate words: punctuation, ASCII symbols and the CJK ideograph blocks.
_STANDALONE_CHARS = (
    r"\p{P}$+<=>^`|~"
    r"\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff"
    r"\U00020000-\U0002fa1f\U00030000-\U000323af"
)
_WORD_PATTERN = rf"[{_STANDALONE_CHARS}]|[^{_STANDALONE_CHARS}\p{{Z}}\t\n\r]+"
_CONTROL_CHAR_PATTERN = r"(?![\t\n\r])[\p{Cc}\p{Cf}]"


class _PieceCache(dict):
    """Two-generation cache of piece ids by text. Stores only short texts and evicts unused ones."""

    def __init__(self, tokenize: Callable[[str], tuple[int, ...]]) -> None:
        self._work_out, self._older = tokenize, {}

    def __missing__(self, text: str) -> tuple[int, ...]:
        pieces = self._older.pop(text, None) or self._work_out(text)
        if len(self) >= MAX_REMEMBERED:
            self._older = dict(self)
            self.clear()
        if len(text) <= 40:
            self[text] = pieces
        return pieces


@dataclass(frozen=True)
class WordPieces:
    """A subword vocabulary that maps pieces to ids. Continuation pieces are prefixed with '##'."""

    ids: dict[str, int]

    @classmethod
    def from_table(cls, table: pa.Table) -> WordPieces:
        """Build a vocabulary from a table with ``piece`` and ``piece_id`` columns."""
        ids = dict(zip(table["piece"].to_pylist(), table["piece_id"].to_pylist()))
        if missing := [piece for piece in SPECIAL_PIECES if piece not in ids]:
            raise ValueError(f"the sub-word vocabulary lacks {', '.join(missing)}")
        return cls(ids)

    def table(self) -> pa.Table:
        """Return the vocabulary as an Arrow table that ``from_table`` can read."""
        return pa.table({"piece_id": list(self.ids.values()), "piece": list(self.ids)})

    def cut(self, word: str) -> tuple[int, ...]:
        """Tokenize a word by greedy longest-prefix matching, falling back to a single [UNK]."""
        pieces, start = [], 0
        while start < len(word) <= MAX_WORD_LENGTH:
            prefix = "##" if start else ""
            ends = range(len(word), start, -1)
            end = next(
                (end for end in ends if prefix + word[start:end] in self.ids), None
            )
            if end is None:
                break
            pieces.append(self.ids[prefix + word[start:end]])
            start = end
        return tuple(pieces) if start == len(word) else (self.ids["[UNK]"],)

    def splitter(self) -> Callable[[pa.Array], pa.ListArray]:
        """Return a caching tokenizer that maps texts to piece ids. Create it once per task."""
        word_re, control_re, accent_re = map(
            regex.compile, (_WORD_PATTERN, _CONTROL_CHAR_PATTERN, r"\p{Mn}")
        )
        tokenize_word_cached = _PieceCache(self.cut).__getitem__

        def tokenize_segment(segment: str) -> tuple[int, ...]:
            normalized = (
                segment if segment.isprintable() else control_re.sub("", segment)
            ).lower()
            if not normalized.isascii():
                normalized = accent_re.sub("", unicodedata.normalize("NFD", normalized))
            return tuple(
                chain.from_iterable(
                    map(tokenize_word_cached, word_re.findall(normalized))
                )
            )

        tokenize_segment_cached = _PieceCache(tokenize_segment).__getitem__

        def tokenize(texts: pa.Array) -> pa.ListArray:
            segments = pc.split_pattern(texts.fill_null(""), " ")
            encoded = segments.values.dictionary_encode()
            piece_lookup = pa.array(
                map(tokenize_segment_cached, encoded.dictionary.to_pylist()),
                pa.list_(pa.int64()),
            )
            pieces = piece_lookup.take(encoded.indices)
            return pa.ListArray.from_arrays(
                pieces.offsets.take(segments.offsets), pieces.values
            )

        return tokenize

    def framed(self, pieces: pa.ListArray, options: EncodingOptions) -> pa.ListArray:
        """Wrap each sequence in [CLS] and [SEP], truncating it first if truncation is enabled."""
        ids = pieces.values.to_numpy()
        offsets = pieces.offsets.to_numpy()
        if options.truncation:
            lengths = np.diff(offsets)
            limit = options.max_length - 2
            ids = ids[np.arange(len(ids)) - np.repeat(offsets[:-1], lengths) < limit]
            offsets = np.append(0, np.cumsum(lengths.clip(max=limit)))
        special_ids = np.tile([self.ids["[CLS]"], self.ids["[SEP]"]], len(pieces))
        ids = np.insert(ids, np.repeat(offsets, 2)[1:-1], special_ids)
        return pa.ListArray.from_arrays(offsets + 2 * np.arange(len(offsets)), ids)

    def padded(
        self, sequences: pa.ListArray, min_length: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and attention masks, padded to the longest sequence and at least ``min_length``."""
        lengths = sequences.value_lengths().to_numpy()
        mask = np.arange(max(min_length, lengths.max())) < lengths[:, None]
        ids = np.full(mask.shape, self.ids["[PAD]"], np.int64)
        ids[mask] = sequences.flatten()
        return ids, mask.astype(np.int32)


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
    chunk_ids = (np.cumsum(sizes) - sizes) // TEXT_BYTES_AT_ONCE
    bounds = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), batch.num_rows]
    return (batch.slice(start, stop - start) for start, stop in pairwise(bounds))


def _map_pieces(
    documents: DataFrame,
    vocabulary: WordPieces,
    derive_columns: Callable[[pa.ListArray], list[pa.Array]],
    derived_schema: str,
) -> DataFrame:
    """Tokenize ``text`` and replace it with the output of ``derive_columns``, typed by ``derived_schema``."""
    schema = StructType(
        [*documents.drop("text").schema, *StructType.fromDDL(derived_schema)]
    )
    names = schema.fieldNames()

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize = vocabulary.splitter()
        for batch in chain.from_iterable(map(_split_batch, batches)):
            derived = derive_columns(tokenize(batch["text"]))
            yield pa.record_batch(
                [*batch.drop_columns("text").columns, *derived], names=names
            )

    return documents.mapInArrow(process_batches, schema)


def encode(
    documents: DataFrame, vocabulary: WordPieces, options: EncodingOptions
) -> DataFrame:
    """Replace ``text`` with ``input_ids`` and ``attention_mask``.

    ``n_pieces`` and ``n_unknown`` are counted before truncation; ``n_positions`` is the unpadded length.
    'longest' padding uses the longest sequence of all documents, so results don't depend on batching.
    """
    unk_id = vocabulary.ids["[UNK]"]

    def build_sequence_columns(pieces: pa.ListArray) -> list[pa.Array]:
        unk_row_idx = pieces.value_parent_indices().filter(
            pc.equal(pieces.values, unk_id)
        )
        n_unknown = pa.array(
            np.bincount(unk_row_idx, minlength=len(pieces)), pa.int32()
        )
        return [vocabulary.framed(pieces, options), pieces.value_lengths(), n_unknown]

    derived_schema = "piece_ids array<bigint>, n_pieces int, n_unknown int"
    encoded = _map_pieces(documents, vocabulary, build_sequence_columns, derived_schema)
    padded_length = options.max_length if options.padding == "max_length" else 0
    if options.padding == "longest":
        encoded = checkpoint_df(encoded)
        padded_length = encoded.agg(*to_columns("max(size(piece_ids))")).first()[0] or 0
    pad_id = literal(vocabulary.ids["[PAD]"])
    n_padding = f"{padded_length} - size(piece_ids)"
    return encoded.selectExpr(
        "* EXCEPT (piece_ids)",
        f"concat(piece_ids, array_repeat({pad_id}, {n_padding})) AS input_ids",
        f"concat(array_repeat(1, size(piece_ids)), array_repeat(0, {n_padding})) AS attention_mask",
        "size(piece_ids) AS n_positions",
    )


def score_batches(
    documents: DataFrame,
    vocabulary: WordPieces,
    teacher: BatchTeacher,
    options: EncodingOptions,
    batch_size: int,
) -> DataFrame:
    """Replace ``text`` with ``logit_0`` and ``logit_1``, scoring up to ``batch_size`` texts at a time.

    The job fails unless the teacher returns exactly two logits per text.
    """
    min_length = options.max_length if options.padding == "max_length" else 0

    def predict_batch(sequences: pa.ListArray) -> np.ndarray:
        ids, mask = vocabulary.padded(sequences, min_length)
        logits = np.asarray(teacher(ids, mask), np.float64)
        if logits.shape != (len(ids), 2):
            raise ValueError(
                f"{len(ids)} texts need two logits each, not {logits.shape}"
            )
        return logits

    def compute_logits(pieces: pa.ListArray) -> list[pa.Array]:
        sequences = vocabulary.framed(pieces, options)
        batches = (
            sequences.slice(start, batch_size)
            for start in range(0, len(sequences), batch_size)
        )
        return [
            pa.array(column)
            for column in np.vstack(list(map(predict_batch, batches))).T
        ]

    return _map_pieces(
        documents, vocabulary, compute_logits, "logit_0 double, logit_1 double"
    )


def build_piece_weight_teacher(word_pieces: pa.Table) -> BatchTeacher:
    """Build a teacher whose logits are the sums of ``weight_0`` and ``weight_1`` over unmasked pieces."""
    sorted_pieces = word_pieces.sort_by("piece_id")
    if sorted_pieces["weight_0"].null_count or sorted_pieces["weight_1"].null_count:
        raise ValueError("no teacher was given, and the word pieces have no weights")
    piece_ids = sorted_pieces["piece_id"].to_numpy()
    weights = np.column_stack(
        [sorted_pieces["weight_0"].to_numpy(), sorted_pieces["weight_1"].to_numpy()]
    )
    return lambda ids, mask: np.einsum(
        "tpc,tp->tc", weights[np.searchsorted(piece_ids, ids)], mask
    )
