"""Tests for subword encoding and teacher batch scoring on the encoded corpus."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, PythonException

from stillroom.operators.subwords import WordPieces
from stillroom.options import DEFAULTS
from stillroom.plans.features import encode_subwords
from stillroom.plans.inputs import JobInputs
from stillroom.plans.teacher import teacher_batch_score
from tests import brute_force
from tests.support import append_table_file, to_indexed_pandas

WORDPIECE_VOCAB = (
    "[UNK] [CLS] [SEP] [PAD] un unb ##able ##break a ##a cafe ! = 中".split()
)
TOKEN_IDS = {piece: 100 - 7 * i for i, piece in enumerate(WORDPIECE_VOCAB)}


def add_subword_reviews(data_dir, texts, first_id=0):
    if not (data_dir / "word_pieces.parquet").exists():
        weights = {"weight_0": 1.0, "weight_1": 0.5}
        append_table_file(
            data_dir,
            "word_pieces",
            [{"piece": x, "piece_id": TOKEN_IDS[x], **weights} for x in TOKEN_IDS],
        )
    rows = [{"review_id": i, "text": text} for i, text in enumerate(texts, first_id)]
    return append_table_file(data_dir, "reviews", rows)


# Synthetic texts covering Unicode edge cases.
@pytest.mark.parametrize(
    ("text", "pieces"),
    [
        ("Unable!", "un ##able !"),
        ("unbreakable", "[UNK]"),
        ("CAFÉ cafe\N{COMBINING ACUTE ACCENT}", "cafe cafe"),
        ("a\N{ZERO WIDTH SPACE}a\x85a\x00", "a ##a ##a"),
        ("a\N{NO-BREAK SPACE}a\ta\r\na\N{LINE SEPARATOR}a", "a a a a a"),
        ("a中文a", "a 中 [UNK] a"),
        ("a\N{NOT EQUAL TO}a", "a = a"),
        ("a" * 100, "a" + " ##a" * 99),
        ("a" * 101, "[UNK]"),
        ("[CLS]", "[UNK] [UNK] [UNK]"),
        (None, ""),
    ],
)
def test_wordpiece_tokenization(text, pieces):
    [actual] = (
        WordPieces(TOKEN_IDS).splitter()(pa.array([text], pa.string())).to_pylist()
    )
    assert actual == [TOKEN_IDS[piece] for piece in pieces.split()]


@pytest.mark.parametrize(
    ("encoding", "masks"),
    [
        ({"max_length": 4}, ["1100", "1111"]),
        ({"max_length": 4, "truncation": False}, ["1100", "11111"]),
        ({"padding": "longest"}, ["11000", "11111"]),
        ({"padding": "none"}, ["11", "11111"]),
    ],
)
def test_padding_and_truncation(spark, tmp_path, encoding, masks):
    data_dir = add_subword_reviews(tmp_path, [None, "a a ?"])
    options = DEFAULTS.override(encoding=encoding)
    actual = to_indexed_pandas(encode_subwords(spark, data_dir, options))
    assert ["".join(map(str, mask)) for mask in actual.attention_mask] == masks
    for ids, mask in zip(actual.input_ids, actual.attention_mask):
        assert ids[mask.sum() - 1] == TOKEN_IDS["[SEP]"] and set(ids[mask == 0]) <= {
            TOKEN_IDS["[PAD]"]
        }
    assert (list(actual.n_pieces), list(actual.n_unknown)) == ([0, 3], [0, 1])


def test_encoding_and_logits_match_reference_tokenizer(spark, small):
    pieces = pq.read_table(f"{small}/word_pieces.parquet")
    texts = brute_force.Corpus(small).reviews.text.fillna("")
    tokenizer = brute_force.subword_tokenizer(pieces)
    untruncated = [tokenizer.encode(text, add_special_tokens=False) for text in texts]
    tokenizer.enable_truncation(128)
    sequences = [tokenizer.encode(text).ids for text in texts]

    actual = to_indexed_pandas(encode_subwords(spark, small))
    pad_id = tokenizer.token_to_id("[PAD]")
    assert list(map(list, actual.input_ids)) == [
        x + [pad_id] * (128 - len(x)) for x in sequences
    ]
    assert list(actual.n_pieces) == [len(encoding) for encoding in untruncated]
    assert list(actual.n_unknown) == [
        encoding.tokens.count("[UNK]") for encoding in untruncated
    ]

    logits = to_indexed_pandas(teacher_batch_score(spark, small))
    weights = to_indexed_pandas(pieces, "piece_id")
    for label in "01":
        weight_by_id = weights[f"weight_{label}"].to_dict()
        expected = [sum(map(weight_by_id.get, sequence)) for sequence in sequences]
        np.testing.assert_allclose(logits[f"logit_{label}"], expected, atol=1e-12)


def test_rerun_scores_only_new_files_and_rejects_different_teacher(spark, tmp_path):
    options = DEFAULTS.override(execution={"files_per_batch": 1})
    output_dir = f"{tmp_path}/out"
    call_log = tmp_path / "asked"

    def token_count_teacher(ids, mask):
        with call_log.open("a") as log_file:
            log_file.writelines(f"{n} " for n in mask.sum(axis=1) if n > 20)
        return np.column_stack([np.zeros(len(ids)), mask.sum(axis=1)])

    teacher_batch_score(
        spark,
        add_subword_reviews(tmp_path, ["a " * 30, None]),
        output_dir,
        options,
        token_count_teacher,
    )
    data_dir = add_subword_reviews(tmp_path, [None, "a " * 40], first_id=1)
    actual = to_indexed_pandas(
        teacher_batch_score(spark, data_dir, output_dir, options, token_count_teacher)
    )
    assert list(actual.logit_1) == [32, 2, 42] and call_log.read_text() == "32 42 "
    assert JobInputs(spark, data_dir).taught_by(output_dir).margins().count() == 3
    with pytest.raises(ValueError, match="another teacher"):
        teacher_batch_score(spark, data_dir, output_dir, options)
    shorter_options = options.override(encoding={"max_length": 99})
    with pytest.raises(ValueError, match="another teacher"):
        teacher_batch_score(
            spark, data_dir, output_dir, shorter_options, token_count_teacher
        )


def test_rerun_rejects_single_weight_change(spark, tiny, tmp_path):
    pieces = pq.read_table(f"{tiny}/word_pieces.parquet")
    output_dir = f"{tmp_path}/out"
    data_dir = append_table_file(tmp_path, "reviews", [{"review_id": 1, "text": "a"}])
    pq.write_table(pieces, tmp_path / "word_pieces.parquet")
    teacher_batch_score(spark, data_dir, output_dir)
    perturbed_weights = pieces["weight_1"].to_numpy() + 1e-9 * (
        np.arange(len(pieces)) == 777
    )
    modified_pieces = pieces.drop_columns("weight_1").append_column(
        "weight_1", [perturbed_weights]
    )
    pq.write_table(modified_pieces, tmp_path / "word_pieces.parquet")
    with pytest.raises(ValueError, match="another teacher"):
        teacher_batch_score(spark, data_dir, output_dir)


def test_rejects_three_class_teacher(spark, tmp_path):
    with pytest.raises(PythonException, match="two logits each"):
        teacher_batch_score(
            spark,
            add_subword_reviews(tmp_path, ["a"]),
            teacher=lambda ids, _: ids[:, :3],
        )


def encode_protobuf_message(*fields):
    """Serialize (field number, value) pairs as protobuf. Values may be int, str or bytes."""

    def encode_varint(n):
        return (
            bytes([n]) if n < 128 else bytes([n % 128 + 128]) + encode_varint(n // 128)
        )

    def encode_field(field_number, value):
        if isinstance(value, int):
            return encode_varint(8 * field_number) + encode_varint(value)
        payload = value.encode() if isinstance(value, str) else value
        return (
            encode_varint(8 * field_number + 2) + encode_varint(len(payload)) + payload
        )

    return b"".join(encode_field(*pair) for pair in fields)


def build_summing_onnx_model():
    """Build a stub ONNX model whose two logits are the sums of the token IDs and attention mask."""

    def make_node(op_type, inputs, output, attribute):
        return 1, encode_protobuf_message(
            *((1, x) for x in inputs), (2, output), (4, op_type), (5, attribute)
        )

    def make_value_info(name):
        shape = encode_protobuf_message(
            (1, encode_protobuf_message((2, "rows"))),
            (1, encode_protobuf_message((2, f"{name}_width"))),
        )
        return encode_protobuf_message(
            (1, name),
            (
                2,
                encode_protobuf_message(
                    (1, encode_protobuf_message((1, 7), (2, shape)))
                ),
            ),
        )

    axes_attribute = encode_protobuf_message((1, "axes"), (8, 1), (20, 7))
    graph = encode_protobuf_message(
        make_node("ReduceSum", ["input_ids"], "first", axes_attribute),
        make_node("ReduceSum", ["attention_mask"], "second", axes_attribute),
        make_node(
            "Concat",
            ["first", "second"],
            "logits",
            encode_protobuf_message((1, "axis"), (3, 1), (20, 2)),
        ),
        (2, "sums"),
        (11, make_value_info("input_ids")),
        (11, make_value_info("attention_mask")),
        (12, make_value_info("logits")),
    )
    return encode_protobuf_message(
        (1, 7), (7, graph), (8, encode_protobuf_message((2, 11)))
    )


def test_scores_with_onnx_teacher(spark, tmp_path):
    pytest.importorskip("onnxruntime")
    data_dir = add_subword_reviews(tmp_path, [None, "a a"])
    model_path = tmp_path / "model.onnx"
    with pytest.raises(FileNotFoundError, match="no teacher"):
        teacher_batch_score(spark, data_dir, teacher=str(model_path))
    model_path.write_bytes(build_summing_onnx_model())
    actual = to_indexed_pandas(
        teacher_batch_score(spark, data_dir, teacher=str(model_path))
    )
    assert list(actual.logit_0) == list(
        to_indexed_pandas(encode_subwords(spark, data_dir)).input_ids.map(sum)
    )
    assert list(actual.logit_1) == [2, 4]


def test_scoring_without_a_teacher_fails(spark, awkward_dir):
    with pytest.raises(AnalysisException, match="word_pieces"):
        teacher_batch_score(spark, awkward_dir)
