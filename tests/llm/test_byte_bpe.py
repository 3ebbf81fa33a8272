"""Test the BPE transducer against tiktoken and naive merging, and decoding against ``bytes.decode``."""

import hashlib
import random
from itertools import pairwise

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from stillroom.llm import byte_bpe, queries, utf8
from stillroom.llm.bpe_transducer import Transducer, parse_ranks
from stillroom.llm.chunks import SPLIT_PATTERN, ChunkEncoder
from tests.llm import corpus

BYTES = [bytes([byte]) for byte in range(256)]
FRAGMENTS = [*" \n\t\r.,'sa1é  　\x1c\x85​€語😀", "'ll", "the", "  ", "…"]
edge_case_texts = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), max_size=8
)
utf8_like = st.lists(
    st.sampled_from(b"a\x80\x8f\x90\x9f\xa0\xbf\xc1\xc2\xe0\xe1\xed\xf0\xf4\xf5")
)


@pytest.fixture(scope="module")
def tokens():
    return parse_ranks(corpus.vocabulary_file(queries.RANKS_FILE).read_bytes())


@pytest.fixture(scope="module")
def library(tokens):
    ranks = {token: rank for rank, token in enumerate(tokens)}
    encoding = tiktoken.Encoding(
        "x", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def encoder(tokens):
    return byte_bpe.text_encoder(tokens)


def reference_bpe_merge(data, vocabulary):
    parts = [bytes([byte]) for byte in data]
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    while merges := [
        (ranks[a + b], k) for k, (a, b) in enumerate(pairwise(parts)) if a + b in ranks
    ]:
        rank, index = min(merges)
        parts[index : index + 2] = [vocabulary[rank]]
    return parts


@pytest.mark.parametrize("seed", range(12))
def test_transducer_matches_reference_on_random_two_letter_vocabularies(seed):
    rng, vocabulary = random.Random(seed), list(BYTES)
    while len(vocabulary) < 256 + 25:
        parts = reference_bpe_merge(bytes(rng.choices(b"ab", k=40)), vocabulary)
        vocabulary.append(b"".join(rng.choice(list(pairwise(parts)))))
    transducer = Transducer(vocabulary, max_arcs=[7, 10_000][seed % 2])
    for length in range(60):
        data, ids = bytes(rng.choices(b"ab", [seed + 1, 3], k=length)), []
        transducer.encode(data, ids)
        assert [vocabulary[token] for token in ids] == reference_bpe_merge(
            data, vocabulary
        )


def test_state_count_does_not_grow_with_input_length(tokens):
    transducer, state_counts = Transducer(tokens), []
    for length in (200, 20_000):
        transducer.encode(b"ha" * length, [])
        state_counts.append(len(transducer._states))
    assert state_counts[0] == state_counts[1]


@settings(max_examples=400, deadline=None, database=None)
@given(edge_case_texts)
def test_chunked_encoding_matches_tiktoken(encoder, library, texts):
    assert encoder(pa.array(texts, pa.string())).to_pylist() == list(
        map(library, texts)
    )


def test_small_cache_does_not_change_token_ids(tokens, library):
    encode = ChunkEncoder(library, list(map(len, tokens)), max_bytes=600)
    for text in (
        corpus.generate_text(1, 200),
        "y" * 5000,
        corpus.generate_text(2, 200),
        corpus.generate_text(1, 200),
    ):
        assert encode(pa.array([text])).to_pylist() == [library(text)]


def test_bpe_round_trip_matches_tiktoken_and_preserves_text(
    spark, library, tiny, tmp_path
):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    texts = [*corpus.EDGE_CASE_TEXTS, *(text for _, text in corpus.read_docs(tiny))]
    result_df = queries.bpe_round_trip(
        spark, corpus.write_data_dir(tmp_path, list(enumerate(texts)))
    )
    for row, text in zip(sorted(result_df.collect()), texts, strict=True):
        ids = library(text or "")
        assert row[1:] == (
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(text or ""),
        )


def test_encoding_and_decoding_as_separate_steps(spark, tokens):
    tokenizer = byte_bpe.ByteBpe(spark, tokens)
    docs_df = corpus.frame(spark, corpus.NULL_AND_DUPLICATE_ID_DOCS).coalesce(1)
    decoded_df = tokenizer.decode(tokenizer.encode(docs_df))
    expected = [
        (doc_id, text or "") for doc_id, text in corpus.NULL_AND_DUPLICATE_ID_DOCS
    ]
    assert corpus.rows(decoded_df, "doc_id", "decoded") == corpus.sort_rows(expected)

    a, lead, continuation = (tokens.index(byte) for byte in (b"a", b"\xc3", b"\xa9"))
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([a, None, lead],), ([continuation],)], "ids array<int>"
    )
    texts = [row.decoded for row in tokenizer.decode(ids_df.coalesce(1)).collect()]
    assert texts == ["", "", "a�", "�"]
    assert list(tokenizer.decode_stream([a, lead, continuation])) == ["a", "", "é"]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(utf8_like.map(lambda x: bytes(x[:3]) or b"b"), max_size=5), max_size=5
    )
)
def test_invalid_utf8_decoding_matches_python(documents):
    expected = [b"".join(pieces).decode(errors="replace") for pieces in documents]
    assert ["".join(utf8.decode_stream(pieces)) for pieces in documents] == expected
    vocabulary = sorted({b"b", *(piece for pieces in documents for piece in pieces)})
    ids = pa.array(
        [list(map(vocabulary.index, x)) for x in documents], pa.list_(pa.int32())
    )
    assert utf8.TokenDecoder(vocabulary)(ids).to_pylist() == expected


def test_rejects_invalid_vocabularies_and_token_ids():
    with pytest.raises(ValueError, match="256 bytes"):
        parse_ranks(b"YQ== 0\n")
    with pytest.raises(ValueError, match="no merge"):
        Transducer([*BYTES, b"abc"])
    with pytest.raises(ValueError, match="between 0 and 255"):
        utf8.TokenDecoder(BYTES)(pa.array([[256]]))
