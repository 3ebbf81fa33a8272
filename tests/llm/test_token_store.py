"""Test token store scans and key lookups against the tokenizers library."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark import TaskContext

from stillroom.llm import queries
from stillroom.llm.perfect_hash import PerfectHash
from stillroom.llm.token_store import TokenStore
from stillroom.llm.tokenizer import DocumentTokenizer
from tests.llm import corpus
from tests.support import local


@pytest.fixture(scope="module")
def tokenizer(spark):
    return queries.load_corpus_tokenizer(spark)


def sort_in_storage_order(docs):
    def sort_key(doc):
        digest = int.from_bytes(
            xxhash.xxh64_digest((doc[1] or "").encode(), 42), signed=True
        )
        return doc[0] is not None, doc[0], digest

    return sorted(docs, key=sort_key)


@pytest.mark.parametrize("n_keys", [0, 1, 2, 63, 20_000])
def test_hash_is_minimal_and_perfect(n_keys):
    keys = np.arange(n_keys) * 2**40 - 2**62
    encoded = PerfectHash.build(keys).to_bytes()
    assert sorted(PerfectHash.from_bytes(encoded)(keys)) == list(range(n_keys))
    assert 8 * len(encoded) < 3.6 * n_keys + 1500
    assert PerfectHash.build(keys[::-1]).to_bytes() == encoded


def test_documents_are_stored_at_expected_offsets(spark, tiny, tmp_path):
    docs = [
        *corpus.EDGE_CASE_DOCS,
        *((5000 - doc_id, text) for doc_id, text in corpus.read_docs(tiny)),
    ]
    docs += [*corpus.NULL_AND_DUPLICATE_ID_DOCS, (800, corpus.VERY_LONG_TEXT)]
    input_dir = corpus.write_data_dir(tmp_path, docs)
    result_df = queries.stored_token_ids(spark, input_dir, str(tmp_path / "out dir"))
    expected, token_stream = [], []
    for doc_id, text in sort_in_storage_order(docs):
        ids = corpus.reference_token_ids(text)
        expected.append(
            (doc_id, len(token_stream), len(ids), zlib.crc32(np.array(ids, "<u4")))
        )
        token_stream += ids
    assert corpus.rows(result_df, "*") == corpus.sort_rows(expected)
    shards = sorted(tmp_path.glob("out dir/tokens/*/shards/*"))
    assert len(shards) > 1
    assert (
        np.concatenate([np.fromfile(shard, "<u2") for shard in shards]).tolist()
        == token_stream
    )


def test_key_lookup_with_null_and_duplicate_ids_and_many_buckets(
    spark, tokenizer, tmp_path
):
    docs = sort_in_storage_order(
        [*corpus.NULL_AND_DUPLICATE_ID_DOCS, *[(5, "copy")] * 400]
    )
    docs_df = corpus.frame(spark, docs).repartition(4)
    TokenStore.write(docs_df, str(tmp_path), tokenizer, n_shards=2, keys_per_index=40)
    store = TokenStore.open(spark, str(tmp_path))
    assert store.empty_buckets and min(np.diff(store.shard_starts)) > 150
    for key in {doc_id for doc_id, _ in docs} - {None}:
        expected_tokens = [
            token
            for k, text in docs
            if k == key
            for token in corpus.reference_token_ids(text)
        ]
        assert store.get(key).tolist() == expected_tokens
    assert all(store.get(doc_id) is None for doc_id in range(1000, 3000))

    keys_df = spark.range(-500, 901).selectExpr(
        "explode(array(id, id, NULL)) AS doc_id"
    )
    payloads = [
        (k, np.array(corpus.reference_token_ids(text), "<u4").tobytes())
        for k, text in docs
    ]
    expected = [payload for payload in payloads if payload[0] in (5, 900)]
    assert corpus.rows(store.fetch(keys_df), "doc_id", "ids") == expected
    assert store.read(spark).count() == len(docs)

    local(f"{store.folder}/shards/000000.ids").write_bytes(b"")
    with pytest.raises(OSError, match="shorter"):
        store.get(-(2**63))


def test_failed_task_attempt_does_not_corrupt_store(spark, tokenizer, tmp_path):
    class FlakyTokenizer(DocumentTokenizer):
        def __call__(self, texts):
            if (
                TaskContext.get().attemptNumber() == 0
                and "text 399" in texts.to_pylist()
            ):
                raise InterruptedError("stopped by the test")
            return super().__call__(texts)

    docs = [(doc_id, f"text {doc_id}") for doc_id in range(400)]
    store = TokenStore.write(
        corpus.frame(spark, docs), str(tmp_path), FlakyTokenizer(**vars(tokenizer)), 1
    )
    assert len(list(tmp_path.glob("*/shards/*.unfinished"))) == 1
    stored_tokens = np.fromfile(local(f"{store.folder}/shards/000000.ids"), "<u2")
    assert stored_tokens.tolist() == [
        token for _, text in docs for token in corpus.reference_token_ids(text)
    ]


def test_new_version_with_32_bit_ids_leaves_old_version_readable(
    spark, tokenizer, tmp_path
):
    old_store = TokenStore.write(
        corpus.frame(spark, [(1, "old")]), str(tmp_path), tokenizer
    )
    path = str(corpus.vocabulary_file(queries.TOKENIZER_FILE))
    large_id_tokenizer = DocumentTokenizer.load(spark, path, end_id=70_000)
    TokenStore.write(
        corpus.frame(spark, [(1, None)]), str(tmp_path), large_id_tokenizer
    )
    assert TokenStore.open(spark, str(tmp_path)).get(1).tolist() == [70_000]
    assert old_store.get(1).tolist() == corpus.reference_token_ids("old")


def test_other_tokenizers_encode_unsplit_texts(spark):
    name = "word_bpe_49k.json"
    texts = ["", "Hello,  World. It's", corpus.generate_text(1, 50)]
    ids, offsets = DocumentTokenizer.load(spark, str(corpus.vocabulary_file(name)))(
        pa.array(texts)
    )
    actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
    assert actual == [corpus.reference_token_ids(text, name) for text in texts]
