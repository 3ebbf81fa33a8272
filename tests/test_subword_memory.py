"""Subword tokenization uses bounded memory per task, and the limits do not affect the output."""

import pyarrow as pa

from stillroom.operators import subwords
from stillroom.options import EncodingOptions


def test_batches_are_split_by_byte_limit(spark, monkeypatch):
    pieces = (*subwords.SPECIAL_PIECES, "go", "##od")
    vocabulary = subwords.WordPieces(
        {piece: token_id for token_id, piece in enumerate(pieces)}
    )
    texts = pa.table({"text": [None, "good " * 30, "", *["go good od"] * 20]})
    documents = spark.createDataFrame(texts).coalesce(1)
    options = EncodingOptions()
    expected = subwords.encode(documents, vocabulary, options).collect()
    monkeypatch.setattr(subwords, "TEXT_BYTES_AT_ONCE", 50)
    assert list(map(len, subwords._split_batch(*texts.to_batches()))) == [2, 6, 5, 5, 5]
    assert subwords.encode(documents, vocabulary, options).collect() == expected


def test_cache_evicts_rare_words_and_retains_frequent_words(monkeypatch):
    monkeypatch.setattr(subwords, "MAX_REMEMBERED", 10)
    cache_misses = []
    cache = subwords._PieceCache(lambda text: cache_misses.append(text) or (len(text),))
    for i in range(100, 300):
        assert (cache["good"], cache[str(i)]) == ((4,), (3,))
    assert cache_misses.count("good") == 1 and len(cache) + len(cache._older) <= 20
