"""Term counts are computed per review, without aggregating across rows."""

from collections import Counter

from stillroom.plans import features
from tests.support import append_table_file


def test_counts_terms_without_hash_aggregate(spark, tmp_path, capsys):
    # Synthetic reviews, each written twice.
    texts = ["bb aa the bb aa aa", "zz", "the", "", None, "aa bb " * 20_000]
    reviews = [
        {"review_id": review_id, "text": text} for review_id, text in enumerate(texts)
    ]
    append_table_file(tmp_path, "stop_words", [{"word": "the"}])
    counts_df = features.term_counts(
        spark, append_table_file(tmp_path, "reviews", 2 * reviews)
    )
    expected = []
    for review_id, text in enumerate(texts):
        words = [word for word in (text or "").split() if word != "the"]
        ngram_counts = Counter([*zip(words), *zip(words, words[1:])])
        expected += [
            (review_id, " ".join(term), len(term), n)
            for term, n in ngram_counts.items()
        ]
    counts_df.explain()
    assert "HashAggregate" not in capsys.readouterr().out
    assert sorted(map(tuple, counts_df.collect())) == sorted(expected)
