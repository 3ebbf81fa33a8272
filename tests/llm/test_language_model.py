"""Test GRU gradients by finite differences, probability normalization, and counts against a Counter."""

import zlib
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest

from stillroom.llm import gru_training, queries
from stillroom.llm.batches import lengths_to_offsets
from stillroom.llm.gru import END, Network, NetworkShape
from stillroom.llm.gru_training import Schedule, train_shard
from stillroom.llm.language_model import LanguageModel, rare_tokens
from stillroom.llm.word_counts import WordCounts
from tests.llm import corpus

SMALL_SHAPE = NetworkShape(
    n_classes=3, class_size=4, n_hidden=5, n_rare_classes=2, n_hashed=3
)
SHORT_SCHEDULE = Schedule(n_phases=2, shard_tokens=40, steps_per_shard=3)


@pytest.fixture
def network():
    return Network(
        SMALL_SHAPE, np.random.default_rng(0).normal(0, 0.6, SMALL_SHAPE.n_parameters)
    )


def compute_log_likelihoods(network, documents, **options):
    tokens = np.concatenate(documents).astype(np.uint32)
    return network.log_likelihoods(
        tokens, lengths_to_offsets(list(map(len, documents))), **options
    )


def reference_unigram_rows(docs, train_docs):
    counts = Counter(
        token for _, text in train_docs for token in [*corpus.words(text, True), None]
    )
    total = counts.total() + len(counts) + 1
    for doc_id, text in docs:
        freqs = [counts[token] for token in [*corpus.words(text, True), None]]
        yield doc_id, len(freqs), np.count_nonzero(freqs), sum(
            log10((c + 1) / total) for c in freqs
        )


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(1)
    inputs, targets = rng.integers(0, 4 * SMALL_SHAPE.n_units, (2, 6, 5))
    inputs[3, 0], state = END, rng.normal(size=(5, 5))
    gradient = network.gradient(inputs, targets, state)[1]

    def compute_loss(delta):
        return Network(SMALL_SHAPE, network.parameters + delta).gradient(
            inputs, targets, state
        )[0]

    numeric = [
        (compute_loss(step) - compute_loss(-step)) / 2e-6
        for step in 1e-6 * np.eye(len(gradient))
    ]
    np.testing.assert_allclose(gradient, numeric, atol=1e-6)


def test_factored_probabilities_sum_to_one(network):
    log_likelihoods = compute_log_likelihoods(
        network, [[5, 12, 3, last, END] for last in range(SMALL_SHAPE.n_units)]
    )
    state = network.blank_state(1)
    prefix = np.array([[END], [5], [12], [3]])
    probs = []
    for last in range(SMALL_SHAPE.n_units):
        loss, _, next_state = network.gradient(
            prefix, np.append(prefix[1:], [[last]], axis=0), state
        )
        probs.append(np.exp(network.gradient(prefix[:3], prefix[1:], state)[0] - loss))
        end_loss = network.gradient(np.array([[last]]), np.array([[END]]), next_state)[
            0
        ]
        assert log_likelihoods[last] == pytest.approx(-loss - end_loss)
    assert sum(probs) == pytest.approx(1)


def test_scores_are_independent_of_window_size_and_batching(network):
    rng = np.random.default_rng(2)
    documents = [
        [*rng.integers(1, SMALL_SHAPE.n_units, n), END] for n in (0, 300, 7, 0, 41, 41)
    ]
    unbatched = [
        compute_log_likelihoods(network, [document])[0] for document in documents
    ]
    for window_tokens in (1, 10, 5000):
        batched = compute_log_likelihoods(
            network, documents, window_tokens=window_tokens
        )
        np.testing.assert_allclose(batched, unbatched)


def test_training_learns_non_adjacent_dependencies():
    shape = NetworkShape(
        n_classes=2, class_size=4, n_hidden=8, n_rare_classes=1, n_hashed=1
    )
    documents = [[first, 3, first + 5, END] for first in (1, 2)]
    stream = np.array(documents)[np.random.default_rng(3).integers(0, 2, 4000)].ravel()
    model = Network(shape, shape.initial(np.ones(shape.n_units)))
    train_shard(model, stream, Schedule(steps_per_shard=300), 0.05)
    correct_prob, wrong_prob = np.exp(
        compute_log_likelihoods(model, [documents[0], [1, 3, 7, END]])
    )
    assert correct_prob > 0.4 and wrong_prob < 0.02


def test_counts_are_exact_and_model_beats_baseline_on_held_out_docs(spark, small):
    docs = corpus.read_docs(small)
    train_docs = [doc for doc in docs if zlib.crc32(str(doc[0]).encode()) % 7 != 2]
    actual = (
        queries.language_model_scores(spark, small).toPandas().sort_values("doc_id")
    )
    expected = sorted(reference_unigram_rows(docs, train_docs))
    np.testing.assert_allclose(
        actual[["doc_id", "n_tokens", "n_known", "base_score"]], expected
    )
    assert set(actual.doc_id[~actual.held_out]) == {doc_id for doc_id, _ in train_docs}
    assert set(actual.train_tokens) == {actual.n_tokens[~actual.held_out].sum()}
    held_out = actual[actual.held_out]
    assert (held_out.score - held_out.base_score).sum() > 0.1 * held_out.n_tokens.sum()
    assert (actual.score < 0).all()


@pytest.mark.parametrize("max_frequent_bytes", [0, 900])
def test_untrained_model_matches_unigram_with_small_frequent_word_budget(
    spark, max_frequent_bytes
):
    docs = corpus.EDGE_CASE_DOCS
    train_docs = corpus.EDGE_CASE_DOCS[::2]
    counts = WordCounts.of_texts(corpus.frame(spark, train_docs), max_frequent_bytes)
    model = LanguageModel(counts, SMALL_SHAPE)
    assert len(model.counts.frequent) < model.counts.n_distinct / 10
    actual = model.score(corpus.frame(spark, docs)).toPandas().sort_values("doc_id")
    np.testing.assert_allclose(
        actual.iloc[:, :4], sorted(reference_unigram_rows(docs, train_docs))
    )
    # Each of the eight rare units reserves a pseudocount for unseen words; the baseline has only one.
    total = counts.n_tokens + counts.n_distinct
    expected = actual.base_score - actual.n_tokens * log10((total + 8) / (total + 1))
    np.testing.assert_allclose(actual.score, expected, rtol=1e-5)


def reference_score(text, train_texts, shape, parameters):
    counts = Counter(
        word
        for train_text in train_texts
        for word in [*corpus.words(train_text, True), ""]
    )
    vocabulary = sorted(counts, key=lambda x: (x != "", -counts[x], x.encode()))[
        : shape.n_named
    ]

    def encode_word(word):
        return (
            vocabulary.index(word)
            if word in vocabulary
            else rare_tokens(pa.array([word]), shape)[0]
        )

    def softmax(weights, state):
        exp_logits = np.exp(weights @ np.append(state, 1))
        return exp_logits / exp_logits.sum()

    unit_totals = Counter(range(shape.n_named, shape.n_units))
    for word, n in counts.items():
        unit_totals[encode_word(word) % shape.n_units] += n + 1
    p, state, token_id, score = (
        shape.views(parameters.astype(float)),
        np.zeros(shape.n_hidden),
        END,
        0,
    )
    for word in [*corpus.words(text, True), ""]:
        embedded = (
            p.embedding[token_id % shape.n_units] + p.hashed[token_id // shape.n_units]
        )
        input_proj = (p.from_input @ embedded + p.gate_bias[:, 0]).reshape(3, -1)
        hidden_proj = (p.from_state @ state).reshape(3, -1)
        update, reset = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        token_id = encode_word(word)
        class_id, index = divmod(token_id % shape.n_units, shape.class_size)
        prob_in_unit = (counts[word] + 1) / unit_totals[token_id % shape.n_units]
        score += log10(
            softmax(p.to_class, state)[class_id]
            * softmax(p.to_token[class_id], state)[index]
            * prob_in_unit
        )
    return score


def test_scores_match_reference_and_duplicate_rows_do_not_skew_shards(
    spark, monkeypatch
):
    def train_with_size_check(network, tokens, *args):
        if len(tokens) > 2500:
            raise MemoryError("a shard has grown with the copies")
        train_shard(network, tokens, *args)

    monkeypatch.setattr(gru_training, "train_shard", train_with_size_check)
    docs = [
        *((k, corpus.generate_text(k, 25)) for k in range(30)),
        *[(7, corpus.generate_text(7, 25))] * 200,
    ]
    docs += [
        (-1, corpus.generate_text(99, 300)),
        (-2, None),
        (-3, "unseen " * 50 + "é"),
    ]
    schedule = Schedule(n_phases=2, shard_tokens=1000, steps_per_shard=8)
    model, scores_df = LanguageModel.fit_and_score(
        corpus.frame(spark, docs),
        "doc_id < 0",
        SMALL_SHAPE,
        schedule,
        max_frequent_bytes=300,
    )
    actual = dict(scores_df.select("doc_id", "score").collect())
    train_texts = [text for doc_id, text in docs if doc_id >= 0]
    for doc_id, text in docs[:3] + docs[-4:]:
        expected = reference_score(text, train_texts, SMALL_SHAPE, model.parameters)
        assert actual[doc_id] == pytest.approx(expected, rel=1e-5)


def test_rare_words_hash_to_mostly_distinct_tokens_across_many_units():
    words = pa.array(sorted(set(corpus.words(corpus.VERY_LONG_TEXT, True))))
    tokens = rare_tokens(words, NetworkShape())
    assert (
        len(set(tokens)) > 0.8 * len(words)
        and len(set(tokens % NetworkShape().n_units)) > 300
    )
    assert NetworkShape(n_classes=1024, class_size=1024).n_named > 10**6


def test_model_is_unchanged_by_repartitioning_and_save_load(spark, tmp_path):
    docs = [
        *corpus.NULL_AND_DUPLICATE_ID_DOCS,
        *((k, corpus.generate_text(k, 30)) for k in range(90)),
    ]
    ordered_df = corpus.frame(spark, docs)
    model, scores_df = LanguageModel.fit_and_score(
        ordered_df, "doc_id = 3", SMALL_SHAPE, SHORT_SCHEDULE
    )
    shuffled_df = corpus.frame(spark, docs[::-1]).repartition(2)
    shuffled_model, _ = LanguageModel.fit_and_score(
        shuffled_df, "doc_id = 3", SMALL_SHAPE, SHORT_SCHEDULE
    )
    np.testing.assert_array_equal(model.parameters, shuffled_model.parameters)

    model.save(str(tmp_path))
    rescored_df = LanguageModel.load(spark, str(tmp_path)).score(shuffled_df)
    before, after = (
        sorted(row.score for row in df.collect()) for df in (scores_df, rescored_df)
    )
    assert len(before) == len(docs)
    np.testing.assert_allclose(before, after, rtol=1e-5)


def test_all_tokens_are_unknown_with_empty_training_set(spark):
    docs_df = corpus.frame(spark, [(1, "some words"), (2, None)])
    scores = sorted(
        LanguageModel.fit_and_score(docs_df, "true", SMALL_SHAPE)[1].collect()
    )
    assert [row[:5] for row in scores] == [(1, True, 3, 0, 0), (2, True, 1, 0, 0)]
    assert all(-np.inf < row.score <= 0 for row in scores)
