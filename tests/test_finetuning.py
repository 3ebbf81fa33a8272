"""Test the transformer against a reference implementation and fine-tuning against sequential AdamW."""

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from stillroom.models import transformer
from stillroom.models.finetuning import (
    TrainingSchedule,
    TransformerTeacher,
    FinetuningDataset,
    finetune,
)
from stillroom.models.teacher import Progress
from stillroom.models.transformer import Transformer, tensor_shapes
from stillroom.operators.subwords import SPECIAL_PIECES, WordPieces
from stillroom.options import DEFAULTS, EncodingOptions, FinetuneOptions
from stillroom.plans import features, teacher
from stillroom.sources import files
from tests import brute_force
from tests.support import to_indexed_pandas, load_json, local

WORDS = ("good", "bad", "film", "plot")
LOGITS = ["logit_0", "logit_1"]


def reference_logits(
    tables: dict[str, pa.Table], ids: list[int], n_heads: int = 2
) -> np.ndarray:
    """Compute logits directly from the weight tables, one position and attention head at a time."""
    rows = {}
    for row in tables["transformer_weights"].sort_by("row_no").to_pylist():
        rows.setdefault(row["tensor_name"], []).append(row["row_values"])
    tensors = {name: np.array(values) for name, values in rows.items()}
    embedding_rows = (
        tables["piece_vectors"].filter(pc.field("piece_id").isin(ids)).to_pylist()
    )
    embeddings = {row["piece_id"]: row["vector"] for row in embedding_rows}

    def dense(name, x):
        return x @ tensors[f"{name}.matrix"] + tensors[f"{name}.bias"][0]

    def layer_norm(name, x):
        normalized = (x - x.mean()) / math.sqrt(x.var() + 1e-12)
        return normalized * tensors[f"{name}.gain"][0] + tensors[f"{name}.bias"][0]

    def encoder_layer(name, hidden_states):
        keys = dense(f"{name}.key", hidden_states)
        values = dense(f"{name}.value", hidden_states)
        for x in hidden_states:
            query, context = dense(f"{name}.query", x), []
            for head in np.split(np.arange(len(x)), n_heads):
                exp_scores = np.exp(keys[:, head] @ query[head] / math.sqrt(len(head)))
                context.extend(exp_scores @ values[:, head] / exp_scores.sum())
            h = layer_norm(
                f"{name}.attention_norm", x + dense(f"{name}.output", np.array(context))
            )
            u = dense(f"{name}.expand", h)
            activation = (
                u / 2 * (1 + np.tanh(math.sqrt(2 / math.pi) * (u + 0.044715 * u**3)))
            )
            yield layer_norm(
                f"{name}.output_norm", h + dense(f"{name}.reduce", activation)
            )

    hidden_states = [
        layer_norm("input_norm", embeddings[k] + pos_emb)
        for k, pos_emb in zip(ids, tensors["position"])
    ]
    for layer_idx in range(sum(name.endswith(".key.matrix") for name in tensors)):
        hidden_states = list(
            encoder_layer(f"layer{layer_idx}", np.array(hidden_states))
        )
    return dense("classifier", np.tanh(dense("pooler", hidden_states[0])))


@pytest.fixture(scope="module")
def start() -> TransformerTeacher:
    """Return a randomly initialized 3-layer teacher with hidden size 6 and non-contiguous token IDs."""
    ids = {
        token: 10 * index - 5 for index, token in enumerate((*SPECIAL_PIECES, *WORDS))
    }
    shapes = tensor_shapes(len(ids), 7, 6, 5, 3)
    n_params = sum(map(math.prod, shapes.values()))
    weights = np.random.default_rng(1).normal(0, 0.6, n_params).astype(np.float32)
    network = Transformer(np.array(list(ids.values())), shapes, 2, weights)
    return TransformerTeacher(WordPieces(ids), EncodingOptions(max_length=7), network)


def make_synthetic_reviews(spark, n_fit=150, n_val=20):
    """Create a DataFrame of synthetic reviews, including null, empty and very long texts."""
    rng = np.random.default_rng(2)
    labels = rng.integers(0, 2, n_fit + n_val, np.int32)
    texts = [
        " ".join([WORDS[1 - y], *rng.choice(WORDS[2:], rng.integers(6))])
        for y in labels
    ]
    texts[:3] = None, "", "strange " * 20_000
    folds = ["fit"] * n_fit + ["val"] * n_val
    columns = {
        "review_id": range(len(labels)),
        "fold": folds,
        "label": labels,
        "text": texts,
    }
    return spark.createDataFrame(pa.table(columns))


def make_sample_sequences(model):
    tokens = model.vocabulary.splitter()(
        pa.array(["", "good good film", "bad plot odd " * 4])
    )
    return model.vocabulary.framed(tokens, model.encoding)


def test_logits_match_reference_and_ignore_padding(start):
    sequences = make_sample_sequences(start)
    expected = [
        reference_logits(start.network.tables(), ids) for ids in sequences.to_pylist()
    ]
    actual = start.network(*start.vocabulary.padded(sequences))
    np.testing.assert_allclose(actual, expected, atol=1e-12)


def test_training_and_scoring_skip_padding(start, monkeypatch):
    sizes, original_gelu = [], transformer._gelu
    monkeypatch.setattr(
        transformer, "_gelu", lambda u: sizes.append(u.size) or original_gelu(u)
    )
    ids, mask = start.vocabulary.padded(make_sample_sequences(start))
    start.network.gradient(ids, mask, np.array([0, 1, 0]))
    start.network(ids, mask)
    assert mask.sum() < mask.size and sizes == 2 * [
        5 * mask.sum(),
        5 * mask.sum(),
        5 * 3,
    ]


def test_gradient_matches_finite_differences(start):
    batch = start.vocabulary.padded(make_sample_sequences(start))
    labels = np.array([0, 1, 0])
    weights = start.network.weights.astype(np.float64)

    def compute_loss(perturbed_weights):
        logits = replace(start.network, weights=perturbed_weights)(*batch)
        return np.mean(np.logaddexp(*logits.T) - logits[np.arange(3), labels])

    steps = 1e-6 * np.eye(len(weights))
    expected = [
        (compute_loss(weights + step) - compute_loss(weights - step)) / 2e-6
        for step in steps
    ]
    actual, _ = replace(start.network, weights=weights).gradient(*batch, labels)
    np.testing.assert_allclose(actual, expected, rtol=1e-5, atol=2e-9)


def test_tables_round_trip_and_invalid_models_are_rejected(start):
    embeddings, weights = start.network.tables().values()
    restored = Transformer.from_tables(embeddings[::-1], weights[::-1], 2)
    np.testing.assert_array_equal(restored.weights, start.network.weights)
    with pytest.raises(ValueError, match="classifier.bias"):
        Transformer.from_tables(embeddings, weights[:-1], 2)
    with pytest.raises(ValueError, match="heads"):
        Transformer.from_tables(embeddings, weights, 4)
    with pytest.raises(ValueError, match="piece 999 has no vector"):
        restored(np.array([[999]]), np.array([[1]]))
    with pytest.raises(ValueError, match="7 positions"):
        replace(start, encoding=EncodingOptions())
    with pytest.raises(ValueError, match="unknown option"):
        DEFAULTS.override(finetune={"momentum": 0.5})


def test_schedule_scales_with_fold_size_and_replica_count():
    schedules = [
        TrainingSchedule(10**power, FinetuneOptions()) for power in range(2, 11, 2)
    ]
    assert [schedule.n_replicas for schedule in schedules] == [1, 7, 63, 625, 1024]
    assert (np.diff([schedule.steps_per_epoch for schedule in schedules]) > 0).all()
    one_replica, four_replicas = (
        TrainingSchedule(16_000, FinetuneOptions(max_replicas=n)) for n in (1, 4)
    )
    steps = np.array([0, 250, 500, 5250, 10_000])
    rates = np.array([0, 5e-6, 1e-5, 5e-6, 0])
    assert list(map(one_replica.rate, steps)) == pytest.approx(rates)
    assert list(map(four_replicas.rate, steps / 4)) == pytest.approx(4 * rates)


def test_each_epoch_reshuffles_and_uses_every_fit_review_once(spark, start):
    options = FinetuneOptions(batch_size=2, steps_per_round=9)
    dataset = FinetuningDataset.of(start, make_synthetic_reviews(spark), options)
    assert (dataset.schedule.n_replicas, dataset.schedule.n_rounds) == (3, 3)
    first_order, second_order = (
        [
            row.review_id
            for round_df in dataset.rounds(epoch)
            for row in round_df.collect()
        ]
        for epoch in (0, 1)
    )
    assert first_order != second_order and sorted(first_order) == sorted(
        second_order
    ) == list(range(150))


@pytest.mark.parametrize("n_replicas", [1, 2])
def test_epoch_matches_weighted_average_of_per_shard_adamw(spark, start, n_replicas):
    options = FinetuneOptions(
        batch_size=4, learning_rate=1e-3, warmup_steps=9, max_replicas=n_replicas
    )
    dataset = FinetuningDataset.of(start, make_synthetic_reviews(spark), options)
    initial_weights = start.network.weights
    total_steps = 10 * 150 / 4
    decay = np.zeros(len(initial_weights))
    for name, tensor in start.network.tensors(decay).items():
        tensor += 0 if "bias" in name or "gain" in name else 0.1

    [round_df] = dataset.rounds(0)
    sharded_rows = round_df.selectExpr("*", "spark_partition_id() AS replica").toArrow()
    expected = 0
    for replica in range(n_replicas):
        shard = sharded_rows.filter(
            pc.equal(sharded_rows["replica"], replica)
        ).combine_chunks()
        weights = initial_weights.astype(np.float64)
        exp_avg = 0
        exp_avg_sq = 0
        for local_step, batch in enumerate(shard.to_batches(4), 1):
            padded = start.vocabulary.padded(batch["ids"])
            labels = batch["label"].to_numpy()
            gradient, _ = replace(start.network, weights=weights).gradient(
                *padded, labels
            )
            exp_avg = 0.9 * exp_avg + 0.1 * gradient
            exp_avg_sq = 0.999 * exp_avg_sq + 0.001 * gradient**2
            direction = (
                exp_avg
                / (1 - 0.9**local_step)
                / (np.sqrt(exp_avg_sq / (1 - 0.999**local_step)) + 1e-8)
            )
            global_step = (local_step - 1 + len(labels) / 8) * n_replicas
            lr = (
                1e-3
                * n_replicas
                * min(global_step / 9, (total_steps - global_step) / (total_steps - 9))
            )
            weights = weights - lr * (direction + decay * weights)
        expected += weights * len(shard) / 150

    state, metrics = dataset.epoch(np.pad(initial_weights[None], ((0, 2), (0, 0))), 0)
    actual, expected, initial_tensors = map(
        start.network.tensors, (state[0], expected, initial_weights)
    )
    # Skip the key bias: it cancels in the softmax, so its gradient is only rounding error.
    for name in (name for name in actual if not name.endswith("key.bias")):
        np.testing.assert_allclose(
            actual[name], expected[name], atol=2e-5, err_msg=name
        )
        assert (actual[name] != initial_tensors[name]).any()
    assert list(metrics) == ["train/loss", "train/acc", "val/loss", "val/acc"]


def test_resume_with_different_partitioning_matches_uninterrupted_run(
    spark, start, tmp_path, monkeypatch
):
    options = FinetuneOptions(
        max_epochs=2, batch_size=4, steps_per_round=10, learning_rate=1e-2
    )
    baseline_dir = f"{tmp_path}/a"
    resumed_dir = f"{tmp_path}/b"
    finetune(start, make_synthetic_reviews(spark), baseline_dir, options, 0)
    original_epoch = FinetuningDataset.epoch
    started_epochs = []

    def interrupt_once(dataset, state, epoch):
        started_epochs.append(epoch)
        if started_epochs == [0, 1]:
            raise InterruptedError
        return original_epoch(dataset, state, epoch)

    monkeypatch.setattr(FinetuningDataset, "epoch", interrupt_once)
    with pytest.raises(InterruptedError):
        finetune(start, make_synthetic_reviews(spark), resumed_dir, options, 0)
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    new_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    reviews_df = make_synthetic_reviews(new_session).repartition(5)
    with pytest.raises(ValueError, match="another teacher"):
        finetune(
            start.with_weights(start.network.weights / 2),
            reviews_df,
            resumed_dir,
            options,
            0,
        )
    finetune(start, reviews_df, resumed_dir, options, 0)
    assert started_epochs == [0, 1, 1]
    assert (
        len(
            {
                TransformerTeacher.load(spark, run_dir, 1).name
                for run_dir in (baseline_dir, resumed_dir)
            }
        )
        == 1
    )


def test_missing_folds_and_corrupt_checkpoints(spark, start, tmp_path):
    options = FinetuneOptions(max_epochs=2, batch_size=1, steps_per_round=1)
    run_dir = str(tmp_path)
    with pytest.raises(ValueError, match="no labelled reviews"):
        finetune(start, make_synthetic_reviews(spark, n_fit=0), run_dir, options, 0)
    with pytest.raises(FileNotFoundError):
        TransformerTeacher.load(spark, run_dir)
    progress = finetune(start, make_synthetic_reviews(spark, 3, 0), run_dir, options, 0)
    assert progress.best_epoch == 1
    path = f"{progress.checkpoint(run_dir)[0]}/piece_vectors.parquet"
    files.write_small_table(spark, path, start.network.tables()["piece_vectors"])
    with pytest.raises(ValueError, match="damaged"):
        TransformerTeacher.load(spark, run_dir)


def test_finetune_job_learns_and_output_supports_batch_scoring(spark, small, tmp_path):
    run_dir = str(tmp_path)
    actual = to_indexed_pandas(teacher.teacher_finetune(spark, small, run_dir))
    assert actual.fold.equals(brute_force.Corpus(small).reviews.fold.dropna())
    actual["margin"] = actual.logit_1 - actual.logit_0
    val = actual.query("fold == 'val'")
    test = actual.query("fold == 'test'")
    negative_margins, positive_margins = (
        test.margin[test.label == label].to_numpy() for label in (0, 1)
    )
    assert (positive_margins[:, None] > negative_margins).mean() >= 0.75
    accuracy = (test.teacher_class == test.label).mean()
    expected = {
        "test/loss": brute_force.log_loss(test.label, test.margin),
        "test/acc": accuracy,
    }
    assert load_json(tmp_path / "test_results.json") == pytest.approx(expected)

    losses = [
        epoch["figures"]["val/loss"] for epoch in Progress.load(spark, run_dir).epochs
    ]
    [(best_epoch, epochs_run)] = set(zip(actual.best_epoch, actual.epochs_run))
    assert (best_epoch, epochs_run) == (np.argmin(losses), min(10, best_epoch + 3))
    assert min(losses) == pytest.approx(brute_force.log_loss(val.label, val.margin))

    table_names = ("piece_vectors", "transformer_weights")
    tables = {name: pq.read_table(f"{small}/{name}.parquet") for name in table_names}
    encoded = to_indexed_pandas(features.encode_subwords(spark, small)).loc[
        actual.index
    ]
    for review in encoded[::200].itertuples():
        logit_0, logit_1 = reference_logits(
            tables, review.input_ids[review.attention_mask == 1].tolist()
        )
        initial_prob = brute_force.sigmoid(logit_1 - logit_0)
        assert actual.start_prob_1[review.Index] == pytest.approx(
            initial_prob, abs=1e-12
        )
    scores_by_input = actual.groupby(encoded.input_ids.map(np.ndarray.tobytes))[
        ["start_prob_1", *LOGITS]
    ]
    assert (scores_by_input.nunique() == 1).all(axis=None)

    rescored = to_indexed_pandas(
        teacher.teacher_batch_score(spark, small, teacher=run_dir)
    ).loc[actual.index]
    np.testing.assert_allclose(rescored[LOGITS], actual[LOGITS], atol=1e-6)
