"""Test that scoring and weight averaging optimizations limit resource use without changing results."""

import math
import tracemalloc
from dataclasses import replace

import numpy as np
import pytest

from stillroom.models import finetuning
from stillroom.models.finetuning import TrainingSchedule, FinetuningDataset
from stillroom.models.transformer import Transformer, tensor_shapes
from stillroom.options import FinetuneOptions
from tests import test_finetuning
from tests.test_finetuning import make_synthetic_reviews

start = test_finetuning.start


def make_random_transformer(*sizes: int) -> Transformer:
    shapes = tensor_shapes(*sizes)
    weights = np.random.default_rng(3).normal(
        0, 0.3, sum(map(math.prod, shapes.values()))
    )
    return Transformer(np.arange(sizes[0]), shapes, 2, weights.astype(np.float32))


def test_scoring_does_not_materialize_batch_attention_or_copy_embedding_table():
    network = make_random_transformer(100_000, 256, 4, 4, 2)
    ids = np.arange(16 * 256).reshape(16, -1)
    tracemalloc.start()
    try:
        network(ids, np.ones_like(ids))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    attention_bytes_per_sequence = 2 * 256 * 256 * 8
    assert peak_bytes < 5 * attention_bytes_per_sequence


@pytest.mark.parametrize("n_layers", [0, 1, 2])
@pytest.mark.parametrize("sharpness", [1, 10**8])
def test_scoring_matches_training_margins_even_for_large_attention_scores(
    n_layers, sharpness
):
    network = make_random_transformer(20, 9, 6, 5, n_layers)
    for name, tensor in network.tensors(network.weights).items():
        tensor *= sharpness if name.endswith("query.matrix") else 1
    ids = np.random.default_rng(4).integers(0, 20, (4, 9))
    mask = np.arange(9) < np.array([9, 1, 4, 2])[:, None]
    float64_network = replace(network, weights=network.weights.astype(np.float64))
    _, expected = float64_network.gradient(ids, mask, np.zeros(4, int))
    with np.errstate(over="raise", invalid="raise"):
        logits = network(ids, mask)
    np.testing.assert_allclose(
        logits[:, 1] - logits[:, 0], expected, rtol=0, atol=1e-12
    )


def test_averaging_task_size_stays_bounded_as_fold_grows():
    schedules = [
        TrainingSchedule(10**power, FinetuneOptions()) for power in range(2, 11)
    ]
    assert (
        max(schedule.n_replicas * schedule.slice_size for schedule in schedules)
        <= 2**22
    )


def test_slice_size_does_not_affect_trained_model(spark, start, monkeypatch):
    dataset = FinetuningDataset.of(
        start, make_synthetic_reviews(spark), FinetuneOptions(batch_size=2)
    )
    state = np.pad(start.network.weights[None], ((0, 2), (0, 0)))
    expected, expected_metrics = dataset.epoch(state, 0)
    monkeypatch.setattr(finetuning, "_AVERAGED_AT_ONCE", 1000)
    monkeypatch.setattr(finetuning, "_MIN_SLICE_SIZE", 1)
    assert (dataset.schedule.n_replicas, dataset.schedule.slice_size) == (3, 333)
    actual, actual_metrics = dataset.epoch(state, 0)
    np.testing.assert_array_equal(actual, expected)
    assert actual_metrics == expected_metrics
