"""Tests comparing cut points computed from packed counts with exact quantiles."""

import math
from dataclasses import replace

import numpy as np
import pytest

from stillroom.models import cut_points
from stillroom.models.cut_points import GRID_SIZE, CutPoints
from tests import brute_force

DATASET = brute_force.SyntheticDataset(600, 30)


@pytest.fixture(scope="module")
def training(spark):
    return DATASET.on_spark(spark, n_partitions=2)


@pytest.mark.parametrize("max_bins", [2, 5, 32])
def test_quantiles_are_exact_with_batching_and_early_flushes(
    training, monkeypatch, max_bins
):
    expected = set()
    for feature, values in enumerate(DATASET.features.T):
        quantized = np.sort(np.ceil(values[values > 0] * GRID_SIZE)).astype(int)
        ranks = [
            math.ceil(len(quantized) * k / (max_bins - 1)) for k in range(1, max_bins)
        ]
        cuts = [
            quantized[rank - 1]
            for rank in ranks
            if rank and quantized[rank - 1] < quantized[-1]
        ]
        expected |= {feature * GRID_SIZE + cut for cut in (0, *cuts)}
    monkeypatch.setattr(cut_points, "MAX_COUNTS_PER_TASK", 1000)
    monkeypatch.setattr(cut_points, "_ROWS_PER_LOT", 100)
    assert CutPoints.of(training, max_bins).keys.tolist() == sorted(expected)


def test_empty_input_cuts_every_feature_at_zero(training):
    empty = replace(training, rows=training.rows.filter("review_id < -100"))
    assert CutPoints.of(empty, 32).keys.tolist() == [
        feature * GRID_SIZE for feature in range(30)
    ]
