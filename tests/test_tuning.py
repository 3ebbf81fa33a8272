"""Check the fidelity metrics used for cross-validation against a dense NumPy reference."""

import json

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from stillroom.ml.tuning import FidelityEvaluator
from tests import brute_force


def test_evaluator_skips_invalid_logits_and_supports_save_load(spark, tmp_path):
    probs = np.array([[0.2, 0.3, 0.5], [0.6, 0.3, 0.1]])
    logits = [[0.0, 1.0, 4.0], [0.0, 2.0, 1.0]]
    rows = zip([*logits, None, [1.0]], map(Vectors.dense, [*probs, *probs]))
    scored_df = spark.createDataFrame(rows, ["raw.output", "probability"]).coalesce(1)
    FidelityEvaluator(logitsCol="raw.output", temperature=2.0).save(
        f"{tmp_path}/evaluator"
    )
    evaluator = FidelityEvaluator.load(f"{tmp_path}/evaluator")
    soft_targets = brute_force.softmax(np.array(logits) / 2)
    expected = {
        "agreement": 0.5,
        "mse": np.mean((soft_targets - probs) ** 2),
        "cross_entropy": -np.sum(soft_targets * np.log(probs)) / 2,
    }
    for metric, value in expected.items():
        assert evaluator.setParams(metricName=metric).evaluate(
            scored_df
        ) == pytest.approx(value)
        assert evaluator.isLargerBetter() == (metric == "agreement")
    with pytest.raises(ValueError, match="usable teacher output"):
        evaluator.evaluate(scored_df.limit(0))
