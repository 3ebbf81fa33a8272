"""Compare trees of different sizes from a shared grid fit with independently fitted trees."""

import numpy as np
import pytest
from stillroom.models import catalog
from stillroom.options import StudentOptions
from tests import brute_force

PROBLEM = brute_force.SyntheticDataset(200, 12)


@pytest.fixture(scope="module")
def training(spark):
    return PROBLEM.on_spark(spark, n_partitions=2)


@pytest.mark.parametrize(
    ("kind", "width"), [("decision_tree", None), ("random_forest", "sqrt")]
)
def test_grid_fit_matches_independent_fits(training, kind, width):
    shared_params = {"max_features": width, "n_estimators": 2}
    param_grid = [
        StudentOptions(
            kind,
            max_depth=depth,
            min_samples_split=min_split,
            min_samples_leaf=min_leaf,
            **shared_params
        )
        for depth, min_split, min_leaf in [(1, 2, 3), (2, 2, 30), (3, 90, 3)]
    ]
    for options, actual in zip(
        param_grid, catalog.fit_tree_grid(training, param_grid, "classification")
    ):
        expected = catalog.DEFAULT_MODEL_ID(training, options, "classification")
        assert actual.describe() == expected.describe()
        np.testing.assert_allclose(
            *(model.predict(PROBLEM.rows)["prob_1"] for model in (actual, expected))
        )
