"""Test that options are validated when set rather than during job execution."""

import json
from dataclasses import asdict

import pytest

from stillroom.options import DEFAULTS


def test_override_changes_only_specified_values():
    options = DEFAULTS.override(distill={"alpha": 1}, vectorizer={"stop_words": ["a"]})
    assert (options.distill.alpha, options.distill.temperature) == (1, 4)
    assert options.student == DEFAULTS.student
    assert DEFAULTS.override(**json.loads(json.dumps(asdict(options)))) == options


@pytest.mark.parametrize(
    "change",
    [
        {"distil": {"alpha": 1}},
        {"distill": {"T": 2}},
        {"distill": {"alpha": 1.5}},
        {"distill": {"task": "ranking"}},
        {"student": {"model_type": "boosting"}},
        {"student": {"max_features": "half"}},
        {"student": {"c": 0}},
        {"vectorizer": {"min_words": 3}},
        {"encoding": {"padding": "left"}},
    ],
)
def test_override_rejects_unknown_keys_and_invalid_values(change):
    with pytest.raises(ValueError):
        DEFAULTS.override(**change)
