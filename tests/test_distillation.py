"""Tests for distillation frame options and the jobs that write a run directory."""

import numpy as np
import pyarrow as pa
import pytest
from stillroom.operators.frame import (
    FrameStats,
    build_distillation_frame,
    join_teacher_margins,
)
from stillroom.options import DEFAULTS
from stillroom.plans import teacher
from stillroom.plans.inputs import JobInputs
from stillroom.sources.files import checkpoint_df
from stillroom.sources.stored import current_version
from tests.support import at, to_indexed_pandas, data_dir

FAST_OPTIONS = DEFAULTS.override(
    student={"max_depth": 2, "min_samples_split": 4, "min_samples_leaf": 2},
    teacher={"max_epochs": 1, "hash_bits": 10},
)


@pytest.mark.parametrize("kept", ["true", "label = 1", "margin IS NULL"])
def test_frame_stats_match_frame_totals_across_options(spark, awkward_dir, kept):
    inputs = JobInputs(spark, awkward_dir)
    joined_df = checkpoint_df(
        join_teacher_margins(inputs.labelled("train"), inputs.margins()).where(kept)
    )
    stats = FrameStats.of(joined_df, (4, 2))
    for overrides in (
        {"temperature": 2, "alpha": 0.3},
        {"use_proba": False},
        {"task": "regression", "balanced_weights": False},
    ):
        options = DEFAULTS.override(distill=overrides).distill
        frame = to_indexed_pandas(
            build_distillation_frame(joined_df, stats.pairing, options)
        )
        expected = (
            len(frame),
            frame.sample_weight.sum(),
            frame.sample_weight @ frame.target,
        )
        assert stats.totals(options) == pytest.approx(expected, rel=1e-12)
