"""Tests for the bucketed corpus and incremental quarterly loads."""

import re

import numpy as np
import pytest
from stillroom.plans import corpus, deliveries
from stillroom.registry.store import Registry
from tests import awkward, brute_force
from tests.support import append_table_file, at, to_indexed_pandas


def test_quarterly_students_match_reference_after_resume(spark, tmp_path, monkeypatch):
    tables = awkward.tables()
    output_dir = f"{tmp_path}/out"
    # The first quarter ends before any teacher output and includes the review with a null timestamp.
    timestamps = {
        k: [at(-1e-6), at(0), at(0), at(2160), at(2160)][k % 5] for k in range(-4, 85)
    }
    reviews = [
        {**row, "posted_at": timestamps.get(row["review_id"])}
        for row in tables["reviews"]
    ]

    def write_snapshot(cutoff):
        snapshot_dir = tmp_path / f"before-{cutoff:%m}"
        append_table_file(snapshot_dir, "stop_words", tables["stop_words"])
        append_table_file(snapshot_dir, "teacher_logits", tables["teacher_logits"])
        return append_table_file(
            snapshot_dir,
            "reviews",
            [x for x in reviews if (x["posted_at"] or at(0)) < cutoff],
        )

    def interrupt_on_q2(registry, run_dir, model_id):
        if model_id.endswith("Q2"):
            raise InterruptedError
        return original_register_run(registry, run_dir, model_id)

    snapshot_dirs = [write_snapshot(at(2160)), write_snapshot(at(5000))]
    original_register_run = Registry.register_run
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Registry, "register_run", interrupt_on_q2)
        deliveries.distill_growing_corpus(spark, snapshot_dirs[1], output_dir)
    actual = to_indexed_pandas(
        deliveries.distill_growing_corpus(spark, snapshot_dirs[1], output_dir), "period"
    )
    assert list(actual.index) == ["2024-Q4", "2025-Q1", "2025-Q2"]
    assert actual.n_stored.equals(actual.n_added.cumsum()) and actual.n_fit.iloc[0] == 0
    assert list(actual.previous_log_loss.isna()) == [True, True, False]

    students = []
    for period, snapshot_dir, posted_at in zip(
        actual.index[1:], snapshot_dirs, (at(0), at(2160))
    ):
        reference = brute_force.Corpus(snapshot_dir)
        tfidf = brute_force.Tfidf(reference.train.text, reference.stop_words)
        weights = brute_force.balanced_weights(reference.taught.label)
        fitted_params = brute_force.logistic(
            tfidf(reference.taught.text), reference.targets(), weights
        )
        students.insert(0, (tfidf, *fitted_params))
        test = reference.held_out[
            [timestamps.get(k) == posted_at for k in reference.held_out.index]
        ]
        assert (actual.n_fit[period], actual.n_test[period]) == (
            len(reference.taught),
            len(test),
        )
        for metric, (vectorizer, coef, intercept) in zip(
            ("log_loss", "previous_log_loss"), students
        ):
            loss = brute_force.log_loss(
                test.label, vectorizer(test.text) @ coef + intercept
            )
            assert actual[metric][period] == pytest.approx(loss, abs=1e-5)

    entries = to_indexed_pandas(
        Registry(spark, f"{output_dir}/registry").entries(), "model_id"
    )
    assert list(entries.n_registrations) == [1, 1]
    np.testing.assert_allclose(
        [dict(x)["accuracy"] for x in entries.metrics], actual.accuracy[1:]
    )
