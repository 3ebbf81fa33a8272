"""Test that skew handling preserves results and that query plans minimise scans and shuffles."""

import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stillroom.models.distillation import DistillationData
from stillroom.operators import fidelity, metrics, ordering, vectorizer
from stillroom.plans import corpus, evaluation, features, scoring
from stillroom.plans.inputs import JobInputs
from tests import brute_force
from tests.support import assert_same_rows, to_indexed_pandas


@pytest.fixture(scope="module")
def scores():
    """Generate model scores that are widely distributed, nearly constant, saturated or tied."""
    rng, model_scores = np.random.default_rng(1), []
    distributions = {
        "hot": (6000, brute_force.sigmoid),
        "narrow": (1500, lambda z: 0.5 + z * 1e-12),
        "crowded": (1500, lambda z: brute_force.sigmoid(12 * z + 20)),
        "tied": (1500, lambda z: brute_force.sigmoid(z).round(1)),
        "single": (1, brute_force.sigmoid),
    }
    for model_id, (n, transform) in distributions.items():
        label = rng.integers(0, 2, n)
        prob_1 = transform(rng.normal(label - 0.5, 1))
        model_scores.append(
            pd.DataFrame({"model_id": model_id, "label": label, "prob_1": prob_1})
        )
    return pd.concat(model_scores, ignore_index=True).reset_index(names="row_no")


@pytest.fixture(scope="module")
def predictions(spark, scores):
    return spark.createDataFrame(pa.Table.from_pandas(scores))


def test_range_slices_are_balanced_for_skewed_key(predictions, scores):
    sizes_df = (
        ordering.with_range_slices(predictions, ["model_id", "prob_1"])
        .groupBy("slice_no")
        .count()
    )
    assert max(row["count"] for row in sizes_df.collect()) < 0.45 * len(scores)


def test_row_numbers_are_contiguous_across_slices(predictions, scores):
    actual = to_indexed_pandas(
        ordering.with_row_number(predictions, [F.desc("prob_1"), "row_no"]), "place"
    )
    expected = scores.sort_values(["prob_1", "row_no"], ascending=[False, True])
    assert list(actual.index) == list(range(1, len(scores) + 1))
    assert list(actual.row_no) == list(expected.row_no)


def test_next_value_crosses_slice_boundaries(predictions, scores):
    actual = to_indexed_pandas(
        ordering.with_next_value(predictions, ["model_id"], ["row_no"], "row_no"),
        "row_no",
    )
    np.testing.assert_array_equal(
        actual.next, scores.groupby("model_id").row_no.shift(-1)
    )


def test_exact_and_approx_auc_match_pairwise_reference(predictions, scores):
    expected = [
        brute_force.auc(x.label, x.prob_1) for _, x in scores.groupby("model_id")
    ]
    exact = to_indexed_pandas(metrics.exact_auc(predictions, ["model_id"]), "model_id")
    approx = to_indexed_pandas(
        metrics.approx_auc(predictions, ["model_id"]), "model_id"
    )
    np.testing.assert_allclose(exact.roc_auc, expected, atol=1e-12)
    np.testing.assert_allclose(approx.auc_estimate, expected, atol=0.005)
    assert approx.auc_estimate["single"] == 0.5
    assert approx.n_positive.equals(exact.n_positive)


def test_packed_predictions_preserve_metrics_with_fewer_rows(spark, scores):
    classified = scores.assign(
        student_class=1 * (scores.prob_1 > 0.5), teacher_class=scores.row_no % 2
    )
    parts = []
    columns = ("prob_1", "student_class", "label", "teacher_class")
    for (model_id, _), batch in classified.groupby(["model_id", classified.row_no % 3]):
        part = pa.table(
            metrics.pack_predictions(*(batch[x].to_numpy() for x in columns), 7)
        )
        parts.append(part.append_column("model_id", pa.repeat(model_id, len(part))))
    packed = pa.concat_tables(parts)
    unpacked_df = spark.createDataFrame(pa.Table.from_pandas(classified))
    actual_df = metrics.packed_metrics(spark.createDataFrame(packed), ["model_id"])
    assert_same_rows(actual_df, metrics.full_metrics(unpacked_df, ["model_id"]), 1e-12)
    assert len(packed) < len(scores) / 100


def test_gap_quantiles_are_within_rank_tolerance(predictions, scores):
    pairs_df = predictions.selectExpr("*", "0.25D AS teacher_prob_1")
    for model_id, actual in to_indexed_pandas(
        fidelity.gap_quantiles(pairs_df), "model_id"
    ).iterrows():
        gaps = (scores.prob_1[scores.model_id == model_id] - 0.25).abs().to_numpy()
        assert (actual.n, actual.max_gap) == (len(gaps), gaps.max())
        for quantile, gap in {
            0.5: actual.gap_p50,
            0.9: actual.gap_p90,
            0.99: actual.gap_p99,
        }.items():
            ranks = np.flatnonzero(np.sort(gaps) == gap) + 1
            assert np.abs(ranks - quantile * len(gaps)).min() <= 0.005 * len(gaps) + 1


def test_approx_jobs_match_exact_jobs(spark, awkward_dir):
    exact = to_indexed_pandas(evaluation.roc_auc(spark, awkward_dir), "model_id")
    approx_df = evaluation.roc_auc_approx(spark, awkward_dir).where("split = 'test'")
    np.testing.assert_allclose(
        to_indexed_pandas(approx_df, "model_id").auc_estimate, exact.roc_auc, atol=0.005
    )
    gaps = to_indexed_pandas(
        evaluation.fidelity_gap_quantiles(spark, awkward_dir), "model_id"
    )
    assert gaps.n.equals(
        to_indexed_pandas(evaluation.fidelity_metrics(spark, awkward_dir), "model_id").n
    )


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "job",
    [
        scoring.tree_score,
        scoring.forest_score,
        scoring.linear_score,
        scoring.linear_explanations,
    ],
)
def test_scoring_does_not_shuffle_text(spark, tiny, capsys, monkeypatch, job):
    monkeypatch.setattr(scoring, "store", lambda df, path: df)
    exchange_inputs = re.findall(
        r"Exchange\nInput .*", get_query_plan(job(spark, tiny), capsys)
    )
    assert exchange_inputs and not re.search(
        "text#|features#", "".join(exchange_inputs)
    )


def test_distillation_tokenizes_once_and_fits_without_text(spark, tiny, monkeypatch):
    calls, original_tokenize = [], vectorizer.tokenize
    monkeypatch.setattr(
        vectorizer,
        "tokenize",
        lambda *args: calls.append(1) or original_tokenize(*args),
    )
    inputs = JobInputs(spark, tiny)
    data = DistillationData.of(
        inputs.labelled("train"), inputs.margins(), inputs.options, True
    )
    assert len(calls) == 1 and "text" in data.pairs.columns
    assert data.featured.columns == [
        "review_id",
        "label",
        "margin",
        "repaired",
        "features",
    ]


@pytest.mark.parametrize(
    "job", [features.term_counts, features.tfidf_saved_apply, features.encode_subwords]
)
def test_text_is_shuffled_only_for_deduplication(spark, tiny, capsys, job):
    assert (
        len(
            re.findall(
                r"^\(\d+\) Exchange", get_query_plan(job(spark, tiny), capsys), re.M
            )
        )
        == 1
    )


@pytest.mark.parametrize("job", [corpus.class_weights, evaluation.binary_metrics])
def test_label_jobs_push_down_filters_and_prune_text_column(spark, tiny, capsys, job):
    plan = get_query_plan(job(spark, tiny), capsys)
    assert re.search(r"PushedFilters: .*split.*In\(label", plan)
    assert "text:string" not in plan
