"""Test student jobs for quality on held-out reviews and consistent scores after reloading."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from stillroom.models.catalog import TextModel
from stillroom.plans import scoring, students
from stillroom.plans.inputs import JobInputs
from stillroom.sources.stored import current_version
from tests import brute_force
from tests.support import (
    assert_same_rows,
    to_indexed_pandas,
    load_json,
    local,
    get_selected_params,
)


@pytest.fixture(scope="module")
def runs(request, spark, pool, small, tmp_path_factory):
    def run_and_reload(job, output_dir):
        scores = to_indexed_pandas(job(spark, small, str(output_dir)))
        test_df = JobInputs(spark, small).labelled("test")
        return scores, to_indexed_pandas(
            TextModel.load(spark, f"{output_dir}/student").score(test_df)
        )

    return {
        job: pool.submit(run_and_reload, job, tmp_path_factory.mktemp("run"))
        for [job] in get_selected_params(request, "job")
    }


def test_poly_and_sigmoid_kernels_reach_min_auc_with_low_approximation_error(
    spark, small, tmp_path
):
    result_df = students.student_svm_other_kernels(spark, small, str(tmp_path))
    scores = to_indexed_pandas(result_df, ["kernel", "review_id"])
    for kernel, min_auc in {"poly": 0.8, "sigmoid": 0.85}.items():
        assert brute_force.auc(scores.label[kernel], scores.margin[kernel]) >= min_auc
        assert (
            0
            < TextModel.load(spark, f"{tmp_path}/{kernel}").student.kernel_error
            < 0.01
        )


def test_sparse_logistic_objective_is_within_one_percent_of_optimum(spark, small):
    actual = to_indexed_pandas(students.student_logistic_sparse(spark, small), "term")
    corpus = brute_force.Corpus(small)
    tfidf = brute_force.Tfidf(corpus.train.text, corpus.stop_words)
    features = tfidf(corpus.taught.text)
    targets = corpus.targets()
    weights = 10 * brute_force.balanced_weights(corpus.taught.label)
    margins = (
        features @ actual.coef.reindex(tfidf.terms, fill_value=0) + actual.coef[""]
    )
    # Scaling residuals so no term's gradient exceeds the L1 penalty gives a lower bound by duality.
    residuals = brute_force.sigmoid(margins) - targets
    dual = targets + residuals / max(
        1, np.abs(features.T @ (weights * residuals)).max()
    )
    lower_bound = -weights @ (dual * np.log(dual) + (1 - dual) * np.log1p(-dual))
    assert (
        actual.objective[""] <= 1.01 * lower_bound
        and len(actual) < len(tfidf.terms) / 2
    )


@pytest.fixture(scope="module")
def known(awkward_dir):
    corpus = brute_force.Corpus(awkward_dir)
    corpus.tfidf = brute_force.Tfidf(corpus.train.text, corpus.stop_words)
    corpus.features = corpus.tfidf(corpus.taught.text)
    corpus.weights = brute_force.balanced_weights(corpus.taught.label)
    return corpus


def test_logistic_job_matches_reference_solution(spark, awkward_dir, known):
    coef, intercept = brute_force.logistic(
        known.features, known.targets(), known.weights
    )
    expected = brute_force.sigmoid(known.tfidf(known.held_out.text) @ coef + intercept)
    actual = to_indexed_pandas(students.student_logistic(spark, awkward_dir))
    np.testing.assert_allclose(actual.prob_1, expected, atol=1e-6)


def test_ridge_job_matches_reference_solution_and_metrics(
    spark, awkward_dir, known, tmp_path
):
    coef, intercept = brute_force.ridge(
        known.features, known.targets(alpha=1), known.weights
    )
    actual = to_indexed_pandas(
        students.student_ridge(spark, awkward_dir, str(tmp_path))
    )
    expected = known.tfidf(known.held_out.text) @ coef + intercept
    np.testing.assert_allclose(actual.raw_score, expected, atol=1e-6)
    margins = known.held_out.margin.dropna()
    teacher_probs = brute_force.sigmoid(margins / 4)
    mse = np.mean((actual.prob_1[margins.index] - teacher_probs) ** 2)
    expected_metrics = {"rmse": mse**0.5, "r2": 1 - mse / teacher_probs.var()}
    assert load_json(tmp_path / "metrics.json") == pytest.approx(expected_metrics)


def test_sparse_logistic_objective_matches_reported_coefficients(
    spark, awkward_dir, known
):
    actual = to_indexed_pandas(
        students.student_logistic_sparse(spark, awkward_dir), "term"
    )
    coef = actual.coef.reindex(known.tfidf.terms, fill_value=0).to_numpy()
    margins = known.features @ coef + actual.coef[""]
    loss = known.weights @ (np.logaddexp(0, margins) - known.targets() * margins)
    np.testing.assert_allclose(actual.objective, np.abs(coef).sum() + 10 * loss)
    assert 1 < len(actual) < len(coef) / 2 and set(actual.n_fit) == {len(margins)}


@pytest.mark.parametrize(
    ("job", "preset", "alpha"),
    [
        (students.student_tree_shallow, students.SHALLOW_TREE, 0.5),
        (students.student_tree_regression, students.REGRESSION_TREE, 1.0),
    ],
    ids=["shallow", "regression"],
)
def test_tree_node_statistics_match_training_samples(
    spark, awkward_dir, known, tmp_path, job, preset, alpha
):
    tree_params = {
        "max_depth": 3,
        "min_samples_split": 6,
        "min_samples_leaf": 2,
        "max_features": 0.5,
    }
    options = preset.override(student=tree_params)
    nodes = to_indexed_pandas(
        job(spark, awkward_dir, str(tmp_path), options), "node_path"
    )
    node_masks = {"": np.ones(len(known.taught), bool)}
    targets = known.targets(alpha=alpha)
    for path, node in nodes.iterrows():
        mask = node_masks.pop(path)
        mean = np.average(targets[mask], weights=known.weights[mask])
        expected = [mask.sum(), known.weights[mask].sum(), mean]
        assert [node.n_reviews, node.weight, node.prob_1] == pytest.approx(expected)
        if node.term is not None:
            left_mask = (
                known.features[:, known.tfidf.terms.index(node.term)] <= node.threshold
            )
            node_masks |= {f"{path}L": mask & left_mask, f"{path}R": mask & ~left_mask}
    assert len(nodes) >= 5 and not node_masks

    model_dir = local(current_version(spark, f"{tmp_path}/student"))
    assert (model_dir / "tree.txt").read_text().startswith(f"|--- {nodes.term['']} <= ")
    importances_df = scoring.feature_importance(spark, f"{tmp_path}/student").select(
        "term", "importance"
    )
    saved_importances = pq.read_table(
        model_dir / "term_importances.parquet", filters=[("importance", ">", 0)]
    )
    assert_same_rows(importances_df, saved_importances)
