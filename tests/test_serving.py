"""Test scoring and metadata for every student type using only its export directory."""

import json

import numpy as np
import pytest

from stillroom.models.catalog import TextModel
from stillroom.options import DEFAULTS, MODEL_TYPES
from stillroom.plans import serving
from stillroom.sources import files
from tests import brute_force
from tests.support import to_indexed_pandas, load_json

TREE_PARAMS = {
    "max_depth": 2,
    "min_samples_split": 4,
    "min_samples_leaf": 2,
    "max_features": None,
}
FAST_CONFIG = DEFAULTS.override(
    student={**TREE_PARAMS, "n_estimators": 3, "n_landmarks": 8, "max_iter": 25}
)


def test_exported_students_score_corpus(spark, awkward_dir, tmp_path):
    result_df = serving.exported_students_score(
        spark, awkward_dir, str(tmp_path), FAST_CONFIG
    )
    actual = to_indexed_pandas(result_df, ["model_type", "review_id"])
    corpus = brute_force.Corpus(awkward_dir)
    assert all(
        actual.loc[model_type].index.equals(corpus.reviews.index)
        for model_type in MODEL_TYPES
    )
    tfidf = brute_force.Tfidf(corpus.train.text, corpus.stop_words)
    weights = brute_force.balanced_weights(corpus.taught.label)
    coef, intercept = brute_force.logistic(
        tfidf(corpus.taught.text), corpus.targets(), weights
    )
    expected = brute_force.sigmoid(tfidf(corpus.reviews.text) @ coef + intercept)
    np.testing.assert_allclose(actual.prob_1["linear"], expected, atol=1e-5)

    summary = load_json(tmp_path / "inference/summary.json")
    export_dir = summary["exported"]["classification_svm"]["path"]
    standalone_scores = to_indexed_pandas(
        serving.student_score(spark, awkward_dir, export_dir)
    )
    np.testing.assert_array_equal(standalone_scores.prob_1, actual.prob_1["svm"])
    metadata_rows = serving.student_describe(spark, export_dir).collect()
    metadata = {name: json.loads(value) for name, value in metadata_rows}
    assert (metadata["model_type"], metadata["settings.n_landmarks"]) == ("svm", 8)

    files.write_json(
        spark, f"{export_dir}/student/student.json", {"model_type": "oracle"}
    )
    with pytest.raises(ValueError, match="unknown type 'oracle'"):
        serving.student_score(spark, awkward_dir, export_dir)
    with pytest.raises(FileNotFoundError, match="vectorizer"):
        TextModel.load(spark, f"{tmp_path}/nowhere")


def test_model_cards_report_hyperparameters_and_metrics(spark, awkward_dir, tmp_path):
    options = FAST_CONFIG.override(student={"c": 2.0, "ridge_alpha": 3.0})
    result_df = serving.student_model_cards(spark, awkward_dir, str(tmp_path), options)
    cards = to_indexed_pandas(result_df, ["task_type", "model_type"])
    params = {key: row[:"n_leaves"].dropna().to_dict() for key, row in cards.iterrows()}
    for task in ("classification", "regression"):
        tree_params = params.pop((task, "decision_tree"))
        n_leaves = tree_params.pop("n_leaves")
        assert tree_params == {"max_depth": 2, "n_nodes": 2 * n_leaves - 1}
        assert params.pop((task, "random_forest")) == {
            "n_estimators": 3,
            "max_depth": 2,
        }
        assert params.pop((task, "svm")) == {"c": 2, "kernel": "rbf"}
    assert params == {
        ("classification", "linear"): {"c": 2, "penalty": "l2"},
        ("classification", "naive_bayes"): {"var_smoothing": 1e-9},
        ("regression", "linear"): {"alpha": 3},
    }

    test_set = brute_force.Corpus(awkward_dir).held_out.dropna(subset="margin")
    model_dir = f"{tmp_path}/regression/linear"
    scores = to_indexed_pandas(
        serving.student_score(spark, awkward_dir, model_dir)
    ).loc[test_set.index]
    expected = {
        "n_test": len(test_set),
        "accuracy": (scores.student_class == test_set.label).mean(),
        "agreement": (scores.student_class == (test_set.margin > 0)).mean(),
        "roc_auc": brute_force.auc(test_set.label, scores.prob_1),
    }
    assert cards.loc["regression", "linear"]["n_test":].to_dict() == pytest.approx(
        expected
    )
    assert load_json(f"{model_dir}/model_info.json")["test"] == pytest.approx(expected)
