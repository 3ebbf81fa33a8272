"""Test reports against hand-computed results on small tables."""

import json
from math import log

import pytest

from stillroom.plans import evaluation, registry, runs, scoring
from stillroom.streaming import students, teacher
from tests.support import NAN, append_table_file, at, to_indexed_pandas
from tests.test_registry import delete, register

# review_id -> (label, genre, student score, teacher probability at temperature 4)
REVIEWS = {
    1: (1, " Drama", 1.5, 0.75),
    2: (0, "drama", 0.65, 0.25),
    3: (1, None, 0.65, 0.75),
    4: (0, "", 0.05, 0.75),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write input tables in which each score supersedes an older one and is duplicated."""
    path = tmp_path_factory.mktemp("by_hand")
    reviews = []
    scores = []
    logits = []
    for review_id, (label, genre, score, teacher_prob) in REVIEWS.items():
        key = {"review_id": review_id}
        text = "good" if review_id == 1 else None
        reviews.append(
            {**key, "split": "test", "label": label, "genre": genre, "text": text}
        )
        student = {**key, "model_id": "m", "task_type": "regression"}
        scores += [
            {**student, "score": x, "scored_at": at(h)}
            for x, h in [(0.3, -99), (score, 1)]
        ]
        margin = 4 * log(teacher_prob / (1 - teacher_prob))
        logits.append(
            {**key, "checkpoint_name": "t", "logits": [0, margin], "scored_at": at()}
        )
    append_table_file(path, "reviews", reviews)
    append_table_file(path, "student_scores", scores * 2)
    return append_table_file(path, "teacher_logits", logits)


def assert_rows(result_df, expected):
    actual = sorted(map(tuple, result_df.collect()))
    assert actual == [pytest.approx(row, abs=1e-6) for row in expected]


def test_roc_curve_merges_tied_scores(spark, folder):
    points = [(1, 1, 1, 0, 0.5, 0), (2, 0.65, 2, 1, 1, 0.5), (3, 0.05, 2, 2, 1, 1)]
    assert_rows(evaluation.roc_curve(spark, folder).drop("model_id"), points)


def test_calibration_bins(spark, folder):
    nonempty_bins = {0: (1, 0, 0.05), 6: (2, 0.5, 0.65), 9: (1, 1, 1)}
    ece = (0.05 + 2 * 0.15) / 4
    expected = [
        ("m", bin_no, *nonempty_bins.get(bin_no, (0, 0, 0)), ece)
        for bin_no in range(10)
    ]
    assert_rows(evaluation.calibration_bins(spark, folder), expected)


def test_regression_metrics(spark, folder):
    sse = 0.25**2 + 0.4**2 + 0.1**2 + 0.7**2
    expected = ("m", 4, 1, (sse / 4) ** 0.5, 1 - sse / 0.1875)
    assert_rows(evaluation.regression_metrics(spark, folder), [expected])


def test_fidelity_by_group_and_top_disagreements(spark, folder):
    groups = [("film", "unknown", 4, 0.5, 3, 3), ("genre", "drama", 2, 0.5, 1, 2)]
    groups.append(("genre", "unknown", 2, 0.5, 2, 1))
    assert_rows(evaluation.fidelity_by_group(spark, folder).drop("model_id"), groups)
    disagreements = [("m", 1, 4, 0.05, 0.75, 0.7), ("m", 2, 2, 0.65, 0.25, 0.4)]
    assert_rows(evaluation.top_disagreements(spark, folder), disagreements)


def test_score_and_logit_streams(spark, folder):
    loss = -log(0.35 * 0.65 * 0.95) / 4
    assert_rows(
        students.stream_running_accuracy(spark, folder),
        [("m", "test", 4, 3, 0.75, loss)],
    )
    daily_df = students.stream_fidelity_daily(spark, folder)
    assert_rows(daily_df.drop("score_day"), [("m", 4, 0.5, 0.7225 / 4)])
    targets_df = teacher.stream_teacher_upsert(spark, folder).select(
        "review_id", "soft_prob_1"
    )
    assert_rows(
        targets_df, [(review_id, review[3]) for review_id, review in REVIEWS.items()]
    )


def test_path_length_histogram(spark, folder, tmp_path):
    common = {
        "model_id": "tree",
        "model_type": "decision_tree",
        "task_type": "classification",
    }
    common |= dict.fromkeys(
        ["tree_no", "feature_id", "impurity", "n_samples", "weight"], 0
    )
    children = {0: (1, 2), 1: (-1, -1), 2: (3, 4), 3: (-1, -1), 4: (-1, -1)}
    nodes = [
        {
            "node_id": node,
            "is_leaf": left < 0,
            "left_id": left,
            "right_id": right,
            **common,
        }
        for node, (left, right) in children.items()
    ]
    append_table_file(
        tmp_path,
        "saved_nodes",
        [{**x, "threshold": 0.5, "mean_target": 0.5} for x in nodes],
    )
    append_table_file(
        tmp_path, "saved_terms", [{"feature_id": 0, "term": "good", "idf": 1.0}]
    )
    bins_df = scoring.path_length_histogram(
        spark, folder, append_table_file(tmp_path, "stop_words", [])
    )
    nonempty_bins = [(0, 2, 2 + 1 / 30, 3), (29, 3 - 1 / 30, 3, 1)]
    assert_rows(
        bins_df.where("n_reviews > 0"),
        [("tree", *x, 2, 3, 2.25, 2) for x in nonempty_bins],
    )


def test_epoch_curves(spark, tmp_path):
    points = [
        ("train/loss", 0, 1, 9.0),
        ("train/loss", 0, 1, 0.8),
        ("train/loss", 0, 2, 0.6),
    ]
    points += [
        ("val/loss", 0, 2, 0.5),
        ("val/loss", 1, 3, 0.7),
        ("val/loss", 1, 4, NAN),
    ]
    columns = ("run_id", "tag", "epoch_no", "step_no", "scalar_value", "logged_at")
    rows = [
        dict(zip(columns, (1, *point, at(hour)))) for hour, point in enumerate(points)
    ]
    expected = [
        (1, 0, 3, 0, 0.7, None, 0.5, None, 0.5),
        (1, 1, 2, 1, None, None, 0.7, None, 0.5),
    ]
    assert_rows(
        runs.epoch_curves(spark, append_table_file(tmp_path, "scalar_logs", rows)),
        expected,
    )


def test_run_audit(spark, tmp_path):
    report = json.dumps(
        {"teacher": {"metrics": {"accuracy": 0.9}}, "fidelity": {"x": NAN}}
    )
    checkpoint = "checkpoints/teacher.ckpt"
    files = [
        (1, checkpoint, 5, None),
        (1, checkpoint, 10**6, None),
        (2, checkpoint, 999_999, None),
    ]
    files += [
        (1, "artifacts/student.pkl", 1, None),
        (1, "evaluation_report.json", 1, report),
    ]
    files.append((3, "console.log", 1, ""))
    columns = ("run_id", "file_path", "size_bytes", "file_text", "modified_at")
    rows = [dict(zip(columns, (*file, at(hour)))) for hour, file in enumerate(files)]
    assert sorted(
        runs.run_audit(spark, append_table_file(tmp_path, "run_files", rows)).collect()
    ) == [
        (1, "complete", 10**6, 0.9, None, None, False),
        (2, "teacher_too_small", 999_999, None, None, None, True),
        (3, "no_teacher", None, None, None, None, False),
    ]


def test_best_model_history_ignores_ties_and_deletes(spark, tmp_path):
    log_rows = [
        register(1, "a", accuracy=0.7),
        register(2, "b", accuracy=0.7),
        delete(3, "a"),
    ]
    log_rows += [
        register(4, "c", accuracy=0.6),
        register(5, "d", accuracy=0.7, macro_f1=0.1),
    ]
    history_df = registry.registry_best_history(
        spark, append_table_file(tmp_path, "registry_log", log_rows)
    )
    best_models = to_indexed_pandas(history_df, "record_no")
    assert list(best_models.model_id) == ["a", "d"]
    assert best_models.beaten_at.dropna().to_dict() == {1: at(5)}
