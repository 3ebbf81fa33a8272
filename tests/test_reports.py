"""Test the files that reporting jobs write alongside their returned DataFrames."""

import json

import pytest
from pyspark.errors import AnalysisException

from stillroom.plans import runs, scoring
from stillroom.sources.stored import VersionedTable, current_version
from tests.support import (
    append_table_file,
    assert_same_rows,
    at,
    to_indexed_pandas,
    load_json,
    local,
)


def test_writes_nested_report_for_each_saved_tree(spark, awkward_dir, tmp_path):
    report_df = scoring.evaluation_report(spark, awkward_dir, str(tmp_path))
    for (model_id, side), row in to_indexed_pandas(
        report_df, ["model_id", "side"]
    ).iterrows():
        report = load_json(tmp_path / model_id / "evaluation_report.json")
        assert report[side]["metrics"]["precision"] == row.precision_1
        assert report["fidelity"] == {"test_agreement": row.test_agreement}


def test_evaluation_requires_student_and_vectorizer(spark, awkward_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="vectorizer"):
        scoring.evaluation_report(spark, awkward_dir, vectorizer_dir=str(tmp_path))
    with pytest.raises(AnalysisException, match="saved_nodes"):
        scoring.evaluation_report(
            spark, awkward_dir, model_dir=str(tmp_path), vectorizer_dir=awkward_dir
        )


def test_tree_rules_writes_text_and_rejects_forests(spark, awkward_dir, tmp_path):
    rules = to_indexed_pandas(
        scoring.tree_rules(spark, awkward_dir, str(tmp_path), "stump"), "turns"
    )
    [tree_file] = local(current_version(spark, f"{tmp_path}/trees")).glob(
        "model_id=stump/*.txt"
    )
    expected = []
    for operator, (_, rule) in zip(["<=", "> "], rules.iterrows()):
        weights = f"[{rule.weight_0:.2f}, {rule.weight_1:.2f}]"
        expected.append(f"|--- {rule.terms[0]} {operator} {rule.thresholds[0]:.4f}")
        expected.append(f"|   |--- weights: {weights} class: {rule.student_class}")
    assert tree_file.read_text().splitlines() == expected
    with pytest.raises(ValueError, match="no saved decision tree"):
        scoring.tree_rules(spark, awkward_dir, model_id="woods")


def test_metric_log_append_is_idempotent(spark, tiny, tmp_path):
    first_run_df = runs.metric_log_append(spark, tiny, str(tmp_path))
    assert_same_rows(runs.metric_log_append(spark, tiny, str(tmp_path)), first_run_df)


def test_updated_report_is_appended_and_only_latest_is_returned(spark, tmp_path):
    for hour, value in enumerate((0.5, 0.9)):
        report = {
            "file_path": "evaluation_report.json",
            "file_text": json.dumps({"acc": value}),
        }
        data_dir = append_table_file(
            tmp_path, "run_files", [{"run_id": 1, "modified_at": at(hour), **report}]
        )
        [row] = runs.metric_log_append(spark, data_dir, data_dir).collect()
        assert row[:3] == (1, "eval/acc", value)
    assert VersionedTable(spark, f"{data_dir}/scalar_log").read().count() == 2


def test_writes_reports_for_empty_test_split(spark, awkward_dir, tmp_path):
    append_table_file(tmp_path, "teacher_logits", [])
    data_dir = append_table_file(tmp_path, "reviews", [])
    rows = scoring.evaluation_report(
        spark, data_dir, data_dir, model_dir=awkward_dir
    ).collect()
    assert {row.side for row in rows if row.model_id == "stump"} == {
        "teacher",
        "student",
    }
    assert {row[2:] for row in rows} == {(*[0] * 9, 0.5, 0)}
    assert load_json(tmp_path / "stump/evaluation_report.json")["fidelity"] == {
        "test_agreement": 0
    }
