"""CLI tests, from distilling a student model to exporting it."""

import json

import pytest

from stillroom import cli
from stillroom.models.catalog import TextModel
from tests.support import load_json


@pytest.fixture
def run(spark, capsys):
    def run_command(command, status=0):
        assert cli.main(command.split(), spark) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_command


def test_every_job_is_listed_with_description(run):
    lines = run("jobs").splitlines()
    assert len(lines) == len(cli.JOBS) and all(len(line.split()) > 4 for line in lines)


def test_rejects_invalid_options_and_arguments(run, tiny):
    assert "unknown option distill.T" in run(
        f"run distill_run --data {tiny} --set distill.T=2", 1
    )
    assert "takes no depth" in run(f"run distill_run --data {tiny} --set depth=2", 1)
    assert "needs --set model_dir" in run(f"run student_score --data {tiny}", 1)
    assert "takes no options" in run(
        f"run model_info --data {tiny} --set data.seed=1", 1
    )


def test_distill_evaluate_register_export_and_delete(spark, run, awkward_dir, tmp_path):
    data_arg = f"--data {awkward_dir}"
    registry_cmd = f"registry --dir {tmp_path}/registry"
    run(
        f"run distill_run {data_arg} --out {tmp_path}/run --set student.model_type=naive_bayes"
    )
    run(
        f"run evaluation_report {data_arg} --out {tmp_path} --set model_dir={tmp_path}/run/student"
    )
    report_path = tmp_path / "student/evaluation_report.json"
    run(
        f"{registry_cmd} register {tmp_path}/run --model-id bayes --metrics {report_path}"
    )

    best = json.loads(run(f"{registry_cmd} best classification"))
    assert best["description"] == "Naive_bayes model for classification"
    assert (
        best["metrics"]["accuracy"]
        == load_json(report_path)["student"]["metrics"]["accuracy"]
    )
    assert "naive_bayes (bayes)" in run(
        f"{registry_cmd} compare bayes --sort accuracy --desc"
    )
    run(f"{registry_cmd} list --output {tmp_path}/list.json")
    assert spark.read.json(f"{tmp_path}/list.json").first()["fidelity/mse"] > 0

    run(f"{registry_cmd} export {tmp_path}/inference")
    [exported] = load_json(tmp_path / "inference/summary.json")["exported"].values()
    assert (
        TextModel.load(spark, f"{exported['path']}/student").student.model_type
        == "naive_bayes"
    )
    assert json.loads(run(f"{registry_cmd} delete bayes x")) == {
        "deleted": ["bayes"],
        "unknown": ["x"],
    }
    assert "no model 'bayes'" in run(f"{registry_cmd} show bayes", 1)
