"""Test the persisted registry: idempotency, restarts, deletes, metrics files and exports."""

import json

import pytest

from stillroom.models.catalog import TextModel, require_saved_model
from stillroom.plans import registry as jobs
from stillroom.plans import registry_sql
from stillroom.plans.inputs import JobInputs
from stillroom.registry import entries, export, metrics_file, ranking
from stillroom.registry.store import Registry
from stillroom.sources import files
from stillroom.sources.records import read_records
from stillroom.sources.stored import current_version, new_version
from stillroom.sources.tables import SCHEMAS, create_local_df
from tests import awkward
from tests.support import (
    append_table_file,
    assert_same_rows,
    at,
    to_indexed_pandas,
    load_json,
    run_duckdb_query,
)


def register(event_id, model_id, model_type="linear", **metrics):
    return {
        **delete(event_id, model_id),
        "event_kind": "register",
        "model_type": model_type,
        "task_type": "classification",
        "model_path": f"models/{model_id}",
        "vectorizer_path": None if model_type == "svm" else f"models/{model_id}",
        "metrics": json.dumps(metrics),
    }


def delete(event_id, model_id):
    ordering_fields = {"event_id": event_id, "created_at": at(event_id)}
    return {"event_kind": "delete", "model_id": model_id, **ordering_fields}


REGISTRY_LOG = [
    delete(0, "b"),
    register(1, "a", accuracy=0.9, f1=0.1),
    register(2, "b", accuracy=0.8, f1=0.7),
    register(3, "c", "svm", accuracy=0.85),
    delete(4, "nobody"),
]


def live(spark, log):
    return entries.get_live_entries(
        entries.parse_events(create_local_df(spark, log, SCHEMAS["registry_log"]))
    )


def test_overlapping_log_batches_match_full_replay(spark, awkward_dir, tmp_path):
    log = awkward.tables()["registry_log"]
    for batch_id, batch in enumerate([log[100:], log[:60], log[40:120]]):
        input_dir = append_table_file(
            tmp_path / f"portion-{batch_id}", "registry_log", batch
        )
        actual_df = jobs.registry_apply_log(spark, input_dir, str(tmp_path))
    assert_same_rows(
        actual_df, run_duckdb_query(awkward_dir, registry_sql.LIVE_ENTRIES)
    )


def test_delete_promotes_next_best_model_and_reports_unknown_ids(spark, tmp_path):
    registry = Registry(spark, str(tmp_path))
    assert registry.entries().count() == 0 and registry.publish().count() == 0
    registry.apply(create_local_df(spark, REGISTRY_LOG, SCHEMAS["registry_log"]))
    assert {row.model_id for row in registry.unknown_deletes().collect()} == {
        "b",
        "nobody",
    }
    remaining_df = registry.entries().where("model_id != 'a'")
    assert [row.model_id for row in registry.delete(["a", "zz"]).collect()] == ["zz"]
    assert_same_rows(registry.entries(), remaining_df)
    registry.publish()
    assert load_json(tmp_path / "best_models.json") == {
        "classification": {"best_overall": "c", "linear": "b", "svm": "c"},
        "regression": {},
    }
    assert (
        registry.get("a") is None
        and ranking.get_best_entry(remaining_df, "regression") is None
    )


def test_repeated_delete_is_reported_as_unknown(spark, tmp_path):
    registry = Registry(spark, str(tmp_path))
    log = [
        register(1, "a"),
        delete(2, "a"),
        delete(3, "a"),
        register(4, "a"),
        delete(5, "a"),
    ]
    registry.apply(create_local_df(spark, log, SCHEMAS["registry_log"]))
    assert [row.event_id for row in registry.unknown_deletes().collect()] == [3]


def test_delete_is_idempotent_and_keeps_files_consistent(spark, tmp_path):
    data_dir = append_table_file(tmp_path, "registry_log", REGISTRY_LOG)
    path = f"{tmp_path}/registry"
    first_result = jobs.registry_delete_models(spark, data_dir, data_dir).toArrow()
    assert_same_rows(
        jobs.registry_delete_models(spark, data_dir, data_dir), first_result
    )
    metrics_df = metrics_file.read_metrics_file(spark, f"{path}/model_metrics")
    for df in (metrics_df, Registry(spark, path).entries()):
        assert {row.model_id for row in df.collect()} == {"b"}
    assert set(load_json(f"{path}/best_models.json")["classification"].values()) == {
        "b"
    }


def test_stale_files_lists_unreferenced_paths(spark, tmp_path):
    update_event = {
        **register(5, "a"),
        "model_path": "models/a2",
        "vectorizer_path": "models/c",
    }
    log = [*REGISTRY_LOG, update_event, delete(6, "b"), delete(7, "b"), delete(8, "c")]
    stale_df = jobs.registry_stale_files(
        spark, append_table_file(tmp_path, "registry_log", log * 2)
    )
    assert to_indexed_pandas(stale_df, "file_path").reset_index().values.tolist() == [
        ["models/a", "a", 1, "replaced", at(5), 1],
        ["models/b", "b", 2, "deleted", at(6), 1],
    ]


def test_merge_metrics_is_idempotent_across_log_replays(spark, tmp_path):
    registry = Registry(spark, str(tmp_path))
    log_df = create_local_df(spark, REGISTRY_LOG, SCHEMAS["registry_log"])
    rows = [
        {"model_id": model_id, "measured": {"accuracy": 0.5, "macro_f1": 0.4}}
        for model_id in "az"
    ]
    for _ in range(2):
        registry.apply(log_df)
        schema = "model_id string, measured map<string, double>"
        registry.merge_metrics(create_local_df(spark, rows, schema))
    entry = registry.get("a")
    assert entry.metrics == {"accuracy": 0.5, "macro_f1": 0.4, "f1": 0.1}
    assert (entry.event_id, entry.n_registrations, entry.model_path) == (
        1,
        1,
        "models/a",
    )
    assert spark.read.parquet(f"{tmp_path}/events/*").count() == len(REGISTRY_LOG) + 1


def test_register_runs_is_idempotent(spark, awkward_dir, tmp_path):
    registry = Registry(spark, f"{tmp_path}/registry")
    runs = to_indexed_pandas(
        jobs.registry_register_runs(spark, awkward_dir, str(tmp_path)), "run_id"
    )
    initial_entries = registry.entries().toArrow()
    jobs.registry_register_runs(spark, awkward_dir, str(tmp_path))
    assert_same_rows(registry.entries(), initial_entries)
    stored = to_indexed_pandas(initial_entries, "model_id")
    registered = runs.query("status == 'registered'")
    assert len(stored) == len(registered) > 0
    for run_id, model_id in registered.model_id.items():
        assert stored.model_path[model_id] == f"outputs/{run_id}/artifacts/student.pkl"
        assert not json.loads(stored.config[model_id]).keys() & {
            "data",
            "paths",
            "output_dir",
        }


def test_metrics_file_adds_columns_and_tolerates_corrupt_previous_version(
    spark, tmp_path
):
    path = str(tmp_path)
    assert metrics_file.read_metrics_file(spark, path).count() == 0
    with new_version(spark, path) as version_dir:
        # Simulate a corrupt file with bytes that are not valid CSV.
        files.write_bytes(spark, f"{version_dir}/part.csv", b'\x00\xff"\n')
    assert metrics_file.read_metrics_file(spark, path).count() == 0
    metrics_file.write_metrics_file(
        live(spark, [register(1, "a", f1=0.5, **{"": 1})]), path
    )
    metrics_df = metrics_file.write_metrics_file(
        live(spark, [register(2, "b", F1=0.1 + 0.2)]), path
    )
    assert metrics_file.read_stored_metric_names(spark, path) == [
        "accuracy",
        "fidelity",
        "",
        "F1",
        "f1",
    ]
    assert to_indexed_pandas(metrics_df, "metric").metric_value.dropna().to_dict() == {
        "F1": 0.1 + 0.2
    }
    assert_same_rows(metrics_file.read_metrics_file(spark, path), metrics_df)


@pytest.mark.parametrize("name", ["models.csv", "models.json"])
def test_written_listing_matches_returned_rows(spark, awkward_dir, tmp_path, name):
    listing_df = jobs.registry_list(
        spark, awkward_dir, str(tmp_path), task=None, output_name=name
    )
    path = f"{current_version(spark, f'{tmp_path}/report')}/{name}"
    assert_same_rows(
        read_records(spark, path, listing_df.schema), listing_df, tolerance=0
    )


def test_listing_sort_order_and_comparison_filters(spark):
    models_df = live(spark, REGISTRY_LOG)
    assert list(
        to_indexed_pandas(entries.build_listing(models_df, [], "f1"), "place").model_id
    ) == ["a", "b", "c"]
    with pytest.warns(UserWarning, match="no column 'speed'"):
        assert (
            "place"
            not in entries.build_listing(models_df, ["accuracy"], "speed").columns
        )
    with pytest.raises(ValueError, match="name the models"):
        entries.comparison(models_df, [])
    comparison_df = entries.comparison(
        models_df, task="classification", model_type="svm"
    )
    assert [row.chart_label for row in comparison_df.collect()] == ["svm (c)"]


def test_export_replaces_previous_export(spark, tmp_path):
    export.export_best(live(spark, REGISTRY_LOG), str(tmp_path))
    summary = load_json(tmp_path / "summary.json")
    assert list(summary["failed"]) == ["classification_svm"]
    info = load_json(
        f"{summary['exported']['classification_linear']['path']}/model_info.json"
    )
    assert (info["model_id"], info["metrics"]) == ("a", {"accuracy": 0.9, "f1": 0.1})

    export.export_best(
        live(spark, REGISTRY_LOG[2:]), str(tmp_path), model_types=["linear"]
    )
    summary = load_json(tmp_path / "summary.json")
    assert (
        summary["exported"]["classification_linear"]["model_id"] == "b"
        and not summary["failed"]
    )

    export_dir = export.export_model(
        live(spark, REGISTRY_LOG), "b", f"{tmp_path}/one", with_metrics=False
    )
    assert "metrics" not in load_json(f"{export_dir}/model_info.json")


def test_new_student_persists_after_failure_and_is_registered_once(
    spark, tmp_path, monkeypatch
):
    tables = awkward.tables()
    output_dir = f"{tmp_path}/out"
    for name in ("reviews", "teacher_logits", "stop_words"):
        append_table_file(tmp_path, name, tables[name])
    future_event_id = 10**6
    log = [register(1, "weak", accuracy=0.01), delete(future_event_id, "new_linear")]
    input_dir = append_table_file(tmp_path, "registry_log", log)

    def failing_copy(*args):
        raise OSError("made up by the test")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "copy", failing_copy)
        jobs.distill_register_export(spark, input_dir, output_dir)
    require_saved_model(spark, f"{output_dir}/run/student")

    result = jobs.distill_register_export(spark, input_dir, output_dir).first()
    assert (result.incumbent_id, result.exported_id, result.n_live) == (
        "weak",
        "new_linear",
        2,
    )
    registry = Registry(spark, f"{output_dir}/registry")
    registry.register_run(f"{output_dir}/run", "new_linear")
    assert registry.entries().count() == 2
    registered_model = TextModel.load(spark, registry.get("new_linear").model_path)
    scores = to_indexed_pandas(
        registered_model.score(JobInputs(spark, input_dir).labelled("test"))
    )
    assert (scores.student_class == scores.label).mean() == result.accuracy
