"""Jobs that populate, query, update and export the model registry.

Jobs that update the registry store it in ``<out_dir>/registry``; the others read the log directly.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stillroom.functions.sql import literal
from stillroom.operators import run_folders
from stillroom.operators.metrics import classification_metrics
from stillroom.operators.periods import quarters
from stillroom.options import Options
from stillroom.plans.evaluation import binary_metrics
from stillroom.plans.inputs import JobInputs
from stillroom.plans.students import LOGISTIC, fit_and_save
from stillroom.registry import ranking
from stillroom.registry.entries import (
    parse_events,
    comparison,
    filter_entries,
    to_model_id_df,
    sort_listing,
    build_listing,
    get_live_entries,
    find_stale_files,
    count_by_type,
)
from stillroom.registry.export import export_best
from stillroom.registry.metrics_file import write_metrics_file
from stillroom.registry.store import Registry
from stillroom.session import map_concurrently
from stillroom.sources import files
from stillroom.sources.records import write_records
from stillroom.sources.stored import VersionedTable, current_version, new_version, store
from stillroom.sources.tables import create_local_df, read_table

log = logging.getLogger(__name__)

_DISTILL_RESULT_SCHEMA = """model_id string, n_test bigint, accuracy double, macro_f1 double,
    incumbent_id string, incumbent_accuracy double, exported_id string, n_live bigint"""


def _read_live_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_live_entries(parse_events(read_table(spark, data_dir, "registry_log")))


def _sync_registry(spark: SparkSession, data_dir: str, out_dir: str) -> Registry:
    registry = Registry(spark, f"{out_dir}/registry")
    registry.apply(read_table(spark, data_dir, "registry_log"))
    return registry


def _write_report(rows: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    spark = rows.sparkSession
    rows = files.checkpoint_df(rows)
    with new_version(
        spark, f"{files.output_dir(spark, out_dir)}/report"
    ) as version_dir:
        write_records(sort_listing(rows), f"{version_dir}/{name}")
    return rows


def registry_apply_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the logged register and delete commands into the registry and return its entries."""
    out_dir = files.output_dir(spark, out_dir)
    registry = _sync_registry(spark, data_dir, out_dir)
    registry.publish()
    store(registry.unknown_deletes(), f"{out_dir}/unknown_deletes")
    return registry.entries().selectExpr(
        "* EXCEPT (config, metrics)",
        "metrics['accuracy'] AS accuracy",
        "metrics['fidelity'] AS fidelity",
    )


def registry_parallel_writers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_writers: int = 3
) -> DataFrame:
    """Apply the log to one registry with concurrent writers and return the stored history.

    Events are partitioned across writers by event ID. To simulate independent runs, each writer
    uses its own ``Registry`` instance, commits its events in quarterly batches and then publishes.
    """
    path = f"{files.output_dir(spark, out_dir)}/registry"
    commands = read_table(spark, data_dir, "registry_log")
    periods = quarters(commands, "created_at")
    writer_expr = f"int(pmod(event_id, {n_writers}))"

    def run_writer(writer_no: int) -> None:
        registry = Registry(spark, path)
        shard = commands.filter(f"{writer_expr} = {writer_no}")
        for quarter in periods:
            registry.apply(shard.filter(quarter.holds("created_at")))
        registry.publish()

    map_concurrently(spark, run_writer, range(n_writers), n_writers)
    history = Registry(spark, path).history()
    entries = get_live_entries(history)
    best_models = (
        ranking.get_best_per_slot(entries)
        .selectExpr("event_id", "true AS wins")
        .distinct()
    )
    return (
        history.filter("revision = 0")
        .join(entries.selectExpr("event_id", "true AS stands"), "event_id", "left")
        .join(best_models, "event_id", "left")
        .selectExpr(
            *(
                "event_id",
                "model_id",
                "event_kind",
                f"{writer_expr} AS writer_no",
                "commit_no",
            ),
            "stands IS NOT NULL AS is_entry",
            "wins IS NOT NULL AS is_best",
        )
    )


def registry_register_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    runs_dir: str = "outputs",
) -> DataFrame:
    """Register the students found in the listed run directories, and report incomplete runs."""
    out_dir = files.output_dir(spark, out_dir)
    run_entries = run_folders.build_registry_entries(
        read_table(spark, data_dir, "run_files"), runs_dir
    )
    runs = store(run_entries, f"{out_dir}/runs", partition_by=["status"])
    registry = Registry(spark, f"{out_dir}/registry")
    registry.upsert(runs.filter("status = 'registered'"))
    registry.publish()
    return runs.selectExpr(
        "run_id",
        "status",
        "model_id",
        "model_type",
        "task_type",
        "description",
        "if(metrics IS NULL, NULL, size(metrics)) AS n_metrics",
        "metrics['accuracy'] AS accuracy",
    )


def registry_metrics_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the live models' metrics as one wide CSV table, and return its cells."""
    output_path = f"{files.output_dir(spark, out_dir)}/model_metrics"
    return write_metrics_file(_read_live_entries(spark, data_dir), output_path)


def registry_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the live models by task and model type."""
    return count_by_type(_read_live_entries(spark, data_dir))


def registry_stale_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List files of deleted or replaced models that no live entry uses, without removing them."""
    return find_stale_files(read_table(spark, data_dir, "registry_log"))


def registry_list(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    task: str | None = "classification",
    model_type: str | None = None,
    metrics: Sequence[str] | None = ("accuracy", "macro_f1", "fidelity"),
    sort_by: str | None = "accuracy",
    descending: bool = True,
    output_name: str = "models.csv",
) -> DataFrame:
    """Write a CSV or JSON listing of the live models, sorted by a metric."""
    entries = filter_entries(_read_live_entries(spark, data_dir), task, model_type)
    fields = ("model_id", "model_type", *(() if task else ("task_type",)))
    listing = build_listing(entries, metrics, sort_by, descending, fields)
    return _write_report(listing, out_dir, output_name)


def registry_compare(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_ids: Sequence[str] | None = None,
    metrics: Sequence[str] = ("accuracy", "fidelity"),
    sort_by: str = "fidelity",
    output_name: str = "comparison.csv",
) -> DataFrame:
    """Look up model IDs (by default, all with logged scores) and compare the live models."""
    requested = (
        read_table(spark, data_dir, "student_scores")
        if model_ids is None
        else model_ids
    )
    if not isinstance(requested, DataFrame) and not requested:
        raise ValueError("name the models to compare")
    ids = files.checkpoint_df(to_model_id_df(spark, requested))
    report = comparison(
        _read_live_entries(spark, data_dir), ids, metrics=metrics, sort_by=sort_by
    )
    live_models = _write_report(report, out_dir, output_name).selectExpr(
        "*", "true AS is_live"
    )
    trailing_columns = [
        name for name in ("chart_label", "place") if name in live_models.columns
    ]
    return ids.join(live_models, "model_id", "left").selectExpr(
        "model_id",
        "is_live IS NOT NULL AS is_live",
        f"* EXCEPT (model_id, is_live, {', '.join(trailing_columns)})",
        *trailing_columns,
    )


def registry_best_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write an index of the best model per task and model type, and per task overall."""
    output_path = f"{files.output_dir(spark, out_dir)}/best_models.json"
    return ranking.write_index(_read_live_entries(spark, data_dir), output_path).drop(
        "event_id"
    )


def registry_best_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of best-model changes as models were registered."""
    return ranking.get_best_model_history(
        parse_events(read_table(spark, data_dir, "registry_log"))
    )


def registry_export_best(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tasks: Sequence[str] = (),
    model_types: Sequence[str] = (),
) -> DataFrame:
    """Export the best model of each task and type to an inference directory, with a summary."""
    output_path = f"{files.output_dir(spark, out_dir)}/inference"
    return export_best(
        _read_live_entries(spark, data_dir), output_path, tasks, model_types
    )


def registry_delete_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Delete models (by default, the best in each slot) and report each affected slot's new best.

    The default selection is saved in ``out_dir``, so a retry does not also delete the replacements.
    """
    out_dir = files.output_dir(spark, out_dir)
    registry = _sync_registry(spark, data_dir, out_dir)
    best_models = ranking.get_best_per_slot(registry.entries()).select(
        "task_type", "slot", "model_id"
    )
    if model_ids is not None:
        previous_best = files.checkpoint_df(best_models)
    elif current_version(spark, f"{out_dir}/withdrawn"):
        previous_best = VersionedTable(spark, f"{out_dir}/withdrawn").read()
    else:
        previous_best = store(best_models, f"{out_dir}/withdrawn")
    ids = to_model_id_df(spark, previous_best if model_ids is None else model_ids)
    unknown_ids = registry.delete(ids)
    if model_ids is not None:
        for row in unknown_ids.collect():
            log.warning("there is no model %r to delete", row.model_id)
    affected_slots = previous_best.join(ids, "model_id").selectExpr(
        "task_type", "slot", "model_id AS deleted_id"
    )
    return affected_slots.join(
        registry.publish(), ["task_type", "slot"], "left"
    ).selectExpr(
        *affected_slots.columns,
        "model_id AS next_id",
        "primary_value AS next_value",
        "coalesce(n_candidates, 0) AS n_left",
    )


def registry_refresh_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the classifiers' registered accuracy and macro F1 from their logged test scores."""
    registry = _sync_registry(spark, data_dir, files.output_dir(spark, out_dir))
    before = files.checkpoint_df(
        filter_entries(registry.entries(), "classification", None)
        .join(binary_metrics(spark, data_dir), "model_id", "left")
        .selectExpr(
            "model_id",
            "metrics['accuracy'] AS old_accuracy",
            "n IS NOT NULL AS refreshed",
            "coalesce(n, 0) AS n_test",
            "map('accuracy', accuracy, 'macro_f1', macro_f1) AS measured",
        )
    )
    registry.merge_metrics(before.filter("refreshed"))
    registry.publish()
    after = registry.entries().selectExpr(
        "model_id",
        "metrics['accuracy'] AS accuracy",
        "metrics['macro_f1'] AS macro_f1",
        "size(metrics) AS n_metrics",
    )
    return before.drop("measured").join(after, "model_id")


def distill_register_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: Options = LOGISTIC,
    model_id: str = "new_linear",
) -> DataFrame:
    """Distill, evaluate and register a classifier, then refresh the models exported for inference.

    The student is saved to ``<out_dir>/run`` first, so it is retained if registration fails.
    """
    inputs = JobInputs(spark, data_dir, options)
    out_dir = files.output_dir(spark, out_dir)
    run_dir = f"{out_dir}/run"
    task = options.distill.task
    model_type = options.student.model_type
    if task != "classification":
        raise ValueError("this job evaluates and registers classifiers")
    scored = fit_and_save(inputs, run_dir).model.score(inputs.labelled("test"))
    test_metrics = classification_metrics(scored, []).first().asDict()
    files.write_json(spark, f"{run_dir}/metrics.json", test_metrics)

    registry = _sync_registry(spark, data_dir, out_dir)
    incumbent = ranking.get_best_entry(registry.entries(), task, model_type)
    try:
        registry.register_run(run_dir, model_id)
    except Exception:
        log.exception(
            "%s was not registered; its student remains in %s", model_id, run_dir
        )
        raise
    best_models = registry.publish()
    export_best(registry.entries(), f"{out_dir}/inference", tasks=[task])
    slot_filter = f"task_type = {literal(task)} AND slot = {literal(model_type)}"
    exported = best_models.filter(slot_filter).first()
    result = {
        **test_metrics,
        "model_id": model_id,
        "n_test": test_metrics["n"],
        "incumbent_id": incumbent and incumbent.model_id,
        "incumbent_accuracy": incumbent and incumbent.primary_value,
        "exported_id": exported.model_id,
        "n_live": registry.entries().count(),
    }
    return create_local_df(spark, [result], _DISTILL_RESULT_SCHEMA)
