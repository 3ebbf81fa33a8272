"""Serving jobs that load saved or exported students using only their model directories."""

from __future__ import annotations

import json
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stillroom.functions.sql import quote_identifier
from stillroom.models.catalog import TextModel, score_models
from stillroom.operators.fidelity import with_teacher_predictions
from stillroom.operators.metrics import full_metrics
from stillroom.options import DEFAULTS, MODEL_TYPES, TASKS, Options
from stillroom.plans.inputs import JobInputs
from stillroom.plans.students import fit_and_save_variants
from stillroom.registry.export import export_best
from stillroom.registry.store import Registry
from stillroom.session import map_concurrently
from stillroom.sources import files
from stillroom.sources.stored import store
from stillroom.sources.tables import create_local_df, read_table

_MODEL_CARD_SCHEMA = """model_type string, task_type string, c double, penalty string, alpha double,
    kernel string, var_smoothing double, n_estimators int, max_depth int, n_nodes bigint,
    n_leaves bigint, n_test bigint, accuracy double, agreement double, roc_auc double"""
_TEST_METRICS = ("accuracy", "agreement", "roc_auc")


def student_score(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    out_dir: str | None = None,
    table: str = "reviews",
    id_column: str = "review_id",
    text_column: str = "text",
) -> DataFrame:
    """Score any table of IDs and texts with a saved or exported student of any type and task."""
    texts_df = read_table(spark, data_dir, table).selectExpr(
        f"{quote_identifier(id_column)} AS review_id",
        f"{quote_identifier(text_column)} AS text",
    )
    scored_df = TextModel.load(spark, model_dir).score(texts_df).distinct()
    output_path = f"{files.output_dir(spark, out_dir)}/predictions"
    return store(scored_df.withColumnRenamed("review_id", id_column), output_path)


def student_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the type, hyperparameters and size of the saved or exported student in ``data_dir``."""
    metadata = TextModel.load(spark, data_dir).student.describe()
    metadata |= {
        f"settings.{name}": value for name, value in metadata.pop("settings").items()
    }
    rows = [
        {"name": name, "value": json.dumps(value)} for name, value in metadata.items()
    ]
    return create_local_df(spark, rows, "name string, value string")


def _load_models(inputs: JobInputs, paths: dict[str, str]) -> dict[str, TextModel]:
    spark = inputs.spark
    max_workers = inputs.options.execution.concurrent_fits
    models = map_concurrently(
        spark, partial(TextModel.load, spark), paths.values(), max_workers
    )
    return dict(zip(paths, models))


def exported_students_score(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: Options = DEFAULTS,
) -> DataFrame:
    """Fit, register and export a classifier of each type, then score the corpus with each one."""
    inputs = JobInputs(
        spark, data_dir, options.override(distill={"task": "classification"})
    )
    out_dir = files.output_dir(spark, out_dir)
    variants = {name: {"student": {"model_type": name}} for name in MODEL_TYPES}
    fit_and_save_variants(inputs, f"{out_dir}/runs", variants)
    registry = Registry(spark, f"{out_dir}/registry")
    for model_type in MODEL_TYPES:
        registry.register_run(f"{out_dir}/runs/{model_type}", model_type)
    registry.publish()
    export_best(registry.entries(), f"{out_dir}/inference", copy_files=True)

    summary = files.read_json(spark, f"{out_dir}/inference/summary.json")
    if summary["failed"]:
        raise FileNotFoundError(f"some students were not exported: {summary['failed']}")
    export_paths = {
        export["model_type"]: export["path"] for export in summary["exported"].values()
    }
    reviews_df = inputs.table("reviews").select("review_id", "split", "label", "text")
    scored_df = score_models(reviews_df, _load_models(inputs, export_paths)).distinct()
    predictions_df = scored_df.selectExpr(
        "model_id AS model_type", "* EXCEPT (model_id)"
    )
    return store(predictions_df, f"{out_dir}/predictions")


def _build_model_card(metadata: dict) -> dict:
    """Build a model card from hyperparameters and test metrics.

    Decision trees report their fitted depth and size; other models report configured values.
    """
    hyperparams = metadata["settings"]
    is_tree = metadata["model_type"] == "decision_tree"
    return {
        **hyperparams,
        **{
            name: metadata[name]
            for name in ("max_depth", "n_nodes", "n_leaves")
            if is_tree
        },
        **metadata["test"],
        "model_type": metadata["model_type"],
        "task_type": metadata["task"],
        "alpha": hyperparams.get("ridge_alpha"),
    }


def student_model_cards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: Options = DEFAULTS,
) -> DataFrame:
    """Distill a student for each supported model type and task, and return their model cards."""
    inputs, out_dir = JobInputs(spark, data_dir, options), files.output_dir(
        spark, out_dir
    )
    variants = {
        f"{task}/{model_type}": {
            "distill": {"task": task},
            "student": {"model_type": model_type},
        }
        for model_type in reversed(MODEL_TYPES)
        for task in TASKS
        if (model_type, task) != ("naive_bayes", "regression")
    }
    fit_and_save_variants(inputs, out_dir, variants)
    models = _load_models(inputs, {name: f"{out_dir}/{name}" for name in variants})

    test_df = inputs.labelled("test").join(inputs.margins(), "review_id")
    scored_df = with_teacher_predictions(
        score_models(test_df.select("label", "margin", "text"), models), 1
    )
    metrics = {
        row.model_id: row.asDict()
        for row in full_metrics(scored_df, ["model_id"]).collect()
    }
    cards = []
    for name, model in models.items():
        model_metrics = metrics.get(name, {"n": 0})
        test_metrics = {
            "n_test": model_metrics["n"],
            **{key: model_metrics.get(key) for key in _TEST_METRICS},
        }
        metadata = {**model.student.describe(), "test": test_metrics}
        files.write_json(spark, f"{out_dir}/{name}/model_info.json", metadata)
        cards.append(_build_model_card(metadata))
    return create_local_df(spark, cards, _MODEL_CARD_SCHEMA)
