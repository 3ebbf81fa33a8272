"""Export registered models to a serving directory."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from stillroom.functions.sql import literal, literal_list
from stillroom.registry.entries import IDENTITY_COLUMNS
from stillroom.registry.ranking import MAX_SLOTS, OVERALL_SLOT, get_best_per_slot
from stillroom.sources import files
from stillroom.sources.stored import new_version
from stillroom.sources.tables import collect_bounded, create_local_df

log = logging.getLogger(__name__)

# Maps each artifact path field to its name in the export directory.
_ARTIFACT_NAMES = {
    "model_path": "student",
    "vectorizer_path": "vectorizer",
    "config_path": "config.json",
}
_MODEL_INFO_FIELDS = (
    *IDENTITY_COLUMNS,
    "description",
    *_ARTIFACT_NAMES,
    "created_at",
    "metrics",
)
_EXPORT_RESULT_SCHEMA = """task_type string, model_type string, model_id string, model_path string,
    vectorizer_path string, config_path string, exported boolean, export_key string,
    export_path string"""


def _load(entries_df: DataFrame) -> list[dict[str, Any]]:
    table = collect_bounded(
        entries_df.selectExpr(*_MODEL_INFO_FIELDS), "models to export", MAX_SLOTS
    )
    return [{**entry, "metrics": dict(entry["metrics"])} for entry in table.to_pylist()]


def _export_entry(
    spark: SparkSession, entry: dict[str, Any], export_dir: str, copy_files: bool
) -> None:
    for required_field in ("model_path", "vectorizer_path"):
        if entry[required_field] is None or (
            copy_files and not files.exists(spark, entry[required_field])
        ):
            raise FileNotFoundError(
                f"model {entry['model_id']} has nothing at its {required_field}"
            )
    copied_paths = {}
    for field, name in _ARTIFACT_NAMES.items():
        source = entry[field]
        if (
            copy_files
            and source
            and source not in copied_paths
            and files.exists(spark, source)
        ):
            copied_paths[source] = f"{export_dir}/{name}"
            files.copy(spark, source, copied_paths[source])
    paths = {
        field: copied_paths.get(entry[field], entry[field]) for field in _ARTIFACT_NAMES
    }
    files.write_json(spark, f"{export_dir}/model_info.json", {**entry, **paths})


def export_model(
    entries_df: DataFrame,
    model_id: str,
    path: str,
    with_metrics: bool = True,
    copy_files: bool = False,
) -> str:
    """Export one model as a new version under ``path`` and return the version directory.

    The export records the model's artifact paths; with ``copy_files`` it also copies the artifacts.
    """
    matches = _load(entries_df.filter(f"model_id = {literal(model_id)}"))
    if not matches:
        raise ValueError(f"there is no model {model_id!r} in the registry")
    if not with_metrics:
        del matches[0]["metrics"]
    with new_version(entries_df.sparkSession, path) as version_dir:
        _export_entry(entries_df.sparkSession, matches[0], version_dir, copy_files)
    return version_dir


def export_best(
    entries_df: DataFrame,
    path: str,
    tasks: Sequence[str] = (),
    model_types: Sequence[str] = (),
    copy_files: bool = False,
) -> DataFrame:
    """Export the best model per task and model type, and return the status of each export.

    The exports are written as a new version under ``path``, then ``path/summary.json`` is updated
    to point to them. Failed exports are reported there, with no fallback to the next-best model.
    """
    spark = entries_df.sparkSession
    best_df = get_best_per_slot(entries_df).filter(f"slot != '{OVERALL_SLOT}'")
    for column, values in (("task_type", tasks), ("slot", model_types)):
        if values:
            best_df = best_df.filter(f"{column} IN ({literal_list(values)})")

    results = []
    summary = {"exported": {}, "failed": {}}
    with new_version(spark, path) as version_dir:
        for entry in _load(best_df):
            task = entry["task_type"]
            model_type = entry["model_type"]
            key = f"{task}_{model_type}"
            relative_path = f"{task}/{files.sanitize_file_name(model_type)}"
            identity = {name: entry[name] for name in IDENTITY_COLUMNS}
            try:
                _export_entry(
                    spark, entry, f"{version_dir}/{relative_path}", copy_files
                )
                summary["exported"][key] = {
                    **identity,
                    "path": f"{version_dir}/{relative_path}",
                }
            except FileNotFoundError as error:
                log.warning("%s was not exported: %s", key, error)
                summary["failed"][key] = {**identity, "reason": str(error)}
                relative_path = None
            results.append(
                {
                    **entry,
                    "exported": bool(relative_path),
                    "export_key": key,
                    "export_path": relative_path,
                }
            )
    files.write_json(spark, f"{path}/summary.json", summary)
    return create_local_df(spark, results, _EXPORT_RESULT_SCHEMA)
