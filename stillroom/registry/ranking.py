"""Rank registered models and track the best model over time.

Classifiers rank by accuracy and then macro F1, regressors by r2 and then lower rmse. A model
missing its primary metric ranks last, and remaining ties go to the earlier registration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row

from stillroom.functions.sql import literal, literal_list
from stillroom.operators.ordering import (
    latest,
    with_range_slices,
    with_running_aggregates,
)
from stillroom.options import TASKS
from stillroom.sources import files
from stillroom.sources.tables import collect_bounded

OVERALL_SLOT = "best_overall"
MAX_SLOTS = 10_000

# Sort keys in priority order; higher is better.
_RANKING_EXPRS = (
    "coalesce(primary_value, double('-inf'))",
    """if(task_type = 'classification',
        coalesce(secondary_value, 0D), coalesce(-secondary_value, double('-inf')))""",
    "~unix_micros(created_at)",
    "~event_id",
)


def _select_candidates(entries_df: DataFrame) -> DataFrame:
    return entries_df.filter(
        f"model_type IS NOT NULL AND task_type IN ({literal_list(TASKS)})"
    ).selectExpr(
        "*",
        "metrics[if(task_type = 'classification', 'accuracy', 'r2')] AS primary_value",
        "metrics[if(task_type = 'classification', 'macro_f1', 'rmse')] AS secondary_value",
    )


def get_best_per_slot(entries_df: DataFrame) -> DataFrame:
    """Return the top-ranked entry per task and ``slot`` (a model type, or the task overall)."""
    candidates_df = _select_candidates(
        entries_df.filter(f"model_type != '{OVERALL_SLOT}'")
    ).selectExpr("*", f"explode(array(model_type, '{OVERALL_SLOT}')) AS slot")
    return latest(
        candidates_df, ["task_type", "slot"], _RANKING_EXPRS, "count(*) AS n_candidates"
    )


def get_best_entry(
    entries_df: DataFrame, task: str, model_type: str | None = None
) -> Row | None:
    """Return the best entry for a task and optional model type, or None if there is no match."""
    predicate = (
        f"task_type = {literal(task)} AND slot = {literal(model_type or OVERALL_SLOT)}"
    )
    return get_best_per_slot(entries_df).filter(predicate).first()


def write_index(entries_df: DataFrame, path: str) -> DataFrame:
    """Write the best models' ids as JSON nested by task and slot, and return those models."""
    spark = entries_df.sparkSession
    columns = (
        "task_type slot model_id event_id primary_value secondary_value n_candidates"
    )
    best_models = collect_bounded(
        get_best_per_slot(entries_df).selectExpr(*columns.split()), "slots", MAX_SLOTS
    )
    index: dict[str, dict[str, str]] = {task: {} for task in TASKS}
    for row in best_models.sort_by("slot").to_pylist():
        index[row["task_type"]][row["slot"]] = row["model_id"]
    files.replace_json(spark, path, index)
    return spark.createDataFrame(best_models)


def get_best_model_history(events_df: DataFrame) -> DataFrame:
    """Return the registrations that outranked all earlier ones, per task and model type."""
    keys = ["task_type", "model_type"]
    order_by = ["created_at", "event_id"]
    registrations_df = _select_candidates(
        events_df.filter("event_kind = 'register'")
    ).selectExpr(
        *keys,
        *order_by,
        "model_id",
        "primary_value",
        f"struct({', '.join(_RANKING_EXPRS)}) AS merit",
    )
    sliced_df = files.checkpoint_df(
        with_range_slices(registrations_df, [*keys, *order_by])
    )
    running_best_df = with_running_aggregates(
        sliced_df, keys, order_by, {"to_beat": ("max", "merit")}
    ).filter("merit = to_beat")
    numbered_df = with_running_aggregates(
        files.checkpoint_df(running_best_df),
        keys,
        order_by,
        {"record_no": ("sum", "1L")},
    )
    successors_df = numbered_df.selectExpr(
        *keys, "record_no - 1 AS record_no", "created_at AS beaten_at"
    )
    return numbered_df.join(successors_df, [*keys, "record_no"], "left").selectExpr(
        *keys,
        "int(record_no)",
        "event_id",
        "model_id",
        "created_at",
        "primary_value",
        "beaten_at",
    )
