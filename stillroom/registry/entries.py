"""Derive live registry entries from the event log, and build listings and comparisons."""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stillroom.functions.json_values import extract_finite_numbers
from stillroom.functions.sql import to_columns, literal, quote_identifier
from stillroom.operators.ordering import latest, with_row_number, with_next_value
from stillroom.sources.tables import collect_bounded, create_local_df

IDENTITY_COLUMNS = ("model_id", "model_type", "task_type")
BASE_METRICS = ("accuracy", "fidelity")
MAX_METRIC_NAMES = 10_000

# A corrected event keeps its id and timestamp, and gets a higher revision.
EVENT_ORDER = ("created_at", "event_id", "revision")


def parse_events(log_df: DataFrame) -> DataFrame:
    """Deduplicate the log by ``event_id`` and parse ``metrics`` into a map of finite numbers."""
    return log_df.dropDuplicates(["event_id"]).selectExpr(
        "* EXCEPT (metrics)",
        f"{extract_finite_numbers('metrics')} AS metrics",
        "string(NULL) AS config",
        "0 AS revision",
    )


def get_live_entries(events_df: DataFrame) -> DataFrame:
    """Return the models whose latest event is a registration, with their registration counts."""
    count_expr = "count_if(event_kind = 'register' AND revision = 0) AS n_registrations"
    latest_df = latest(events_df, ["model_id"], EVENT_ORDER, count_expr)
    return latest_df.filter("event_kind = 'register'").drop("event_kind", "revision")


def find_stale_files(log_df: DataFrame) -> DataFrame:
    """Return files referenced only by deleted or replaced registrations, each with its last use."""
    paths_array = "array(model_path, vectorizer_path, config_path)"
    paths_expr = f"array_except({paths_array}, array('', NULL)) AS paths"
    events_df = log_df.selectExpr(
        "event_id", "event_kind", "model_id", "created_at", paths_expr
    )
    order_by = ["created_at", "event_id"]
    event_struct = "struct(created_at, event_id, event_kind)"
    with_next_df = with_next_value(
        events_df.dropDuplicates(["event_id"]), ["model_id"], order_by, event_struct
    )
    return (
        with_next_df.filter("event_kind = 'register'")
        .selectExpr(
            "explode(paths) AS file_path", "struct(next, model_id, event_id) AS use"
        )
        .groupBy("file_path")
        .agg(
            *to_columns(
                "max(use) AS last",
                "count(*) AS n_registrations",
                "count(use.next) AS ended",
            )
        )
        .filter("ended = n_registrations")
        .selectExpr(
            "file_path",
            "last.model_id",
            "last.event_id",
            "if(last.next.event_kind = 'delete', 'deleted', 'replaced') AS reason",
            "last.next.created_at AS unused_since",
            "n_registrations",
        )
    )


def filter_entries(
    entries_df: DataFrame, task: str | None, model_type: str | None
) -> DataFrame:
    """Filter entries by task and model type; None matches any value."""
    for column, value in (("task_type", task), ("model_type", model_type)):
        if value is not None:
            entries_df = entries_df.filter(f"{column} = {literal(value)}")
    return entries_df


def count_by_type(entries_df: DataFrame) -> DataFrame:
    """Count live models per task and model type, with the oldest and newest registration times."""
    return entries_df.groupBy("task_type", "model_type").agg(
        *to_columns(
            "count(*) AS n_models",
            "min(created_at) AS oldest_at",
            "max(created_at) AS newest_at",
        )
    )


def to_model_id_df(
    spark: SparkSession, model_ids: Sequence[str] | DataFrame
) -> DataFrame:
    """Return distinct ``model_id`` values from a list, or from a DataFrame of any size."""
    if not isinstance(model_ids, DataFrame):
        rows = [{"model_id": model_id} for model_id in model_ids]
        model_ids = create_local_df(spark, rows, "model_id string")
    return model_ids.selectExpr("model_id").distinct()


def collect_metric_names(entries_df: DataFrame) -> list[str]:
    """Return the base metric names, then the entries' other metric names in code point order."""
    names_df = entries_df.selectExpr("explode(map_keys(metrics)) AS name").distinct()
    names = collect_bounded(names_df, "metric names", MAX_METRIC_NAMES)[
        "name"
    ].to_pylist()
    return [*BASE_METRICS, *sorted(set(names) - {*IDENTITY_COLUMNS, *BASE_METRICS})]


def metric_column_exprs(names: Sequence[str]) -> list[str]:
    """Build SQL expressions that select each named metric as a column."""
    return [f"metrics[{literal(name)}] AS {quote_identifier(name)}" for name in names]


def build_listing(
    entries_df: DataFrame,
    metrics: Sequence[str] | None = None,
    sort_by: str | None = None,
    descending: bool = False,
    fields: Sequence[str] = IDENTITY_COLUMNS,
) -> DataFrame:
    """Select the entries' fields and metrics (all by default) as columns.

    ``sort_by`` names a field or any metric, and adds each row's rank as ``place``, with nulls
    last. An unknown name emits a warning and leaves the listing unsorted.
    """
    metrics = collect_metric_names(entries_df) if metrics is None else metrics
    columns = [
        *fields,
        *metric_column_exprs([name for name in metrics if name not in fields]),
    ]
    if sort_by not in (None, *fields, *metrics) and sort_by not in collect_metric_names(
        entries_df
    ):
        warnings.warn(f"there is no column {sort_by!r} to sort by", stacklevel=2)
        sort_by = None
    if sort_by is None:
        return entries_df.selectExpr(*columns)
    sort_expr = sort_by if sort_by in fields else f"metrics[{literal(sort_by)}]"
    direction = F.desc_nulls_last if descending else F.asc_nulls_last
    keyed_df = entries_df.selectExpr(*fields, "metrics", f"{sort_expr} AS sort_key")
    return with_row_number(keyed_df, [direction("sort_key"), "model_id"]).selectExpr(
        *columns, "place"
    )


def sort_listing(df: DataFrame) -> DataFrame:
    """Sort a listing by ``place``, if present, for display or file output."""
    return df.orderBy("place") if "place" in df.columns else df


def comparison(
    entries_df: DataFrame,
    model_ids: Sequence[str] | DataFrame | None = None,
    task: str | None = None,
    model_type: str | None = None,
    metrics: Sequence[str] | None = None,
    sort_by: str | None = None,
    descending: bool = True,
) -> DataFrame:
    """List models selected by id, or otherwise by task, with a ``chart_label`` for a bar chart."""
    if isinstance(model_ids, DataFrame) or model_ids:
        selected_df = entries_df.join(
            to_model_id_df(entries_df.sparkSession, model_ids), "model_id", "left_semi"
        )
    elif task is not None:
        selected_df = filter_entries(entries_df, task, model_type)
    else:
        raise ValueError("name the models to compare, or a task")
    labelled_df = selected_df.selectExpr(
        "*", "concat(model_type, ' (', model_id, ')') AS chart_label"
    )
    return build_listing(
        labelled_df,
        metrics,
        sort_by,
        descending,
        (*IDENTITY_COLUMNS, "model_path", "chart_label"),
    )
