"""Read and write registry metrics as a wide CSV table: one row per model, one column per metric."""

from __future__ import annotations

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from stillroom.functions.sql import literal_list
from stillroom.registry.entries import (
    BASE_METRICS,
    IDENTITY_COLUMNS,
    metric_column_exprs,
    collect_metric_names,
)
from stillroom.sources.records import READ_OPTIONS, exact_names
from stillroom.sources.stored import VersionedTable, current_version
from stillroom.sources.tables import create_empty_df

log = logging.getLogger(__name__)


def read_stored_metric_names(spark: SparkSession, path: str) -> list[str] | None:
    """Return the stored table's metric column names, or None if it is missing, empty or unreadable."""
    version_dir = current_version(spark, path)
    if version_dir is None:
        return None
    try:
        # Read the header as a data row to preserve names that are empty or differ only in case.
        reader = spark.read.options(**{**READ_OPTIONS["csv"], "header": "false"})
        header = reader.csv(version_dir).first()
    except (PySparkException, Py4JJavaError):
        header = None
    required_columns = (*IDENTITY_COLUMNS, *BASE_METRICS)
    if header is None or header[: len(required_columns)] != required_columns:
        log.warning("%s holds no metrics table and counts as empty", version_dir)
        return None
    return list(header[len(IDENTITY_COLUMNS) :])


def write_metrics_file(entries_df: DataFrame, path: str) -> DataFrame:
    """Write the entries' metrics, preserving existing columns, and read them back in long format."""
    spark = entries_df.sparkSession
    distinct_names = {
        *collect_metric_names(entries_df),
        *(read_stored_metric_names(spark, path) or ()),
    }
    metric_names = [*BASE_METRICS, *sorted(distinct_names - set(BASE_METRICS))]
    with exact_names(spark, [*IDENTITY_COLUMNS, *metric_names]):
        wide_df = entries_df.selectExpr(
            *IDENTITY_COLUMNS, *metric_column_exprs(metric_names)
        )
        VersionedTable(spark, path, file_format="csv").replace(wide_df)
    return _read_unpivoted_metrics(spark, path, metric_names)


def read_metrics_file(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per stored model and metric; ``metric_value`` is null for an empty cell."""
    return _read_unpivoted_metrics(spark, path, read_stored_metric_names(spark, path))


def _read_unpivoted_metrics(
    spark: SparkSession, path: str, metric_names: list[str] | None
) -> DataFrame:
    columns = [f"metric_{i}" for i in range(len(metric_names or BASE_METRICS))]
    schema = ", ".join(
        [*(f"{x} string" for x in IDENTITY_COLUMNS), *(f"{x} double" for x in columns)]
    )
    table = VersionedTable(spark, path, schema, file_format="csv")
    wide_df = table.read() if metric_names else create_empty_df(spark, schema)
    unpivot_expr = f"posexplode(array({', '.join(columns)})) AS (i, metric_value)"
    long_df = wide_df.selectExpr(*IDENTITY_COLUMNS, unpivot_expr)
    name_expr = f"array({literal_list(metric_names or BASE_METRICS)})[i] AS metric"
    return long_df.selectExpr(
        "model_id", name_expr, "model_type", "task_type", "metric_value"
    )
