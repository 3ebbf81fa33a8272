"""Jobs that process the output files and scalar logs of previous runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stillroom.operators import run_folders, training_logs
from stillroom.options import DEFAULTS, Options
from stillroom.sources.files import checkpoint_df, output_dir
from stillroom.sources.stored import VersionedTable
from stillroom.sources.tables import read_table

_SCALAR_LOG_SCHEMA = (
    "run_id bigint, tag string, scalar_value double, logged_at timestamp"
)


def run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each run's artifacts, extract its key metrics and flag the latest teacher."""
    return run_folders.audit_runs(read_table(spark, data_dir, "run_files"))


def run_scalar_metrics(
    spark: SparkSession,
    data_dir: str,
    file_names: Sequence[str] = run_folders.EVALUATION_FILES,
) -> DataFrame:
    """Extract the scalar metrics from each run's evaluation file."""
    return run_folders.scalar_metrics(
        read_table(spark, data_dir, "run_files"), file_names
    )


def metric_log_append(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, prefix: str = "eval"
) -> DataFrame:
    """Flatten each run's latest evaluation report and append new records to the scalar log."""
    scalars_df = run_folders.flatten_reports(
        read_table(spark, data_dir, "run_files"), prefix
    )
    table = VersionedTable(
        spark, f"{output_dir(spark, out_dir)}/scalar_log", _SCALAR_LOG_SCHEMA
    )
    batch_df = checkpoint_df(scalars_df)
    table.append(
        batch_df.join(table.read(), ["run_id", "tag", "logged_at"], "left_anti")
    )
    return batch_df.select("run_id", "tag", "scalar_value", "logged_at")


def early_stopping(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Determine the early stopping epoch and the best checkpoint for each teacher run."""
    losses_df = training_logs.validation_losses(
        read_table(spark, data_dir, "scalar_logs")
    )
    decisions_df = training_logs.early_stopping_decisions(losses_df, options.teacher)
    return decisions_df.join(losses_df.groupBy("run_id").count(), "run_id").selectExpr(
        "* EXCEPT (n_walked, count)", "int(count - n_walked) AS n_after"
    )


def epoch_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate step-level training logs into loss and accuracy per run and epoch."""
    return training_logs.learning_curves(read_table(spark, data_dir, "scalar_logs"))
