"""Persist a run's options in its directory and validate them on resume."""

from __future__ import annotations

from dataclasses import asdict, replace

from pyspark.sql import SparkSession

from stillroom.options import DEFAULTS, Options
from stillroom.sources import files


def save_options(spark: SparkSession, run_dir: str, options: Options) -> None:
    """Write the options to ``config.json`` so the run can be reproduced."""
    files.write_json(spark, f"{run_dir}/config.json", asdict(options))


def pin_options(spark: SparkSession, run_dir: str, options: Options) -> None:
    """Save a resumable job's options, and raise on resume if any but ``execution`` have changed."""
    if not files.exists(spark, f"{run_dir}/config.json"):
        save_options(spark, run_dir, options)
        return
    saved_options = DEFAULTS.override(
        **files.read_json(spark, f"{run_dir}/config.json")
    )
    if replace(saved_options, execution=options.execution) != options:
        raise ValueError(f"{run_dir} was started with other options; use a new folder")
