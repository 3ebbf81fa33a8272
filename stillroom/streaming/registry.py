"""Streaming job that applies model registry events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stillroom.options import DEFAULTS, Options
from stillroom.registry.store import Registry
from stillroom.sources.files import output_dir
from stillroom.sources.tables import read_stream
from stillroom.streaming.runner import for_each_batch


def stream_registry_best(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: Options = DEFAULTS,
) -> DataFrame:
    """Incrementally update the stored registry and its best-model index from registry events."""
    out_dir = output_dir(spark, out_dir)
    registry = Registry(spark, f"{out_dir}/registry")
    events_df = read_stream(
        spark, data_dir, "registry_log", options.execution.files_per_batch
    )
    # The registry skips events it has already applied, so replays are safe without the batch ID.
    for_each_batch(
        events_df, out_dir, lambda batch_df, batch_id: registry.follow(batch_df)
    )
    best_models_df = registry.publish()
    return best_models_df.selectExpr(
        "task_type", "slot", "model_id", "event_id", "primary_value"
    )
