"""Streaming jobs for teacher outputs and teacher training logs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stillroom.functions.probability import logit_margin, sigmoid_with_temperature
from stillroom.functions.sql import literal
from stillroom.operators.ordering import latest
from stillroom.operators.training_logs import (
    early_stopping_decisions,
    validation_losses,
)
from stillroom.options import DEFAULTS, Options
from stillroom.sources.files import output_dir
from stillroom.sources.stored import VersionedTable
from stillroom.sources.tables import read_stream
from stillroom.streaming.runner import for_each_batch
from stillroom.streaming.state import for_each_changed_key

_TARGETS_SCHEMA = """review_id bigint, checkpoint_name string, scored_at timestamp, usable boolean,
    soft_prob_1 double, teacher_class int"""
_DECISIONS_SCHEMA = """run_id bigint, stop_epoch int, reason string, best_epoch int,
    best_loss double, batch_no bigint"""


def stream_teacher_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: Options = DEFAULTS,
) -> DataFrame:
    """Upsert the latest soft target for each review. Teacher outputs may arrive out of order."""
    out_dir = output_dir(spark, out_dir)
    keep_latest = partial(latest, keys=["review_id"], order="scored_at")
    table = VersionedTable(
        spark, f"{out_dir}/soft_targets", _TARGETS_SCHEMA, keep_latest
    ).owned()
    stream_df = (
        read_stream(
            spark, data_dir, "teacher_logits", options.execution.files_per_batch
        )
        .selectExpr("* EXCEPT (logits)", f"{logit_margin('logits')} AS margin")
        .selectExpr(
            "* EXCEPT (margin)",
            "margin IS NOT NULL AS usable",
            f"{sigmoid_with_temperature('margin', options.distill.temperature)} AS soft_prob_1",
            "int(margin > 0) AS teacher_class",
        )
    )

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        table.append(keep_latest(batch_df), batch_id)

    for_each_batch(stream_df, out_dir, upsert)
    return table.read()


def stream_early_stopping(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: Options = DEFAULTS,
) -> DataFrame:
    """Update each teacher run's early-stopping decision as its training logs arrive."""
    out_dir = output_dir(spark, out_dir)
    keep_latest = partial(latest, keys=["run_id"], order="batch_no")
    table = VersionedTable(
        spark, f"{out_dir}/decisions", _DECISIONS_SCHEMA, keep_latest
    ).owned()

    def upsert(runs_df: DataFrame, batch_id: int) -> None:
        losses_df = validation_losses(
            runs_df.selectExpr("run_id", "tag", "inline(seen)")
        )
        decisions_df = early_stopping_decisions(losses_df, options.teacher).drop(
            "n_walked"
        )
        table.append(
            decisions_df.selectExpr("*", f"{literal(batch_id)} AS batch_no"), batch_id
        )

    stream_df = read_stream(
        spark, data_dir, "scalar_logs", options.execution.files_per_batch
    )
    for_each_changed_key(
        stream_df.filter("tag = 'val/loss'"), ["run_id", "tag"], out_dir, upsert
    )
    return table.read().drop("batch_no")
