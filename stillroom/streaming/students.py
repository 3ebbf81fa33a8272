"""Streaming jobs for student scores: running accuracy and daily fidelity to the teacher.

Both jobs store additive aggregates. Each micro-batch appends only its delta, so late or superseded
rows correct the metrics without a full recomputation.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stillroom.functions.probability import (
    logit_margin,
    sigmoid_with_temperature,
    clipped_neg_log,
)
from stillroom.functions.sql import to_columns
from stillroom.operators.corpus import deduplicate_reviews, labelled
from stillroom.operators.metrics import scores_to_predictions
from stillroom.operators.ordering import summed
from stillroom.operators.time_pairs import aggregate_new_pairs
from stillroom.options import DEFAULTS, Options
from stillroom.sources.files import output_dir, stage_as_parquet
from stillroom.sources.stored import VersionedTable
from stillroom.sources.tables import read_stream, read_table
from stillroom.streaming.runner import for_each_batch
from stillroom.streaming.state import for_each_changed_key

_ACCURACY_SCHEMA = (
    "model_id string, split string, n bigint, n_correct bigint, loss double"
)
# Student and teacher outputs share a schema; model_id is null for teacher rows.
_OUTPUTS_SCHEMA = """model_id string, review_id bigint, micros bigint, prob double, class int,
    period bigint"""
_DAILY_FIDELITY_SCHEMA = """model_id string, score_day date, n_pairs bigint, n_agreeing bigint,
    squared_error double"""


def stream_running_accuracy(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: Options = DEFAULTS,
) -> DataFrame:
    """Maintain each student's accuracy and log loss per split, retracting superseded scores.

    Scores are kept in the state store by model and review, so batches never rescan the history.
    """
    out_dir = output_dir(spark, out_dir)
    sum_by_key = partial(summed, keys=["model_id", "split"])
    sums_table = VersionedTable(
        spark, f"{out_dir}/sums", _ACCURACY_SCHEMA, sum_by_key
    ).owned()
    reviews_df = labelled(read_table(spark, data_dir, "reviews"), "train", "test")
    labels_df = stage_as_parquet(deduplicate_reviews(reviews_df, "split", "label"))

    def append_deltas(batch_df: DataFrame, batch_id: int) -> None:
        latest = ("array_max(seen) AS newest", "array_max(seen_before) AS superseded")
        stack_expr = "stack(2, 1, newest, -1, superseded) AS (n, output)"
        changes_df = batch_df.selectExpr("model_id", *latest).filter(
            "NOT (newest <=> superseded)"
        )
        signed_df = changes_df.selectExpr("model_id", stack_expr).select(
            "model_id", "n", "output.*"
        )
        deltas_df = scores_to_predictions(signed_df).selectExpr(
            "model_id",
            "split",
            "n",
            "n * int(student_class = label) AS n_correct",
            f"n * {clipped_neg_log('if(label = 1, prob_1, 1D - prob_1)')} AS loss",
        )
        sums_table.append(sum_by_key(deltas_df), batch_id)

    state_keys = ["model_id", "review_id"]
    stream_df = read_stream(
        spark, data_dir, "student_scores", options.execution.files_per_batch
    )
    scores_df = stream_df.select(*state_keys, "scored_at", "score").join(
        labels_df, "review_id"
    )
    for_each_changed_key(scores_df, state_keys, out_dir, append_deltas)
    totals_df = sums_table.read().filter("n > 0")
    metric_exprs = ("n_correct / n AS accuracy", "loss / n AS log_loss")
    return totals_df.selectExpr("* EXCEPT (loss)", *metric_exprs)


def _read_model_output_stream(
    spark: SparkSession, data_dir: str, options: Options
) -> DataFrame:
    read = partial(
        read_stream, spark, data_dir, files_per_batch=options.execution.files_per_batch
    )
    micros_expr = "unix_micros(scored_at) AS micros"
    students_df = scores_to_predictions(read("student_scores")).selectExpr(
        "model_id", "review_id", micros_expr, "prob_1 AS prob", "student_class AS class"
    )
    soft_prob_expr = sigmoid_with_temperature("margin", options.distill.temperature)
    teacher_df = (
        read("teacher_logits")
        .selectExpr("*", f"{logit_margin('logits')} AS margin")
        .filter("margin IS NOT NULL")
        .selectExpr(
            "string(NULL)", "review_id", micros_expr, soft_prob_expr, "int(margin > 0)"
        )
    )
    return students_df.union(teacher_df)


def stream_fidelity_daily(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: Options = DEFAULTS,
    max_gap_hours: int = 72,
) -> DataFrame:
    """Track daily agreement and MSE between student and teacher outputs within ``max_gap_hours``.

    A single review can have too many outputs for one state store key, so outputs are stored by
    time bucket instead. Each micro-batch reads only its own and the adjacent buckets.
    """
    out_dir = output_dir(spark, out_dir)
    max_gap_micros = max_gap_hours * 3_600_000_000
    sum_by_key = partial(summed, keys=["model_id", "score_day"])
    history_table = VersionedTable(
        spark, f"{out_dir}/outputs", _OUTPUTS_SCHEMA, DataFrame.distinct, key="period"
    ).owned()
    daily_table = VersionedTable(
        spark, f"{out_dir}/daily", _DAILY_FIDELITY_SCHEMA, sum_by_key
    ).owned()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        outputs_df = batch_df.selectExpr("*", "true AS is_new")
        if batch_id > 0:
            periods_df = batch_df.selectExpr(
                "explode(sequence(period - 1, period + 1)) AS period"
            )
            prior_df = history_table.touched_by(periods_df, before=batch_id).join(
                batch_df, "review_id", "left_semi"
            )
            outputs_df = outputs_df.unionByName(
                prior_df.selectExpr("*", "false AS is_new")
            )
        distinct_df = outputs_df.groupBy(*batch_df.columns).agg(
            *to_columns("bool_and(is_new) AS is_new")
        )
        daily_table.append(
            sum_by_key(aggregate_new_pairs(distinct_df, max_gap_micros)), batch_id
        )
        history_table.append(batch_df.distinct(), batch_id)

    stream_df = _read_model_output_stream(spark, data_dir, options)
    period_expr = f"micros DIV {max(max_gap_micros, 1)}L AS period"
    for_each_batch(stream_df.selectExpr("*", period_expr), out_dir, process_batch)
    return daily_table.read().selectExpr(
        "model_id",
        "score_day",
        "n_pairs",
        "n_agreeing / n_pairs AS agreement",
        "squared_error / n_pairs AS mse",
    )
