"""Learning curves and early stopping decisions from the scalar logs of teacher runs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stillroom.functions.probability import finite_or_null, is_finite
from stillroom.functions.sql import to_columns
from stillroom.operators.ordering import top_n_per_key, latest, with_running_aggregates
from stillroom.options import TeacherOptions
from stillroom.sources.files import checkpoint_df

EPOCHS_PER_SLICE = 2**16


def validation_losses(logs_df: DataFrame) -> DataFrame:
    """Return the latest non-null validation loss record for each run and epoch."""
    losses_df = logs_df.filter("tag = 'val/loss' AND scalar_value IS NOT NULL")
    return latest(losses_df, ["run_id", "epoch_no"], ["logged_at", "step_no"])


def early_stopping_decisions(
    losses_df: DataFrame, options: TeacherOptions
) -> DataFrame:
    """Return each run's stop epoch, stop reason and best epoch from ``validation_losses``.

    A run stops at a non-finite loss, after ``patience`` epochs without improvement, or at
    ``max_epochs``; later epochs are ignored. ``n_walked`` counts the epochs through the stop epoch.
    """
    window = (
        "PARTITION BY run_id ORDER BY epoch_no ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    prev_min_loss = f"coalesce(min(loss) OVER ({window} 1 PRECEDING), double('inf'))"
    best = f"max(if(improves, struct(place, epoch_no, loss), NULL)) OVER ({window} CURRENT ROW)"
    reason = f"""CASE WHEN NOT {is_finite('loss')} THEN 'non_finite'
        WHEN place - best.place >= {options.patience} THEN 'patience'
        WHEN place = {options.max_epochs} THEN 'max_epochs'
        WHEN place = max(place) OVER (PARTITION BY run_id) THEN 'unfinished' END"""
    epochs_df = losses_df.selectExpr("run_id", "epoch_no", "scalar_value AS loss")
    stop_candidates_df = (
        top_n_per_key(epochs_df, ["run_id"], "epoch_no", options.max_epochs)
        .selectExpr("*", f"{is_finite('loss')} AND loss < {prev_min_loss} AS improves")
        .selectExpr("*", f"{best} AS best")
        .selectExpr(
            "run_id",
            "epoch_no AS stop_epoch",
            f"{reason} AS reason",
            "best.epoch_no AS best_epoch",
            "best.loss AS best_loss",
            "place AS n_walked",
        )
        .filter("reason IS NOT NULL")
    )
    return latest(stop_candidates_df, ["run_id"], "-n_walked")


def learning_curves(logs_df: DataFrame) -> DataFrame:
    """Compute loss and accuracy per run and epoch.

    If a resumed run logs a step again, only the latest value is used.
    """
    metrics_df = logs_df.filter(
        "scalar_value IS NOT NULL AND tag IN ('train/loss', 'train/acc', 'val/loss', 'val/acc')"
    )
    points_df = latest(
        metrics_df, ["run_id", "tag", "step_no"], "logged_at"
    ).selectExpr("*", f"{finite_or_null('scalar_value')} AS point")

    def build_mean_expr(tag: str) -> str:
        return f"avg(point) FILTER (WHERE tag = '{tag}')"

    def build_last_expr(tag: str) -> str:
        return (
            f"max_by(point, step_no) FILTER (WHERE tag = '{tag}' AND point IS NOT NULL)"
        )

    epochs_df = points_df.groupBy("run_id", "epoch_no").agg(
        *to_columns(
            "count(*) AS n_points",
            "count_if(point IS NULL) AS n_non_finite",
            f"{build_mean_expr('train/loss')} AS train_loss",
            f"{build_mean_expr('train/acc')} AS train_accuracy",
            f"{build_last_expr('val/loss')} AS val_loss",
            f"{build_last_expr('val/acc')} AS val_accuracy",
            f"epoch_no DIV {EPOCHS_PER_SLICE} AS slice_no",
        )
    )
    aggregations = {"best_val_loss": ("min", "val_loss")}
    curves_df = with_running_aggregates(
        checkpoint_df(epochs_df), ["run_id"], ["epoch_no"], aggregations
    )
    return curves_df.drop("slice_no", "best_val_loss_total")
