"""Aggregates over student-teacher output pairs within a time tolerance, without a range join.

Time is bucketed into blocks of twice the tolerance, so the window around a teacher output covers
the end of one block and the start of the next. Forward and backward running sums of the teacher's
moments within a block then together cover exactly the outputs within tolerance of each student
output. Agreement and squared error are derived from those moments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from stillroom.functions.utc import utc_date
from stillroom.operators.ordering import with_range_slices, with_running_aggregates
from stillroom.sources.files import checkpoint_df

_MOMENT_EXPRS = {
    "n_pairs": "1",
    "n_positive": "class",
    "total": "prob",
    "squares": "prob * prob",
}
_TEACHER_OUTPUT_FILTERS = {
    "all": "model_id IS NULL",
    "new": "model_id IS NULL AND is_new",
}


def aggregate_new_pairs(outputs_df: DataFrame, tolerance_us: int) -> DataFrame:
    """Aggregate each student output's pairs with teacher outputs where either side ``is_new``.

    ``outputs_df`` must be deduplicated and have ``review_id``, ``micros``, ``prob``, ``class`` and
    ``model_id``, which is null for the teacher. Skewed blocks are split across several tasks.
    """
    window_start = f"if(model_id IS NULL, micros - {tolerance_us}L, micros)"
    window_end = f"if(model_id IS NULL, micros + {tolerance_us}L, micros)"
    edges_df = outputs_df.selectExpr(
        "*", f"stack(2, 1, {window_start}, -1, {window_end}) AS (direction, edge)"
    ).selectExpr(
        "*",
        f"edge - pmod(edge, {2 * tolerance_us}L) AS block",
        "direction * edge AS turn",
    )

    # Nulls sort first, so a teacher output exactly at the tolerance boundary is included.
    keys = ["review_id", "direction", "block"]
    order_by = ["turn", "model_id"]
    sums = {
        f"{scope}_{name}": ("sum", f"if({condition}, {moment}, 0)")
        for scope, condition in _TEACHER_OUTPUT_FILTERS.items()
        for name, moment in _MOMENT_EXPRS.items()
    }
    moments_df = with_running_aggregates(
        checkpoint_df(with_range_slices(edges_df, [*keys, *order_by])),
        keys,
        order_by,
        sums,
    )
    return (
        moments_df.selectExpr(
            "*", *(f"if(is_new, all_{x}, new_{x}) AS {x}" for x in _MOMENT_EXPRS)
        )
        .filter("model_id IS NOT NULL AND n_pairs > 0")
        .selectExpr(
            "model_id",
            f"{utc_date('timestamp_micros(micros)')} AS score_day",
            "n_pairs",
            "if(class = 1, n_positive, n_pairs - n_positive) AS n_agreeing",
            """n_pairs * pow(prob - total / n_pairs, 2)
                + greatest(squares - total * total / n_pairs, 0D) AS squared_error""",
        )
    )
