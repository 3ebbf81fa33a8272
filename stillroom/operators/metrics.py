"""Evaluation metrics for predictions against true labels, for any number of models at once.

Predictions have a binary ``label``, a ``prob_1`` and the ``student_class`` derived from ``prob_1``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillroom.functions.probability import clipped_probability, safe_divide
from stillroom.functions.sql import to_columns, literal_list
from stillroom.operators.ordering import (
    latest,
    with_range_slices,
    with_running_aggregates,
    summed,
)
from stillroom.sources.files import checkpoint_df

CONFUSION_CONDITIONS = {
    "true_negatives": "label = 0 AND student_class = 0",
    "false_positives": "label = 0 AND student_class = 1",
    "false_negatives": "label = 1 AND student_class = 0",
    "true_positives": "label = 1 AND student_class = 1",
}
# Default ``full_metrics`` values when there are no predictions.
EMPTY_METRICS = {
    **dict.fromkeys(("n", *CONFUSION_CONDITIONS), 0),
    **dict.fromkeys(("accuracy", "precision_1", "recall_1", "f1", "agreement"), 0.0),
    "roc_auc": 0.5,
}
_CLASS_CONDITIONS = {"n_positive": "label = 1", "n_negative": "label = 0"}
_AUC = "coalesce(try_divide(wins, double(n_positive) * n_negative), 0.5D) AS roc_auc"
_PACKED_COUNTS = (*CONFUSION_CONDITIONS, "n_agreeing")
_PACKED_TIES = ("scores", "positives", "negatives")
PACKED_SCHEMA = f"""slice_no int, {", ".join(f"{name} bigint" for name in _PACKED_COUNTS)},
    scores array<double>, positives array<int>, negatives array<int>"""


def _f1_expr(correct_col: str) -> str:
    return safe_divide(
        f"2 * {correct_col}", f"2 * {correct_col} + false_positives + false_negatives"
    )


_RATIO_EXPRS = (
    f"{safe_divide('true_positives + true_negatives', 'n')} AS accuracy",
    f"{safe_divide('true_positives', 'true_positives + false_positives')} AS precision_1",
    f"{safe_divide('true_positives', 'true_positives + false_negatives')} AS recall_1",
    f"{_f1_expr('true_positives')} AS f1",
)


def _count_exprs(conditions: Mapping[str, str]) -> list[str]:
    return [
        f"count_if({condition}) AS {name}" for name, condition in conditions.items()
    ]


def scores_to_predictions(scores: DataFrame) -> DataFrame:
    """Drop rows with a null ``score`` and add ``prob_1`` and ``student_class``."""
    return (
        scores.filter("score IS NOT NULL")
        .selectExpr("*", f"{clipped_probability('score')} AS prob_1")
        .selectExpr("*", "int(prob_1 > 0.5D) AS student_class")
    )


def get_latest_predictions(student_scores: DataFrame) -> DataFrame:
    """Return the latest prediction per model and review, omitting it if its score is null."""
    # Using a boolean flag instead of the task type string avoids a sort-based aggregation.
    flagged = student_scores.selectExpr(
        "*", "task_type = 'regression' AS is_regression"
    )
    return scores_to_predictions(
        latest(flagged, ["model_id", "review_id"], "scored_at")
    )


def classification_metrics(
    predictions: DataFrame, keys: Sequence[str], *extra_aggs: str
) -> DataFrame:
    """Compute confusion counts, accuracy, class 1 precision/recall/F1, macro F1 and ``extra_aggs``."""
    counts = predictions.groupBy(*keys).agg(
        *to_columns("count(*) AS n", *_count_exprs(CONFUSION_CONDITIONS), *extra_aggs)
    )
    macro_f1 = (
        f"({_f1_expr('true_negatives')} + {_f1_expr('true_positives')}) / 2 AS macro_f1"
    )
    return counts.selectExpr("*", *_RATIO_EXPRS, macro_f1)


def _merge_score_ranges(
    score_ranges: DataFrame, keys: Sequence[str], order: str
) -> DataFrame:
    """Merge ordered score ranges per key, ranking positives above all negatives in lower ranges."""
    lower_negatives = f"""sum(n_negative) OVER (PARTITION BY {', '.join(keys)} ORDER BY {order}
        ROWS UNBOUNDED PRECEDING) - n_negative"""
    wins_expr = f"wins + double(n_positive) * ({lower_negatives}) AS wins"
    return summed(score_ranges.selectExpr(f"* EXCEPT ({order}, wins)", wins_expr), keys)


def exact_auc(
    predictions: DataFrame,
    keys: Sequence[str],
    score_col: str = "prob_1",
    count_conditions: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute the exact ``roc_auc`` per key and count rows matching each of ``count_conditions``.

    Tied pairs count as half. Rows are aggregated by score, then range-partitioned. The ranges are
    ranked separately and merged, so no task sorts all the scores of one model.
    """
    count_exprs = _count_exprs({**_CLASS_CONDITIONS, **(count_conditions or {})})
    score_counts = predictions.groupBy(*keys, score_col).agg(*to_columns(*count_exprs))
    sliced = with_range_slices(score_counts, [*keys, score_col])
    sliced = sliced.selectExpr("*", "0.5D * n_positive * n_negative AS wins")
    totals = _merge_score_ranges(
        _merge_score_ranges(sliced, [*keys, "slice_no"], score_col), keys, "slice_no"
    )
    return totals.selectExpr("* EXCEPT (wins)", _AUC)


def approx_auc(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``auc_estimate`` per key, within 0.005 of the exact AUC for any score distribution.

    Each class is approximated by 250 quantiles from a mergeable sketch. The quantiles introduce a
    rank error of at most 0.002 per class, and the sketch another 0.0002.
    """
    n_quantiles, accuracy = 250, 5000
    levels = literal_list((i + 0.5) / n_quantiles for i in range(n_quantiles))
    sketch = f"percentile_approx(prob_1, array({levels}), {accuracy})"
    quantile_exprs = (
        f"{sketch} FILTER (WHERE label = {label}) AS picks_{label}" for label in (0, 1)
    )

    def rank_sum_expr(tie_breaker: int) -> str:
        """Sum the positives' ranks among all quantiles, after (1) or before (-1) tied negatives."""
        tag_quantiles = "transform(picks_{}, p -> struct(p AS p, {} AS side))".format
        ranked = f"sort_array(concat({tag_quantiles(0, 0)}, {tag_quantiles(1, tie_breaker)}))"
        return f"aggregate(transform({ranked}, (x, i) -> abs(x.side) * i), 0D, (a, b) -> a + b)"

    wins_expr = f"({rank_sum_expr(1)} + {rank_sum_expr(-1)} - {n_quantiles * (n_quantiles - 1)}) / 2"
    sketches = predictions.groupBy(*keys).agg(
        *to_columns(*_count_exprs(_CLASS_CONDITIONS), *quantile_exprs)
    )
    estimate = f"coalesce({wins_expr} / {n_quantiles**2}, 0.5D) AS auc_estimate"
    return sketches.selectExpr(*keys, *_CLASS_CONDITIONS, estimate)


def full_metrics(
    predictions: DataFrame, keys: Sequence[str], score_col: str = "prob_1"
) -> DataFrame:
    """Compute confusion counts, derived ratios, ROC AUC and ``agreement`` with ``teacher_class``."""
    count_conditions = {
        "n": "true",
        **CONFUSION_CONDITIONS,
        "n_agreeing": "student_class = teacher_class",
    }
    return _with_ratios(exact_auc(predictions, keys, score_col, count_conditions), keys)


def _with_ratios(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    agreement = "n_agreeing / n AS agreement"
    return counts.selectExpr(
        *keys, "n", *CONFUSION_CONDITIONS, *_RATIO_EXPRS, "roc_auc", agreement
    )


def pack_predictions(
    prob_1: np.ndarray,
    student_class: np.ndarray,
    label: np.ndarray,
    teacher_class: np.ndarray,
    n_slices: int,
) -> dict[str, np.ndarray | pa.Array]:
    """Aggregate a batch of predictions into ``PACKED_SCHEMA`` columns, one row per score range."""
    scores, score_idx = np.unique(prob_1, return_inverse=True)
    score_buckets = (scores * n_slices).astype(np.int32)
    slices, slice_starts, score_to_slice = np.unique(
        score_buckets, return_index=True, return_inverse=True
    )
    slice_idx = score_to_slice[score_idx]
    offsets = np.append(slice_starts, len(scores)).astype(np.int32)
    confusion = np.bincount(
        4 * slice_idx + 2 * label + student_class, minlength=4 * len(slices)
    )
    label_counts = np.bincount(2 * score_idx + label, minlength=2 * len(scores)).astype(
        np.int32
    )
    list_arrays = (
        pa.ListArray.from_arrays(offsets, x)
        for x in (scores, label_counts[1::2], label_counts[::2])
    )
    return {
        "slice_no": slices,
        **dict(zip(CONFUSION_CONDITIONS, confusion.reshape(-1, 4).T)),
        "n_agreeing": np.bincount(
            slice_idx[student_class == teacher_class], minlength=len(slices)
        ),
        **dict(zip(_PACKED_TIES, list_arrays)),
    }


def packed_metrics(packed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``full_metrics`` from ``pack_predictions`` output, for when a row per score won't scale."""
    slice_keys = [*keys, "slice_no"]

    def aggregate_slice(group: pa.Table) -> pa.Table:
        scores, *label_counts = (
            pc.list_flatten(group[name]).to_numpy() for name in _PACKED_TIES
        )
        score_idx = np.unique(scores, return_inverse=True)[1]
        positives, negatives = (
            np.bincount(score_idx, weights) for weights in label_counts
        )
        wins = positives @ (np.cumsum(negatives) - negatives / 2)
        counts = {name: [pc.sum(group[name]).as_py()] for name in _PACKED_COUNTS}
        return pa.table(
            {**{key: group[key][:1] for key in slice_keys}, **counts, "wins": [wins]}
        )

    schema = packed.selectExpr(
        *slice_keys, *_PACKED_COUNTS, "double(NULL) AS wins"
    ).schema
    score_ranges = (
        packed.groupBy(*slice_keys)
        .applyInArrow(aggregate_slice, schema)
        .selectExpr(
            "*",
            "true_positives + false_negatives AS n_positive",
            "true_negatives + false_positives AS n_negative",
        )
    )
    totals = _merge_score_ranges(score_ranges, keys, "slice_no")
    return _with_ratios(
        totals.selectExpr("*", "n_positive + n_negative AS n", _AUC), keys
    )


def roc_points(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one ROC curve point per key and distinct probability, numbered from the highest."""
    order = [F.desc("prob_1")]
    score_counts = predictions.groupBy(*keys, "prob_1").agg(
        *to_columns(*_count_exprs(_CLASS_CONDITIONS))
    )
    aggregates = {
        "point_no": ("sum", "1L"),
        "true_positives": ("sum", "n_positive"),
        "false_positives": ("sum", "n_negative"),
    }
    sliced = checkpoint_df(with_range_slices(score_counts, [*keys, *order]))
    return with_running_aggregates(sliced, keys, order, aggregates).selectExpr(
        *keys,
        "point_no",
        "prob_1 AS threshold",
        "true_positives",
        "false_positives",
        "try_divide(true_positives, true_positives_total) AS tpr",
        "try_divide(false_positives, false_positives_total) AS fpr",
    )


def calibration(
    predictions: DataFrame, keys: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Compute reliability bins, including empty ones, and the expected calibration error per key."""
    bin_stats = (
        predictions.selectExpr(
            "*", f"least({n_bins - 1}, int(prob_1 * {n_bins}D)) AS bin_no"
        )
        .groupBy(*keys, "bin_no")
        .agg(
            *to_columns(
                "count(*) AS n",
                "avg(label) AS positive_rate",
                "avg(prob_1) AS mean_prob",
            )
        )
    )
    entry = "struct(bin_no, struct(n, positive_rate, mean_prob))"
    per_key = bin_stats.groupBy(*keys).agg(
        *to_columns(
            f"map_from_entries(collect_list({entry})) AS bins",
            "sum(n * abs(positive_rate - mean_prob)) / sum(n) AS ece",
        )
    )
    stat_cols = ("n", "positive_rate", "mean_prob")
    return per_key.selectExpr(
        "*", f"explode(sequence(0, {n_bins - 1})) AS bin_no"
    ).selectExpr(
        *keys,
        "bin_no",
        *(f"coalesce(bins[bin_no].{x}, 0) AS {x}" for x in stat_cols),
        "ece",
    )


def histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, n_bins: int
) -> DataFrame:
    """Compute equal-width bins and exact summary statistics for integers in a narrow range.

    Rows are first aggregated to one count per value, so the value range bounds all later work. If a
    key has only one distinct value, its bins extend 0.5 to either side of it.
    """
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    value_counts = (
        df.groupBy(*keys, value_col)
        .count()
        .selectExpr(
            "*",
            f"sum(count) OVER ({partition_clause} ORDER BY {value_col}) AS up_to",
            f"sum(count) OVER ({partition_clause}) AS total",
        )
    )
    summary = value_counts.groupBy(*keys).agg(
        *to_columns(
            f"min({value_col}) AS low",
            f"max({value_col}) AS high",
            f"sum({value_col} * count) / sum(count) AS mean",
            f"""(min(if(2 * up_to >= total, {value_col}, NULL))
                + min(if(2 * up_to > total, {value_col}, NULL))) / 2 AS median""",
            f"collect_list(struct({value_col} AS value, count)) AS counts",
        )
    )
    start = "if(low = high, low - 0.5D, low)"
    width = "greatest(high - low, 1)"
    bin_expr = f"""if(low = high, {n_bins // 2},
        least({n_bins - 1}, {n_bins}L * (c.value - low) DIV {width}))"""
    return summary.selectExpr(
        "*", f"explode(sequence(0, {n_bins - 1})) AS bin_no"
    ).selectExpr(
        "* EXCEPT (counts)",
        f"{start} + bin_no * {width} / {n_bins}D AS bin_start",
        f"{start} + (bin_no + 1) * {width} / {n_bins}D AS bin_end",
        f"aggregate(counts, 0L, (n, c) -> n + if({bin_expr} = bin_no, c.count, 0)) AS n",
    )
