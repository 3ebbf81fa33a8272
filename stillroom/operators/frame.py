"""The student's training DataFrame: teacher soft labels, sample weights and the blended target."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from stillroom.functions.probability import sigmoid_with_temperature
from stillroom.functions.sql import to_columns, literal
from stillroom.options import DistillOptions

log = logging.getLogger(__name__)

_JOIN_COUNT_EXPRS = (
    "count_if(margin IS NOT NULL AND label = 0)",
    "count_if(margin IS NOT NULL AND label = 1)",
    "count_if(repaired)",
    "count_if(margin IS NULL)",
)


@dataclass(frozen=True)
class JoinStats:
    """Row counts from joining labelled reviews to teacher outputs."""

    n_negative: int
    n_positive: int
    n_repaired: int
    n_without_teacher: int

    @property
    def n_paired(self) -> int:
        """The number of reviews with a usable teacher output."""
        return self.n_negative + self.n_positive

    @classmethod
    def of(cls, joined_df: DataFrame) -> JoinStats:
        """Compute row counts from the output of ``join_teacher_margins``."""
        return FrameStats.of(joined_df, ()).pairing

    def weights(self, options: DistillOptions) -> tuple[float, float]:
        """Return class weights for labels 0 and 1. Balancing equalizes present labels' totals."""
        if not (options.balanced_weights and self.n_negative and self.n_positive):
            return 1.0, 1.0
        return self.n_paired / (2 * self.n_negative), self.n_paired / (
            2 * self.n_positive
        )


@dataclass(frozen=True)
class FrameStats:
    """Join statistics and sums of the teacher's soft labels per temperature and label.

    These give a training frame's totals for any blend and class weighting without scanning it.
    """

    pairing: JoinStats
    soft_sums: Mapping[float, Sequence[float]]

    @classmethod
    def of(cls, joined_df: DataFrame, temperatures: Sequence[float]) -> FrameStats:
        """Compute counts and sums from the output of ``join_teacher_margins`` in one pass."""

        def soft_sum_expr(temperature: float, label: int) -> str:
            filter_clause = f"FILTER (WHERE margin IS NOT NULL AND label = {label})"
            return f"coalesce(sum({sigmoid_with_temperature('margin', temperature)}) {filter_clause}, 0D)"

        sum_exprs = (
            f"array({soft_sum_expr(t, 0)}, {soft_sum_expr(t, 1)})" for t in temperatures
        )
        totals = joined_df.agg(
            *to_columns(f"array({', '.join(_JOIN_COUNT_EXPRS)})", *sum_exprs)
        )
        counts, *soft_sums = totals.first()
        join_stats = JoinStats(*counts)
        log.info("%s", join_stats)
        return cls(join_stats, dict(zip(temperatures, soft_sums)))

    def totals(self, options: DistillOptions) -> tuple[int, float, float]:
        """Return the training frame's row count, total weight and weighted target sum."""
        counts = (self.pairing.n_negative, self.pairing.n_positive)
        alpha = _soft_label_weight(options)
        soft_sums = self.soft_sums[options.temperature]
        total_weight = 0.0
        target_sum = 0.0
        for label, class_weight in enumerate(self.pairing.weights(options)):
            total_weight += class_weight * counts[label]
            target_sum += class_weight * (
                alpha * soft_sums[label] + (1 - alpha) * label * counts[label]
            )
        return self.pairing.n_paired, total_weight, target_sum


def join_teacher_margins(reviews: DataFrame, margins: DataFrame) -> DataFrame:
    """Left join the teacher's ``margin`` to deduplicated reviews by id; null if unmatched."""
    return reviews.join(margins, "review_id", "left")


def _soft_label_weight(options: DistillOptions) -> float:
    if options.task == "regression":
        return 1.0
    return float(options.alpha) if options.use_proba else 0.0


def _target_expr(options: DistillOptions) -> str:
    alpha = _soft_label_weight(options)
    return f"{literal(alpha)} * soft_prob_1 + {literal(1 - alpha)} * hard_label"


def build_distillation_frame(
    joined_df: DataFrame, join_stats: JoinStats, options: DistillOptions
) -> DataFrame:
    """Build training rows from reviews that have a teacher margin. Other columns pass through."""
    negative_weight, positive_weight = map(literal, join_stats.weights(options))
    return (
        joined_df.filter("margin IS NOT NULL")
        .selectExpr(
            "* EXCEPT (label, repaired)",
            "label AS hard_label",
            f"{sigmoid_with_temperature('-margin', options.temperature)} AS soft_prob_0",
            f"{sigmoid_with_temperature('margin', options.temperature)} AS soft_prob_1",
            f"if(label = 1, {positive_weight}, {negative_weight}) AS sample_weight",
        )
        .selectExpr("*", f"{_target_expr(options)} AS target")
    )


def expand_soft_labels(df: DataFrame) -> DataFrame:
    """Expand each row into class 0 and class 1 rows, splitting its weight according to ``target``.

    This lets estimators that accept only hard labels train on probabilities.
    """
    class_rows_expr = """inline(array(
        struct(0D AS label, sample_weight * (1D - target) AS weight),
        struct(1D AS label, sample_weight * target AS weight)))"""
    return df.selectExpr("* EXCEPT (target, sample_weight)", class_rows_expr).filter(
        "weight > 0"
    )
