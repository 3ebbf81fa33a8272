"""Select, sanitize, audit and calibrate the teacher's logged logits."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from stillroom.functions.probability import (
    argmax,
    is_finite,
    label_margin,
    logit_margin,
    logistic_loss,
    sanitize_logit,
    sigmoid,
    softmax,
)
from stillroom.functions.sql import to_columns, literal, literal_list
from stillroom.operators.ordering import latest
from stillroom.sources.tables import collect_bounded

MAX_TEMPERATURE = 10
# An output counts as confident when its top class probability exceeds this value.
CONFIDENCE_THRESHOLD = 0.9

_BOTH_FINITE = (
    f"coalesce({is_finite('get(logits, 0)')} AND {is_finite('get(logits, 1)')}, false)"
)
MARGIN_COLUMNS = (
    f"{logit_margin('logits')} AS margin",
    f"NOT {_BOTH_FINITE} AS repaired",
)


def get_latest_margins(
    teacher_logits: DataFrame, keys: Sequence[str] = ("review_id",)
) -> DataFrame:
    """Return the ``margin`` and ``repaired`` flag of the latest output per key.

    Keys whose latest output doesn't have exactly two logits are dropped, with no fallback to older ones.
    """
    outputs = teacher_logits.selectExpr(*keys, "scored_at", *MARGIN_COLUMNS)
    return (
        latest(outputs, keys, "scored_at")
        .filter("margin IS NOT NULL")
        .drop("scored_at")
    )


def to_teacher_logit_rows(scored: DataFrame, checkpoint_name: str) -> DataFrame:
    """Convert scored rows to the ``teacher_logits`` schema, deduplicating now that rows are narrow."""
    return scored.dropDuplicates(["review_id"]).selectExpr(
        "* EXCEPT (logits)",
        f"{literal(checkpoint_name)} AS checkpoint_name",
        "logits",
        "current_timestamp() AS scored_at",
    )


def filter_by_checkpoint(teacher_logits: DataFrame, checkpoint_name: str) -> DataFrame:
    """Return one checkpoint's outputs, or raise ``ValueError`` listing the available checkpoints."""
    outputs = teacher_logits.filter(f"checkpoint_name = {literal(checkpoint_name)}")
    if outputs.isEmpty():
        names = collect_bounded(
            teacher_logits.select("checkpoint_name").distinct(), "checkpoints"
        )
        available = ", ".join(sorted(names["checkpoint_name"].to_pylist())) or "none"
        raise ValueError(
            f"there is no teacher checkpoint {checkpoint_name!r}; the checkpoints are: {available}"
        )
    return outputs


def get_latest_checkpoint(teacher_logits: DataFrame) -> str:
    """Return the name of the checkpoint that most recently started scoring."""
    start_times = teacher_logits.groupBy("checkpoint_name").agg(
        *to_columns("min(scored_at) AS started_at")
    )
    latest_row = start_times.orderBy(
        ["started_at", "checkpoint_name"], ascending=False
    ).first()
    if latest_row is None:
        raise ValueError("there are no teacher outputs")
    return latest_row.checkpoint_name


def soft_targets(teacher_logits: DataFrame, temperature: float) -> DataFrame:
    """Compute soft targets per review and class from the latest output, for any number of classes."""
    outputs = teacher_logits.selectExpr("review_id", "scored_at", "logits")
    return (
        latest(outputs, ["review_id"], "scored_at")
        .selectExpr(
            "review_id", f"transform(logits, x -> {sanitize_logit('x')}) AS logits"
        )
        .selectExpr(
            "review_id",
            "logits",
            f"{softmax('logits', 1)} AS plain",
            f"{softmax('logits', temperature)} AS soft",
            f"{argmax('logits')} AS teacher_class",
        )
        .selectExpr(
            "*", "posexplode(arrays_zip(logits, plain, soft)) AS (class_no, entry)"
        )
        .selectExpr(
            "review_id",
            "class_no",
            "entry.logits AS logit",
            "entry.plain AS prob",
            "entry.soft AS soft_prob",
            "teacher_class",
        )
    )


def audit_teacher_logits(teacher_logits: DataFrame) -> DataFrame:
    """Count superseded, missing, wrong-length and non-finite outputs per checkpoint."""
    entries = "coalesce(logits, array())"
    row_stats = teacher_logits.selectExpr(
        "checkpoint_name",
        "review_id",
        "scored_at",
        "if(logits IS NULL, NULL, size(logits)) AS n_entries",
        f"{_BOTH_FINITE} AS both_finite",
        f"size(filter({entries}, x -> x IS NULL OR isnan(x))) AS n_nan",
        f"size(filter({entries}, x -> abs(x) = double('inf'))) AS n_infinite",
    )
    outputs = row_stats.groupBy(*row_stats.columns).count()
    checkpoint_stats = outputs.groupBy("checkpoint_name").agg(
        *to_columns(
            "sum(count) AS n_rows",
            "count(*) AS n_outputs",
            "count_if(n_entries IS NULL) AS n_missing",
            "count_if(n_entries != 2) AS n_wrong_length",
            "count_if(n_entries = 2 AND NOT both_finite) AS n_repairable",
            "count_if(n_entries = 2 AND both_finite) AS n_clean",
            "sum(n_nan) AS nan_entries",
            "sum(n_infinite) AS infinite_entries",
        )
    )
    latest_counts = (
        latest(teacher_logits, ["review_id"], "scored_at")
        .groupBy("checkpoint_name")
        .count()
    )
    return checkpoint_stats.join(latest_counts, "checkpoint_name", "left").selectExpr(
        "checkpoint_name",
        "n_rows",
        "n_outputs",
        "n_outputs - coalesce(count, 0) AS n_superseded",
        "* EXCEPT (checkpoint_name, n_rows, n_outputs, count)",
    )


def get_alignment_status(reviews: DataFrame, teacher_logits: DataFrame) -> DataFrame:
    """Reconcile deduplicated reviews with teacher outputs, returning a ``status`` per review id."""
    outputs = teacher_logits.selectExpr(
        "review_id", "scored_at", "checkpoint_name", "size(logits) <=> 2 AS usable"
    ).distinct()
    latest_outputs = latest(outputs, ["review_id"], "scored_at", "count(*) AS n_passes")
    status = """CASE WHEN is_review IS NULL THEN 'logits_only'
        WHEN usable IS NULL THEN 'review_only' WHEN usable THEN 'paired' ELSE 'unusable' END"""
    review_ids = reviews.selectExpr("review_id", "split", "true AS is_review")
    return review_ids.join(latest_outputs, "review_id", "full").selectExpr(
        "review_id",
        f"{status} AS status",
        "split",
        "coalesce(n_passes, 0) AS n_passes",
        "checkpoint_name",
    )


def softening_profile(margins: DataFrame) -> DataFrame:
    """Compute confidence and entropy at each integer temperature in a single aggregation."""
    profiles = []
    for temperature in range(1, MAX_TEMPERATURE + 1):
        scaled_margin = f"(abs(margin) / {temperature}D)"
        odds = f"exp(-{scaled_margin})"
        profiles.append(
            f"""struct({temperature} AS temperature, count(*) AS n,
                avg({sigmoid(scaled_margin)}) AS mean_top_prob,
                avg(log1p({odds}) + {scaled_margin} * {odds} / (1D + {odds})) AS mean_entropy,
                count_if({sigmoid(scaled_margin)} > {literal(CONFIDENCE_THRESHOLD)}) AS n_confident)"""
        )
    aggregated = margins.selectExpr(f"array({', '.join(profiles)}) AS profiles")
    return aggregated.selectExpr("inline(profiles)")


def loss_and_accuracy(margins: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n``, ``accuracy`` and unclipped ``log_loss`` per key from margins and labels."""
    return margins.groupBy(*keys).agg(
        *to_columns(
            "count(*) AS n",
            "count_if(int(margin > 0) = label) / count(*) AS accuracy",
            f"avg({logistic_loss(label_margin('margin', 'label'))}) AS log_loss",
        )
    )


def fit_temperature(margins: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the temperature in [1, 10] that minimizes log loss per key, in one pass over the rows.

    The loss is smooth and unimodal in log temperature, so interpolating it at 25 Chebyshev nodes is
    accurate to about ten digits. The interpolating polynomial is minimized by a grid search in
    0.03% steps. The exact slopes at 1 and 10 determine whether the minimum is on a boundary.
    """
    degree, n_steps = 24, 8000
    angles = [(2 * i + 1) * math.pi / (2 * degree + 2) for i in range(degree + 1)]
    nodes = [(1 - math.cos(angle)) / 2 for angle in angles]
    node_weights = [(-1) ** i * math.sin(angle) for i, angle in enumerate(angles)]

    def loss_expr(temperature: float) -> str:
        return f"avg({logistic_loss(f'lead / {literal(float(temperature))}')})"

    def slope_expr(temperature: int) -> str:
        return f"sum(lead * {sigmoid(f'-lead / {temperature}D')})"

    node_losses = (
        margins.selectExpr(*keys, f"{label_margin('margin', 'label')} AS lead")
        .groupBy(*keys)
        .agg(
            *to_columns(
                "count(*) AS n",
                f"array({', '.join(loss_expr(MAX_TEMPERATURE**node) for node in nodes)}) AS losses",
                f"{loss_expr(1)} AS loss_t1",
                f"{loss_expr(4)} AS loss_t4",
                f"{loss_expr(MAX_TEMPERATURE)} AS loss_hottest",
                f"{slope_expr(1)} >= 0 AS always_rises",
                f"{slope_expr(MAX_TEMPERATURE)} <= 0 AS always_falls",
            )
        )
    )
    barycentric_terms = f"""zip_with(array({literal_list(node_weights)}), array({literal_list(nodes)}),
        (weight, node) -> weight / (x - node))"""
    interpolated = f"""aggregate(zip_with({barycentric_terms}, losses, (a, b) -> a * b), 0D, (a, b) -> a + b)
        / aggregate({barycentric_terms}, 0D, (a, b) -> a + b)"""
    grid = f"transform(sequence(1, {n_steps}), step -> (step - 0.5D) / {n_steps})"
    best = f"""CASE WHEN always_rises THEN struct(loss_t1 AS loss, 0D AS x)
        WHEN always_falls THEN struct(loss_hottest AS loss, 1D AS x)
        ELSE array_min(transform({grid}, x -> struct({interpolated} AS loss, x AS x))) END"""
    return node_losses.selectExpr("*", f"{best} AS best").selectExpr(
        *keys,
        "n",
        f"power({MAX_TEMPERATURE}, best.x) AS temperature",
        "least(best.loss, loss_t1, loss_t4) AS loss_fitted",
        "loss_t1",
        "loss_t4",
    )
