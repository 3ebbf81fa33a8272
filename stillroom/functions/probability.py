"""Numerically stable SQL expressions for logits, probabilities and losses."""

from __future__ import annotations

from stillroom.functions.sql import literal

# Magnitude substituted for infinite logits.
INF_LOGIT_REPLACEMENT = 10.0
# Probabilities are clipped to [floor, 1 - floor] before taking the logarithm.
PROBABILITY_FLOOR = 1e-10


def is_finite(value: str) -> str:
    """Check whether a value is neither NaN nor infinite. Returns null for null input."""
    return f"(abs({value}) < double('inf'))"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"if({is_finite(value)}, {value}, NULL)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide two values, returning 0 if either is null or the denominator is zero."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def sanitize_logit(logit: str) -> str:
    """Convert a logit to a finite double: null and NaN become 0, and +/-infinity becomes +/-10."""
    return (
        f"CASE WHEN {is_finite(logit)} THEN double({logit}) "
        f"WHEN {logit} IS NULL OR isnan({logit}) THEN 0D "
        f"ELSE signum({logit}) * {literal(INF_LOGIT_REPLACEMENT)} END"
    )


def logit_margin(logits: str) -> str:
    """Return the second sanitised logit minus the first, or null unless there are exactly two.

    In binary classification the margin determines the class and probabilities at any temperature.
    """
    negative_logit = sanitize_logit(f"{logits}[0]")
    positive_logit = sanitize_logit(f"{logits}[1]")
    return f"CASE WHEN size({logits}) = 2 THEN {positive_logit} - {negative_logit} END"


def _temperature_literal(temperature: float) -> str:
    return literal(float(temperature) if temperature > 0 else 1.0)


def sigmoid(margin: str) -> str:
    """Convert a margin to a probability with the logistic function."""
    return f"(1D / (1D + exp(-({margin}))))"


def sigmoid_with_temperature(margin: str, temperature: float) -> str:
    """Return the softmax probability of class 1. A non-positive temperature is treated as 1."""
    return sigmoid(f"({margin}) / {_temperature_literal(temperature)}")


def softmax(logits: str, temperature: float) -> str:
    """Apply softmax to an array of finite logits. A non-positive temperature is treated as 1."""
    max_logits = f"array_repeat(array_max({logits}), size({logits}))"
    exp_logits = f"zip_with({logits}, {max_logits}, (z, peak) -> exp((z - peak) / {_temperature_literal(temperature)}))"
    return (
        f"aggregate({exp_logits}, 0D, (total, e) -> total + e, "
        f"total -> transform({exp_logits}, e -> e / total))"
    )


def argmax(values: str) -> str:
    """Return the zero-based index of the first maximum in an array."""
    return f"int(array_position({values}, array_max({values})) - 1)"


def logistic_loss(margin: str) -> str:
    """Compute ``-log(sigmoid(margin))`` without overflow."""
    return f"(greatest(-({margin}), 0D) + log1p(exp(-abs({margin}))))"


def label_margin(margin: str, label: str) -> str:
    """Return the margin, signed so that positive values favour the true label."""
    return f"if({label} = 1, {margin}, -({margin}))"


def clipped_probability(score: str) -> str:
    """Convert a logged score to a probability by clipping to [0, 1]; NaN becomes 0.5."""
    return (
        f"CASE WHEN isnan({score}) THEN 0.5D WHEN {score} <= 0D THEN 0D "
        f"WHEN {score} > 1D THEN 1D ELSE {score} END"
    )


def clipped_neg_log(probability: str) -> str:
    """Compute the negative log of a probability after clipping it away from 0 and 1."""
    lower_bound = literal(PROBABILITY_FLOOR)
    upper_bound = literal(1 - PROBABILITY_FLOOR)
    return f"(-ln(least(greatest({probability}, {lower_bound}), {upper_bound})))"


def cross_entropy(target: str, probability: str) -> str:
    """Compute binary cross-entropy of a class-1 probability against a soft or hard target."""
    return (
        f"(({target}) * {clipped_neg_log(probability)} "
        f"+ (1D - ({target})) * {clipped_neg_log(f'1D - ({probability})')})"
    )
