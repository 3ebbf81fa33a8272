"""Gradient-boosted trees on sparse features, with early stopping on validation loss.

A pass over the data costs little more for many trees than for one, so each round fits a batch of
trees to the Newton step of the log loss, each with its own row sample and candidate features. The
trees select different terms, and a second Newton step scales their summed output. Features are
binned before the first round, and every round trains and predicts on the binned data.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillroom.functions.probability import sigmoid
from stillroom.functions.sql import literal
from stillroom.models.base import TrainingSet
from stillroom.models.binned_rows import BinnedRows, BinnedTrainingSet, bin_features
from stillroom.models.cut_points import CutPoints
from stillroom.models.forest import Forest
from stillroom.models.tree_growth import grow_forests
from stillroom.operators.teacher_outputs import loss_and_accuracy
from stillroom.options import BoostingOptions, StudentOptions
from stillroom.sources.files import checkpoint_df

log = logging.getLogger(__name__)

# Each row's Newton step is clipped to this magnitude, then rescaled to the tree target range [0, 1].
_MAX_STEP = 4.0
_RESIDUAL = f"(label - {sigmoid('margin')})"
_HESSIAN = f"greatest({sigmoid('margin')} * {sigmoid('-margin')}, 1e-6D)"
_TARGET = f"least(greatest(0.5D + {_RESIDUAL} / {_HESSIAN} / {2 * _MAX_STEP}D, 0D), 1D)"


@dataclass
class BoostedEnsemble:
    """The trees and evaluation metrics of each boosting round. Leaf values sum to the log odds."""

    forests: list[Forest] = field(default_factory=list)
    figures: list[dict[str, float]] = field(default_factory=list)

    @property
    def best_round(self) -> int:
        """The first round with the lowest validation loss."""
        return int(np.argmin([metrics["val/loss"] for metrics in self.figures]))

    def is_finished(self, options: BoostingOptions) -> bool:
        """Return whether ``max_rounds`` has been reached or early stopping has triggered."""
        if not self.figures:
            return False
        return len(self.figures) >= min(
            options.max_rounds, self.best_round + 1 + options.patience
        )


def _tree_options(options: BoostingOptions, round_no: int) -> StudentOptions:
    return StudentOptions(
        "random_forest",
        seed=options.seed + round_no,
        n_estimators=options.trees_per_round,
        max_depth=options.max_depth,
        min_samples_split=2,
        min_samples_leaf=options.min_samples_leaf,
        max_features=options.max_features,
    )


def _with_tree_output(df: DataFrame, forest: Forest, n_features: int) -> DataFrame:
    groups = forest.groups()

    def sum_leaf_values(packed: pa.Array) -> pa.Array:
        binned_rows = BinnedRows(packed, n_features)
        return pa.array(
            sum(group.value[group.leaves(binned_rows)].sum(axis=0) for group in groups)
        )

    return df.withColumn("lift", F.arrow_udf(sum_leaf_values, "double")("features"))


def _build_newton_training_set(df: DataFrame, n_features: int) -> TrainingSet:
    """Build a training set of non-validation rows, with Newton steps as targets and Hessians as weights."""
    targets_df = df.selectExpr(
        "*", f"{_TARGET} AS target", f"{_HESSIAN} AS sample_weight"
    )
    return TrainingSet.of(targets_df.filter("NOT is_val"), n_features)


def _newton_step(scored_df: DataFrame) -> np.ndarray:
    """Solve for the ``lift`` scale and intercept that minimize the second-order loss approximation."""
    hessian_exprs = [f"{_HESSIAN} * {x}" for x in ("lift * lift", "lift", "lift", "1")]
    sums = scored_df.selectExpr(
        *(f"sum({x})" for x in (*hessian_exprs, f"{_RESIDUAL} * lift", _RESIDUAL))
    ).first()
    return np.linalg.lstsq(np.reshape(sums[:4], (2, 2)), sums[4:], rcond=1e-12)[0]


def boost(df: DataFrame, n_features: int, options: BoostingOptions) -> BoostedEnsemble:
    """Train a boosted ensemble, with early stopping on the rows flagged ``is_val``.

    ``df`` also needs ``review_id``, ``features`` and ``label``. Features must lie in [0, 1] and
    should be checkpointed. Raises ValueError if the training or validation split is empty.
    """
    df = df.selectExpr("review_id", "features", "label", "is_val", "0D AS margin")
    if df.select("is_val").distinct().count() < 2:
        raise ValueError("boosting needs both rows to fit and rows to validate on")
    cuts = CutPoints.of(
        _build_newton_training_set(df, n_features), _tree_options(options, 0).max_bins
    )
    ensemble = BoostedEnsemble()
    df = checkpoint_df(bin_features(df, cuts))
    while not ensemble.is_finished(options):
        training = BinnedTrainingSet(
            **vars(_build_newton_training_set(df, n_features)), cuts=cuts
        )
        [forest] = grow_forests(
            training, [_tree_options(options, len(ensemble.forests))]
        )
        forest = replace(
            forest, value=forest.value - forest.value[forest.roots][forest.tree]
        )
        scored_df = checkpoint_df(_with_tree_output(df, forest, n_features))
        scale, intercept = options.step_size * _newton_step(
            scored_df.filter("NOT is_val")
        )
        margin_expr = (
            f"margin + {literal(scale)} * lift + {literal(intercept)} AS margin"
        )
        df = scored_df.selectExpr("* EXCEPT (margin, lift)", margin_expr)

        metrics = {}
        for row in loss_and_accuracy(df, ["is_val"]).collect():
            split = "val" if row.is_val else "train"
            metrics |= {f"{split}/loss": row.log_loss, f"{split}/acc": row.accuracy}
        log.info("boosting round %d: %s", len(ensemble.forests), metrics)
        ensemble.forests.append(
            replace(forest, value=scale * forest.value + intercept / forest.n_trees)
        )
        ensemble.figures.append(metrics)
    return ensemble
