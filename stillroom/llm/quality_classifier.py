"""A quality classifier: a support vector machine on naive Bayes features (NBSVM).

Following Wang and Manning (2012), each n-gram indicator is scaled by the log ratio of its counts in
good and bad texts, and a linear hinge-loss model is fitted to the scaled vectors by dual coordinate
descent (Hsieh et al., 2008). Spark aggregates the counts over all labelled texts. The solver is
sequential, so it trains on a sample limited to ``max_rows`` texts and ``max_bytes`` of features.
A fifth of the texts are held out from both steps to calibrate margins into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stillroom.llm.batches import (
    WorkerSingleton,
    sliced_arrow_column,
    row_sums,
    iter_slices,
)
from stillroom.llm.frames import TEXT_OR_EMPTY
from stillroom.llm.ngram_features import N_FEATURES, indicators
from stillroom.sources import files, stored

THRESHOLD = 0.7
MAX_ROWS = 10_000
MAX_BYTES = 128 << 20
# Broadcast up to this many labels; above it, fall back to a sort-merge join.
MAX_BROADCAST_LABELS = 2_000_000
# Minimum document frequency. Rarer features overfit to the labels of the texts they occur in.
MIN_TEXTS = 3

_SLICE_SIZE = 1 << 20
_FEATURE_BYTES = 4
# Split by content hash so that duplicate texts land in the same split.
_IS_CALIBRATION_ROW = "pmod(xxhash64(text), 5) = 0"
_MODEL_FILE = "classifier.json"


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted model that scores each row independently, using only its text.

    Null or empty text has no features and is scored from the bias alone. Duplicate rows and null
    ids are scored normally, and long texts are not truncated.
    """

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 2.0
    shift: float = 0.0

    def margins(self, features: pa.ListArray) -> np.ndarray:
        """Return the signed margins of the scaled, L2-normalised indicator vectors."""
        feature_ids = features.values.to_numpy()
        offsets = features.offsets.to_numpy()
        scaled = self.ratios[feature_ids]
        norms = np.sqrt(row_sums(scaled**2, offsets))
        dot_products = row_sums(scaled * self.weights[feature_ids], offsets)
        return dot_products / np.where(norms > 0, norms, 1) + self.bias

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is of good quality."""
        return _sigmoid(self.slope * self.margins(indicators(texts)) + self.shift)

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add or replace ``score`` and ``predicted`` (1 if the score is at least ``threshold``)."""
        scored = docs.withColumn("score", self._score_column(docs.sparkSession))
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

    def keep_passing(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter to rows scoring at least ``threshold``, leaving their columns unchanged."""
        return docs.filter(self._score_column(docs.sparkSession) >= threshold)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new version under ``path``."""
        fields = {
            name: np.asarray(value).tolist() for name, value in vars(self).items()
        }
        with stored.new_version(spark, path) as version_dir:
            files.write_json(spark, f"{version_dir}/{_MODEL_FILE}", fields)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityClassifier:
        """Load the latest model version under ``path``."""
        fields = files.read_json(spark, f"{stored.resolve(spark, path)}/{_MODEL_FILE}")
        return cls(
            **fields | {name: np.array(fields[name]) for name in ("ratios", "weights")}
        )

    def _score_column(self, spark: SparkSession) -> Column:
        model = WorkerSingleton(spark, QualityClassifier, *vars(self).values())

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(model.get().probabilities(texts))

        return sliced_arrow_column(score_batch, "double", slice_size=_SLICE_SIZE)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each feature's document frequency in a partition's bad and good texts."""
    counts = np.zeros((2, N_FEATURES), np.int64)
    for batch in batches:
        for rows in iter_slices(batch["text"], _SLICE_SIZE):
            features = indicators(batch["text"][rows])
            labels = batch["label"][rows].to_numpy()
            for label in (0, 1):
                feature_ids = features.filter(labels == label).flatten().to_numpy()
                counts[label] += np.bincount(feature_ids, minlength=N_FEATURES)
    seen = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        {"feature": seen, "bad": counts[0, seen], "good": counts[1, seen]}
    )


def log_count_ratios(labelled: DataFrame) -> np.ndarray:
    """Return each feature's log ratio of smoothed relative frequencies, ``label`` 1 over 0."""
    partial_counts = labelled.select("text", "label").mapInArrow(
        _count_features, "feature bigint, bad bigint, good bigint"
    )
    totals = partial_counts.groupBy("feature").agg(
        F.sum("bad").alias("bad"), F.sum("good").alias("good")
    )
    totals = totals.filter(f"bad + good >= {MIN_TEXTS}").toArrow()
    bad, good = (totals[name].to_numpy() + 1.0 for name in ("bad", "good"))
    ratios = np.zeros(N_FEATURES)
    ratios[totals["feature"].to_numpy()] = np.log(good / good.sum()) - np.log(
        bad / bad.sum()
    )
    return ratios


def dual_coordinate_descent(
    examples: list[np.ndarray],
    signs: np.ndarray,
    ratios: np.ndarray,
    cost: float = 1.0,
    tolerance: float = 0.01,
) -> tuple[np.ndarray, float]:
    """Fit weights and bias to minimise half their squared L2 norm plus ``cost`` times hinge loss.

    Each step solves for one example's dual variable exactly. Examples held at a bound are dropped
    from the active set (shrinking). The solver converges when a full pass finds no projected
    gradient above ``tolerance``.
    """
    weights = np.zeros(len(ratios))
    bias = 0.0
    duals = np.zeros(len(examples))
    norms = [np.linalg.norm(ratios[feature_ids]) for feature_ids in examples]
    rng = np.random.default_rng(0)
    all_indices = list(range(len(examples)))
    active = all_indices
    while active:
        max_gradient, next_active = 0.0, []
        for i in rng.permutation(active):
            feature_ids = examples[i]
            values = ratios[feature_ids] / (norms[i] or 1)
            gradient = signs[i] * (weights[feature_ids] @ values + bias) - 1
            if duals[i] == (0 if gradient > 0 else cost):
                continue
            max_gradient = max(max_gradient, abs(gradient))
            next_active.append(i)
            new_dual = min(max(duals[i] - gradient / (1 + (norms[i] > 0)), 0), cost)
            step, duals[i] = (new_dual - duals[i]) * signs[i], new_dual
            weights[feature_ids] += step * values
            bias += step
        if max_gradient <= tolerance and active is all_indices:
            break
        active = next_active if max_gradient > tolerance else all_indices
    return weights, float(bias)


def _calibrate(model: QualityClassifier, holdout: pa.Table) -> QualityClassifier:
    """Fit Platt scaling on held-out margins, regularised towards the default slope and shift."""
    batches = (
        pa.concat_arrays([batch["features"]]) for batch in holdout.to_batches(256)
    )
    margins = np.concatenate([np.zeros(0), *map(model.margins, batches)])
    design = np.column_stack([margins, np.ones(len(margins))])
    labels = holdout["label"].to_numpy()
    coefs = prior = np.array([model.slope, model.shift])
    # This is an upper bound on the Hessian of the logistic loss, so every step reduces the loss.
    hessian_bound = design.T @ design / 4 + np.eye(2)
    while True:
        gradient = design.T @ (_sigmoid(design @ coefs) - labels) + coefs - prior
        if np.abs(gradient).max() < 1e-6:
            return replace(
                model, slope=max(float(coefs[0]), 0.0), shift=float(coefs[1])
            )
        coefs = coefs - np.linalg.solve(hessian_bound, gradient)


def _sample_training_features(
    texts: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Collect features of labelled texts in id-hash order, up to ``max_rows`` or ``max_bytes``."""
    matched_labels = labels.join(texts.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    labelled = texts.join(F.broadcast(sampled_labels), "doc_id")
    deduplicated = labelled.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    features = sliced_arrow_column(
        indicators, "array<int>", slice_size=_SLICE_SIZE
    ).alias("features")
    is_calibration = F.expr(_IS_CALIBRATION_ROW).alias("calibrates")
    sample = files.checkpoint_df(
        deduplicated.select("doc_id", "label", is_calibration, features)
    )
    sizes = sample.selectExpr(
        "xxhash64(doc_id) AS place", "size(features) AS n"
    ).toArrow()
    id_hashes, n_features = (
        column.to_numpy() for column in sizes.sort_by("place").columns
    )
    if len(
        overflow_hashes := id_hashes[np.cumsum(n_features) * _FEATURE_BYTES > max_bytes]
    ):
        sample = sample.filter(F.xxhash64("doc_id") < int(overflow_hashes[0]))
    return sample.toArrow()


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_ROWS,
    cost: float = 1.0,
    max_bytes: int = MAX_BYTES,
) -> QualityClassifier:
    """Train a classifier on the documents whose ``quality`` in ``labels`` is 0 or 1.

    Other label values and unmatched labels are ignored; an id with conflicting labels counts as
    bad. With no labels, every text scores 0.5. The model does not depend on partitioning. Very long
    texts reduce the sample size, but are never truncated and still contribute to feature counts.
    """
    labels = labels.filter("quality IN (0, 1)").groupBy("doc_id")
    labels = files.checkpoint_df(
        labels.agg(F.min("quality").cast("int").alias("label"))
    )
    hinted_labels = labels.hint(
        "broadcast" if labels.count() <= MAX_BROADCAST_LABELS else "merge"
    )
    texts = docs.selectExpr("doc_id", f"{TEXT_OR_EMPTY} AS text")
    ratios = log_count_ratios(
        texts.filter(f"NOT {_IS_CALIBRATION_ROW}").join(hinted_labels, "doc_id")
    )

    sample = _sample_training_features(texts, labels, max_rows, max_bytes)
    id_order = np.argsort(sample["doc_id"].to_numpy())
    train_indices = id_order[~sample["calibrates"].to_numpy()[id_order]]
    examples = [sample["features"][row].values.to_numpy() for row in train_indices]
    signs = 2.0 * sample["label"].to_numpy()[train_indices] - 1
    model = QualityClassifier(
        ratios, *dual_coordinate_descent(examples, signs, ratios, cost)
    )
    return _calibrate(model, sample.filter(sample["calibrates"]))
