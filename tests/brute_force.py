"""Slow, dense, in-memory reference implementations used to verify the library's results."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.linalg import Vectors
from pyspark.sql import SparkSession
from tokenizers import BertWordPieceTokenizer

from stillroom.models.base import TrainingSet
from stillroom.models.sparse import SparseRows
from stillroom.plans import shared_sql
from stillroom.sources.files import checkpoint_df
from tests.support import to_indexed_pandas, run_duckdb_query


def sigmoid(margins):
    """Apply the logistic function."""
    return 0.5 + 0.5 * np.tanh(np.asarray(margins) / 2)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def auc(labels, scores) -> float:
    """Compute ROC AUC by comparing all positive-negative pairs."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    signs = np.sign(scores[labels == 1][:, None] - scores[labels == 0])
    return float(signs.mean() + 1) / 2 if signs.size else 0.5


def log_loss(labels, margins) -> float:
    """Compute the mean negative log-likelihood of the labels."""
    return float(
        np.mean(np.logaddexp(0, np.where(np.asarray(labels) == 1, -margins, margins)))
    )


def balanced_weights(labels: pd.Series) -> np.ndarray:
    """Return sample weights that give each class the same total weight."""
    return (
        len(labels) / labels.nunique() / labels.map(labels.value_counts())
    ).to_numpy()


class Corpus:
    """Deduplicated reviews and their teacher margins, loaded into memory from a data directory."""

    def __init__(self, data_dir: str) -> None:
        query = f"""WITH {shared_sql.CORPUS_CTE}, {shared_sql.FOLDS_CTE}, {shared_sql.teacher()}
            SELECT review_id, split, corpus.label, text, fold, z1 - z0 AS margin
            FROM corpus LEFT JOIN teacher USING (review_id) LEFT JOIN folds USING (review_id)"""
        self.reviews = to_indexed_pandas(run_duckdb_query(data_dir, query))
        self.stop_words = set(
            run_duckdb_query(data_dir, "FROM stop_words")["word"].to_pylist()
        )
        self.train = self.reviews[self.reviews.fold.isin(["fit", "val"])]
        self.taught = self.train.dropna(subset="margin")
        self.held_out = self.reviews[self.reviews.fold == "test"]

    def targets(self, temperature: float = 4, alpha: float = 0.5) -> np.ndarray:
        """Blend soft targets with hard labels for training reviews that have a teacher margin."""
        soft_targets = sigmoid(self.taught.margin / temperature)
        return alpha * soft_targets + (1 - alpha) * self.taught.label.to_numpy()


class Tfidf:
    """A TF-IDF vectorizer that is fitted on construction and transforms texts when called."""

    def __init__(
        self, texts, stop_words, max_features: int = 5000, max_words: int = 2
    ) -> None:
        self.stop_words = stop_words
        self.max_words = max_words
        counts = [self.count(text) for text in texts]
        self.totals = Counter(term for terms in counts for term in terms.elements())
        doc_freqs = Counter(term for terms in counts for term in terms)
        self.terms = sorted(
            sorted(self.totals, key=lambda x: (-self.totals[x], x))[:max_features]
        )
        self.idf = (
            np.log([(1 + len(counts)) / (1 + doc_freqs[term]) for term in self.terms])
            + 1
        )

    def count(self, text: str | None) -> Counter:
        """Count the n-grams in a text after removing stop words."""
        words = [
            x
            for x in re.findall(r"\w\w+", (text or "").lower())
            if x not in self.stop_words
        ]
        sizes = range(1, self.max_words + 1)
        return Counter(
            " ".join(words[i : i + n]) for n in sizes for i in range(len(words) - n + 1)
        )

    def __call__(self, texts) -> np.ndarray:
        term_freqs = [
            [terms.get(x, 0) for x in self.terms] for terms in map(self.count, texts)
        ]
        return normalize_rows(np.array(term_freqs) * self.idf)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)


def _solve_newton(features, derivatives) -> tuple[np.ndarray, float]:
    basis = np.linalg.svd(features, full_matrices=False)[2].T
    inputs = np.column_stack([features @ basis, np.ones(len(features))])
    penalty_mask = np.append(np.ones(basis.shape[1]), 0)
    params = np.zeros(inputs.shape[1])
    for _ in range(25):
        gradient, curvature = derivatives(inputs @ params)
        hessian = (inputs.T * curvature) @ inputs + np.diag(penalty_mask)
        params -= np.linalg.solve(hessian, inputs.T @ gradient + penalty_mask * params)
    return basis @ params[:-1], params[-1]


def logistic(features, targets, weights, c: float = 1.0) -> tuple[np.ndarray, float]:
    """Return the exact coefficients and intercept of L2-regularized logistic regression."""
    scale = c * weights
    return _solve_newton(
        features,
        lambda z: (scale * (sigmoid(z) - targets), scale * sigmoid(z) * sigmoid(-z)),
    )


def ridge(features, targets, weights, alpha: float = 1.0) -> tuple[np.ndarray, float]:
    """Return the exact coefficients and intercept of ridge regression."""
    return _solve_newton(
        features, lambda z: (weights * (z - targets) / alpha, weights / alpha)
    )


def solve_kernel_svm(
    gram, lower_bounds, lower_weights, upper_bounds, upper_weights
) -> np.ndarray:
    """Return the decision values of an exact kernel SVM with hinge loss outside the given bounds.

    Solves the dual with SMO, updating the pair that most violates the KKT conditions at each step.
    """
    gram = np.tile(gram, (2, 2))
    targets = np.append(lower_bounds, upper_bounds)
    zeros = np.zeros(len(lower_bounds))
    dual_min = np.append(zeros, -upper_weights)
    dual_max = np.append(lower_weights, zeros)
    duals = np.zeros(len(targets))
    while True:
        residuals = targets - gram @ duals
        up = np.argmax(np.where(duals < dual_max - 1e-12, residuals, -np.inf))
        down = np.argmin(np.where(duals > dual_min + 1e-12, residuals, np.inf))
        gap = residuals[up] - residuals[down]
        if gap < 1e-5:
            return (gram @ duals)[: len(lower_bounds)] + residuals[up]
        curvature = max(gram[up, up] + gram[down, down] - 2 * gram[up, down], 1e-12)
        step = min(
            gap / curvature, dual_max[up] - duals[up], duals[down] - dual_min[down]
        )
        duals[[up, down]] += step, -step


def subword_tokenizer(pieces: pa.Table) -> BertWordPieceTokenizer:
    """Build a WordPiece tokenizer as an independent reference for subword encoding."""
    vocab = dict(zip(pieces["piece"].to_pylist(), pieces["piece_id"].to_pylist()))
    return BertWordPieceTokenizer(vocab)


class SyntheticDataset:
    """Random sparse unit vectors with soft targets, including all-zero and duplicate rows."""

    def __init__(self, n_rows: int, n_features: int) -> None:
        rng = np.random.default_rng(5)
        shape = (n_rows, n_features)
        features = rng.random(shape) * (
            rng.random(shape) < np.geomspace(0.7, 0.02, n_features)
        )
        features[:4], features[4:7], features[:, -1] = 0, features[7], 0
        self.features = normalize_rows(features)
        signal = self.features @ rng.normal(0, 3, n_features)
        self.targets = sigmoid(signal - signal.mean() + rng.normal(0.3, 1, n_rows))
        self.targets[::9] = self.targets[::9].round()
        self.weights = rng.uniform(0.5, 2, n_rows)
        self._entries = [(np.flatnonzero(row), row[row != 0]) for row in self.features]
        self.rows = SparseRows(
            *(pa.array(part) for part in zip(*self._entries)), n_features
        )

    def on_spark(self, spark: SparkSession, n_partitions: int = 3) -> TrainingSet:
        """Convert the dataset to a ``TrainingSet`` with ``n_partitions`` partitions."""
        n_rows, n_features = self.features.shape
        vectors = [Vectors.sparse(n_features, *entries) for entries in self._entries]
        df = spark.createDataFrame(
            zip(
                range(-3, n_rows), vectors, self.targets.tolist(), self.weights.tolist()
            ),
            ["review_id", "features", "target", "sample_weight"],
        )
        mean = float(np.average(self.targets, weights=self.weights))
        partitioned_df = checkpoint_df(df.repartition(n_partitions))
        return TrainingSet(
            partitioned_df, n_features, n_rows, float(self.weights.sum()), mean
        )
