"""Explicit kernel feature maps, which reduce a kernel machine to a linear fit with no Gram matrix.

On unit-length vectors every supported kernel is a function of the inner product. Documents share
few terms, so a linear approximation of that function captures most of the signal, and its features
are the sparse vectors themselves. The residual is approximated using a fixed number of landmark
rows (the Nystroem method). With all rows as landmarks the features reproduce a positive
semi-definite kernel up to a constant, which the intercept absorbs. The error from using fewer
landmarks, or from dropping the sigmoid kernel's negative eigenvalues, is measured on other rows and
saved with the student.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa

from stillroom.functions.sql import to_columns, literal
from stillroom.models.base import TrainingSet
from stillroom.models.sparse import SparseRows, extend_vectors, sum_by_group
from stillroom.options import StudentOptions
from stillroom.sources.files import checkpoint_df

N_PROBES = 128


def _inner_products(rows: SparseRows, landmarks: SparseRows) -> Iterator[np.ndarray]:
    """Yield each landmark's inner products with the rows, bitwise independent of row batching.

    Landmarks share frequent terms, so each term's entries are gathered once and then copied.
    """
    terms, term_idx = np.unique(landmarks.feature, return_inverse=True)
    column_idx, entry_idx = rows.in_columns(terms)
    offsets = np.searchsorted(column_idx, np.arange(len(terms) + 1))
    row = rows.row[entry_idx]
    value = rows.value[entry_idx]
    sizes = np.diff(offsets)
    columns = [
        (row[start:stop], value[start:stop])
        for start, stop in pairwise(offsets.tolist())
    ]
    for start, stop in pairwise(landmarks.row_bounds):
        postings = [columns[i] for i in term_idx[start:stop].tolist()] or [
            (row[:0], value[:0])
        ]
        matched_rows, products = map(np.concatenate, zip(*postings))
        products *= landmarks.value[start:stop].repeat(sizes[term_idx[start:stop]])
        yield sum_by_group(matched_rows, products, rows.n_rows)


@dataclass(frozen=True)
class Kernel:
    """A kernel on unit-length or all-zero vectors, with its linear approximation's ``slope``."""

    name: str = "linear"
    gamma: float = 1.0
    degree: int = 3
    coef0: float = 0.0
    slope: float = 1.0

    @classmethod
    def for_training(cls, training: TrainingSet, options: StudentOptions) -> Kernel:
        """Build the configured kernel, resolving gamma='scale' to 1 / (n_features * X.var())."""
        if options.kernel == "linear":
            return cls()
        gamma = 1 / training.n_features if options.gamma == "auto" else options.gamma
        if gamma == "scale":
            n_values = training.n_rows * training.n_features
            mean, mean_sq = (
                x.sum() / n_values for x in training.feature_sums("x", "x * x")
            )
            gamma = (
                1 / (training.n_features * (mean_sq - mean**2))
                if mean_sq > mean**2
                else 1.0
            )
        return cls(options.kernel, float(gamma), options.degree, options.coef0)

    def of_products(self, products: np.ndarray | float) -> np.ndarray | float:
        """Evaluate the kernel from the inner products of unit vectors."""
        if self.name == "rbf":
            return np.exp(2 * self.gamma * (products - 1))
        if self.name == "poly":
            return (self.gamma * products + self.coef0) ** self.degree
        if self.name == "sigmoid":
            return np.tanh(self.gamma * products + self.coef0)
        return products

    def fitted_to(self, landmarks: SparseRows) -> Kernel:
        """Return a copy with ``slope`` fitted to the kernel values between landmark pairs.

        The slope shrinks towards the tangent at zero until the residual is positive semi-definite.
        """
        tangents = {
            "rbf": 2 * self.gamma * math.exp(-2 * self.gamma),
            "poly": self.gamma * self.degree * self.coef0 ** (self.degree - 1),
            "sigmoid": self.gamma * (1 - math.tanh(self.coef0) ** 2),
        }
        tangent = max(tangents[self.name], 0.0)
        products = np.array(list(_inner_products(landmarks, landmarks)))
        samples = products[products < 0.99]
        can_fit = len(np.unique(samples)) > 1
        best_slope = (
            np.polyfit(samples, self.of_products(samples), 1)[0] if can_fit else tangent
        )
        for slope in np.linspace(max(best_slope, tangent), tangent, 5):
            residual = (
                self.of_products(products) - self.of_products(0.0) - slope * products
            )
            if np.linalg.eigvalsh(residual)[0] > -1e-9:
                break
        return replace(self, slope=float(slope))

    def emptiness(self, rows: SparseRows) -> np.ndarray:
        """Return the scaled indicator of all-zero rows, which only the RBF kernel uses."""
        scale = 1 - math.exp(-self.gamma) if self.name == "rbf" else 0.0
        return scale * (np.diff(rows.row_bounds) == 0)

    def higher_terms(
        self, rows: SparseRows, landmarks: SparseRows
    ) -> Iterator[np.ndarray]:
        """Yield each landmark's kernel value per row, minus the constant and linear terms."""
        for products in _inner_products(rows, landmarks):
            yield self.of_products(products) - self.of_products(
                0.0
            ) - self.slope * products


@dataclass(frozen=True, eq=False)
class KernelFeatures:
    """Maps a row to its scaled terms, an empty-row indicator and whitened landmark similarities."""

    kernel: Kernel
    landmarks: SparseRows
    whitening: np.ndarray
    error: float = 0.0

    @classmethod
    def fit(
        cls, training: TrainingSet, kernel: Kernel, options: StudentOptions
    ) -> KernelFeatures:
        """Sample landmarks by seeded hash and keep the residual kernel's positive eigenvalues."""
        shuffled_df = training.rows.orderBy(
            *to_columns(f"xxhash64(review_id, {literal(options.seed)})")
        )
        sample = shuffled_df.limit(options.n_landmarks + N_PROBES).toArrow()["features"]
        landmarks = SparseRows.of(sample[: options.n_landmarks].combine_chunks())
        kernel = kernel.fitted_to(landmarks)
        eigvals, eigvecs = np.linalg.eigh(
            list(kernel.higher_terms(landmarks, landmarks))
        )
        is_positive = eigvals > 1e-6 * max(np.abs(eigvals).max(), 1e-9)
        features = cls(
            kernel, landmarks, eigvecs[:, is_positive] / np.sqrt(eigvals[is_positive])
        )
        return replace(
            features, error=features._error_on(sample[-N_PROBES:].combine_chunks())
        )

    def _error_on(self, probes: pa.StructArray) -> float:
        """Return the centred RMSE over distinct row pairs, relative to the kernel's range."""
        rows = SparseRows.of(probes)
        mapped = SparseRows.of(self.vectors(probes))
        products, approximate = (
            np.array(list(_inner_products(x, x))) for x in (rows, mapped)
        )
        has_terms = products.diagonal() > 0
        is_distinct_pair = (products < 0.99) & has_terms & has_terms[:, None]
        errors = (self.kernel.of_products(products) - approximate)[is_distinct_pair]
        kernel_range = abs(self.kernel.of_products(1.0) - self.kernel.of_products(0.0))
        return (
            float(errors.std() / kernel_range) if len(errors) and kernel_range else 0.0
        )

    def parts(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return the rescaled sparse values and a matrix with one column per extra feature."""
        similarities = np.column_stack(
            list(self.kernel.higher_terms(rows, self.landmarks))
        )
        extra = np.column_stack(
            [self.kernel.emptiness(rows), similarities @ self.whitening]
        )
        return math.sqrt(self.kernel.slope) * rows.value, extra

    def vectors(self, vectors: pa.StructArray) -> pa.StructArray:
        """Apply the feature map to an Arrow column of sparse vectors."""
        rows = SparseRows.of(vectors)
        return extend_vectors(vectors, rows, *self.parts(rows))

    def transform(self, training: TrainingSet) -> TrainingSet:
        """Apply the feature map to the training set and checkpoint the result."""

        def transform_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                column_idx = batch.schema.get_field_index("features")
                yield batch.set_column(
                    column_idx, "features", self.vectors(batch["features"])
                )

        mapped_df = checkpoint_df(
            training.rows.mapInArrow(transform_batches, training.rows.schema)
        )
        n_features = training.n_features + 1 + self.whitening.shape[1]
        return replace(training, rows=mapped_df, n_features=n_features)
