"""Preconditioning to keep the number of solver passes from growing with the row count.

On small datasets regularisation dominates, so the Hessian diagonal is enough to scale each step. On
large datasets feature correlations dominate. A few passes find the most affected directions, and a
limited-memory preconditioner (Gratton et al., 2011) corrects for correlations in that subspace.
This speeds up convergence without changing the optimum.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from stillroom.models.blocks import BlockDataset

MIN_ROWS = 5000

_N_PROBES, _N_PASSES = 16, 16


def _gram_matmul(blocks: BlockDataset, vectors: np.ndarray) -> np.ndarray:
    return blocks.total(
        lambda x: x.feature_sums(x.outputs(vectors) * x.weight), len(vectors)
    )


def build_preconditioner(
    blocks: BlockDataset, curvature: np.ndarray, loss_curvature: float
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that maps the gradients of several models to preconditioned steps.

    ``curvature`` is the per-coefficient curvature, derived from ``loss_curvature``, the mean second
    derivative of the per-row loss.
    """
    sqrt_curvature = np.sqrt(curvature).reshape(-1, blocks.width)
    scale = np.sqrt(loss_curvature / np.mean(sqrt_curvature**2, axis=0))
    penalty = 1 - scale**2 * blocks.squares()
    probes = np.random.default_rng(0).normal(size=(_N_PROBES, blocks.width))
    probes[0, :-1] = 0
    basis = hessian_products = np.zeros((0, blocks.width))
    while len(basis) < min(_N_PROBES * _N_PASSES, blocks.width):
        new_basis = np.linalg.qr(np.vstack([basis, probes]).T).Q.T[len(basis) :]
        probes = scale * _gram_matmul(blocks, scale * new_basis) + penalty * new_basis
        basis, hessian_products = np.vstack([basis, new_basis]), np.vstack(
            [hessian_products, probes]
        )
    eigenvalues, eigenvectors = np.linalg.eigh(basis @ hessian_products.T)
    is_positive = eigenvalues > 1e-6
    whitening = (eigenvectors[:, is_positive] / np.sqrt(eigenvalues[is_positive])).T
    basis, hessian_products = whitening @ basis, whitening @ hessian_products

    def precondition(gradient: np.ndarray) -> np.ndarray:
        scaled_gradient = gradient.reshape(sqrt_curvature.shape) / sqrt_curvature
        projection = scaled_gradient @ basis.T
        residual = scaled_gradient - projection @ hessian_products
        return (
            (residual + (projection - residual @ hessian_products.T) @ basis)
            / sqrt_curvature
        ).ravel()

    return precondition
