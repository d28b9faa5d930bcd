"""Eigenvectors of a symmetric matrix, estimated in single precision and refined to double precision.

Uses the iterative refinement of Ogita and Aishima (2018, 2019). Each step needs only matrix products and
doubles the number of correct digits. It divides by eigenvalue gaps, so it separates a cluster of close
eigenvalues from the rest but cannot resolve them within the cluster. Each cluster is then solved as a
subproblem, shifted by its midpoint so that its gaps are large relative to its eigenvalues.
"""

from itertools import pairwise

import numpy as np

# Eigenvalues are clustered if their gap is below this fraction of the largest: 128 float32 epsilons.
CLUSTER_GAP = 2.0**-16

_EPSILON = np.finfo(np.float64).eps
_MAX_ITERATIONS = 12


def estimate_eigenpairs_float32(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return ascending eigenvalues and their eigenvectors as float32. Entries must be at most 1 in magnitude."""
    return np.linalg.eigh(matrix.astype(np.float32))


def compute_correction(
    matrix: np.ndarray, vectors: np.ndarray, cluster_ids: np.ndarray
) -> np.ndarray:
    """Return ``E`` such that ``vectors + vectors @ E`` is orthonormal and decouples the clusters, to first order."""
    residual = np.eye(len(matrix)) - vectors.T @ vectors
    projected = vectors.T @ matrix @ vectors
    projected = (projected + projected.T) / 2
    values = np.diag(projected) / (1 - np.diag(residual))
    is_cross_cluster = cluster_ids != cluster_ids[:, None]
    return np.divide(
        projected + values * residual,
        values - values[:, None],
        out=residual / 2,
        where=is_cross_cluster,
    )


def _solve_eigenvectors(matrix: np.ndarray, tolerance: float) -> np.ndarray:
    """Return orthonormal eigenvectors as columns, treating off-diagonal entries up to ``tolerance`` as noise."""
    if np.abs(matrix - np.diag(np.diag(matrix))).max() <= tolerance:
        return np.eye(len(matrix))
    scale = np.abs(matrix).max()
    matrix = matrix / scale
    values, vectors = (
        estimate.astype(np.float64) for estimate in estimate_eigenpairs_float32(matrix)
    )
    is_cluster_start = (
        np.diff(values, prepend=-np.inf) > CLUSTER_GAP * np.abs(values).max()
    )
    for _ in range(_MAX_ITERATIONS):
        correction = compute_correction(matrix, vectors, np.cumsum(is_cluster_start))
        vectors += vectors @ correction
        # The remaining error is roughly the squared correction divided by the eigenvalue gap.
        if np.linalg.norm(correction) ** 2 <= _EPSILON * CLUSTER_GAP:
            break
    for start, stop in pairwise([*np.flatnonzero(is_cluster_start), len(matrix)]):
        if stop - start > 1:
            basis = vectors[:, start:stop]
            midpoint = (values[start] + values[stop - 1]) / 2
            shifted = basis.T @ (matrix @ basis - midpoint * basis)
            vectors[:, start:stop] = basis @ _solve_eigenvectors(
                (shifted + shifted.T) / 2, tolerance / scale
            )
    return vectors


def compute_eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a symmetric matrix's eigenvalues in descending order, and its unit eigenvectors as columns.

    Each eigenvector's sign is chosen so that its largest-magnitude entry is positive.
    """
    vectors = _solve_eigenvectors(matrix, _EPSILON * np.abs(matrix).max())
    values = (vectors * (matrix @ vectors)).sum(axis=0)
    vectors *= np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(matrix))])
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]
