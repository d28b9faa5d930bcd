"""Convert Arrow batches of embedding vectors to NumPy matrices."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def iter_matrices(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group valid vectors by length, yielding each group's row indices and float64 matrix.

    Vectors that are null or empty, or contain null or non-finite elements, are skipped.
    """
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    for length in np.unique(lengths[lengths > 0]):
        indices = np.flatnonzero(lengths == length)
        values = (
            vectors if len(indices) == len(vectors) else vectors.take(indices)
        ).flatten()
        matrix = (
            values.cast(pa.float64(), safe=False)
            .to_numpy(zero_copy_only=False)
            .reshape(len(indices), length)
        )
        is_finite = np.isfinite(matrix).all(axis=1)
        if is_finite.any():
            yield indices[is_finite], matrix[is_finite]


def rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two so its largest magnitude is near 1.

    The scaling is exact and keeps the sum of squares from overflowing or underflowing.
    """
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def iter_unit_vectors(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Like ``iter_matrices``, but drop zero vectors and L2-normalize the rest."""
    for indices, matrix in iter_matrices(vectors):
        is_nonzero = matrix.any(axis=1)
        if is_nonzero.any():
            matrix = rescale_rows(matrix[is_nonzero])
            yield indices[is_nonzero], matrix / np.linalg.norm(
                matrix, axis=1, keepdims=True
            )
