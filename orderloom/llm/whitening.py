"""PCA whitening: rotate and scale embeddings so that their components are uncorrelated with unit variance.

Fitting takes two passes over the vectors, one for the mean and one for the covariance. Each task computes
partial sums with matrix products and Spark aggregates them, so no vector is ever shuffled or collected.
The driver holds only d x d matrices, where d is the embedding dimension; see ``eigenvectors``.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.arrays import lengths_to_offsets
from orderloom.llm.eigenvectors import compute_eigenpairs
from orderloom.llm.frames import (
    ddl_to_arrow_schema,
    broadcast_per_worker,
    build_record_batch,
    expand_struct,
)
from orderloom.llm.vectors import iter_matrices

# Sums of squares do not overflow for values below this magnitude.
MAX_ABS_VALUE = 1e140

_TOTALS_SCHEMA = "length int, entry int, total double"
# Each saved row describes the dimension at index ``place`` and holds the variance of the component at that index.
_MODEL_SCHEMA = """place int, sum double, remainder double, loadings array<double>, variance double,
    count bigint, total_variance double"""


def _iter_valid_matrices(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for indices, matrix in iter_matrices(vectors):
        in_range = np.abs(matrix).max(axis=1) < MAX_ABS_VALUE
        yield indices[in_range], matrix[in_range]


def _sum_by_vector_length(
    vectors: DataFrame, summarize: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Apply ``summarize`` to each matrix of vectors and return the ``total`` per vector ``length`` and output ``entry``."""
    schema = ddl_to_arrow_schema(_TOTALS_SCHEMA)

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for _, matrix in _iter_valid_matrices(batch[0]):
                totals[matrix.shape[1]] = totals.get(matrix.shape[1], 0) + summarize(
                    matrix
                )
        for length, total in totals.items():
            yield build_record_batch(
                schema, np.full(len(total), length), np.arange(len(total)), total
            )

    return (
        vectors.mapInArrow(sum_partition, _TOTALS_SCHEMA)
        .groupBy("length", "entry")
        .agg(F.sum("total").alias("total"))
    )


def _compute_count_and_sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Return the count and sum of the valid vectors of the most common length. Ties go to the longest."""
    totals = (
        _sum_by_vector_length(
            vectors, lambda matrix: np.append(len(matrix), matrix.sum(axis=0))
        )
        .toArrow()
        .sort_by("entry")
    )
    lengths, entries, values = (column.to_numpy() for column in totals.columns)
    count, length = max(
        zip(values[entries == 0], lengths[entries == 0]), default=(0, 0)
    )
    return int(count), values[lengths == length][1:]


def _compute_mean_and_covariance(
    vectors: DataFrame, length: int, center: Callable[[np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and covariance of the centered vectors of the given length, or NaN if there are none.

    ``center`` must leave the mean small relative to the spread, to avoid catastrophic cancellation.
    """

    def compute_cross_products(matrix: np.ndarray) -> np.ndarray:
        # Prepend a column of ones so that the same product also yields the count and the sums.
        padded = np.pad(center(matrix), ((0, 0), (1, 0)), constant_values=1)
        return (padded.T @ padded)[np.triu_indices(padded.shape[1])]

    totals = (
        _sum_by_vector_length(
            vectors.where(F.size(vectors[0]) == length), compute_cross_products
        )
        .toArrow()
        .sort_by("entry")
    )
    size = 1 + center(np.zeros((0, length))).shape[1]
    moments = np.full((size, size), np.nan)
    sums = totals["total"].to_numpy()
    if sums[:1].any():
        moments[np.triu_indices(size)] = moments.T[np.triu_indices(size)] = (
            sums / sums[0]
        )
    return moments[0, 1:], moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening transform fitted to ``count`` vectors that add up to ``sums``. Integer sums are exact up to 2**53.

    The columns of ``axes`` are the covariance's leading unit eigenvectors, ``variances`` their eigenvalues
    and ``total_variance`` its trace. ``remainder`` corrects the rounding error in the mean ``sums / count``.
    """

    count: int
    sums: np.ndarray
    remainder: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, matrix: np.ndarray) -> np.ndarray:
        """Return the whitened components of each row."""
        return (
            (matrix - self.sums / self.count - self.remainder)
            @ self.axes
            / np.sqrt(self.variances)
        )


_EMPTY_MODEL = WhiteningModel(
    0, np.zeros(0), np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0
)


def fit_whitening(
    df: DataFrame, components: int | None = None, column: str = "embedding"
) -> WhiteningModel:
    """Fit at most ``components`` components (default: all) to the vectors in ``column``, using the population covariance.

    Vectors are skipped if they are null or empty, contain a value that is null, non-finite or beyond
    ``MAX_ABS_VALUE``, or do not have the most common length. Duplicate rows are all counted. Directions whose
    variance is within rounding error cannot be scaled to 1 and are dropped, so a table with fewer than two
    distinct vectors has no components. For tied eigenvalues, any orthonormal basis may be chosen.
    """
    vectors = df.select(df[f"`{column}`"].alias("vector"))
    count, sums = _compute_count_and_sums(vectors)
    if not count:
        return _EMPTY_MODEL
    remainder, covariance = _compute_mean_and_covariance(
        vectors, len(sums), lambda matrix: matrix - sums / count
    )
    variances, axes = compute_eigenpairs(covariance)
    tolerance = (
        len(sums) * np.finfo(np.float64).eps * (variances[0] + remainder @ remainder)
    )
    selected = np.flatnonzero(variances > tolerance)[:components]
    return WhiteningModel(
        count,
        sums,
        remainder,
        axes[:, selected],
        variances[selected],
        float(np.trace(covariance)),
    )


def save_whitening(spark: SparkSession, model: WhiteningModel, path: str) -> None:
    """Save a model losslessly as Parquet, with one row per dimension. ``path`` must not already exist.

    Two fits may differ in the signs and order of their axes, so new vectors, such as queries,
    are comparable with a whitened corpus only if they are whitened by the same model.
    """
    num_dims = len(model.sums)
    variances = np.pad(model.variances, (0, num_dims - len(model.variances)))
    constant_columns = np.full(num_dims, model.count), np.full(
        num_dims, model.total_variance
    )
    columns = (
        np.arange(num_dims),
        model.sums,
        model.remainder,
        list(model.axes),
        variances,
        *constant_columns,
    )
    spark.createDataFrame(
        build_record_batch(ddl_to_arrow_schema(_MODEL_SCHEMA), *columns).to_pylist(),
        _MODEL_SCHEMA,
    ).write.parquet(path)


def load_whitening(spark: SparkSession, path: str) -> WhiteningModel:
    """Load a model written by ``save_whitening``, even if it has no components or was fitted to no vectors."""
    table = spark.read.schema(_MODEL_SCHEMA).parquet(path).toArrow().sort_by("place")
    if not len(table):
        return _EMPTY_MODEL
    sums, remainder, variances = (
        table[name].to_numpy() for name in ("sum", "remainder", "variance")
    )
    count, total_variance = (
        table[name][0].as_py() for name in ("count", "total_variance")
    )
    axes = np.stack(table["loadings"].to_numpy())
    return WhiteningModel(
        count, sums, remainder, axes, variances[: axes.shape[1]], total_variance
    )


def whiten(
    df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add a ``whitened`` array column with each vector's components, without a shuffle.

    The value is null for vectors that ``fit_whitening`` would skip. Duplicate rows get identical results,
    an existing ``whitened`` column is replaced, and empty input gives an empty result.
    """
    get_model = broadcast_per_worker(df.sparkSession, model)

    @F.arrow_udf("array<double>")
    def whiten_batch(vectors: pa.Array) -> pa.Array:
        worker_model = get_model()
        values = np.zeros(0)
        is_valid = np.zeros(len(vectors), bool)
        for indices, matrix in _iter_valid_matrices(vectors):
            if matrix.shape[1] == len(worker_model.sums):
                values, is_valid[indices] = worker_model.apply(matrix).reshape(-1), True
        return pa.ListArray.from_arrays(
            lengths_to_offsets(is_valid * len(worker_model.variances)),
            values,
            mask=pa.array(~is_valid),
        )

    return expand_struct(
        df, F.struct(whiten_batch(df[f"`{column}`"]).alias("whitened"))
    )


def identity_error(
    df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> float | None:
    """Return the maximum absolute difference between the whitened covariance of ``df`` and the identity matrix.

    On the training data this measures numerical precision, and on other data it measures drift.
    Returns None if the model has no components or cannot whiten any of the rows.
    """
    if not len(model.variances):
        return None
    vectors = df.select(df[f"`{column}`"].alias("vector"))
    get_model = broadcast_per_worker(df.sparkSession, model)
    _, covariance = _compute_mean_and_covariance(
        vectors, len(model.sums), lambda matrix: get_model().apply(matrix)
    )
    return (
        None
        if np.isnan(covariance).any()
        else float(np.abs(covariance - np.eye(len(covariance))).max())
    )
