"""PCA whitening of embeddings with a shifted CholeskyQR factorization (Fukaya et al., 2020).

Forming a covariance matrix squares the condition number, so its eigenvectors lose half their significant digits.
The centred rows ``A`` are instead factorized as ``QR``, in passes that each need only a small Gram matrix:

1. Precondition the rows with the triangular factors found so far, and sum their Gram matrix across all tasks.
2. Compute its Cholesky factor, adding a diagonal shift if rounding errors could cause a breakdown.
3. Repeat until the preconditioned rows are orthonormal. ``R`` is then the product of all factors.

``A`` and ``R`` share their singular values and right singular vectors, which give the variances and principal
components. ``Q`` is never materialized, and the executors return only a few square matrices.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm.sums import tree_sum
from wickline.llm.vectors import to_matrix, is_valid_vector, pad_vector
from wickline.llm.workers import prepare_workers
from wickline.session import checkpoint

_ROUNDOFF = 2.0**-53
_MAX_PASSES = 12
_SOLVE_BLOCK_SIZE = 16

# Scale, relative to the data's norm, of the identity rows appended to guarantee full rank.
_RIDGE = 2.0**-46
# A component is treated as zero-variance unless its singular value exceeds this multiple of the ridge.
_MIN_SPREAD = 16


@dataclass(frozen=True)
class Whitening:
    """The mean and principal ``components`` fitted on ``count`` vectors, in descending order of ``variances``.

    The mean is stored as ``origin + offset`` to preserve precision for vectors that are tightly clustered far from
    zero. Variances are population variances (divided by ``count``). Each component's largest-magnitude entry is positive.
    """

    count: int
    origin: np.ndarray
    offset: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / (self.total_variance or 1)

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Centre the vectors, project them onto the components, and scale to unit variance."""
        return (
            (vectors - self.origin - self.offset)
            @ self.components.T
            / np.sqrt(self.variances)
        )


class VectorSet:
    """The valid vectors in a column, checkpointed to shared storage for repeated passes.

    Vectors that are null or have a null or non-finite component are dropped. Shorter vectors are zero-padded.
    Duplicate rows are kept, and other columns are ignored.
    """

    def __init__(self, rows: DataFrame, column: str = "embedding") -> None:
        prepare_workers(rows.sparkSession)
        valid_vectors = checkpoint(
            rows.filter(is_valid_vector(column)).select(
                F.col(column).cast("array<double>").alias("vector")
            )
        )
        count, width = valid_vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
        self.count, self.width = count, width or 0
        self._vectors = valid_vectors.select(
            pad_vector("vector", self.width).alias("vector")
        )
        self._partitions = valid_vectors.rdd.getNumPartitions()

    def total(
        self, map_fn: Callable[[np.ndarray], np.ndarray], shape: Sequence[int]
    ) -> np.ndarray:
        """Apply ``map_fn`` to each batch as a matrix and sum the results. Each vector is in exactly one batch."""
        width = self.width

        def map_batch(batch: pa.RecordBatch) -> np.ndarray:
            return map_fn(to_matrix(batch["vector"], width)).ravel()

        return tree_sum(
            self._vectors, self._partitions, map_batch, int(np.prod(shape)), np.float64
        ).reshape(shape)


def fit_whitening(vectors: VectorSet, max_components: int | None = None) -> Whitening:
    """Fit a whitening transform from the mean and leading principal components of all vectors.

    Zero-variance directions cannot be whitened and are dropped, so small inputs yield few components and fewer than
    two vectors yield none. When variances tie, any orthonormal basis of their subspace is a valid result.
    """
    count = max(vectors.count, 1)
    width = vectors.width
    origin = vectors.total(lambda rows: rows.sum(axis=0), [width]) / count
    offset = vectors.total(lambda rows: (rows - origin).sum(axis=0), [width]) / count

    def compute_gram(factors: Sequence[np.ndarray]) -> np.ndarray:
        return vectors.total(
            partial(
                _compute_preconditioned_gram,
                origin=origin,
                offset=offset,
                factors=factors,
            ),
            [width, width],
        )

    r_factor, ridge = _shifted_cholesky_qr(compute_gram, count)
    _, singular_values, components = np.linalg.svd(r_factor)
    has_variance = singular_values > _MIN_SPREAD * ridge
    variances = (singular_values[has_variance] ** 2 - ridge**2) / count
    components = components[has_variance]
    for component in components:
        component *= np.sign(component[np.abs(component).argmax()])
    return Whitening(
        vectors.count,
        origin,
        offset,
        components[:max_components],
        variances[:max_components],
        variances.sum(),
    )


def with_whitened(
    rows: DataFrame, whitening: Whitening, column: str = "embedding"
) -> DataFrame:
    """Add a ``whitened`` array column with each vector's whitened components. Does not shuffle or drop rows.

    The result is null for vectors that :class:`VectorSet` would drop or that exceed the fitted dimension. An existing
    ``whitened`` column is replaced.
    """
    prepare_workers(rows.sparkSession)
    width = len(whitening.origin)
    num_components = len(whitening.variances)

    @F.arrow_udf("array<double>")
    def whiten(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            values = whitening.apply(to_matrix(vectors.drop_null(), width))
            end_offsets = (
                np.cumsum(vectors.is_valid().to_numpy(zero_copy_only=False))
                * num_components
            )
            yield pa.ListArray.from_arrays(
                np.append(0, end_offsets).astype(np.int32),
                values.ravel(),
                mask=vectors.is_null(),
            )

    vector = pad_vector(F.col(column).cast("array<double>"), width)
    return rows.withColumn(
        "whitened",
        whiten(F.when(is_valid_vector(column) & (F.size(column) <= width), vector)),
    )


def identity_error(vectors: VectorSet, whitening: Whitening) -> float:
    """Return the maximum absolute difference between the covariance of all whitened vectors and the identity matrix."""
    num_components = len(whitening.variances)

    def sum_moments(rows: np.ndarray) -> np.ndarray:
        whitened = whitening.apply(rows)
        return np.vstack([whitened.T @ whitened, whitened.sum(axis=0)])

    moments = vectors.total(sum_moments, [num_components + 1, num_components]) / max(
        vectors.count, 1
    )
    return float(
        np.abs(
            moments[:-1] - np.outer(moments[-1], moments[-1]) - np.eye(num_components)
        ).max(initial=0)
    )


def _shifted_cholesky_qr(
    compute_gram: Callable[[Sequence[np.ndarray]], np.ndarray], count: int
) -> tuple[np.ndarray, float]:
    """Return ``(R, ridge)`` for the centred rows stacked on top of ``ridge`` times the identity.

    Each ``compute_gram`` call makes one pass over the data. The few ridge rows are solved on the driver.
    """
    gram = compute_gram([])
    identity = np.eye(len(gram))
    ridge = _RIDGE * np.sqrt(gram.trace())
    if not ridge:
        return gram, 0.0
    factors, ridge_rows = [], ridge * identity
    for _ in range(_MAX_PASSES):
        gram = gram + ridge_rows.T @ ridge_rows
        min_eigval, max_eigval = np.linalg.eigvalsh(gram)[[0, -1]]
        # The paper's shift assumes the worst case, where all rounding errors in a sum have the same sign. With
        # billions of rows it would dominate the matrix, so use the square root of the row count instead.
        shift = (
            11 * len(gram) * (np.sqrt(count) + len(gram) + 1) * _ROUNDOFF * max_eigval
        )
        factors.append(
            np.linalg.cholesky(
                gram if min_eigval > shift else gram + (shift - min_eigval) * identity
            ).T
        )
        if max_eigval < 2 * min_eigval and len(factors) > 1:
            return reduce(lambda product, factor: factor @ product, factors), ridge
        gram = compute_gram(factors)
        ridge_rows = _solve_triangular(ridge_rows, factors[-1])
    raise ArithmeticError("The rows could not be orthogonalised in double precision.")


def _compute_preconditioned_gram(
    rows: np.ndarray,
    origin: np.ndarray,
    offset: np.ndarray,
    factors: Sequence[np.ndarray],
) -> np.ndarray:
    preconditioned = reduce(_solve_triangular, factors, rows - origin - offset)
    return preconditioned.T @ preconditioned


def _solve_triangular(rows: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Solve ``X @ upper = rows`` for ``X`` by forward substitution over blocks of columns."""
    columns = np.array(rows.T, order="C")
    for start in range(0, len(upper), _SOLVE_BLOCK_SIZE):
        block = slice(start, start + _SOLVE_BLOCK_SIZE)
        columns[block] -= upper[:start, block].T @ columns[:start]
        for i in range(len(upper))[block]:
            columns[i] = (columns[i] - upper[start:i, i] @ columns[start:i]) / upper[
                i, i
            ]
    return columns.T
