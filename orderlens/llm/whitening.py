"""Whitening of embeddings: uncorrelated components of unit variance.

The components are the eigenvectors of the vectors' covariance. They are found by
spectral divide and conquer: the polar factor of the shifted covariance has
the eigenvalue 1 where the covariance lies above the shift and -1 below it. It
projects onto two invariant subspaces, which are split in turn until single
directions are left. The factor itself comes from the QDWH iteration
(Nakatsukasa, Bai and Gygi, 2010), which needs no more than QR decompositions.

Only sums over all vectors reach the session's own process; the vectors are read and
projected where they lie.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EPSILON = float(np.finfo(np.float64).eps)


class Whitening(NamedTuple):
    """What whitening needs to know of all vectors.

    ``sums`` are exact totals of the ``n`` vectors, ``axes`` has one
    component in each column by falling variance, and ``total`` is the variance
    of all components together.
    """

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Distance from the mean; whole numbers are subtracted first, so that no digits are lost."""
        middle = self.sums // self.n
        return (vectors - middle) - (self.sums - self.n * middle) / self.n

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        """Components of vectors; those without variance are 0."""
        varied = self.variances > 0
        return self.centred(vectors) @ self.axes * np.where(varied, 1 / np.sqrt(np.where(varied, self.variances, 1)), 0)

    def deviations(self, vectors: np.ndarray) -> pa.Array:
        """Squared distance of n times each vector from the sums, exact; null beyond 64 bits."""
        gaps = vectors * self.n - self.sums
        fits = (gaps.astype(np.float64) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
        return pa.array((gaps * gaps).sum(axis=1), pa.int64(), mask=~fits)


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The symmetric matrix of the same eigenvectors whose eigenvalues are the signs of the given one's."""
    n, x = len(matrix), matrix / np.linalg.norm(matrix)
    least = EPSILON / 2  # no singular value of x that matters is smaller
    while 1 - least > EPSILON:
        square = least * least
        g = np.cbrt(4 * (1 - square) / square**2)
        a = np.sqrt(1 + g) + np.sqrt(8 - 4 * g + 8 * (2 - square) / (square * np.sqrt(1 + g))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(n)]))
        x = b / c * x + (a - b / c) / np.sqrt(c) * (q[:n] @ q[n:].T)
        x = (x + x.T) / 2
        least = min(1.0, least * (a + b * square) / (1 + c * square))
    return x


def eigen_system(matrix: np.ndarray, scale: float | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix by falling size, and their unit vectors in columns.

    ``scale`` is the norm of the matrix that this one is a part of. Where all
    that is left between directions is rounding, they count as separate.
    """
    n, diagonal = len(matrix), np.diag(matrix).copy()
    scale = float(np.linalg.norm(matrix)) if scale is None else scale
    if n < 2 or np.abs(matrix - np.diag(diagonal)).max() <= EPSILON * scale:
        order = np.argsort(-diagonal, kind="stable")
        return diagonal[order], np.eye(n)[:, order]
    spread = np.linalg.norm(matrix - diagonal.mean() * np.eye(n)) / n
    for shift in (np.median(diagonal), *(diagonal.mean() + spread * np.array([0, 0.1, -0.1, 0.01, -0.01]))):
        above = (polar_factor(matrix - shift * np.eye(n)) + np.eye(n)) / 2
        rank = round(float(np.trace(above)))
        if 0 < rank < n and np.linalg.norm(above @ above - above) < 1e-10 * n:  # no eigenvalue lies on the shift
            break
    else:
        raise ArithmeticError("no shift splits the matrix")
    basis, _ = np.linalg.qr(above @ np.random.default_rng(n).standard_normal((n, rank)))
    basis, _ = np.linalg.qr(above @ basis, mode="complete")  # a second time against rounding
    values, vectors = [], []
    for part in (basis[:, :rank], basis[:, rank:]):
        inner = part.T @ matrix @ part
        found, axes = eigen_system((inner + inner.T) / 2, scale)
        values.append(found)
        vectors.append(part @ axes)
    return np.concatenate(values), np.hstack(vectors)


def vector_matrix(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def summed_products(vectors: DataFrame, change: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Sum over all vectors of the products of every two of the ``size`` numbers that ``change`` makes of each.

    Every task adds up its own vectors first.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                changed = change(vector_matrix(batch.column("vector"))).astype(np.float64)
                total += changed.T @ changed
        i, j = np.triu_indices(size)
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total[i, j])], names=["i", "j", "product"])

    sums = vectors.select("vector").mapInArrow(add_up, "i int, j int, product double").groupBy("i", "j").agg(F.sum("product").alias("product")).toArrow()
    i, j, products = (sums.column(c).to_numpy() for c in ("i", "j", "product"))
    matrix = np.zeros((size, size))
    matrix[i, j] = matrix[j, i] = products
    return matrix


def usual_length(vectors: DataFrame) -> int:
    """Length that most vectors have, the greatest of several; 0 without vectors."""
    lengths = vectors.where(F.col("vector").isNotNull()).groupBy(F.size("vector").alias("length")).count()
    most = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return most["length"] if most else 0


def fit_whitening(vectors: DataFrame, components: int) -> Whitening | None:
    """Whitening for up to so many components of greatest variance, learned from all rows.

    ``vectors`` has ``vector``, an array of longs. Vectors that are null or of
    another length than most take no part. None if there are none.
    """
    length = usual_length(vectors)
    if not length:
        return None
    sound = vectors.where(F.size("vector") == length)
    sums = sound.select(F.posexplode("vector").alias("place", "x")).groupBy("place").agg(F.sum("x").alias("sum"), F.count("x").alias("n")).orderBy("place").toArrow()
    n, totals = sums.column("n")[0].as_py(), sums.column("sum").to_numpy()
    middle = totals // n
    rest = (totals - n * middle) / n
    covariance = summed_products(sound, lambda x: x - middle, length) / n - np.outer(rest, rest)
    variances, axes = eigen_system(covariance)
    variances = np.where(variances > length * EPSILON * max(variances[0], 0), variances, 0.0)
    return Whitening(n, totals, axes[:, :components], variances[:components], float(np.trace(covariance)))


def identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    """Largest entry by which the covariance of the whitened vectors differs from the identity."""
    size = len(fitted.variances)
    sound = vectors.where(F.size("vector") == len(fitted.sums))
    varied = fitted.variances > 0
    gap = summed_products(sound, fitted.whiten, size) / fitted.n - np.diag(varied.astype(float))
    return float(np.abs(gap).max())


def whiten_vectors(vectors: DataFrame, fitted: Whitening | None) -> DataFrame:
    """Add ``whitened``, an array of doubles, and ``deviation`` to rows with a ``vector`` of longs.

    ``deviation`` is the squared distance of n times the vector from the sum
    of all, null beyond 64 bits. Rows whose vector is null or of another
    length than the fitted ones are dropped. Repeated rows stay, and so do all other
    columns; input columns of the two names are replaced.
    """

    @F.arrow_udf("struct<whitened:array<double>,deviation:bigint>")
    def project(column: pa.Array) -> pa.Array:
        rows = vector_matrix(column) if len(column) else np.zeros((0, len(fitted.sums)), np.int64)
        whitened = fitted.whiten(rows)
        offsets = np.arange(0, whitened.size + 1, whitened.shape[1], dtype=np.int32)
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, whitened.reshape(-1)), fitted.deviations(rows)], ["whitened", "deviation"])

    if fitted is None:
        return vectors.where(F.lit(False)).withColumns({"whitened": F.array().cast("array<double>"), "deviation": F.lit(None).cast("long")})
    projected = vectors.where(F.size("vector") == len(fitted.sums)).withColumn("whitened", project(F.col("vector")))
    return projected.withColumns({"deviation": F.col("whitened.deviation"), "whitened": F.col("whitened.whitened")})
