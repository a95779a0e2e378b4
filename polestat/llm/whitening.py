"""Whitening of vectors: principal components of unit variance, found by shifted Cholesky QR over the centred rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polestat.llm.tables import stored

# Shifted, then twice without a shift that matters: enough for any matrix whose columns differ in double precision.
PASSES = 3


def matrices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[np.ndarray]:
    for batch in batches:
        yield batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def added(vectors: DataFrame, size: int, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``part`` over all vectors, as a flat array. Every task adds up its own, so little is shuffled."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(rows).ravel() for rows in matrices(batches, size))
        if np.ndim(total):
            yield pa.record_batch({"cell": np.arange(len(total)), "value": total})

    found = vectors.select("vector").mapInArrow(sums, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    return found["value"].to_numpy()[np.argsort(found["cell"].to_numpy())]


def solved(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of an upper triangular factor, column by column."""
    out = np.empty_like(rows)
    for j in range(rows.shape[1]):
        out[:, j] = (rows[:, j] - out[:, :j] @ factor[:j, j]) / factor[j, j]
    return out


def principal_axes(vectors: DataFrame, n: int, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Variances in falling order and the unit vectors of their axes, as columns.

    Each pass takes the Gram matrix of the rows, as far as the factors so far have made
    them orthogonal, and adds its Cholesky factor. The product of the factors has the
    singular values and right singular vectors of the centred rows.
    """
    size = len(sums)
    factors: list[np.ndarray] = []

    def gram(rows: np.ndarray) -> np.ndarray:
        rows = (n * rows - sums) / n
        for factor in factors:
            rows = solved(rows, factor)
        return rows.T @ rows

    for i in range(PASSES):
        found = added(vectors, size, gram, "double").reshape(size, size)
        unit = np.finfo(float).eps * (np.trace(found) or 1.0)
        shift = unit * (11 * (n * size + size * (size + 1)) if i == 0 else size)
        factors.append(np.linalg.cholesky(found + shift * np.eye(size)).T)
    product = np.linalg.multi_dot([*factors[::-1]])
    _, lengths, axes = np.linalg.svd(product)
    signs = np.sign(axes[np.arange(size), np.abs(axes).argmax(axis=1)])
    return lengths ** 2 / n, (axes * signs[:, None]).T


def whiten(vectors: DataFrame, components: int = 8, vector_col: str = "vector") -> DataFrame:
    """One row for each vector and component, with ``component`` (from 1), ``whitened``, ``explained``, ``deviation``, ``n`` and ``identity_error`` in place of the vector.

    Vectors are arrays of whole numbers, so that their mean is exact. ``whitened`` is
    the centred vector's coordinate on the component's axis over its standard deviation,
    ``explained`` the component's share of the whole variance. ``deviation`` is the sum
    of squares of n times the vector less the sum of all; null if it is beyond a long.
    ``identity_error``, the same in all rows, is how far the covariance of ``whitened`` is from the identity
    at most. Null vectors and those with a null take no part, nor do vectors with another
    number of elements than most have. Axes along which the vectors do not differ
    are no components: equal vectors, or only one, give no rows.
    """
    spark = vectors.sparkSession
    kept = [c for c in vectors.columns if c != vector_col]
    usable = vectors.where(F.forall(vector_col, lambda x: x.isNotNull()) & (F.size(vector_col) > 0))
    usable = stored(usable.select(F.struct(*kept).alias("kept"), F.col(vector_col).cast("array<long>").alias("vector")), "whole-vectors")
    common = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size, n = common or (1, 0)
    usable = usable.where(F.size("vector") == size)
    sums = added(usable, size, lambda rows: rows.sum(axis=0), "long") if n else np.zeros(1, np.int64)
    variances, axes = principal_axes(usable, n, sums) if n else (np.ones(1), np.ones((1, 1)))
    scaled = axes[:, :components] / np.sqrt(variances[:components])

    def projected(rows: np.ndarray) -> np.ndarray:
        return (n * rows - sums) / n @ scaled

    def moments(rows: np.ndarray) -> np.ndarray:
        rows = projected(rows)
        return np.vstack([rows.sum(axis=0), rows.T @ rows])

    mean, *squares = (added(usable, size, moments, "double") / n if n else np.zeros(2)).reshape(-1, scaled.shape[1])
    covariance = np.array(squares) - np.outer(mean, mean)
    real = np.flatnonzero(np.diag(covariance) > 0.5)
    error = float(np.abs(covariance[np.ix_(real, real)] - np.eye(len(real))).max(initial=0))
    explained = variances / variances.sum()

    @F.arrow_udf("array<struct<component:int,whitened:double,explained:double>>")
    def coordinates(rows: pa.Array) -> pa.Array:
        found = projected(rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), size))[:, real]
        flat = pa.StructArray.from_arrays([pa.array(np.tile(real + 1, len(rows)), pa.int32()), pa.array(found.ravel()),
                                           pa.array(np.tile(explained[real], len(rows)))], ["component", "whitened", "explained"])
        return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * len(real), pa.int32()), flat)

    apart = F.zip_with("vector", F.lit(sums.tolist()).cast("array<long>"), lambda x, s: n * x - s)
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, x: F.try_add(total, F.try_multiply(x, x)))
    rows = usable.select("kept.*", F.lit(n).cast("long").alias("n"), deviation.alias("deviation"), F.lit(error).alias("identity_error"),
                         coordinates("vector").alias("_found"))
    return rows.select("*", F.inline("_found")).drop("_found")
