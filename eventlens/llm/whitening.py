"""Whitening of embeddings: uncorrelated components of equal variance.

Spark sums the scatter of the centred vectors, which has the square of their
length in entries whatever the number of rows. The driver factors it: a Cholesky
factorisation that always takes the largest remaining diagonal entry next gives
a triangular factor, and one-sided Jacobi rotations make the columns of that
factor orthogonal. Their squared lengths are then the eigenvalues of the
covariance, and their directions the components. The scatter is never squared
again, so small eigenvalues keep their digits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.tables import stored

COMPONENTS, MOST_SWEEPS = 16, 60


@dataclass
class Whitening:
    """Fitted on ``n`` distinct vectors with the given sums per dimension (whole numbers if the vectors hold such).

    Row k of ``components`` is the direction with the k-th largest of
    ``eigenvalues``; ``trace`` is the sum of all. ``identity_error`` is the largest entry by
    which the covariance of the whitened fitted vectors misses the identity.
    """

    n: int
    sums: list
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float
    identity_error: float = 0.0

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        centred = vectors - np.array([s / self.n for s in self.sums])
        return centred @ self.components.T / np.sqrt(self.eigenvalues)


def pivoted_cholesky(a: np.ndarray) -> np.ndarray:
    """A factor f with f f' = a of a positive semidefinite matrix; its rows, taken in the order of the pivots, are triangular.

    It has a column for each pivot that rounding leaves above zero.
    """
    rest, columns = np.diag(a).copy(), []
    smallest = len(a) * np.finfo(float).eps * max(rest.max(initial=0), 0)
    factor = np.zeros_like(a)
    done = np.zeros(len(a), bool)
    for k in range(len(a)):
        pivot = int(np.argmax(np.where(done, -np.inf, rest)))
        if not rest[pivot] > smallest:
            break
        column = a[:, pivot] - factor[:, :k] @ factor[pivot, :k]
        column[done] = 0
        factor[:, k] = column / np.sqrt(column[pivot])
        rest -= factor[:, k] ** 2
        done[pivot] = True
        columns.append(k)
    return factor[:, columns]


def orthogonal_columns(f: np.ndarray) -> np.ndarray:
    """``f`` times rotations after which its columns are orthogonal; each step rotates half as many pairs as there are columns."""
    width = f.shape[1] + f.shape[1] % 2
    f = np.pad(f, ((0, 0), (0, width - f.shape[1])))
    ring = np.arange(width)
    for _ in range(MOST_SWEEPS):
        worst = 0.0
        for _ in range(width - 1):
            p, q = ring[: width // 2], ring[width // 2 :][::-1]
            x, y = f[:, p], f[:, q]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            turn = np.abs(xy) > 1e-16 * np.sqrt(xx * yy)
            worst = max(worst, np.max(np.abs(xy[turn]) / np.sqrt(xx * yy)[turn], initial=0))
            ratio = (yy - xx) / (2 * np.where(turn, xy, 1))
            tangent = np.where(turn, np.where(ratio >= 0, 1, -1) / (np.abs(ratio) + np.hypot(1, ratio)), 0)
            cosine = 1 / np.hypot(1, tangent)
            f[:, p], f[:, q] = cosine * (x - tangent * y), cosine * (tangent * x + y)
            ring = np.concatenate([ring[:1], ring[-1:], ring[1:-1]])
        if worst < 1e-15 * len(f):
            break
    return f


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1).astype(np.float64)


def _scatter(vectors: DataFrame, change: Callable[[np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sums, and sums of products, of the changed vectors; each task adds up its own rows first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for part in (batch.slice(at, 4096) for at in range(0, batch.num_rows, 4096)):
                x = change(_matrix(part.column(0)))
                found = np.concatenate([x.sum(0, keepdims=True), x.T @ x])
                total = found if total is None else total + found
        if total is not None:
            yield pa.record_batch([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(list(total))], ["i", "row"])

    rows = vectors.select("vector").mapInArrow(run, "i int, row array<double>").select("i", F.posexplode("row").alias("j", "x"))
    cells = rows.groupBy("i", "j").agg(F.sum("x").alias("x")).toPandas()
    out = np.zeros((cells.i.max() + 1, cells.j.max() + 1))
    out[cells.i, cells.j] = cells.x
    return out[0], out[1:]


def has_numbers(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit the ``components`` directions of largest variance to the distinct vectors in column ``vector``.

    Vectors that are null or hold null or non-finite components are ignored, and
    so are those of another length than most (the longer, if two are as common).
    There are fewer components where the vectors vary in fewer directions, and
    none if all are equal. Without vectors the result is None. Other columns
    are ignored.
    """
    usable = vectors.where(has_numbers(F.col("vector"))).select("vector")
    length = usable.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).head()
    if length is None:
        return None
    distinct = stored(usable.where(F.size("vector") == length[0]).distinct(), "distinct_vectors")
    sums = [r[1] for r in distinct.select(F.posexplode("vector").alias("i", "x")).groupBy("i").agg(F.sum("x")).orderBy("i").collect()]
    n = distinct.count()
    mean = np.array([s / n for s in sums])
    # What rounding the mean left over is taken off the products again.
    rest, products = _scatter(distinct, lambda x: x - mean)
    covariance = (products - np.outer(rest, rest) / n) / n
    columns = orthogonal_columns(pivoted_cholesky((covariance + covariance.T) / 2))
    values = (columns**2).sum(0)
    first = np.argsort(-values, kind="stable")[:components]
    first = first[values[first] > 0]
    model = Whitening(n, sums, (columns[:, first] / np.sqrt(values[first])).T, values[first], float(np.trace(covariance)))
    if len(first):
        centre, spread = _scatter(distinct, model.apply)
        model.identity_error = float(np.abs(spread / n - np.outer(centre, centre) / n**2 - np.eye(len(first))).max())
    return model


def whitened(vector: Column, model: Whitening) -> Column:
    """The components of each vector, largest variance first, each with variance 1 over the fitted vectors.

    Null for vectors that ``fit`` ignores.
    """

    @F.arrow_udf("array<double>")
    def run(column: pa.Array) -> pa.Array:
        out = model.apply(_matrix(column.drop_null()))
        filled = iter(list(out))
        return pa.array([next(filled) if known else None for known in column.is_valid().to_pylist()], pa.list_(pa.float64()))

    return run(F.when(has_numbers(vector) & (F.size(vector) == len(model.sums)), vector))
