"""Whitening of integer vectors: uncorrelated components of unit variance, to double precision.

The scatter of the vectors is summed on the executors around a whole-number
centre, so that no digits are lost to a large mean. It fits on one machine, as
its size is set by the vectors' length alone: a Cholesky factorisation with
pivoting turns it into a triangular factor, whose columns a one-sided Jacobi
iteration rotates until they are orthogonal. Their squared norms are then the
eigenvalues, and the columns, normalised, the components.

Defined cases: null vectors, vectors with a null and vectors of another length
than most are left out (of equally frequent lengths the smallest counts).
Directions without variance have no component, so that equal vectors, a single
one or none give no rows. Repeated rows count each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Whitening:
    """How to whiten: the sums and number of the fitted vectors, and the components (columns) with their variances."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def centre(self) -> np.ndarray:
        return np.array([round(s / self.n) for s in self.sums], np.int64)

    @property
    def rest(self) -> np.ndarray:
        """What the mean exceeds the whole-number centre by."""
        return np.array([(s - self.n * int(c)) / self.n for s, c in zip(self.sums, self.centre)])

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return ((vectors - self.centre) - self.rest) @ (self.components / np.sqrt(self.variances))

    def deviations(self, vectors: np.ndarray) -> pa.Array:
        """Sum over dimensions of the squared differences of n times each vector and the sums; null beyond a long."""
        far = self.n * np.abs((vectors - self.centre) - self.rest)
        fits = (far**2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
        apart = self.n * vectors[fits] - np.array(self.sums, np.int64)
        exact = np.zeros(len(vectors), np.int64)
        exact[fits] = (apart * apart).sum(axis=1)
        return pa.array(exact, mask=~fits)


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """L with ``L @ L.T == scatter``, one column for each direction with variance; triangular but for the order of its rows."""
    rest, columns = scatter.copy(), []
    least = 4 * np.finfo(float).eps * len(scatter) * max(scatter.diagonal().max(initial=0), 0)
    for _ in range(len(scatter)):
        at = int(rest.diagonal().argmax())
        if rest[at, at] <= least:
            break
        column = rest[:, at] / np.sqrt(rest[at, at])
        rest -= np.outer(column, column)
        rest[at], rest[:, at] = 0, 0
        columns.append(column)
    return np.stack(columns, axis=1) if columns else np.zeros((len(scatter), 0))


def jacobi(factor: np.ndarray, max_sweeps: int = 60) -> np.ndarray:
    """``factor`` with its columns rotated against each other until they are orthogonal.

    Each sweep meets every pair once, in rounds of disjoint pairs that rotate together.
    """
    columns = factor.T.copy()
    if len(columns) % 2:
        columns = np.vstack([columns, np.zeros(columns.shape[1])])
    size = len(columns)
    order = np.arange(size)
    for _ in range(max_sweeps):
        turned = False
        for _ in range(size - 1):
            p, q = order[: size // 2], order[size // 2 :][::-1]
            a, b = columns[p], columns[q]
            aa, bb, ab = (a * a).sum(1), (b * b).sum(1), (a * b).sum(1)
            turn = np.abs(ab) > 1e-15 * np.sqrt(aa * bb)
            if turn.any():
                turned = True
                aa, bb, ab = aa[turn], bb[turn], ab[turn]
                slope = (bb - aa) / (2 * ab)
                tan = np.where(slope < 0, -1.0, 1.0) / (np.abs(slope) + np.hypot(1, slope))
                cos = (1 / np.hypot(1, tan))[:, None]
                sin = tan[:, None] * cos
                columns[p[turn]], columns[q[turn]] = cos * a[turn] - sin * b[turn], sin * a[turn] + cos * b[turn]
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
        if not turned:
            break
    return columns.T


def _matrices(batches: Iterator[pa.RecordBatch], column: str, size: int) -> Iterator[np.ndarray]:
    for batch in batches:
        if batch.num_rows:
            yield batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _summed(vectors: DataFrame, column: str, size: int, cells: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """The sums over all rows of the cells that ``cells`` makes of a matrix of vectors; each task adds up its own first."""

    def partial(batches):
        total = None
        for matrix in _matrices(batches, column, size):
            # Whole numbers add up exactly, in any order, as long as few are added at once.
            for at in range(0, len(matrix), 4096):
                found = cells(matrix[at : at + 4096])
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_pydict({"cells": pa.array([total.tolist()], pa.list_(pa.float64() if kind == "double" else pa.int64()))})

    parts = vectors.select(column).mapInArrow(partial, f"cells array<{kind}>").select(F.posexplode("cells").alias("at", "value"))
    wide = F.col("value") if kind == "double" else F.col("value").cast("decimal(38,0)")
    return [r.total for r in parts.groupBy("at").agg(F.sum(wide).alias("total")).orderBy("at").collect()]


def usable(vectors: DataFrame, column: str) -> tuple[DataFrame, int]:
    """The rows whose vector has no null and the usual length, and that length."""
    whole = vectors.filter(F.coalesce(F.forall(column, lambda x: x.isNotNull()), F.lit(False)) & (F.size(column) > 0))
    usual = whole.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = usual["size"] if usual else 0
    return whole.filter(F.size(column) == size), size


def fit(vectors: DataFrame, column: str, size: int, components: int) -> Whitening | None:
    """Fit on every row of ``vectors`` (arrays of ``size`` longs); None without rows."""
    *sums, n = _summed(vectors, column, size, lambda m: np.append(m.sum(axis=0), len(m)), "long") or [0]
    if not n:
        return None
    n, sums = int(n), [int(s) for s in sums]
    blank = Whitening(n, sums, np.zeros((size, 0)), np.zeros(0), 0.0)
    centre = blank.centre

    def products(matrix: np.ndarray) -> np.ndarray:
        apart = (matrix - centre).astype(float)
        return (apart.T @ apart).ravel()

    scatter = np.array(_summed(vectors, column, size, products, "double")).reshape(size, size) / n
    scatter -= np.outer(blank.rest, blank.rest)
    rotated = jacobi(pivoted_cholesky(scatter))
    variances = (rotated * rotated).sum(axis=0)
    best = np.argsort(-variances, kind="stable")
    best = best[variances[best] > 0][:components]
    axes = rotated[:, best] / np.sqrt(variances[best])
    # Either sign would do; the largest entry is made positive, so that every run gives the same.
    axes *= np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(best))])
    return Whitening(n, sums, axes, variances[best], float(np.trace(scatter)))


def identity_error(vectors: DataFrame, column: str, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry."""
    size, k = model.components.shape

    def products(matrix: np.ndarray) -> np.ndarray:
        white = model.apply(matrix)
        return np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])

    found = np.array(_summed(vectors, column, size, products, "double")) / model.n
    mean, square = found[:k], found[k:].reshape(k, k)
    return float(np.abs(square - np.outer(mean, mean) - np.eye(k)).max())


def whiten(vectors: DataFrame, column: str, components: int = 8) -> DataFrame:
    """One row for each usable row of ``vectors`` and component, in place of the array of longs ``column``.

    Adds component (from 1, by falling variance), n, deviation (squared distance
    of n times the vector from the sums), whitened, explained (share of all
    variance) and identity_error; these names must be free.
    """
    rows, size = usable(vectors, column)
    model = fit(rows, column, size, components) if size else None
    others = [c for c in vectors.columns if c != column]
    if model is None or not len(model.variances):
        model, error = Whitening(1, [0] * size, np.zeros((size, 0)), np.zeros(0), 1.0), 0.0
    else:
        error = identity_error(rows, column, model)

    def project(batch: pa.Array) -> pa.Array:
        matrix = batch.flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
        white = model.apply(matrix) if len(batch) else np.zeros((0, 0))
        ends = pa.array(np.arange(len(batch) + 1) * white.shape[1], pa.int32())
        lists = pa.ListArray.from_arrays(ends, pa.array(white.ravel(), pa.float64()))
        deviations = model.deviations(matrix) if len(batch) else pa.array([], pa.int64())
        return pa.StructArray.from_arrays([deviations, lists], names=["deviation", "whitened"])

    project.__annotations__ = {"batch": pa.Array, "return": pa.Array}
    projected = rows.select(*others, F.arrow_udf(project, "deviation long, whitened array<double>")(column).alias(column))
    explained = F.array(*(F.lit(float(v / model.total_variance)) for v in model.variances)).cast("array<double>")
    return projected.select("*", F.posexplode(f"{column}.whitened").alias("component", "whitened")).select(
        *others,
        (F.col("component") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        F.col(f"{column}.deviation").alias("deviation"),
        "whitened",
        F.get(explained, F.col("component")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
