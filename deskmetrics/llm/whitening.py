"""Whitening of embedding vectors: uncorrelated components of unit variance, most varied first.

Entries are turned into whole numbers first, so that sums over any number of
machines are exact. The centred rows are never multiplied with each other:
each task reduces its rows to a small triangular matrix by QR, and these are
reduced again until one is left. Its singular values and right singular
vectors are those of all centred rows. They are found through a bidiagonal
matrix: its singular values by differential qd steps with shifts, its vectors
by factorisations that meet in the middle (twisted).

Only matrices of dimension x dimension reach the driver, whatever the number of
vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.llm import tables

BLOCK = 4096  # rows reduced at once
FEW = 16  # matrices the driver merges itself
EPS = float(np.finfo(float).eps)


@dataclass
class Whitening:
    """A fitted whitening; ``directions`` has one unit column per component."""

    rows: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    def apply(self, x: np.ndarray) -> np.ndarray:
        return centred(x, self.rows, self.sums) @ (self.directions / np.sqrt(self.variances))


def centred(x: np.ndarray, rows: int, sums: np.ndarray) -> np.ndarray:
    """Rows minus the mean; the difference is taken in whole numbers and rounded once."""
    return (rows * x - sums) / rows


def usable_rows(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """True where the vector is neither null nor empty and all its entries are finite."""
    lists = batch.column(column)
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    entries = pc.fill_null(pc.cast(lists.flatten(), pa.float64()), np.nan).to_numpy(zero_copy_only=False)
    bad = np.bincount(np.repeat(np.arange(len(sizes)), sizes)[~np.isfinite(entries)], minlength=len(sizes))
    return (sizes > 0) & (bad == 0)


def whole_numbers(batches: Iterable[pa.RecordBatch], column: str, scale: float, offset: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Usable rows, at most ``BLOCK`` at a time, with their vectors as ``floor(scale * entry) + offset``."""
    for batch in batches:
        kept = batch.filter(pa.array(usable_rows(batch, column)))
        for start in range(0, kept.num_rows, BLOCK):
            part = kept.slice(start, BLOCK)
            sizes = set(pc.list_value_length(part.column(column)).to_pylist())
            if len(sizes) > 1:
                raise ValueError(f"vectors of different lengths: {sorted(sizes)}")
            entries = pc.cast(part.column(column).flatten(), pa.float64()).to_numpy(zero_copy_only=False)
            yield part, (np.floor(scale * entries).astype(np.int64) + offset).reshape(part.num_rows, -1)


def merged(frame: DataFrame, read: Callable[[Iterable[pa.RecordBatch]], Iterable[np.ndarray]], merge: Callable, dtype) -> np.ndarray | None:
    """All matrices that ``read`` makes of the rows of ``frame``, merged within tasks, then in ever fewer tasks."""

    def total(matrices: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
        result = None
        for matrix in matrices:
            result = matrix if result is None else merge(result, matrix)
        if result is not None:
            yield pa.RecordBatch.from_arrays([pa.array([result.shape[1]], pa.int32()), pa.array([result.tobytes()], pa.binary())], names=["width", "matrix"])

    def again(batches):
        for batch in batches:
            for width, matrix in zip(*(batch.column(c).to_pylist() for c in ("width", "matrix"))):
                yield np.frombuffer(matrix, dtype).reshape(-1, width)

    schema = "width int, matrix binary"
    parts = tables.saved(tables.map_arrow(frame, lambda batches: total(read(batches)), schema), "whitening")
    while (count := parts.count()) > FEW:
        parts = tables.saved(tables.map_arrow(parts.repartition(-(-count // FEW)), lambda batches: total(again(batches)), schema), "whitening")
    result = None
    for row in parts.collect():
        matrix = np.frombuffer(row.matrix, dtype).reshape(-1, row.width)
        result = matrix if result is None else merge(result, matrix)
    return result


def add_sums(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    if a.shape != b.shape:
        raise ValueError(f"vectors of different lengths: {a.shape[1] - 1} and {b.shape[1] - 1}")
    return a + b


def triangle(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The triangular factor of all rows of both."""
    return np.linalg.qr(np.vstack([a, b]), mode="r")


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal of ``u.T @ r @ v`` for orthogonal u and v, and v, by Householder reflections."""
    a, n = r.copy(), len(r)
    v = np.eye(n)

    def mirror(x: np.ndarray) -> np.ndarray:
        """A unit vector whose reflection turns x into a multiple of the first axis; zeros if there is nothing to turn."""
        w = x.copy()
        w[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(w)
        return w / length if length else w

    for k in range(n):
        w = mirror(a[k:, k])
        a[k:, k:] -= 2 * np.outer(w, w @ a[k:, k:])
        if k < n - 2:
            w = mirror(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ w, w)
            v[:, k + 1 :] -= 2 * np.outer(v[:, k + 1 :] @ w, w)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One differential qd step with a shift; None if the shift exceeds the smallest value."""
    d, new_q, new_e = q[0] - shift, [], []
    for upper, following in zip(e, q[1:]):
        if d < 0:
            return None
        total = d + upper
        ratio = following / total if total else 1.0
        new_q.append(total)
        new_e.append(upper * ratio)
        d = d * ratio - shift
    return None if d < 0 else (new_q + [d], new_e)


def safe_shift(q: list[float], e: list[float]) -> float:
    """A lower bound of the smallest squared singular value: one over the sum of all their inverses."""
    if min(q) <= 0:
        return 0.0
    total = inverse = 1 / q[-1]
    for value, upper in zip(q[-2::-1], e[::-1]):
        inverse = (1 + upper * inverse) / value
        total += inverse
    return (1 - 4 * len(q) * EPS) / total


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squared singular values of a bidiagonal matrix, largest first."""
    found, open_parts = [], [((diagonal**2).tolist(), (upper**2).tolist(), 0.0)]
    while open_parts:
        q, e, taken = open_parts.pop()
        if q[0] < q[-1]:  # small values are found fastest at the end
            q, e = q[::-1], e[::-1]
        while len(q) > 1:
            cut = next((i for i in reversed(range(len(e))) if e[i] <= EPS**2 * (taken + min(q[i], q[i + 1]))), None)
            if cut is not None:
                open_parts.append((q[: cut + 1], e[:cut], taken))
                q, e = q[cut + 1 :], e[cut + 1 :]
                continue
            shift = safe_shift(q, e)
            while (step := qd_step(q, e, shift)) is None:
                shift = shift / 2 if shift > EPS * taken else 0.0
            (q, e), taken = step, taken + shift
        found.append(taken + q[0])
    return np.sort(np.array(found))[::-1]


def twisted_vectors(diagonal: np.ndarray, upper: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit right singular vectors of a bidiagonal matrix, a column for each squared singular value.

    For each value, the matrix minus the value is factorised from the top and
    from the bottom. The two meet where the remainder is smallest, and the
    vector follows from there in both directions.
    """
    n, k = len(diagonal), len(values)
    least = EPS * max(abs(diagonal).max(), 1e-150) * EPS
    a = np.where(abs(diagonal) < least, least, diagonal)
    d, low = a**2, upper / a[:-1]
    down, up = np.empty((n, k)), np.empty((n, k))
    left, right = np.empty((n, k)), np.empty((n, k))

    def pivot(x: np.ndarray) -> np.ndarray:
        return np.where(abs(x) < 1e-290, 1e-290, x)

    down[0] = -values
    for i in range(n - 1):
        left[i] = d[i] * low[i] / pivot(down[i] + d[i])
        down[i + 1] = left[i] * low[i] * down[i] - values
    up[-1] = d[-1] - values
    for i in reversed(range(n - 1)):
        ratio = d[i] / pivot(d[i] * low[i] ** 2 + up[i + 1])
        right[i] = low[i] * ratio
        up[i] = up[i + 1] * ratio - values
    meet = np.argmin(abs(down + up + values), axis=0)
    z = np.zeros((n, k))
    for column, twist in enumerate(meet):
        z[twist, column] = 1
        for i in reversed(range(twist)):
            z[i, column] = -left[i, column] * z[i + 1, column]
        for i in range(twist, n - 1):
            z[i + 1, column] = -right[i, column] * z[i, column]
        z[:, column] /= np.linalg.norm(z[:, column])
    return apart(np.diag(d + np.append(0, low**2 * d[:-1])) + np.diag(low * d[:-1], 1) + np.diag(low * d[:-1], -1), values, z)


def apart(matrix: np.ndarray, values: np.ndarray, z: np.ndarray) -> np.ndarray:
    """``z`` with each column that is not orthogonal to those before it found anew.

    Equal values lead to the same vector twice. Such a vector is taken from a
    random start instead, by inverse iteration at right angles to the others.
    """
    start = np.random.default_rng(0)
    for i in range(1, z.shape[1]):
        before = z[:, :i]
        if abs(before.T @ z[:, i]).max() < 1e-11:
            continue
        x = start.standard_normal(len(z))
        shifted = matrix - (values[i] + 1e-13 * values[0]) * np.eye(len(z))
        for _ in range(4):
            x = np.linalg.solve(shifted, x)
            for _ in range(2):
                x = x / np.linalg.norm(x)
                x = x - before @ (before.T @ x)
        z[:, i] = x / np.linalg.norm(x)
    return z


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = 32, scale: float = 1.0, offset: int = 0) -> Whitening | None:
    """Fit the leading components on all usable vectors of ``column``.

    Entries count as ``floor(scale * entry) + offset``. Null and empty vectors
    and those with null or non-finite entries are left out; repeated rows
    count each time. Directions in which the vectors do not vary have no
    component. The result is None without any usable vector, and vectors of
    different lengths stop the run. ``identity_error`` is measured on the
    whitened vectors: the largest entry by which their covariance differs
    from the identity.
    """
    rows = vectors.select(column)

    def sums(batches):
        for _, x in whole_numbers(batches, column, scale, offset):
            yield np.append(len(x), x.sum(0))[None]

    total = merged(rows, sums, add_sums, np.int64)
    if total is None:
        return None
    n, s = int(total[0, 0]), total[0, 1:]

    def triangles(batches):
        for _, x in whole_numbers(batches, column, scale, offset):
            yield np.linalg.qr(centred(x, n, s), mode="r")

    r = merged(rows, triangles, triangle, np.float64)
    r = np.vstack([r, np.zeros((len(s) - len(r), len(s)))])
    diagonal, upper, v = bidiagonal(r)
    squares = squared_singular_values(diagonal, upper)
    varied = int((squares > (len(s) * EPS) ** 2 * squares[0]).sum())
    squares, all_squares = squares[: min(varied, components)], squares.sum()
    directions = v @ twisted_vectors(diagonal, upper, squares) if len(squares) else np.zeros((len(s), 0))
    model = Whitening(n, s, directions, squares / n, squares / (all_squares or 1), 0.0)

    def products(batches):
        for _, x in whole_numbers(batches, column, scale, offset):
            y = model.apply(x)
            yield np.vstack([y.T @ y, y.sum(0)])

    if len(squares):
        moments = merged(rows, products, np.add, np.float64) / n
        covariance = moments[:-1] - np.outer(moments[-1], moments[-1])
        model.identity_error = float(abs(covariance - np.eye(len(squares))).max())
    return model


def whiten(vectors: DataFrame, model: Whitening, key: str = "vec_id", column: str = "embedding", scale: float = 1.0, offset: int = 0) -> DataFrame:
    """``key``, ``deviation`` and ``whitened`` (a number for each component) for every usable vector.

    ``deviation`` is the squared distance from the mean times the squared
    number of fitted vectors, a whole number; null where it exceeds a long.
    """

    def run(batches):
        for part, x in whole_numbers(batches, column, scale, offset):
            apart_ = model.rows * x - model.sums
            fits = (apart_.astype(np.float64) ** 2).sum(1) < 2.0**63 - 2.0**20
            deviation = pa.array((apart_**2).sum(1), mask=~fits)
            y = model.apply(x)
            offsets = np.arange(0, y.size + 1, y.shape[1], dtype=np.int32) if y.shape[1] else np.zeros(len(y) + 1, np.int32)
            yield pa.RecordBatch.from_arrays([part.column(key), deviation, pa.ListArray.from_arrays(offsets, y.ravel())], names=[key, "deviation", "whitened"])

    return tables.map_arrow(vectors.select(F.col(key).cast("long"), column), run, f"{key} long, deviation long, whitened array<double>")


def whitened_components(vectors: DataFrame, components: int = 32, scale: float = 64.0, offset: int = 1_000_000) -> DataFrame:
    """Fit and apply: a row for each usable vector and component, with the measures of the fit.

    Columns: ``vec_id``, ``component`` from 1, ``n`` fitted vectors,
    ``deviation``, ``whitened``, ``explained`` (the component's share of all
    variance) and ``identity_error``. An empty table without usable vectors.
    """
    model = fit_whitening(vectors, "embedding", components, scale, offset)
    if model is None or not len(model.variances):
        schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        return vectors.sparkSession.createDataFrame([], schema)
    explained = F.array(*[F.lit(float(x)) for x in model.explained])
    return (
        whiten(vectors, model, "vec_id", "embedding", scale, offset)
        .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            F.lit(model.rows).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(explained, F.col("place")).alias("explained"),
            F.lit(model.identity_error).alias("identity_error"),
        )
    )
