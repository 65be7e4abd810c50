"""Whitening of embeddings through the singular values of their centred rows.

Blocks of centred rows are reduced to one triangle R by QR, task by task, so the
covariance is never formed and no digits are lost to squaring. R then becomes
bidiagonal by Householder reflections, differential qd steps with shifts (dqds)
find its singular values, and for each of them a factorisation twisted at its
smallest pivot gives the direction. Directions divided by their deviation whiten
the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .partials import fold_tasks
from .stored import Scratch
from .vectors import grid_rows, grids

_EPS = float(np.finfo(float).eps)


def _reflect(a: np.ndarray) -> np.ndarray:
    """A unit vector whose reflection turns the first column of ``a`` onto the first axis; ``a`` is reflected in place."""
    v = a[:, 0].copy()
    v[0] += np.copysign(np.linalg.norm(v), v[0])
    v /= np.linalg.norm(v) or 1.0
    a -= 2 * np.outer(v, v @ a)
    return v


def bidiagonal(square: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal of B and an orthogonal W, where ``square`` is Q B W' for some orthogonal Q."""
    a, n = square.copy(), len(square)
    turn = np.eye(n)
    for i in range(n):
        _reflect(a[i:, i:])
        if i < n - 2:
            v = _reflect(a[i:, i + 1:].T)
            turn[:, i + 1:] -= 2 * np.outer(turn[:, i + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), turn


def _qd_step(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One differential qd step; the last array is negative somewhere if the shift exceeds the smallest value."""
    new_q, new_e, rest = np.empty_like(q), np.empty_like(e), np.empty_like(q)
    d = q[0] - shift
    for i in range(len(e)):
        rest[i] = d
        new_q[i] = d + e[i]
        ratio = q[i + 1] / new_q[i] if new_q[i] else 0.0
        new_e[i] = e[i] * ratio
        d = d * ratio - shift
    new_q[-1] = rest[-1] = d
    return new_q, new_e, rest


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix by dqds, in rising order.

    The differences left by an unshifted step give the trace of the inverse, and
    with it a shift that never exceeds the smallest value.
    """
    found, blocks = [], [(diagonal ** 2, above ** 2, 0.0)]
    while blocks:
        q, e, total = blocks.pop()
        for _ in range(100 * len(q)):
            split = np.flatnonzero(e <= _EPS ** 2 * (total + np.maximum(q[:-1], q[1:])))
            if len(split) or len(q) == 1:
                break
            plain = _qd_step(q, e, 0.0)
            shift = 1 / np.sum(1 / plain[2]) if plain[2].all() else 0.0
            moved = _qd_step(q, e, shift)
            if (moved[2] < 0).any():
                moved, shift = plain, 0.0
            q, e, total = moved[0], moved[1], total + shift
        else:
            raise ArithmeticError("the singular values did not converge")
        if len(q) == 1:
            found.append(q[0] + total)
        else:
            cut = int(split[-1]) + 1
            blocks += [(q[:cut], e[:cut - 1], total), (q[cut:], e[cut:], total)]
    return np.sort(found)


def _twisted(a: np.ndarray, b: np.ndarray, value: float) -> np.ndarray:
    """The right singular vector of a bidiagonal matrix for a squared singular value.

    Factorisations from the top and from the bottom meet where the remaining
    pivot is smallest; from there both give the vector by products only.
    """
    n, tiny = len(a), _EPS ** 2 * max(value, np.max(a ** 2), 1e-280)
    down, up, low, high = np.empty(n), np.empty(n), np.zeros(n), np.zeros(n)
    s = -value
    for i in range(n - 1):
        down[i] = s
        pivot = a[i] ** 2 + s or tiny
        low[i] = a[i] * b[i] / pivot
        s = b[i] ** 2 * (s / pivot) - value
    down[-1] = s
    p = a[-1] ** 2 - value
    for i in range(n - 1, 0, -1):
        up[i] = p
        pivot = b[i - 1] ** 2 + p or tiny
        high[i] = a[i - 1] * b[i - 1] / pivot
        p = p * (a[i - 1] ** 2 / pivot) - value
    up[0] = p
    at = int(np.argmin(np.abs(down + up + value)))
    z = np.zeros(n)
    z[at] = 1
    for i in range(at - 1, -1, -1):
        z[i] = -low[i] * z[i + 1]
    for i in range(at + 1, n):
        z[i] = -high[i] * z[i - 1]
    return z / np.linalg.norm(z)


def _block_vectors(a: np.ndarray, b: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Singular vectors of one unbroken block as rows; those of nearly equal values are kept at right angles."""
    out = np.zeros((len(values), len(a)))
    gram = np.diag(a ** 2) + np.diag(a[:-1] * b, 1) + np.diag(a[:-1] * b, -1)
    gram[range(1, len(a)), range(1, len(a))] += b ** 2
    random = np.random.default_rng(1)
    for i, value in enumerate(values):
        z = _twisted(a, b, value)
        near = out[:i][np.abs(values[:i] - value) <= 1e-3 * values[-1]]
        left = z - near.T @ (near @ z)
        if np.linalg.norm(left) < 0.5:  # the same vector again: look for another one of the cluster
            left = random.standard_normal(len(a))
            for _ in range(3):
                left = np.linalg.solve(gram - (value + 4 * _EPS * (values[-1] or 1)) * np.eye(len(a)), left)
                left -= near.T @ (near @ left)
                left /= np.linalg.norm(left)
        left -= near.T @ (near @ left)
        out[i] = left / np.linalg.norm(left)
    return out


def principal_axes(triangle: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared singular values of a square matrix in falling order and its right singular vectors as rows."""
    scale = np.abs(triangle).max() or 1.0
    a, b, turn = bidiagonal(triangle / scale)
    weak = np.abs(b) <= _EPS * np.maximum(np.abs(a[:-1]) + np.abs(a[1:]), _EPS * np.abs(a).max())
    edges = [0, *(np.flatnonzero(weak) + 1).tolist(), len(a)]
    values, vectors = [], []
    for start, end in zip(edges, edges[1:]):
        values.append(squared_singular_values(a[start:end], b[start:end - 1]))
        vectors.append(np.zeros((end - start, len(a))))
        vectors[-1][:, start:end] = _block_vectors(a[start:end], b[start:end - 1], values[-1])
    squares, axes = np.concatenate(values), np.vstack(vectors) @ turn.T
    order = np.argsort(-squares, kind="stable")
    return squares[order] * scale ** 2, axes[order]


@dataclass
class Whitener:
    """Count, exact sums and whitening directions of a set of integer vectors."""

    count: int
    sums: np.ndarray
    axes: np.ndarray  # one row per component, divided by its deviation; NaN where there is none
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Rows less their mean; the whole part of the mean is taken off exactly."""
        whole = self.sums // self.count
        return (x - whole) - (self.sums - self.count * whole) / self.count

    def place(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.axes.T

    def deviations(self, x: np.ndarray) -> pa.Array:
        """The sum over all dimensions of (count * x - sums) squared, exact at any size."""
        whole = self.sums // self.count
        near, rest = x - whole, self.sums - self.count * whole
        largest = self.count * (int(np.abs(near).max(initial=0)) + 1)
        if largest ** 2 * x.shape[1] < 1 << 63:
            return pa.array(np.square(self.count * near - rest).sum(axis=1)).cast(pa.decimal128(38, 0))
        exact = np.square(self.count * near.astype(object) - rest).sum(axis=1)
        return pa.array([Decimal(int(v)) for v in exact], pa.decimal128(38, 0))


def _totals(length: int):
    def part(batches: Iterator[pa.RecordBatch]) -> np.ndarray | None:
        total = np.zeros(length + 1, np.int64)
        for _, x in grids(batches, length):
            total[:-1] += x.sum(axis=0)
            total[-1] += len(x)
        return total if total[-1] else None
    return part


def _stacked(upper: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """The triangle of two blocks of rows on top of each other, always square."""
    triangle = np.linalg.qr(np.vstack([upper, lower]), mode="r")
    return np.vstack([triangle, np.zeros((upper.shape[1] - len(triangle), upper.shape[1]))])


def _triangle(shared, length: int):
    def part(batches: Iterator[pa.RecordBatch]) -> np.ndarray | None:
        triangle = None
        for _, x in grids(batches, length):
            triangle = _stacked(np.zeros((0, length)) if triangle is None else triangle, shared.value.centred(x))
        return triangle
    return part


def _products(shared, length: int, first: int):
    """Sums and products of whitened rows, from which their covariance follows."""
    def part(batches: Iterator[pa.RecordBatch]) -> np.ndarray | None:
        total = None
        for _, x in grids(batches, length):
            placed = np.column_stack([shared.value.place(x)[:, :first], np.ones(len(x))])
            total = placed.T @ placed + (0 if total is None else total)
        return total
    return part


def whiten(table: DataFrame, vector_col: str = "embedding", components: int = 32, steps: int = 64, offset: int = 1_000_000,
           keep: tuple[str, ...] = ("vec_id",)) -> DataFrame:
    """Whiten all vectors on the grid x = floor(steps * c) + offset, fitted on all of them.

    Returns for each remaining row and each of the first ``components``
    components: the columns of ``keep``, ``component`` from 1 by falling
    variance, ``n`` (fitted rows), ``deviation`` (sum over dimensions of
    (n * x - sums) squared, decimal), ``whitened``, ``explained`` (share of the
    whole variance) and ``identity_error``, the largest entry by which the
    measured covariance of the whitened rows differs from the identity.

    Rows whose vector is null, empty, holds a null or non-finite number or has an
    unusual length are left out; repeated rows and null ids count like others. A
    component without variance (few or equal rows) has a null ``whitened``.
    """
    spark = table.sparkSession
    scratch = Scratch(spark, "whitening")
    rows, length = grid_rows(table, vector_col, steps, keep, scratch)
    schema = (f"row {rows.schema['row'].dataType.simpleString()}, component int, n long, deviation decimal(38,0), "
              "whitened double, explained double, identity_error double")
    names = ["row", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    totals = fold_tasks(rows.select("x"), _totals(length), np.add, scratch)
    if totals is None:
        return spark.createDataFrame([], schema).select("row.*", *names[1:])
    model = Whitener(int(totals[-1]), totals[:-1], np.zeros((0, length)), np.zeros(0))
    triangle = fold_tasks(rows.select("x"), _triangle(spark.sparkContext.broadcast(model), length), _stacked, scratch)
    squares, axes = principal_axes(triangle)
    first = min(components, length)
    spread = squares > (length * _EPS) ** 2 * squares[0]
    axes *= np.where(axes[np.arange(length), np.abs(axes).argmax(axis=1)] < 0, -1, 1)[:, None]  # one sign in every run
    model.axes = np.where(spread, np.sqrt(model.count / np.where(spread, squares, 1)), np.nan)[:first, None] * axes[:first]
    model.explained = (squares / squares.sum() if squares[0] else np.full(length, np.nan))[:first]
    whole, error = int(spread[:first].sum()), None
    shared = spark.sparkContext.broadcast(model)
    if whole:
        products = fold_tasks(rows.select("x"), _products(shared, length, whole), np.add, scratch) / model.count
        error = float(np.abs(products[:-1, :-1] - np.outer(products[-1, :-1], products[-1, :-1]) - np.eye(whole)).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, x in grids(batches, length):
            at, own = pa.array(np.repeat(np.arange(len(x)), first)), shared.value
            yield pa.RecordBatch.from_arrays(
                [piece.column("row").take(at), pa.array(np.tile(np.arange(1, first + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(at), own.count)), own.deviations(x).take(at),
                 pa.array(own.place(x).ravel(), from_pandas=True), pa.array(np.tile(own.explained, len(x)), from_pandas=True),
                 pa.array([error] * len(at), pa.float64())], names)

    return rows.mapInArrow(run, schema).select("row.*", *names[1:])
