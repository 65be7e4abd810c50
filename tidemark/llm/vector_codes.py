"""Compression of vectors to a few bytes: one code per part, the number of the nearest entry of a codebook.

Codebooks are refined over all vectors. Nearest entries are found with a tree of
split points (GNAT): a node keeps some entries as split points, deals the others
to the nearest of them, and stores the range of distances from every split point
to every child. With the query's distances to the split points, the triangle
inequality rules out whole children. Ranges are widened a little before they
rule anything out, and the distances compared in the end are integers, so ties
always go to the lower entry.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .partials import fold_tasks
from .stored import Scratch
from .vectors import grid_rows, grids

ENTRIES = 256
_DEGREE, _LEAF = 8, 16
_SLACK = 1e-9


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances of all rows of two integer matrices."""
    bound = 4 * a.shape[1] * (1 + max(int(np.abs(a).max(initial=0)), int(np.abs(b).max(initial=0)))) ** 2
    if bound >= 1 << 63:
        raise ValueError("vector components are too large for exact distances")
    if bound < 1 << 53:  # then every sum is exact in floating point too, and much faster
        a, b = a.astype(float), b.astype(float)
    return (np.square(a).sum(axis=1)[:, None] + np.square(b).sum(axis=1) - 2 * (a @ b.T)).astype(np.int64)


@dataclass
class _Node:
    points: np.ndarray
    numbers: np.ndarray
    children: list["_Node"] = field(default_factory=list)
    low: np.ndarray | None = None  # least and largest distance from each split point (rows) to each child
    high: np.ndarray | None = None


class SplitTree:
    """Exact nearest entries, ties to the lower number."""

    def __init__(self, entries: np.ndarray):
        # of equal entries only the first can ever be chosen
        first = np.sort(np.unique(entries, axis=0, return_index=True)[1])
        self._root = self._build(entries[first], first)

    def _build(self, points: np.ndarray, numbers: np.ndarray) -> _Node:
        if len(points) <= _LEAF:
            return _Node(points, numbers)
        chosen = [0]
        nearest = squared_distances(points, points[:1])[:, 0]
        while len(chosen) < _DEGREE:  # split points far from each other
            chosen.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, squared_distances(points, points[chosen[-1:]])[:, 0])
        chosen.sort()
        rest = np.setdiff1d(np.arange(len(points)), chosen)
        apart = squared_distances(points[chosen], points[rest])
        owner = apart.argmin(axis=0)
        held = np.unique(owner)
        ranges = [np.sqrt(apart[:, owner == j]) for j in held]
        return _Node(points[chosen], numbers[chosen],
                     [self._build(points[rest[owner == j]], numbers[rest[owner == j]]) for j in held],
                     np.column_stack([r.min(axis=1) for r in ranges]) * (1 - _SLACK),
                     np.column_stack([r.max(axis=1) for r in ranges]) * (1 + _SLACK))

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every row of ``queries`` the number of the nearest entry and its squared distance."""
        number = np.full(len(queries), -1)
        best = np.full(len(queries), np.iinfo(np.int64).max)
        if len(queries):
            self._search(self._root, queries, np.arange(len(queries)), number, best)
        return number, best

    def _search(self, node: _Node, queries: np.ndarray, rows: np.ndarray, number: np.ndarray, best: np.ndarray) -> None:
        squares = squared_distances(queries[rows], node.points)
        at = squares.argmin(axis=1)  # points are in rising order of their numbers
        found, least = node.numbers[at], squares[np.arange(len(rows)), at]
        better = (least < best[rows]) | ((least == best[rows]) & (found < number[rows]))
        number[rows[better]], best[rows[better]] = found[better], least[better]
        distance = np.sqrt(squares)
        for j, child in enumerate(node.children):
            reach = np.sqrt(best[rows])[:, None] * (1 + _SLACK)
            outside = (distance * (1 - _SLACK) - reach > node.high[:, j]) | (distance * (1 + _SLACK) + reach < node.low[:, j])
            left = rows[~outside.any(axis=1)]
            if len(left):
                self._search(child, queries, left, number, best)


@dataclass
class Codebooks:
    """Entries of every part: integers of shape (parts, entries, positions)."""

    entries: np.ndarray

    def encode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The codes of each row, one column per part, and its squared distance to what they stand for."""
        parts, _, width = self.entries.shape
        if not hasattr(self, "_trees"):
            self._trees = [SplitTree(e) for e in self.entries]
        found = [tree.nearest(x[:, p * width:(p + 1) * width]) for p, tree in enumerate(self._trees)]
        return np.column_stack([f[0] for f in found]), sum(f[1] for f in found)


def _first_entries(rows: DataFrame, id_col: str, parts: int, length: int) -> np.ndarray:
    """Parts of the vectors with the smallest ids; at most ``ENTRIES`` rows reach the driver."""
    first = rows.orderBy(F.col(f"row.`{id_col}`").asc_nulls_last(), "x").limit(ENTRIES).select("x").collect()
    x = np.array([r.x for r in first], np.int64).reshape(len(first), parts, length // parts)
    return x.transpose(1, 0, 2)


def _members(shared, length: int):
    """Sums of the vectors' parts nearest to each entry, and their count in a last position."""
    def part(batches: Iterator[pa.RecordBatch]) -> np.ndarray | None:
        books, total = shared.value, None
        parts, entries, width = books.entries.shape
        for _, x in grids(batches, length, rows=8192):
            codes, _ = books.encode(x)
            total = np.zeros((parts, entries, width + 1), np.int64) if total is None else total
            for p in range(parts):
                np.add.at(total[p], codes[:, p], np.column_stack([x[:, p * width:(p + 1) * width], np.ones(len(x), np.int64)]))
        return total
    return part


def compress_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = 4, steps: int = 1024,
                     rounds: int = 4, keep: tuple[str, ...] = ()) -> tuple[DataFrame, Codebooks]:
    """Codes of all vectors on the grid floor(steps * c), and the codebooks.

    Each part's codebook starts with the vectors of the 256 smallest ids (equal
    ids by vector, null ids last; with fewer vectors, all). A round gives every part to its nearest
    entry and moves each entry to the mean of its parts, rounded down; unused
    entries stay. Returns one row per vector: the id column, those of ``keep``,
    ``codes`` (binary, one byte per part) and ``error``, the squared distance
    between the vector and what its codes stand for.

    Rows whose vector is null, empty, holds a null or non-finite number or has an
    unusual length are left out. The length must be a multiple of ``parts``.
    """
    spark = table.sparkSession
    scratch = Scratch(spark, "vector-codes")
    rows, length = grid_rows(table, vector_col, steps, tuple(dict.fromkeys((id_col, *keep))), scratch)
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    books = Codebooks(_first_entries(rows, id_col, parts, length))
    for _ in range(rounds if length else 0):
        total = fold_tasks(rows.select("x"), _members(spark.sparkContext.broadcast(books), length), np.add, scratch)
        sums, counts = total[:, :, :-1], total[:, :, -1:]
        books = Codebooks(np.where(counts > 0, sums // np.maximum(counts, 1), books.entries))
    shared = spark.sparkContext.broadcast(books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, x in grids(batches, length, rows=8192):
            codes, error = shared.value.encode(x)
            packed = [row.tobytes() for row in codes.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([piece.column("row"), pa.array(packed, pa.binary()), pa.array(error)], ["row", "codes", "error"])

    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(run, f"row {kind}, codes binary, error long").select("row.*", "codes", "error"), books
