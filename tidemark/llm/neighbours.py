"""Nearest neighbours by inner product with collision-counting hashing.

Every vector is projected on a number of random lines, and each line keeps its
vectors sorted. A query looks at a window around its own place on every line and
counts how often each vector falls into one. The windows widen step by step
(virtual rehashing: no new hash table is needed) until enough vectors have
collided on a set share of the lines; these are verified by exact products.

Largest inner product is turned into smallest distance by one more coordinate
that gives all vectors of a block the same length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LINES = 128
NEEDED = 0.75  # share of lines on which a candidate must collide
CANDIDATES = 0.02  # share of a block to verify, besides twice the neighbours asked for
_BLOCK, _QUERIES, _STEPS = 8192, 4096, 128


def _add(a: list[np.ndarray], b: list[np.ndarray]) -> list[np.ndarray]:
    """Sums of 64 pairs of numbers per word; item ``i`` of a list holds bit ``i`` of every number."""
    out, carry = [], np.zeros_like(a[0])
    for x, y in zip(a, b):
        odd = x ^ y
        out.append(odd ^ carry)
        carry = (x & y) | (carry & odd)
    return [*out, carry]


class CollisionIndex:
    """Sorted projections of one block of vectors.

    A line is cut into steps of equally many vectors. For every step the index
    keeps the set of vectors before it, one bit each, so any window on the line
    is the difference of two sets, and collisions are counted 64 vectors at a time.
    """

    def __init__(self, vectors: np.ndarray, seed: int = 7):
        self.vectors = vectors
        count, size = len(vectors), vectors.shape[1] + 1
        scaled = vectors / np.abs(vectors).max()  # so that no square overflows
        norms = np.square(scaled).sum(axis=1)
        rest = np.sqrt(np.maximum(norms.max() - norms, 0))
        self._radius = float(np.sqrt(norms.max()))
        # lines of one rotation stand at right angles, which makes counts follow distances more closely
        rng = np.random.default_rng(seed)
        turns = [np.linalg.qr(rng.standard_normal((size, size)))[0] for _ in range(-(-LINES // size))]
        self._lines = np.hstack(turns)[:, :LINES]
        places = (np.column_stack([scaled, rest]) @ self._lines).T
        cuts = np.linspace(0, count, min(count, _STEPS) + 1).astype(int)
        self._edges = np.sort(places, axis=1)[:, cuts[:-1]]
        self._before = np.zeros((LINES, len(cuts), -(-count // 64) * 8), np.uint8)
        for place, edges, before in zip(places, self._edges, self._before):
            step = (np.searchsorted(edges, place, "right") - 1).astype(np.uint8)
            before[:, :-(-count // 8)] = np.packbits(step < np.arange(len(cuts), dtype=np.uint8)[:, None], axis=1, bitorder="little")
        self._before = self._before.view(np.uint64)
        # windows begin somewhat narrower than some of the vectors need
        self._first_width = self._radius * 0.5 / np.sqrt(size)
        probes = vectors[np.linspace(0, count - 1, 16).astype(int)]
        self._first_width = 0.95 * float(np.median([width for _, width in self._collide(probes, 20)]))

    def _counts(self, low: np.ndarray, high: np.ndarray, first: int, last: int) -> list[np.ndarray]:
        """On how many of the lines from ``first`` to ``last`` each vector lies in each query's window."""
        if last - first == 1:
            return [self._before[first][high[first]] ^ self._before[first][low[first]]]
        middle = first + (last - first + 1) // 2
        a, b = self._counts(low, high, first, middle), self._counts(low, high, middle, last)
        return _add(a, b + [np.zeros_like(a[0])] * (len(a) - len(b)))

    def _collide(self, queries: np.ndarray, k: int) -> list[tuple[np.ndarray, float]]:
        """For each query the vectors that collide with it often enough, and the first width that gives sufficiently many."""
        count = len(self.vectors)
        wanted = min(count, 2 * k + int(CANDIDATES * count))
        scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
        scaled *= self._radius / np.sqrt(np.square(scaled).sum(axis=1, keepdims=True))
        centres = (scaled @ self._lines[:-1]).T
        out: list = [None] * len(queries)
        open_, width, needed = np.arange(len(queries)), self._first_width, int(np.ceil(NEEDED * LINES))
        while len(open_):
            at = centres[:, open_]
            low = np.array([np.searchsorted(e, c - width, "right") - 1 for e, c in zip(self._edges, at)]).clip(0)
            high = np.array([np.searchsorted(e, c + width, "right") for e, c in zip(self._edges, at)])
            enough = np.full((len(open_), self._before.shape[2]), ~np.uint64(0))
            for i, bits in enumerate(self._counts(low, high, 0, LINES)):
                enough = bits & enough if needed >> i & 1 else bits | enough
            done = np.bitwise_count(enough).sum(axis=1) >= wanted
            for i, row in zip(open_[done], enough[done]):
                out[i] = np.flatnonzero(np.unpackbits(row.view(np.uint8), bitorder="little")), width
            open_, width = open_[~done], width * 1.03
        return out

    def nearest(self, queries: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per query the ids and exact products of the ``k`` best candidates other than ``own``, ties to the smaller id."""
        out = []
        for start in range(0, len(queries), 256):
            part = queries[start:start + 256]
            for query, mine, (found, _) in zip(part, own[start:start + 256], self._collide(part, k)):
                found = found[ids[found] != mine]
                scores = (self.vectors[found] * query).sum(axis=1)
                best = np.lexsort((ids[found], -scores))[:k]
                out.append((ids[found][best], scores[best]))
        return out


def _arrays(rows: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    ids = rows.field(0).to_numpy(zero_copy_only=False)
    flat = rows.field(1).flatten().to_numpy(zero_copy_only=False).astype(float)
    return ids, flat.reshape(len(ids), -1)


def nearest_neighbours(table: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest inner product for every row that ``is_query`` selects.

    Returns ``query_id``, ``rank`` from 1, the id column and ``score``, the exact
    product in double precision; ties go to the smaller id. A row is never its
    own neighbour. Rows take no part if their id is null or the vector is null,
    empty, all zero or has a null or non-finite number; vectors of different lengths
    don't meet. With fewer candidates than ``k`` all are returned. Rows that
    repeat an id ask once, with the smallest of their vectors, but each can be found.

    Rows are dealt into blocks of bounded size, and each block of queries meets each block of rows.
    """
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    valid = table.where(F.col(id_col).isNotNull() & finite & F.exists(vector, lambda x: x != 0))
    rows = valid.select(F.struct(F.col(id_col).cast("long").alias("id"), vector.cast("array<double>").alias("v")).alias("row"),
                        F.size(vector).alias("dim"), is_query.alias("asks"))
    total = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    blocks, groups = 1 + total[0] // _BLOCK, 1 + total[1] // _QUERIES

    def dealt(part: DataFrame, count: int, name: str) -> DataFrame:
        spread = F.pmod(F.xxhash64("row.id"), F.lit(count)).alias(name)
        return part.groupBy("dim", spread).agg(F.collect_list("row").alias(f"{name}_rows"))

    stock = dealt(rows, blocks, "block").withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))
    asking = rows.where("asks").groupBy("row.id").agg(F.min("row").alias("row")).select("row", F.size("row.v").alias("dim"))
    pairs = stock.join(dealt(asking, groups, "group"), ["dim", "group"]).select("block_rows", "group_rows")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, vectors = _arrays(batch.column(0)[i].values)
                asking, queries = _arrays(batch.column(1)[i].values)
                found = CollisionIndex(vectors).nearest(queries, ids, asking, k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(asking, [len(f[0]) for f in found])), pa.array(np.concatenate([f[0] for f in found])),
                     pa.array(np.concatenate([f[1] for f in found]))], ["query_id", "id", "score"])

    parts = max(1, min(blocks * groups, int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    near = pairs.repartition(parts).mapInArrow(run, "query_id long, id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")
