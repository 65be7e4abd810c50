"""Similarity join of documents on their word n-grams, with links gathered into groups.

Two documents are linked when the Jaccard similarity of their shingle sets
reaches a threshold. All shingles have one order, rare ones first. If two sets
are similar enough, their first shingles (the prefix) must share one, so only
prefixes are joined. Candidates must further pass

* the length filter: the smaller set has at least threshold x the larger;
* the positional filter: enough shingles are left after the first shared one;
* the suffix filter: parity signatures of both sets bound from below how many
  shingles only one of the two has, first 512 bits, then two bits per shingle.

Each pair that remains is verified once on the full sets.

Groups of copies would give all pairs within them. Equal sets are one node from
the start. Then each node is compared with one partner only, the node at the
head of the prefix shingles they share, and what proves linked becomes a
component. After that, only pairs from different components are joined, so the
work doesn't grow with the square of a group, and no link is lost: a pair that
is never compared already lies in one component.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .arrow import slices
from .components import components
from .shingles import CountSketch, rare_first, rarity, set_key, shingle_sets
from .stored import Scratch, sized

_WORDS = 8  # 64-bit words of a signature
_SIGNATURE = [f"w{i}" for i in range(_WORDS)]
_PARTS = 2  # prefix shingles are shuffled in so many parts


def _signatures(sets: list[np.ndarray]) -> list[pa.Array]:
    """The short signature of each set as columns, then the long one as a list.

    Bit i says whether an odd number of shingles falls on i. The long signature
    has at least two bits per shingle, in a power of two of words; folding it
    gives the short one.
    """
    long = []
    for s in sets:
        words = max(_WORDS, 1 << max(0, len(s) // 32 - 1).bit_length())
        bits = np.bincount((s % np.uint64(64 * words)).astype(np.int64), minlength=64 * words) & 1
        long.append(np.packbits(bits.astype(np.uint8)).view(np.int64))
    short = np.array([np.bitwise_xor.reduce(w.reshape(-1, _WORDS), axis=0) for w in long])
    return [*(pa.array(w) for w in short.T), pa.array(long, pa.list_(pa.int64()))]


def _survey(docs: DataFrame, n: int) -> DataFrame:
    """Size, key and signature of every set, and, in rows with a ``part``, each task's counts of shingles."""
    names = ["id", "size", "node", *_SIGNATURE, "bits", "part", "counts"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = CountSketch()
        id_type = None
        for batch in slices(batches, "text", max_bytes=1 << 20):
            id_type = batch.column("id").type
            sets = list(shingle_sets(batch.column("text"), n))
            sketch.add(np.concatenate(sets))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([len(s) for s in sets], pa.int32()),
                 pa.array([set_key(s) if len(s) else None for s in sets], pa.int64()), *_signatures(sets),
                 pa.nulls(len(sets), pa.int32()), pa.nulls(len(sets), pa.binary())], names)
        if id_type is not None:
            for part, counts in sketch.parts():
                yield pa.RecordBatch.from_arrays(
                    [pa.nulls(1, id_type), pa.nulls(1, pa.int32()), *[pa.nulls(1, pa.int64())] * (1 + _WORDS), pa.nulls(1, pa.list_(pa.int64())),
                     pa.array([part], pa.int32()), pa.array([counts], pa.binary())], names)

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, size int, node long, {', '.join(f'{w} long' for w in _SIGNATURE)}, "
                                "bits array<long>, part int, counts binary")


def _total_counts(parts: DataFrame) -> np.ndarray:
    """Sum of the tasks' count tables; only this fixed-size total reaches the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist()):
                total[part] = total.get(part, 0) + CountSketch.unpack(counts)
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array([rarity(c).tobytes() for c in total.values()], pa.binary())],
                                         ["part", "ranks"])

    rows = parts.repartition(16, "part").mapInArrow(run, "part int, ranks binary").collect()
    if not rows:
        return rarity(CountSketch().counts)
    return np.frombuffer(b"".join(bytes(r.ranks) for r in sorted(rows, key=lambda r: r.part)), np.uint8)


def _prefixes(docs: DataFrame, n: int, threshold: float, ranks, part: int) -> DataFrame:
    """The prefix shingles of every set that belong to one of ``_PARTS`` parts, with their place in the set's order.

    A task gives each set once, however many copies of a text it reads.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in slices(batches, "text", max_bytes=1 << 20):
            tokens, nodes, sizes = [np.zeros(0, np.uint64)], [], []
            for shingles in shingle_sets(batch.column("text"), n):
                if (size := len(shingles)) and (node := set_key(shingles)) not in seen:
                    seen.add(node)
                    tokens.append(rare_first(shingles, ranks.value)[:size - math.ceil(threshold * size - 1e-9) + 1])
                    nodes.append(node)
                    sizes.append(size)
            counts = np.array([len(t) for t in tokens[1:]], np.int64)
            place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            token = np.concatenate(tokens)
            mine = token % np.uint64(_PARTS) == part
            yield pa.RecordBatch.from_arrays(
                [pa.array(column[mine]) for column in (
                    token.view(np.int64), np.repeat(np.array(nodes, np.int64), counts),
                    np.repeat(np.array(sizes, np.int32), counts), place.astype(np.int32))],
                ["token", "node", "size", "place"])

    return docs.select("text").mapInArrow(run, "token long, node long, size int, place int")


def _shared_prefixes(docs: DataFrame, n: int, threshold: float, ranks, scratch: Scratch) -> DataFrame:
    """The prefix shingles that more than one set has.

    Most prefix shingles are in one set only, but all must be shuffled to tell.
    They go part by part, so the disk holds the shuffle files of one part.
    """
    token = Window.partitionBy("token")
    return reduce(DataFrame.unionByName, [
        scratch.put(_prefixes(docs, n, threshold, ranks, part)
                    .withColumns({"low": F.min("node").over(token), "high": F.max("node").over(token)})
                    .where("low < high").drop("low", "high").distinct())
        for part in range(_PARTS)])


def _full_sets(docs: DataFrame, n: int) -> DataFrame:
    """The shingles of each set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", max_bytes=1 << 20):
            sets = [s for s in shingle_sets(batch.column("text"), n) if len(s)]
            yield pa.RecordBatch.from_arrays([pa.array([set_key(s) for s in sets], pa.int64()),
                                              pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                                             ["node", "shingles"])

    return docs.select("text").mapInArrow(run, "node long, shingles array<long>")


def _may_reach(a: str, b: str, percent: int) -> Column:
    """Length and suffix filter for two rows with ``size`` and signature, under the given aliases."""
    x, y = F.col(f"{a}.size"), F.col(f"{b}.size")
    apart = reduce(add, (F.bit_count(F.col(f"{a}.{w}").bitwiseXOR(F.col(f"{b}.{w}"))) for w in _SIGNATURE))
    return (100 * F.least(x, y) >= percent * F.greatest(x, y)) & ((100 + percent) * (x + y - apart) >= 2 * percent * (x + y))


def _folded(bits: Column, words: Column) -> Column:
    """A long signature cut to half its words, if it has more than ``words``."""
    halved = F.transform(F.slice(bits, F.lit(1), words), lambda w, i: w.bitwiseXOR(F.get(bits, i + words)))
    return F.when(F.size(bits) > words, halved).otherwise(bits)


def _likely(pairs: DataFrame, owners: DataFrame, percent: int) -> DataFrame:
    """The suffix filter with long signatures, which few pairs that are not alike pass.

    Sets within the length filter differ by one doubling of words at most.
    """
    def side(name: str, prefix: str) -> DataFrame:
        return owners.select(F.col("node").alias(name), F.col("size").alias(f"{prefix}_size"), F.col("bits").alias(f"{prefix}_bits"))

    words = F.least(F.size("x_bits"), F.size("y_bits"))
    apart = F.aggregate(F.zip_with(_folded(F.col("x_bits"), words), _folded(F.col("y_bits"), words),
                                   lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)
    both = F.col("x_size") + F.col("y_size")
    return (pairs.join(side("a", "x"), "a").join(side("b", "y"), "b")
            .where((100 + percent) * (both - apart) >= 2 * percent * both).select("a", "b"))


def _verified(pairs: DataFrame, owners: DataFrame, docs: DataFrame, n: int, percent: int, scratch: Scratch) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets are similar enough; sets are made only for documents in a pair."""
    pairs = scratch.put(_likely(pairs, owners, percent))
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = scratch.put(owners.join(nodes, "node").select("id").distinct())
    sets = scratch.put(_full_sets(docs.join(sized(wanted), "id", "left_semi"), n))
    pairs = sized(pairs)
    left = sets.withColumnsRenamed({"node": "a", "shingles": "x"}).join(pairs, "a")
    right = sets.withColumnsRenamed({"node": "b", "shingles": "y"}).join(pairs, "b")
    both = F.size(F.array_intersect("x", "y"))
    return scratch.put(left.join(right, ["a", "b"]).where(100 * both >= percent * (F.size("x") + F.size("y") - both))
                       .select("a", "b").distinct())


def _first_partners(shared: DataFrame, owners: DataFrame, percent: int) -> DataFrame:
    """For each node the head of prefix shingles that it shares most of: pairs ``a``, ``b``."""
    heads = shared.groupBy("token").agg(F.min(F.struct("place", "size", "node")).alias("head"))
    near = shared.join(heads, "token").where(
        (F.col("node") != F.col("head.node"))
        & (100 * F.least("size", "head.size") >= percent * F.greatest("size", "head.size")))
    counted = near.groupBy("node", F.col("head.node").alias("partner")).count()
    best = counted.groupBy(F.col("node").alias("a")).agg(F.max(F.struct("count", "partner"))["partner"].alias("b"))
    return (best.join(owners.alias("x"), F.col("a") == F.col("x.node")).join(owners.alias("y"), F.col("b") == F.col("y.node"))
            .where(_may_reach("x", "y", percent)).select("a", "b"))


def _open_pairs(shared: DataFrame, roots: DataFrame, owners: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Pairs from different components that pass all filters.

    A shingle's main component is that of its head. One side of the join takes
    only nodes outside it, so members of a large component never meet each other.
    """
    rows = shared.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = rows.groupBy("token").agg(F.min(F.struct("place", "size", "node", "root"))["root"].alias("main"),
                                      F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    rows = scratch.put(rows.join(mixed.select("token", "main"), "token").join(owners.select("node", *_SIGNATURE), "node"))
    a, b = rows.where("root <> main").alias("a"), rows.alias("b")
    both = F.col("a.size") + F.col("b.size")
    left = F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place"))
    return a.join(b, (F.col("a.token") == F.col("b.token")) & (F.col("a.root") != F.col("b.root"))
                  & ((F.col("b.root") == F.col("b.main")) | (F.col("a.node") < F.col("b.node")))
                  & ((100 + percent) * left >= percent * both) & _may_reach("a", "b", percent)
                  ).select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5,
                    percent: int = 75) -> DataFrame:
    """Group documents whose sets of ``n``-word shingles are at least ``percent`` percent alike (Jaccard).

    Returns one row per input row: the id column, ``n_shingles`` and
    ``component_id``, the smallest id that links reach, itself included. A-Z
    count as a-z. Fewer than ``n`` words are one shingle; a text without words,
    or null, has an empty set and is linked with nothing. Repeated rows are
    equal texts and share a group. A row with a null id links no others; it
    gets the group of documents with the same set, or null.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "ngram-join")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    survey = scratch.put(_survey(texts, n))
    known = survey.where("part is null").drop("part", "counts")
    ranks = spark.sparkContext.broadcast(_total_counts(survey.where("part is not null").select("part", "counts")))

    named = texts.where("id is not null")
    shared = _shared_prefixes(named, n, percent / 100, ranks, scratch)
    nodes = shared.select("node").distinct()
    owners = scratch.put(known.where("id is not null").join(nodes, "node").groupBy("node", "size", *_SIGNATURE)
                         .agg(F.min("id").alias("id"), F.first("bits").alias("bits")))

    links = _verified(_first_partners(shared, owners, percent), owners, named, n, percent, scratch)
    pairs = _open_pairs(shared, components(links, scratch), owners, percent, scratch)
    links = links.unionByName(_verified(pairs, owners, named, n, percent, scratch))
    roots = scratch.put(components(links, scratch))

    rows = known.select("id", "size", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    groups = rows.where("root is not null").groupBy("root").agg(F.min("id").alias("component_id"))
    return rows.join(groups, "root", "left").select(
        F.col("id").alias(id_col), F.col("size").cast("long").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"))
