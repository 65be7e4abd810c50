"""Quality scores by the vote of labelled neighbours in a latent-semantic space.

A document's terms are pairs of neighbouring characters, with letters of one
case or script partly taken together, and how much it repeats words. Their
weighted counts are reduced to a few latent dimensions by a singular value
decomposition of labelled texts. Every document is compared with all labelled
vectors, block by block, and the nearest vote with their cosine as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrow import slices
from .words import text_bytes

#: At most so many labelled texts are used; the choice depends on their ids only.
SAMPLE = 4000
DIMENSIONS, NEIGHBOURS = 48, 15
_KINDS = 64
_TERMS = _KINDS * _KINDS + 2


def _kinds() -> np.ndarray:
    """One of 64 kinds for each byte: small letters and common signs by themselves, the rest in groups."""
    kind = np.full(256, 63)
    kind[0x80:0xC0] = 62
    kind[[ord(c) for c in "abcdefghijklmnopqrstuvwxyz"]] = np.arange(26)
    kind[[ord(c) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = 26
    kind[[ord(c) for c in "0123456789"]] = 27
    kind[[ord(c) for c in " \n\t"]] = 28, 29, 29
    signs = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
    kind[[ord(c) for c in signs]] = 30 + np.arange(len(signs))
    return kind.astype(np.int64)


_KIND = _kinds()


def term_counts(texts: pa.Array) -> np.ndarray:
    """Square roots of term shares, one row per text; an empty or null text gives zeros."""
    raw, at = text_bytes(texts)
    out = np.zeros((len(texts), _TERMS), np.float32)
    for i, text in enumerate(texts.to_pylist()):
        if not text:
            continue
        own = _KIND[raw[at[i]:at[i + 1]]]
        pairs = np.bincount(own[:-1] * _KINDS + own[1:], minlength=_KINDS * _KINDS)
        out[i, :-2] = np.sqrt(pairs / max(1, len(own) - 1))
        words = text.split()
        if len(words) > 1:
            out[i, -2] = sum(map(eq, words, words[1:])) / (len(words) - 1)
            out[i, -1] = max(0.0, 0.3 - len(set(words)) / len(words))
    return out


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass
class NeighbourVote:
    """Labelled latent vectors and the projection that leads to them."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(cls, terms: np.ndarray, labels: np.ndarray) -> "NeighbourVote":
        """Fit on 32-bit term counts, which are weighted in place."""
        if not len(terms):
            return cls(np.ones(_TERMS, np.float32), np.zeros((_TERMS, 1), np.float32), np.zeros((0, 1), np.float32), labels)
        weights = (1 + np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0)))).astype(np.float32)
        terms *= weights  # in place: this matrix is the largest thing that the fit holds
        rank = min(DIMENSIONS, len(terms))
        axes = np.random.default_rng(3).standard_normal((_TERMS, rank + 8)).astype(np.float32)
        for _ in range(4):  # subspace iteration towards the leading singular vectors
            axes, _ = np.linalg.qr(terms.T @ (terms @ axes))
        _, _, turn = np.linalg.svd(terms @ axes, full_matrices=False)
        axes = axes @ turn.T[:, :rank]
        return cls(weights, axes, _unit(terms @ axes), labels)

    def place(self, terms: np.ndarray) -> np.ndarray:
        return _unit((terms * self.weights) @ self.axes)

    def score(self, terms: np.ndarray) -> np.ndarray:
        """Weighted share of label 1 among the nearest; the plain share of all where nothing is near."""
        if not len(self.labels):
            return np.full(len(terms), 0.5)
        near = self.place(terms) @ self.vectors.T
        k = min(NEIGHBOURS, near.shape[1])
        top = np.argpartition(-near, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(near, top, axis=1), 0) ** 8
        total = weight.sum(axis=1)
        vote = (weight * self.labels[top]).sum(axis=1)
        return np.where(total > 1e-9, vote / np.maximum(total, 1e-9), self.labels.mean())


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", sample: int = SAMPLE) -> NeighbourVote:
    """Fit on at most ``sample`` labelled texts, chosen by a hash of their ids.

    Labels that are null are left out; of several labels for an id, the lowest
    counts, and of several texts one.
    """
    rows = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("id"))
            .agg(F.min(label_col).cast("double").alias("label")).orderBy(F.xxhash64("id"), "id").limit(sample))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", max_bytes=2 << 20):
            terms = term_counts(batch.column("text")).astype(np.float16)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"),
                                              pa.array([row.tobytes() for row in terms], pa.binary())], ["id", "label", "terms"])

    kind = texts.schema["id"].dataType.simpleString()
    found = texts.join(F.broadcast(rows), "id").select("id", "label", "text").mapInArrow(run, f"id {kind}, label double, terms binary")
    got = found.groupBy("id").agg(F.min("label").alias("label"), F.min("terms").alias("terms")).toArrow()
    order = np.argsort(got["id"].to_numpy(), kind="stable")
    labels, terms, at = got["label"].to_numpy()[order], np.empty((len(order), _TERMS), np.float32), np.argsort(order)
    for i, packed in enumerate(got["terms"]):
        terms[at[i]] = np.frombuffer(packed.as_buffer(), np.float16)
    del got
    return NeighbourVote.fit(terms, labels)


def score_quality(docs: DataFrame, model: NeighbourVote, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id column and ``score`` from 0 to 1, higher if label 1 is likelier.

    An empty or null text gets the share of label 1 in the sample.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", max_rows=200, max_bytes=2 << 20):
            score = np.clip(shared.value.score(term_counts(batch.column("text"))), 0, 1)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(score, pa.float64())], ["id", "score"])

    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = narrow.schema["id"].dataType.simpleString()
    return narrow.mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_col)
