"""Homomorphic multiset fingerprints of documents.

A document is the multiset of its paragraphs (lines that are not blank). Every
paragraph is hashed to a wide vector, and the fingerprint is the sum of these
vectors, each lane modulo a power of two. The sum does not depend on the order
of paragraphs, and a paragraph is inserted or deleted by adding or subtracting
its vector. A vector has two parts:

* identity lanes (modulo 2**64), spread over the whole range: two fingerprints
  agree there only if the multisets are equal;
* likeness lanes (modulo 2**32), to which every run of three words of the
  paragraph adds +1 or -1 in one lane: their dot product estimates how many
  such runs two documents share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrow import slices
from .words import mix, ngram_hashes, word_hashes

IDENTITY_LANES = 64
LIKENESS_LANES = 256
_LANE = mix(np.arange(1, IDENTITY_LANES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def fingerprints(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Identity and likeness lanes, one row per text; a null or blank text gives zeros."""
    parts = [[p for p in text.split("\n") if p and not p.isspace()] if text else [] for text in texts]
    owner = np.repeat(np.arange(len(texts)), [len(p) for p in parts])
    flat = [p for part in parts for p in part]
    identity = np.zeros((len(texts), IDENTITY_LANES), np.uint64)
    likeness = np.zeros((len(texts), LIKENESS_LANES), np.int32)
    if not flat:
        return identity, likeness
    digest = np.frombuffer(b"".join(hashlib.blake2b(p.encode(), digest_size=16).digest() for p in flat), "<u8").reshape(-1, 2)
    wide = mix(digest[:, :1] ^ _LANE) + mix(digest[:, 1:] + _LANE)
    first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
    identity[owner[first]] = np.add.reduceat(wide, first, axis=0)

    words, at = word_hashes(pa.array(flat, pa.large_string()))
    counts = np.diff(at)
    grams = ngram_hashes(np.concatenate([words, np.zeros(2, np.uint64)]), 3)
    paragraph = np.repeat(np.arange(len(flat)), counts)
    # the last two places of a paragraph have no full run; a shorter paragraph is one run itself
    left = at[paragraph + 1] - np.arange(len(words))
    short = (counts[paragraph] < 3) & (left == counts[paragraph])
    grams[short] = digest[paragraph[short], 0]
    keep = (left >= 3) | short
    grams, text = grams[keep], owner[paragraph[keep]]
    lane = (grams % np.uint64(LIKENESS_LANES)).astype(np.int64)
    sign = np.where(grams >> np.uint64(63), 1.0, -1.0)
    sums = np.bincount(text * LIKENESS_LANES + lane, sign, likeness.size)
    return identity, sums.astype(np.int64).astype(np.int32).reshape(likeness.shape)


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Share of word runs that the documents behind two sets of fingerprints have in common, 0 to 1 (1 if equal)."""
    same = (a[0] == b[0]).all(axis=1)
    x, y = a[1].astype(float), b[1].astype(float)
    size = (x * x).sum(axis=1) + (y * y).sum(axis=1)
    share = np.clip(2 * (x * y).sum(axis=1) / np.maximum(size, 1), 0, 1)
    return np.where(same, 1.0, share)


def pack(prints: tuple[np.ndarray, np.ndarray]) -> pa.Array:
    """Fingerprints as binary values, the identity lanes first, all little-endian."""
    raw = np.concatenate([prints[0].astype("<u8").view(np.uint8), prints[1].astype("<i4").view(np.uint8)], axis=1)
    return pa.array([row.tobytes() for row in raw], pa.binary())


def unpack(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(b"".join(values.to_pylist()), np.uint8).reshape(len(values), -1)
    cut = 8 * IDENTITY_LANES
    return raw[:, :cut].copy().view("<u8"), raw[:, cut:].copy().view("<i4")


def combine(a: pa.Array, b: pa.Array, subtract: bool = False) -> pa.Array:
    """Fingerprints after inserting (or deleting) the paragraphs of ``b`` into (from) ``a``."""
    (x, p), (y, q) = unpack(a), unpack(b)
    return pack((x - y, p - q) if subtract else (x + y, p + q))


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id column and ``fingerprint`` (binary). A null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("id"), pack(fingerprints(batch.column("text").to_pylist()))],
                                             ["id", "fingerprint"])

    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = narrow.schema["id"].dataType.simpleString()
    return narrow.mapInArrow(run, f"id {kind}, fingerprint binary").withColumnRenamed("id", id_col)


def compare_texts(docs: DataFrame, others: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint each text and the texts beside it, and compare them.

    ``others`` names further text columns. Returns per input row: the id column,
    ``fingerprint`` and, for each other column, ``<name>_fingerprint`` (binary)
    and ``near_<name>``, the likeness of the two from 0 to 1. Null texts count as
    empty; equal texts, empty ones too, have equal fingerprints and likeness 1.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", max_bytes=4 << 20):
            own = fingerprints(batch.column("text").to_pylist())
            out = [batch.column("id"), pack(own)]
            for i in range(len(others)):
                other = fingerprints(batch.column(f"other{i}").to_pylist())
                out += [pack(other), pa.array(likeness(own, other))]
            yield pa.RecordBatch.from_arrays(out, names)

    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                         *[F.col(c).alias(f"other{i}") for i, c in enumerate(others)])
    names = ["id", "fingerprint", *[n for c in others for n in (f"{c}_fingerprint", f"near_{c}")]]
    kinds = [narrow.schema["id"].dataType.simpleString(), "binary", *["binary", "double"] * len(others)]
    out = narrow.mapInArrow(run, ", ".join(f"`{n}` {k}" for n, k in zip(names, kinds)))
    return out.withColumnRenamed("id", id_col)
