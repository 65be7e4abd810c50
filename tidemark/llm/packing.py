"""Packing token sequences by power-of-two decomposition.

Each document's tokens are cut into pieces whose lengths are powers of two, the
largest first and none above the limit. A piece is a training sequence of its
own, so no sequence crosses documents and none needs padding. Pieces of equal
length share buckets, each with about the same number of tokens: a bucket is a
training batch, a rectangle without padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrow import slices, small_batches
from .bpe import LibraryCodec, Vocabulary


def binary_lengths(total: int, longest: int) -> list[int]:
    """Powers of two, at most ``longest`` (itself one), that add up to ``total``, in falling order."""
    full, rest = divmod(total, longest)
    return [longest] * full + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


class Buckets:
    """Deals the pieces of one task to buckets of equal length; a full bucket is followed by a new one."""

    def __init__(self, tokens: int, first_id: int):
        self.tokens, self.next_id = tokens, first_id
        self.open: dict[int, tuple[int, int]] = {}  # length: bucket, free places

    def place(self, length: int) -> int:
        bucket, free = self.open.get(length, (0, 0))
        if not free:
            bucket, free = self.next_id, max(1, self.tokens // length)
            self.next_id += 1
        self.open[length] = bucket, free - 1
        return bucket


def pack_documents(docs: DataFrame, vocabulary_path: str, end_id: int, longest: int = 2048,
                   id_col: str = "doc_id", text_col: str = "text", bucket_tokens: int = 1 << 16) -> DataFrame:
    """Tokenize documents and cut them into power-of-two sequences.

    Every text is encoded whole and ends with ``end_id``; a null or empty text
    gives that one token. Returns one row per piece: the id column, ``start``
    (tokens of the document before it), ``length``, ``doc_tokens``, ``ids``
    (little-endian 32-bit integers), ``bucket_id``, ``sequence_id`` (unique) and
    ``offset`` (place in the sequence, always 0). Rows that repeat an id are
    packed separately.

    A bucket holds ``bucket_tokens`` tokens in pieces of one length. Every task
    fills its own buckets while pieces pass through, so nothing is shuffled, and
    leaves at most one unfilled bucket per length.
    """
    if longest & (longest - 1) or longest < 1:
        raise ValueError("longest must be a power of two")
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(vocabulary_path, LibraryCodec))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, end = shared.value.codec, end_id.to_bytes(4, "little")
        buckets = Buckets(bucket_tokens, TaskContext.get().partitionId() << 33)
        for batch in slices(batches, "text", max_bytes=2 << 20):
            row, start, length, total, bucket, ids = [], [], [], [], [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                coded = (model.encode(text) if text else b"") + end
                at = 0
                for size in binary_lengths(len(coded) // 4, longest):
                    row.append(i)
                    start.append(at)
                    length.append(size)
                    total.append(len(coded) // 4)
                    bucket.append(buckets.place(size))
                    ids.append(coded[4 * at:4 * (at + size)])
                    at += size
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row, pa.int64())), *(pa.array(x, pa.int64()) for x in (start, length, total, bucket)),
                 pa.array(ids, pa.binary())], ["id", "start", "length", "doc_tokens", "bucket_id", "ids"])

    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = narrow.schema["id"].dataType.simpleString()
    pieces = narrow.mapInArrow(run, f"id {kind}, start long, length long, doc_tokens long, bucket_id long, ids binary")
    return pieces.withColumnRenamed("id", id_col).withColumns(
        {"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
