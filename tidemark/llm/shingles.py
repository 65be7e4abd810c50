"""Word shingle sets of documents and a sketch of how often each shingle occurs."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from .words import mix, ngram_hashes, word_hashes

SKETCH_BITS = 22
_SLICES = 16


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of the runs of ``n`` words of each text, A-Z as a-z.

    A text of fewer words has its whole word sequence as its one shingle; a
    null text or one without words has none.
    """
    words, at = word_hashes(texts, lower=True)
    grams = ngram_hashes(words, n)
    for start, end in zip(at[:-1].tolist(), at[1:].tolist()):
        if end - start >= n:
            yield np.unique(grams[start:end - n + 1])
        elif end > start:
            yield ngram_hashes(words[start:end], end - start, seed=end - start)
        else:
            yield np.zeros(0, np.uint64)


def set_key(shingles: np.ndarray) -> int:
    """A signed 64-bit name of a shingle set that doesn't depend on order."""
    total = int(np.sum(mix(shingles), dtype=np.uint64)) + len(shingles)
    return int(mix(np.array([total % (1 << 64)], np.uint64)).view(np.int64)[0])


class CountSketch:
    """Upper bounds of shingle counts: shingles that share a cell are counted together.

    The table has a fixed size, so it can be summed over all documents and sent
    to every task, however large the corpus is.
    """

    def __init__(self) -> None:
        self.counts = np.zeros(1 << SKETCH_BITS, np.uint32)  # of one task

    def add(self, shingles: np.ndarray) -> None:
        np.add.at(self.counts, (shingles >> np.uint64(64 - SKETCH_BITS)).astype(np.int64), np.uint32(1))

    def parts(self) -> Iterator[tuple[int, bytes]]:
        """The table in numbered slices, packed."""
        for i, part in enumerate(np.split(self.counts, _SLICES)):
            yield i, zlib.compress(part.tobytes(), 1)

    @staticmethod
    def unpack(part: bytes) -> np.ndarray:
        return np.frombuffer(zlib.decompress(part), np.uint32).astype(np.int64)


def rarity(counts: np.ndarray) -> np.ndarray:
    """Counts as one byte each, in steps of an eighth of a doubling: fine enough to put rare shingles first."""
    return np.minimum(8 * np.log2(counts + 1), 255).astype(np.uint8)


def rare_first(shingles: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """The shingles ordered by rarity, then value: one order for the whole corpus."""
    cell = (shingles >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)
    return shingles[np.argsort(ranks[cell], kind="stable")]
