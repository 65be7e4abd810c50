"""Quality rules: counts of words, signs and repeats, and bands of how well a text compresses.

Prose of a given length compresses by a known amount. Text that repeats itself
compresses far better, and random strings hardly at all. So the compressed share
of a whole text, and of chunks of fixed size, has to lie in a band that depends
on the length: short texts have little to refer back to and compress less.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrow import slices
from .words import mix, ngram_hashes, span_hashes, text_bytes, word_spans

LEVEL = 3
#: Bytes from which a band counts, and the lowest and highest share that zstandard may leave of prose.
BANDS = ((0, 0.50, 1.05), (256, 0.40, 0.85), (1024, 0.33, 0.72), (4096, 0.28, 0.66), (16384, 0.22, 0.64))
CHUNK = 4096
#: A text fails if more than this share of its chunks leaves the band of their size.
BAD_CHUNKS = 0.2
FEW_WORDS, WINDOW, REPEATED_PERCENT = 20, 8, 30

_BLANK = " \t\n\v\f\r"
_SPACE, _SIGN = np.zeros(256, bool), np.zeros(256, bool)
_SPACE[list(_BLANK.encode())] = True
_SIGN[list(b"#*$%&|<>")] = True
_STARTS = (np.arange(256) & 0xC0) != 0x80  # bytes that begin a character


def in_band(raw: bytes, packer: zstandard.ZstdCompressor) -> bool:
    """Whether the compressed share of some bytes suits their number."""
    low, high = next((low, high) for least, low, high in reversed(BANDS) if len(raw) >= least)
    return low <= len(packer.compress(raw)) / max(1, len(raw)) <= high


def compresses_like_prose(raw: bytes, packer: zstandard.ZstdCompressor) -> bool:
    """The verdict of the bands over a whole text and its chunks; a last chunk shorter than half joins the one before."""
    if not in_band(raw, packer):
        return False
    starts = range(0, max(1, len(raw) - CHUNK // 2), CHUNK)
    if len(starts) == 1:
        return True
    ends = [*starts[1:], len(raw)]
    return sum(not in_band(raw[a:b], packer) for a, b in zip(starts, ends)) <= BAD_CHUNKS * len(starts)


def repeated_words(words: np.ndarray, at: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """For each text how many words lie in runs of ``window`` words that it has twice or more; all runs count."""
    doc = np.repeat(np.arange(len(at) - 1), np.diff(at))
    grams = ngram_hashes(words, window)
    inside = np.flatnonzero(np.arange(len(grams)) + window <= at[doc[:len(grams)] + 1])
    keys = mix(grams[inside] + mix(doc[inside].astype(np.uint64)))
    _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
    first = inside[counts[which] > 1]
    edge = np.zeros(len(words) + 1, np.int64)
    edge[first] += 1
    edge[first + window] -= 1
    covered = np.concatenate([[0], np.cumsum(np.cumsum(edge[:-1]) > 0)])
    return covered[at[1:]] - covered[at[:-1]]


def _repeated_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(_BLANK)] if "\n" in text else []
    return len(lines) - len(set(lines))


def check_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts and verdict for every row: the id column and

    * ``n_words``, and ``word_chars``, the characters in them;
    * ``n_symbols``, how many of the characters #*$%&|<> there are;
    * ``n_dup_lines``, lines with a word that equal an earlier line;
    * ``n_repeat_words``, words in runs of 8 words that the text has twice or more;
    * ``base_failed``: under 20 words, or over 30 percent of them repeated;
    * ``kept``: not failed, and the text compresses like prose.

    A null or empty text has no words and fails. Repeated rows are judged each for themselves.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=LEVEL)
        for batch in slices(batches, "text", max_bytes=2 << 20):
            texts = batch.column("text")
            raw, text_at = text_bytes(texts)
            starts, ends, at = word_spans(raw, text_at)
            n_words = np.diff(at)
            repeats = repeated_words(span_hashes(raw, starts, ends), at)
            pieces = [raw[a:b] for a, b in zip(text_at[:-1], text_at[1:])]
            chars = [np.count_nonzero((_STARTS & ~_SPACE)[p]) for p in pieces]
            signs = [np.count_nonzero(_SIGN[p]) for p in pieces]
            lines = [_repeated_lines(t or "") for t in texts.to_pylist()]
            failed = (n_words < FEW_WORDS) | (100 * repeats > REPEATED_PERCENT * n_words)
            kept = [not f and compresses_like_prose(p.tobytes(), packer) for f, p in zip(failed, pieces)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(c, pa.int64()) for c in (n_words, chars, signs, lines, repeats)),
                 pa.array(failed), pa.array(kept, pa.bool_())], ["id", *names, "base_failed", "kept"])

    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = narrow.schema["id"].dataType.simpleString()
    return narrow.mapInArrow(run, f"id {kind}, {', '.join(f'{n} long' for n in names)}, base_failed boolean, kept boolean"
                             ).withColumnRenamed("id", id_col)
