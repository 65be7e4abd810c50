"""Words of texts as 64-bit hashes, computed over whole Arrow columns at once.

A word is a longest run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return. Equal words always get equal hashes, in
every task and every run, so hashes can be compared across documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SPAN = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each uint64 (a bijection, so distinct values stay distinct)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_LOWER_BYTES = _BYTES.copy()
_LOWER_BYTES[65:91] = _BYTES[97:123]
_UP = _powers(_BASE, _SPAN)
_DOWN = _powers(_BASE_INVERSE, _SPAN)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and where each text begins (one more entry: the end)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def word_spans(raw: np.ndarray, text_at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the first word of each text (one more entry: the count)."""
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = ~_SPACE[raw]
    step = np.diff(inside)
    starts, ends = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
    # a text may end and the next begin without white space between them
    joined = text_at[1:-1]
    joined = np.unique(joined[(joined > 0) & (joined < len(raw))])
    joined = joined[(inside[joined] == 1) & (inside[joined + 1] == 1)]
    if len(joined):
        starts, ends = np.sort(np.append(starts, joined)), np.sort(np.append(ends, joined))
    return starts, ends, np.searchsorted(starts, text_at)


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of all texts, and the first word of each text (one more entry: the count).

    ``lower`` treats A-Z as a-z. Null texts have no words.
    """
    raw, text_at = text_bytes(texts)
    starts, ends, first = word_spans(raw, text_at)
    return span_hashes(raw, starts, ends, _LOWER_BYTES if lower else _BYTES), first


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = _BYTES) -> np.ndarray:
    """Polynomial hash of each byte span, in slices of bounded memory."""
    out = np.empty(len(starts), np.uint64)
    a = 0
    while a < len(starts):
        begin = starts[a]
        b = int(np.searchsorted(ends, begin + _SPAN, "left"))
        if b <= a:  # one span longer than a slice
            out[a] = _long_hash(raw[begin:ends[a]], codes)
            a += 1
            continue
        total = np.zeros(ends[b - 1] - begin + 1, np.uint64)
        np.cumsum(codes[raw[begin:ends[b - 1]]] * _UP[:len(total) - 1], out=total[1:])
        s = starts[a:b] - begin
        out[a:b] = (total[ends[a:b] - begin] - total[s]) * _DOWN[s]
        a = b
    return mix(out + (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def _long_hash(raw: np.ndarray, codes: np.ndarray) -> np.uint64:
    total, scale = 0, 1
    for i in range(0, len(raw), _SPAN - 1):
        part = codes[raw[i:i + _SPAN - 1]]
        total += int(np.sum(part * _UP[:len(part)], dtype=np.uint64)) * scale
        scale = scale * pow(int(_BASE), len(part), 1 << 64) % (1 << 64)
    return np.uint64(total % (1 << 64))


def ngram_hashes(words: np.ndarray, n: int, seed: int = 0x2545F4914F6CDD1D) -> np.ndarray:
    """Hash of words[i:i+n] for every i that has n words; text borders are the caller's business."""
    count = max(0, len(words) - n + 1)
    factor = np.uint64(seed | 1)
    out = np.zeros(count, np.uint64)
    for j in range(n):
        out *= factor
        out += words[j:j + count]
    return mix(out)
