"""Removal of repeated passages found by recompression of word sequences.

Texts are parsed in rounds. In a round every symbol falls on one of two sides by
its hash, and a left symbol followed by a right one is named as a pair; runs of
one symbol are named too. A name is a hash of what it stands for, so it is the
same in all documents without a shared dictionary, and whether two symbols
merge depends on little text around them. Equal passages therefore get equal
symbols inside, wherever they stand.

Every window of words picks the longest symbol that its own words determine.
Spark gathers these symbols over all documents; a window whose symbol occurs in
one document only cannot repeat. Neighbouring windows with one symbol form a
stretch. If a document with a smaller id has the same stretch, all its windows
repeat; only the windows of the other stretches are compared one by one.

A passage may stand in a large share of all texts. A sample shows which symbols
are that common. Their stretches are dealt to several tasks, each of which leaves
one copy to be compared, and their windows are reduced to the smallest id before
they are shuffled, so no task receives all rows of one of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .arrow import slices
from .stored import Scratch, sized
from .words import mix, ngram_hashes, word_hashes

ROUNDS = 4
SAMPLE = 2_000  # texts, about, in which common symbols are looked for
COMMON = 20  # stretches of a common symbol in them
SHARES = 64  # parts into which the stretches of a common symbol are dealt
_LEFT, _RIGHT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _key(symbol: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Symbols as numbers of which the longest is the largest; its hash breaks ties."""
    return (np.minimum(length, 127).astype(np.uint64) << np.uint64(56)) | (symbol >> np.uint64(8))


def window_symbols(words: np.ndarray, at: np.ndarray, span: int) -> np.ndarray:
    """The longest symbol that the words of each window determine, for the window starting at every word.

    ``at`` says where texts begin. Windows that leave their text get values of no use.
    """
    # a symbol that occurs nowhere else stands around each text, so none reaches over a border
    count = len(words) + len(at) + 1
    border = np.append(at, len(words)) + np.arange(len(at) + 1)
    inner = np.ones(count, bool)
    inner[border] = False
    symbol = np.empty(count, np.uint64)
    symbol[inner], symbol[border] = words, mix(border.astype(np.uint64) + _RIGHT)
    # words that a symbol covers, and the wider range that decides that it exists
    start, end = np.arange(count), np.arange(1, count + 1)
    low, high = start, end
    best = np.zeros(count, np.uint64)

    def offer(symbol, length, low, high):
        key = _key(symbol, length)
        for back in range(span):
            fits = (high - low + back <= span) & (low >= back)
            if not fits.any():
                break
            np.maximum.at(best, low[fits] - back, key[fits])

    for level in range(ROUNDS):
        same = np.concatenate([[False], symbol[1:] == symbol[:-1], [False]])
        first, last = np.flatnonzero(~same[:-1] & same[1:]), np.flatnonzero(same[:-1] & ~same[1:])
        whole = (first > 0) & (last < len(symbol) - 1)  # both neighbours end the run
        a, b = first[whole], last[whole]
        offer(mix(symbol[a] + (b - a).astype(np.uint64) * _LEFT), end[b] - start[a], low[a - 1], high[b + 1])

        left = (mix(symbol + np.uint64(level)) & np.uint64(1)).astype(bool)
        pair = np.flatnonzero(left[:-1] & ~left[1:])
        named = mix(symbol[pair] * _LEFT + symbol[pair + 1] * _RIGHT + np.uint64(level))
        offer(named, end[pair + 1] - start[pair], low[pair], high[pair + 1])
        # a symbol left alone was not merged because of the neighbour that it looks to
        beside = np.clip(np.where(left, np.arange(len(symbol)) + 1, np.arange(len(symbol)) - 1), 0, len(symbol) - 1)
        next_low, next_high = np.minimum(low, low[beside]), np.maximum(high, high[beside])
        next_low[pair], next_high[pair] = low[pair], high[pair + 1]
        symbol, end = symbol.copy(), end.copy()
        symbol[pair], end[pair] = named, end[pair + 1]
        stays = np.ones(len(symbol), bool)
        stays[pair + 1] = False
        symbol, start, end, low, high = (x[stays] for x in (symbol, start, end, next_low, next_high))

    bare = np.flatnonzero(best == 0)
    single = np.concatenate([np.zeros(count, np.uint64), np.zeros(span, np.uint64)])
    single[:count][inner] = _key(words, np.ones(len(words)))
    for ahead in range(span):
        best[bare] = np.maximum(best[bare], single[bare + ahead])
    return best[inner]


def _symbols(docs: DataFrame, span: int) -> DataFrame:
    """Stretches of at most ``span`` windows that pick one symbol: ``symbol``, ``content`` (a hash of all words), ``id``, ``first`` window and ``count``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", max_bytes=1 << 20):
            words, at = word_hashes(batch.column("text"))
            picked = window_symbols(words, at[:-1], span)
            doc = np.repeat(np.arange(len(at) - 1), np.diff(at))
            windows = np.flatnonzero(np.arange(len(words)) + span <= at[doc + 1])
            picked, doc = picked[windows], doc[windows]
            new = np.flatnonzero(np.concatenate([[True], (picked[1:] != picked[:-1]) | (doc[1:] != doc[:-1])])[:len(picked)])
            # only words that recur over and over give longer stretches; in pieces, runs of any length are alike
            place = (np.arange(len(picked)) - np.repeat(new, np.diff(np.append(new, len(picked))))) % span
            new = np.flatnonzero(place == 0)
            counts = np.diff(np.append(new, len(picked)))
            content = np.add.reduceat(mix(ngram_hashes(words, span)[windows] + place.astype(np.uint64) * _LEFT), new)
            yield pa.RecordBatch.from_arrays(
                [pa.array(picked[new].view(np.int64)), pa.array(content.view(np.int64)), batch.column("id").take(pa.array(doc[new])),
                 pa.array((windows[new] - at[doc[new]]).astype(np.int32)), pa.array(counts.astype(np.int32))],
                ["symbol", "content", "id", "first", "count"])

    return docs.mapInArrow(run, f"symbol long, content long, id {docs.schema['id'].dataType.simpleString()}, first int, count int")


def _common_symbols(docs: DataFrame, span: int, count: int) -> DataFrame:
    """Symbols that are frequent in a sample of the texts.

    They only decide how rows are dealt to tasks; results don't depend on them.
    """
    sample = docs.where(F.pmod(F.xxhash64("id"), F.lit(max(1, count // SAMPLE))) == 0)
    return _symbols(sample, span).groupBy("symbol").count().where(F.col("count") >= COMMON).select("symbol", F.lit(True).alias("common"))


def _windows(docs: DataFrame, span: int) -> DataFrame:
    """Hashes of the windows in the listed stretches of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", max_bytes=1 << 20):
            words, at = word_hashes(batch.column("text"))
            one, two = ngram_hashes(words, span), ngram_hashes(words, span, seed=0x51ED270B)
            lists = batch.column("stretches")
            doc = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
            flat = lists.flatten()
            first, count = (flat.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(2))
            begin = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
            doc = np.repeat(doc, count)
            inside = begin + at[doc] + span <= at[doc + 1]
            begin, doc = begin[inside], doc[inside]
            yield pa.RecordBatch.from_arrays(
                [pa.array(one[begin + at[doc]].view(np.int64)), pa.array((two[begin + at[doc]] >> np.uint64(33)).astype(np.int32)),
                 batch.column("id").take(pa.array(doc)), pa.array(begin.astype(np.int32))], ["one", "two", "id", "first"])

    return docs.mapInArrow(run, f"one long, two int, id {docs.schema['id'].dataType.simpleString()}, first int")


def _cut(docs: DataFrame, span: int) -> DataFrame:
    """Texts without the words that the listed windows cover."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", max_bytes=1 << 20):
            total, removed, kept = [], [], []
            for text, windows in zip(batch.column("text").to_pylist(), batch.column("windows")):
                words = text.encode().split() if text else []  # bytes split at the same white space as everywhere here
                gone = 0
                total.append(len(words))
                if windows.is_valid:
                    first = windows.values.to_numpy()
                    edge = np.bincount(first, minlength=len(words) + 1) - np.bincount(first + span, minlength=len(words) + 1)
                    stays = np.cumsum(edge)[:len(words)] == 0
                    gone = len(words) - int(stays.sum())
                    words = [words[i] for i in np.flatnonzero(stays)]
                removed.append(gone)
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(kept, pa.string())], ["row", "n_words", "n_removed", "kept"])

    kind = docs.schema["row"].dataType.simpleString()
    return docs.select("row", "text", "windows").mapInArrow(run, f"row {kind}, n_words long, n_removed long, kept string")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", span: int = 13,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Remove every word that lies in ``span`` consecutive words which a document with a smaller id also has.

    Windows are judged on the texts as given. Returns one row per input row: the
    id column, those of ``keep``, ``n_words``, ``n_removed`` and ``kept``, the words left, joined by one
    space. A text of fewer than ``span`` words loses none; a null text has
    none. Rows that share an id don't cut each other, and each keeps or loses its
    own words. A row with a null id is left whole and removes nothing from others.
    """
    scratch = Scratch(docs.sparkSession, "recompression")
    named = docs.where(F.col(id_col).isNotNull())
    count, most = named.groupBy(F.col(id_col).alias("id")).count().agg(F.sum("count"), F.max("count")).first()
    # the id alone tells rows apart, unless some ids repeat
    repeated = (most or 0) > 1
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col)) if repeated else F.col(id_col)
    order = "id.id" if repeated else "id"
    texts = named.select(key.alias("id"), F.col(text_col).alias("text"))
    gather = F.collect_set if repeated else F.collect_list  # rows with the same id and text list the same windows

    common = sized(scratch.put(_common_symbols(texts, span, count or 0)))
    alike = Window.partitionBy("symbol", "share")
    same = Window.partitionBy("symbol", "share", "content", "count")
    stretch = F.struct("first", "count")
    single = F.col("low") == F.col(order)  # no smaller id is known to have the whole stretch
    stretches = scratch.put(_symbols(texts, span).join(common, "symbol", "left")
                            .withColumn("share", F.when(F.col("common"), F.pmod(F.xxhash64("id"), F.lit(SHARES))))
                            .withColumns({"low": F.min(order).over(alike), "high": F.max(order).over(alike)})
                            .where("common or low < high")
                            .withColumn("low", F.min(order).over(same))
                            .withColumns({"least": F.min(F.when(single, F.col(order))).over(alike),
                                          "most": F.max(F.when(single, F.col(order))).over(alike)})
                            .where(~single | F.col("common") | (F.col("least") < F.col("most"))).groupBy("id")
                            .agg(gather(F.when(~single, stretch)).alias("whole"),
                                 gather(F.when(single & F.col("common").isNull(), stretch)).alias("rare"),
                                 gather(F.when(single & F.col("common"), stretch)).alias("common")))

    def windows(kind: str) -> DataFrame:
        return _windows(texts.join(stretches.where(F.size(kind) > 0).select("id", F.col(kind).alias("stretches")), "id"), span)

    # equal windows have the same symbol, so they are all among the rare or all among the common ones
    rare = windows("rare").withColumn("low", F.min(order).over(Window.partitionBy("one", "two")))
    often = scratch.put(windows("common"))
    least = scratch.put(often.groupBy("one", "two").agg(F.min(order).alias("low")))
    found = rare.unionByName(often.join(sized(least), ["one", "two"])).where(F.col("low") < F.col(order))
    whole = stretches.where(F.size("whole") > 0).select("id", F.flatten(F.transform(
        "whole", lambda s: F.sequence(s["first"], s["first"] + s["count"] - 1))).alias("windows"))
    repeats = (found.groupBy("id").agg(gather("first").alias("windows")).unionByName(whole)
               .groupBy("id").agg(F.flatten(F.collect_list("windows")).alias("windows")))
    rows = docs.select(key.alias("id"), F.col(text_col).alias("text"), F.struct(id_col, *keep).alias("row"))
    return _cut(rows.join(scratch.put(repeats), "id", "left"), span).select("row.*", "n_words", "n_removed", "kept")
