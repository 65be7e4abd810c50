"""Secret scanning with linking of multipart credentials, in DataFrame operations only.

Three kinds of secret count by themselves: a value assigned to a name such as
``password`` (``assign``), an access identifier (``access``) and a long run of
hexadecimal digits (``hex``). Three weaker kinds say little alone and are
reported only when a part that completes them lies in the same scope, a stretch
of ``scope`` code points to either side:

* ``key``, 40 characters that may be a secret key: beside an access identifier;
* ``user``, a named account: beside an assigned value;
* ``endpoint``, a URL or host with port: beside an access identifier or an assigned value.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kind: pattern, group whose length counts (0: the whole match) and its least length.
BASE_KINDS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
#: Kind: pattern and the kinds of which one must be near.
LINKED_KINDS = {
    "key": (r"(?<![A-Za-z0-9/+])(?![0-9a-f]{40})[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+=])", ("access",)),
    "user": (r"""(?i:user(?:name|_?id)?|login|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}""", ("assign",)),
    "endpoint": (r"""https?://[^\s"'<>]+|(?<![a-z0-9.-])[a-z0-9-]++(?:\.[a-z0-9-]++)++:[0-9]{2,5}\b""", ("access", "assign")),
}
_SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"
#: Matches are kept in blocks of this many, so that time stays near linear in texts with very many of them.
BLOCK = 256


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row, also where lambdas read it often."""
    return F.transform(F.array(value), use)[0]


def _cut(items: Column) -> Column:
    """An array, not empty, in blocks."""
    return _let(items, lambda a: F.transform(F.sequence(F.lit(1), F.size(a), F.lit(BLOCK)), lambda i: F.slice(a, i, F.lit(BLOCK))))


def _match_blocks(text: Column, kind: str, rank: int, pattern: str, group: int = 0, least: int = 1) -> Column:
    """Spans of the matches of a pattern, left to right, in blocks that also tell where they end (``at``).

    A start is the length of all that comes before: the gaps between matches
    and the matches themselves.
    """
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    hits = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length)
    sizes = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.length) if group else hits
    steps = F.slice(F.arrays_zip(gaps.alias("gap"), hits.alias("hit"), sizes.alias("size")), F.lit(1), F.size(hits))
    none = F.array().cast(_SPANS)

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + x["gap"]
        span = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), (start + x["hit"]).alias("end"),
                                F.lit(kind).alias("kind")))
        return F.struct((start + x["hit"]).alias("at"),
                        F.when(x["size"] >= least, F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    def add_block(blocks: Column, block: Column) -> Column:
        first = F.struct(F.element_at(blocks, -1)["at"].alias("at"), none.alias("spans"))
        return F.concat(blocks, F.array(F.aggregate(block, first, step)))

    start = F.array(F.struct(F.lit(0).alias("at"), none.alias("spans")))
    found = F.filter(F.aggregate(_cut(steps), start, add_block), lambda b: F.size(b["spans"]) > 0)
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(f"array<struct<at:int,spans:{_SPANS}>>"))


def _beside(weak: Column, parts: Column, scope: int) -> Column:
    """Interval join inside a text: the spans that have one of ``parts`` in their scope, not overlapping them.

    Both sides come in blocks; a span looks only into those that its scope reaches.
    """
    def completes(s: Column):
        return lambda p: (((p["end"] <= s["start"]) & (p["end"] >= s["start"] - scope))
                          | ((p["start"] >= s["end"]) & (p["start"] <= s["end"] + scope)))

    def reaches(s: Column):
        return lambda b: ((b["spans"][0]["start"] <= s["end"] + scope)
                          & (F.element_at(b["spans"], -1)["end"] >= s["start"] - scope)
                          & F.exists(b["spans"], completes(s)))

    return F.filter(_spans(weak), lambda s: F.exists(parts, reaches(s)))


def _spans(blocks: Column) -> Column:
    return F.flatten(F.transform(blocks, lambda b: b["spans"]))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = 200) -> DataFrame:
    """One row per input row: the id column, the text column and ``spans``.

    Spans (``start``, ``end`` exclusive, in code points, and ``kind``) are
    ordered by start, then kind as listed above. They may overlap. A null or
    empty text has none; repeated rows are scanned each for themselves.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).select(
        "id", "text", *[_match_blocks(F.coalesce("text", F.lit("")), kind, rank, *how).alias(f"s_{kind}")
                        for rank, (kind, how) in enumerate(BASE_KINDS.items())])
    linked = {}
    for rank, (kind, (pattern, partners)) in enumerate(LINKED_KINDS.items(), len(BASE_KINDS)):
        parts = F.concat(*[F.col(f"s_{p}") for p in partners])
        weak = _match_blocks(F.coalesce("text", F.lit("")), kind, rank, pattern)
        linked[f"s_{kind}"] = F.when(F.size(parts) > 0, _beside(weak, parts, scope)).otherwise(F.array().cast(_SPANS))
    rows = rows.withColumns(linked)
    spans = F.array_sort(F.concat(*[_spans(F.col(f"s_{kind}")) for kind in BASE_KINDS], *[F.col(f"s_{kind}") for kind in LINKED_KINDS]))
    return rows.select(F.col("id").alias(id_col), F.col("text").alias(text_col), F.transform(
        spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))).alias("spans"))


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with every stretch that spans cover replaced by a mark; spans are ordered by start."""
    def add_block(done: Column, block: Column) -> Column:
        at = F.element_at(done, -1)["at"]
        end = F.greatest(at, F.array_max(F.transform(block, lambda s: s["end"])))

        def replace(part: Column) -> Column:
            def step(new: Column, s: Column) -> Column:
                start, stop = s["start"] - at, s["end"] - at
                kept = F.concat(new["out"], F.substring(part, new["at"] + 1, start - new["at"]), F.lit(mark))
                return F.struct(F.greatest(new["at"], stop).alias("at"), F.when(start >= new["at"], kept).otherwise(new["out"]).alias("out"))

            return F.aggregate(block, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step, lambda new: new["out"])

        out = _let(F.substring(text, at + 1, end - at), replace)
        return F.concat(done, F.array(F.struct(end.alias("at"), out.alias("out"))))

    def join(blocks: Column) -> Column:
        rest = F.substring(text, F.element_at(blocks, -1)["at"] + 1, F.length(text))
        return F.concat(F.array_join(F.transform(blocks, lambda b: b["out"]), ""), rest)

    start = F.array(F.struct(F.lit(0).alias("at"), F.lit("").alias("out")))
    return F.when(F.size(spans) > 0, F.aggregate(_cut(spans), start, add_block, join)).otherwise(text)
