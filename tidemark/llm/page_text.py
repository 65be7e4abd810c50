"""Main text of web pages by a linear-chain conditional random field over leaf blocks.

A page becomes a sequence of blocks: runs of text between tags that start or end
a paragraph, list item, heading and so on. Each block has features from its
ancestors' tags, classes and ids and from its text. The field labels every block
as main text or not, taking its neighbours into account; Viterbi decoding finds
the best labels of the whole page.
"""

from __future__ import annotations

import html
import random
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrow import slices

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<svg(?=[\s/])(?:"[^"]*"|'[^']*'|[^>"'])*(?<=/)>"""  # a self-closed drawing is empty
    r"""|<(script|style|template|noscript|iframe|svg|textarea|select|title)(?=[\s/>]|\Z).*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)(?:>|\Z)|<[!?][^>]*(?:>|\Z)""", re.S | re.I)
_ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NAME = re.compile(r"[a-z]+")
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong "
                    "sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BREAKS = frozenset("br hr".split())
_SIZE = 1 << 16


@dataclass
class Block:
    text: str
    context: frozenset[str]  # tags, classes and ids of all open elements
    last: str | None  # the innermost of them
    linked: float


@dataclass
class _Open:
    """An open element with the names of its own and of all around it; a set is shared where nothing is new."""

    tag: str
    names: frozenset[str]
    last: str | None


def leaf_blocks(page: str) -> list[Block]:
    """Blocks in page order, white space inside them joined to one space; blank ones are left out."""
    blocks: list[Block] = []
    open_tags = [_Open("", frozenset(), None)]
    opened: Counter[str] = Counter()
    pieces: list[str] = []
    linked = 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            blocks.append(Block(text, open_tags[-1].names, open_tags[-1].last, min(1.0, linked / len(text))))
        pieces.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        pieces.append(text)
        if opened["a"]:
            linked += len(text)

    def close(tag: str) -> None:
        while opened[tag]:
            last = open_tags.pop().tag
            opened[last] -= 1
            if last == tag:
                break

    at = 0
    for found in _MARKUP.finditer(page):
        if found.start() > at:
            add(page[at:found.start()])
        at = found.end()
        if not found[3]:
            continue
        tag = found[3].lower()
        if tag in _BREAKS:
            pieces.append(" ")
            continue
        if tag not in _INLINE:
            end_block()
        if found[2]:
            close(tag)
        elif tag not in _VOID:
            if tag in ("p", "li", "h1", "h2", "h3"):  # these end a paragraph left open
                close("p")
            words = [n for m in _ATTRIBUTE.finditer(found[4]) for n in _NAME.findall((m[1] or m[2] or m[3] or "").lower())]
            names = words if tag in _INLINE else [f"<{tag}>", *words]
            around = open_tags[-1]
            open_tags.append(_Open(tag, around.names if around.names.issuperset(names) else around.names.union(names),
                                   names[-1] if names else around.last))
            opened[tag] += 1
    if at < len(page):
        add(page[at:])
    end_block()
    return blocks


def features(blocks: list[Block]) -> list[np.ndarray]:
    """Numbers of the features that each block has."""
    out = []
    for i, b in enumerate(blocks):
        names = {f"in {c}" for c in b.context if c not in ("<html>", "<body>")}
        names |= {f"last {b.last}" if b.last else "bare", f"length {(len(b.text) >= 30) + (len(b.text) >= 200)}",
                  f"linked {int(3 * b.linked)}", f"end {b.text[-1] in '.!?:;'}", "first" if i == 0 else "later", "always"}
        if b.text[0] in "©®" or "©" in b.text[:40]:
            names.add("rights")
        out.append(np.array([zlib.crc32(n.encode()) % _SIZE for n in sorted(names)]))
    return out


class ChainField:
    """Two labels, feature weights for each and weights of label pairs."""

    def __init__(self) -> None:
        self.weights, self.moves = np.zeros((_SIZE, 2)), np.zeros((2, 2))

    def fit(self, pages: list[tuple[list[np.ndarray], list[int]]], rounds: int = 12, rate: float = 0.1) -> "ChainField":
        """Raise the likelihood of the labels page by page; the weights are averaged over the last half of all steps."""
        used = np.unique(np.concatenate([f for feats, _ in pages for f in feats]))
        total, total_moves, steps = np.zeros((len(used), 2)), np.zeros((2, 2)), 0
        for turn in range(rounds):
            for feats, labels in pages:
                if not feats:
                    continue
                single, pairs = self._marginals(np.array([self.weights[f].sum(axis=0) for f in feats]))
                gain = np.eye(2)[labels] - single
                np.add.at(self.weights, np.concatenate(feats), rate * np.repeat(gain, [len(f) for f in feats], axis=0))
                seen = np.zeros((2, 2))
                np.add.at(seen, (labels[:-1], labels[1:]), 1)
                self.moves += rate * (seen - pairs)
                if 2 * turn >= rounds:
                    self.weights[used] *= 1 - 1e-4
                    total, total_moves, steps = total + self.weights[used], total_moves + self.moves, steps + 1
        self.weights[used], self.moves = total / steps, total_moves / steps
        return self

    def _marginals(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = len(scores)
        ahead, back = scores.copy(), np.zeros((n, 2))
        for i in range(1, n):
            ahead[i] += np.logaddexp(*(ahead[i - 1][:, None] + self.moves))
        for i in range(n - 2, -1, -1):
            back[i] = np.logaddexp(*(self.moves + scores[i + 1] + back[i + 1]).T)
        total = np.logaddexp(*ahead[-1])
        pairs = sum((np.exp(ahead[i][:, None] + self.moves + scores[i + 1] + back[i + 1] - total) for i in range(n - 1)), np.zeros((2, 2)))
        return np.exp(ahead + back - total), pairs

    def decode(self, feats: list[np.ndarray]) -> list[int]:
        """The most likely labels of a whole page (Viterbi)."""
        (stay0, leave0), (leave1, stay1) = self.moves.tolist()
        zero = one = 0.0
        came = []
        for f in feats:
            s0, s1 = self.weights[f].sum(axis=0).tolist()
            from0, from1 = zero + stay0 >= one + leave1, zero + leave0 >= one + stay1
            came.append((0 if from0 else 1, 0 if from1 else 1))
            zero, one = s0 + max(zero + stay0, one + leave1), s1 + max(zero + leave0, one + stay1)
        labels = []
        at = int(one > zero)
        for step in reversed(came):
            labels.append(at)
            at = step[at]
        return labels[::-1]


def labelled_pages(count: int = 400, seed: int = 5) -> list[tuple[str, str]]:
    """Pages made up for training, each with its main text.

    They vary in how they mark the article and in which other parts they have
    (menus, notices, adverts, forms, comments and so on), in any order.
    """
    rnd = random.Random(seed)
    other = {"nav": ("nav", "div class=menu", "ul class=navigation", "div id=breadcrumb"), "header": ("header", "div class=header", "div id=masthead"),
             "aside": ("aside", "div class=sidebar", "div class=related", "section class=widget"),
             "notice": ("div class=cookie-notice", "div id=consent", "div class=banner role=alert", "div class=popup"),
             "ad": ("div class=ad", "div class=ads", "div class=advert", "div class=sponsored", "div class=promo"),
             "form": ("form", "div class=newsletter", "form class=search", "div class=subscribe"),
             "comments": ("section class=comments", "div id=comments", "div class=comment", "ol class=commentlist", "div class=replies"),
             "share": ("div class=share", "div class=social", "div class=author-bio", "div class=tags"),
             "footer": ("footer", "div class=footer", "div id=copyright")}
    main = ("article", "main", "div class=content", "div class=post", "div id=article-body", "section class=entry", "div class=story", "div")

    def words(n: int) -> str:
        return " ".join("".join(rnd.choice(("ka", "lo", "mi", "ter", "on", "sa")) for _ in range(rnd.randint(1, 3))) for _ in range(n))

    def wrap(tag: str, inner: str) -> str:
        return f"<{tag}>{inner}</{tag.split()[0]}>"

    def side(kind: str) -> str:
        tag = rnd.choice(other[kind])
        if kind == "nav" or rnd.random() < 0.2:
            return wrap(tag, wrap("ul", "".join(wrap("li", f"<a href='#'>{words(rnd.randint(1, 3))}</a>") for _ in range(rnd.randint(2, 6)))))
        inner = [words(int(2 ** rnd.uniform(0, 6))) + rnd.choice(("", ".")) for _ in range(rnd.randint(1, 4))]
        return wrap(tag, inner[0] if len(inner) == 1 else "".join(wrap("p", t) for t in inner))

    pages = []
    for _ in range(count):
        text, body = [], []
        for i in range(rnd.randint(1, 9)):
            if i and rnd.random() < 0.12:
                body.append(side(rnd.choice(("ad", "aside", "share", "form"))))
            text.append(words(int(2 ** rnd.uniform(0, 7.5))) + rnd.choice(("", ".")))
            body.append(wrap("h1" if i == 0 else rnd.choice(("p", "p", "p", "p", "h2", "li", "blockquote", "td", "pre")), text[-1]))
        before = [side(k) for k in ("header", "nav", "notice", "ad", "form") if rnd.random() < 0.5]
        after = [side(k) for k in ("share", "aside", "comments", "ad", "footer", "notice") if rnd.random() < 0.5]
        article = wrap(rnd.choice(main), "".join(body))
        if rnd.random() < 0.2:
            article = wrap("div class=container", article)
        pages.append((f"<html><body>{''.join(before)}{article}{''.join(after)}</body></html>", " ".join(text)))
    return pages


def train(pages: list[tuple[str, str]] | None = None) -> ChainField:
    """Fit the field on pages with known main text; a block counts as main if it comes next in that text."""
    examples = []
    for page, text in pages if pages is not None else labelled_pages():
        blocks, labels, at = leaf_blocks(page), [], 0
        for b in blocks:
            main = text.startswith(b.text, at)
            labels.append(int(main))
            at += main * (len(b.text) + 1)
        examples.append((features(blocks), labels))
    return ChainField().fit(examples)


def extract_text(pages: DataFrame, model: ChainField, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """One row per page: the columns of ``keep`` and ``text``, its main blocks joined by one space.

    A null or empty page, and one without main text, gives an empty text.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = []
            for page in batch.column("html").to_pylist():
                blocks = leaf_blocks(page or "")
                texts.append(" ".join(b.text for b, main in zip(blocks, shared.value.decode(features(blocks))) if main))
            yield pa.RecordBatch.from_arrays([batch.column("kept"), pa.array(texts, pa.string())], ["kept", "text"])

    narrow = pages.select(F.struct(*keep).alias("kept"), F.col(html_col).alias("html"))
    return narrow.mapInArrow(run, f"kept {narrow.schema['kept'].dataType.simpleString()}, text string").select("kept.*", "text")
