"""Byte-level BPE encoding by backtracking, and decoding through an offset table.

A text is cut into pieces (word with its leading space, number, punctuation,
white space). In a piece, an Aho-Corasick automaton finds the longest token at
every position. The encoder takes the longest token that may follow the one
before it, and steps back when none fits. Two tokens may stand side by side
only if merging their joined bytes by rank gives exactly these two again; a
sequence whose neighbours all pass is the one that the merges themselves give,
so the result is exact and each position is left at most once per token length.
"""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrow import per_worker, slices

_SPACES = r"\t-\r \x85\xa0  -     　"
_CACHED_PIECES = 300_000


def _piece_patterns() -> tuple[frozenset, re.Pattern, re.Pattern]:
    """Numbers that ``\\d`` leaves out (fractions, Roman numerals), the pattern for texts without them, and for all."""
    other = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if unicodedata.category(c) in ("Nl", "No"))

    def pattern(letter: str, number: str) -> re.Pattern:
        return re.compile(rf"'(?:s|t|re|ve|m|ll|d)| ?{letter}+| ?{number}+| ?(?:[^{_SPACES}\w]|_)+"
                          rf"|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+")

    return frozenset(other), pattern(r"[^\W\d_]", r"\d"), pattern(rf"[^\W\d_{other}]", rf"[\d{other}]")


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


_LOOSE_SPACE = re.compile(r" (?:\s|\Z)")


class _SpacedWords(dict):
    """Ids of what follows a single space, with that space, for the texts of one codec."""

    def __init__(self, model: "PieceCodec"):
        super().__init__()
        self._model = model

    def __missing__(self, word: str) -> bytes:
        if len(self) > _CACHED_PIECES:
            self.clear()
        pieces = self._model.pieces(" " + word)
        # a word of one piece is kept here only
        found = self[word] = (self._model.encode_piece(pieces[0]) if len(pieces) == 1
                              else b"".join(map(self._model.__getitem__, pieces)))
        return found


class PieceCodec(dict):
    """Encoder for one byte-level BPE vocabulary file (JSON of the ``tokenizers`` library), piece by piece.

    As a mapping it holds the encoded ids of pieces seen so far, as
    little-endian 32-bit integers; it is emptied when it grows too large.
    Subclasses say how a piece is encoded.
    """

    def __init__(self, spec: dict):
        super().__init__()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        # longest first, as one special token may begin another
        names = sorted(self.special, key=len, reverse=True)
        self._special_split = re.compile("(" + "|".join(map(re.escape, names)) + ")") if names else None
        self._rare_numbers, self._plain, self._full = per_worker("bpe_pieces", _piece_patterns)
        self._words = _SpacedWords(self)

    def encode_piece(self, piece: str) -> bytes:
        raise NotImplementedError

    def __missing__(self, piece: str) -> bytes:
        if len(self) > _CACHED_PIECES:
            self.clear()
        found = self[piece] = self.encode_piece(piece)
        return found

    def pieces(self, text: str) -> list[str]:
        plain = text.isascii() or self._rare_numbers.isdisjoint(text)
        return (self._plain if plain else self._full).findall(text)

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian 32-bit integers; special tokens written in it get their ids."""
        if self._special_split is None or not any(map(text.__contains__, self.special)):
            return self._encode_plain(text)
        return b"".join(np.uint32(self.special[part]).tobytes() if part in self.special else self._encode_plain(part)
                        for part in self._special_split.split(text) if part)

    def _encode_plain(self, text: str) -> bytes:
        # a space between two other characters always begins a piece, so words can be looked up whole
        if _LOOSE_SPACE.search(text):
            return b"".join(map(self.__getitem__, self.pieces(text)))
        first, *rest = text.split(" ")
        return b"".join([*map(self.__getitem__, self.pieces(first)), *map(self._words.__getitem__, rest)])


def _tokens(spec: dict) -> dict[str, int]:
    """Ids of all tokens, written with one character per byte."""
    letters = _byte_letters()
    return {"".join(chr(letters[c]) for c in word): i for word, i in spec["model"]["vocab"].items()}


class BpeCodec(PieceCodec):
    """Encodes by backtracking over the longest matching tokens, and decodes."""

    def __init__(self, vocabulary: bytes):
        import ahocorasick

        spec = json.loads(vocabulary)
        super().__init__(spec)
        self.tokens = tokens = _tokens(spec)
        size = 1 + max([*tokens.values(), *self.special.values()])
        self._length = [0] * size
        self._shorter = [-1] * size
        self._finder = ahocorasick.Automaton()
        for word, i in tokens.items():
            self._length[i] = len(word)
            self._finder.add_word(word, i)
            for end in range(len(word) - 1, 0, -1):
                if (shorter := tokens.get(word[:end])) is not None:
                    self._shorter[i] = shorter
                    break
        self._finder.make_automaton()
        # a merge has the rank of its place in the list; single bytes have none
        self._parts: dict[int, tuple[int, int, int]] = {}
        self._merged: dict[tuple[int, int], int] = {}
        vocab = spec["model"]["vocab"]
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            a, b = vocab[left], vocab[right]
            self._merged.setdefault((a, b), rank)
            self._parts.setdefault(vocab[left + right], (rank, a, b))
        self._fits: dict[tuple[int, int], bool] = {}
        words = [b""] * size
        for word, i in tokens.items():
            words[i] = word.encode("latin-1")
        for word, i in self.special.items():
            words[i] = word.encode()
        self._offsets = np.concatenate([[0], np.cumsum([len(w) for w in words])]).astype(np.int64)
        self._blob = np.frombuffer(b"".join(words), np.uint8)

    def fits(self, left: int, right: int) -> bool:
        """Whether merging the joined bytes of two tokens gives back these two.

        Walks down both merge trees along the border, always undoing the later
        merge; the pair fails if a merge across the border would have come
        before the merge that hid it.
        """
        key = (left, right)
        known = self._fits.get(key)
        if known is None:
            if len(self._fits) > _CACHED_PIECES:
                self._fits.clear()
            known = self._fits[key] = self._stable(left, right)
        return known

    def _stable(self, left: int, right: int) -> bool:
        never = len(self._merged)
        # the merge that took away the present left or right neighbour of the border
        left_gone = right_gone = never
        while True:
            across = self._merged.get((left, right), never)
            # on equal rank the leftmost merge comes first: one inside the left token wins, one inside the right loses
            if across < left_gone and across <= right_gone and across < never:
                return False
            a, b = self._parts.get(left), self._parts.get(right)
            if a is None and b is None:
                return True
            if b is None or (a is not None and a[0] >= b[0]):
                left_gone, left = a[0], a[2]
            else:
                right_gone, right = b[0], b[1]

    def encode_piece(self, piece: str) -> bytes:
        return np.array(self._backtrack(piece.encode().decode("latin-1")), "<u4").tobytes()

    def _backtrack(self, word: str) -> list[int]:
        if word in self.tokens:
            return [self.tokens[word]]
        end, length, shorter = len(word), self._length, self._shorter
        longest = [-1] * end
        for last, token in self._finder.iter(word):
            longest[last + 1 - length[token]] = token  # longer ones end later
        dead = bytearray(end + 1)  # positions from which no sequence reaches the end
        out: list[int] = []
        at, token = 0, longest[0]
        while at < end:
            while token >= 0 and (dead[at + length[token]] or out and not self.fits(out[-1], token)):
                token = shorter[token]
            if token >= 0:
                out.append(token)
                at += length[token]
                token = longest[at] if at < end else -1
            else:
                dead[at] = 1
                last = out.pop()
                at -= length[last]
                token = shorter[last]
        return out

    def decode(self, ids: np.ndarray, text_at: np.ndarray) -> pa.Array:
        """Texts of many id sequences laid end to end; ``text_at`` says where each begins, and the end."""
        begin = self._offsets[ids]
        lengths = self._offsets[ids + 1] - begin
        ends = np.concatenate([[0], np.cumsum(lengths)])
        raw = self._blob[np.repeat(begin - ends[:-1], lengths) + np.arange(ends[-1])].tobytes()
        at = ends[text_at]
        return pa.array([raw[a:b].decode("utf-8", "replace") for a, b in zip(at[:-1], at[1:])], pa.string())


class LibraryCodec(PieceCodec):
    """The same ids from the ``tiktoken`` library, which takes whole texts: faster, and no pieces are kept."""

    _PATTERN = r" ?\p{L}+| ?\p{N}+|'(?:s|t|re|ve|m|ll|d)| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s"

    def __init__(self, vocabulary: bytes):
        import tiktoken

        spec = json.loads(vocabulary)
        super().__init__(spec)
        ranks = {word.encode("latin-1"): i for word, i in _tokens(spec).items()}
        self._library = tiktoken.Encoding("pieces", pat_str=self._PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode_piece(self, piece: str) -> bytes:
        return self._library.encode_to_numpy(piece, disallowed_special=()).astype("<u4").tobytes()

    def _encode_plain(self, text: str) -> bytes:
        try:
            return self.encode_piece(text)
        except ValueError:  # white space before a word is too long for the library's pattern, but not as a piece of its own
            return b"".join(map(self.encode_piece, self.pieces(text)))


class Vocabulary:
    """A vocabulary file and its codec, which each process builds for itself when it first needs it.

    Sent to the tasks as a broadcast, both leave a worker's memory when its next tasks don't use them.
    """

    def __init__(self, path: str, kind: type[PieceCodec] = BpeCodec):
        with open(path, "rb") as f:
            self._data = f.read()
        self._kind, self._codec = kind, None

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_codec": None}

    @property
    def codec(self) -> PieceCodec:
        if self._codec is None:
            self._codec = self._kind(self._data)
        return self._codec


def encode_column(model: BpeCodec, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts end to end and where each text begins; a null text counts as empty."""
    coded = [model.encode(t) if t else b"" for t in texts.to_pylist()]
    at = np.concatenate([[0], np.cumsum([len(c) // 4 for c in coded])]).astype(np.int64)
    return np.frombuffer(b"".join(coded), "<u4").astype(np.int64), at


def round_trip(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text and decode the ids again.

    Returns one row per input row: the id column, ``token_ids`` (array of int)
    and ``decoded`` (string). A null text counts as empty and gives no ids;
    repeated rows each give their own row; other columns are not read. The
    vocabulary file is read once, where the job starts, and sent to the tasks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(vocabulary_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value.codec
        for batch in slices(batches, "text"):
            ids, at = encode_column(model, batch.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), lists, model.decode(ids, at)],
                                             ["id", "token_ids", "decoded"])

    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = narrow.schema["id"].dataType.simpleString()
    out = narrow.mapInArrow(run, f"id {kind}, token_ids array<int>, decoded string")
    return out.withColumnRenamed("id", id_col)
