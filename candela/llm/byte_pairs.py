"""Byte-level BPE: texts to token ids and back.

A text is cut by the vocabulary's split pattern, and each piece is merged by
itself. Merging always joins the adjacent pair of tokens with the lowest rank,
the leftmost among equals. Words are short, so a list of their pairs' ranks is
searched for each merge. Over the byte positions of a long piece, a segment tree
holds each live pair's rank and position, so its root is that pair. A merge changes
three leaves (the pair itself and its live neighbours), each in logarithmic time,
and pieces of a million bytes take seconds, not hours.

Most pieces recur, so each Python worker remembers the ids of short stretches of text
from task to task.
"""

from __future__ import annotations

import base64
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.llm.tables import keyed_texts

#: The split pattern for ASCII characters; others take the part of an ASCII one of their class.
SPLIT = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+", re.ASCII)

#: Classes of the split pattern, each with an ASCII character that stands for it.
CLASSES = {r"\p{L}": "x", r"\p{N}": "0", r"\s": "\t"}

#: A space that belongs to the white space before it: no token boundary need lie there.
INNER_SPACE = re.compile(r"\s (?:\s|$)")
#: Where a token certainly begins: at a space that begins white space or ends it.
BEFORE_SPACE = re.compile(r"(?<!\s)(?= )|(?= \S)")

#: How many stretches of text a worker remembers, twice over, and how long they may be; about 250 bytes each.
REMEMBERED, SHORT = 125_000, 64

#: Documents whose ids a task holds at a time before it passes them on.
TOGETHER = 500

NO_PAIR = 1 << 62


def merged(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece of text."""
    if piece in ranks:
        return [ranks[piece]]
    return merged_word(piece, ranks) if len(piece) <= SHORT else merged_long(piece, ranks)


def merged_word(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of a short piece; the time grows with the square of its length."""
    known = ranks.get
    cuts = list(range(len(piece) + 1))
    pairs = [known(piece[i : i + 2], NO_PAIR) for i in range(len(piece) - 1)]
    while pairs and (least := min(pairs)) != NO_PAIR:
        i = pairs.index(least)
        del pairs[i], cuts[i + 1]
        if i < len(pairs):
            pairs[i] = known(piece[cuts[i] : cuts[i + 2]], NO_PAIR)
        if i:
            pairs[i - 1] = known(piece[cuts[i - 1] : cuts[i + 1]], NO_PAIR)
    return [ranks[piece[a:b]] for a, b in zip(cuts, cuts[1:])]


def merged_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of a piece of any length of two bytes or more."""
    known = ranks.get
    n = len(piece)
    after, before = list(range(1, n + 2)), list(range(-1, n))
    # A live pair stands as rank * n + position, in the leaf of its first token.
    level = [NO_PAIR if rank is None else rank * n + i for i, rank in enumerate([known(piece[i : i + 2]) for i in range(n - 1)])]
    size = 1 << (n - 1).bit_length()
    level += [NO_PAIR] * (size - len(level))
    levels = [level]
    while len(level) > 1:
        level = list(map(min, level[::2], level[1::2]))
        levels.append(level)
    tree = [NO_PAIR]
    for level in reversed(levels):
        tree += level
    while tree[1] != NO_PAIR:
        i = tree[1] % n
        gone, first = after[i], before[i]
        end = after[i] = after[gone]
        before[end] = i
        rank = known(piece[i : after[end]]) if end < n else None
        changed = [(gone, NO_PAIR), (i, NO_PAIR if rank is None else rank * n + i)]
        if first >= 0:
            rank = known(piece[first:end])
            changed.append((first, NO_PAIR if rank is None else rank * n + first))
        for node, value in changed:
            node += size
            tree[node] = value
            while node > 1:
                other = tree[node ^ 1]
                if other < value:
                    value = other
                node >>= 1
                if tree[node] == value:
                    break
                tree[node] = value
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : after[i]]])
        i = after[i]
    return ids


class _Standins(dict):
    """For ``str.translate``: an ASCII character of the same class for each other character."""

    def __init__(self):
        import tiktoken

        # Unicode grows, and libraries follow at their own pace: the one whose ids are wanted says what a letter is.
        single = {bytes([b]): b for b in range(256)}
        self.classes = [(tiktoken.Encoding(name, pat_str=name, mergeable_ranks=single, special_tokens={}), c) for name, c in CLASSES.items()]
        super().__init__((b, b) for b in range(128))

    def __missing__(self, code: int) -> str:
        own = [c for encoding, c in self.classes if encoding.encode_ordinary(chr(code))]
        self[code] = own[0] if own else "!"
        return self[code]


class Encoder(dict):
    """Ids of stretches of text as little-endian 32-bit numbers, worked out when first asked for.

    Once it is full, stretches that have not been asked for since it was last full are forgotten."""

    def __init__(self, path: str):
        self.ranks, self.standins, self.older = read_ranks(path), _Standins(), {}

    def __missing__(self, text: str) -> bytes:
        ids = self.older.get(text)
        if ids is None:
            plain = text if text.isascii() else text.translate(self.standins)
            cuts = [m.end() for m in SPLIT.finditer(plain)]
            if len(cuts) > 1:
                ids = b"".join([self[text[a:b]] for a, b in zip([0, *cuts], cuts)])
            else:
                ids = np.array(merged(text.encode(), self.ranks) if text else [], "<u4").tobytes()
        if len(text) <= SHORT:
            if len(self) >= REMEMBERED:
                self.older.clear()
                self.older.update(self)
                self.clear()
            self[text] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if INNER_SPACE.search(text):
            parts = BEFORE_SPACE.split(text)
        else:
            first, *rest = text.split(" ")
            parts = [first, *[" " + word for word in rest]]
        return b"".join(map(self.__getitem__, parts))


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file's tokens with their ids: one base64 token and its id a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(1)
def _kept_encoder(path: str) -> Encoder:
    """The worker's encoder, which its next task finds again."""
    return Encoder(path)


def encoded(documents: DataFrame, ranks: str) -> DataFrame:
    """doc_id and ``ids``, the token ids of each whole text as little-endian 32-bit numbers.

    ``ranks`` is the path of a rank file that every executor can read. A null
    text has no ids, like an empty one; repeated rows each come back. Strings that
    are special tokens elsewhere are ordinary text.
    """

    def task(batches):
        encoder = _kept_encoder(ranks)
        for batch in batches:
            for first in range(0, batch.num_rows, TOGETHER):
                part = batch.slice(first, TOGETHER)
                ids = pa.array([encoder.encode(text.as_py() or "") for text in part["text"]], pa.binary())
                yield pa.RecordBatch.from_arrays([part["doc_id"], ids], ["doc_id", "ids"])

    return keyed_texts(documents).mapInArrow(task, "doc_id long, ids binary")


@lru_cache(1)
def _kept_tokens(path: str) -> list[bytes]:
    """The tokens in order of their ids, which the worker's next task finds again."""
    ranks = read_ranks(path)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


def decoded(ids: Column, ranks: str) -> Column:
    """The bytes that token ids stand for; null for null."""

    @F.arrow_udf("binary")
    def decode(batch: pa.Array) -> pa.Array:
        token = _kept_tokens(ranks).__getitem__
        return pa.array((b"".join(map(token, array("I", packed.as_py()))) if packed.is_valid else None for packed in batch), pa.binary())

    return decode(ids)
