"""Packing of tokenised documents into sequences of fixed size.

Documents become token ids with an end mark. Longer ones than a sequence are
cut into whole sequences and one shorter first piece. Which lengths share a
sequence is decided on the histogram of piece lengths alone, which has at most
as many entries as a sequence has tokens:

- The configuration program asks for the fewest sequences whose contents
  (configurations) use up all pieces. It is solved by multiplicative weights:
  each length has a price, a knapsack over the sequence finds the
  configuration worth most, it is used as often as the pieces left allow, and
  prices of lengths that lag behind grow by a factor.
- What whole uses leave over goes to the fullest sequence that it fits in,
  longest first (best fit). The plain best fit of all pieces is kept instead
  where it needs no more sequences.

Pieces then find their places by their rank among pieces of equal length.
"""

from __future__ import annotations

import base64
import re
import zlib
from array import array
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.byte_pairs import merged
from candela.llm.stored import stored
from candela.llm.tables import keyed_texts
from candela.operators.running import with_total_before

#: Contents of a sequence as ((length, times), ...), and how many sequences have them.
Pattern = tuple[tuple[tuple[int, int], ...], int]

#: How byte-level BPE cuts a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space next to a space, or a space at either end.
BESIDE_SPACE = re.compile(r"\s | \s|^ | $")

#: A long run of white space, which is one token piece but for the space before a word. The library's pattern matcher can't take it.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{1000,}(?=[^\S\x1c-\x1f]|\Z)")

#: Words whose ids a worker remembers, about 200 bytes each.
REMEMBERED = 1_000_000


class _Words(dict):
    """Ids of words, encoded when first asked for."""

    def __init__(self, encode):
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self[word] = array("I", self.encode(word)).tobytes()
        return ids


class Encoder:
    """Token ids of texts as native 32-bit numbers.

    ``ranks`` is a file of base64 tokens with their ids, ``special`` has the
    ids of strings that are tokens of their own. No token reaches across a
    single space between two other characters, so texts are cut before those
    and each word is encoded once. Texts with other white space beside a space
    are encoded whole.
    """

    def __init__(self, ranks: str, special: dict[str, int]):
        import tiktoken

        with open(ranks, "rb") as lines:
            known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.special, self.ranks = special, known
        self.bpe = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=known, special_tokens=special)
        self.words = _Words(self.bpe.encode_ordinary)

    def encode(self, text: str) -> bytes:
        if run := LONG_SPACE.search(text):
            ids = array("I", merged(run[0].encode(), self.ranks)).tobytes()
            return self.encode(text[: run.start()]) + ids + self.encode(text[run.end() :])
        if BESIDE_SPACE.search(text) or any(name in text for name in self.special):
            return array("I", self.bpe.encode(text, allowed_special="all")).tobytes()
        first, *rest = text.split(" ")
        return self.words[first] + b"".join(map(self.words.__getitem__, [" " + word for word in rest]))


def token_pieces(documents: DataFrame, ranks: str, special: dict[str, int], size: int, end_id: int = 0) -> DataFrame:
    """Pieces of at most ``size`` tokens: doc_id, piece, start, length, ids_crc32.

    ``ranks`` is the path of a byte-level BPE rank file that every executor can
    read. A null or empty text is its end mark alone.
    """
    mark = array("I", [end_id]).tobytes()

    def task(batches):
        encoder = Encoder(ranks, special)
        for batch in batches:
            rows = []
            for key, text in zip(batch["doc_id"], batch["text"]):
                ids = encoder.encode(text or "") + mark if text else mark
                total = len(ids) // 4
                cuts = [0, *range(total % size or size, total + 1, size)]
                rows += [(key, i, a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype({"doc_id": "Int64"})

    texts = keyed_texts(documents)
    return texts.mapInPandas(task, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(counts: dict[int, int], size: int) -> list[Pattern]:
    """Longest pieces first, each into the fullest sequence that has room; alike sequences are handled together."""
    room: dict[int, list[Pattern]] = defaultdict(list)
    for length in sorted(counts, reverse=True):
        left = counts[length]
        for free in range(length, size):
            if not left:
                break
            times = free // length
            while left and room[free]:
                pattern, n = room[free].pop()
                whole = min(n, left // times)
                if whole:
                    room[free - times * length].append((pattern + ((length, times),), whole))
                    left -= whole * times
                if n > whole and left:
                    room[free - left * length].append((pattern + ((length, left),), 1))
                    left, whole = 0, whole + 1
                if n > whole:
                    room[free].append((pattern, n - whole))
        times = size // length
        if left >= times:
            room[size - times * length].append((((length, times),), left // times))
        if left % times:
            room[size - left % times * length].append((((length, left % times),), 1))
    return [p for patterns in room.values() for p in patterns]


def dearest_content(lengths: np.ndarray, prices: np.ndarray, counts: np.ndarray, size: int) -> Counter:
    """The content of one sequence with the highest total price, by dynamic
    programming over its tokens; no length more often than there are pieces."""
    best, last = np.zeros(size + 1), np.full(size + 1, -1)
    for tokens in range(int(lengths[0]), size + 1):
        fits = np.searchsorted(lengths, tokens, "right")
        worth = best[tokens - lengths[:fits]] + prices[:fits]
        last[tokens] = pick = int(worth.argmax())
        best[tokens] = worth[pick]
    content: Counter = Counter()
    tokens = size
    while last[tokens] >= 0:
        pick = int(last[tokens])
        tokens -= int(lengths[pick])
        if content[pick] < counts[pick]:
            content[pick] += 1
    return content


def configurations(histogram: dict[int, int], size: int, rounds: int = 500, rate: float = 0.02) -> list[Pattern]:
    """Contents of sequences that hold all pieces of a length histogram."""
    lengths = np.array(sorted(histogram), np.int64)
    pieces = np.array([histogram[n] for n in lengths.tolist()], np.int64)
    left, prices = pieces.copy(), lengths / size
    chosen: list[Pattern] = []
    for _ in range(rounds):
        some = np.flatnonzero(left)
        if not len(some):
            break
        content = dearest_content(lengths[some], prices[some], left[some], size)
        uses = min(int(left[some[i]]) // n for i, n in content.items())
        for i, n in content.items():
            left[some[i]] -= n * uses
        chosen.append((tuple((int(lengths[some[i]]), n) for i, n in content.items()), uses))
        lag = left / pieces
        prices = lengths / size * np.exp(rate * (lag - lag.mean()))
    chosen += best_fit({int(n): int(c) for n, c in zip(lengths, left) if c}, size)
    return min(best_fit(histogram, size), chosen, key=lambda patterns: sum(n for _, n in patterns))


def places(patterns: list[Pattern]) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length the ranks at which a run of places begins, and each run's first sequence and offset."""
    runs: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    filled: Counter = Counter()
    sequence = 0
    for pattern, uses in patterns:
        offset = 0
        for length, times in pattern:
            for _ in range(times):
                runs[length].append((filled[length], sequence, offset))
                filled[length] += uses
                offset += length
        sequence += uses
    return {length: tuple(np.array(rows, np.int64).T) for length, rows in runs.items()}


def pack(documents: DataFrame, ranks: str, special: dict[str, int] | None = None, size: int = 2048) -> DataFrame:
    """Places every document's tokens in sequences of at most ``size``.

    ``documents`` has doc_id and text. Returns one row per piece: doc_id, piece,
    start (tokens of the document before it), length, ids_crc32 (of its ids as
    little-endian 32-bit numbers), sequence_id and offset. Repeated rows are
    packed as often as they occur.
    """
    pieces = stored(token_pieces(documents, ranks, special or {}, size), "pieces")
    # At most ``size`` rows.
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    table = places(configurations(histogram, size))
    ahead = dict(zip(sorted(histogram), np.cumsum([0, *[histogram[n] for n in sorted(histogram)]]).tolist()))
    ranked = with_total_before(pieces, [F.col(c) for c in ("length", "doc_id", "piece", "ids_crc32")], "place")

    def assign(batches):
        for batch in batches:
            batch["sequence_id"] = batch["offset"] = np.int64(0)
            for length, rows in batch.groupby("length"):
                first, sequence, offset = table[length]
                rank = rows["place"].to_numpy() - ahead[length]
                run = np.searchsorted(first, rank, "right") - 1
                batch.loc[rows.index, "sequence_id"] = sequence[run] + rank - first[run]
                batch.loc[rows.index, "offset"] = offset[run]
            yield batch.drop(columns="place")

    return ranked.mapInPandas(assign, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
