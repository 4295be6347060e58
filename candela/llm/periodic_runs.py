"""Stretches of text that repeat with a fixed period, and texts without the repeats.

A run of period q that is at least four periods long holds, for the power of two
B with B <= q < 2B, an aligned block of B words that occurs again q words later.
So at each scale B every aligned block is compared with the words that follow
it, at all distances from B to 2B - 1 at once: the summed squared differences of
word numbers are a convolution, computed exactly by a number-theoretic
transform, and are zero where the block occurs. Each such distance seeds a run,
which is then extended word by word in both directions.

A block can be left out if one of its words has no equal within 2B words. That
is so nearly everywhere in ordinary text, which costs little for that reason.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from candela.llm.tables import keyed_texts

#: A prime below 2^32 with roots of unity for every power of two up to 2^30, and a generator.
PRIME, GENERATOR = 3 * 2**30 + 1, 5

#: Shortest run in periods and in words.
PERIODS, WORDS = 4, 6

#: Numbers that a transform handles at a time, and bytes of text that a task numbers at a time.
CELLS, BYTES = 1 << 20, 1 << 21

RUNS = "array<struct<start: long, length: long, period: long>>"


@lru_cache(64)
def _powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first n / 2 powers of a root of unity of order ``n``."""
    root = pow(GENERATOR, (PRIME - 1) // n * (-1 if inverse else 1), PRIME)
    powers = np.ones(1, np.uint64)
    while 2 * len(powers) < n:
        powers = np.concatenate([powers, powers * np.uint64(pow(root, len(powers), PRIME)) % PRIME])
    return powers


def _transformed(rows: np.ndarray) -> np.ndarray:
    """Each row's transform, in bit-reversed order."""
    half = rows.shape[1] // 2
    a = rows
    while half:
        a = a.reshape(-1, 2, half)
        low, high = a[:, 0], a[:, 1]
        a = np.stack([(low + high) % PRIME, (low + PRIME - high) % PRIME * _powers(2 * half) % PRIME], 1)
        half //= 2
    return a.reshape(rows.shape)


def _restored(rows: np.ndarray) -> np.ndarray:
    """The rows whose transforms are given."""
    n, half = rows.shape[1], 1
    a = rows
    while half < n:
        a = a.reshape(-1, 2, half)
        low, high = a[:, 0], a[:, 1] * _powers(2 * half, inverse=True) % PRIME
        a = np.stack([(low + high) % PRIME, (low + PRIME - high) % PRIME], 1)
        half *= 2
    return a.reshape(rows.shape) * np.uint64(pow(n, -1, PRIME)) % PRIME


def occurrences(x: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the blocks of ``size`` numbers at ``starts`` occur again: (start, distance) for
    all distances from ``size`` to 2 ``size`` - 1.

    A sum is known modulo the prime, so a rare distance may be reported in
    error; none is missed. ``x`` has 3 ``size`` more numbers after the last start.
    """
    block = x[starts[:, None] + np.arange(size)].astype(np.uint64)
    window = x[starts[:, None] + size + np.arange(2 * size)].astype(np.uint64)
    mirrored = np.zeros_like(window)
    mirrored[:, -np.arange(size)] = block
    products = _restored(_transformed(mirrored) * _transformed(window) % PRIME)[:, :size]
    squares = np.cumsum(window * window % PRIME, axis=1)
    squares = squares[:, size - 1 : -1] - np.hstack([np.zeros((len(starts), 1), np.uint64), squares[:, : size - 1]])
    own = (block * block % PRIME).sum(1, keepdims=True)
    row, distance = np.nonzero((own + squares) % PRIME == 2 * products % PRIME)
    return starts[row], distance + size


def recurring_blocks(x: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each scale the starts of aligned blocks whose numbers all have an equal within twice the block's size."""
    order = np.argsort(x, kind="stable")
    gap = np.full(len(x), len(x))
    same = np.flatnonzero(x[order[1:]] == x[order[:-1]])
    gap[order[same]] = order[same + 1] - order[same]
    size = 1
    while PERIODS * size <= longest:
        yield size, np.flatnonzero(gap < 2 * size) * size
        gap = np.append(gap, [len(x)] * (len(gap) % 2)).reshape(-1, 2).max(1)
        size *= 2


class _Names:
    """Numbers for all stretches whose length is a power of two, equal where the stretches are."""

    def __init__(self, x: np.ndarray, longest: int):
        self.levels = [x]
        while 2 ** len(self.levels) <= longest:
            last, step = self.levels[-1], 2 ** (len(self.levels) - 1)
            pairs = last[:-step] * (int(last.max()) + 1) + last[step:]
            self.levels.append(np.unique(pairs, return_inverse=True)[1])

    def reach(self, i: np.ndarray, j: np.ndarray, direction: int) -> np.ndarray:
        """How far equality goes on from i and j > i, to the right (1), or to the left before them (-1)."""
        far = np.zeros_like(i)
        for level in reversed(range(len(self.levels))):
            names, step = self.levels[level], 2**level
            a, b = (i + far, j + far) if direction > 0 else (i - far - step, j - far - step)
            inside = (a >= 0) & (b < len(names))
            far += step * (inside & (names[np.where(inside, a, 0)] == names[np.where(inside, b, 0)]))
        return far


def runs(x: np.ndarray, longest: int) -> np.ndarray:
    """Rows (start, length, period) of all runs in ``x``, in order.

    A run has the least period of its stretch, is at least four periods and six
    numbers long, and can't be extended. ``longest`` is a bound on its length.
    """
    padded = np.append(x, np.full(longest + 4, x.max(initial=0) + 1))
    names, found = None, [np.zeros((0, 3), np.int64)]
    # The shortest known period at each place, and where its run ends.
    known, until = np.ones(len(x), np.int64), np.zeros(len(x), np.int64)
    for size, starts in recurring_blocks(x, longest):
        step = max(1, CELLS // (2 * size))
        for k in range(0, len(starts), step):
            at, period = occurrences(padded, starts[k : k + step], size)
            # Within a known run, multiples of its period lead to that run again.
            new = (period % known[at] > 0) | (at + period + size > until[at])
            at, period = at[new], period[new]
            if not len(at):
                continue
            names = names or _Names(x, longest)
            start = at - names.reach(at, at + period, -1)
            length = at + names.reach(at, at + period, 1) + period - start
            long = length >= np.maximum(WORDS, PERIODS * period)
            found.append(np.unique(np.stack([start, length, period], 1)[long], axis=0))
            for first, n, q in found[-1].tolist():
                own = slice(first, first + n)
                free = until[own] == 0
                known[own][free], until[own][free] = q, first + n
    rows = np.unique(np.concatenate(found), axis=0)
    # A stretch is found with multiples of its period too.
    return rows[np.append(True, (rows[1:, :2] != rows[:-1, :2]).any(1))[: len(rows)]]


def _blocks(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Cuts a list into stretches of about ``BYTES`` bytes; a longer text is one by itself."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if i > first and size + len(text) > BYTES:
            yield first, i
            first, size = i, 0
        size += len(text)
    if texts:
        yield first, len(texts)


def _runs_of_texts(words: list[list[bytes]]) -> list[np.ndarray]:
    """The runs of each text, given as its words."""
    sizes = np.array([len(own) for own in words])
    codes, distinct = pd.factorize(np.array([w for own in words for w in own] + [None], object)[:-1])
    # Each text is followed by a number of its own, which no run can cross.
    ends = np.cumsum(sizes + 1)
    x = np.empty(ends[-1], np.int64)
    is_word = np.ones(len(x), bool)
    is_word[ends - 1] = False
    x[is_word], x[~is_word] = codes, len(distinct) + np.arange(len(words))
    longest = int(sizes.max())
    # Most texts have no block to compare; the others go on without them.
    blocks = [starts for _, starts in recurring_blocks(x, longest)]
    some = np.unique(np.searchsorted(ends, np.concatenate([np.zeros(0, np.int64), *blocks]), "right"))
    found = [np.zeros((0, 3), np.int64)] * len(words)
    if len(some):
        begins = ends[some] - sizes[some] - 1
        part = np.concatenate([x[a:b] for a, b in zip(begins, ends[some])])
        moved = np.cumsum(sizes[some] + 1)
        rows = runs(part, int(sizes[some].max()))
        owner = np.searchsorted(moved, rows[:, 0], "right")
        rows[:, 0] -= (moved - sizes[some] - 1)[owner]
        for i, text in enumerate(some):
            found[text] = rows[owner == i]
    return found


def _without_repeats(words: list[bytes], found: np.ndarray) -> bytes:
    """The words outside runs and in their first periods."""
    if not len(found):
        return b" ".join(words)
    start, length, period = found.T
    change = np.bincount(start + period, minlength=len(words) + 1) - np.bincount(start + length, minlength=len(words) + 1)
    return b" ".join([w for w, depth in zip(words, np.cumsum(change)) if not depth])


def collapse_runs(documents: DataFrame) -> DataFrame:
    """Finds the periodic runs of every text and keeps one period of each.

    ``documents`` has doc_id and text. Returns doc_id, ``runs`` (start and length in
    words, and period; in order of start, then period) and ``text``: the kept words,
    joined by one space. A null or empty text has no runs and an empty text.
    Repeated rows each come back.
    """

    def task(batches):
        for batch in batches:
            texts = [(text.as_py() or "").encode() for text in batch["text"]]
            for first, end in _blocks(texts):
                words = [text.split() for text in texts[first:end]]  # bytes split at ASCII white space only
                found = _runs_of_texts(words)
                flat = np.concatenate(found)
                names = ["start", "length", "period"]
                offsets = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
                column = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(c) for c in flat.T.copy()], names))
                kept = pa.array([_without_repeats(*pair).decode() for pair in zip(words, found)], pa.string())
                yield pa.RecordBatch.from_arrays([batch["doc_id"][first:end], column, kept], ["doc_id", "runs", "text"])

    return keyed_texts(documents).mapInArrow(task, f"doc_id long, runs {RUNS}, text string")
