"""What counts as a word, for every operator on text.

A word is a longest run of characters other than ASCII white space (space
and the control characters 9 to 13). Spark expressions and the byte tables
used inside Arrow tasks agree on that rule.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: True for the bytes that separate words; no byte of a longer UTF-8
#: character is one of them.
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])

#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def lower_ascii(text: Column) -> Column:
    return F.translate(text, UPPER, UPPER.lower())


def byte_blocks(texts: pa.Array, limit: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cuts a string array into runs of whole texts of about ``limit`` bytes.

    Yields (first row, end row, bytes, starts): ``starts`` has one entry more
    than there are rows, relative to the yielded bytes. A null text is empty.
    A text longer than ``limit`` makes a run of its own, so memory follows
    the longest text and not the batch.
    """
    texts = pa.concat_arrays([texts.cast(pa.large_binary()).fill_null(b"")])
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, "right")) - 1)
        yield row, end, whole[ends[row] : ends[end]], ends[row : end + 1] - ends[row]
        row = end


def word_bounds(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and each text's first word (one entry more)."""
    solid = ~IS_SPACE[data]
    opens = solid.copy()
    opens[1:] &= ~solid[:-1]
    closes = solid.copy()
    closes[:-1] &= ~solid[1:]
    edges = starts[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    opens[edges] = solid[edges]
    closes[edges - 1] = solid[edges - 1]
    begins = np.flatnonzero(opens)
    return begins, np.flatnonzero(closes) + 1, np.searchsorted(begins, starts)
