"""Removal of long word passages that the corpus holds already.

A passage repeats if a window of 20 words also starts earlier: in a document
with a smaller id, or before in the same one. Each word that such a window
covers is removed; the first appearance stays whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from candela.llm.paths import PathRule, covered, with_repeated_spans
from candela.llm.rolling import Stretches, word_hashes
from candela.llm.words import byte_blocks, word_bounds

OUT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())])


def word_codes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    begin, end, first = word_bounds(data, starts)
    return word_hashes(data, begin, end), first


def _later_in_text(codes: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """Windows, by their start, that start before in the same text too."""
    hashes = Stretches(codes).every(window, salt=2)
    again = np.zeros(len(codes), bool)
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[: len(hashes)]
    at = np.flatnonzero(np.arange(len(hashes)) + window <= starts[text + 1])
    order = at[np.lexsort((at, hashes[at], text[at]))]
    same = (hashes[order[1:]] == hashes[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
    again[order[1:][same]] = True
    return again


def _kept(window: int):
    def task(batches):
        for batch in batches:
            ids = batch.column(0)
            for row, end, data, byte_starts in byte_blocks(batch.column(1)):
                begin, close, starts = word_bounds(data, byte_starts)
                codes = word_hashes(data, begin, close)
                gone = covered(batch.column(2).slice(row, end - row), starts, window)
                again = np.flatnonzero(_later_in_text(codes, starts, window))
                depth = np.zeros(len(codes) + 1, np.int64)
                np.add.at(depth, again, 1)
                np.add.at(depth, again + window, -1)
                gone |= np.cumsum(depth)[:-1] > 0
                buffer = data.tobytes()
                texts, removed = [], []
                for a, b in zip(starts[:-1], starts[1:]):
                    keep = np.flatnonzero(~gone[a:b]) + a
                    texts.append(b" ".join([buffer[x:y] for x, y in zip(begin[keep].tolist(), close[keep].tolist())]).decode())
                    removed.append(b - a - len(keep))
                yield pa.record_batch([ids.slice(row, end - row), np.diff(starts), pa.array(removed, pa.int64()), pa.array(texts, pa.string())], schema=OUT)

    return task


def drop_repeated_passages(documents: DataFrame, window: int = 20, gram: int = 8) -> DataFrame:
    """Each document without the words that earlier passages repeat.

    ``documents`` has doc_id and text. Returns doc_id, n_words, n_removed and
    text (the kept words joined by one space). A null or empty text has no
    words; texts of fewer than ``window`` words keep them all. Rows without
    doc_id have no place in the order and compare with nothing but
    themselves. Rows that repeat a doc_id count as one place in the order, so
    they don't remove words from each other.
    """
    texts = with_repeated_spans(documents, PathRule(word_codes, window, (gram, window)), "passages")
    return texts.mapInArrow(_kept(window), "doc_id long, n_words long, n_removed long, text string")
