"""Removal of byte strings that earlier documents hold already.

A text's byte is removed if a string of 50 bytes that covers it also starts
in a document with a smaller id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from candela.llm.paths import PathRule, covered, with_repeated_spans
from candela.llm.rolling import BYTE_CODES
from candela.llm.words import byte_blocks

OUT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])


def byte_codes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return BYTE_CODES[data], starts


def _kept(window: int):
    def task(batches):
        for batch in batches:
            for row, end, data, starts in byte_blocks(batch.column(1)):
                gone = covered(batch.column(2).slice(row, end - row), starts, window)
                total = np.concatenate([[0], np.cumsum(gone)])
                opens = gone.copy()
                opens[1:] &= ~gone[:-1]
                edges = starts[1:-1][starts[1:-1] < len(gone)]
                opens[edges] = gone[edges]
                runs = np.concatenate([[0], np.cumsum(opens)])
                kept = data[~gone].tobytes()
                cuts = (starts - total[starts]).tolist()
                yield pa.record_batch(
                    [batch.column(0).slice(row, end - row), np.diff(starts), np.diff(total[starts]), np.diff(runs[starts]),
                     pa.array([kept[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary())],
                    schema=OUT,
                )

    return task


def drop_repeated_bytes(documents: DataFrame, window: int = 50, grams: tuple[int, ...] = (20, 35)) -> DataFrame:
    """Each document's UTF-8 bytes without those that earlier documents repeat.

    ``documents`` has doc_id and text. Returns doc_id, n_bytes, n_removed,
    n_spans (stretches removed) and kept (binary, as a cut can split a
    character). A null text is empty; texts shorter than ``window`` stay whole.
    Rows without doc_id are compared with nothing; rows that repeat a doc_id
    don't remove bytes from each other.
    """
    texts = with_repeated_spans(documents, PathRule(byte_codes, window, (*grams, window)), "byte-repeats")
    return texts.mapInArrow(_kept(window), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
