"""Passages that several documents share, found by compacting window paths.

Every window of W consecutive symbols (words or bytes) is an edge of a de
Bruijn graph; a document is a path over such edges. Storing each edge would
multiply the corpus, so paths are compacted at once: neighbouring windows
whose smallest hashed m-gram is the same one form a run. That choice depends on
content alone, so a passage found in two documents falls into the same runs
in both, except where it begins and ends.

Runs with the same m-gram meet through one shuffle. There

- a run whose whole text already stands in an earlier document is a repeat as
  a whole (a path without branches);
- where runs branch, the first document of each distinct run goes on to the
  next level, which cuts it into shorter runs by a longer m-gram. At the last
  level the m-gram is the window, so every window is decided.

Only texts that share an m-gram by chance, and the ends of repeated passages,
go beyond the first level. An m-gram's group has at most a row for each of its
appearances; window functions stream through a group and spill, so no group
has to fit in memory. Matches compare 128 bits of hashes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.llm.rolling import Stretches, sliding_min
from candela.llm.stored import stored
from candela.llm.tables import keyed_texts
from candela.llm.words import byte_blocks

#: From (bytes, text starts) to (codes, text starts counted in codes).
Symbols = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

RUNS = pa.schema([("doc_id", pa.int64()), ("start", pa.int32()), ("edges", pa.int32()), ("gram", pa.int64()), ("path", pa.int64())])


@dataclass(frozen=True)
class PathRule:
    """``window``: symbols that make a repeat; ``grams``: m at each level, the last one being the window."""

    symbols: Symbols
    window: int
    grams: tuple[int, ...]


def window_runs(codes: np.ndarray, starts: np.ndarray, window: int, gram: int, wanted: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Runs of all texts: text number, first window (in its text), windows, m-gram hash, hash of the run's text.

    ``wanted`` marks the windows to look at, by their start; all if not given.
    """
    hashes = Stretches(codes)
    lowest = sliding_min(hashes.every(gram), window - gram + 1)
    windows = np.maximum(0, np.diff(starts) - window + 1)
    inside = _depth(starts[:-1], starts[:-1] + windows, len(codes)) > 0
    if wanted is not None:
        inside &= wanted
    at = np.flatnonzero(inside)
    opens = np.ones(len(at), bool)
    if gram < window:
        opens[1:] = (lowest[at[1:]] != lowest[at[:-1]]) | (np.diff(at) > 1)
    heads = np.flatnonzero(opens)
    begin, edges = at[heads], np.diff(np.append(heads, len(at)))
    text = np.searchsorted(starts, begin, "right") - 1
    return text, begin - starts[text], edges, lowest[begin], hashes.of(begin, begin + edges + window - 1, salt=1)


def _depth(begin: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """How many of the stretches [begin, end) cover each of ``size`` places."""
    return np.cumsum(np.bincount(begin, minlength=size + 1) - np.bincount(end, minlength=size + 1))[:-1]


def covered(spans: pa.Array, starts: np.ndarray, width: int) -> np.ndarray:
    """Marks what the spans of each text cover if each of their windows is ``width`` symbols wide."""
    spans = pa.concat_arrays([spans])
    flat, counts = spans.flatten(), spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    begin = np.repeat(starts[:-1], counts) + flat.field("start").to_numpy(zero_copy_only=False)
    return _depth(begin, begin + flat.field("edges").to_numpy(zero_copy_only=False) + width - 1, int(starts[-1])) > 0


def _runs(rule: PathRule, gram: int):
    def task(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for row, end, data, starts in byte_blocks(batch.column(1)):
                codes, starts = rule.symbols(data, starts)
                wanted = covered(batch.column(2).slice(row, end - row), starts, 1) if batch.num_columns > 2 else None
                text, start, edges, low, path = window_runs(codes, starts, rule.window, gram, wanted)
                yield pa.record_batch(
                    [ids[row + text], start.astype(np.int32), edges.astype(np.int32), low.view(np.int64), path.view(np.int64)], schema=RUNS
                )

    return task


def _by_document(spans: DataFrame) -> DataFrame:
    """One row per document; a document has fewer spans than symbols."""
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "edges")).alias("spans"))


def with_repeated_spans(documents: DataFrame, rule: PathRule, name: str) -> DataFrame:
    """Finds the windows of each document that also stand in one with a smaller id.

    ``documents`` has doc_id and text. Returns doc_id, text and ``spans``, an
    array of (start, edges) counted in symbols, or null; span (s, e) covers
    symbols s to s + e + window - 2. Rows without doc_id have no spans.
    """
    every = keyed_texts(documents)
    texts = every.filter("doc_id is not null")
    by_gram, by_path = Window.partitionBy("gram"), Window.partitionBy("gram", "path")
    source, repeats = texts, None
    for gram in rule.grams:
        met = stored(
            source.mapInArrow(_runs(rule, gram), "doc_id long, start int, edges int, gram long, path long")
            .withColumn("path_doc", F.min("doc_id").over(by_path))
            .withColumns({
                "first_doc": F.min("doc_id").over(by_gram),
                "last_doc": F.max("doc_id").over(by_gram),
                "branches": F.min("path").over(by_gram) != F.max("path").over(by_gram),
            })
            .filter("first_doc < last_doc and (branches or doc_id > path_doc)")
            .select("doc_id", "start", "edges", (F.col("doc_id") > F.col("path_doc")).alias("whole")),
            f"{name}-runs",
        )
        whole = met.filter("whole").select("doc_id", "start", "edges")
        repeats = whole if repeats is None else repeats.unionByName(whole)
        source = texts.join(_by_document(met.filter("not whole")), "doc_id").select("doc_id", "text", "spans")
    found = texts.join(_by_document(repeats), "doc_id", "left").select("doc_id", "text", "spans")
    return found.unionByName(every.filter("doc_id is null"), allowMissingColumns=True)
