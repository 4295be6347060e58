"""Hard negatives for contrastive training: vectors of another label that an anchor
finds almost as close as one of its own label.

Anchors meet all vectors block by block: a bounded part of them is sent to every
task, which scores its rows by matrix products and keeps only what can still be
chosen, a few rows for each anchor. What is kept is sorted by anchor and falling
score in the shuffle itself. One pass over the sorted rows then opens a window at
each positive and hands negatives to the open windows, so that no task ever holds
an anchor's rows.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.llm.stored import stored

SCHEMA = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
CANDIDATES = "anchor_id long, score long, vec_id long"

#: Components are counted in units of 1/256. Scores of vectors with up to 8192 components below this many units fit 64 bits.
UNITS, LARGEST = 256, 1 << 25

#: Scores that a task holds at a time.
CELLS = 1 << 22

#: Anchor, falling score, negatives after positives, and id, as bytes that sort in that order.
KEY, SIGN = ">QQBQ", 1 << 63


def scorable(vectors: DataFrame) -> DataFrame:
    """vec_id, label and ``units``, the components as whole numbers.

    Rows without id or label, without a vector, or with a component that is null,
    not finite or 131,072 or more in size are left out. Of rows with the same id,
    the one with the smallest label, then vector, stays.
    """
    x = F.col("embedding")
    sound = F.forall(x, lambda v: F.coalesce(F.abs(v.cast("double")) < LARGEST // UNITS, F.lit(False)))
    units = F.transform(x, lambda v: F.floor(v.cast("double") * UNITS).cast("long"))
    rows = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & x.isNotNull() & sound)
    one = rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(F.struct(F.col("label").cast("long").alias("label"), units.alias("units"))).alias("row"))
    return one.select("vec_id", "row.*")


def _by_length(rows: pa.Table | pa.RecordBatch) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and vectors in order of ids, for each length of vectors."""
    rows = rows.sort_by("vec_id")
    lengths = pc.list_value_length(rows["units"]).to_numpy()
    found = {}
    for n in np.unique(lengths).tolist():
        own = rows.filter(pa.array(lengths == n))
        units = pa.table({"units": own["units"]})["units"].combine_chunks().flatten().to_numpy()
        found[n] = own["vec_id"].to_numpy(), own["label"].to_numpy(), units.reshape(len(own["vec_id"]), n)
    return found


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole-numbered vectors, exact."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 1 << 53:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


def _first(group: np.ndarray, score: np.ndarray, key: np.ndarray, k: int) -> np.ndarray:
    """Which rows are among the first ``k`` of their group, by falling score, then key."""
    order = np.lexsort((key, -score, group))
    ranked = group[order]
    return order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < k]


def _best(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` best allowed scores of each row and of what ties with the last."""
    open_scores = np.where(allowed, scores, np.iinfo(np.int64).min)
    last = np.partition(open_scores, -k, axis=1)[:, -k] if k < scores.shape[1] else open_scores.min(1)
    return np.nonzero(allowed & (open_scores >= last[:, None]))


def _candidates(vectors: DataFrame, anchors: dict, k: int, windows: dict | None, share: tuple[int, int]) -> DataFrame:
    """Each task's best rows for each anchor: of the anchor's label, or of other labels for each window of positive scores."""
    sent = vectors.sparkSession.sparkContext.broadcast((anchors, windows))

    def blocks(batch) -> Iterator[tuple[np.ndarray, ...]]:
        anchors, windows = sent.value
        for n, (ids, labels, units) in _by_length(batch).items():
            if n not in anchors:
                continue
            own, own_labels, own_units = anchors[n]
            step = max(1, CELLS // len(ids))
            for i in range(0, len(own), step):
                part = slice(i, i + step)
                scores, same = _scores(own_units[part], units), own_labels[part, None] == labels
                if windows is None:
                    row, at = _best(scores, same & (own[part, None] != ids), k)
                    yield own[part][row], np.zeros(len(row), np.int64), scores[row, at], ids[at]
                    continue
                low, high = share
                for w, (known, limits) in enumerate(zip(*windows[n])):
                    positive, negative = limits[part, None], high * scores
                    row, at = _best(scores, ~same & known[part, None] & (low * positive <= negative) & (negative <= high * positive), k)
                    yield own[part][row], np.full(len(row), w), scores[row, at], ids[at]

    def task(batches):
        kept = [np.zeros(0, np.int64)] * 4
        for batch in batches:
            anchor, window, score, key = (np.concatenate(c) for c in zip(kept, *blocks(batch)))
            group = np.unique(np.stack([anchor, window], 1), axis=0, return_inverse=True)[1].ravel()
            some = _first(group, score, key, k)
            kept = [anchor[some], window[some], score[some], key[some]]
        rows = np.unique(np.stack([kept[0], kept[2], kept[3]], 1), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in rows.T.copy()], ["anchor_id", "score", "vec_id"])

    return vectors.mapInArrow(task, CANDIDATES)


def _windows(anchors: dict, positives: pa.Table, k: int) -> dict:
    """For each length of vectors, whether each anchor has a first, second, ... positive, and its score."""
    anchor, score = positives["anchor_id"].to_numpy(), positives["score"].to_numpy()
    order = np.lexsort((-score, anchor))
    anchor, score = anchor[order], score[order]
    windows = {}
    for n, (ids, *_) in anchors.items():
        at = np.searchsorted(anchor, ids) + np.arange(k)[:, None]
        inside = at < np.searchsorted(anchor, ids, "right")
        windows[n] = inside, np.where(inside, score[np.where(inside, at, 0)] if len(score) else 0, 0)
    return windows


def _in_order(candidates: DataFrame, k: int, share: tuple[int, int]) -> DataFrame:
    """The chosen negatives of every positive, in one pass over each anchor's rows by falling score."""
    low, high = share

    def key(row) -> tuple[bytes, None]:
        return struct.pack(KEY, row.anchor_id + SIGN, SIGN - 1 - row.score, row.negative, row.vec_id + SIGN), None

    def mined(rows):
        current, windows = None, []
        for packed, _ in rows:
            anchor, score, negative, other = struct.unpack(KEY, packed)
            score, other = SIGN - 1 - score, other - SIGN
            if anchor != current:
                current, windows = anchor, []
            if not negative:
                windows.append([other, score, 0])
                continue
            for window in windows:
                positive, reached, rank = window
                if rank < k and low * reached <= high * score:
                    window[2] += 1
                    yield anchor - SIGN, positive, rank + 1, other, reached, score

    spark = candidates.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = candidates.rdd.map(key).repartitionAndSortWithinPartitions(parts, lambda packed: zlib.crc32(packed[:8]))
    return spark.createDataFrame(placed.mapPartitions(mined), SCHEMA)


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5,
                   share: tuple[int, int] = (80, 100), at_once: int = 1 << 16) -> DataFrame:
    """Negatives for the positives of every anchor, best first.

    ``vectors`` has vec_id, embedding and label; ``anchor`` says which rows are
    anchors. A score is the inner product of two vectors in units of 1/256 for each
    component, rounded down. An anchor's positives are the ``positives`` rows of its
    label with the highest scores. A negative has another label and a score between
    ``share`` (a fraction) of the positive's and the positive's own. Ties go to the
    smaller id, and vectors of different lengths never meet. See ``scorable`` for
    rows that take no part.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score. About ``at_once`` anchors are sent to all tasks at a time.
    """
    rows = stored(scorable(vectors), "scorable")
    chosen = rows.filter(anchor)
    rounds = max(1, -(-chosen.count() // at_once))
    found = []
    for i in range(rounds):
        anchors = _by_length(chosen.filter(F.pmod(F.xxhash64("vec_id"), F.lit(rounds)) == i).toArrow())
        near = stored(_candidates(rows, anchors, positives, None, share), "positives")
        first = near.groupBy("anchor_id").agg(
            F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("score"), "vec_id"))), 1, positives).alias("first"))
        own = stored(first.select("anchor_id", F.inline("first")).withColumn("score", -F.col("score")), "positives")
        others = _candidates(rows, anchors, negatives, _windows(anchors, own.toArrow(), positives), share)
        found += [own.withColumn("negative", F.lit(0)), stored(others, "negatives").withColumn("negative", F.lit(1))]
    whole = found[0]
    for part in found[1:]:
        whole = whole.unionByName(part)
    return _in_order(whole, negatives, share)
