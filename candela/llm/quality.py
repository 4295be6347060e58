"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its potential is linear in features of the line
and of the lines before and after it, and neighbouring labels influence each
other through a 2 x 2 transition table. Forward-backward gives each line's
probability of being good; a document's score is their mean, weighted by line
length.

Training takes a bounded sample of labelled documents whose lines inherit the
document's label. Scoring is a vectorised column function over whole texts
and needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

UPPER = bytes(range(65, 91))
LOWER = bytes(range(97, 123))
DIGITS = b"0123456789"
STOPS = b".,;:'\"-()"
SYMBOLS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and c not in STOPS)

FEATURES = 11


def line_features(line: bytes) -> tuple[float, ...]:
    n = len(line) or 1
    words = line.split()
    count = len(words) or 1

    def share(chars: bytes) -> float:
        return (len(line) - len(line.translate(None, chars))) / n

    return (
        np.log1p(len(words)),
        share(UPPER),
        share(LOWER),
        share(DIGITS),
        share(STOPS),
        min(1.0, 4 * share(SYMBOLS)),
        min(2.0, len(line) / count / 10),
        len(set(words)) / count,
        sum(map(eq, words, words[1:])) / count,
        float(line.rstrip()[-1:] in (b".", b"!", b"?")),
        float(not words),
    )


def document_features(texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines (with both neighbours'), lines per text, line lengths.

    A null or empty text is one empty line.
    """
    lines = [(text or "").encode().split(b"\n") for text in texts]
    counts = np.array([len(x) for x in lines], np.int64)
    own = np.array([line_features(line) for text in lines for line in text], np.float32).reshape(-1, FEATURES)
    first = np.zeros(len(own), bool)
    first[np.cumsum(counts) - counts] = True
    last = np.roll(first, -1)
    before, after = np.roll(own, 1, 0), np.roll(own, -1, 0)
    before[first] = 0
    after[last] = 0
    ones = np.ones((len(own), 1), np.float32)
    x = np.hstack([own, before, after, first[:, None], last[:, None], ones]).astype(np.float32)
    return x, counts, np.array([max(1, len(line)) for text in lines for line in text], float)


@dataclass(frozen=True)
class LineField:
    """``weights`` are log-odds of good against bad per feature; ``transition``
    holds the log potentials of label pairs."""

    weights: np.ndarray
    transition: np.ndarray


def _chains(x: np.ndarray, counts: np.ndarray, model: LineField):
    """Forward and backward messages of all chains at once, one step per line number."""
    odds = np.clip(x @ model.weights, -30, 30)
    emit = np.stack([1 / (1 + np.exp(odds)), 1 / (1 + np.exp(-odds))], 1)
    pair = np.exp(model.transition)
    order = np.argsort(-counts, kind="stable")
    starts, sizes = (np.cumsum(counts) - counts)[order], counts[order]
    longest = int(sizes[0]) if len(sizes) else 0
    alive = np.searchsorted(-sizes, -np.arange(longest + 1), "left")
    ahead, back = emit / emit.sum(1, keepdims=True), np.full_like(emit, 0.5)
    for t in range(1, longest):
        rows = starts[: alive[t]] + t
        step = (ahead[rows - 1] @ pair) * emit[rows]
        ahead[rows] = step / step.sum(1, keepdims=True)
    for t in range(longest - 2, -1, -1):
        rows = starts[: alive[t + 1]] + t
        step = (back[rows + 1] * emit[rows + 1]) @ pair.T
        back[rows] = step / step.sum(1, keepdims=True)
    return emit, pair, ahead, back


def line_marginals(x: np.ndarray, counts: np.ndarray, model: LineField) -> np.ndarray:
    """Each line's probability of being good."""
    _, _, ahead, back = _chains(x, counts, model)
    both = ahead * back
    return both[:, 1] / both.sum(1)


def fit_field(x: np.ndarray, counts: np.ndarray, good: np.ndarray, rounds: int = 250, penalty: float = 1e-3) -> LineField:
    """Maximises the penalised conditional likelihood by Adam steps.

    ``good`` is one 0/1 label per text. Without rows of both labels the field
    says that label's share everywhere.
    """
    x = x.astype(float)
    y = np.repeat(good, counts)
    theta = np.zeros(x.shape[1] + 4)
    if len(good) == 0 or good.min() == good.max():
        share = (good.sum() + 0.5) / (len(good) + 1)
        theta[x.shape[1] - 1] = np.log(share / (1 - share))
        return LineField(theta[:-4], theta[-4:].reshape(2, 2))
    inner = np.ones(len(x), bool)
    inner[np.cumsum(counts) - 1] = False
    inner = np.flatnonzero(inner)
    seen = np.zeros((2, 2))
    np.add.at(seen, (y[inner], y[inner + 1]), 1)
    mean, spread = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, rounds + 1):
        model = LineField(theta[:-4], theta[-4:].reshape(2, 2))
        emit, pair, ahead, back = _chains(x, counts, model)
        both = ahead * back
        p = both[:, 1] / both.sum(1)
        joint = ahead[inner][:, :, None] * pair * (emit * back)[inner + 1][:, None, :]
        joint /= joint.sum((1, 2), keepdims=True)
        slope = np.concatenate([x.T @ (y - p), (seen - joint.sum(0)).ravel()]) / len(x) - penalty * theta
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        theta = theta + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return LineField(theta[:-4], theta[-4:].reshape(2, 2))


def document_scores(texts, model: LineField) -> np.ndarray:
    x, counts, lengths = document_features(texts)
    if not len(x):
        return np.zeros(0)
    starts = np.cumsum(counts) - counts
    good = np.add.reduceat(line_marginals(x, counts, model) * lengths, starts)
    return np.clip(good / np.add.reduceat(lengths, starts), 0, 1)


def train(documents: DataFrame, labels: DataFrame, sample: int = 4000, max_lines: int = 200) -> LineField:
    """Fits the field on at most ``sample`` labelled documents.

    ``documents`` has doc_id and text, ``labels`` doc_id and quality (rows
    with another value than 0 or 1 are ignored). The sample is the labelled
    ids with the smallest hashes, so reruns agree; texts of more than
    ``max_lines`` lines are left out of it, which bounds what reaches the
    driver. Their scores are computed from all their lines like any other.
    """
    chosen = (
        labels.select(F.col("doc_id").alias("_id"), F.col("quality").cast("int").alias("_good"))
        .filter("_good in (0, 1) and _id is not null")
        .orderBy(F.xxhash64("_id"), "_id", "_good").limit(sample)
    )
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))

    def features(batches):
        for batch in batches:
            for key, good, text in zip(batch["doc_id"], batch["_good"], batch["text"]):
                if (text or "").count("\n") < max_lines:
                    x, _, _ = document_features([text])
                    yield pd.DataFrame({"doc_id": [key], "good": [good], "x": [x.tobytes()]})

    got = sorted(
        rows.select("doc_id", "_good", "text").mapInPandas(features, "doc_id long, good int, x binary").collect(),
        key=lambda r: (r.doc_id, r.good, r.x),
    )
    width = 3 * FEATURES + 3
    tables = [np.frombuffer(r.x, np.float32).reshape(-1, width) for r in got]
    x = np.concatenate(tables) if tables else np.zeros((0, width), np.float32)
    return fit_field(x, np.array([len(t) for t in tables], np.int64), np.array([r.good for r in got], np.int64))


def quality_score(text: Column, model: LineField, chunk: int = 1 << 22) -> Column:
    """Probability that a text is good; a null or empty text is one empty line.

    Texts are taken in runs of about ``chunk`` characters, so memory follows
    the longest text.
    """

    @F.pandas_udf(T.DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        sizes = texts.str.len().fillna(0).to_numpy()
        runs = np.floor(np.cumsum(sizes) / chunk)
        cuts = np.flatnonzero(np.diff(runs, prepend=-1)) if len(runs) else []
        parts = [document_scores(texts.iloc[a:b], model) for a, b in zip(cuts, [*cuts[1:], len(texts)])]
        return pd.Series(np.concatenate(parts) if parts else np.zeros(0), index=texts.index)

    return score(text)
