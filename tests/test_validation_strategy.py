import datetime as dt
import math
import random

import pytest

from candela.config import StrategyParams, ValidationParams
from candela.functions.scalar import log_ratio
from candela.operators import  strategy, validation
from candela.operators.windows import series_window

T0 = dt.datetime(2024, 1, 1)


def _series(spark, counts):
    rows = [(f"s{n}", T0 + dt.timedelta(hours=i)) for n in counts for i in range(n)]
    return spark.createDataFrame(rows, "venue string, bar_start timestamp_ntz").withColumn("pair", __import__(
        "pyspark.sql.functions", fromlist=["lit"]).lit("P"))


def test_eligibility_counts(spark):
    df = _series(spark, [100, 2899, 2900, 10000])
    got = {r.venue: (r.n_rows, r.n_splits, r.eligible)
           for r in validation.eligibility(df, ["venue", "pair"]).collect()}
    assert got == {"s100": (100, -1, False), "s2899": (2899, 4, False),
                   "s2900": (2900, 5, True), "s10000": (10000, 8, True)}


def test_fold_starts(spark):
    df = _series(spark, [2900, 100])
    folds = validation.fold_rows(df, ["venue", "pair"], "bar_start")
    starts = folds.filter("role = 'test'").groupBy("venue", "fold").agg({"row_index": "min", "*": "count"})
    got = sorted((r["fold"], r["min(row_index)"], r["count(1)"]) for r in starts.collect())
    assert got == [(1, 200, 540), (2, 740, 540), (3, 1280, 540), (4, 1820, 540), (5, 2360, 540)]
    train = {r.fold: r["count"] for r in folds.filter("role = 'train'").groupBy("fold").count().collect()}
    assert train == {1: 200, 2: 740, 3: 1280, 4: 1820, 5: 2360}


def _scored(spark, probas, labels, group="g"):
    rows = [(group, 1, "m", T0 + dt.timedelta(hours=i), p, y, int(p >= 0.5))
            for i, (p, y) in enumerate(zip(probas, labels))]
    return spark.createDataFrame(
        rows, "venue string, fold int, model string, bar_start timestamp_ntz, proba double, label int, pred int")


def _brute_auc(ps, ys):
    pos = [p for p, y in zip(ps, ys) if y == 1]
    neg = [p for p, y in zip(ps, ys) if y == 0]
    if not pos or not neg:
        return None
    s = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    return s / (len(pos) * len(neg))


SIGNALS = [-1, 1, 0, 1, -1, 0, 1]
GROWTH = [1.5, 1.1, 0.9, 1.2, 2.0, 0.5, 1.05]


def _signals(spark, signals, growth):
    rows = [("g", 1, "m", T0 + dt.timedelta(hours=i), s, None if g is None else math.log(g))
            for i, (s, g) in enumerate(zip(signals, growth))]
    return spark.createDataFrame(
        rows, "venue string, fold int, model string, bar_start timestamp_ntz, signal int, ret double")


KEYS = ["venue", "fold", "model"]


def test_equity_worked_example(spark):
    df = _signals(spark, SIGNALS, GROWTH)
    pos = strategy.with_positions(df, KEYS, "bar_start")
    eq = strategy.with_equity(pos, KEYS, "bar_start").orderBy("bar_start").collect()
    assert [r.position for r in eq] == [0, 1, 1, 1, 0, 0, 1]
    assert [r.trade for r in eq] == [0, 1, 0, 0, 1, 0, 1]
    want = [1000, 1098.9, 989.01, 1186.812, 1185.625188, 1185.625188, 1243.661541]
    assert [r.equity for r in eq] == pytest.approx(want, abs=1e-6)
    assert strategy.roi(pos, KEYS).first().roi == pytest.approx(0.243662, abs=1e-6)
    costs = strategy.trade_costs(strategy.with_equity(pos, KEYS, "bar_start"), KEYS, "bar_start").first()
    assert costs.trades == 3 and costs.time_long == 4
    assert costs.fees == pytest.approx(0.001 * (1000 + 1186.812 + 1185.625188), abs=1e-9)


def test_roi_null_guard_and_flat_end(spark):
    nulled = _signals(spark, SIGNALS, GROWTH[:-1] + [None])
    pos = strategy.with_positions(nulled, KEYS, "bar_start")
    assert strategy.roi(pos, KEYS).first().roi is None
    flat = _signals(spark, SIGNALS[:-1] + [0], GROWTH[:-1] + [None])
    pos = strategy.with_positions(flat, KEYS, "bar_start")
    assert strategy.roi(pos, KEYS).first().roi == pytest.approx(0.185625, abs=1e-6)


def test_equity_against_row_loop(spark):
    rng = random.Random(2)
    sig = [rng.choice([-1, 0, 1]) for _ in range(300)]
    gr = [math.exp(rng.gauss(0, 0.03)) for _ in sig]
    eq = strategy.with_equity(strategy.with_positions(_signals(spark, sig, gr), KEYS, "bar_start"),
                              KEYS, "bar_start").orderBy("bar_start").collect()
    equity, position = 1000.0, 0
    for s, g, r in zip(sig, gr, eq):
        if s == 1 and position == 0:
            equity *= 0.999
            position = 1
        elif s == -1 and position == 1:
            equity *= 0.999
            position = 0
        if position == 1:
            equity *= g
        assert r.equity == pytest.approx(equity, rel=1e-10)


def test_non_finite_ratio_is_null(spark):
    row = spark.createDataFrame([(1e300, 1e-300, 2.0)], "a double, b double, c double").select(
        log_ratio("a", "b").alias("over"), log_ratio("b", "a").alias("under"), log_ratio("c", "c").alias("one")).first()
    assert tuple(row) == (None, None, 0.0)
