import datetime as dt

import pytest

from candela.operators import bars as bar_ops
from candela.operators import curation
from candela.plans import pipeline

T0 = dt.datetime(2024, 3, 1)


def test_resample_worked_example(spark):
    rows = [
        ("S", T0, None, 11.0, 9.0, 10.0, 1.0),
        ("S", T0 + dt.timedelta(hours=1), 10.0, 14.0, 10.0, 13.0, 2.0),
        ("S", T0 + dt.timedelta(hours=3), 13.0, 13.0, 8.0, None, None),
        ("S", T0 + dt.timedelta(hours=4), 12.0, 12.0, 12.0, 12.0, None),
        ("S", T0 + dt.timedelta(hours=8), None, None, None, None, 5.0),
    ]
    df = spark.createDataFrame(
        rows, "symbol string, datetime timestamp_ntz, open double, high double, low double, "
              "close double, volume double").repartition(3)
    got = bar_ops.resample_ohlcv(df, ["symbol"], "datetime", "datetime").orderBy("datetime").collect()
    assert [(r.datetime, r.open, r.high, r.low, r.close, r.volume) for r in got] == [
        (T0, 10.0, 14.0, 8.0, 13.0, 3.0),
        (T0 + dt.timedelta(hours=4), 12.0, 12.0, 12.0, 12.0, 0.0),
    ]


def test_buckets_align_to_midnight(spark):
    times = [dt.datetime(2024, 1, 1, h) for h in (3, 4, 23)] + [dt.datetime(2024, 1, 2, 0)]
    df = spark.createDataFrame([("S", t, 1.0, 1.0, 1.0, 1.0, 1.0) for t in times],
                               "symbol string, t timestamp_ntz, open double, high double, low double, "
                               "close double, volume double")
    got = [r.b for r in bar_ops.resample_ohlcv(df, ["symbol"], "t", "b").orderBy("b").collect()]
    assert got == [dt.datetime(2024, 1, 1, 0), dt.datetime(2024, 1, 1, 4),
                   dt.datetime(2024, 1, 1, 20), dt.datetime(2024, 1, 2, 0)]


SCHEMA = ("venue string, pair string, open_time timestamp_ntz, open double, high double, low double, "
          "close double, volume double, trades bigint, ingested_at timestamp_ntz")


def _candle(pair, hour, close, ing, **kw):
    base = dict(volume=1.0, trades=3)
    if close is not None:
        base.update(open=close, high=close + 1, low=close - 1)
    base.update(kw)
    return ("v1", pair, T0 + dt.timedelta(hours=hour), base["open"], base["high"], base["low"],
            close, base["volume"], base["trades"], T0 + dt.timedelta(hours=hour + 1, seconds=ing))


def test_current_version_rules(spark):
    rows = [
        _candle("ABCUSDT", 0, 10.0, 5),
        _candle("abcusdt ", 0, 11.0, 500),      # later restatement wins, pair normalised
        _candle("ABCUSDT", 0, 11.0, 500),       # exact repeat counts as a version
        _candle("ABCUSDT", 1, 5.0, 9),
        _candle("ABCUSDT", 1, 6.0, 9),          # same instant: greater close wins
        _candle("ABCUSDT", 1, None, 9, open=5.0, high=99.0, low=1.0),  # NULL close sorts lowest
        _candle("ABCUSDT", 2, 7.0, 1, high=5.0, low=6.0),   # high below low
        _candle("ABCUSDT", 3, 0.0, 1),          # close of exactly 0
        _candle("ABCUSDT", 4, 8.0, 1, volume=-1.0),
        _candle("ABCUSDT", 5, 9.0, 1, open=None, high=None, low=None, volume=None),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    good = {r.open_time.hour: r for r in curation.curated_candles(df).collect()}
    bad = {r.open_time.hour: r.reason for r in curation.quarantined_candles(df).collect()}
    assert good[0].close == 11.0 and good[0].versions == 3 and good[0].pair == "ABCUSDT"
    assert good[1].close == 6.0 and good[1].versions == 3
    assert good[5].open is None and good[5].close == 9.0
    assert bad == {2: "high_below_low", 3: "nonpositive_price", 4: "negative_volume"}
    # Row order does not matter.
    shuffled = df.orderBy("close").repartition(5)
    assert sorted(curation.curated_candles(shuffled).collect()) == sorted(curation.curated_candles(df).collect())


def test_partitions_by_series_follow_the_rows(spark):
    """Features are much wider than candles, so the candles' size must not decide how many share a task."""
    few = spark.createDataFrame([("v", "p", 1)], "venue string, pair string, n int")
    parts = [pipeline.by_series(few, pipeline.PARTITION_ROWS * n).rdd.getNumPartitions() for n in (1, 50, 500)]
    assert parts == [spark.sparkContext.defaultParallelism, 50, 500]
