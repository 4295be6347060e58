"""Batch merge and resumable bar refresh equal a full rebuild, and replays
change nothing."""

import datetime as dt
import pathlib

import pytest
from pyspark.sql import functions as F

from candela.operators import curation, incremental
from candela.operators.bars import four_hour_bars
from candela.plans import streams
from candela.sources import store
from candela.sources.market import CANDLE_SCHEMA

CANDLE, BAR = ["venue", "pair", "open_time"], ["venue", "pair", "bar_start"]


def _feed(spark):
    """A made-up feed: two pairs over two days, with a redelivery, a later
    restatement, a lower-case pair, a late row and an invalid version."""
    t0 = dt.datetime(2024, 3, 1)
    rows = []
    for pair in ("AAAUSDT", "BBBUSDT"):
        for h in range(40):
            t = t0 + dt.timedelta(hours=h)
            p = 10.0 + h + (0.5 if pair == "BBBUSDT" else 0.0)
            rows.append(("x-1", pair, t, p, p + 1, p - 1, p + 0.5, 100.0, 5,
                         t + dt.timedelta(hours=1, seconds=30)))
    t = t0 + dt.timedelta(hours=3)
    rows.append(("x-1", "AAAUSDT", t, 13.0, 14.0, 12.0, 13.5, 100.0, 5,
                 t + dt.timedelta(hours=1, seconds=30)))                  # redelivery
    rows.append(("x-1", "aaausdt ", t, 13.0, 15.0, 12.0, 14.5, 120.0, 6,
                 t + dt.timedelta(days=1, hours=2)))                      # restatement
    t = t0 + dt.timedelta(hours=41)
    rows.append(("x-1", "BBBUSDT", t, 51.0, 52.0, 50.0, 51.5, 80.0, 4,
                 t + dt.timedelta(hours=30)))                             # late row
    t = t0 + dt.timedelta(hours=10)
    rows.append(("x-1", "BBBUSDT", t, 20.0, 19.0, 21.0, 20.0, 1.0, 1,
                 t + dt.timedelta(days=1, hours=5)))                      # high below low
    return spark.createDataFrame(rows, CANDLE_SCHEMA)


def _rows(df, order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def _halves(feed, cut):
    return feed.filter(F.col("ingested_at") < F.lit(cut)), feed.filter(F.col("ingested_at") >= F.lit(cut))


def _files(folder):
    return {path: path.stat().st_mtime_ns for path in pathlib.Path(folder).rglob("*.parquet")}


def test_batch_merge_equals_full_curation_and_replay_is_skipped(spark, tmp_path):
    feed = _feed(spark)
    first, later = _halves(feed, dt.datetime(2024, 3, 2, 12))
    base = str(tmp_path / "store")
    assert streams.merge_batch(first, base, "batch-0")
    before = _files(base)
    assert streams.merge_batch(later, base, "batch-1")
    assert not streams.merge_batch(later, base, "batch-1")
    assert before.items() <= _files(base).items()       # files of earlier batches stay as they are
    assert _rows(streams.merged_candles(spark, base), CANDLE) == _rows(curation.curated_candles(feed), CANDLE)


def test_bar_refresh_resumes_after_a_stop(spark, tmp_path):
    feed = _feed(spark)
    cut = dt.datetime(2024, 3, 2, 0)
    base = str(tmp_path / "bars")
    streams.build_bars(_halves(feed, cut)[0], base)
    before = _files(base)
    assert streams.refresh_bars(spark, feed, base, cut, max_chunks=1) == 1   # then a stop
    applied = streams.refresh_bars(spark, feed, base, cut)                   # resume
    assert applied >= 1
    assert streams.refresh_bars(spark, feed, base, cut) == 0                 # nothing left
    assert before.items() <= _files(base).items()
    _equals_full_bars(spark, base, feed)


def _equals_full_bars(spark, base, feed):
    got, want = incremental.stored_bars(spark, f"{base}/bars"), four_hour_bars(curation.curated_candles(feed))
    assert _rows(got.select(*want.columns), BAR) == _rows(want, BAR)


def test_stopped_batch_repeated_after_another_counts_no_delivery_twice(spark, tmp_path, monkeypatch):
    feed = _feed(spark)
    first, later = _halves(feed, dt.datetime(2024, 3, 2, 0))
    a, b = later.filter("pair = 'AAAUSDT'"), later.filter("pair <> 'AAAUSDT'").unionByName(first)
    base = str(tmp_path / "stopped")
    write = store.write_part

    def stop(rows, path, **layout):
        write(rows, path, **layout)
        for mark in pathlib.Path(path).glob("*/_SUCCESS"):
            mark.unlink()       # as if the run had ended before its write was complete
        raise KeyboardInterrupt

    with monkeypatch.context() as stopped:
        stopped.setattr(store, "write_part", stop)
        with pytest.raises(KeyboardInterrupt):
            streams.merge_batch(a, base, "a")
    assert streams.merge_batch(b, base, "b")
    assert streams.merge_batch(a, base, "a")
    merged = incremental.merged_versions(incremental.stored_versions(spark, f"{base}/versions"))
    assert merged.agg(F.sum("versions")).first()[0] == feed.count()
    assert _rows(streams.merged_candles(spark, base), CANDLE) == _rows(curation.curated_candles(feed), CANDLE)


def test_bar_refresh_twice_within_a_day_applies_later_deliveries(spark, tmp_path):
    feed = _feed(spark)
    cut, nine = dt.datetime(2024, 3, 2, 0), dt.datetime(2024, 3, 2, 9)
    base = str(tmp_path / "same-day")
    streams.build_bars(_halves(feed, cut)[0], base)
    assert streams.refresh_bars(spark, _halves(feed, nine)[0], base, cut) == 1
    assert streams.refresh_bars(spark, feed, base, cut) >= 1
    _equals_full_bars(spark, base, feed)


def test_bar_refresh_keeps_later_corrections_when_an_earlier_delivery_lands_late(spark, tmp_path):
    t0 = dt.datetime(2024, 3, 1)
    row = lambda close, day: ("x-1", "AAAUSDT", t0, close, 9.0, 1.0, close, 1.0, 1, dt.datetime(2024, 3, day, 8))
    on_time, correction, late = row(3.0, 1), row(5.0, 6), (*row(4.0, 5)[:2], t0 + dt.timedelta(hours=1), *row(4.0, 5)[3:])
    cut = dt.datetime(2024, 3, 2)
    base = str(tmp_path / "late")
    feed = lambda *rows: spark.createDataFrame(list(rows), CANDLE_SCHEMA)
    other = (*row(2.0, 5)[:1], "BBBUSDT", *row(2.0, 5)[2:-1], dt.datetime(2024, 3, 5, 20))
    streams.build_bars(feed(on_time), base)
    assert streams.refresh_bars(spark, feed(on_time, correction, other), base, cut) == 2
    whole = feed(on_time, correction, other, late)
    assert streams.refresh_bars(spark, whole, base, cut) == 1
    _equals_full_bars(spark, base, whole)
