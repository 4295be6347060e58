"""Streaming bars over landed files, with a stop and restart, equal the
batch bars of the on-time rows; late rows go only to the side output."""

import datetime as dt

from pyspark.sql import functions as F

from candela.operators import curation
from candela.operators.bars import four_hour_bars
from candela.sources.market import CANDLE_SCHEMA
from candela.streaming import candles as streams


def _feed(spark):
    """A made-up feed: two pairs over a day and a half, a redelivery, a
    restatement within a day, a lower-case pair and two late rows."""
    t0 = dt.datetime(2024, 5, 1)
    rows = []
    for pair in ("AAAUSDT", "BBBUSDT"):
        for h in range(36):
            t = t0 + dt.timedelta(hours=h)
            p = 5.0 + 0.1 * h
            rows.append(("x-1", pair, t, p, p + 0.2, p - 0.2, p + 0.1, 10.0, 2,
                         t + dt.timedelta(hours=1, seconds=20)))
    t = t0 + dt.timedelta(hours=5)
    rows.append(("x-1", "AAAUSDT", t, 5.5, 5.7, 5.3, 5.6, 10.0, 2,
                 t + dt.timedelta(hours=1, seconds=20)))                  # redelivery
    rows.append(("x-1", "aaausdt", t, 5.5, 5.9, 5.3, 5.8, 12.0, 3,
                 t + dt.timedelta(hours=9)))                              # restatement
    rows.append(("x-1", "BBBUSDT", t0 + dt.timedelta(hours=2), 9.0, 9.5, 8.5, 9.0, 1.0, 1,
                 t0 + dt.timedelta(hours=40)))                            # late restatement
    rows.append(("x-1", "BBBUSDT", t0 + dt.timedelta(hours=40), 9.0, 9.5, 8.5, 9.0, 1.0, 1,
                 t0 + dt.timedelta(hours=70)))                            # late new hour
    return spark.createDataFrame(rows, CANDLE_SCHEMA)


def test_bar_stream_restarts_and_matches_batch(spark, tmp_path):
    feed = _feed(spark)
    landing, table, ckpt = (str(tmp_path / d) for d in ("landing", "table", "ckpt"))
    cut = dt.datetime(2024, 5, 1, 18)
    feed.filter(F.col("ingested_at") < F.lit(cut)).write.mode("append").parquet(landing)
    streams.run_bar_stream(spark, landing, table, ckpt)          # first run, then stop
    feed.filter(F.col("ingested_at") >= F.lit(cut)).write.mode("append").parquet(landing)
    streams.run_bar_stream(spark, landing, table, ckpt)          # restart from checkpoint
    got = streams.bar_table(spark, table)
    late = F.col("ingested_at") > F.col("open_time") + F.expr("INTERVAL 25 HOURS")
    want = four_hour_bars(curation.curated_candles(feed.filter(~late)))
    key = ["venue", "pair", "bar_start"]
    assert [tuple(r) for r in got.select(*want.columns).orderBy(*key).collect()] == \
           [tuple(r) for r in want.orderBy(*key).collect()]
    assert streams.late_rows(spark, table).count() == 2


def test_latest_candle_stream_restarts_and_matches_batch(spark, tmp_path):
    feed = _feed(spark)
    landing, table, ckpt = (str(tmp_path / d) for d in ("landing", "table", "ckpt"))
    cut = dt.datetime(2024, 5, 1, 12)
    feed.filter(F.col("ingested_at") < F.lit(cut)).write.mode("append").parquet(landing)
    streams.run_latest_candles(spark, landing, table, ckpt)      # first run, then stop
    feed.filter(F.col("ingested_at") >= F.lit(cut)).write.mode("append").parquet(landing)
    streams.run_latest_candles(spark, landing, table, ckpt)      # restart from checkpoint
    streams.run_latest_candles(spark, landing, table, ckpt)      # nothing new: no change
    got = streams.curated_table(spark, table)
    want = curation.curated_candles(feed)
    key = ["venue", "pair", "open_time"]
    assert [tuple(r) for r in got.select(*want.columns).orderBy(*key).collect()] == \
           [tuple(r) for r in want.orderBy(*key).collect()]


def test_state_lies_on_disk_and_settings_are_kept(spark, tmp_path):
    landing, table, ckpt = (str(tmp_path / d) for d in ("landing", "table", "ckpt"))
    _feed(spark).write.parquet(landing)
    before = {key: spark.conf.get(key, None) for key in streams.STATE_ON_DISK}
    streams.run_latest_candles(spark, landing, table, ckpt)
    assert "RocksDBStateStoreProvider" in (tmp_path / "ckpt" / "offsets" / "0").read_text()
    assert {key: spark.conf.get(key, None) for key in streams.STATE_ON_DISK} == before
