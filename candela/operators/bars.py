"""Resampling of hourly candles into OHLCV bars.

Buckets are left-closed, named by their start and aligned to midnight: for
widths that divide a day, epoch-aligned tumbling windows on wall-clock
timestamps are exactly the midnight-aligned ones. The aggregation is a
plain grouped aggregate, so partial aggregation runs before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BAR_COLUMNS = (
    "venue", "pair", "bar_start", "open", "high", "low", "close", "volume", "hours",
)


def bucket_start(time_col: str, width: str) -> F.Column:
    """Start of the ``width`` bucket holding ``time_col``."""
    return F.window(F.col(time_col), width).start


def resample_ohlcv(
    candles: DataFrame,
    keys: Sequence[str],
    time_col: str,
    out_time: str,
    width: str = "4 hours",
    count_col: str | None = None,
) -> DataFrame:
    """One bar per (keys, bucket) holding at least one candle.

    open is the open of the earliest candle whose open is present, close the
    close of the latest candle whose close is present, high and low the
    extremes of present values, volume the sum of present volumes (0 if
    none). Bars missing any price are dropped; partial buckets stay and
    missing buckets are not filled. Keys must identify one candle per time.
    """
    t = F.col(time_col)
    aggs = [
        F.min_by("open", F.when(F.col("open").isNotNull(), t)).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", F.when(F.col("close").isNotNull(), t)).alias("close"),
        F.coalesce(F.sum("volume"), F.lit(0.0)).alias("volume"),
    ]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    bars = (
        candles.withColumn("_bucket", bucket_start(time_col, width))
        .groupBy(*keys, "_bucket")
        .agg(*aggs)
        .na.drop(subset=["open", "high", "low", "close"])
    )
    return bars.withColumnRenamed("_bucket", out_time)


def four_hour_bars(curated: DataFrame, width: str = "4 hours") -> DataFrame:
    """4-hour bars per (venue, pair) from curated candles, with the hour count."""
    return resample_ohlcv(
        curated, ("venue", "pair"), "open_time", "bar_start", width, count_col="hours"
    ).select(*BAR_COLUMNS)


def hourly_bars(curated: DataFrame) -> DataFrame:
    """Curated candles with all four prices used directly as one-hour bars."""
    return (
        curated.na.drop(subset=["open", "high", "low", "close"])
        .select(
            "venue", "pair", F.col("open_time").alias("bar_start"),
            "open", "high", "low", "close",
            F.coalesce(F.col("volume"), F.lit(0.0)).alias("volume"),
        )
    )


# Reference SQL of the 4-hour bar table; needs the ``curated`` CTE.
FOUR_HOUR_BARS_SQL = """
bucketed AS (
  SELECT *, date_trunc('day', open_time)
            + to_hours(CAST(floor(hour(open_time) / 4) * 4 AS BIGINT)) AS bar_start
  FROM curated
),
bars_raw AS (
  SELECT venue, pair, bar_start,
         arg_min(open, open_time) FILTER (WHERE open IS NOT NULL) AS o,
         max(high) AS h, min(low) AS l,
         arg_max(close, open_time) FILTER (WHERE close IS NOT NULL) AS c,
         coalesce(sum(volume), 0.0) AS v,
         count(*) AS hours
  FROM bucketed
  GROUP BY venue, pair, bar_start
),
bars AS (
  SELECT venue, pair, bar_start, o AS open, h AS high, l AS low, c AS close, v AS volume, hours
  FROM bars_raw WHERE o IS NOT NULL AND h IS NOT NULL AND l IS NOT NULL AND c IS NOT NULL
)
"""
