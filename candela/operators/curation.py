"""Curation of the raw candle feed.

The feed repeats the natural key (venue, pair, open_time): exact
redeliveries and restatements with corrected values and a later
``ingested_at``. Curation normalises the pair text, keeps each key's current
version, and splits off keys whose current version is invalid.

The current version is picked with one grouped aggregation on the key: the
maximum of a struct led by ``ingested_at`` and then the tie-break fields
(NULL sorts lowest). Partial aggregation before the shuffle collapses any
key with many copies on the map side, so a hot group of copies never lands
whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ("venue", "pair", "open_time")
PRICES = ("open", "high", "low", "close")
# Tie-break order among versions delivered at the same instant.
TIE_BREAK = ("close", "high", "low", "open", "volume", "trades")
VALUES = ("open", "high", "low", "close", "volume", "trades")

CURATED_COLUMNS = (
    "venue", "pair", "open_time", "open", "high", "low", "close", "volume",
    "trades", "ingested_at", "versions",
)
QUARANTINE_COLUMNS = (
    "venue", "pair", "open_time", "open", "high", "low", "close", "volume",
    "ingested_at", "reason",
)


def normalise_pair(pair: Column | str = "pair") -> Column:
    """Pair symbol trimmed of blanks and upper-cased."""
    c = F.col(pair) if isinstance(pair, str) else pair
    return F.upper(F.trim(c))


def normalised(candles: DataFrame) -> DataFrame:
    return candles.withColumn("pair", normalise_pair("pair"))


def current_versions(candles: DataFrame) -> DataFrame:
    """One row per key: its latest delivery and the number of deliveries.

    Input rows may come in any order; the result does not depend on it.
    """
    ordered = F.struct(
        F.col("ingested_at"), *[F.col(c) for c in TIE_BREAK]
    )
    return (
        normalised(candles)
        .groupBy(*KEY)
        .agg(F.max(ordered).alias("v"), F.count(F.lit(1)).alias("versions"))
        .select(
            *KEY,
            *[F.col(f"v.{c}").alias(c) for c in PRICES],
            F.col("v.volume").alias("volume"),
            F.col("v.trades").alias("trades"),
            F.col("v.ingested_at").alias("ingested_at"),
            "versions",
        )
    )


def invalid_reason() -> Column:
    """Why a version is invalid, the first rule that applies; NULL if valid."""
    nonpositive = F.lit(False)
    for c in PRICES:
        nonpositive = nonpositive | F.coalesce(F.col(c) <= 0, F.lit(False))
    return (
        F.when(nonpositive, F.lit("nonpositive_price"))
        .when(F.coalesce(F.col("high") < F.col("low"), F.lit(False)), F.lit("high_below_low"))
        .when(F.coalesce(F.col("volume") < 0, F.lit(False)), F.lit("negative_volume"))
    )


def classify(current: DataFrame) -> DataFrame:
    return current.withColumn("reason", invalid_reason())


def curated_candles(candles: DataFrame) -> DataFrame:
    """Valid current versions, one row per key, NULL cells kept."""
    return (
        classify(current_versions(candles))
        .filter(F.col("reason").isNull())
        .select(*CURATED_COLUMNS)
    )


def quarantined_candles(candles: DataFrame) -> DataFrame:
    """Keys whose current version is invalid, with the reason."""
    return (
        classify(current_versions(candles))
        .filter(F.col("reason").isNotNull())
        .select(*QUARANTINE_COLUMNS)
    )


def split_curated(candles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Curated and quarantined tables from one classification of versions."""
    classified = classify(current_versions(candles))
    good = classified.filter(F.col("reason").isNull()).select(*CURATED_COLUMNS)
    bad = classified.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    return good, bad


# Reference SQL of the curated candle table, over a view named ``candles``.
CURATED_CANDLES_SQL = """
normalised AS (
  SELECT venue, upper(trim(pair)) AS pair, open_time, open, high, low, close,
         volume, trades, ingested_at
  FROM candles
),
ranked AS (
  SELECT *,
         count(*) OVER (PARTITION BY venue, pair, open_time) AS versions,
         row_number() OVER (
           PARTITION BY venue, pair, open_time
           ORDER BY ingested_at DESC, close DESC NULLS LAST, high DESC NULLS LAST,
                    low DESC NULLS LAST, open DESC NULLS LAST,
                    volume DESC NULLS LAST, trades DESC NULLS LAST) AS rn
  FROM normalised
),
classified AS (
  SELECT venue, pair, open_time, open, high, low, close, volume, trades,
         ingested_at, versions,
         CASE
           WHEN coalesce(open <= 0, false) OR coalesce(high <= 0, false)
                OR coalesce(low <= 0, false) OR coalesce(close <= 0, false)
             THEN 'nonpositive_price'
           WHEN coalesce(high < low, false) THEN 'high_below_low'
           WHEN coalesce(volume < 0, false) THEN 'negative_volume'
         END AS reason
  FROM ranked WHERE rn = 1
),
curated AS (
  SELECT venue, pair, open_time, open, high, low, close, volume, trades,
         ingested_at, versions
  FROM classified WHERE reason IS NULL
)
"""

CANDLE_FEED_INGEST_SQL = (
    "WITH " + CURATED_CANDLES_SQL + "SELECT * FROM curated"
)

CANDLE_QUARANTINE_SQL = (
    "WITH " + CURATED_CANDLES_SQL
    + "SELECT venue, pair, open_time, open, high, low, close, volume, ingested_at, reason "
    "FROM classified WHERE reason IS NOT NULL"
)
