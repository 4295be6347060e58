"""Data-quality reports over the raw feed, the curated table and listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.operators.curation import KEY, VALUES, normalise_pair
from candela.operators.windows import series_window

_HOUR_MICROS = 3_600_000_000


def micros_between(start: str, end: str):
    """Microseconds from ``start`` to ``end`` (wall-clock timestamps)."""
    return F.expr(f"timestampdiff(MICROSECOND, {start}, {end})")


def _versions(candles: DataFrame) -> DataFrame:
    """One row per (key, distinct values) with its deliveries; NULL cells
    group together, so NULL equals NULL."""
    return (
        candles.withColumn("pair", normalise_pair("pair"))
        .groupBy(*KEY, *VALUES)
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.min("ingested_at").alias("_first"),
            F.max("ingested_at").alias("_last"),
        )
    )


def restatements(candles: DataFrame) -> DataFrame:
    """Keys delivered in at least two versions, with their spread."""
    per_key = _versions(candles).groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("_rows").alias("deliveries"),
        F.min("_first").alias("first_ingested_at"),
        F.max("_last").alias("last_ingested_at"),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
    )
    return per_key.filter(F.col("versions") >= 2)


def late_delivery_stats(candles: DataFrame) -> DataFrame:
    """Per venue and open_time date: deliveries, late ones (more than an hour
    after the candle closed), exact repeats, restated keys and the largest
    delay in hours."""
    delay = micros_between("open_time", "ingested_at") - _HOUR_MICROS
    exact = candles.groupBy(*candles.columns).agg(F.count(F.lit(1)).alias("_c"))
    daily = (
        exact.withColumn("day", F.to_date("open_time"))
        .withColumn("_delay", delay)
        .groupBy("venue", "day")
        .agg(
            F.sum("_c").alias("rows"),
            F.sum(F.when(F.col("_delay") > _HOUR_MICROS, F.col("_c")).otherwise(0)).alias("late_rows"),
            (F.sum("_c") - F.count(F.lit(1))).alias("exact_repeats"),
            (F.max("_delay") / float(_HOUR_MICROS)).alias("max_delay_hours"),
        )
    )
    restated = (
        restatements(candles)
        .groupBy("venue", F.to_date("open_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("restated_keys"))
    )
    return (
        daily.join(restated, ["venue", "day"], "left")
        .select(
            "venue", "day",
            F.col("rows").cast("bigint"), F.col("late_rows").cast("bigint"),
            F.col("exact_repeats").cast("bigint"),
            F.coalesce("restated_keys", F.lit(0)).cast("bigint").alias("restated_keys"),
            "max_delay_hours",
        )
    )


def hourly_gaps(curated: DataFrame, keys=("venue", "pair"), time_col: str = "open_time") -> DataFrame:
    """Runs of missing hours between consecutive candles of each series."""
    w = series_window(list(keys), time_col)
    nxt = F.lead(time_col).over(w)
    out = curated.select(*keys, time_col).withColumn("_next", nxt)
    hours = micros_between(time_col, "_next") / _HOUR_MICROS
    out = out.withColumn("_hours", hours).filter(F.col("_hours") > 1)
    return out.select(
        *keys,
        (F.col(time_col) + F.expr("INTERVAL 1 HOUR")).alias("gap_start"),
        F.col("_next").alias("gap_end"),
        (F.ceil(F.col("_hours")) - 1).cast("bigint").alias("missing_hours"),
    )


def listing_coverage(curated: DataFrame, listings: DataFrame) -> DataFrame:
    """Feed pairs against the listing registry, per (venue, pair)."""
    reg = listings.select("venue", "pair", "listed_at", "delisted_at", "status").distinct()
    joined = curated.select("venue", "pair", "open_time").join(reg, ["venue", "pair"], "left")
    outside = (F.col("open_time") < F.col("listed_at")) | F.coalesce(
        F.col("open_time") >= F.col("delisted_at"), F.lit(False))
    feed = joined.groupBy("venue", "pair").agg(
        F.count(F.lit(1)).alias("candles"),
        F.min("open_time").alias("first_open"),
        F.max("open_time").alias("last_open"),
        F.sum(F.when(F.col("listed_at").isNotNull(), outside.cast("long"))).alias("outside_listing"),
    )
    both = feed.withColumn("_in_feed", F.lit(True)).join(
        reg.select("venue", "pair", "status").withColumn("_listed", F.lit(True)),
        ["venue", "pair"], "full_outer",
    )
    return both.select(
        "venue", "pair",
        F.coalesce("_in_feed", F.lit(False)).alias("in_feed"),
        F.coalesce("_listed", F.lit(False)).alias("in_listings"),
        F.coalesce("candles", F.lit(0)).cast("bigint").alias("candles"),
        "first_open", "last_open",
        F.when(F.col("_listed"), F.coalesce("outside_listing", F.lit(0))).cast("bigint")
        .alias("outside_listing"),
        "status",
    )
