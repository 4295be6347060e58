"""Stored candle and bar tables kept up to date by change sets.

A candle set holds, for each key that a batch brings, the batch's current
version and its number of deliveries. The curation rule that picks a current
version among deliveries also picks it among versions, so reading the table
applies it once more. A bar set holds every bucket that a batch touched, with
``complete`` false where the bucket has no bar; a later set replaces it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.operators import curation
from candela.operators.bars import BAR_COLUMNS, bucket_start, four_hour_bars
from candela.sources import store

SERIES_KEY = ["venue", "pair"]
CANDLE_KEY = ["venue", "pair", "open_time"]
BAR_KEY = ["venue", "pair", "bar_start"]

VERSION_SCHEMA = T.StructType([
    T.StructField("venue", T.StringType()), T.StructField("pair", T.StringType()),
    T.StructField("open_time", T.TimestampNTZType()),
    *[T.StructField(c, T.DoubleType()) for c in ("open", "high", "low", "close", "volume")],
    T.StructField("trades", T.LongType()), T.StructField("ingested_at", T.TimestampNTZType()),
    T.StructField("versions", T.LongType()),
])
BAR_SCHEMA = T.StructType([
    T.StructField("venue", T.StringType()), T.StructField("pair", T.StringType()),
    T.StructField("bar_start", T.TimestampNTZType()),
    *[T.StructField(c, T.DoubleType()) for c in ("open", "high", "low", "close", "volume")],
    T.StructField("hours", T.LongType()), T.StructField("complete", T.BooleanType()),
])


def add_versions(versions: DataFrame, path: str, name: str) -> bool:
    """Adds the current versions that a batch brings; False if the batch is there already."""
    columns = [f.name for f in VERSION_SCHEMA.fields]
    return store.add(versions.select(*columns), path, name, sort_by=["open_time", *SERIES_KEY])


def stored_versions(spark: SparkSession, path: str) -> DataFrame:
    return store.read(spark, path, VERSION_SCHEMA)


def merged_versions(versions: DataFrame, deliveries: Callable[[str], Column] = F.sum) -> DataFrame:
    """Each key's current version over all batches, with the reason if it is invalid.

    ``deliveries`` combines the batches' counts: a sum where each batch counts
    its own deliveries, a maximum where it counts all so far.
    """
    ordered = F.struct("ingested_at", *curation.TIE_BREAK)
    found = versions.groupBy(*CANDLE_KEY).agg(F.max(ordered).alias("v"), deliveries("versions").alias("versions"))
    return curation.classify(found.select(*CANDLE_KEY, "v.*", "versions"))


def curated_view(merged: DataFrame) -> DataFrame:
    return merged.filter(F.col("reason").isNull()).select(*curation.CURATED_COLUMNS)


def quarantine_view(merged: DataFrame) -> DataFrame:
    return merged.filter(F.col("reason").isNotNull()).select(*curation.QUARANTINE_COLUMNS)


def add_bars(bars: DataFrame, path: str, name: str) -> bool:
    return store.add(bars.select(*[f.name for f in BAR_SCHEMA.fields]), path, name, sort_by=BAR_KEY)


def stored_bars(spark: SparkSession, path: str) -> DataFrame:
    """The newest bar of every bucket that has one."""
    return store.newest(store.read(spark, path, BAR_SCHEMA), BAR_KEY).filter("complete").select(*BAR_COLUMNS)


def touched_buckets(rows: DataFrame, width: str = "4 hours") -> DataFrame:
    """(venue, pair, bar_start) of every bucket holding one of ``rows``."""
    return rows.select(
        "venue", curation.normalise_pair("pair").alias("pair"),
        bucket_start("open_time", width).alias("bar_start"),
    ).distinct()


def rebuilt_bars(curated: DataFrame, buckets: DataFrame, width: str = "4 hours") -> DataFrame:
    """Bars of the given buckets from curated candles; a bucket without a
    complete bar gets a row with ``complete`` false."""
    inside = curated.withColumn("bar_start", bucket_start("open_time", width)) \
                    .join(buckets, BAR_KEY, "left_semi").drop("bar_start")
    bars = four_hour_bars(inside, width).withColumn("complete", F.lit(True))
    return (
        buckets.join(bars, BAR_KEY, "left")
        .withColumn("complete", F.coalesce("complete", F.lit(False)))
        .select(*[f.name for f in BAR_SCHEMA.fields])
    )
