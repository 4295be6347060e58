"""Readers of the raw market tables, with schema checks on read.

``candles`` is the raw hourly feed (one row per delivery), ``listings`` the
pair registry per venue and ``candles_wide`` a charting tool's wide export.
Readers select the columns they need, so the Parquet scan only reads those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CANDLE_SCHEMA = T.StructType(
    [
        T.StructField("venue", T.StringType()),
        T.StructField("pair", T.StringType()),
        T.StructField("open_time", T.TimestampNTZType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("trades", T.LongType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("venue", T.StringType()),
        T.StructField("pair", T.StringType()),
        T.StructField("base_asset", T.StringType()),
        T.StructField("quote_asset", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("listed_at", T.TimestampNTZType()),
        T.StructField("delisted_at", T.TimestampNTZType()),
        T.StructField("tick_size", T.DoubleType()),
    ]
)


class SchemaMismatch(ValueError):
    """A table lacks a required column or stores it with another type."""


def check_schema(df: DataFrame, expected: T.StructType, table: str) -> DataFrame:
    """Fail unless ``df`` has every expected column with the expected type.

    Returns the expected columns in the expected order; extra columns are
    dropped so that later scans stay pruned.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return df.select(*[f.name for f in expected.fields])


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_candles(spark: SparkSession, path: str) -> DataFrame:
    """The raw candle feed, schema-checked."""
    return check_schema(spark.read.parquet(path), CANDLE_SCHEMA, "candles")


def read_listings(spark: SparkSession, path: str) -> DataFrame:
    """The listing registry, schema-checked."""
    return check_schema(spark.read.parquet(path), LISTING_SCHEMA, "listings")


def read_wide_export(spark: SparkSession, path: str) -> DataFrame:
    """The wide export as stored; its header is checked by the ingest job."""
    return spark.read.parquet(path)
