"""Queries over the wide hourly export of one venue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.config import FEATURE_COLUMNS, ValidationParams
from candela.operators import bars as bar_ops
from candela.operators import reports, validation, wide
from candela.plans import pipeline as pl
from candela.plans.models import Classifiers, backtest, model_comparison, stored_dataset
from candela.plans.pipeline import series_frame
from candela.session import job_dir
from candela.sources.files import read_csv, write_table
from candela.sources.market import read_wide_export, table_path

LONG_COLUMNS = ("symbol", "datetime", "open", "high", "low", "close", "volume")


def wide_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_wide_export(spark, table_path(folder, "candles_wide"))


def wide_column_rename(spark: SparkSession, folder: str) -> DataFrame:
    """Long-form name of every column of the export, from its header."""
    cols = wide_table(spark, folder).columns
    rows = [(c.position, c.source, c.target, c.symbol, c.field) for c in wide.column_map(cols)]
    return spark.createDataFrame(
        rows, "position int, source string, target string, symbol string, field string")


def wide_export_null_profile(spark, folder):
    return wide.null_profile(wide_table(spark, folder))


def wide_duplicate_hours(spark, folder):
    return wide.duplicate_hours(wide_table(spark, folder)).select(
        "open_dt", "copies", "distinct_versions", "conflicting")


def long_candles(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(long table, quarantined rows) from a wide export; the header is
    validated first and a bad header fails before any data is read."""
    pairs = wide.validate_header(raw.columns)
    good, bad = wide.split_rows(raw)
    return wide.to_long(good, pairs), bad


def long_table(spark, folder) -> DataFrame:
    return long_candles(wide_table(spark, folder))[0]


def wide_export_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest job of the wide export: header check, quarantine of bad hours,
    reshape to one row per symbol and hour, and write."""
    long, bad = long_candles(wide_table(spark, folder))
    out = job_dir(spark, "wide_export_ingest")
    write_table(bad, f"{out}/quarantine")
    return write_table(long, f"{out}/long", cluster_by=["symbol"], sort_by=["symbol", "datetime"])


def read_wide_csv(spark: SparkSession, path: str, out: str) -> tuple[DataFrame, DataFrame]:
    """A wide export stored as headed CSV in the charting tool's layout
    (``OpenDt``, ``BTCUSDT-open``, ...), with columns in the canonical layout,
    and its broken rows with their text in ``record``. Both are stored at ``out``.

    Only the header row reaches the driver: it is checked and turned into an
    explicit schema (hour text, then doubles), so no type inference pass runs
    over the data.
    """
    header = spark.read.option("header", True).csv(path).columns
    names = wide.canonical_csv_names(header)
    schema = T.StructType(
        [T.StructField(header[0], T.StringType())]
        + [T.StructField(c, T.DoubleType()) for c in header[1:]]
    )
    renamed = dict(zip(header, names))
    rows, broken = read_csv(spark, path, schema, out)
    return rows.withColumnsRenamed(renamed), broken.withColumnsRenamed(renamed)


def wide_csv_ingest(spark: SparkSession, path: str) -> DataFrame:
    """Ingest job of a CSV wide export: the same header check, quarantine,
    reshape and write as the Parquet export, from a CSV file or folder. Rows that
    can't be read are quarantined with their text."""
    out = job_dir(spark, "wide_csv_ingest")
    rows, broken = read_wide_csv(spark, path, f"{out}/parsed")
    long, bad = long_candles(rows)
    write_table(broken, f"{out}/broken_rows")
    write_table(bad, f"{out}/quarantine")
    return write_table(long, f"{out}/long", cluster_by=["symbol"], sort_by=["symbol", "datetime"])


def first_rows_preview(spark, folder):
    """The first five rows of the long table by time, then symbol."""
    top = long_table(spark, folder).orderBy("datetime", "symbol").limit(5)
    w = Window.orderBy("datetime", "symbol")  # at most five rows
    return top.withColumn("row_number", F.row_number().over(w).cast("int")).select(
        "row_number", *LONG_COLUMNS)


def symbol_bars(long: DataFrame) -> DataFrame:
    return bar_ops.resample_ohlcv(long.repartition("symbol"), ["symbol"], "datetime", "datetime",
                                  "4 hours").select(*LONG_COLUMNS)


def wide_export_bars(spark, folder):
    """Bar job of the wide export: 4-hour bars per symbol, written."""
    out = job_dir(spark, "wide_export_bars")
    return write_table(symbol_bars(long_table(spark, folder)), f"{out}/bars",
                       sort_by=["symbol", "datetime"])


def wide_export_feature_matrix(spark, folder):
    """Feature job of the wide export: per-symbol windows, written."""
    feats = series_frame(symbol_bars(long_table(spark, folder)), keys=("symbol",),
                         order="datetime").select("symbol", "datetime", *FEATURE_COLUMNS)
    out = job_dir(spark, "wide_export_feature_matrix")
    return write_table(feats, f"{out}/features", sort_by=["symbol", "datetime"])


def symbol_report(spark: SparkSession, long: DataFrame, out: str,
                  folds: ValidationParams = ValidationParams(),
                  classifiers: Classifiers | None = None) -> DataFrame:
    """Metrics and ROI per symbol, fold and model from a long candle table.

    The symbols are validated like the pairs of one venue. The lists of used and
    skipped symbols, the ranked models, the predictions and the ROI table are
    written under ``out``.
    """
    series = symbol_bars(long).withColumnsRenamed({"symbol": "pair", "datetime": "bar_start"})
    labelled = stored_dataset(pl.dataset(series_frame(series.withColumn("venue", F.lit("export")))), out)
    write_table(reports.series_lists(validation.eligibility(labelled, pl.SERIES, folds), pl.SERIES), f"{out}/symbols")
    tables = backtest(labelled, out, folds, classifiers)
    fold_table = pl.folds(labelled, folds)
    spans = fold_table.filter("role = 'test'").groupBy(*pl.FOLD_KEYS).agg(
        F.min("bar_start").alias("test_start"), F.max("bar_start").alias("test_end"))
    return (
        model_comparison(fold_table, tables["predictions"]).join(spans, [*pl.FOLD_KEYS])
        .select(F.col("pair").alias("symbol"), "fold", "model", "test_start", "test_end",
                "accuracy", "auc", "roi", "buy_hold_roi", "rsi_roi")
    )


def wide_export_roi_report(spark: SparkSession, folder: str) -> DataFrame:
    """The whole path from the wide export to how well fitted models trade each symbol."""
    return symbol_report(spark, long_table(spark, folder), job_dir(spark, "wide_export_roi_report"))
