"""Named queries over a folder of stored tables.

Each query takes a SparkSession and the folder holding ``candles.parquet``,
``listings.parquet`` and ``candles_wide.parquet`` and returns a DataFrame.
Queries that stand for whole jobs also write their tables under the
session's shared folder (``spark.checkpoint.dir``) and return the table read
back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.config import FEATURE_COLUMNS, ONE_HOUR, ValidationParams
from candela.functions.scalar import signed_log1p
from candela.operators import bars as bar_ops
from candela.operators import curation, quality, scaling, strategy, validation
from candela.operators.features import ema_values
from candela.plans import pipeline as pl
from candela.session import job_dir
from candela.sources.files import write_table
from candela.sources.market import read_candles, read_listings, table_path

SERIES = list(pl.SERIES)
KEYS = [*SERIES, "bar_start"]
LOG_FEATURES = ("ema_ratio_84_168", "bb_bw_10", "bb_bw_20", "volatility_20",
                "net_volume_42", "vol_change_42", "vol_change_84")


# ---- sources and curation -------------------------------------------------

def candles(spark: SparkSession, folder: str) -> DataFrame:
    return read_candles(spark, table_path(folder, "candles"))


def curated(spark: SparkSession, folder: str) -> DataFrame:
    return curation.curated_candles(candles(spark, folder))


def candle_feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest job: schema-checked read, current version per key, quarantine
    of invalid versions, and the curated hourly table written clustered by
    series and sorted by time."""
    good, bad = curation.split_curated(candles(spark, folder))
    out = job_dir(spark, "candle_feed_ingest")
    write_table(bad, f"{out}/quarantine")
    return write_table(good, f"{out}/curated", cluster_by=SERIES, sort_by=["venue", "pair", "open_time"])


def candle_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return curation.quarantined_candles(candles(spark, folder))


def restatement_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.restatements(candles(spark, folder)).select(
        "venue", "pair", "open_time", "versions", "deliveries", "first_ingested_at",
        "last_ingested_at", "min_close", "max_close")


def late_delivery_stats(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_delivery_stats(candles(spark, folder))


def hourly_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.hourly_gaps(curated(spark, folder))


def listing_coverage_check(spark: SparkSession, folder: str) -> DataFrame:
    listings = read_listings(spark, table_path(folder, "listings"))
    return quality.listing_coverage(curated(spark, folder), listings)


# ---- bars and features ------------------------------------------------------

def bars(spark: SparkSession, folder: str) -> DataFrame:
    return pl.bars(curated(spark, folder), candles(spark, folder).count())


def resample_bars_4h(spark: SparkSession, folder: str) -> DataFrame:
    """Bar job: 4-hour bars written partitioned by pair (per-pair reads prune
    folders) and sorted by venue and time inside each file."""
    out = job_dir(spark, "resample_bars_4h")
    return write_table(bars(spark, folder), f"{out}/bars", partition_by=["pair"],
                       cluster_by=SERIES, sort_by=["venue", "bar_start"])


def frame(spark: SparkSession, folder: str) -> DataFrame:
    return pl.series_frame(bars(spark, folder))


def log_return(spark: SparkSession, folder: str) -> DataFrame:
    from candela.operators.indicators import with_log_return
    return with_log_return(bars(spark, folder), SERIES, "bar_start").select(
        *KEYS, "close", "log_return")


def forward_return(spark: SparkSession, folder: str) -> DataFrame:
    from candela.operators.indicators import with_forward_return
    return with_forward_return(bars(spark, folder), SERIES, "bar_start").select(
        *KEYS, "close", "forward_return")


def _features(spark, folder, columns) -> DataFrame:
    return frame(spark, folder).select(*KEYS, *columns)


def roc_features(spark, folder):
    return _features(spark, folder, ["roc_1", "roc_3", "roc_42"])


def ema_series(spark, folder):
    return ema_values(bars(spark, folder), SERIES, "bar_start", (12, 26, 84, 168)).select(
        *KEYS, "ema_12", "ema_26", "ema_84", "ema_168")


def ema_cross(spark, folder):
    return _features(spark, folder, ["ema_diff_84_168", "ema_ratio_84_168"])


def rsi_features(spark, folder):
    return _features(spark, folder, ["rsi_8", "rsi_14", "rsi_26",
                                     "rsi_8_lag2", "rsi_14_lag2", "rsi_26_lag2"])


def macd_histogram(spark, folder):
    return _features(spark, folder, ["macd_hist", "macd_hist_lag2"])


def cci_features(spark, folder):
    return _features(spark, folder, ["cci_10", "cci_20"])


def bollinger_features(spark, folder):
    return _features(spark, folder, ["bb_pctb_10", "bb_bw_10", "bb_pctb_20", "bb_bw_20"])


def stochastic_features(spark, folder):
    return _features(spark, folder, [f"stoch_{k}_{n}" for n in (8, 14)
                                     for k in ("fastk", "fastd", "slowd", "hist")])


def realized_volatility(spark, folder):
    return _features(spark, folder, ["volatility_20"])


def volume_features(spark, folder):
    return _features(spark, folder, ["net_volume_42", "vol_change_42", "vol_change_84"])


def feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Feature job: the 31 indicator columns per 4-hour bar, written."""
    out = job_dir(spark, "feature_matrix")
    return write_table(_features(spark, folder, FEATURE_COLUMNS), f"{out}/features",
                       sort_by=KEYS)


def hourly_feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    hourly = bar_ops.hourly_bars(pl.by_series(curated(spark, folder), candles(spark, folder).count()))
    return pl.series_frame(hourly, ONE_HOUR).select(*KEYS, *FEATURE_COLUMNS)


def signed_log1p_transform(spark, folder):
    f = frame(spark, folder)
    return f.select(*KEYS, *[signed_log1p(c).alias(c) for c in LOG_FEATURES])


def feature_group_catalog(spark, folder):
    """Scaling group of every numeric feature column, from the schema of the
    feature table."""
    feats = _features(spark, folder, FEATURE_COLUMNS)
    names = scaling.numeric_columns(feats, exclude=KEYS)
    rows = [(c, scaling.feature_group(c)) for c in names]
    return spark.createDataFrame(rows, "column_name string, group string")


# ---- labels and dataset -------------------------------------------------------

def direction_labels(spark, folder):
    return frame(spark, folder).select(*KEYS, "forward_return", "label_ternary", "label")


def labelled(spark: SparkSession, folder: str) -> DataFrame:
    return pl.dataset(frame(spark, folder))


def labelled_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Dataset job: features and binary labels, complete rows only, written."""
    out = job_dir(spark, "labelled_dataset")
    return write_table(labelled(spark, folder), f"{out}/dataset", sort_by=KEYS)


def _complete_row():
    """A row that enters the labelled dataset: binary label and all features."""
    cond = F.col("label").isNotNull()
    for c in FEATURE_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return cond


def label_balance_report(spark, folder):
    f = frame(spark, folder)
    counts = f.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("bars"),
        F.sum((F.col("label_ternary") == 1).cast("long")).alias("up"),
        F.sum((F.col("label_ternary") == -1).cast("long")).alias("down"),
        F.sum((F.col("label_ternary") == 0).cast("long")).alias("neutral"),
        F.sum(_complete_row().cast("long")).alias("kept"),
    )
    return counts.withColumn(
        "up_share", F.try_divide(F.col("up").cast("double"), (F.col("up") + F.col("down")).cast("double"))
    )


# ---- validation -----------------------------------------------------------------

def symbol_eligibility(spark, folder):
    return validation.eligibility(labelled(spark, folder), SERIES)


def fold_table(spark: SparkSession, folder: str,
               params: ValidationParams = ValidationParams()) -> DataFrame:
    return pl.folds(labelled(spark, folder), params)


def walk_forward_folds(spark, folder):
    return fold_table(spark, folder).select(*SERIES, "fold", "bar_start", "row_index", "role")


def next_kept_return(spark, folder):
    return validation.with_next_kept_return(labelled(spark, folder), SERIES, "bar_start").select(
        *KEYS, "close", "next_return")


def standard_scale_folds(spark, folder):
    f = fold_table(spark, folder)
    scaled = scaling.standard_scaled(f, pl.FOLD_KEYS, FEATURE_COLUMNS)
    return scaled.select(*SERIES, "fold", "bar_start", "role", *FEATURE_COLUMNS, "label")


def column_transform_scaling(spark, folder):
    f = fold_table(spark, folder)
    scaled = scaling.group_scaled(f, pl.FOLD_KEYS, FEATURE_COLUMNS)
    return scaled.select(*SERIES, "fold", "bar_start", "role", *FEATURE_COLUMNS, "label")


# ---- stand-in scores, metrics and strategies ------------------------------------

def scores(spark, folder) -> DataFrame:
    return pl.stand_in_scores(fold_table(spark, folder))


def predicted_signals(spark, folder):
    return scores(spark, folder).select(*pl.MODEL_KEYS, "bar_start", "label", "proba", "pred", "signal")


def rsi_signals(spark, folder):
    from candela.functions.scalar import rsi_signal
    return frame(spark, folder).select(*KEYS, "rsi_14", rsi_signal("rsi_14").alias("signal"))


def position_state(spark, folder):
    s = scores(spark, folder)
    return strategy.with_positions(s, pl.MODEL_KEYS, "bar_start").select(
        *pl.MODEL_KEYS, "bar_start", "signal", "position", "trade")


def equity_curve(spark, folder):
    return pl.equity(scores(spark, folder)).select(
        *pl.MODEL_KEYS, "bar_start", "position", "ret", "equity")


def strategy_roi(spark, folder):
    return pl.strategy_roi(scores(spark, folder)).select(*pl.MODEL_KEYS, "roi")


def trade_cost_summary(spark, folder):
    eq = pl.equity(scores(spark, folder))
    return strategy.trade_costs(eq, pl.MODEL_KEYS, "bar_start").select(
        *pl.MODEL_KEYS, "trades", "fees", "time_long")


def buy_hold_roi(spark, folder):
    return pl.buy_hold_roi(fold_table(spark, folder))


def rsi_strategy_roi(spark, folder):
    return pl.rsi_strategy_roi(fold_table(spark, folder))


def stored_test_rows(spark: SparkSession, folder: str,
                     params: ValidationParams = ValidationParams()) -> DataFrame:
    """Test rows of the fold table, written once under the job folder and read
    back. The ROI report reads them three times (scored models, buy-and-hold,
    the RSI rule); storing them runs curation, bars and the feature windows
    once instead of once per branch, and a lost executor recomputes from the
    stored rows. Test rows are bounded per series (folds x test size), so the
    table does not grow with the length of history."""
    test = fold_table(spark, folder, params).filter(F.col("role") == "test")
    out = job_dir(spark, "test_rows")
    return write_table(test, f"{out}/test_rows", cluster_by=SERIES,
                       sort_by=[*pl.FOLD_KEYS, "bar_start"])


def roi_report(spark, folder) -> DataFrame:
    f = stored_test_rows(spark, folder)
    return pl.roi_report(f, pl.stand_in_scores(f))


def strategy_roi_report(spark: SparkSession, folder: str) -> DataFrame:
    """All ROI rows of the stand-in run, written as the ROI result table."""
    out = job_dir(spark, "strategy_roi_report")
    return write_table(roi_report(spark, folder), f"{out}/roi")
