"""Pipeline stages as DataFrame -> DataFrame functions.

Stages after curation keep one partitioning by series, (venue, pair): the
bar table is shuffled once by series and every later window, filter,
explode and grouped aggregate on (series, ...) keys reuses it. Symbol,
fold and model are columns, so one job covers all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.config import (FEATURE_COLUMNS, FOUR_HOUR, LABEL_THRESHOLD, FeatureWindows,
                            StrategyParams, ValidationParams)
from candela.functions.scalar import predict_class, proba_signal, round_half_away, rsi_signal
from candela.operators import bars as bar_ops
from candela.operators import curation, labels, strategy, validation
from candela.operators.features import with_features
from candela.operators.indicators import row_index, with_rsi

SERIES = ("venue", "pair")
BAR_T = "bar_start"
FOLD_KEYS = ("venue", "pair", "fold")
MODEL_KEYS = ("venue", "pair", "fold", "model")


def curate(candles: DataFrame) -> DataFrame:
    return curation.curated_candles(candles)


#: Rows in a partition by series. Candles are narrow, but the features and folds made of them
#: in the same task are not, so the size of the candles would give too few partitions.
PARTITION_ROWS = 100_000


def by_series(df: DataFrame, rows: int | None = None) -> DataFrame:
    """``df`` hash-partitioned by series for the windows that follow. It has about
    ``rows`` rows; for small tables, Spark may choose the number of partitions."""
    if rows is None:
        return df.repartition(*SERIES)
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // PARTITION_ROWS)), *SERIES)


def bars(curated: DataFrame, rows: int | None = None, width: str = "4 hours") -> DataFrame:
    """4-hour bars, partitioned by series; ``rows`` is about the number of candles."""
    return bar_ops.four_hour_bars(by_series(curated, rows), width)


def series_frame(bar_table: DataFrame, windows: FeatureWindows = FOUR_HOUR,
                 threshold: float = LABEL_THRESHOLD, keys=SERIES, order=BAR_T) -> DataFrame:
    """Bars with the 31 features, forward return and direction labels,
    computed in one pass of window operators per series."""
    out = with_features(bar_table, keys, order, windows)
    return labels.with_direction(out, keys, order, threshold)


def dataset(frame: DataFrame, keys=SERIES, order=BAR_T) -> DataFrame:
    """Labelled rows: binary label, all features present, plus close."""
    return labels.labelled_rows(frame, keys, order, FEATURE_COLUMNS)


def folds(labelled: DataFrame, params: ValidationParams = ValidationParams()) -> DataFrame:
    """Labelled rows of eligible series, with next kept return, fold and role."""
    with_ret = validation.with_next_kept_return(labelled, SERIES, BAR_T)
    return validation.fold_rows(with_ret, SERIES, BAR_T, params)


STAND_IN_MODELS = ("momentum", "reversion")


def stand_in_scores(fold_table: DataFrame) -> DataFrame:
    """Test rows scored by two fixed rules instead of fitted models:
    momentum = rsi_14 / 100 and reversion = 1 - stoch_fastk_14 / 100, each
    rounded to 6 places; with pred and signal."""
    test = fold_table.filter(F.col("role") == "test")
    scored = test.select(
        *FOLD_KEYS, BAR_T, "label", "next_return", "close",
        F.inline(F.array(
            F.struct(F.lit("momentum").alias("model"),
                     round_half_away(F.col("rsi_14") / 100.0, 6).alias("proba")),
            F.struct(F.lit("reversion").alias("model"),
                     round_half_away(1.0 - F.col("stoch_fastk_14") / 100.0, 6).alias("proba")),
        )),
    )
    return with_predictions(scored)


def with_predictions(scored: DataFrame, params: StrategyParams = StrategyParams()) -> DataFrame:
    return scored.withColumns({
        "pred": predict_class("proba"),
        "signal": proba_signal("proba", params.buy_threshold, params.sell_threshold),
    })


def equity(signals: DataFrame, params: StrategyParams = StrategyParams()) -> DataFrame:
    """Signals -> position, trade and equity per (series, fold, model)."""
    pos = strategy.with_positions(signals, MODEL_KEYS, BAR_T)
    return strategy.with_equity(pos.withColumnRenamed("next_return", "ret"), MODEL_KEYS, BAR_T,
                                "ret", params)


def strategy_roi(signals: DataFrame, params: StrategyParams = StrategyParams()) -> DataFrame:
    pos = strategy.with_positions(signals, MODEL_KEYS, BAR_T)
    return strategy.roi(pos, MODEL_KEYS, "next_return", params)


def buy_hold_roi(fold_table: DataFrame) -> DataFrame:
    test = fold_table.filter(F.col("role") == "test")
    return strategy.buy_and_hold(test, FOLD_KEYS, BAR_T).select(
        *FOLD_KEYS, F.lit("B&H").alias("model"), "roi")


def rsi_rule_signals(fold_table: DataFrame, params: StrategyParams = StrategyParams()) -> DataFrame:
    """RSI restarted on each test fold's closes, then the RSI rule."""
    test = fold_table.filter(F.col("role") == "test")
    n = params.rsi_window
    out = row_index(test, FOLD_KEYS, BAR_T)
    out = with_rsi(out, FOLD_KEYS, BAR_T, (n,), rn="_rn", names=("_rsi",))
    return out.withColumn("signal", rsi_signal("_rsi", params.rsi_overbought, params.rsi_oversold)) \
              .withColumn("model", F.lit("STS"))


def rsi_strategy_roi(fold_table: DataFrame, params: StrategyParams = StrategyParams()) -> DataFrame:
    sig = rsi_rule_signals(fold_table, params)
    return strategy_roi(sig, params).select(*FOLD_KEYS, "model", "roi")


def roi_report(fold_table: DataFrame, signals: DataFrame,
               params: StrategyParams = StrategyParams()) -> DataFrame:
    """Every ROI row: each scored model, buy-and-hold and the RSI rule."""
    cols = [*FOLD_KEYS, "model", "roi"]
    return (
        strategy_roi(signals, params).select(*cols)
        .unionByName(buy_hold_roi(fold_table).select(*cols))
        .unionByName(rsi_strategy_roi(fold_table, params).select(*cols))
    )
