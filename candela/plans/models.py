"""Model-validation queries: walk-forward fits, predictions, evaluation and
the whole backtest job.

The jobs take any set of named classifiers. Each writes its stages under one
folder; given the folder of a run that was stopped, it carries on from there
and fits only what that run had not finished.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.config import FEATURE_COLUMNS, ModelParams, StrategyParams, ValidationParams
from candela.functions.scalar import proba_signal
from candela.operators import models, reports, scaling, trees
from candela.operators.metrics import accuracy_and_auc
from candela.plans import pipeline as pl
from candela.plans import queries as q
from candela.session import job_dir
from candela.sources.files import finished, write_once, write_part, write_table

PREDICTION_COLUMNS = ("venue", "pair", "fold", "model", "bar_start", "label", "proba", "pred")

Classifiers = Mapping[str, models.Classifier]


def study_models(params: ModelParams = ModelParams()) -> Classifiers:
    """The three classifiers that the validation compares unless told otherwise."""
    return {
        "LogisticRegression": models.logistic(params.logistic_max_iter),
        "RandomForest": trees.random_forest(params),
        "GBT": trees.boosted_trees(params),
    }


def scaled_folds(labelled: DataFrame, params: ValidationParams = ValidationParams()) -> DataFrame:
    """Eligible series only (gate before folds), z-scored with train-only
    statistics per (series, fold), with next_return kept for the strategy."""
    f = pl.folds(labelled, params)
    return scaling.standard_scaled(f, pl.FOLD_KEYS, FEATURE_COLUMNS)


def scaled_from_store(labelled: DataFrame, out: str, params: ValidationParams = ValidationParams()) -> DataFrame:
    """``scaled_folds`` of labelled rows that are written once under ``out``.

    Features and folds both fill a task's memory. With the rows stored in between
    no task holds both, and the rows in folds, not the candles, decide how many tasks share them.
    """
    stored = stored_dataset(labelled, out)
    return scaled_folds(pl.by_series(stored, params.n_splits * stored.count()), params)


def fitted_predictions(scaled: DataFrame, classifiers: Classifiers, out: str, save_every: int = 4096) -> DataFrame:
    """Test-row scores of every (series, fold) and classifier, kept under ``out``.

    About ``save_every`` groups are fitted and written at a time. Groups whose
    scores by a classifier are complete there, from this run or an earlier one
    that was stopped, are not fitted by it again. ``scaled`` should be stored.
    """
    spark = scaled.sparkSession
    groups = scaled.select(*pl.FOLD_KEYS).distinct()
    for name, fit in classifiers.items():
        done = finished(spark, f"{out}/{name}")
        left = groups
        if done:
            left = groups.join(spark.read.schema(models.PREDICTION_SCHEMA).parquet(*done), [*pl.FOLD_KEYS], "left_anti")
        count = left.count()
        steps = -(-count // save_every)
        step = F.pmod(F.xxhash64(*pl.FOLD_KEYS), F.lit(max(steps, 1)))
        for i in range(steps):
            # Fits take long, and free cores pick up the next: with more partitions than groups, few groups share one.
            rows = scaled.join(left.filter(step == i), [*pl.FOLD_KEYS], "left_semi").repartition(min(4 * count, save_every), *pl.FOLD_KEYS)
            write_part(models.grouped_predictions(rows, FEATURE_COLUMNS, {name: fit}), f"{out}/{name}")
    parts = [part for name in classifiers for part in finished(spark, f"{out}/{name}")]
    if not parts:
        return spark.createDataFrame([], models.PREDICTION_SCHEMA)
    return spark.read.schema(models.PREDICTION_SCHEMA).parquet(*parts)


def _stored_scaled(labelled: DataFrame, out: str, validation: ValidationParams = ValidationParams()) -> DataFrame:
    """The scaled folds written once; model fits read them instead of recomputing features."""
    return write_once(scaled_from_store(labelled, out, validation), f"{out}/scaled", cluster_by=["venue", "pair"],
                      sort_by=["venue", "pair", "fold", "bar_start"])


def _model_query(spark: SparkSession, folder: str, name: str) -> DataFrame:
    out = job_dir(spark, f"walk_forward_{name.lower()}")
    scaled = _stored_scaled(q.labelled(spark, folder), out)
    return fitted_predictions(scaled, {name: study_models()[name]}, f"{out}/fits").select(*PREDICTION_COLUMNS)


def logistic_regression_walk_forward(spark, folder):
    return _model_query(spark, folder, "LogisticRegression")


def random_forest_walk_forward(spark, folder):
    return _model_query(spark, folder, "RandomForest")


def boosted_trees_walk_forward(spark, folder):
    return _model_query(spark, folder, "GBT")


def with_signals(preds: DataFrame, fold_table: DataFrame, strategy: StrategyParams = StrategyParams()) -> DataFrame:
    """Predictions with the next_return of their rows in ``fold_table`` and the signal they give."""
    rets = fold_table.filter(F.col("role") == "test").select(*pl.FOLD_KEYS, "bar_start", "next_return")
    table = preds.join(rets, [*pl.FOLD_KEYS, "bar_start"], "left").withColumn(
        "signal", proba_signal("proba", strategy.buy_threshold, strategy.sell_threshold))
    return table.select(*PREDICTION_COLUMNS, "next_return", "signal")


def prediction_table(labelled: DataFrame, out: str, validation: ValidationParams = ValidationParams(),
                     classifiers: Classifiers | None = None,
                     strategy: StrategyParams = StrategyParams()) -> DataFrame:
    """Every classifier's test-row predictions with next_return and signal,
    written once and read back."""
    scaled = _stored_scaled(labelled, out, validation)
    preds = fitted_predictions(scaled, classifiers or study_models(), f"{out}/fits")
    return write_once(with_signals(preds, scaled, strategy), f"{out}/predictions", sort_by=[*pl.MODEL_KEYS, "bar_start"])


def stored_dataset(labelled: DataFrame, out: str) -> DataFrame:
    """The labelled rows, written once: model fits and the fold table of the ROI report both read them."""
    return write_once(labelled, f"{out}/dataset", sort_by=["venue", "pair", "bar_start"])


def walk_forward_predictions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Scores and signals of the three models on every test row; ``out`` may name a stopped run's folder."""
    return prediction_table(q.labelled(spark, folder), out or job_dir(spark, "walk_forward_predictions"))


def walk_forward_evaluation(spark, folder):
    preds = walk_forward_predictions(spark, folder)
    return accuracy_and_auc(preds, pl.MODEL_KEYS).select(*pl.MODEL_KEYS, "accuracy", "auc")


def model_rois(fold_table: DataFrame, preds: DataFrame,
               strategy: StrategyParams = StrategyParams()) -> DataFrame:
    """ROI of each model's signals beside buy-and-hold and the RSI rule on the same fold."""
    held = pl.buy_hold_roi(fold_table).select(*pl.FOLD_KEYS, F.col("roi").alias("buy_hold_roi"))
    rule = pl.rsi_strategy_roi(fold_table, strategy).select(*pl.FOLD_KEYS, F.col("roi").alias("rsi_roi"))
    return pl.strategy_roi(preds, strategy).join(held, [*pl.FOLD_KEYS]).join(rule, [*pl.FOLD_KEYS]).select(
        *pl.MODEL_KEYS, "roi", "buy_hold_roi", "rsi_roi")


def model_roi_walk_forward(spark: SparkSession, folder: str) -> DataFrame:
    """Whether a fitted model's signals beat holding the pair or the RSI rule, per series and fold."""
    out = job_dir(spark, "model_roi_walk_forward")
    labelled = stored_dataset(q.labelled(spark, folder), out)
    return model_rois(pl.folds(labelled), prediction_table(labelled, out))


def model_comparison(fold_table: DataFrame, preds: DataFrame,
                     strategy: StrategyParams = StrategyParams()) -> DataFrame:
    """Metrics and trading result of each model per series and fold, next to both baselines."""
    metrics = accuracy_and_auc(preds, pl.MODEL_KEYS).select(*pl.MODEL_KEYS, "accuracy", "auc")
    return metrics.join(model_rois(fold_table, preds, strategy), [*pl.MODEL_KEYS])


def backtest(labelled: DataFrame, out: str, validation: ValidationParams = ValidationParams(),
             classifiers: Classifiers | None = None,
             strategy: StrategyParams = StrategyParams()) -> dict[str, DataFrame]:
    """Whole validation job for any named classifiers; writes and returns every report table."""
    preds = prediction_table(labelled, out, validation, classifiers, strategy)
    fold_table = pl.folds(labelled, validation)
    metrics = write_once(accuracy_and_auc(preds, pl.MODEL_KEYS), f"{out}/metrics")
    roi_rows = write_once(pl.roi_report(fold_table, preds, strategy), f"{out}/roi")
    averages = write_once(reports.roi_averages(roi_rows, pl.SERIES), f"{out}/roi_averages")
    cells = write_once(reports.roi_cells(averages, pl.SERIES), f"{out}/roi_table")
    return {
        "predictions": preds,
        "metrics": metrics,
        "model_averages": write_once(reports.model_averages(metrics), f"{out}/model_averages"),
        "roi": roi_rows,
        "roi_averages": averages,
        "roi_table": cells,
        "roi_abs_max": reports.roi_abs_max(cells),
    }


def walk_forward_backtest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Folds, scaling, three models, metrics and ROI against buy-and-hold and
    the RSI rule; returns the model-by-series ROI table in long form. ``out``
    may name a stopped run's folder."""
    out = out or job_dir(spark, "walk_forward_backtest")
    return backtest(stored_dataset(q.labelled(spark, folder), out), out)["roi_table"]


def feed_to_report(spark: SparkSession, folder: str) -> DataFrame:
    """Raw feed to ROI table: each stage's table is written and the next stage
    reads it, so a lost executor only recomputes from the last stored table."""
    from candela.operators import curation
    from candela.sources.market import read_candles, table_path
    out = job_dir(spark, "feed_to_report")
    good, bad = curation.split_curated(read_candles(spark, table_path(folder, "candles")))
    write_table(bad, f"{out}/quarantine")
    curated = write_table(good, f"{out}/curated", cluster_by=list(pl.SERIES),
                          sort_by=["venue", "pair", "open_time"])
    bars = write_table(pl.bars(curated, curated.count()), f"{out}/bars", partition_by=["pair"],
                       cluster_by=list(pl.SERIES), sort_by=["venue", "bar_start"])
    frame = pl.series_frame(pl.by_series(bars, bars.count()))
    return backtest(stored_dataset(pl.dataset(frame), out), out)["roi_table"]
