"""Eligibility, walk-forward folds and realised returns of labelled rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.config import ValidationParams
from candela.functions.scalar import log_ratio
from candela.operators.windows import series_window


def eligibility(dataset: DataFrame, keys: Sequence[str],
                params: ValidationParams = ValidationParams()) -> DataFrame:
    """Per series: row count, the number of test folds it could hold
    (floor((n - min_train) / test_size), at most max_splits) and whether
    that reaches n_splits."""
    splits = F.least(
        F.lit(params.max_splits).cast("bigint"),
        F.floor((F.col("n_rows") - params.min_train) / params.test_size).cast("bigint"),
    )
    return (
        dataset.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn("n_splits", splits)
        .withColumn("eligible", F.col("n_splits") >= params.n_splits)
    )


def eligible_rows(dataset: DataFrame, keys: Sequence[str], order: str,
                  params: ValidationParams = ValidationParams()) -> DataFrame:
    """Rows of eligible series with their 0-based index and series length.

    Counts come from a window over the series partition rather than a join
    with the eligibility table, so the series partitioning is reused.
    """
    whole = Window.partitionBy(*keys)
    out = dataset.withColumn("_n", F.count(F.lit(1)).over(whole))
    splits = F.least(F.lit(params.max_splits),
                     F.floor((F.col("_n") - params.min_train) / params.test_size))
    out = out.filter(splits >= params.n_splits)
    return out.withColumn("row_index", (F.row_number().over(series_window(keys, order)) - 1)
                          .cast("bigint"))


def fold_rows(dataset: DataFrame, keys: Sequence[str], order: str,
              params: ValidationParams = ValidationParams()) -> DataFrame:
    """Expanding-window folds: fold f in 1..k tests rows s <= i < s + size with
    s = n - (k + 1 - f) * size and trains on i < s. Each input row appears in
    every fold that contains it, with its role; later rows are left out."""
    k, size = params.n_splits, params.test_size
    rows = eligible_rows(dataset, keys, order, params)
    folds = rows.withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(k))))
    start = F.col("_n") - (F.lit(k + 1) - F.col("fold")) * size
    folds = folds.filter(F.col("row_index") < start + size)
    folds = folds.withColumn(
        "role", F.when(F.col("row_index") < start, F.lit("train")).otherwise(F.lit("test"))
    )
    return folds.withColumn("fold", F.col("fold").cast("int")).drop("_n")


def with_next_kept_return(dataset: DataFrame, keys: Sequence[str], order: str,
                          name: str = "next_return") -> DataFrame:
    """ln(next retained close / close) over the whole labelled series."""
    w = series_window(keys, order)
    return dataset.withColumn(name, log_ratio(F.lead("close").over(w), "close"))
