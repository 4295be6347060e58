"""Long-or-flat trading rule evaluated as window operators.

For every (series, fold, model) group, ordered by time: the position is the
last buy/sell decision so far (flat before any), a trade is a change of
position, and equity compounds the fee on each trade and the row's return
while long. Equity is a running sum of log growth, so all groups run in one
job without a row loop.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.config import StrategyParams
from candela.operators.windows import running, series_window


def with_positions(df: DataFrame, group_keys: Sequence[str], order: str,
                   signal: str = "signal") -> DataFrame:
    """position: 1 after a buy, 0 after a sell, kept on hold, 0 at the start;
    trade: |position - previous position| with 0 before the first row."""
    keys = list(group_keys)
    sig = F.col(signal)
    decision = F.when(sig == 1, F.lit(1)).when(sig == -1, F.lit(0))
    pos = F.coalesce(F.last(decision, ignorenulls=True).over(running(keys, order)), F.lit(0))
    out = df.withColumn("position", pos.cast("int"))
    prev = F.lag("position", 1, 0).over(series_window(keys, order))
    return out.withColumn("trade", F.abs(F.col("position") - prev).cast("int"))


def _log_growth(ret: str, fee: float):
    return (F.col("trade") * F.lit(math.log1p(-fee))
            + F.when(F.col("position") == 1, F.col(ret)).otherwise(F.lit(0.0)))


def _broken(ret: str):
    return ((F.col("position") == 1) & F.col(ret).isNull()).cast("int")


def with_equity(df: DataFrame, group_keys: Sequence[str], order: str, ret: str = "ret",
                params: StrategyParams = StrategyParams()) -> DataFrame:
    """Equity after each row, from ``start_equity``; NULL from the first row
    that is long with no known return."""
    keys = list(group_keys)
    w = running(keys, order)
    growth = F.sum(_log_growth(ret, params.fee)).over(w)
    broken = F.max(_broken(ret)).over(w)
    return df.withColumn(
        "equity", F.when(broken == 0, F.lit(params.start_equity) * F.exp(growth))
    )


def roi(df: DataFrame, group_keys: Sequence[str], ret: str = "ret",
        params: StrategyParams = StrategyParams()) -> DataFrame:
    """final equity / start - 1 per group (from positions and trades), NULL
    when any row was long with no known return."""
    return df.groupBy(*group_keys).agg(
        F.when(F.max(_broken(ret)) == 0, F.expm1(F.sum(_log_growth(ret, params.fee))))
        .alias("roi")
    )


def trade_costs(df: DataFrame, group_keys: Sequence[str], order: str,
                params: StrategyParams = StrategyParams()) -> DataFrame:
    """trades, fees (fee times the equity before each trade) and rows long,
    per group; needs ``position``, ``trade`` and ``equity``."""
    keys = list(group_keys)
    prev = F.lag("equity", 1, params.start_equity).over(series_window(keys, order))
    out = df.withColumn("_prev_equity", prev)
    traded = F.col("trade") == 1
    return out.groupBy(*keys).agg(
        F.sum("trade").cast("bigint").alias("trades"),
        F.when(
            F.max((traded & F.col("_prev_equity").isNull()).cast("int")) == 0,
            F.coalesce(F.sum(F.when(traded, F.col("_prev_equity") * params.fee)), F.lit(0.0)),
        ).alias("fees"),
        F.sum((F.col("position") == 1).cast("long")).alias("time_long"),
    )


def buy_and_hold(df: DataFrame, group_keys: Sequence[str], order: str,
                 close: str = "close") -> DataFrame:
    """(last close - first close) / first close per group, no fee."""
    first = F.min_by(close, order)
    last = F.max_by(close, order)
    return df.groupBy(*group_keys).agg(F.try_divide(last - first, first).alias("roi"))
