"""The 31-column feature matrix of a bar table.

All windows are per series and share one partitioning, so the bar table is
shuffled once by its series keys; every indicator then runs as window
expressions over sorted partitions, with no Python in the plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.config import FEATURE_COLUMNS, FOUR_HOUR, FeatureWindows
from candela.functions.scalar import finite
from candela.operators import indicators as ind
from candela.operators.windows import exp_smooth, running, series_window


def _names(prefix: str, windows: Sequence[int]) -> list[str]:
    return [f"{prefix}{n}" for n in windows]


def ema_values(bars: DataFrame, keys, order, spans: Sequence[int]) -> DataFrame:
    """Bars with ``ema_<span>`` columns (NULL on each series' first span-1 rows)."""
    out = ind.row_index(bars, keys, order)
    return ind.with_ema(out, keys, order, spans).drop("_rn")


def with_macd(df: DataFrame, keys, order, fast: int, slow: int, signal: int, lag: int,
              rn: str = "_rn", raw: tuple[str, str] | None = None) -> DataFrame:
    """MACD histogram: m = ema_fast - ema_slow (present from the slow-th row),
    minus the EMA of m over ``signal`` rows seeded at the first m and shown
    from the signal-th m on; also lagged by ``lag`` rows.

    ``raw`` names unmasked fast and slow EMA columns of close that an
    earlier scan already computed; without it they are computed here."""
    out = df
    if raw is None:
        raw = ("_macd_fast_raw", "_macd_slow_raw")
        out = exp_smooth(out, keys, order, macd_specs(fast, slow, raw), rn)
    fast_ema = F.when(F.col(rn) >= fast - 1, F.col(raw[0]))
    slow_ema = F.when(F.col(rn) >= slow - 1, F.col(raw[1]))
    out = out.withColumn("_macd_m", fast_ema - slow_ema)
    out = out.withColumn(
        "_macd_i",
        F.when(F.col("_macd_m").isNotNull(), F.count("_macd_m").over(running(keys, order)) - 1),
    )
    out = exp_smooth(out, keys, order, {"_macd_sig": ("_macd_m", 2.0 / (signal + 1))}, "_macd_i")
    w = series_window(keys, order)
    out = out.withColumn(
        "macd_hist",
        F.when(F.col("_macd_i") >= signal - 1, F.col("_macd_m") - F.col("_macd_sig")),
    ).withColumn(f"macd_hist_lag{lag}", F.lag("macd_hist", lag).over(w))
    return out.drop(*raw, "_macd_m", "_macd_i", "_macd_sig")


def macd_specs(fast: int, slow: int, names: tuple[str, str]) -> dict:
    """Smoothing specs of the fast and slow EMAs of close."""
    return {names[0]: ("close", 2.0 / (fast + 1)), names[1]: ("close", 2.0 / (slow + 1))}


def with_features(bars: DataFrame, keys: Sequence[str], order: str,
                  windows: FeatureWindows = FOUR_HOUR) -> DataFrame:
    """Bars plus the 31 feature columns; names follow the 4-hour preset."""
    keys = list(keys)
    names = FOUR_HOUR
    # Every window copies whole rows, so the exponential averages, which take the most windows
    # and sort rows anew, come first, while rows are narrow.
    out = ind.row_index(bars, keys, order)
    out = ind.with_gains(out, keys, order)

    # Price EMAs, MACD's fast and slow EMAs and RSI smoothing share one
    # segmented scan (they all start at the series' first row).
    short, long_ = windows.ema_pair
    sn, ln = names.ema_pair
    fast, slow, sig = windows.macd
    macd_raw = ("_macd_fast_raw", "_macd_slow_raw")
    specs = {"_ema_s": ("close", 2.0 / (short + 1)), "_ema_l": ("close", 2.0 / (long_ + 1))}
    specs.update(macd_specs(fast, slow, macd_raw))
    smoothed = ind.rsi_smoothing_specs(windows.rsi)
    specs.update(smoothed)
    out = exp_smooth(out, keys, order, specs, "_rn")
    ema_s = F.when(F.col("_rn") >= short - 1, F.col("_ema_s"))
    ema_l = F.when(F.col("_rn") >= long_ - 1, F.col("_ema_l"))
    rsi_names = _names("rsi_", names.rsi)
    out = out.withColumns({
        f"ema_diff_{sn}_{ln}": ema_s - ema_l,
        f"ema_ratio_{sn}_{ln}": F.try_divide(ema_s, ema_l) - 1.0,
        **{name: ind.rsi_from_smoothed(f"_su_{n}", f"_sd_{n}", "_rn", n)
           for name, n in zip(rsi_names, windows.rsi)},
    }).drop("_ema_s", "_ema_l", "_gain", "_loss", *smoothed)
    out = with_macd(out, keys, order, fast, slow, sig, windows.lag, raw=macd_raw)

    # The others look at nearby rows, and most of them share one window.
    out = ind.with_cci(out, keys, order, windows.cci, windows.cci_constant,
                       _names("cci_", names.cci))
    w = series_window(keys, order)
    out = out.withColumns(
        {f"{name}_lag{windows.lag}": F.lag(name, windows.lag).over(w) for name in rsi_names}
    )
    out = ind.with_roc(out, keys, order, windows.roc, _names("roc_", names.roc))
    out = ind.with_volume_features(
        out, keys, order, windows.volume_mean, windows.volume_change, windows.volume_eps,
        f"net_volume_{names.volume_mean}", _names("vol_change_", names.volume_change))
    out = ind.with_bollinger(out, keys, order, windows.bollinger, windows.bollinger_devs,
                             _names("bb_pctb_", names.bollinger), _names("bb_bw_", names.bollinger))
    out = ind.with_log_return(out, keys, order, "_log_return")
    out = ind.with_stochastic(out, keys, order, windows.stochastic, windows.smooth,
                              [str(n) for n in names.stochastic])
    out = ind.with_volatility(out, keys, order, windows.volatility, "_log_return",
                              f"volatility_{names.volatility}")
    # Extreme prices can overflow any of the ratios and sums above.
    return out.withColumns({c: finite(c) for c in FEATURE_COLUMNS})


def feature_matrix(bars: DataFrame, keys: Sequence[str], order: str,
                   windows: FeatureWindows = FOUR_HOUR) -> DataFrame:
    """Keys, time and the 31 features, one row per bar."""
    return with_features(bars, keys, order, windows).select(*keys, order, *FEATURE_COLUMNS)
