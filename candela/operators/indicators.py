"""Technical indicators over bar series.

Each function adds columns to a bar table with ``keys`` (the series), an
ordering column and ``open/high/low/close/volume``. Windows count rows of
the series; warm-up rows and undefined values are NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.functions.scalar import log_ratio, pct_change
from candela.operators.windows import exp_smooth, full_window, series_window, trailing


def row_index(df: DataFrame, keys: Sequence[str], order: str, name: str = "_rn") -> DataFrame:
    """0-based row position within the series."""
    return df.withColumn(name, F.row_number().over(series_window(keys, order)) - 1)


def with_roc(df, keys, order, windows: Sequence[int], names: Sequence[str] | None = None):
    """roc_n = 100 (close - close n rows earlier) / close n rows earlier."""
    w = series_window(keys, order)
    names = names or [f"roc_{n}" for n in windows]
    return df.withColumns(
        {name: pct_change("close", F.lag("close", n).over(w)) for name, n in zip(names, windows)}
    )


def with_log_return(df, keys, order, name: str = "log_return"):
    """ln(close / previous close); NULL on the first row."""
    w = series_window(keys, order)
    return df.withColumn(name, log_ratio("close", F.lag("close").over(w)))


def with_forward_return(df, keys, order, name: str = "forward_return"):
    """ln(next close / close); NULL on the series' last row."""
    w = series_window(keys, order)
    return df.withColumn(name, log_ratio(F.lead("close").over(w), "close"))


def with_ema(df, keys, order, spans: Sequence[int], rn: str = "_rn", names=None):
    """EMA of close with a = 2/(n+1), seeded with the first close, NULL on the
    first n - 1 rows. Expects the 0-based row index ``rn``."""
    names = names or [f"ema_{n}" for n in spans]
    raw = {f"_raw_{name}": ("close", 2.0 / (n + 1)) for name, n in zip(names, spans)}
    out = exp_smooth(df, keys, order, raw, rn)
    return out.withColumns(
        {name: F.when(F.col(rn) >= n - 1, F.col(f"_raw_{name}")) for name, n in zip(names, spans)}
    ).drop(*raw.keys())


def rsi_smoothing_specs(windows: Sequence[int], suffix=lambda n: str(n)) -> dict:
    specs = {}
    for n in windows:
        specs[f"_su_{suffix(n)}"] = ("_gain", 1.0 / n)
        specs[f"_sd_{suffix(n)}"] = ("_loss", 1.0 / n)
    return specs


def with_gains(df, keys, order):
    """Gain and loss against the previous close; both 0 on the first row."""
    w = series_window(keys, order)
    diff = F.col("close") - F.lag("close").over(w)
    return df.withColumns(
        {"_gain": F.coalesce(F.greatest(diff, F.lit(0.0)), F.lit(0.0)),
         "_loss": F.coalesce(F.greatest(-diff, F.lit(0.0)), F.lit(0.0))}
    )


def rsi_from_smoothed(su: str, sd: str, rn: str, n: int):
    """100 if smoothed loss is 0, else 100 - 100 / (1 + su/sd); NULL on the
    first n - 1 rows."""
    value = F.when(F.col(sd) == 0, F.lit(100.0)).otherwise(
        100.0 - 100.0 / (1.0 + F.col(su) / F.col(sd))
    )
    return F.when(F.col(rn) >= n - 1, value)


def with_rsi(df, keys, order, windows: Sequence[int], rn: str = "_rn", lag: int | None = None,
             names: Sequence[str] | None = None):
    """Relative strength index with Wilder-style smoothing (a = 1/n)."""
    names = names or [f"rsi_{n}" for n in windows]
    out = with_gains(df, keys, order)
    out = exp_smooth(out, keys, order, rsi_smoothing_specs(windows), rn)
    out = out.withColumns(
        {name: rsi_from_smoothed(f"_su_{n}", f"_sd_{n}", rn, n) for name, n in zip(names, windows)}
    )
    if lag:
        w = series_window(keys, order)
        out = out.withColumns({f"{name}_lag{lag}": F.lag(name, lag).over(w) for name in names})
    drop = [c for n in windows for c in (f"_su_{n}", f"_sd_{n}")]
    return out.drop("_gain", "_loss", *drop)


def with_cci(df, keys, order, windows: Sequence[int], constant: float = 0.015, names=None):
    """(tp - mean) / (constant * mean absolute deviation) over the trailing
    n typical prices; NULL until n rows exist and when all n are equal."""
    names = names or [f"cci_{n}" for n in windows]
    tp = (F.col("high") + F.col("low") + F.col("close")) / 3.0
    out = df.withColumn("_tp", tp)
    cols = {}
    for name, n in zip(names, windows):
        w = trailing(keys, order, n)
        values = F.collect_list("_tp").over(w)
        mean = F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v) / n
        cols[f"_cci_vals_{name}"] = values
        cols[f"_cci_mean_{name}"] = mean
        cols[f"_cci_flat_{name}"] = F.max("_tp").over(w) == F.min("_tp").over(w)
    out = out.withColumns(cols)
    final = {}
    for name, n in zip(names, windows):
        mean = F.col(f"_cci_mean_{name}")
        mad = F.aggregate(
            F.col(f"_cci_vals_{name}"), F.lit(0.0), lambda acc, v: acc + F.abs(v - mean)
        ) / n
        value = F.try_divide(F.col("_tp") - mean, mad * constant)
        final[name] = F.when(
            (F.size(F.col(f"_cci_vals_{name}")) == n) & ~F.col(f"_cci_flat_{name}"), value
        )
    out = out.withColumns(final)
    return out.drop("_tp", *cols.keys())


def with_bollinger(df, keys, order, windows: Sequence[int], devs: float = 2.0,
                   names_pctb=None, names_bw=None):
    """%b = (close - lo)/(hi - lo) and width = 100 (hi - lo)/mean, bands at
    mean +- devs population deviations of the trailing n closes."""
    names_pctb = names_pctb or [f"bb_pctb_{n}" for n in windows]
    names_bw = names_bw or [f"bb_bw_{n}" for n in windows]
    stats = {}
    for n in windows:
        w = trailing(keys, order, n)
        full = F.count("close").over(w) == n
        stats[f"_bb_mean_{n}"] = F.when(full, F.avg("close").over(w))
        stats[f"_bb_sd_{n}"] = F.when(full, F.stddev_pop("close").over(w))
    out = df.withColumns(stats)
    final = {}
    for pb, bw, n in zip(names_pctb, names_bw, windows):
        mean, sd = F.col(f"_bb_mean_{n}"), F.col(f"_bb_sd_{n}")
        hi, lo = mean + sd * devs, mean - sd * devs
        final[pb] = F.when(sd > 0, F.try_divide(F.col("close") - lo, hi - lo))
        final[bw] = F.try_divide((hi - lo) * 100.0, mean)
    return out.withColumns(final).drop(*stats.keys())


def with_stochastic(df, keys, order, windows: Sequence[int], smooth: int = 3,
                    suffixes: Sequence[str] | None = None):
    """Fast %K over n rows, fast %D (mean of ``smooth`` %K), slow %D (mean of
    ``smooth`` fast %D) and the histogram %K - slow %D. Columns are named
    with ``suffixes`` (default: the window lengths)."""
    suffixes = list(suffixes or [str(n) for n in windows])
    out = df
    for n, sfx in zip(windows, suffixes):
        w = trailing(keys, order, n)
        lo, hi = F.min("low").over(w), F.max("high").over(w)
        k = F.when(
            (F.count("close").over(w) == n) & (hi > lo),
            F.try_divide((F.col("close") - lo) * 100.0, hi - lo),
        )
        out = out.withColumn(f"stoch_fastk_{sfx}", k)
    out = out.withColumns({
        f"stoch_fastd_{sfx}": full_window(
            F.avg(f"stoch_fastk_{sfx}"), F.col(f"stoch_fastk_{sfx}"), keys, order, smooth)
        for sfx in suffixes
    })
    out = out.withColumns({
        f"stoch_slowd_{sfx}": full_window(
            F.avg(f"stoch_fastd_{sfx}"), F.col(f"stoch_fastd_{sfx}"), keys, order, smooth)
        for sfx in suffixes
    })
    return out.withColumns(
        {f"stoch_hist_{sfx}": F.col(f"stoch_fastk_{sfx}") - F.col(f"stoch_slowd_{sfx}")
         for sfx in suffixes}
    )


def with_volatility(df, keys, order, n: int, src: str = "log_return", name=None):
    """Sample deviation of the trailing n log returns, NULL unless all exist."""
    name = name or f"volatility_{n}"
    return df.withColumn(name, full_window(F.stddev_samp(src), F.col(src), keys, order, n))


def with_volume_features(df, keys, order, mean_window: int, change_windows: Sequence[int],
                         eps: float = 1e-9, mean_name=None, change_names=None):
    """Mean volume over ``mean_window`` rows and log volume change over each
    of ``change_windows`` rows."""
    mean_name = mean_name or f"net_volume_{mean_window}"
    change_names = change_names or [f"vol_change_{n}" for n in change_windows]
    w = series_window(keys, order)
    cols = {mean_name: full_window(F.avg("volume"), F.col("volume"), keys, order, mean_window)}
    for name, n in zip(change_names, change_windows):
        cols[name] = F.log1p(F.col("volume") + eps) - F.log1p(F.lag("volume", n).over(w) + eps)
    return df.withColumns(cols)
