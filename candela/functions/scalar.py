"""Scalar column functions.

Every function maps Columns to a Column built from ``pyspark.sql.functions``
so expressions stay inside generated code. Division by a data-dependent
value uses ``try_divide`` (NULL instead of an ANSI error), and undefined
results are NULL, never NaN or infinity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c: Column | str) -> Column:
    """The value, or NULL where it is NaN or infinite."""
    x = col(c)
    return F.when(F.abs(x) < float("inf"), x)


def log_ratio(num: Column | str, den: Column | str) -> Column:
    """ln(num / den); NULL unless the ratio is positive and finite."""
    ratio = F.try_divide(col(num), col(den))
    return F.when((ratio > 0) & (ratio < float("inf")), F.log(ratio))


def pct_change(now: Column | str, before: Column | str) -> Column:
    """100 * (now - before) / before; NULL when ``before`` is 0 or NULL, or the result too large."""
    return finite(F.try_divide((col(now) - col(before)) * 100.0, col(before)))


def signed_log1p(c: Column | str) -> Column:
    """sign(x) * ln(1 + |x|): odd, 0 at 0, compresses heavy tails."""
    x = col(c)
    return F.signum(x) * F.log1p(F.abs(x))


def round_half_even(c: Column | str, places: int) -> Column:
    """Round to ``places`` decimals, ties to even on x * 10^places."""
    scale = float(10**places)
    return F.rint(col(c) * scale) / scale


def round_half_away(c: Column | str, places: int) -> Column:
    """Round to ``places`` decimals, ties away from zero."""
    return F.round(col(c), places)


def ternary_direction(ret: Column | str, threshold: float) -> Column:
    """1 above ``threshold``, -1 below ``-threshold``, else 0 (also for NULL)."""
    r = col(ret)
    return F.when(r > threshold, 1).when(r < -threshold, -1).otherwise(0).cast("int")


def binary_direction(ternary: Column | str) -> Column:
    """1 for up, 0 for down, NULL for neutral."""
    t = col(ternary)
    return F.when(t == 1, 1).when(t == -1, 0).cast("int")


def predict_class(proba: Column | str, cut: float = 0.5) -> Column:
    """1 when the probability of the up class is at least ``cut``."""
    return (col(proba) >= cut).cast("int")


def proba_signal(proba: Column | str, buy: float = 0.50, sell: float = 0.45) -> Column:
    """-1 (sell) below ``sell``, else 1 (buy) from ``buy`` on, else 0 (hold).

    Sell wins where the thresholds overlap; a NULL probability holds.
    """
    p = col(proba)
    return F.when(p < sell, -1).when(p >= buy, 1).otherwise(0).cast("int")


def rsi_signal(rsi: Column | str, overbought: float = 70.0, oversold: float = 30.0) -> Column:
    """-1 above ``overbought``, 1 below ``oversold``, else 0; NULL holds."""
    r = col(rsi)
    return F.when(r > overbought, -1).when(r < oversold, 1).otherwise(0).cast("int")


def no_negative_zero(c: Column | str) -> Column:
    """Adds 0.0 so that -0.0 prints and hashes as 0.0."""
    return col(c) + F.lit(0.0)
