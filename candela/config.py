"""Parameters of the pipeline and their defaults."""

from __future__ import annotations

from dataclasses import dataclass

# Series keys and time columns of the tables the pipeline produces.
SERIES_KEYS = ("venue", "pair")
CANDLE_TIME = "open_time"
BAR_TIME = "bar_start"

# Direction label threshold on the next-bar log return (strict on both sides).
LABEL_THRESHOLD = 0.01


@dataclass(frozen=True)
class FeatureWindows:
    """Window lengths, in rows, of the 31 indicator columns.

    Column names always carry the 4-hour names (for example ``roc_42``); a
    preset only changes how many rows each window spans.
    """

    roc: tuple[int, ...] = (1, 3, 42)
    ema_pair: tuple[int, int] = (84, 168)
    rsi: tuple[int, ...] = (8, 14, 26)
    cci: tuple[int, ...] = (10, 20)
    bollinger: tuple[int, ...] = (10, 20)
    stochastic: tuple[int, ...] = (8, 14)
    volatility: int = 20
    volume_mean: int = 42
    volume_change: tuple[int, ...] = (42, 84)
    macd: tuple[int, int, int] = (12, 26, 9)
    lag: int = 2
    smooth: int = 3
    bollinger_devs: float = 2.0
    cci_constant: float = 0.015
    volume_eps: float = 1e-9


# Window lengths for 4-hour bars (the default preset).
FOUR_HOUR = FeatureWindows()

# The same horizons on one-hour bars: every window times four; MACD spans,
# lags and the 3-row smoothing stay as they are.
ONE_HOUR = FeatureWindows(
    roc=(4, 12, 168),
    ema_pair=(336, 672),
    rsi=(24, 56, 104),
    cci=(40, 80),
    bollinger=(40, 80),
    stochastic=(24, 56),
    volatility=80,
    volume_mean=168,
    volume_change=(168, 336),
)

# Names of the 31 feature columns in output order, for 4-hour naming.
FEATURE_COLUMNS = (
    "roc_1", "roc_3", "roc_42",
    "ema_diff_84_168", "ema_ratio_84_168",
    "rsi_8", "rsi_14", "rsi_26", "rsi_8_lag2", "rsi_14_lag2", "rsi_26_lag2",
    "macd_hist", "macd_hist_lag2",
    "cci_10", "cci_20",
    "bb_pctb_10", "bb_bw_10", "bb_pctb_20", "bb_bw_20",
    "stoch_fastk_8", "stoch_fastd_8", "stoch_slowd_8", "stoch_hist_8",
    "stoch_fastk_14", "stoch_fastd_14", "stoch_slowd_14", "stoch_hist_14",
    "volatility_20", "net_volume_42", "vol_change_42", "vol_change_84",
)

# Scaling groups chosen by column-name prefix (case-sensitive).
BOUNDED_PREFIXES = ("rsi_", "stoch_", "bb_pctb_")
LOG_PREFIXES = ("net_volume_", "vol_change_", "bb_bw_", "volatility_", "ema_ratio_")


@dataclass(frozen=True)
class ValidationParams:
    """Walk-forward validation: expanding train window, fixed-size test folds."""

    n_splits: int = 5
    test_size: int = 540
    min_train: int = 200
    max_splits: int = 8


@dataclass(frozen=True)
class StrategyParams:
    """Long-or-flat trading rule and its costs."""

    start_equity: float = 1000.0
    fee: float = 0.001
    buy_threshold: float = 0.50
    sell_threshold: float = 0.45
    rsi_window: int = 14
    rsi_overbought: float = 70.0
    rsi_oversold: float = 30.0


@dataclass(frozen=True)
class ModelParams:
    """Model sizes: 500-tree forests and 2500-round boosted trees by default."""

    logistic_max_iter: int = 1000
    forest_trees: int = 500
    forest_max_depth: int = 30
    boost_rounds: int = 2500
    boost_depth: int = 3
    boost_rate: float = 0.01
    boost_subsample: float = 0.75
    boost_feature_share: float = 0.75
    tree_bins: int = 64
    seed: int = 42
