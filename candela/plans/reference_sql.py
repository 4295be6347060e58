"""Reference SQL of the named queries, for DuckDB over views named after the
stored tables (``candles``, ``listings``, ``candles_wide``).

The SQL restates each query's definition in plain set-and-window form: the
exponential averages fold the whole history with ``list_reduce``
(quadratic, fine for checks), the AUC compares ranks directly. The tests
compare the Spark queries with it. Literals are cast to DOUBLE so DuckDB
does not switch to decimal arithmetic.
"""

from __future__ import annotations

from candela.config import FEATURE_COLUMNS, FOUR_HOUR, ONE_HOUR, FeatureWindows, StrategyParams, ValidationParams
from candela.operators.bars import FOUR_HOUR_BARS_SQL
from candela.operators.curation import CURATED_CANDLES_SQL


def _d(x: float) -> str:
    return f"CAST({x!r} AS DOUBLE)"


def _ema(src: str, a: float, frame: str, filtered: bool = False) -> str:
    flt = f" FILTER (WHERE {src} IS NOT NULL)" if filtered else ""
    return (f"list_reduce(list({src}){flt} OVER ({frame}), "
            f"lambda acc, v: acc * {_d(1.0 - a)} + v * {_d(a)})")


def features_sql(source: str, keys: tuple[str, ...], order: str,
                 windows: FeatureWindows = FOUR_HOUR) -> str:
    """CTEs ``f_base`` .. ``features`` over a bar CTE ``source``; ``features``
    has the bar columns plus the 31 features, forward_return, label_ternary
    and label."""
    names = FOUR_HOUR
    part = ", ".join(keys)
    w = f"PARTITION BY {part} ORDER BY {order}"
    upto = f"{w} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"

    def last(n: int) -> str:
        return f"{w} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW"

    roc = ",\n    ".join(
        f"CASE WHEN lag(close, {n}) OVER ({w}) <> 0 THEN ((close - lag(close, {n}) OVER ({w})) * "
        f"{_d(100.0)}) / lag(close, {n}) OVER ({w}) END AS roc_{m}"
        for n, m in zip(windows.roc, names.roc))
    s, L = windows.ema_pair
    sn, ln = names.ema_pair
    fast, slow, sig = windows.macd
    rsi_s = ",\n    ".join(
        f"{_ema('gain', 1.0 / n, upto)} AS su_{m}, {_ema('loss', 1.0 / n, upto)} AS sd_{m}"
        for n, m in zip(windows.rsi, names.rsi))
    rsi = ",\n    ".join(
        f"CASE WHEN rn >= {n - 1} THEN CASE WHEN sd_{m} = 0 THEN {_d(100.0)} "
        f"ELSE {_d(100.0)} - {_d(100.0)} / (1 + su_{m} / sd_{m}) END END AS rsi_{m}"
        for n, m in zip(windows.rsi, names.rsi))
    rsi_lag = ",\n    ".join(
        f"lag(rsi_{m}, {windows.lag}) OVER ({w}) AS rsi_{m}_lag{windows.lag}" for m in names.rsi)
    cci_lists = ",\n    ".join(
        f"list(tp) OVER ({last(n)}) AS tpl_{m}" for n, m in zip(windows.cci, names.cci))
    cci_means = ",\n    ".join(f"list_avg(tpl_{m}) AS tpm_{m}" for m in names.cci)
    cci = ",\n    ".join(
        f"CASE WHEN len(tpl_{m}) = {n} AND list_max(tpl_{m}) > list_min(tpl_{m}) THEN "
        f"(tp - tpm_{m}) / ({_d(windows.cci_constant)} * "
        f"list_avg(list_transform(tpl_{m}, lambda v: abs(v - tpm_{m})))) END AS cci_{m}"
        for n, m in zip(windows.cci, names.cci))
    bb_stats = ",\n    ".join(
        f"CASE WHEN count(close) OVER ({last(n)}) = {n} THEN avg(close) OVER ({last(n)}) END AS bbm_{m}, "
        f"CASE WHEN count(close) OVER ({last(n)}) = {n} THEN stddev_pop(close) OVER ({last(n)}) END AS bbs_{m}"
        for n, m in zip(windows.bollinger, names.bollinger))
    dv = _d(windows.bollinger_devs)
    bb = ",\n    ".join(
        f"CASE WHEN bbs_{m} > 0 THEN (close - (bbm_{m} - bbs_{m} * {dv})) / "
        f"((bbm_{m} + bbs_{m} * {dv}) - (bbm_{m} - bbs_{m} * {dv})) END AS bb_pctb_{m}, "
        f"CASE WHEN bbm_{m} <> 0 THEN (((bbm_{m} + bbs_{m} * {dv}) - (bbm_{m} - bbs_{m} * {dv})) * "
        f"{_d(100.0)}) / bbm_{m} END AS bb_bw_{m}"
        for m in names.bollinger)
    fastk = ",\n    ".join(
        f"CASE WHEN count(close) OVER ({last(n)}) = {n} AND max(high) OVER ({last(n)}) > "
        f"min(low) OVER ({last(n)}) THEN ((close - min(low) OVER ({last(n)})) * {_d(100.0)}) / "
        f"(max(high) OVER ({last(n)}) - min(low) OVER ({last(n)})) END AS stoch_fastk_{m}"
        for n, m in zip(windows.stochastic, names.stochastic))
    k3 = windows.smooth
    fastd = ",\n    ".join(
        f"CASE WHEN count(stoch_fastk_{m}) OVER ({last(k3)}) = {k3} THEN avg(stoch_fastk_{m}) "
        f"OVER ({last(k3)}) END AS stoch_fastd_{m}" for m in names.stochastic)
    slowd = ",\n    ".join(
        f"CASE WHEN count(stoch_fastd_{m}) OVER ({last(k3)}) = {k3} THEN avg(stoch_fastd_{m}) "
        f"OVER ({last(k3)}) END AS stoch_slowd_{m}" for m in names.stochastic)
    vol_n = windows.volatility
    eps = _d(windows.volume_eps)
    vchg = ",\n    ".join(
        f"ln(1 + volume + {eps}) - ln(1 + lag(volume, {n}) OVER ({w}) + {eps}) AS vol_change_{m}"
        for n, m in zip(windows.volume_change, names.volume_change))
    vm = windows.volume_mean
    return f"""
f_base AS (
  SELECT *, row_number() OVER ({w}) - 1 AS rn,
         lag(close) OVER ({w}) AS prev_close,
         lead(close) OVER ({w}) AS next_close,
         (high + low + close) / {_d(3.0)} AS tp
  FROM {source}
),
f_step1 AS (
  SELECT *,
    CASE WHEN prev_close <> 0 AND close / prev_close > 0 THEN ln(close / prev_close) END AS log_return,
    CASE WHEN close <> 0 AND next_close / close > 0 THEN ln(next_close / close) END AS forward_return,
    greatest(coalesce(close - prev_close, 0), 0) AS gain,
    greatest(coalesce(prev_close - close, 0), 0) AS loss,
    {roc}
  FROM f_base
),
f_step2 AS (
  SELECT *,
    CASE WHEN rn >= {s - 1} THEN {_ema('close', 2.0 / (s + 1), upto)} END AS ema_s,
    CASE WHEN rn >= {L - 1} THEN {_ema('close', 2.0 / (L + 1), upto)} END AS ema_l,
    CASE WHEN rn >= {fast - 1} THEN {_ema('close', 2.0 / (fast + 1), upto)} END AS ema_fast,
    CASE WHEN rn >= {slow - 1} THEN {_ema('close', 2.0 / (slow + 1), upto)} END AS ema_slow,
    {rsi_s},
    {cci_lists},
    {bb_stats},
    {fastk},
    CASE WHEN count(log_return) OVER ({last(vol_n)}) = {vol_n}
         THEN stddev_samp(log_return) OVER ({last(vol_n)}) END AS volatility_{names.volatility},
    CASE WHEN count(volume) OVER ({last(vm)}) = {vm}
         THEN avg(volume) OVER ({last(vm)}) END AS net_volume_{names.volume_mean},
    {vchg}
  FROM f_step1
),
f_step3 AS (
  SELECT *,
    ema_s - ema_l AS ema_diff_{sn}_{ln},
    CASE WHEN ema_l <> 0 THEN ema_s / ema_l - 1 END AS ema_ratio_{sn}_{ln},
    {rsi},
    ema_fast - ema_slow AS macd_m,
    {cci_means},
    {bb},
    {fastd}
  FROM f_step2
),
f_step4 AS (
  SELECT *,
    {rsi_lag},
    count(macd_m) OVER ({upto}) - 1 AS macd_i,
    {_ema('macd_m', 2.0 / (sig + 1), upto, filtered=True)} AS macd_sig,
    {cci},
    {slowd}
  FROM f_step3
),
f_step5 AS (
  SELECT *,
    CASE WHEN macd_m IS NOT NULL AND macd_i >= {sig - 1} THEN macd_m - macd_sig END AS macd_hist,
    {", ".join(f"stoch_fastk_{m} - stoch_slowd_{m} AS stoch_hist_{m}" for m in names.stochastic)}
  FROM f_step4
),
features AS (
  SELECT *,
    lag(macd_hist, {windows.lag}) OVER ({w}) AS macd_hist_lag{windows.lag},
    CASE WHEN forward_return > {_d(0.01)} THEN 1 WHEN forward_return < {_d(-0.01)} THEN -1 ELSE 0 END
      AS label_ternary,
    CASE WHEN forward_return > {_d(0.01)} THEN 1 WHEN forward_return < {_d(-0.01)} THEN 0 END AS label
  FROM f_step5
)
"""


FEATURE_LIST = ", ".join(FEATURE_COLUMNS)
_FEATURES_NOT_NULL = " AND ".join(f"{c} IS NOT NULL" for c in FEATURE_LIST.split(", "))

BAR_CTES = CURATED_CANDLES_SQL + "," + FOUR_HOUR_BARS_SQL
FEATURE_CTES = BAR_CTES + "," + features_sql("bars", ("venue", "pair"), "bar_start")


def validation_ctes(params: ValidationParams = ValidationParams()) -> str:
    """CTEs ``dataset``, ``kept`` (with next_return) and ``folds`` after
    FEATURE_CTES."""
    k, size = params.n_splits, params.test_size
    return f"""
dataset AS (
  SELECT venue, pair, bar_start, {FEATURE_LIST}, close, label
  FROM features WHERE label IS NOT NULL AND {_FEATURES_NOT_NULL}
),
kept AS (
  SELECT *,
    CASE WHEN close <> 0 AND lead(close) OVER w / close > 0 THEN ln(lead(close) OVER w / close) END
      AS next_return,
    row_number() OVER w - 1 AS row_index,
    count(*) OVER (PARTITION BY venue, pair) AS n_rows
  FROM dataset
  WINDOW w AS (PARTITION BY venue, pair ORDER BY bar_start)
),
folds AS (
  SELECT kept.*, CAST(f.fold AS INTEGER) AS fold,
         CASE WHEN row_index < n_rows - ({k + 1} - f.fold) * {size} THEN 'train' ELSE 'test' END AS role
  FROM kept, range(1, {k + 1}) AS f(fold)
  WHERE least({params.max_splits}, floor((n_rows - {params.min_train}) / {size})) >= {k}
    AND row_index < n_rows - ({k + 1} - f.fold) * {size} + {size}
)
"""


def strategy_ctes(params: StrategyParams = StrategyParams()) -> str:
    """CTEs ``scores``, ``positions``, ``equity``, ``model_roi``, ``bh_roi``,
    ``sts_roi`` and ``roi_report`` after ``folds``."""
    fee_log = _d(__import__("math").log1p(-params.fee))
    n = params.rsi_window
    a = 1.0 / n
    return f"""
test_rows AS (SELECT * FROM folds WHERE role = 'test'),
scores AS (
  SELECT venue, pair, fold, bar_start, label, next_return, close, m.model,
         CASE m.model WHEN 'momentum' THEN round(rsi_14 / {_d(100.0)}, 6)
                      ELSE round(1 - stoch_fastk_14 / {_d(100.0)}, 6) END AS proba
  FROM test_rows, (VALUES ('momentum'), ('reversion')) AS m(model)
),
signals AS (
  SELECT *, CAST(proba >= {_d(0.5)} AS INTEGER) AS pred,
         CASE WHEN proba < {_d(params.sell_threshold)} THEN -1
              WHEN proba >= {_d(params.buy_threshold)} THEN 1 ELSE 0 END AS signal
  FROM scores
),
sts_base AS (
  SELECT *, row_number() OVER w - 1 AS rn,
         greatest(coalesce(close - lag(close) OVER w, 0), 0) AS gain,
         greatest(coalesce(lag(close) OVER w - close, 0), 0) AS loss
  FROM test_rows WINDOW w AS (PARTITION BY venue, pair, fold ORDER BY bar_start)
),
sts_smooth AS (
  SELECT *,
    list_reduce(list(gain) OVER w, lambda acc, v: acc * {_d(1 - a)} + v * {_d(a)}) AS su,
    list_reduce(list(loss) OVER w, lambda acc, v: acc * {_d(1 - a)} + v * {_d(a)}) AS sd
  FROM sts_base
  WINDOW w AS (PARTITION BY venue, pair, fold ORDER BY bar_start
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
sts_signals AS (
  SELECT venue, pair, fold, bar_start, label, next_return, close, 'STS' AS model,
         CASE WHEN rsi > {_d(params.rsi_overbought)} THEN -1
              WHEN rsi < {_d(params.rsi_oversold)} THEN 1 ELSE 0 END AS signal
  FROM (SELECT *, CASE WHEN rn >= {n - 1} THEN CASE WHEN sd = 0 THEN {_d(100.0)}
                  ELSE {_d(100.0)} - {_d(100.0)} / (1 + su / sd) END END AS rsi FROM sts_smooth)
),
all_signals AS (
  SELECT venue, pair, fold, model, bar_start, next_return, signal FROM signals
  UNION ALL
  SELECT venue, pair, fold, model, bar_start, next_return, signal FROM sts_signals
),
positions AS (
  SELECT *, abs(position - coalesce(lag(position) OVER w, 0)) AS trade
  FROM (
    SELECT *, coalesce(last_value(CASE WHEN signal = 1 THEN 1 WHEN signal = -1 THEN 0 END IGNORE NULLS)
               OVER (PARTITION BY venue, pair, fold, model ORDER BY bar_start
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS position
    FROM all_signals)
  WINDOW w AS (PARTITION BY venue, pair, fold, model ORDER BY bar_start)
),
growth AS (
  SELECT *, next_return AS ret,
         trade * {fee_log} + CASE WHEN position = 1 THEN next_return ELSE 0 END AS g,
         CAST(position = 1 AND next_return IS NULL AS INTEGER) AS broken
  FROM positions
),
equity AS (
  SELECT *, CASE WHEN max(broken) OVER wc = 0 THEN {_d(params.start_equity)} * exp(sum(g) OVER wc) END
           AS equity
  FROM growth
  WINDOW wc AS (PARTITION BY venue, pair, fold, model ORDER BY bar_start
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
model_roi AS (
  SELECT venue, pair, fold, model, CASE WHEN max(broken) = 0 THEN exp(sum(g)) - 1 END AS roi
  FROM growth GROUP BY venue, pair, fold, model
),
bh_roi AS (
  SELECT venue, pair, fold, 'B&H' AS model,
         CASE WHEN arg_min(close, bar_start) <> 0 THEN
           (arg_max(close, bar_start) - arg_min(close, bar_start)) / arg_min(close, bar_start) END AS roi
  FROM test_rows GROUP BY venue, pair, fold
),
roi_report AS (
  SELECT * FROM model_roi UNION ALL SELECT * FROM bh_roi
),
roi_avgs AS (
  SELECT model, venue, pair, avg(roi) AS mean_roi, count(roi) AS folds_used
  FROM roi_report GROUP BY model, venue, pair
),
roi_ranked AS (
  SELECT *, CAST(row_number() OVER (ORDER BY mean_roi DESC NULLS LAST, model, venue, pair) AS INTEGER)
           AS rank
  FROM roi_avgs
),
roi_cells AS (
  SELECT model, venue, pair, round_even(mean_roi * 1000, 0) / 1000 AS roi_cell FROM roi_ranked
),
roi_pivot AS (
  SELECT *, avg(roi_cell) OVER (PARTITION BY model) AS avg_roi FROM roi_cells
),
metrics AS (
  SELECT venue, pair, fold, model, count(*) AS rows,
         avg(CAST(pred = label AS DOUBLE)) AS accuracy,
         CASE WHEN sum(label) > 0 AND sum(1 - label) > 0 THEN
           sum(CASE WHEN label = 1 THEN neg_below + neg_tied / 2.0 END)
             / (CAST(sum(label) AS DOUBLE) * CAST(sum(1 - label) AS DOUBLE)) END AS auc
  FROM (
    SELECT s.*,
      (SELECT count(*) FROM signals o WHERE o.venue = s.venue AND o.pair = s.pair AND o.fold = s.fold
         AND o.model = s.model AND o.label = 0 AND o.proba < s.proba) AS neg_below,
      (SELECT count(*) FROM signals o WHERE o.venue = s.venue AND o.pair = s.pair AND o.fold = s.fold
         AND o.model = s.model AND o.label = 0 AND o.proba = s.proba) AS neg_tied
    FROM signals s)
  GROUP BY venue, pair, fold, model
)
"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


_F = FEATURE_LIST
KEYS = "venue, pair, bar_start"


def pipeline_sql(select: str, params: ValidationParams = ValidationParams(),
                 strategy: StrategyParams = StrategyParams()) -> str:
    """A SELECT over every CTE of the stand-in validation run."""
    return _with(FEATURE_CTES, validation_ctes(params), strategy_ctes(strategy)) + select


RESAMPLE_BARS_4H_SQL = _with(BAR_CTES) + "SELECT * FROM bars"
LOG_RETURN_SQL = _with(FEATURE_CTES) + f"SELECT {KEYS}, close, log_return FROM features"
FORWARD_RETURN_SQL = _with(FEATURE_CTES) + f"SELECT {KEYS}, close, forward_return FROM features"
ROC_FEATURES_SQL = _with(FEATURE_CTES) + f"SELECT {KEYS}, roc_1, roc_3, roc_42 FROM features"
EMA_CROSS_SQL = _with(FEATURE_CTES) + f"SELECT {KEYS}, ema_diff_84_168, ema_ratio_84_168 FROM features"
RSI_FEATURES_SQL = _with(FEATURE_CTES) + (
    f"SELECT {KEYS}, rsi_8, rsi_14, rsi_26, rsi_8_lag2, rsi_14_lag2, rsi_26_lag2 FROM features")
MACD_HISTOGRAM_SQL = _with(FEATURE_CTES) + f"SELECT {KEYS}, macd_hist, macd_hist_lag2 FROM features"
CCI_FEATURES_SQL = _with(FEATURE_CTES) + f"SELECT {KEYS}, cci_10, cci_20 FROM features"
BOLLINGER_FEATURES_SQL = _with(FEATURE_CTES) + (
    f"SELECT {KEYS}, bb_pctb_10, bb_bw_10, bb_pctb_20, bb_bw_20 FROM features")
STOCHASTIC_FEATURES_SQL = _with(FEATURE_CTES) + (
    f"SELECT {KEYS}, stoch_fastk_8, stoch_fastd_8, stoch_slowd_8, stoch_hist_8, "
    "stoch_fastk_14, stoch_fastd_14, stoch_slowd_14, stoch_hist_14 FROM features")
REALIZED_VOLATILITY_SQL = _with(FEATURE_CTES) + f"SELECT {KEYS}, volatility_20 FROM features"
VOLUME_FEATURES_SQL = _with(FEATURE_CTES) + (
    f"SELECT {KEYS}, net_volume_42, vol_change_42, vol_change_84 FROM features")
FEATURE_MATRIX_SQL = _with(FEATURE_CTES) + f"SELECT {KEYS}, {_F} FROM features"
EMA_SERIES_SQL = _with(BAR_CTES, f"""
e AS (
  SELECT venue, pair, bar_start, row_number() OVER w - 1 AS rn,
    {_ema('close', 2 / 13, 'w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW')} AS e12,
    {_ema('close', 2 / 27, 'w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW')} AS e26,
    {_ema('close', 2 / 85, 'w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW')} AS e84,
    {_ema('close', 2 / 169, 'w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW')} AS e168
  FROM bars WINDOW w AS (PARTITION BY venue, pair ORDER BY bar_start)
)""") + (
    "SELECT venue, pair, bar_start, CASE WHEN rn >= 11 THEN e12 END AS ema_12, "
    "CASE WHEN rn >= 25 THEN e26 END AS ema_26, CASE WHEN rn >= 83 THEN e84 END AS ema_84, "
    "CASE WHEN rn >= 167 THEN e168 END AS ema_168 FROM e")
SIGNED_LOG1P_TRANSFORM_SQL = _with(FEATURE_CTES) + "SELECT venue, pair, bar_start, " + ", ".join(
    f"sign({c}) * ln(1 + abs({c})) AS {c}" for c in (
        "ema_ratio_84_168", "bb_bw_10", "bb_bw_20", "volatility_20", "net_volume_42",
        "vol_change_42", "vol_change_84")) + " FROM features"
DIRECTION_LABELS_SQL = _with(FEATURE_CTES) + (
    f"SELECT {KEYS}, forward_return, label_ternary, label FROM features")
RSI_SIGNALS_SQL = _with(FEATURE_CTES) + (
    f"SELECT {KEYS}, rsi_14, CASE WHEN rsi_14 > 70 THEN -1 WHEN rsi_14 < 30 THEN 1 ELSE 0 END AS signal "
    "FROM features")
HOURLY_FEATURE_MATRIX_SQL = _with(
    CURATED_CANDLES_SQL,
    """
hourly AS (
  SELECT venue, pair, open_time AS bar_start, open, high, low, close, coalesce(volume, 0.0) AS volume
  FROM curated
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
)""",
    features_sql("hourly", ("venue", "pair"), "bar_start", ONE_HOUR),
) + f"SELECT {KEYS}, {_F} FROM features"

LABELLED_DATASET_SQL = _with(FEATURE_CTES, validation_ctes()) + f"SELECT {KEYS}, {_F}, close, label FROM dataset"
LABEL_BALANCE_REPORT_SQL = _with(FEATURE_CTES) + f"""
SELECT venue, pair, count(*) AS bars,
  count(*) FILTER (WHERE label_ternary = 1) AS up,
  count(*) FILTER (WHERE label_ternary = -1) AS down,
  count(*) FILTER (WHERE label_ternary = 0) AS neutral,
  count(*) FILTER (WHERE label IS NOT NULL AND {_FEATURES_NOT_NULL}) AS kept,
  CASE WHEN count(*) FILTER (WHERE label_ternary <> 0) > 0 THEN
    CAST(count(*) FILTER (WHERE label_ternary = 1) AS DOUBLE)
    / count(*) FILTER (WHERE label_ternary <> 0) END AS up_share
FROM features GROUP BY venue, pair
"""


def symbol_eligibility_sql(params: ValidationParams = ValidationParams()) -> str:
    return _with(FEATURE_CTES, validation_ctes(params)) + f"""
SELECT venue, pair, count(*) AS n_rows,
  CAST(least({params.max_splits}, floor((count(*) - {params.min_train}) / {params.test_size})) AS BIGINT)
    AS n_splits,
  least({params.max_splits}, floor((count(*) - {params.min_train}) / {params.test_size})) >= {params.n_splits}
    AS eligible
FROM dataset GROUP BY venue, pair
"""


SYMBOL_ELIGIBILITY_SQL = symbol_eligibility_sql()
ELIGIBLE_SERIES_LIST_SQL = f"""
WITH e AS ({SYMBOL_ELIGIBILITY_SQL}),
roles AS (SELECT * FROM (VALUES ('used', true), ('skipped', false)) AS r(role, eligible))
SELECT role,
  coalesce((SELECT list(venue || '/' || pair ORDER BY venue || '/' || pair) FROM e
            WHERE e.eligible = roles.eligible), []) AS series,
  CAST((SELECT count(*) FROM e WHERE e.eligible = roles.eligible) AS INTEGER) AS count
FROM roles
"""
NEXT_KEPT_RETURN_SQL = _with(FEATURE_CTES, validation_ctes()) + f"SELECT {KEYS}, close, next_return FROM kept"
WALK_FORWARD_FOLDS_SQL = _with(FEATURE_CTES, validation_ctes()) + (
    "SELECT venue, pair, fold, bar_start, row_index, role FROM folds")


def scaled_sql(params: ValidationParams = ValidationParams(), grouped: bool = False) -> str:
    log_cols = ("ema_ratio_84_168", "bb_bw_10", "bb_bw_20", "volatility_20", "net_volume_42",
                "vol_change_42", "vol_change_84")
    bounded = tuple(c for c in FEATURE_LIST.split(", ") if c.startswith(("rsi_", "stoch_", "bb_pctb_")))
    cols = []
    for c in FEATURE_LIST.split(", "):
        if grouped and c in bounded:
            cols.append(c)
            continue
        x = f"(sign({c}) * ln(1 + abs({c})))" if grouped and c in log_cols else c
        mu = f"avg(CASE WHEN role = 'train' THEN {x} END) OVER g"
        sd = f"stddev_pop(CASE WHEN role = 'train' THEN {x} END) OVER g"
        cols.append(f"({x} - {mu}) / (CASE WHEN {sd} = 0 THEN 1 ELSE {sd} END) AS {c}")
    return _with(FEATURE_CTES, validation_ctes(params)) + (
        "SELECT venue, pair, fold, bar_start, role, " + ", ".join(cols) + ", label FROM folds "
        "WINDOW g AS (PARTITION BY venue, pair, fold)")


STANDARD_SCALE_FOLDS_SQL = scaled_sql()
COLUMN_TRANSFORM_SCALING_SQL = scaled_sql(grouped=True)
PREDICTED_SIGNALS_SQL = pipeline_sql(
    "SELECT venue, pair, fold, model, bar_start, label, proba, pred, signal FROM signals")
CLASSIFICATION_METRICS_SQL = pipeline_sql(
    "SELECT venue, pair, fold, model, rows, accuracy, auc FROM metrics")
POSITION_STATE_SQL = pipeline_sql(
    "SELECT venue, pair, fold, model, bar_start, signal, CAST(position AS INTEGER) AS position, "
    "CAST(trade AS INTEGER) AS trade FROM positions WHERE model <> 'STS'")
EQUITY_CURVE_SQL = pipeline_sql(
    "SELECT venue, pair, fold, model, bar_start, CAST(position AS INTEGER) AS position, ret, equity "
    "FROM equity WHERE model <> 'STS'")
STRATEGY_ROI_SQL = pipeline_sql("SELECT * FROM model_roi WHERE model <> 'STS'")
TRADE_COST_SUMMARY_SELECT = ("""
SELECT venue, pair, fold, model, CAST(sum(trade) AS BIGINT) AS trades,
  CASE WHEN max(CASE WHEN trade = 1 AND prev_equity IS NULL THEN 1 ELSE 0 END) = 0 THEN
    coalesce(sum(CASE WHEN trade = 1 THEN prev_equity * CAST(0.001 AS DOUBLE) END), 0.0) END AS fees,
  count(*) FILTER (WHERE position = 1) AS time_long
FROM (SELECT *, CASE WHEN row_number() OVER w = 1 THEN CAST(1000 AS DOUBLE) ELSE lag(equity) OVER w END
              AS prev_equity
      FROM equity WHERE model <> 'STS'
      WINDOW w AS (PARTITION BY venue, pair, fold, model ORDER BY bar_start))
GROUP BY venue, pair, fold, model
""")
TRADE_COST_SUMMARY_SQL = pipeline_sql(TRADE_COST_SUMMARY_SELECT)
BUY_HOLD_ROI_SQL = pipeline_sql("SELECT * FROM bh_roi")
RSI_STRATEGY_ROI_SQL = pipeline_sql("SELECT * FROM model_roi WHERE model = 'STS'")
STRATEGY_ROI_REPORT_SQL = pipeline_sql("SELECT * FROM roi_report")
MODEL_AVERAGES_SELECT = ("""
SELECT model, count(*) AS groups, avg(accuracy) AS mean_accuracy, avg(auc) AS mean_auc,
  CAST(row_number() OVER (ORDER BY avg(auc) DESC NULLS LAST, model) AS INTEGER) AS rank
FROM metrics GROUP BY model
""")
MODEL_AVERAGES_SQL = pipeline_sql(MODEL_AVERAGES_SELECT)
ROI_AVERAGES_SQL = pipeline_sql("SELECT model, venue, pair, mean_roi, folds_used, rank FROM roi_ranked")
ROI_PIVOT_TABLE_SQL = pipeline_sql("SELECT model, venue, pair, roi_cell, avg_roi FROM roi_pivot")
ROI_ABS_MAX_SQL = pipeline_sql("SELECT max(abs(roi_cell)) AS abs_max, count(roi_cell) AS cells FROM roi_pivot")

# ---- curation and quality -----------------------------------------------------

CANDLE_FEED_INGEST_SQL = _with(CURATED_CANDLES_SQL) + "SELECT * FROM curated"
CANDLE_QUARANTINE_SQL = _with(CURATED_CANDLES_SQL) + (
    "SELECT venue, pair, open_time, open, high, low, close, volume, ingested_at, reason "
    "FROM classified WHERE reason IS NOT NULL")
_VERSIONS = """
versions AS (
  SELECT venue, upper(trim(pair)) AS pair, open_time, open, high, low, close, volume, trades,
         count(*) AS c, min(ingested_at) AS fi, max(ingested_at) AS li
  FROM candles GROUP BY ALL
),
restated AS (
  SELECT venue, pair, open_time, count(*) AS versions, sum(c) AS deliveries,
         min(fi) AS first_ingested_at, max(li) AS last_ingested_at,
         min(close) AS min_close, max(close) AS max_close
  FROM versions GROUP BY venue, pair, open_time HAVING count(*) >= 2
)"""
RESTATEMENT_AUDIT_SQL = _with(_VERSIONS) + (
    "SELECT venue, pair, open_time, versions, CAST(deliveries AS BIGINT) AS deliveries, "
    "first_ingested_at, last_ingested_at, min_close, max_close FROM restated")
LATE_DELIVERY_STATS_SQL = _with(_VERSIONS, """
exact AS (SELECT *, count(*) AS c FROM candles GROUP BY ALL),
daily AS (
  SELECT venue, CAST(open_time AS DATE) AS day, sum(c) AS rows,
    sum(CASE WHEN ingested_at > open_time + INTERVAL 2 HOUR THEN c ELSE 0 END) AS late_rows,
    sum(c) - count(*) AS exact_repeats,
    max(CAST(epoch_us(ingested_at) - epoch_us(open_time) - 3600000000 AS DOUBLE)) / 3600000000.0
      AS max_delay_hours
  FROM exact GROUP BY venue, CAST(open_time AS DATE)
),
rk AS (SELECT venue, CAST(open_time AS DATE) AS day, count(*) AS n FROM restated GROUP BY ALL)""") + """
SELECT d.venue, d.day, CAST(rows AS BIGINT) AS rows, CAST(late_rows AS BIGINT) AS late_rows,
  CAST(exact_repeats AS BIGINT) AS exact_repeats, CAST(coalesce(rk.n, 0) AS BIGINT) AS restated_keys,
  max_delay_hours
FROM daily d LEFT JOIN rk ON d.venue = rk.venue AND d.day = rk.day
"""
HOURLY_GAP_REPORT_SQL = _with(CURATED_CANDLES_SQL) + """
SELECT venue, pair, open_time + INTERVAL 1 HOUR AS gap_start, nxt AS gap_end,
  CAST((epoch_us(nxt) - epoch_us(open_time)) / 3600000000 AS BIGINT) - 1 AS missing_hours
FROM (SELECT venue, pair, open_time, lead(open_time) OVER (PARTITION BY venue, pair ORDER BY open_time) AS nxt
      FROM curated)
WHERE nxt > open_time + INTERVAL 1 HOUR
"""
LISTING_COVERAGE_CHECK_SQL = _with(CURATED_CANDLES_SQL, """
reg AS (SELECT DISTINCT venue, pair, listed_at, delisted_at, status FROM listings),
feed AS (
  SELECT c.venue, c.pair, count(*) AS candles, min(open_time) AS first_open, max(open_time) AS last_open,
    sum(CASE WHEN r.listed_at IS NULL THEN NULL
             WHEN open_time < r.listed_at OR (r.delisted_at IS NOT NULL AND open_time >= r.delisted_at)
             THEN 1 ELSE 0 END) AS outside_listing
  FROM curated c LEFT JOIN reg r ON c.venue = r.venue AND c.pair = r.pair
  GROUP BY c.venue, c.pair
)""") + """
SELECT coalesce(f.venue, r.venue) AS venue, coalesce(f.pair, r.pair) AS pair,
  f.venue IS NOT NULL AS in_feed, r.venue IS NOT NULL AS in_listings,
  CAST(coalesce(f.candles, 0) AS BIGINT) AS candles, f.first_open, f.last_open,
  CASE WHEN r.venue IS NOT NULL THEN CAST(coalesce(f.outside_listing, 0) AS BIGINT) END AS outside_listing,
  r.status
FROM feed f FULL OUTER JOIN reg r ON f.venue = r.venue AND f.pair = r.pair
"""

# ---- wide export --------------------------------------------------------------

WIDE_COLUMN_RENAME_SQL = """
WITH cols AS (
  SELECT CAST(row_number() OVER () AS INTEGER) AS position, column_name AS source
  FROM (DESCRIBE candles_wide)
)
SELECT position, source,
  CASE WHEN source = 'open_dt' THEN 'datetime'
       ELSE substr(source, strpos(source, '_') + 1) || '-'
            || upper(substr(source, 1, strpos(source, '_') - 5)) END AS target,
  CASE WHEN source <> 'open_dt' THEN upper(substr(source, 1, strpos(source, '_') - 5)) END AS symbol,
  CASE WHEN source <> 'open_dt' THEN substr(source, strpos(source, '_') + 1) END AS field
FROM cols
"""
WIDE_EXPORT_NULL_PROFILE_SQL = """
WITH counts AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM candles_wide)
                ON COLUMNS(*) INTO NAME column_name VALUE non_null),
total AS (SELECT count(*) AS n FROM candles_wide)
SELECT column_name, CAST(non_null AS BIGINT) AS non_null, CAST(n - non_null AS BIGINT) AS null_count,
  CAST(n AS BIGINT) AS total_rows, min(non_null) OVER () < n AS any_null_in_table
FROM counts, total
"""
WIDE_DUPLICATE_HOURS_SQL = """
SELECT open_dt, CAST(sum(c) AS BIGINT) AS copies, CAST(count(*) AS BIGINT) AS distinct_versions,
  count(*) > 1 AS conflicting
FROM (SELECT *, count(*) AS c FROM candles_wide GROUP BY ALL)
GROUP BY open_dt HAVING sum(c) >= 2
"""
_WIDE_LONG = r"""
wide_rows AS (
  SELECT DISTINCT * FROM candles_wide
),
wide_ok AS (
  SELECT * FROM wide_rows
  WHERE regexp_full_match(open_dt, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    AND try_cast(open_dt AS TIMESTAMP) IS NOT NULL
    AND open_dt IN (SELECT open_dt FROM wide_rows GROUP BY open_dt HAVING count(*) = 1)
),
cells AS (
  SELECT * FROM wide_ok UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (open_dt))))
),
long AS (
  SELECT upper(substr(name, 1, strpos(name, '_') - 5)) AS symbol,
         CAST(open_dt AS TIMESTAMP) AS datetime,
         max(value) FILTER (WHERE substr(name, strpos(name, '_') + 1) = 'open') AS open,
         max(value) FILTER (WHERE substr(name, strpos(name, '_') + 1) = 'high') AS high,
         max(value) FILTER (WHERE substr(name, strpos(name, '_') + 1) = 'low') AS low,
         max(value) FILTER (WHERE substr(name, strpos(name, '_') + 1) = 'close') AS close,
         max(value) FILTER (WHERE substr(name, strpos(name, '_') + 1) = 'volume') AS volume
  FROM cells GROUP BY 1, 2
)"""
WIDE_EXPORT_INGEST_SQL = _with(_WIDE_LONG) + "SELECT * FROM long"
FIRST_ROWS_PREVIEW_SQL = _with(_WIDE_LONG) + """
SELECT CAST(row_number() OVER (ORDER BY datetime, symbol) AS INTEGER) AS row_number, *
FROM (SELECT * FROM long ORDER BY datetime, symbol LIMIT 5)
"""
_WIDE_BARS = """
wide_bucketed AS (
  SELECT *, date_trunc('day', datetime)
            + to_hours(CAST(floor(hour(datetime) / 4) * 4 AS BIGINT)) AS bucket
  FROM long
),
wide_bars_raw AS (
  SELECT symbol, bucket AS datetime,
         arg_min(open, datetime) FILTER (WHERE open IS NOT NULL) AS o,
         max(high) AS h, min(low) AS l,
         arg_max(close, datetime) FILTER (WHERE close IS NOT NULL) AS c,
         coalesce(sum(volume), 0.0) AS v
  FROM wide_bucketed GROUP BY symbol, bucket
),
wide_bars AS (
  SELECT symbol, datetime, o AS open, h AS high, l AS low, c AS close, v AS volume
  FROM wide_bars_raw WHERE o IS NOT NULL AND h IS NOT NULL AND l IS NOT NULL AND c IS NOT NULL
)"""
WIDE_EXPORT_BARS_SQL = _with(_WIDE_LONG, _WIDE_BARS) + "SELECT * FROM wide_bars"
WIDE_EXPORT_FEATURE_MATRIX_SQL = _with(
    _WIDE_LONG, _WIDE_BARS, features_sql("wide_bars", ("symbol",), "datetime")
) + f"SELECT symbol, datetime, {_F} FROM features"

# Bars of the stream job: deliveries more than 25 hours after their hour are
# left out before curation.
_ON_TIME_CURATED = CURATED_CANDLES_SQL.replace(
    "  FROM candles\n", "  FROM candles WHERE ingested_at <= open_time + INTERVAL 25 HOUR\n", 1)
RESAMPLE_BARS_STREAM_SQL = _with(_ON_TIME_CURATED + "," + FOUR_HOUR_BARS_SQL) + "SELECT * FROM bars"
