import datetime as dt
import math
import random

import pytest

from candela.config import FEATURE_COLUMNS, FeatureWindows
from candela.operators import indicators as ind
from candela.operators.features import feature_matrix, with_features
from candela.operators.windows import exp_smooth

T0 = dt.datetime(2024, 1, 1)
CLOSES = [10, 12, 11, 14, 13, 13]
VOLUMES = [1, 3, 0, 7, 2, 9]


def _bars(spark, series, spread=None):
    """Bars with close = c * scale, high and low ``spread`` (default: scale) away."""
    rows = []
    for sym, closes, vols, scale in series:
        half = scale if spread is None else spread
        for i, (c, v) in enumerate(zip(closes, vols)):
            c = c * scale
            rows.append((sym, T0 + dt.timedelta(hours=4 * i), float(c), c + half, c - half, float(c), float(v)))
    return spark.createDataFrame(
        rows, "s string, t timestamp_ntz, open double, high double, low double, close double, volume double")


def _all_windows_three(df):
    k, o = ["s"], "t"
    out = ind.row_index(df, k, o)
    out = ind.with_roc(out, k, o, [1], ["roc"])
    out = ind.with_ema(out, k, o, [3], names=["ema"])
    out = ind.with_rsi(out, k, o, [3], names=["rsi"])
    out = ind.with_cci(out, k, o, [3], names=["cci"])
    out = ind.with_bollinger(out, k, o, [3], names_pctb=["pctb"], names_bw=["bw"])
    out = ind.with_stochastic(out, k, o, [3])
    out = ind.with_log_return(out, k, o)
    out = ind.with_volatility(out, k, o, 3, name="vol")
    out = ind.with_volume_features(out, k, o, 3, [3], mean_name="nv", change_names=["vc"])
    return out


EXPECTED = {  # worked values of the indicator definitions, windows of 3 (roc 1)
    "roc": [None, 20, -8.333333, 27.272727, -7.142857, 0],
    "ema": [None, None, 11, 12.5, 12.75, 12.875],
    "rsi": [None, None, 57.142857, 85.365854, 64.220183, 64.220183],
    "cci": [None, None, 0, 100, 20, -50],
    "pctb": [None, None, 0.5, 0.834077, 0.566815, 0.323223],
    "bw": [None, None, 29.690785, 40.450350, 39.385867, 14.142136],
    "stoch_fastk_3": [None, None, 50, 80, 60, 33.333333],
    "vol": [None, None, None, 0.174976, 0.185858, 0.164847],
    "nv": [None, None, 1.333333, 3.333333, 3, 6],
    "vc": [None, None, None, 1.386294, -0.287682, 2.302585],
}


def test_worked_values_and_series_isolation(spark):
    df = _bars(spark, [("A", CLOSES, VOLUMES, 1.0), ("B", CLOSES, VOLUMES, 1000.0)])
    rows = _all_windows_three(df).orderBy("s", "t").collect()
    a = [r for r in rows if r.s == "A"]
    for col, values in EXPECTED.items():
        for r, want in zip(a, values):
            got = r[col]
            if want is None:
                assert got is None, (col, r.t, got)
            else:
                assert got == pytest.approx(want, abs=1e-6), (col, r.t, got)
    # The second series, at 1000 times the price, has the same scale-free values.
    b = [r for r in rows if r.s == "B"]
    for col in ("roc", "rsi", "cci", "pctb", "bw", "stoch_fastk_3", "vol", "vc"):
        for ra, rb in zip(a, b):
            assert (ra[col] is None) == (rb[col] is None)
            if ra[col] is not None:
                assert rb[col] == pytest.approx(ra[col], rel=1e-9, abs=1e-9)


def test_constant_prices(spark):
    df = _bars(spark, [("C", [5] * 8, [1] * 8, 1.0)], spread=0.0)
    rows = _all_windows_three(df).orderBy("t").collect()
    last = rows[-1]
    assert last.rsi == 100.0
    assert last.bw == 0.0
    assert last.vol == 0.0
    assert last.cci is None and last.pctb is None and last.stoch_fastk_3 is None


@pytest.mark.parametrize("segment_rows", [1, 7, 64, None])
def test_exp_smooth_matches_recurrence(spark, segment_rows):
    rng = random.Random(segment_rows or 0)
    rows = []
    for s in range(3):
        n = rng.randint(1, 300)
        for i in range(n):
            rows.append((f"s{s}", T0 + dt.timedelta(hours=i), rng.uniform(1, 1000)))
    df = spark.createDataFrame(rows, "s string, t timestamp_ntz, close double")
    df = ind.row_index(df, ["s"], "t")
    alphas = {"a": 0.05, "b": 2 / 13, "c": 0.9, "d": 1.0}
    out = exp_smooth(df, ["s"], "t", {k: ("close", a) for k, a in alphas.items()}, "_rn",
                     segment_rows=segment_rows).orderBy("s", "t").collect()
    state = {}
    for r in out:
        for k, a in alphas.items():
            prev = state.get((r.s, k))
            e = r.close if prev is None else (1 - a) * prev + a * r.close
            state[(r.s, k)] = e
            assert r[k] == pytest.approx(e, rel=1e-12), (k, r.s, r.t)


def test_feature_matrix_warm_up_and_no_nan(spark):
    rng = random.Random(3)
    closes = [100.0]
    for _ in range(399):
        closes.append(closes[-1] * math.exp(rng.gauss(0, 0.02)))
    vols = [rng.choice([0.0, rng.uniform(0, 50)]) for _ in closes]
    df = _bars(spark, [("X", closes, vols, 1.0)])
    out = feature_matrix(df, ["s"], "t").orderBy("t").collect()
    first_complete = next(i for i, r in enumerate(out) if all(r[c] is not None for c in FEATURE_COLUMNS))
    assert first_complete == 167  # the 168th bar
    for r in out:
        for c in FEATURE_COLUMNS:
            v = r[c]
            assert v is None or math.isfinite(v)


def test_feature_matrix_ignores_partitioning_and_other_series(spark):
    rng = random.Random(5)
    closes = [50 + rng.uniform(-5, 5) for _ in range(220)]
    vols = [rng.uniform(0, 9) for _ in closes]
    one = _bars(spark, [("X", closes, vols, 1.0)])
    two = _bars(spark, [("X", closes, vols, 1.0), ("Y", closes[::-1], vols, 3.0)]).repartition(7)
    a = feature_matrix(one, ["s"], "t").orderBy("t").collect()
    b = feature_matrix(two, ["s"], "t").filter("s = 'X'").orderBy("t").collect()
    for ra, rb in zip(a, b):
        for c in FEATURE_COLUMNS:
            assert (ra[c] is None) == (rb[c] is None)
            if ra[c] is not None:
                assert rb[c] == pytest.approx(ra[c], rel=1e-9, abs=1e-12)


def test_hourly_preset_names_follow_four_hour_names(spark):
    df = _bars(spark, [("X", [10 + i % 7 for i in range(50)], [1] * 50, 1.0)])
    windows = FeatureWindows(roc=(4, 12, 168))
    out = feature_matrix(df, ["s"], "t", windows)
    assert out.columns == ["s", "t", *FEATURE_COLUMNS]
    rows = out.orderBy("t").collect()
    assert rows[3].roc_1 is None and rows[4].roc_1 is not None


def test_features_of_extreme_prices_are_finite_or_missing(spark):
    t0 = dt.datetime(2024, 1, 1)
    closes = [(1e-300, 1e10, 5e-324, 1e300, 1.7e308)[i % 5] for i in range(200)]
    bars = spark.createDataFrame(
        [("v", "P", t0 + dt.timedelta(hours=4 * i), c, c, c, c, c) for i, c in enumerate(closes)],
        "venue string, pair string, bar_start timestamp_ntz, open double, high double, low double, close double, volume double")
    rows = feature_matrix(bars, ["venue", "pair"], "bar_start").collect()
    assert len(rows) == 200 and any(r.roc_1 is not None for r in rows) and any(r.roc_1 is None for r in rows[1:])
    assert all(r[c] is None or math.isfinite(r[c]) for r in rows for c in FEATURE_COLUMNS)


def test_rows_are_sorted_before_they_grow_wide(spark, capsys):
    """Exponential averages sort rows anew, which indicators over nearby rows need not pass through."""
    with_features(_bars(spark, [("a", CLOSES, VOLUMES, 1.0)]), ["s"], "t").explain()
    plan = capsys.readouterr().out
    assert "roc_42" in plan and "Sort [" in plan
    assert "roc_42" not in plan[plan.index("Sort ["):]
