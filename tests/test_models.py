"""Walk-forward classifiers on a planted signal: held-out accuracy, AUC,
probability range, one-class folds, and the logistic optimum."""

import numpy as np
import pytest

from pyspark.sql import functions as F

from candela.config import FEATURE_COLUMNS
from candela.operators import models
from candela.plans import models as plans
from candela.sources.files import finished

FEATS = ["x1", "x2", "x3"]
SCHEMA = ("venue string, pair string, fold int, bar_start timestamp_ntz, role string, "
          "x1 double, x2 double, x3 double, label int")


def _planted(spark, n_train=300, n_test=150, seed=7):
    """Two (series, fold) groups whose label follows x1 + 0.5 x2 plus noise
    (x3 is noise), and one group whose training rows are all one class."""
    import datetime as dt
    rng = np.random.default_rng(seed)
    rows = []
    t0 = dt.datetime(2024, 1, 1)
    for venue, pair, one_class in (("v1", "AAAUSDT", False), ("v2", "BBBUSDT", False),
                                   ("v3", "CCCUSDT", True)):
        for i in range(n_train + n_test):
            x = rng.normal(size=3)
            y = int(x[0] + 0.5 * x[1] + 0.3 * rng.normal() > 0)
            role = "train" if i < n_train else "test"
            if one_class and role == "train":
                y = 1
            rows.append((venue, pair, 1, t0 + dt.timedelta(hours=4 * i), role,
                         float(x[0]), float(x[1]), float(x[2]), y))
    return spark.createDataFrame(rows, SCHEMA)


def test_logistic_fit_is_the_l2_optimum():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 3))
    y = (x[:, 0] - x[:, 2] + rng.normal(size=200) > 0).astype(float)
    w = models.fit_logistic(x, y)
    xb = np.hstack([x, np.ones((200, 1))])
    p = models.sigmoid(xb @ w)
    grad = xb.T @ (p - y) + np.append(w[:-1], 0.0)   # intercept not penalised
    assert np.max(np.abs(grad)) < 1e-8


def _brute_cut(bins, y):
    """The feature and bin whose cut leaves the least squared error."""
    errors = {}
    for j in range(bins.shape[1]):
        for b in range(bins[:, j].max()):
            left = bins[:, j] <= b
            if left.any() and not left.all():
                errors[j, b] = sum(((y[s] - y[s].mean()) ** 2).sum() for s in (left, ~left))
    return errors


def test_stopped_fits_are_continued(spark, tmp_path, monkeypatch):
    """Groups finished before a stop keep their scores; a classifier with other scores shows which were fitted anew."""
    data = _planted(spark).withColumns({f: F.lit(0.0) for f in set(FEATURE_COLUMNS)}).cache()
    constant = lambda p: lambda x, y: lambda rows: np.full(len(rows), p)
    write, left = plans.write_part, [2]

    def stop(*args, **kwargs):
        if not left[0]:
            raise KeyboardInterrupt
        left[0] -= 1
        return write(*args, **kwargs)

    with monkeypatch.context() as stopped:
        stopped.setattr(plans, "write_part", stop)
        with pytest.raises(KeyboardInterrupt):
            plans.fitted_predictions(data, {"constant": constant(0.1)}, str(tmp_path), save_every=1)
    before = spark.read.schema(models.PREDICTION_SCHEMA).parquet(*finished(spark, f"{tmp_path}/constant"))
    kept = {r.venue for r in before.select("venue").distinct().collect()}
    got = plans.fitted_predictions(data, {"constant": constant(0.9)}, str(tmp_path), save_every=1)
    assert got.count() == 3 * 150
    for r in got.select("venue", "proba").distinct().collect():
        assert r.proba == (1.0 if r.venue == "v3" else 0.1 if r.venue in kept else 0.9)
