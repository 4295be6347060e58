"""Jobs around the fitted models, with small folds, against plain recomputation."""

import datetime as dt
import math

import numpy as np
import pytest

from candela.config import FEATURE_COLUMNS, ModelParams, ValidationParams
from candela.operators import models
from candela.plans import wide_export
from candela.plans import pipeline as pl
from candela.plans import queries as q
from candela.plans.models import scaled_folds, scaled_from_store, study_models
from candela.sources.files import write_table

FOLDS = ValidationParams(n_splits=5, test_size=20, min_train=60)
FEATS = list(FEATURE_COLUMNS)


@pytest.fixture(scope="module")
def frame(spark, sf001, tmp_path_factory):
    return write_table(q.frame(spark, sf001), str(tmp_path_factory.mktemp("bars") / "frame"))


@pytest.fixture(scope="module")
def scaled(frame, tmp_path_factory):
    return write_table(scaled_folds(pl.dataset(frame), FOLDS), str(tmp_path_factory.mktemp("folds") / "scaled"))


def test_wide_export_to_roi(spark, sf001, tmp_path):
    long = wide_export.long_table(spark, sf001)
    symbols = [r.symbol for r in long.select("symbol").distinct().orderBy("symbol").limit(2).collect()]
    small = study_models(ModelParams(forest_trees=5, boost_rounds=5))
    got = wide_export.symbol_report(spark, long.filter(long.symbol.isin(symbols)), str(tmp_path / "job"), FOLDS, small).toPandas()
    used = spark.read.parquet(str(tmp_path / "job" / "symbols")).count()
    assert used and len(got) and (got.groupby(["symbol", "model"]).fold.nunique() == 5).all()
    assert set(got.model) == {"LogisticRegression", "RandomForest", "GBT"}
    assert (got.test_start < got.test_end).all() and got.accuracy.between(0, 1).all() and got.buy_hold_roi.notna().all()


def test_folds_are_made_from_stored_rows(spark, tmp_path):
    """The task that copies rows into folds doesn't compute their features, too."""
    rng, start = np.random.default_rng(4), dt.datetime(2024, 1, 1)
    rows = [("v1", pair, start + dt.timedelta(hours=4 * i), float(5 + rng.random()), i % 2, *rng.normal(size=len(FEATS)).tolist())
            for pair, n in (("AAAUSDT", 170), ("BBBUSDT", 190), ("CCCUSDT", 30)) for i in range(n)]
    columns = ", ".join(f"{c} double" for c in FEATS)
    labelled = spark.createDataFrame(rows, f"venue string, pair string, bar_start timestamp_ntz, close double, label int, {columns}")
    got = scaled_from_store(labelled, str(tmp_path / "job"), FOLDS)
    files = got.inputFiles()
    assert files and all("/job/dataset/" in f for f in files)
    order = ["pair", "fold", "bar_start"]
    got, want = (df.toPandas().sort_values(order).reset_index(drop=True) for df in (got, scaled_folds(labelled, FOLDS)))
    assert set(got.pair) == {"AAAUSDT", "BBBUSDT"}
    assert got[[*order, "role", "label"]].equals(want[[*order, "role", "label"]])
    assert np.allclose(got[FEATS], want[FEATS], rtol=0, atol=1e-9)
