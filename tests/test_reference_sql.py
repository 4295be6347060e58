"""Queries against their reference SQL run by DuckDB on the same tables."""

import pytest

from candela.config import FEATURE_COLUMNS, ValidationParams
from candela.plans import pipeline as pl
from candela.plans import queries as q
from candela.plans import reference_sql as R
from tests.compare import assert_same, run_sql


# A smaller fold profile so that series at this scale are eligible.
SMALL = ValidationParams(n_splits=5, test_size=40, min_train=100, max_splits=8)
MK = list(pl.MODEL_KEYS)


@pytest.fixture(scope="module")
def small_run(spark, sf001):
    labelled = q.labelled(spark, sf001).persist()
    folds = pl.folds(labelled, SMALL).persist()
    scores = pl.stand_in_scores(folds).persist()
    assert folds.count() > 0
    return folds, scores


def _check(folder, df, select, keys):
    assert_same(df, run_sql(folder, R.pipeline_sql(select, SMALL)), keys)


def test_small_profile_folds(small_run, sf001):
    folds, _ = small_run
    _check(sf001, folds.select("venue", "pair", "fold", "bar_start", "row_index", "role"),
           "SELECT venue, pair, fold, bar_start, row_index, role FROM folds",
           ["venue", "pair", "fold", "bar_start"])


def test_small_profile_scaling(small_run, sf001):
    from candela.operators import scaling
    folds, _ = small_run
    for grouped, fn in ((False, scaling.standard_scaled), (True, scaling.group_scaled)):
        got = fn(folds, pl.FOLD_KEYS, FEATURE_COLUMNS).select(
            "venue", "pair", "fold", "bar_start", "role", *FEATURE_COLUMNS, "label")
        assert_same(got, run_sql(sf001, R.scaled_sql(SMALL, grouped)), ["venue", "pair", "fold", "bar_start"],
                    rel=1e-7, abs_=1e-7)
