"""Header rules, hour parsing and quarantine of the wide export."""

import pytest

from candela.operators import wide


def _columns(*pairs):
    return [wide.TIME_COLUMN, *[f"{pair}_{field}" for pair in pairs for field in wide.FIELDS]]


def test_pair_names_may_hold_digits():
    assert set(wide.validate_header(_columns("1000phanumiusdt", "velausdt"))) == {"1000PHANUMI", "VELA"}


@pytest.mark.parametrize("name", ["VELAusdt_open", "velausdt-open", "usdt_open", "velausdt_open\n", "velausdt_price"])
def test_malformed_names_are_refused(name):
    with pytest.raises(wide.MalformedHeader):
        wide.validate_header([*_columns("torqusdt"), name])


def test_colliding_names_are_refused():
    with pytest.raises(wide.MalformedHeader, match="collides"):
        wide.validate_header(_columns("velausdt", "velausdc"))


def test_rows_are_accepted_or_quarantined_once(spark):
    hour = "2024-01-01 00:00:00"
    rows = [(hour, 1.0), (hour, 1.0), ("2024-01-01 01:00:00", 1.0), ("2024-01-01 01:00:00", 2.0), (hour + "\n", 1.0), ("", 1.0), ("", 2.0), (None, 1.0)]
    good, bad = wide.split_rows(spark.createDataFrame(rows, "open_dt string, velausdt_open double"))
    assert [r.open_dt for r in good.collect()] == [hour]
    reasons = sorted((r.reason, r.copies) for r in bad.collect())
    assert reasons == [("conflicting_copies", 1)] * 2 + [("unparseable_hour", 1)] * 4
