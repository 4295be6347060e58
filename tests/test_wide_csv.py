"""CSV wide exports in the charting tool's layout: header rule and ingest."""

import datetime as dt

import pytest

from candela.operators.wide import MalformedHeader, canonical_csv_names
from candela.plans import wide_export as wq


def test_header_rule_maps_to_canonical_names():
    got = canonical_csv_names(["OpenDt", "BTCUSDT-open", "BTCUSDT-close", "ETHUSDT-volume"])
    assert got == ["open_dt", "btcusdt_open", "btcusdt_close", "ethusdt_volume"]


@pytest.mark.parametrize("header", [
    ["datetime", "BTCUSDT-open"],          # wrong time column
    ["OpenDt", "BTCUSDT_open"],            # wrong separator
    ["OpenDt", "USDT-open"],               # no base before the quote
    ["OpenDt", "BTCUSDT-price"],           # unknown field
    ["OpenDt", "btcusdt-open"],            # lower-case pair
])
def test_header_rule_rejects_malformed_names(header):
    with pytest.raises(MalformedHeader):
        canonical_csv_names(header)


def test_csv_ingest_reshapes_and_quarantines(spark, tmp_path):
    # Made-up prices for two invented pairs; one hour repeats exactly, one
    # hour has two conflicting copies and one cell is empty.
    fields = ("open", "high", "low", "close", "volume")
    header = ["OpenDt"] + [f"{p}USDT-{f}" for p in ("ABC", "WXYZ") for f in fields]
    rows = [
        "2024-01-01 00:00:00,1,2,0.5,1.5,10,20,21,19,20.5,3",
        "2024-01-01 01:00:00,1.5,2.5,1,2,,20.5,22,20,21,4",
        "2024-01-01 01:00:00,1.5,2.5,1,2,,20.5,22,20,21,4",
        "2024-01-01 02:00:00,2,3,1.5,2.5,12,21,23,20,22,5",
        "2024-01-01 02:00:00,2,3,1.5,2.6,12,21,23,20,22,5",
        "2024-01-01 03:00:00,2,3,1.5,n/a,12,21,23,20,22,5",     # broken on purpose: text in a price cell
        "2024-01-01 04:00:00,2,3",                              # and a row cut short
    ]
    path = tmp_path / "export.csv"
    path.write_text(",".join(header) + "\n" + "\n".join(rows) + "\n")
    read, broken = wq.read_wide_csv(spark, str(path), str(tmp_path / "parsed"))
    assert sorted((r.open_dt, r.record) for r in broken.collect()) == [(row[:19], row) for row in rows[-2:]]
    long, bad = wq.long_candles(read)
    got = sorted((r.symbol, r.datetime, r.open, r.volume) for r in long.collect())
    assert got == [
        ("ABC", dt.datetime(2024, 1, 1, 0), 1.0, 10.0),
        ("ABC", dt.datetime(2024, 1, 1, 1), 1.5, None),
        ("WXYZ", dt.datetime(2024, 1, 1, 0), 20.0, 3.0),
        ("WXYZ", dt.datetime(2024, 1, 1, 1), 20.5, 4.0),
    ]
    reasons = sorted((r.open_dt, r.reason) for r in bad.collect())
    assert reasons == [("2024-01-01 02:00:00", "conflicting_copies")] * 2
