"""Comparison of Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("candles", "listings", "candles_wide")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def run_sql(folder: str, sql: str) -> pd.DataFrame:
    con = duck(folder)
    try:
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        return pd.DataFrame(cur.fetchall(), columns=cols)
    finally:
        con.close()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        try:
            return v.item()
        except (AttributeError, ValueError):
            return v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, (list, tuple)) or isinstance(b, (list, tuple)):
        return list(a) == list(b)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(pd.Timestamp(a)) == str(pd.Timestamp(b))
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, keys, rel: float = 1e-9, abs_: float = 1e-9):
    """Same columns, same keys and values equal within tolerance."""
    rows = [r.asDict(recursive=True) for r in spark_df.collect()]
    got = pd.DataFrame(rows, columns=spark_df.columns)
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    keys = list(keys)
    g = got.sort_values(keys, kind="mergesort").reset_index(drop=True) if keys else got
    e = expected.sort_values(keys, kind="mergesort").reset_index(drop=True) if keys else expected
    bad = []
    for i in range(len(g)):
        for c in g.columns:
            if not _close(g.at[i, c], e.at[i, c], rel, abs_):
                bad.append((c, [g.at[i, k] for k in keys], g.at[i, c], e.at[i, c]))
                if len(bad) > 10:
                    break
        if len(bad) > 10:
            break
    assert not bad, bad
