"""Helpers to compare a Spark result with expected rows."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

SURVEY_TABLES = ("respondents", "sampling_frame", "census_counts")


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SURVEY_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return pd.Timestamp(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if hasattr(v, "isoformat") and hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return pd.Timestamp(v).tz_convert("UTC").tz_localize(None)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo is None else v.tz_convert("UTC").tz_localize(None)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(df: pd.DataFrame, columns):
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, (int, float)) else f"{float(v):030.12f}") for v in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9):
    cols = list(actual.columns)
    assert sorted(cols) == sorted(expected.columns), (cols, list(expected.columns))
    a = rows_of(actual, cols)
    e = rows_of(expected, cols)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    float_idx = [i for i, c in enumerate(cols) if any(isinstance(r[i], float) for r in a + e)]
    exact_idx = [i for i in range(len(cols)) if i not in float_idx]

    def key(row):
        return tuple((v is None, str(v)) for v in (row[i] for i in exact_idx)) + tuple(
            (row[i] is None, round(row[i], 6) if row[i] is not None else 0) for i in float_idx
        )

    a.sort(key=key)
    e.sort(key=key)
    for ra, re_ in zip(a, e):
        for i, (x, y) in enumerate(zip(ra, re_)):
            if i in float_idx and x is not None and y is not None:
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (cols[i], ra, re_)
            else:
                if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
                    assert float(x) == float(y), (cols[i], ra, re_)
                else:
                    assert x == y, (cols[i], ra, re_)
