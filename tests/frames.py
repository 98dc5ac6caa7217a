"""Helpers shared by the tests: order-free comparison of result sets."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd


def duckdb_result(folder: str, sql: str, tables=("rides", "ride_fixes", "hour_facts")) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with each table of ``folder`` registered as a view."""
    con = duckdb.connect()
    try:
        con.execute("SET TimeZone = 'UTC'")
        for name in tables:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
        return con.execute(sql).fetchdf()
    finally:
        con.close()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return value
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        try:
            return _norm(value.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if value is pd.NaT:
        return None
    if isinstance(value, datetime.date) and not isinstance(value, datetime.datetime):
        # DuckDB hands DATE columns to pandas as midnight timestamps.
        return datetime.datetime(value.year, value.month, value.day)
    return value


def _rows(frame: pd.DataFrame, columns) -> list[tuple]:
    rows = []
    for record in frame[list(columns)].itertuples(index=False, name=None):
        rows.append(tuple(_norm(v) for v in record))
    return rows


def _key(row):
    return tuple((v is None, "" if v is None else (round(v, 4) if isinstance(v, float) else str(v))) for v in row)


def _close(a, b, rel=1e-6, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:26] == str(b)[:26]
    return a == b


def same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-6) -> tuple[bool, str]:
    """Whether two frames hold the same multiset of rows under the expected
    frame's column names; floats compare with a relative tolerance."""
    missing = [c for c in expected.columns if c not in actual.columns]
    if missing:
        return False, f"missing columns {missing}; got {list(actual.columns)}"
    if len(actual) != len(expected):
        return False, f"{len(actual)} rows, expected {len(expected)}"
    columns = list(expected.columns)
    left = sorted(_rows(actual, columns), key=_key)
    right = sorted(_rows(expected, columns), key=_key)
    for i, (a, b) in enumerate(zip(left, right)):
        if not all(_close(x, y, rel) for x, y in zip(a, b)):
            return False, f"row {i} differs: {a} != {b}"
    return True, ""
