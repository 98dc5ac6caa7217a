"""Every report query that has reference SQL returns the same rows as that
SQL run in DuckDB over the same tables, on a small table set and on the set
with nulls, repeated rows and repeated keys."""

from __future__ import annotations

from pathlib import Path

import pytest

from frames import duckdb_result, same_rows
from pedalcast.plans import analysis, modelling, preparation

SQL_DIR = Path(analysis.__file__).resolve().parent / "sql"
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def _query(name: str):
    for module in (analysis, modelling, preparation):
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


def _check(spark, folder: str, name: str) -> None:
    actual = _query(name)(spark, folder).toPandas()
    expected = duckdb_result(folder, (SQL_DIR / f"{name}.sql").read_text())
    ok, why = same_rows(actual, expected)
    assert ok, f"{name}: {why}"


def test_every_sql_file_names_a_query():
    assert NAMES
    for name in NAMES:
        _query(name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, small_dir, name):
    _check(spark, small_dir, name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    _check(spark, odd_dir, name)
