"""Jobs whose result plain SQL can state, compared row by row with that SQL run in DuckDB."""

from __future__ import annotations

import math

import duckdb
import pytest

from gapatlas import jobs
from gapatlas.reference_sql import reference_sql

from conftest import RAW_TABLES

SQL = reference_sql()


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [c[0] for c in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()
    return v


def _key(t):
    return tuple((x is None, str(x)) for x in t)


def compare(spark, name: str, data_dir: str) -> None:
    cols, expected = duck_rows(data_dir, SQL[name])
    got_df = getattr(jobs, name)(spark, data_dir)
    assert [c.lower() for c in got_df.columns] == [c.lower() for c in cols]
    got = sorted((tuple(_norm(v) for v in r) for r in got_df.collect()), key=_key)
    exp = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(got) == len(exp)
    assert got == exp


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_sql_on_small_tables(spark, small_dir, name):
    compare(spark, name, small_dir)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_sql_on_odd_rows(spark, odd_dir, name):
    compare(spark, name, odd_dir)
