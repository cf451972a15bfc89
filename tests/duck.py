"""Run a DuckDB statement over a folder of Parquet tables and compare row multisets."""

from __future__ import annotations

import decimal
import math
import os

import duckdb


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    rel = con.sql(sql)
    return list(rel.columns), [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def assert_same(df, folder: str, sql: str) -> None:
    """The frame holds exactly the statement's rows (as multisets) under the same column names."""
    cols, want = duck_rows(folder, sql)
    got = [tuple(_norm(x) for x in r) for r in df.collect()]
    assert list(df.columns) == cols
    assert sorted(got, key=_key) == sorted(want, key=_key)
