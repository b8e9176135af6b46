"""Comparing a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = ("diagnoses", "patients", "members", "subscribers", "companies", "departments",
          "customer", "orders", "part", "events")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0)
                 for x in row)


def rows_of_spark(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=lambda r: repr(r))


def rows_of_sql(con, sql):
    return sorted((tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall()), key=lambda r: repr(r))


def assert_same(df, con, sql, columns=None):
    """Same column names, same multiset of rows (floats to 9 decimals)."""
    rel = con.sql(sql)
    if columns is None:
        assert list(df.columns) == list(rel.columns), (df.columns, rel.columns)
    got = rows_of_spark(df)
    want = sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=lambda r: repr(r))
    assert len(got) == len(want), (len(got), len(want))
    if got != want:
        gs, ws = set(got), set(want)
        raise AssertionError(f"rows differ: only spark {list(gs - ws)[:5]}; only sql {list(ws - gs)[:5]}")
