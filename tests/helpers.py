"""Comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("yellow_trips", "green_trips", "fhv_trips", "yellow_trips_text", "taxi_zones")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def _key(row):
    """Sort key: exact values first, floats rounded last (only to order near-equal rows)."""
    exact = tuple((x is None, str(type(x)), x if x is not None else 0) for x in row if not isinstance(x, float))
    floats = tuple(round(x, 6) for x in row if isinstance(x, float))
    return exact, floats


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


class Rows(list):
    """A sorted multiset of rows whose floats compare with a relative tolerance of 1e-9."""

    def __eq__(self, other):
        return len(self) == len(other) and all(_same(tuple(a), tuple(b)) for a, b in zip(self, other))

    __hash__ = None


def rows_of(df) -> Rows:
    """A Spark frame's rows, normalised and sorted (a multiset)."""
    return Rows(sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key))


def sql_rows(con, sql: str) -> Rows:
    """DuckDB result rows, normalised and sorted (a multiset)."""
    return Rows(sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=_key))
