"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in list(v))
    if isinstance(v, (pd.Timestamp,)):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if v is pd.NaT:
        return None
    if isinstance(v, np.generic):
        return v.item()
    return v


def rows_of(records) -> list[tuple]:
    return [tuple(_norm(x) for x in rec) for rec in records]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, rows_of(tuple(r) for r in df.collect())


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, rows_of(cur.fetchall())


def _key(row):
    return tuple((x is None, str(type(x)), str(x) if not isinstance(x, float) else f"{x:.6f}") for x in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:10] == str(b)[:10] if len(str(a)) <= 10 or len(str(b)) <= 10 else a == b
    return a == b


def assert_same_rows(left, right, tol: float = 1e-9, max_bad: int = 0):
    """``left`` and ``right`` are (columns, rows) pairs."""
    assert list(left[0]) == list(right[0]), (list(left[0]), list(right[0]))
    a = sorted(left[1], key=_key)
    b = sorted(right[1], key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} duckdb {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, tol)]
    assert len(bad) <= max_bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"


TABLES = ("daily_bars", "trade_prints", "bar_corrections", "listings", "csv_bar_lines")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
