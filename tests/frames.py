"""Comparison of result sets as multisets, with a tolerance for doubles."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["landed_bars", "text_bars", "wide_snapshot", "stored_prices", "symbols", "halted_snapshot", "feature_batch"]


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con.execute(sql).df()


def _normal(value):
    if value is None or value is pd.NaT:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return value
    if isinstance(value, (np.floating,)):
        return None if np.isnan(value) else float(value)
    if isinstance(value, (np.integer,)):
        return int(value)
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return dt.datetime(value.year, value.month, value.day)
    if hasattr(value, "is_finite") and hasattr(value, "quantize"):
        return float(value)
    return value


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_normal(v) for v in rec))
    return out


def _sort_key(row: tuple):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, "%.6e" % v if math.isfinite(v) else str(v)))
        else:
            key.append((1, str(v)))
    return key


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, keys: list[str] | None = None) -> None:
    """Equal as multisets; doubles within ``rel``.  Rows are matched after
    sorting by ``keys`` (default: every column)."""
    columns = list(actual.columns)
    assert sorted(columns) == sorted(expected.columns), (columns, list(expected.columns))
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    order = [columns.index(k) for k in (keys or columns)]
    a_rows = sorted(rows_of(actual, columns), key=lambda r: _sort_key([r[i] for i in order]))
    e_rows = sorted(rows_of(expected, columns), key=lambda r: _sort_key([r[i] for i in order]))
    bad = [(a, e) for a, e in zip(a_rows, e_rows) if not all(_close(x, y, rel) for x, y in zip(a, e))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
