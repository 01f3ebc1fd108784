"""Comparison of Spark results with DuckDB SQL."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "attendance_days", "hours_extracts", "headcount_daily", "workbook_rows", "code_map",
    "event_dates", "group_schedules", "published_forecast", "forecast_log", "forecast_log_bounds", "department_hours",
]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if hasattr(v, "tolist"):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, pd.Timestamp):
        return v.date()
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def same(a, b, tol: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(same(x, y, tol) for x, y in zip(a, b))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:10] == str(b)[:10]
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, tol: float = 1e-9) -> None:
    columns = spark_df.columns
    got = rows_of(spark_df.toPandas(), columns)
    want = rows_of(expected, [c for c in expected.columns])
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    # Align on a round-robust key: sort both by their non-float parts first.
    def key(r):
        return tuple((x is None, str(x)) for x in r if not isinstance(x, float))

    got.sort(key=key)
    want.sort(key=key)
    for g, w in zip(got, want):
        assert len(g) == len(w), f"columns differ: {g} vs {w}"
        assert all(same(x, y, tol) for x, y in zip(g, w)), f"row differs:\n  spark  {g}\n  duckdb {w}"
