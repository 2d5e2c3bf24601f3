"""Helpers that compare Spark results with DuckDB reference SQL as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from coldtrace.sources.schemas import RAW_TABLES
from coldtrace.sql import reference_sql


class DuckResult:
    """Rows and column names of one DuckDB query, as plain Python values."""

    def __init__(self, columns: list[str], rows: list[tuple]):
        self.columns = columns
        self.rows = rows


def duck_connection(raw_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(raw_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_query(raw_dir: str, sql: str) -> DuckResult:
    con = duck_connection(raw_dir)
    try:
        cur = con.execute(sql)
        columns = [d[0] for d in cur.description]
        return DuckResult(columns, cur.fetchall())
    finally:
        con.close()


def duck_frame(raw_dir: str, name: str) -> DuckResult:
    return duck_query(raw_dir, reference_sql(name))


def norm(v, nan_is_null: bool = False):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None if nan_is_null else "NaN"
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 4)) if isinstance(v, float) else str(v))
                 for v in row)


def assert_rows_equal(columns, got, want, float_tol: float = 1e-6) -> None:
    assert len(got) == len(want), (len(got), len(want))
    a = sorted(got, key=_sort_key)
    b = sorted(want, key=_sort_key)
    for x, y in zip(a, b):
        for cx, cy, name in zip(x, y, columns):
            if isinstance(cx, (float, int)) and isinstance(cy, (float, int)) \
                    and not isinstance(cx, bool) and not isinstance(cy, bool):
                assert abs(cx - cy) <= float_tol * max(1.0, abs(cx)), (name, x, y)
            else:
                assert cx == cy, (name, x, y)


def assert_same_rows(spark_df, duck: DuckResult, float_tol: float = 1e-6,
                     nan_is_null: bool = True) -> None:
    """Assert the Spark DataFrame and the DuckDB result hold the same multiset of rows."""
    columns = spark_df.columns
    assert duck.columns == columns, (duck.columns, columns)
    got = [tuple(norm(v, nan_is_null) for v in r) for r in spark_df.collect()]
    want = [tuple(norm(v, nan_is_null) for v in r) for r in duck.rows]
    assert_rows_equal(columns, got, want, float_tol)
