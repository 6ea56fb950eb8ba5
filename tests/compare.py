"""Comparison of a Spark result with an independent DuckDB result, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import numpy as np

LANDED_TABLES = ("trip_log", "driver_roster", "ride_starts", "promo_rules", "city_regions")


class Expected:
    """Rows and column names of a DuckDB result."""

    def __init__(self, columns: list[str], rows: list[tuple]):
        self.columns = columns
        self.rows = rows


def duckdb_result(data_dir: str, sql: str) -> Expected:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return Expected(columns, cur.fetchall())


def _norm(v):
    if isinstance(v, np.generic):
        v = v.item()
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}" if math.isfinite(v) else str(v)))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return a == b
    return a == b


def assert_same_rows(spark_df, expected: Expected, rel: float = 1e-9, abs_: float = 1e-9) -> None:
    """The Spark DataFrame holds exactly the rows of ``expected`` (any order), floats within tolerance."""
    assert list(spark_df.columns) == list(expected.columns), (list(spark_df.columns), list(expected.columns))
    a = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_sort_key)
    b = sorted((tuple(_norm(v) for v in r) for r in expected.rows), key=_sort_key)
    assert len(a) == len(b), f"{len(a)} rows from Spark, {len(b)} expected"
    bad = [(x, y) for x, y in zip(a, b) if not all(_close(p, q, rel, abs_) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
