"""Order-insensitive comparison of query results with results of reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ("payment_msgs", "order_msgs", "readings", "device_records", "series_catalog", "count_feed", "tick_log",
          "transactions", "students", "courses", "enrolments", "nested_lines", "documents")
EPOCH = dt.datetime(1970, 1, 1)


class Result:
    def __init__(self, columns: list[str], rows: list[tuple]):
        self.columns, self.rows = columns, rows


def duck(base: str, sql: str) -> Result:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return Result(list(rel.columns), rel.fetchall())


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (v - EPOCH) // dt.timedelta(microseconds=1)
    if isinstance(v, dt.timedelta):
        return v // dt.timedelta(microseconds=1)
    if isinstance(v, (list, tuple)):
        return tuple(_cell(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _cell(x)) for k, x in v.items()))
    return v


def normalise(rows) -> list[tuple]:
    out = [tuple(_cell(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, type(x).__name__, str(x)) for x in r))


def assert_same_rows(spark_df, expected: Result, check_names: bool = True) -> None:
    if check_names:
        assert spark_df.columns == expected.columns, (spark_df.columns, expected.columns)
    a, b = normalise(spark_df.collect()), normalise(expected.rows)
    assert len(a) == len(b), f"{len(a)} rows != {len(b)} expected"
    for x, y in zip(a, b):
        assert _close(x, y), f"{x} != {y}"


def _close(x: tuple, y: tuple) -> bool:
    if len(x) != len(y):
        return False
    for p, q in zip(x, y):
        if isinstance(p, float) and isinstance(q, float):
            if not math.isclose(p, q, rel_tol=1e-9, abs_tol=1.01e-6):  # equal values may round to neighbouring sixth digits
                return False
        elif p != q:
            return False
    return True
