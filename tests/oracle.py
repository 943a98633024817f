"""Compare a Spark DataFrame with the same report written in DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ["raw_listings", "city_exports", "score_requests"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if value == 0 or math.isinf(value):
            return value
        return float(f"{value:.{digits}g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    return value


def normalized(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same(df, sql: str, folder: str, digits: int = 9):
    con = duck(folder)
    expected = con.execute(sql).fetchall()
    got = spark_rows(df)
    exp_cols = [d[0] for d in con.description]
    assert [c.lower() for c in df.columns] == [c.lower() for c in exp_cols], (df.columns, exp_cols)
    a, b = normalized(got, digits), normalized(expected, digits)
    if a != b:
        only_spark = list((a - b).items())[:5]
        only_duck = list((b - a).items())[:5]
        raise AssertionError(f"rows differ: {len(got)} vs {len(expected)}\n"
                             f"only spark: {only_spark}\nonly duckdb: {only_duck}")
