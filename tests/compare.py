"""Multiset comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["txn_lines", "sku_overrides", "elasticity_feed", "price_scenarios"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__ if v is not None else ""), v if v is not None else 0) for v in row)


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.collect()]


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def assert_same_rows(spark_rows, duck_rows, rel=1e-9, float_cols=()):
    """Compare as multisets: exact on non-float values, relative tolerance on floats."""
    assert len(spark_rows) == len(duck_rows), f"row count {len(spark_rows)} != {len(duck_rows)}"

    def sort_key(row):
        return tuple(
            (v is None, round(v, 6) if isinstance(v, float) else (v if v is not None else 0))
            if not isinstance(v, str) else (v is None, v)
            for v in row
        )

    a = sorted(spark_rows, key=lambda r: repr(sort_key(r)))
    b = sorted(duck_rows, key=lambda r: repr(sort_key(r)))
    bad = [(x, y) for x, y in zip(a, b) if not all(_close(u, v, rel) for u, v in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
