"""Compare a Spark result with an SQL statement run by DuckDB over the same feeds."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

FEEDS = ("loan_originations", "ledger_balances", "risk_parameters", "ledger_history")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(v, digits: int = 9):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.{digits}g}")
    if isinstance(v, Decimal):
        return Decimal(v).normalize() if v == v else "NaN"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(values, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in values)


def compare(spark_df, sql: str, data_dir: str, digits: int = 9) -> tuple[int, int]:
    """Assert equal column names and equal multisets of rows; return row counts."""
    con = duck(data_dir)
    rel = con.sql(sql)
    expected_cols = [c for c in rel.columns]
    expected = rel.fetchall()
    got_cols = spark_df.columns
    assert [c.lower() for c in got_cols] == [c.lower() for c in expected_cols], (got_cols, expected_cols)
    got = [tuple(r) for r in spark_df.collect()]
    left, right = rows_of(got, digits), rows_of(expected, digits)
    if left != right:
        only_spark = list((left - right).items())[:5]
        only_sql = list((right - left).items())[:5]
        raise AssertionError(
            f"{len(got)} Spark rows vs {len(expected)} SQL rows; only in Spark: {only_spark}; only in SQL: {only_sql}"
        )
    return len(got), len(expected)
