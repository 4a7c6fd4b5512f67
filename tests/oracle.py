"""Comparing a Spark result with a DuckDB statement over the same raw tables."""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from decimal import Decimal

import duckdb

from gavel.sources.tables import TABLE_NAMES


def duck(location: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each raw table registered as a view under its name."""
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{location}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df) -> list[tuple]:
    cols = df.columns
    return [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def rows_of_sql(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def diff(spark_rows: list[tuple], sql_rows: list[tuple]) -> str:
    """Empty when both sides hold the same multiset of rows, else a short report."""
    a, b = Counter(spark_rows), Counter(sql_rows)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:5]
    only_b = list((b - a).elements())[:5]
    return f"spark={len(spark_rows)} sql={len(sql_rows)} only spark: {only_a} only sql: {only_b}"
