"""Small hand-built raw tables for edge-case tests.

All names, emails and amounts here are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from gavel.sources.tables import RAW_SCHEMAS, TABLE_NAMES, Tables


def raw(spark, name: str, rows: list[dict]):
    schema = RAW_SCHEMAS[name]
    tuples = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(tuples, schema)


def bundle(spark, **tables: list[dict]) -> Tables:
    """A Tables bundle; tables not given are empty."""
    return Tables.of(**{n: raw(spark, n, tables.get(n, [])) for n in TABLE_NAMES})


def ts(s: str) -> datetime:
    return datetime.fromisoformat(s)


def money(s: str) -> Decimal:
    return Decimal(s)
