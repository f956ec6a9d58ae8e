"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("capacity_feed", "quality_feed", "hospital_info", "hospital_weekly", "hospital_quality")


def norm(value):
    if isinstance(value, Decimal):
        return round(float(value), 6)
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else value.astimezone(
            dt.timezone.utc).replace(tzinfo=None)
    return value


def rows_of(df) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in df.collect()]


def duck_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return [tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()]


def same_rows(a: list[tuple], b: list[tuple]) -> bool:
    return Counter(a) == Counter(b)
