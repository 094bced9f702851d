"""Helpers that compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, Row

BRONZE_TABLES = ("summoner_snapshots", "match_details", "champion_mastery", "match_timelines")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Runs `sql` with each bronze table of `data_dir` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in BRONZE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    rel = con.sql(sql)
    columns = list(rel.columns)
    return columns, rel.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, Row):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, bool):
        return value
    if isinstance(value, (float, decimal.Decimal)):
        value = float(value)
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def compare(df: DataFrame, data_dir: str, sql: str) -> tuple[bool, str]:
    """True when `df` and the SQL give the same columns and the same multiset of rows."""
    columns, expected = duckdb_rows(data_dir, sql)
    if list(df.columns) != columns:
        return False, f"columns differ: spark {df.columns} duckdb {columns}"
    got = normalized(df.collect())
    want = normalized(expected)
    if got == want:
        return True, f"{sum(want.values())} rows equal"
    missing = want - got
    extra = got - want
    return False, (f"spark {sum(got.values())} rows, duckdb {sum(want.values())}; "
                   f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}")
