"""Shared test helpers: DuckDB reference runs and row normalisation."""

from __future__ import annotations

import collections
import datetime as dt

import duckdb

VIEWS = ("flights", "airlines", "airports", "lineitem", "nation", "customer")


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, float) and v == 0.0:
        return 0.0
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck_result(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of a DuckDB statement over views of the folder's tables."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in VIEWS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cursor = con.execute(sql)
    columns = [d[0] for d in cursor.description]
    return columns, [tuple(norm(x) for x in r) for r in cursor.fetchall()]


def duck_rows(sql: str, folder: str) -> list[tuple]:
    return duck_result(sql, folder)[1]


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    a, b = collections.Counter(actual), collections.Counter(expected)
    assert a == b, f"only in result: {list((a - b).elements())[:3]}; missing: {list((b - a).elements())[:3]}"


def as_dicts(df) -> list[dict]:
    return [r.asDict() for r in df.collect()]
