"""Comparison helpers for the test suite."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math
import os

import duckdb

PROJECT_TABLES = ("offer_rows", "raw_listings", "fetched_pages", "load_outcomes", "dealer_guide",
                  "events", "supplier")


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(sql: str, root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def assert_same_rows(actual, expected, label=""):
    a, e = normalise(actual), normalise(expected)
    if a != e:
        missing = list((e - a).items())[:5]
        extra = list((a - e).items())[:5]
        raise AssertionError(f"{label}: {sum(a.values())} rows vs {sum(e.values())} expected; "
                             f"missing {missing}; extra {extra}")
