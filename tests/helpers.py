"""Comparison helpers for tests."""

from __future__ import annotations

import collections
import datetime as dt
import decimal

import duckdb

FEED_TABLES = [
    "complaint_history",
    "incident_history",
    "mission_history",
    "decision_history",
    "file_ledger",
    "landing_files",
    "facility_registry",
]


def norm(v):
    """Engine-neutral form of a value: naive UTC datetimes, rounded floats, tuples."""
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def as_bag(rows) -> collections.Counter:
    return collections.Counter(tuple(norm(x) for x in r) for r in rows)


def assert_same_rows(actual, expected):
    a, b = as_bag(actual), as_bag(expected)
    missing = list((b - a).items())[:5]
    extra = list((a - b).items())[:5]
    assert a == b, f"missing {missing}; unexpected {extra}"


def duck_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    """Run expected-result SQL over the tables of a folder registered as views."""
    con = duckdb.connect()
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    return [c[0] for c in cur.description], cur.fetchall()
