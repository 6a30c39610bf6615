"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb

TABLES = [
    "responses", "notifications", "webhooks", "webhook_archive", "payment_methods", "payments", "accounts", "commands",
    "checkouts", "method_changes", "gateway_replies", "tenant_settings", "currencies",
]


def duck_for(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of the folder."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
        if glob.glob(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def spark_rows(df, cols=None) -> Counter:
    cols = cols or df.columns
    return Counter(tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def duck_rows(con, sql: str, cols) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    out = []
    for row in rel.fetchall():
        d = dict(zip(names, row))
        out.append(tuple(norm(d[c]) for c in cols))
    return Counter(out)


def assert_same(df, con, sql: str, cols=None, show: int = 5) -> None:
    cols = cols or df.columns
    got, want = spark_rows(df, cols), duck_rows(con, sql, cols)
    if got != want:
        extra = list((got - want).items())[:show]
        missing = list((want - got).items())[:show]
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(want.values())} expected; columns {cols}\n"
            f"unexpected: {extra}\nmissing: {missing}"
        )
