"""Comparing a Spark result with a DuckDB reference result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("raw_messages", "landings", "readings", "gateways", "sensors", "sensor_types", "environments", "sensor_labels",
          "alert_rules", "subscribers", "rule_requests", "delete_requests", "subscriber_requests")


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    got = rel.fetchall()
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in got]


def _key(r):
    return tuple((x is None, str(type(x)), f"{x:.3f}" if isinstance(x, float) else str(x)) for x in r)


def _close(x, y):
    if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(y, float) and isinstance(x, int) and not isinstance(x, bool):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return x == y


def same_rows(a, b):
    """Equal as multisets of rows, floats compared with a relative tolerance of 1e-9."""
    if len(a) != len(b):
        return False
    return all(len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y))
               for x, y in zip(sorted(a, key=_key), sorted(b, key=_key)))


def diff(a, b, limit=5):
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    return list((ca - cb).elements())[:limit], list((cb - ca).elements())[:limit]
