"""Bag comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def spark_bag(df, cols=None) -> Counter:
    cols = cols or df.columns
    return bag(df.select(*cols).collect())


def duck_bag(con, sql: str, cols=None) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    if cols:
        idx = [names.index(c) for c in cols]
        rows = [tuple(r[i] for i in idx) for r in rows]
    return bag(rows)


def assert_same_bag(left: Counter, right: Counter, label: str = "") -> None:
    if left == right:
        return
    only_l = left - right
    only_r = right - left
    raise AssertionError(
        f"{label}: {sum(only_l.values())} rows only in Spark, {sum(only_r.values())} only in reference; "
        f"e.g. {list(only_l)[:3]} / {list(only_r)[:3]}"
    )
