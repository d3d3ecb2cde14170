"""Run reference SQL on DuckDB over the staged Parquet tables and compare with Spark results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from starmart.schemas import STAGING_TABLES


def duckdb_rows(sf_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in STAGING_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, float_digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, float_digits)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral_value() else v.normalize()
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def as_multiset(rows, float_digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, float_digits) for v in r) for r in rows)


def diff(spark_rows, sql_rows, float_digits: int = 6, show: int = 5) -> str:
    a, b = as_multiset(spark_rows, float_digits), as_multiset(sql_rows, float_digits)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:show]
    only_b = list((b - a).elements())[:show]
    return f"spark {sum(a.values())} rows, sql {sum(b.values())} rows\n only spark: {only_a}\n only sql: {only_b}"
