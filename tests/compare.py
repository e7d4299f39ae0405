"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

WAREHOUSE_TABLES = ("feed_batches", "raw_products", "catalog_current", "product_history",
                    "price_corrections", "serving_history", "stored_daily_stats", "lineitem")


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def duckdb_rows(folder: str, sql: str, time_zone: str = "UTC") -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute(f"SET TimeZone = '{time_zone}'")
    for t in WAREHOUSE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(x) for x in r) for r in df.collect()]


def _key(row):
    return tuple((x is None, str(type(x)), _key(x) if isinstance(x, tuple) else x if x is not None else 0) for x in row)


def _equal(x, y) -> bool:
    # Sums of logarithms and quotients differ in the last digits with the order of their terms.
    return x == y or isinstance(x, float) and isinstance(y, float) and math.isclose(x, y, rel_tol=1e-9, abs_tol=2e-9)


def same_multiset(a: list[tuple], b: list[tuple]) -> bool:
    a, b = sorted(a, key=_key), sorted(b, key=_key)
    return a == b or len(a) == len(b) and all(len(r) == len(s) and all(map(_equal, r, s)) for r, s in zip(a, b))


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"only in spark: {only_a}\nonly in sql: {only_b}"
