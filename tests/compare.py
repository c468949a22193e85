"""Row comparison between a Spark result and a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "shop_orders",
    "customers",
    "order_items",
    "order_payments",
    "order_reviews",
    "products",
    "sellers",
    "geolocation",
    "category_translation",
)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "is_integer") and not isinstance(v, bool):
        return float(v)
    return v


def normalise(rows, digits: int = 6) -> list[tuple]:
    return [tuple(_norm(v, digits) for v in r) for r in rows]


def assert_same_rows(spark_df, sql: str, folder: str, ordered: bool = False, digits: int = 6):
    cols, expected = duckdb_rows(sql, folder)
    got = [tuple(r) for r in spark_df.collect()]
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (
        spark_df.columns,
        cols,
    )
    e, g = normalise(expected, digits), normalise(got, digits)
    if ordered:
        assert g == e, _diff(g, e)
    else:
        assert Counter(g) == Counter(e), _diff(g, e)


def _diff(got, expected) -> str:
    cg, ce = Counter(got), Counter(expected)
    only_g = list((cg - ce).elements())[:5]
    only_e = list((ce - cg).elements())[:5]
    return f"{len(got)} vs {len(expected)} rows; only in spark: {only_g}; only in duckdb: {only_e}"
