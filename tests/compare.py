"""Helpers to compare a Spark result with a DuckDB result as multisets."""

import datetime as dt
import decimal
import math
import os

import duckdb

RAW_TABLES = [
    "shop_order",
    "shop_order_item",
    "shop_order_payment",
    "shop_order_review",
    "shop_customer",
    "shop_seller",
    "shop_product",
    "shop_geolocation",
    "shop_category_translation",
]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if hasattr(v, "item"):
        return norm(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_key(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def duckdb_rows(folder, sql, columns):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    rel = con.sql(sql)
    return [tuple(r[rel.columns.index(c)] for c in columns) for r in rel.fetchall()]


def spark_rows(df):
    return [tuple(r) for r in df.collect()]
