"""The set-wise warehouse equals a brute-force replay in DuckDB that loads
every batch date in order, with upserts, a full rule check and a rollback
for each rejected date, over the whole small and odd tables."""

import os
import sys

import duckdb
import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from emporia.plans.layers import Layers
from emporia.plans.stages import warehouse_tables

from compare import rows_key

DIMS = {
    "dim_location": ("location_key", "zip_code_prefix", ["city", "state", "avg_lat", "avg_lng"]),
    "dim_time": (None, "date_key", ["full_date", "year", "quarter", "month", "month_name", "week_of_year", "day_of_month", "day_of_week", "day_name", "is_weekend"]),
    "dim_product": ("product_key", "product_id", ["product_category_name", "product_category_name_english", "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"]),
    "dim_customer": ("customer_key", "customer_id", ["customer_unique_id", "zip_code_prefix"]),
    "dim_seller": ("seller_key", "seller_id", ["zip_code_prefix"]),
}
UPDATABLE = ["customer_location_key", "seller_location_key", "price", "freight_value", "payment_value", "review_score", "order_status"]
FACT = ["order_item_sk", "order_id", "order_item_id", "customer_key", "product_key", "seller_key", "customer_location_key",
        "seller_location_key", "order_date_key", "approved_date_key", "delivered_date_key", "price", "freight_value",
        "payment_type", "payment_installments", "payment_value", "review_score", "order_status"]
NATURAL = ["customer_id", "product_id", "seller_id", "customer_zip_code_prefix", "seller_zip_code_prefix", "order_date_key",
           "approved_date_key", "delivered_date_key", "price", "freight_value", "payment_type", "payment_installments",
           "payment_value", "review_score", "order_status"]
LENGTHS = {
    "dim_location": {"zip_code_prefix": 10, "city": 100, "state": 5},
    "dim_customer": {"customer_id": 50, "customer_unique_id": 50, "zip_code_prefix": 10},
    "dim_seller": {"seller_id": 50, "zip_code_prefix": 10},
    "dim_product": {"product_id": 50, "product_category_name": 100, "product_category_name_english": 100},
    "dim_time": {"month_name": 20, "day_name": 20},
    "fact_order": {"order_id": 50, "payment_type": 50, "order_status": 30},
}


def _violations(con):
    parts = []
    for table, limits in LENGTHS.items():
        for col, n in limits.items():
            parts.append(f"(SELECT count(*) FROM {table} WHERE length({col}) > {n})")
    parts.append("(SELECT count(*) FROM fact_order WHERE order_id IS NULL OR order_item_id IS NULL)")
    parts.append("(SELECT count(*) FROM (SELECT order_id, order_item_id FROM fact_order WHERE order_item_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1))")
    return con.execute("SELECT " + " + ".join(parts)).fetchone()[0]


def brute_force(gold_dir, dates):
    con = duckdb.connect()
    for name in [*DIMS, "fact_order"]:
        con.execute(f"CREATE TABLE g_{name} AS SELECT * FROM read_parquet('{gold_dir}/{name}/*.parquet')")
    for name, (key, nat, vals) in DIMS.items():
        cols = ([key] if key else []) + [nat] + vals
        con.execute(f"CREATE TABLE {name} AS SELECT {', '.join(cols)} FROM (SELECT 0::BIGINT AS {key or '_k'}, * FROM g_{name}) WHERE false")
    con.execute(f"CREATE TABLE fact_order AS SELECT 0::BIGINT AS order_item_sk, 0::BIGINT AS customer_key, 0::BIGINT AS product_key, 0::BIGINT AS seller_key, 0::BIGINT AS customer_location_key, 0::BIGINT AS seller_location_key, * FROM g_fact_order WHERE false")
    accepted = {}
    for d in dates:
        con.execute("BEGIN TRANSACTION")
        for name, (key, nat, vals) in DIMS.items():
            sets = ", ".join(f"{v} = g.{v}" for v in vals)
            con.execute(f"UPDATE {name} SET {sets} FROM (SELECT * FROM g_{name} WHERE batch_ingest_date = DATE '{d}') g WHERE {name}.{nat} = g.{nat}")
            new_key = f"(SELECT coalesce(max({key}), 0) FROM {name}) + row_number() OVER (ORDER BY g.{nat}), " if key else ""
            con.execute(
                f"INSERT INTO {name} SELECT {new_key}g.{nat}, {', '.join('g.' + v for v in vals)} FROM g_{name} g "
                f"WHERE g.batch_ingest_date = DATE '{d}' AND g.{nat} NOT IN (SELECT {nat} FROM {name})"
            )
        order = ", ".join(f"f.{c} ASC NULLS LAST" for c in NATURAL)
        con.execute(f"""CREATE OR REPLACE TEMP TABLE dd AS SELECT * FROM (
            SELECT f.*, c.customer_key, p.product_key, s.seller_key, lc.location_key AS customer_location_key, ls.location_key AS seller_location_key,
              row_number() OVER (PARTITION BY f.order_id, f.order_item_id ORDER BY {order}) AS rn
            FROM g_fact_order f
            JOIN dim_customer c ON c.customer_id = f.customer_id
            JOIN dim_product p ON p.product_id = f.product_id
            JOIN dim_seller s ON s.seller_id = f.seller_id
            LEFT JOIN dim_location lc ON lc.zip_code_prefix = f.customer_zip_code_prefix
            LEFT JOIN dim_location ls ON ls.zip_code_prefix = f.seller_zip_code_prefix
            WHERE f.batch_ingest_date = DATE '{d}') WHERE rn = 1""")
        sets = ", ".join(f"{c} = dd.{c}" for c in UPDATABLE)
        con.execute(f"UPDATE fact_order SET {sets} FROM dd WHERE fact_order.order_id = dd.order_id AND fact_order.order_item_id = dd.order_item_id")
        cols = [c for c in FACT if c != "order_item_sk"]
        con.execute(
            f"INSERT INTO fact_order ({', '.join(FACT)}) SELECT (SELECT coalesce(max(order_item_sk), 0) FROM fact_order) + "
            f"row_number() OVER (ORDER BY dd.order_id, dd.order_item_id), {', '.join('dd.' + c for c in cols)} FROM dd "
            f"WHERE NOT EXISTS (SELECT 1 FROM fact_order x WHERE x.order_id = dd.order_id AND x.order_item_id = dd.order_item_id)"
        )
        ok = _violations(con) == 0
        con.execute("COMMIT" if ok else "ROLLBACK")
        accepted[d] = ok
    return con, accepted


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_set_wise_warehouse_equals_brute_force(spark, data_root, scratch, folder_name):
    layers = Layers(spark, os.path.join(data_root, folder_name))
    gold = layers.gold.cleaned()
    gold_dir = os.path.join(scratch, "gold")
    for name, df in {**gold.dims, "fact_order": gold.fact_order}.items():
        df.write.parquet(os.path.join(gold_dir, name))
    dates = sorted(r[0] for r in gold.batches.collect())
    con, accepted = brute_force(gold_dir, dates)
    wh = layers.warehouse
    assert {r[0]: r[1] for r in wh.acceptance.collect()} == accepted
    tables = warehouse_tables(wh)
    for name, (key, nat, vals) in DIMS.items():
        cols = ([key] if key else []) + [nat] + vals
        got = [tuple(r) for r in tables[name].select(*cols).collect()]
        exp = con.execute(f"SELECT {', '.join(cols)} FROM {name}").fetchall()
        assert rows_key(got) == rows_key(exp), name
    got = [tuple(r) for r in tables["fact_order"].select(*FACT).collect()]
    exp = con.execute(f"SELECT {', '.join(FACT)} FROM fact_order").fetchall()
    assert len(got) == len(exp)
    assert rows_key(got) == rows_key(exp)
