"""Gold tables on hand-made silver rows with the edge cases that matter."""

import datetime as dt
import decimal

from emporia.plans import gold as G

D = dt.date(2024, 1, 1)
d = decimal.Decimal


def test_dim_location_means_distinct_readings(spark):
    rows = [("00090", 1.0, 5.0, "b", "S1", D), ("00090", 4.0, 5.0, "a", "S2", D), ("00090", 1.0, 5.0, "a", None, D), (None, 9.0, 9.0, "c", "S", D)]
    geo = spark.createDataFrame(rows, "zip_code_prefix string, geolocation_lat float, geolocation_lng float, city string, state string, batch_ingest_date date")
    out = G.dim_location(geo).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.city, r.state) == ("a", "S2")
    assert r.avg_lat == 2.0 and r.avg_lng == 5.0


def test_dim_product_translation_rules(spark):
    products = spark.createDataFrame(
        [("p1", "cat", 1.0, 1.0, 1.0, 1.0, D), ("p2", None, 1.0, 1.0, 1.0, 1.0, D), ("p3", "new", 1.0, 1.0, 1.0, 1.0, D)],
        "product_id string, product_category_name string, product_weight_g double, product_length_cm double, product_height_cm double, product_width_cm double, batch_ingest_date date",
    ).selectExpr("*", "1 as product_name_lenght")
    trans = spark.createDataFrame([("cat", "cat_b", D), ("cat", "cat_a", D)], "product_category_name string, product_category_name_english string, batch_ingest_date date")
    got = {r.product_id: (r.product_category_name, r.product_category_name_english) for r in G.dim_product(products, trans).collect()}
    assert got == {"p1": ("cat", "cat_a"), "p2": (None, "unknown"), "p3": ("new", "unknown")}


def test_payment_rollup_ties_and_installments(spark):
    rows = [("o1", 2, "voucher", 3, d("10.00"), D), ("o1", 1, "boleto", 5, d("5.50"), D), ("o2", 1, None, None, None, D)]
    pay = spark.createDataFrame(rows, "order_id string, payment_sequential int, payment_type string, payment_installments int, payment_value decimal(18,2), batch_ingest_date date")
    got = {r.order_id: (r.payment_type, r.payment_installments, r.payment_value) for r in G.payment_rollup(pay).collect()}
    assert got == {"o1": ("boleto", 5, d("15.50")), "o2": (None, None, None)}


def test_review_rollup_rounds_half_away(spark):
    rows = [("o1", s, D) for s in (4, 4, 4, 5)] + [("o2", None, D)]
    rev = spark.createDataFrame(rows, "order_id string, review_score int, batch_ingest_date date")
    got = {r.order_id: r.review_score for r in G.review_rollup(rev).collect()}
    assert got == {"o1": d("4.3"), "o2": None}


def test_fact_filters_and_fan_out(spark):
    ts = dt.datetime(2024, 1, 1, 10)
    orders = spark.createDataFrame(
        [("o1", "c1", "delivered", ts, ts, None, None, None, D), ("o2", "c2", "shipped", ts, None, None, None, None, D)],
        "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz, batch_ingest_date date",
    )
    items = spark.createDataFrame(
        [("o1", "1", "p", "s", d("0"), d("1")), ("o1", "2", "p", "s", d("-1"), d("1")), ("o1", "3", "p", "s", None, d("1"))],
        "order_id string, order_item_id string, product_id string, seller_id string, price decimal(18,2), freight_value decimal(18,2)",
    ).selectExpr("*", "DATE'2024-01-01' AS batch_ingest_date")
    customers = spark.createDataFrame([("c1", "u1", "00001", D), ("c1", "u1", "00001", D)], "customer_id string, customer_unique_id string, customer_zip_code_prefix string, batch_ingest_date date")
    sellers = spark.createDataFrame([("s", "00002", D)], "seller_id string, seller_zip_code_prefix string, batch_ingest_date date")
    pay = spark.createDataFrame([], "order_id string, payment_sequential int, payment_type string, payment_installments int, payment_value decimal(18,2), batch_ingest_date date")
    rev = spark.createDataFrame([], "order_id string, review_score int, batch_ingest_date date")
    fact = G.fact_order(orders, items, pay, rev, customers, sellers).collect()
    # Only the zero price survives; the repeated customer row doubles it;
    # the order without items is absent; missing payments give NULLs.
    assert len(fact) == 2
    assert {r.order_item_id for r in fact} == {1}
    assert all(r.payment_type is None and r.order_date_key == 20240101 for r in fact)
