"""Bronze and silver stages on a tiny made-up raw folder."""

import datetime as dt
import os

import pytest

from emporia.plans.silver import MissingColumnsError
from emporia.plans.stages import bronze_ingest, csv_to_bronze, silver_batch
from emporia.sources.layers import read_layer

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def _raw(spark, root):
    # Made-up raw rows: two batches of orders and one of customers.
    orders = spark.createDataFrame(
        [("o1", "c1", "created", "2024-01-01 10:00:00", None, None, None, None, D1),
         ("o1", "c1", "created", "2024-01-01 10:00:00", None, None, None, None, D1),
         ("o2", "c2", "shipped", "bad", None, None, None, None, D2)],
        "order_id string, customer_id string, order_status string, order_purchase_timestamp string, order_approved_at string, "
        "order_delivered_carrier_date string, order_delivered_customer_date string, order_estimated_delivery_date string, ingestion_date date",
    )
    orders.write.parquet(os.path.join(root, "shop_order.parquet"))
    # Customers lack a required column, so typing them must fail.
    customers = spark.createDataFrame([("c1", "u1", "00001", "x", D1)], "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, ingestion_date date")
    customers.write.parquet(os.path.join(root, "shop_customer.parquet"))


def test_bronze_and_silver_stages(spark, scratch):
    raw = os.path.join(scratch, "raw")
    bronze = os.path.join(scratch, "bronze")
    silver = os.path.join(scratch, "silver")
    _raw(spark, raw)
    with pytest.raises(ValueError):
        bronze_ingest(spark, raw, bronze, only=["order", "bogus"])
    assert not os.path.exists(bronze)

    first = {(r.entity, r.batch_ingest_date): r.rows_written for r in bronze_ingest(spark, raw, bronze, only="order,customer").collect()}
    again = {(r.entity, r.batch_ingest_date): r.rows_written for r in bronze_ingest(spark, raw, bronze, only="order,customer").collect()}
    assert first == again == {("order", D1): 2, ("order", D2): 1, ("customer", D1): 1}
    assert read_layer(spark, os.path.join(bronze, "order")).count() == 3

    report = {(r.entity, r.batch_ingest_date): (r.rows_written, r.cast_failures) for r in silver_batch(spark, bronze, silver, only="order").collect()}
    assert report == {("order", D1): (2, 0), ("order", D2): (1, 1)}
    with pytest.raises(MissingColumnsError):
        silver_batch(spark, bronze, silver, only="customer")


def test_csv_batches_reach_bronze_unchanged(spark, scratch):
    """Two files of one batch, with a byte-order mark, quotes and line breaks; and an entity whose files can be split."""
    raw, bronze = os.path.join(scratch, "csv"), os.path.join(scratch, "bronze")
    header = "﻿review_id,order_id,review_score,review_comment_title,review_comment_message,review_creation_date,review_answer_timestamp\n"
    files = {
        "order_review/ingestion_date=2024-01-01/a.csv": header + 'r1,o1,5,,"two\r\nlines, ""quoted"" é",,\n',
        "order_review/ingestion_date=2024-01-01/b.csv": header + "r2,o2, 4 ,t,,,\n",
        "order_review/ingestion_date=2024-01-02/a.csv": header + 'r3,,,,"",,\n',
        "category_translation/ingestion_date=2024-01-01/a.csv": "﻿product_category_name,product_category_name_english\narte,art\n,\"a,b\"\n",
    }
    for name, text in files.items():
        os.makedirs(os.path.dirname(os.path.join(raw, name)), exist_ok=True)
        with open(os.path.join(raw, name), "w", encoding="utf-8", newline="") as file:
            file.write(text)
    with pytest.raises(ValueError):
        csv_to_bronze(spark, raw, bronze, only="order_review,bogus")
    assert not os.path.exists(bronze)
    totals = {tuple(r) for r in csv_to_bronze(spark, raw, bronze).collect()}
    assert totals == {("order_review", D1, 2, 8, 35), ("order_review", D2, 1, 1, 2), ("category_translation", D1, 2, 3, 10)}
    found = {r.review_id: r for r in read_layer(spark, os.path.join(bronze, "order_review")).collect()}
    assert found["r1"].review_comment_message == 'two\r\nlines, "quoted" é' and found["r2"].review_score == " 4 " and found["r3"].order_id is None
    # Loading one date again leaves the others alone.
    again = csv_to_bronze(spark, raw, bronze, dates=["2024-01-02"], only="order_review").collect()
    assert [tuple(r) for r in again] == [("order_review", D2, 1, 1, 2)] and read_layer(spark, os.path.join(bronze, "order_review")).count() == 3
    # A file with other columns must not be read by position.
    with open(os.path.join(raw, "order_review/ingestion_date=2024-01-02/b.csv"), "w", encoding="utf-8") as file:
        file.write("order_id,review_id,review_score,review_comment_title,review_comment_message,review_creation_date,review_answer_timestamp\no4,r4,,,,,\n")
    with pytest.raises(Exception, match="(?i)header"):
        csv_to_bronze(spark, raw, os.path.join(scratch, "other"), only="order_review").collect()
