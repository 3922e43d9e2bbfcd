"""Staging export of a batch's gold fact to an external relational database.

The staging table is created on first use, emptied before each non-empty
load and filled with parallel batched inserts from the executors; loading
the same batch twice leaves one copy, and an empty fact leaves the table as
it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

STAGING_COLUMNS = (
    "order_id VARCHAR(50), order_item_id BIGINT, customer_id VARCHAR(50), seller_id VARCHAR(50), "
    "product_id VARCHAR(50), customer_zip_code_prefix VARCHAR(10), seller_zip_code_prefix VARCHAR(10), "
    "order_date_key INT, approved_date_key INT, delivered_date_key INT, price DECIMAL(18,2), "
    "freight_value DECIMAL(18,2), payment_type VARCHAR(50), payment_installments INT, "
    "payment_value DECIMAL(18,2), review_score DECIMAL(11,1), order_status VARCHAR(30)"
)


def export_staging(fact: DataFrame, url: str, table: str = "staging_fact_order", properties: dict | None = None, batch_size: int = 2000) -> bool:
    """Replace the staging table's rows with ``fact``; False if ``fact`` is empty.

    ``overwrite`` with ``truncate`` keeps an existing table's definition and
    only empties it; an absent table is created with the staging column types.
    """
    if fact.isEmpty():
        return False
    (
        fact.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("truncate", "true")
        .option("batchsize", str(batch_size))
        .option("createTableColumnTypes", STAGING_COLUMNS)
        .options(**(properties or {}))
        .mode("overwrite")
        .save()
    )
    return True


def read_staging(spark, url: str, table: str = "staging_fact_order", properties: dict | None = None) -> DataFrame:
    return spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**(properties or {})).load()
