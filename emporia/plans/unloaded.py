"""Order items that were sent but never reached the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.functions.parse import to_integer
from emporia.plans.warehouse import GoldBatches, Warehouse, known_ids
from emporia.schemas import BATCH_COL as B

#: The steps that an item passes, in order, by what stops it there.
STOPS = ["no_order", "missing_id", "bad_amount", "unknown_reference", "rejected_batch"]


def unloaded_items(orders: DataFrame, items: DataFrame, gold: GoldBatches, wh: Warehouse) -> DataFrame:
    """Each item of the silver ``items`` that the warehouse lacks, with the furthest step that it reached in any batch.

    An item is an order id and an item number (NULL counts as one). ``no_order``:
    its batch has no such order; ``missing_id``: a customer, product or seller id
    is NULL; ``bad_amount``: price or freight is unreadable or negative;
    ``unknown_reference``: an id is in no dimension when the batch loads;
    ``rejected_batch``: the item is fine, but its batch breaks a rule.

    If a batch has an order several times, the row that gets furthest counts.
    """
    numbered = items.withColumn("order_item_id", to_integer("order_item_id", "bigint"))
    loaded = wh.tables["fact_order"].select(F.col("order_id").alias("_oid"), F.col("order_item_id").alias("_iid"))
    missing = numbered.join(loaded, (F.col("order_id") == F.col("_oid")) & F.col("order_item_id").eqNullSafe(F.col("_iid")), "left_anti")

    customers = known_ids(orders.select(B, "order_id", "customer_id"), "customer_id", gold, wh, "known")
    # 0: no customer id, 1: an unknown one, 2: a known one.
    best = customers.groupBy(B, "order_id").agg(F.max(F.col("customer_id").isNotNull().cast("int") + F.col("known").cast("int")).alias("customer"))
    traced = missing.join(best, [B, "order_id"], "left")
    traced = known_ids(known_ids(traced, "product_id", gold, wh, "known_product"), "seller_id", gold, wh, "known_seller")
    fine = lambda c: F.coalesce(F.col(c) >= 0, F.lit(False))
    stop = (
        F.when(F.col("customer").isNull(), 0)
        .when((F.col("customer") == 0) | F.col("product_id").isNull() | F.col("seller_id").isNull(), 1)
        .when(~fine("price") | ~fine("freight_value"), 2)
        .when((F.col("customer") == 1) | ~F.col("known_product") | ~F.col("known_seller"), 3)
        .otherwise(4)
    )
    found = traced.groupBy("order_id", "order_item_id").agg(
        F.max(stop).alias("stop"), F.count("*").alias("sends"), F.min(B).alias("first_batch"), F.max(B).alias("last_batch")
    )
    reason = F.element_at(F.array(*map(F.lit, STOPS)), F.col("stop") + 1)
    return found.select("order_id", "order_item_id", reason.alias("reason"), "sends", "first_batch", "last_batch")
