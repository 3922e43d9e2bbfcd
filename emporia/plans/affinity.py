"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Products of an order that one task pairs with all of the order's others.
SLICE = 1000


def product_affinity(tables: dict[str, DataFrame], most: int = SLICE) -> DataFrame:
    """Every pair of products that some order holds, and how much more often than by chance.

    An order counts a product once. ``lift`` is the number of orders with both
    times the number of all orders, divided by the orders with either one.
    Very large orders are cut into slices of about ``most`` products, each
    paired with the whole order in a task of its own; counts are combined
    before they are shuffled, so a popular pair doesn't gather anywhere.
    """
    fact, products = tables["fact_order"], tables["dim_product"].select("product_key", "product_id")
    held = fact.where("order_id IS NOT NULL").join(products, "product_key").select("order_id", "product_id").distinct()
    slices = held.groupBy("order_id").agg(F.count("*").alias("n")).where("n > 1").select("order_id", F.ceil(F.col("n") / most).cast("int").alias("slices"))
    held_with = held.join(slices, "order_id")
    left = held_with.select("order_id", F.col("product_id").alias("product_a"), F.pmod(F.hash("product_id"), "slices").alias("slice"))
    right = held_with.select("order_id", F.col("product_id").alias("product_b"), F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"))
    pairs = left.join(right, ["order_id", "slice"]).where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))

    counts = held.groupBy("product_id").agg(F.count("*").alias("n"))
    of = lambda side: counts.select(F.col("product_id").alias(f"product_{side}"), F.col("n").alias(f"orders_{side}"))
    orders = fact.agg(F.count_distinct("order_id")).first()[0]
    lift = F.col("orders_together").cast("double") * orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    counted = pairs.join(of("a"), "product_a").join(of("b"), "product_b")
    return counted.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
