"""How likely the buyer of a delivered order is unhappy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporia.schemas import BATCH_COL as B

#: A group's own reviews count as much as the wider group's share once there are so many.
WEIGHT = 20


def _features(status: DataFrame, items: DataFrame) -> DataFrame:
    """Delivered orders in ever finer groups: how the delivery went, how late it was, and whether it had several items."""
    reached, due = F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
    late = F.datediff(reached, due)
    several = items.where("order_id IS NOT NULL").groupBy("order_id").agg((F.count_distinct("order_item_id") > 1).alias("several"))
    return status.where("order_status = 'delivered'").join(several, "order_id", "left").select(
        "order_id",
        F.when(reached > due, "late").when(reached <= due, "in time").otherwise("unknown").alias("delivery"),
        F.when(reached <= due, 0).when(late <= 3, 1).when(late <= 10, 2).when(late > 10, 3).otherwise(0).alias("delay"),
        F.coalesce("several", F.lit(False)).alias("several"),
    )


def low_review_risk(status: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per delivered order: whether its latest review has 2 points or less, and the learned probability of that.

    ``status`` has the current state of each order, ``items`` the silver items and
    ``reviews`` each batch's mean scores. The probability is the share of low
    reviews in the order's group, drawn towards the share of the next wider group,
    the more so the fewer reviews the group has. An order's own review is taken out
    of all these counts, so every order is judged by a model that hasn't seen it.
    The model is a few counts per group, made in one pass over the orders. Without
    any review, ``risk`` is NULL.
    """
    latest = reviews.where("review_score IS NOT NULL").groupBy("order_id").agg(F.max_by("review_score", B).alias("score"))
    orders = _features(status, items).join(latest, "order_id", "left").withColumn("low_review", F.col("score") <= 2)
    levels = [[], ["delivery"], ["delivery", "delay"], ["delivery", "delay", "several"]]
    counts = orders.groupBy(*levels[-1]).agg(F.count("low_review").alias("n0"), F.count_if("low_review").alias("low0"))
    # There are as many rows here as combinations of features, a fixed number.
    sums = {f"{c}_{i}": F.sum(f"{c}0").over(Window.partitionBy(*level)) for i, level in enumerate(levels) for c in ("n", "low")}
    scored = orders.join(F.broadcast(counts.withColumns(sums)), levels[-1])
    own, own_low = F.col("low_review").isNotNull().cast("int"), F.coalesce(F.col("low_review").cast("int"), F.lit(0))
    risk: Column = F.lit(0.5)
    for i in range(len(levels)):
        weight = WEIGHT if i else 1
        risk = (F.col(f"low_{i}") - own_low + weight * risk) / (F.col(f"n_{i}") - own + weight)
    return scored.select("order_id", "low_review", F.when(F.col("n_0") > 0, risk).alias("risk"))
