"""Monthly delivered revenue as it stands after every single batch date.

A merge of many dates at once gives the final warehouse only. What each of its dates
did to the monthly figures follows from the rows that it loaded: an item adds its
amount on the date on which it is delivered, and takes it back on the date on which
it no longer is; a new price does both. Orders and accounts count from the date of
their first delivered item of a month until that of the last one that leaves.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporia.functions.numeric import exact_mean, round_money
from emporia.plans.warehouse import MONTH, OLDEST, Warehouse
from emporia.schemas import BATCH_COL as B

PERIOD = ["year", "month", "month_name"]
ADDED = "batch_ingest_date date, year int, month int, month_name string, orders long, customers long, amount decimal(38,2), items long"


def _states(wh: Warehouse, prior: Warehouse | None) -> DataFrame:
    """Each item that the merge may have changed, as of each date on which it was loaded, and before (as of ``OLDEST``)."""
    columns = ["order_id", "order_item_id", B, "order_date_key", "customer_key", "price", "freight_value", "order_status"]
    if prior is None:
        return wh.loaded.select(columns)
    months = [r[0] for r in wh.changes.select(MONTH).distinct().collect()]
    old = prior.tables["fact_order"].where(F.col(MONTH).isin(months)).withColumn(B, F.lit(OLDEST).cast("date"))
    return wh.loaded.select(columns).unionByName(old.select(columns))


def revenue_changes(wh: Warehouse, prior: Warehouse | None = None) -> DataFrame:
    """What each date of the last merge added to the figures of each purchase month (less than zero: took away).

    ``prior`` is the warehouse before the merge. All counting is by item, by order and
    by account, each bounded by the calendar.
    """
    by_item = Window.partitionBy("order_id", "order_item_id").orderBy(B)
    delivered = F.col("order_status").eqNullSafe("delivered")
    amount: Column = F.when(delivered, F.col("price") + F.col("freight_value"))
    now = {"shown": delivered.cast("int"), "amount": F.coalesce(amount, F.lit(0)), "items": amount.isNotNull().cast("int")}
    # The first load fixes an item's purchase date and account.
    fixed = {c: F.first(c).over(by_item) for c in ("order_date_key", "customer_key")}
    change = {c: F.col(c) - F.coalesce(F.lag(c).over(by_item), F.lit(0)) for c in now}
    calendar = wh.tables["dim_time"].select("date_key", *PERIOD)
    moves = _states(wh, prior).withColumns(now).withColumns({**fixed, **change})
    moves = moves.join(calendar, moves.order_date_key == calendar.date_key).where("shown != 0 OR amount != 0 OR items != 0")

    def counted(key: str, name: str) -> DataFrame:
        per_date = moves.groupBy(*PERIOD, key, B).agg(F.sum("shown").alias("shown"))
        running = F.sum("shown").over(Window.partitionBy(*PERIOD, key).orderBy(B))
        after = per_date.withColumn("after", running)
        step = (F.col("after") > 0).cast("int") - (F.col("after") - F.col("shown") > 0).cast("int")
        return after.groupBy(B, *PERIOD).agg(F.sum(step).alias(name))

    sums = moves.groupBy(B, *PERIOD).agg(F.sum("amount").alias("amount"), F.sum("items").alias("items"))
    parts = [counted("order_id", "orders"), counted("customer_key", "customers"), sums]
    out = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).where(F.col(B) > F.lit(OLDEST).cast("date"))
    totals = [F.coalesce(F.sum(c), F.lit(0)).cast(kind).alias(c) for c, kind in [("orders", "long"), ("customers", "long"), ("amount", "decimal(38,2)"), ("items", "long")]]
    return out.groupBy(B, *PERIOD).agg(*totals)


def monthly_revenue_after(changes: DataFrame, day: dt.date | None = None) -> DataFrame:
    """The monthly figures after ``day`` was merged (default: after all dates)."""
    upto = changes if day is None else changes.where(F.col(B) <= F.lit(day))
    summed = upto.groupBy(*PERIOD).agg(*[F.sum(c).alias(c) for c in ("orders", "customers", "amount", "items")]).where("orders > 0")
    return summed.select(
        *PERIOD,
        F.col("orders").alias("total_orders"),
        F.col("customers").alias("unique_customers"),
        F.when(F.col("items") > 0, round_money(F.col("amount"))).alias("gross_revenue"),
        exact_mean(F.col("amount"), F.col("items"), 2, 2).alias("avg_order_value"),
    ).orderBy("year", "month")
