"""Reports over the warehouse (fact with surrogate keys + dimensions).

All money is summed exactly as decimals and rounded once, half away from
zero. Distinct counts are exact unless the report says otherwise. The five
reports that are also stored as views are defined in ``views``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.functions.numeric import exact_mean, round_money
from emporia.operators.dedupe import first_by
from emporia.plans import views as V
from emporia.session import stored

Tables = dict[str, DataFrame]


def _revenue() -> F.Column:
    return F.col("price") + F.col("freight_value")


def _with_time(fact: DataFrame, dim_time: DataFrame) -> DataFrame:
    t = dim_time.select("date_key", "full_date", "year", "month", "month_name")
    return fact.join(t, fact["order_date_key"] == t["date_key"], "inner")


def monthly_revenue(t: Tables) -> DataFrame:
    """Delivered items by purchase month: orders, accounts, revenue, mean item value."""
    return V.over_tables(V.MONTHLY_REVENUE, t)


#: Registers of a distinct-count sketch, as a power of two; its standard error is about 0.4%.
SKETCH_LOG2 = 16


def monthly_revenue_approx(t: Tables) -> DataFrame:
    """monthly_revenue with estimated distinct orders and accounts.

    Each task sends one HyperLogLog sketch per month, of a fixed size whatever
    the number of orders; the exact sums come from the same aggregation.
    """
    fact = t["fact_order"].where(F.col("order_status") == "delivered")
    month = ["year", "month", "month_name"]
    distinct = lambda c: F.hll_sketch_estimate(F.hll_sketch_agg(c, SKETCH_LOG2)).cast("double")
    out = _with_time(fact, t["dim_time"]).groupBy(*month).agg(
        distinct("order_id").alias("approx_orders"),
        distinct("customer_key").alias("approx_customers"),
        F.sum(_revenue()).alias("_sum"),
        F.count(_revenue()).alias("_n"),
    )
    return out.select(
        *month,
        F.coalesce("approx_orders", F.lit(0.0)).alias("approx_orders"),
        F.coalesce("approx_customers", F.lit(0.0)).alias("approx_customers"),
        round_money(F.col("_sum")).alias("gross_revenue"),
        exact_mean(F.col("_sum"), F.col("_n"), 2, 2).alias("avg_order_value"),
    ).orderBy("year", "month")


def sales_by_region(t: Tables) -> DataFrame:
    """Revenue, orders and accounts per customer location (state, city, coordinates)."""
    return V.over_tables(V.SALES_BY_REGION, t)


def seller_performance(t: Tables) -> DataFrame:
    """Per seller and seller location: orders, price revenue, mean review, accounts."""
    return V.over_tables(V.SELLER_PERFORMANCE, t)


def product_performance(t: Tables) -> DataFrame:
    """Per English category: items, price revenue, mean review, mean price."""
    return V.over_tables(V.PRODUCT_PERFORMANCE, t)


def rfm_base(t: Tables) -> DataFrame:
    """Per person: latest purchase date, distinct orders, total spend."""
    return V.over_tables(V.RFM_BASE, t)


def customer_rfm(base: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Recency, frequency and monetary quintiles (1 is best) and the segment.

    Each score deals the persons, sorted by the metric and then by id, into
    five tiles exactly as NTILE(5) does. ``as_of`` (default: today) only moves
    recency_days. ``base`` is stored first, as it is read several times.
    """
    return V.over_tables(V.CUSTOMER_RFM, {"persons": stored(base)}, as_of)


def rfm_segment_counts(rfm: DataFrame) -> DataFrame:
    """Persons, orders and spend per three-digit RFM segment."""
    return (
        rfm.groupBy("rfm_segment")
        .agg(
            F.count("*").alias("persons"),
            F.sum("frequency").alias("orders"),
            F.sum("monetary").cast("decimal(38,2)").alias("monetary"),
        )
        .orderBy("rfm_segment")
    )


def rfm_approx_quintiles(rfm: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 20/40/60/80% cut points of recency, frequency and spend.

    Greenwald-Khanna summaries merge per partition; the rank error is at
    most 1/accuracy of the rows. No global sort.
    """
    qs = [0.2, 0.4, 0.6, 0.8]
    agg = rfm.agg(
        *[
            F.percentile_approx(F.col(m).cast("double"), qs, accuracy).alias(m)
            for m in ["recency_days", "frequency", "monetary"]
        ]
    )
    parts = []
    for m in ["recency_days", "frequency", "monetary"]:
        parts.append(
            agg.select(
                F.lit(m).alias("metric"),
                F.posexplode(F.col(m)).alias("_i", "value"),
            ).select("metric", F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1).alias("quantile"), "value")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def monthly_payments_by_type(t: Tables) -> DataFrame:
    """Money paid per purchase month and payment type, each order once."""
    fact = t["fact_order"]
    per_order = fact.groupBy("order_id").agg(
        first_by(F.struct("payment_type", "payment_value", "order_date_key"), ["order_item_id"], "_o")
    ).select("order_id", "_o.*")
    joined = _with_time(per_order, t["dim_time"])
    return joined.groupBy("year", "month", "payment_type").agg(
        F.count("*").alias("orders"),
        F.sum("payment_value").cast("decimal(38,2)").alias("payment_total"),
    )


def category_monthly_revenue(t: Tables) -> DataFrame:
    """Delivered revenue per purchase month and English category."""
    fact = t["fact_order"].where(F.col("order_status") == "delivered")
    prod = t["dim_product"].select("product_key", F.col("product_category_name_english").alias("category"))
    joined = _with_time(fact, t["dim_time"]).join(prod, "product_key", "inner")
    return joined.groupBy("year", "month", "category").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count("*").alias("items"),
        round_money(F.sum(_revenue())).alias("gross_revenue"),
    )


def seller_monthly_revenue(t: Tables) -> DataFrame:
    """Price revenue, orders, items and accounts per seller and purchase month."""
    fact = t["fact_order"]
    sel = t["dim_seller"].select("seller_key", "seller_id")
    joined = _with_time(fact.join(sel, "seller_key", "inner"), t["dim_time"])
    return joined.groupBy("seller_id", "year", "month").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count("*").alias("items"),
        round_money(F.sum("price")).alias("total_revenue"),
        F.count_distinct("customer_key").alias("unique_customers"),
    )


def delivery_performance(current_status: DataFrame) -> DataFrame:
    """Per purchase month, from each order's latest state: orders, delivered
    orders, exact mean days from purchase to customer delivery (calendar
    days, rounded half away from zero to 2 places) and deliveries later than
    the estimated date.

    The latest state is used because the warehouse fact keeps the delivery
    date of an item's first load.
    """
    o = current_status.where(F.col("order_purchase_timestamp").isNotNull())
    purchase = F.to_date("order_purchase_timestamp")
    delivered = F.to_date("order_delivered_customer_date")
    days = F.datediff(delivered, purchase)
    late = delivered > F.to_date("order_estimated_delivery_date")
    agg = o.groupBy(F.year(purchase).alias("year"), F.month(purchase).alias("month")).agg(
        F.count("*").alias("orders"),
        F.count(delivered).alias("delivered_orders"),
        F.sum(days).alias("_s"),
        F.count(days).alias("_n"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_deliveries"),
    )
    return agg.select(
        "year",
        "month",
        "orders",
        "delivered_orders",
        exact_mean(F.col("_s"), F.col("_n"), 0, 2).alias("avg_delivery_days"),
        "late_deliveries",
    ).orderBy("year", "month")


def customer_cohort_retention(t: Tables) -> DataFrame:
    """Persons by month of first purchase (cohort) and, for each later
    month, how many of them ordered in it (months_after 0 is the cohort
    itself). All statuses count; NULL person ids form one person, as in
    rfm_base. Activity is reduced to distinct (person, month) pairs before
    any per-person step, so a person with many orders costs one row a month.
    """
    fact = t["fact_order"].select("customer_key", "order_date_key")
    cust = t["dim_customer"].select("customer_key", "customer_unique_id")
    joined = _with_time(fact.join(cust, "customer_key", "inner"), t["dim_time"])
    active = joined.select("customer_unique_id", (F.col("year") * 12 + F.col("month") - 1).alias("_m")).distinct()
    first = active.groupBy("customer_unique_id").agg(F.min("_m").alias("_c"))
    cohorts = active.join(first, active["customer_unique_id"].eqNullSafe(first["customer_unique_id"])).select(
        F.col("_c"), (F.col("_m") - F.col("_c")).alias("months_after")
    )
    counted = cohorts.groupBy("_c", "months_after").agg(F.count("*").alias("persons"))
    return counted.select(
        F.floor(F.col("_c") / 12).cast("int").alias("cohort_year"),
        (F.col("_c") % 12 + 1).cast("int").alias("cohort_month"),
        F.col("months_after").cast("int").alias("months_after"),
        "persons",
    ).orderBy("cohort_year", "cohort_month", "months_after")
