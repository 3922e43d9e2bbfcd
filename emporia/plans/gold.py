"""Gold layer: five dimensions and the order-item fact, per batch.

Every table is built from one batch's silver rows only: all keys include
``batch_ingest_date``, so all batches are built in one distributed pass and
rows of different batches never mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.functions.calendar import calendar_columns, date_key
from emporia.functions.numeric import exact_mean
from emporia.functions.parse import to_integer
from emporia.operators.dedupe import first_by, keep_first
from emporia.schemas import BATCH_COL

B = BATCH_COL


def dim_location(silver_geolocation: DataFrame) -> DataFrame:
    """One row per batch and zip: smallest (city, state), mean coordinates."""
    geo = silver_geolocation.where(F.col("zip_code_prefix").isNotNull())
    agg = geo.groupBy(B, "zip_code_prefix").agg(
        first_by(F.struct("city", "state"), ["city", "state"], "_place"),
        F.round(F.avg(F.col("geolocation_lat").cast("double")), 6).alias("avg_lat"),
        F.round(F.avg(F.col("geolocation_lng").cast("double")), 6).alias("avg_lng"),
    )
    return agg.select(
        "zip_code_prefix", F.col("_place.city").alias("city"), F.col("_place.state").alias("state"), "avg_lat", "avg_lng", B
    )


def dim_customer(silver_customer: DataFrame) -> DataFrame:
    """One account per batch and customer_id, first by person id then zip.

    An account's rows of all batches are brought together, so that later steps
    over the stored table combine them before their own shuffles.
    """
    c = silver_customer.where(F.col("customer_id").isNotNull()).select(
        "customer_id", "customer_unique_id", F.col("customer_zip_code_prefix").alias("zip_code_prefix"), B
    )
    return keep_first(c.repartition("customer_id"), [B, "customer_id"], ["customer_unique_id", "zip_code_prefix"]).select(
        "customer_id", "customer_unique_id", "zip_code_prefix", B
    )


def dim_seller(silver_seller: DataFrame) -> DataFrame:
    """One seller per batch and seller_id with its smallest zip."""
    s = silver_seller.where(F.col("seller_id").isNotNull())
    return s.groupBy(B, "seller_id").agg(F.min("seller_zip_code_prefix").alias("zip_code_prefix")).select(
        "seller_id", "zip_code_prefix", B
    )


PRODUCT_MEASURES = ["product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"]


def dim_product(silver_product: DataFrame, silver_category_translation: DataFrame) -> DataFrame:
    """One product per batch with its English category name or 'unknown'.

    The translation list is joined on exact category text within the batch;
    it is broadcast when a bounded count shows it is small.
    """
    p = silver_product.where(F.col("product_id").isNotNull()).select(
        "product_id", "product_category_name", *PRODUCT_MEASURES, B
    )
    t = silver_category_translation.select(B, "product_category_name", "product_category_name_english")
    paired = p.join(t, [B, "product_category_name"], "left")
    order = ["product_category_name", "product_category_name_english", *PRODUCT_MEASURES]
    first = paired.groupBy(B, "product_id").agg(first_by(F.struct(*order), order, "_p"))
    return first.select(
        "product_id",
        F.col("_p.product_category_name").alias("product_category_name"),
        F.coalesce(F.col("_p.product_category_name_english"), F.lit("unknown")).alias("product_category_name_english"),
        *[F.col(f"_p.{m}").alias(m) for m in PRODUCT_MEASURES],
        B,
    )


def dim_time(silver_order: DataFrame) -> DataFrame:
    """Sparse calendar per batch: purchase, approval and delivery dates."""
    dates = silver_order.select(
        B,
        F.explode(
            F.array(
                F.to_date("order_purchase_timestamp"),
                F.to_date("order_approved_at"),
                F.to_date("order_delivered_customer_date"),
            )
        ).alias("full_date"),
    )
    distinct = dates.where(F.col("full_date").isNotNull()).distinct()
    return distinct.select(*calendar_columns("full_date"), B)


def date_keys(silver_order: DataFrame) -> DataFrame:
    """yyyyMMdd keys of each order row's purchase, approval and delivery."""
    return silver_order.select(
        "order_id",
        date_key("order_purchase_timestamp").alias("order_date_key"),
        date_key("order_approved_at").alias("approved_date_key"),
        date_key("order_delivered_customer_date").alias("delivered_date_key"),
        B,
    )


def payment_rollup(silver_order_payment: DataFrame) -> DataFrame:
    """Per batch and order: main payment type, one installment count, total.

    Two aggregation levels, both combining map-side: per type, then per
    order, where the type with most rows wins (smallest name on ties) and
    installments come from the first row by (sequence, installments).
    """
    per_type = silver_order_payment.groupBy(B, "order_id", "payment_type").agg(
        F.count("*").alias("_rows"),
        F.min(
            F.struct(
                F.col("payment_sequential").isNull(),
                F.col("payment_sequential"),
                F.col("payment_installments").isNull(),
                F.col("payment_installments").alias("_v"),
            )
        ).alias("_inst"),
        F.sum("payment_value").alias("_value"),
    )
    per_order = per_type.groupBy(B, "order_id").agg(
        first_by(F.col("payment_type"), [F.col("payment_type").isNull(), -F.col("_rows"), F.col("payment_type")], "payment_type"),
        F.min("_inst")["_v"].alias("payment_installments"),
        F.sum("_value").cast("decimal(18,2)").alias("payment_value"),
    )
    return per_order.select("order_id", "payment_type", "payment_installments", "payment_value", B)


def review_rollup(silver_order_review: DataFrame) -> DataFrame:
    """Per batch and order: mean non-NULL score rounded to one place."""
    agg = silver_order_review.groupBy(B, "order_id").agg(
        F.sum("review_score").alias("_s"), F.count("review_score").alias("_n")
    )
    return agg.select(
        "order_id", exact_mean(F.col("_s"), F.col("_n"), 0, 1).cast("decimal(11,1)").alias("review_score"), B
    )


def order_header(silver_order: DataFrame, silver_customer: DataFrame) -> DataFrame:
    """Order rows with date keys and the zip of each same-batch customer row."""
    orders = silver_order.select(
        "order_id",
        "customer_id",
        "order_status",
        date_key("order_purchase_timestamp").alias("order_date_key"),
        date_key("order_approved_at").alias("approved_date_key"),
        date_key("order_delivered_customer_date").alias("delivered_date_key"),
        B,
    )
    cust = silver_customer.where(F.col("customer_id").isNotNull()).select(B, "customer_id", "customer_zip_code_prefix")
    return orders.join(cust, [B, "customer_id"], "left").select(
        "order_id",
        "customer_id",
        "order_status",
        "order_date_key",
        "approved_date_key",
        "delivered_date_key",
        "customer_zip_code_prefix",
        B,
    )


FACT_COLUMNS = [
    "order_id",
    "order_item_id",
    "customer_id",
    "seller_id",
    "product_id",
    "customer_zip_code_prefix",
    "seller_zip_code_prefix",
    "order_date_key",
    "approved_date_key",
    "delivered_date_key",
    "price",
    "freight_value",
    "payment_type",
    "payment_installments",
    "payment_value",
    "review_score",
    "order_status",
]


def fact_order(
    silver_order: DataFrame,
    silver_order_item: DataFrame,
    silver_order_payment: DataFrame,
    silver_order_review: DataFrame,
    silver_customer: DataFrame,
    silver_seller: DataFrame,
) -> DataFrame:
    """Gold order-item fact of every batch.

    Invalid items (NULL ids, NULL or negative price or freight) are removed
    before the joins. The seller join on (batch, seller_id) comes first, while
    rows are narrow; adaptive execution splits the partitions of a very large
    seller. The three order-level joins share one partitioning on (batch,
    order_id).
    """
    items = silver_order_item.where(
        F.col("order_id").isNotNull()
        & F.col("product_id").isNotNull()
        & F.col("seller_id").isNotNull()
        & (F.col("price") >= 0)
        & (F.col("freight_value") >= 0)
    ).select(
        B,
        "order_id",
        to_integer("order_item_id", "bigint").alias("order_item_id"),
        "product_id",
        "seller_id",
        "price",
        "freight_value",
    )
    header = order_header(silver_order, silver_customer).where(F.col("customer_id").isNotNull())
    # Both levels of the rollup and the join find an order's payments where this one shuffle puts them.
    payments = payment_rollup(silver_order_payment.where(F.col("order_id").isNotNull()).repartition(B, "order_id"))
    reviews = review_rollup(silver_order_review).where(F.col("order_id").isNotNull())
    sellers = silver_seller.where(F.col("seller_id").isNotNull()).select(B, "seller_id", "seller_zip_code_prefix")
    joined = (
        items.join(sellers, [B, "seller_id"], "left")
        .join(header, [B, "order_id"], "inner")
        .join(payments, [B, "order_id"], "left")
        .join(reviews, [B, "order_id"], "left")
    )
    return joined.select(*FACT_COLUMNS, B)
