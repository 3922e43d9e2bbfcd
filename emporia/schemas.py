"""Entity specs: raw column names, silver typing and warehouse table layouts.

A raw entity arrives as text columns bound by header name. Its silver spec
lists, in output order, ``(raw column, silver column, rule)`` where rule is a
key of :data:`emporia.functions.parse.RULES` or ``None`` for text kept as is.
"""

from __future__ import annotations

from dataclasses import dataclass

BATCH_COL = "batch_ingest_date"
RAW_BATCH_COL = "ingestion_date"
RAW_PREFIX = "shop_"


@dataclass(frozen=True)
class EntitySpec:
    name: str
    columns: tuple[tuple[str, str, str | None], ...]
    distinct: bool = False
    line_breaks: bool = False  # texts may hold line breaks, so CSV files can't be split

    @property
    def raw_table(self) -> str:
        return RAW_PREFIX + self.name

    @property
    def raw_columns(self) -> list[str]:
        return [raw for raw, _, _ in self.columns]

    @property
    def silver_columns(self) -> list[str]:
        return [out for _, out, _ in self.columns]

    @property
    def typed_columns(self) -> list[tuple[str, str, str]]:
        return [(raw, out, rule) for raw, out, rule in self.columns if rule]


ENTITIES: dict[str, EntitySpec] = {
    spec.name: spec
    for spec in [
        EntitySpec(
            "order",
            (
                ("order_id", "order_id", None),
                ("customer_id", "customer_id", None),
                ("order_status", "order_status", None),
                ("order_purchase_timestamp", "order_purchase_timestamp", "time"),
                ("order_approved_at", "order_approved_at", "time"),
                ("order_delivered_carrier_date", "order_delivered_carrier_date", "time"),
                ("order_delivered_customer_date", "order_delivered_customer_date", "time"),
                ("order_estimated_delivery_date", "order_estimated_delivery_date", "time"),
            ),
        ),
        EntitySpec(
            "order_item",
            (
                ("order_id", "order_id", None),
                ("order_item_id", "order_item_id", None),
                ("product_id", "product_id", None),
                ("seller_id", "seller_id", None),
                ("shipping_limit_date", "shipping_limit_date", "time"),
                ("price", "price", "money"),
                ("freight_value", "freight_value", "money"),
            ),
        ),
        EntitySpec(
            "order_payment",
            (
                ("order_id", "order_id", None),
                ("payment_sequential", "payment_sequential", "integer"),
                ("payment_type", "payment_type", None),
                ("payment_installments", "payment_installments", "integer"),
                ("payment_value", "payment_value", "money"),
            ),
        ),
        EntitySpec(
            "order_review",
            (
                ("review_id", "review_id", None),
                ("order_id", "order_id", None),
                ("review_score", "review_score", "integer"),
                ("review_comment_title", "review_comment_title", None),
                ("review_comment_message", "review_comment_message", None),
                ("review_creation_date", "review_creation_date", "time"),
                ("review_answer_timestamp", "review_answer_timestamp", "time"),
            ),
            line_breaks=True,
        ),
        EntitySpec(
            "customer",
            (
                ("customer_id", "customer_id", None),
                ("customer_unique_id", "customer_unique_id", None),
                ("customer_zip_code_prefix", "customer_zip_code_prefix", None),
                ("customer_city", "customer_city", None),
                ("customer_state", "customer_state", None),
            ),
        ),
        EntitySpec(
            "seller",
            (
                ("seller_id", "seller_id", None),
                ("seller_zip_code_prefix", "seller_zip_code_prefix", None),
                ("seller_city", "seller_city", None),
                ("seller_state", "seller_state", None),
            ),
        ),
        EntitySpec(
            "product",
            (
                ("product_id", "product_id", None),
                ("product_category_name", "product_category_name", None),
                ("product_name_lenght", "product_name_lenght", "integer"),
                ("product_description_lenght", "product_description_length", "integer"),
                ("product_photos_qty", "product_photos_qty", "integer"),
                ("product_weight_g", "product_weight_g", "number"),
                ("product_length_cm", "product_length_cm", "number"),
                ("product_height_cm", "product_height_cm", "number"),
                ("product_width_cm", "product_width_cm", "number"),
            ),
        ),
        EntitySpec(
            "geolocation",
            (
                ("geolocation_zip_code_prefix", "zip_code_prefix", None),
                ("geolocation_lat", "geolocation_lat", "float"),
                ("geolocation_lng", "geolocation_lng", "float"),
                ("geolocation_city", "city", None),
                ("geolocation_state", "state", None),
            ),
            distinct=True,
        ),
        EntitySpec(
            "category_translation",
            (
                ("product_category_name", "product_category_name", None),
                ("product_category_name_english", "product_category_name_english", None),
            ),
            distinct=True,
        ),
    ]
}

ENTITY_ORDER = list(ENTITIES)


def resolve_entities(only: str | list[str] | None) -> list[str]:
    """Entity names selected by a comma list; unknown names are dropped.

    Returns all entities when ``only`` is empty. A list whose names are all
    unknown gives an empty selection, which callers warn about.
    """
    if not only:
        return list(ENTITY_ORDER)
    names = only.split(",") if isinstance(only, str) else list(only)
    names = [n.strip().removeprefix(RAW_PREFIX) for n in names]
    return [n for n in ENTITY_ORDER if n in names]


# Warehouse column limits in code points, as declared by the star schema.
LENGTH_LIMITS: dict[str, dict[str, int]] = {
    "dim_location": {"zip_code_prefix": 10, "city": 100, "state": 5},
    "dim_customer": {"customer_id": 50, "customer_unique_id": 50, "zip_code_prefix": 10},
    "dim_seller": {"seller_id": 50, "zip_code_prefix": 10},
    "dim_product": {
        "product_id": 50,
        "product_category_name": 100,
        "product_category_name_english": 100,
    },
    "dim_time": {"month_name": 20, "day_name": 20},
    "fact_order": {"order_id": 50, "payment_type": 50, "order_status": 30},
}

# Columns the star schema declares NOT NULL (besides surrogate keys).
NOT_NULL: dict[str, list[str]] = {
    "dim_location": ["zip_code_prefix"],
    "dim_customer": ["customer_id"],
    "dim_seller": ["seller_id"],
    "dim_product": ["product_id"],
    "dim_time": ["full_date"],
    "fact_order": ["order_id", "order_item_id"],
}

# Natural key and surrogate key of every warehouse table.
NATURAL_KEYS: dict[str, list[str]] = {
    "dim_location": ["zip_code_prefix"],
    "dim_customer": ["customer_id"],
    "dim_seller": ["seller_id"],
    "dim_product": ["product_id"],
    "dim_time": ["date_key"],
    "fact_order": ["order_id", "order_item_id"],
}
SURROGATE_KEYS: dict[str, str | None] = {
    "dim_location": "location_key",
    "dim_customer": "customer_key",
    "dim_seller": "seller_key",
    "dim_product": "product_key",
    "dim_time": None,
    "fact_order": "order_item_sk",
}

# Fact foreign keys and the dimension key they reference.
FACT_REFERENCES: dict[str, tuple[str, str]] = {
    "customer_key": ("dim_customer", "customer_key"),
    "product_key": ("dim_product", "product_key"),
    "seller_key": ("dim_seller", "seller_key"),
    "customer_location_key": ("dim_location", "location_key"),
    "seller_location_key": ("dim_location", "location_key"),
    "order_date_key": ("dim_time", "date_key"),
    "approved_date_key": ("dim_time", "date_key"),
    "delivered_date_key": ("dim_time", "date_key"),
}

# Fact columns fixed by the first load of an item and those every later load
# overwrites.
FACT_FROZEN = [
    "customer_key",
    "product_key",
    "seller_key",
    "order_date_key",
    "approved_date_key",
    "delivered_date_key",
    "payment_type",
    "payment_installments",
]
FACT_UPDATABLE = [
    "customer_location_key",
    "seller_location_key",
    "price",
    "freight_value",
    "payment_value",
    "review_score",
    "order_status",
]

WAREHOUSE_TABLES = ["dim_location", "dim_time", "dim_product", "dim_customer", "dim_seller", "fact_order"]
