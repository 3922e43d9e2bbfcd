"""Loading one batch into an existing warehouse (the daily path).

``load_batch`` merges a batch's gold tables into warehouse tables: the five
dimensions by type-1 upsert, then the fact after key resolution and
de-duplication, keeping frozen columns of known items. The merged tables
are checked against every key, not-null, length and reference rule before
they may be published; a batch that breaks any rule is not kept.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.operators.dedupe import keep_first
from emporia.operators.merge import upsert
from emporia.plans.warehouse import DEDUPE_ORDER, DIM_ORDER, DIM_VALUES, FACT_LOOKUPS, RESOLVED_COLUMNS, FLOAT_COLUMNS
from emporia.functions.numeric import nan_to_null
from emporia.schemas import (
    FACT_REFERENCES,
    FACT_UPDATABLE,
    LENGTH_LIMITS,
    NATURAL_KEYS,
    NOT_NULL,
    SURROGATE_KEYS,
    WAREHOUSE_TABLES,
)

WAREHOUSE_SCHEMAS: dict[str, str] = {
    "dim_location": (
        "location_key bigint, zip_code_prefix string, city string, state string, "
        "avg_lat double, avg_lng double, created_at timestamp"
    ),
    "dim_customer": "customer_key bigint, customer_id string, customer_unique_id string, zip_code_prefix string, created_at timestamp",
    "dim_seller": "seller_key bigint, seller_id string, zip_code_prefix string, created_at timestamp",
    "dim_product": (
        "product_key bigint, product_id string, product_category_name string, product_category_name_english string, "
        "product_weight_g double, product_length_cm double, product_height_cm double, product_width_cm double"
    ),
    "dim_time": (
        "date_key int, full_date date, year int, quarter int, month int, month_name string, week_of_year int, "
        "day_of_month int, day_of_week int, day_name string, is_weekend boolean, created_at timestamp"
    ),
    "fact_order": (
        "order_item_sk bigint, order_id string, order_item_id bigint, customer_key bigint, product_key bigint, "
        "seller_key bigint, customer_location_key bigint, seller_location_key bigint, order_date_key int, "
        "approved_date_key int, delivered_date_key int, price decimal(18,2), freight_value decimal(18,2), "
        "payment_type string, payment_installments int, payment_value decimal(18,2), review_score decimal(11,1), "
        "order_status string, created_at timestamp"
    ),
}


def empty_warehouse(spark: SparkSession) -> dict[str, DataFrame]:
    """The six warehouse tables with no rows."""
    return {name: spark.createDataFrame([], schema) for name, schema in WAREHOUSE_SCHEMAS.items()}


def clean_batch(gold: dict[str, DataFrame]) -> dict[str, DataFrame]:
    out = dict(gold)
    for table, cols in FLOAT_COLUMNS.items():
        out[table] = out[table].withColumns({c: nan_to_null(c) for c in cols})
    return out


def resolve_keys(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Swap natural ids for surrogate keys; unknown customer, product or
    seller drops the row, unknown or NULL zip gives a NULL location key."""
    rows = fact
    for id_col, table, key_name, required in FACT_LOOKUPS:
        natural = DIM_VALUES[table][0]
        k = dims[table].select(F.col(natural).alias(f"_{key_name}_id"), F.col(DIM_VALUES[table][2]).alias(key_name))
        rows = rows.join(k, rows[id_col] == k[f"_{key_name}_id"], "inner" if required else "left").drop(f"_{key_name}_id")
    return rows


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows that break a rule, per table, rule and column (violations > 0).

    Rules: 'unique' (natural or surrogate key repeats; rows with a NULL key
    part never conflict), 'not_null', 'length' (code points) and 'reference'
    (non-NULL fact key missing from its dimension).
    """
    spark = next(iter(tables.values())).sparkSession
    parts: list[DataFrame] = []
    for table in WAREHOUSE_TABLES:
        df = tables[table]
        checks: list[tuple[str, str, Column]] = []
        checks += [("not_null", c, F.col(c).isNull()) for c in NOT_NULL.get(table, [])]
        checks += [("length", c, F.char_length(c) > n) for c, n in LENGTH_LIMITS.get(table, {}).items()]
        agg = df.agg(*[F.count_if(cond).alias(f"_{i}") for i, (_, _, cond) in enumerate(checks)])
        parts.append(
            agg.select(
                F.inline(
                    F.array(
                        *[
                            F.struct(
                                F.lit(table).alias("table_name"),
                                F.lit(rule).alias("rule"),
                                F.lit(col).alias("column_name"),
                                F.col(f"_{i}").alias("violations"),
                            )
                            for i, (rule, col, _) in enumerate(checks)
                        ]
                    )
                )
            )
        )
        key_sets = [NATURAL_KEYS[table]] + ([[SURROGATE_KEYS[table]]] if SURROGATE_KEYS[table] else [])
        for keys in key_sets:
            complete = F.lit(True)
            for k in keys:
                complete = complete & F.col(k).isNotNull()
            dup = df.where(complete).groupBy(*keys).agg(F.count("*").alias("_n")).where("_n > 1")
            parts.append(
                dup.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("violations")).select(
                    F.lit(table).alias("table_name"), F.lit("unique").alias("rule"), F.lit(",".join(keys)).alias("column_name"), "violations"
                )
            )
    fact = tables["fact_order"]
    for fk, (dim, dim_key) in FACT_REFERENCES.items():
        ref = tables[dim].select(F.col(dim_key).alias("_ref"))
        orphans = fact.where(F.col(fk).isNotNull()).join(ref, fact[fk] == ref["_ref"], "left_anti")
        parts.append(
            orphans.agg(F.count("*").alias("violations")).select(
                F.lit("fact_order").alias("table_name"), F.lit("reference").alias("rule"), F.lit(fk).alias("column_name"), "violations"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("violations") > 0)


@dataclass
class LoadResult:
    tables: dict[str, DataFrame]  # warehouse after the load (unchanged if rejected)
    accepted: bool
    violations: DataFrame
    input_rows: dict[str, int]


def load_batch(
    state: dict[str, DataFrame],
    gold: dict[str, DataFrame],
    loaded_at: Column | None = None,
    update_fact: list[str] | None = None,
) -> LoadResult:
    """Merge one batch's gold tables (no batch column) into ``state``.

    Dimensions merge first, in a fixed order; the fact resolves against the
    merged dimensions. An empty input leaves its table untouched. The
    merged tables are published only if no rule is broken.
    """
    loaded_at = loaded_at if loaded_at is not None else F.current_timestamp()
    gold = clean_batch(gold)
    counts = {name: df.count() for name, df in gold.items()}
    merged: dict[str, DataFrame] = {}
    for table in DIM_ORDER:
        natural, _, key_name = DIM_VALUES[table]
        if counts[table] == 0:
            merged[table] = state[table]
            continue
        merged[table] = upsert(state[table], gold[table], [natural], None, key_name, loaded_at)
    if counts["fact_order"] == 0:
        merged["fact_order"] = state["fact_order"]
    else:
        resolved = resolve_keys(gold["fact_order"], merged)
        deduped = keep_first(resolved, ["order_id", "order_item_id"], DEDUPE_ORDER).select(*RESOLVED_COLUMNS)
        merged["fact_order"] = upsert(
            state["fact_order"], deduped, ["order_id", "order_item_id"], update_fact or FACT_UPDATABLE, "order_item_sk", loaded_at
        )
    violations = constraint_violations(merged)
    rows = violations.collect()
    accepted = len(rows) == 0
    spark = violations.sparkSession
    violations = spark.createDataFrame(rows, violations.schema)
    return LoadResult(merged if accepted else state, accepted, violations, counts)
