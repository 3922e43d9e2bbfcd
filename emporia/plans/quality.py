"""Data-quality checks over the warehouse.

Each check counts rows; a check passes when its predicate holds. Row-level
checks on the fact share one aggregation pass; orphan checks are anti
joins. Checks run independently: one that cannot run (a missing table, a
failing job) reports observed NULL and fails, and the others still run.
Only the 17 check results reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


DEFAULT_FLOOR = 90_000
REPORT_SCHEMA = "check_name string, observed bigint, passed boolean"

ROW_COUNT_TABLES = [
    ("dim_location_rows", "dim_location"),
    ("dim_customer_rows", "dim_customer"),
    ("dim_seller_rows", "dim_seller"),
    ("dim_product_rows", "dim_product"),
    ("dim_time_rows", "dim_time"),
    ("fact_rows", "fact_order"),
]
NULL_KEY_CHECKS = [
    ("null_customer_key", "customer_key"),
    ("null_product_key", "product_key"),
    ("null_seller_key", "seller_key"),
    ("null_order_date_key", "order_date_key"),
]
ORPHAN_CHECKS = [
    ("orphan_customer_location", "customer_location_key", "dim_location", "location_key"),
    ("orphan_seller_location", "seller_location_key", "dim_location", "location_key"),
    ("orphan_order_date", "order_date_key", "dim_time", "date_key"),
]
RANGE_CHECKS = [
    ("negative_price", lambda: F.col("price") < 0),
    ("negative_freight", lambda: F.col("freight_value") < 0),
    ("review_score_range", lambda: (F.col("review_score") < 1) | (F.col("review_score") > 5)),
]

Tables = Callable[[str], DataFrame]


def _safe(fn) -> dict:
    try:
        return fn()
    except Exception:  # a check that cannot run fails; the rest continue
        return {}


def row_count_results(table: Tables, floor: int = DEFAULT_FLOOR) -> list[tuple]:
    out = []
    fact_rows = None
    for name, t in ROW_COUNT_TABLES:
        n = _safe(lambda t=t: {"n": table(t).count()}).get("n")
        out.append((name, n, n is not None and n > 0))
        if t == "fact_order":
            fact_rows = n
    out.append(("fact_volume", fact_rows, fact_rows is not None and fact_rows > floor))
    return out


def null_key_results(table: Tables) -> list[tuple]:
    def run():
        row = table("fact_order").agg(*[F.count_if(F.col(c).isNull()).alias(n) for n, c in NULL_KEY_CHECKS]).collect()[0]
        return row.asDict()

    got = _safe(run)
    return [(n, got.get(n), got.get(n) == 0) for n, _ in NULL_KEY_CHECKS]


def range_results(table: Tables) -> list[tuple]:
    def run():
        return table("fact_order").agg(*[F.count_if(c()).alias(n) for n, c in RANGE_CHECKS]).collect()[0].asDict()

    got = _safe(run)
    return [(n, got.get(n), got.get(n) == 0) for n, _ in RANGE_CHECKS]


def orphan_results(table: Tables) -> list[tuple]:
    out = []
    for name, fk, dim, key in ORPHAN_CHECKS:

        def run(fk=fk, dim=dim, key=key):
            fact = table("fact_order").select(fk).where(F.col(fk).isNotNull())
            ref = table(dim).select(F.col(key).alias("_ref"))
            return {"n": fact.join(ref, fact[fk] == ref["_ref"], "left_anti").count()}

        n = _safe(run).get("n")
        out.append((name, n, n == 0))
    return out


def report(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def all_results(table: Tables, floor: int = DEFAULT_FLOOR) -> list[tuple]:
    """All 17 checks, none short-circuiting another."""
    return row_count_results(table, floor) + null_key_results(table) + orphan_results(table) + range_results(table)


class ChecksFailed(RuntimeError):
    """Raised by :func:`gate` when any check fails."""


def gate(rows: list[tuple]) -> None:
    failed = [r[0] for r in rows if not r[2]]
    if failed:
        raise ChecksFailed("failed checks: " + ", ".join(failed))
