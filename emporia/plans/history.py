"""What the warehouse dimensions held in the past."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporia.plans.warehouse import DIM_VALUES, GoldBatches
from emporia.schemas import BATCH_COL as B

TABLES = ["dim_location", "dim_customer", "dim_seller", "dim_product"]


def dimension_history(gold: GoldBatches, acceptance: DataFrame) -> DataFrame:
    """Every value that a column of a dimension row had, with the time from which and until which it held.

    A period begins with the first accepted batch that brings a value unlike the
    one before it, and ends (exclusive) where the next one begins; the last has no
    end. Batches without the key change nothing. NULL equals NULL, and NaN counts
    as NULL. Texts are in ``text_value``, numbers in ``number_value``.

    A key has one row per batch at most, so its rows are bounded by the calendar.
    Values are compared row by row first; only those that change are taken apart.
    """
    accepted, parts = F.broadcast(acceptance.where("accepted").select(B)), []
    for table, rows in gold.cleaned().dims.items():
        if table not in TABLES:
            continue
        key, values, _ = DIM_VALUES[table]
        numeric = {f.name for f in rows.schema if f.dataType.typeName() != "string"}
        by_batch = Window.partitionBy(key).orderBy(B)
        kept = rows.join(accepted, B, "left_semi").select(key, B, *values, F.lag(F.struct(*values)).over(by_batch).alias("before"))
        changes = [
            F.when(
                F.col("before").isNull() | ~F.col(c).eqNullSafe(F.col(f"before.{c}")),
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.lit(None).cast("string").alias("text_value") if c in numeric else F.col(c).alias("text_value"),
                    F.col(c).cast("double").alias("number_value") if c in numeric else F.lit(None).cast("double").alias("number_value"),
                ),
            )
            for c in values
        ]
        changed = kept.select(F.lit(table).alias("table_name"), F.col(key).alias("natural_key"), F.col(B).alias("valid_from"), F.inline(F.array_compact(F.array(*changes))))
        parts.append(changed)
    following = Window.partitionBy("table_name", "natural_key", "column_name").orderBy("valid_from")
    out = reduce(DataFrame.unionByName, parts).withColumn("valid_to", F.lead("valid_from").over(following))
    return out.select("table_name", "natural_key", "column_name", "text_value", "number_value", "valid_from", "valid_to")
