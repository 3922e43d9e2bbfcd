"""Silver layer: typed entities, one row per raw row.

Columns are bound by name from the entity spec, so extra raw columns drop
and a missing one fails. Values that a rule cannot read become NULL. Only
geolocation and category translation drop rows repeated within a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.functions.parse import RULES
from emporia.schemas import BATCH_COL, ENTITIES, RAW_BATCH_COL, EntitySpec


class MissingColumnsError(ValueError):
    """A raw batch lacks columns that its silver spec requires."""


def missing_columns(df: DataFrame, spec: EntitySpec) -> list[str]:
    present = set(df.columns)
    return [c for c in spec.raw_columns if c not in present]


def conform(df: DataFrame, spec: EntitySpec) -> DataFrame:
    """Type raw rows by ``spec``; keeps ``batch_ingest_date`` if present.

    Raw input may carry the batch as ``ingestion_date`` or ``batch_ingest_date``.
    """
    missing = missing_columns(df, spec)
    if missing:
        raise MissingColumnsError(f"{spec.name}: missing columns {missing}")
    cols = []
    for raw, out, rule in spec.columns:
        c = F.col(f"`{raw}`").cast("string")
        cols.append((RULES[rule](c) if rule else c).alias(out))
    if BATCH_COL in df.columns:
        cols.append(F.col(BATCH_COL))
    elif RAW_BATCH_COL in df.columns:
        cols.append(F.col(RAW_BATCH_COL).alias(BATCH_COL))
    out = df.select(*cols)
    return out.distinct() if spec.distinct else out


def silver(raw: DataFrame, entity: str) -> DataFrame:
    """Silver rows of one entity from its raw rows (all batches present)."""
    return conform(raw, ENTITIES[entity])


def cast_rejects(raw: DataFrame, entity: str) -> DataFrame:
    """Raw values that typing turned into NULL, one row per rejected cell.

    Columns: table_name, column_name (raw name), batch_ingest_date,
    raw_value. NaN is a value, not a reject; blank text is a reject.
    """
    spec = ENTITIES[entity]
    batch = F.col(BATCH_COL) if BATCH_COL in raw.columns else F.col(RAW_BATCH_COL)
    typed = spec.typed_columns
    if not typed:
        return None
    cells = F.array(
        *[
            F.struct(
                F.lit(raw_name).alias("column_name"),
                F.col(f"`{raw_name}`").cast("string").alias("raw_value"),
                RULES[rule](F.col(f"`{raw_name}`").cast("string")).isNull().alias("failed"),
            )
            for raw_name, _, rule in typed
        ]
    )
    exploded = raw.select(batch.alias(BATCH_COL), F.inline(cells))
    return exploded.where(F.col("raw_value").isNotNull() & F.col("failed")).select(
        F.lit(spec.raw_table).alias("table_name"), "column_name", BATCH_COL, "raw_value"
    )
