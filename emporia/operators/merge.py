"""Upsert (type-1 merge) of a batch into a table, as a full outer join.

Parquet tables have no MERGE, so a merge is a full outer join on the
natural key. Each column is chosen by a "source row present" flag rather
than ``coalesce``, so an incoming NULL overwrites. New rows get surrogate
keys after the largest existing one, in natural-key order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.operators.ranking import global_rank


def _key_match(t: DataFrame, s: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = t[k].eqNullSafe(s[k])
        cond = c if cond is None else cond & c
    return cond


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str] | None = None,
    key_col: str | None = None,
    loaded_at: Column | None = None,
) -> DataFrame:
    """Merge ``source`` into ``target`` on ``keys``.

    ``update_cols`` (default: every non-key source column) take the source
    value on a match, NULL included; other columns keep the target value.
    Rows only in ``source`` are inserted; rows only in ``target`` are kept.
    ``key_col`` is the surrogate key; ``created_at`` is kept for existing
    rows and set to ``loaded_at`` for new ones. ``source`` must be unique on
    ``keys``. Output columns follow ``target``.
    """
    loaded_at = loaded_at if loaded_at is not None else F.current_timestamp()
    value_cols = [c for c in target.columns if c not in keys and c not in (key_col, "created_at")]
    update_cols = list(update_cols) if update_cols is not None else [c for c in value_cols if c in source.columns]
    t = target.withColumn("_t", F.lit(True)).alias("t")
    s = source.select(*keys, *[c for c in value_cols if c in source.columns]).withColumn("_s", F.lit(True)).alias("s")
    joined = t.join(s, _key_match(t, s, keys), "full_outer")
    in_t, in_s = F.col("t._t").isNotNull(), F.col("s._s").isNotNull()
    cols = [F.when(in_t, F.col(f"t.{k}")).otherwise(F.col(f"s.{k}")).alias(k) for k in keys]
    for c in value_cols:
        if c in update_cols:
            cols.append(F.when(in_s, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        elif c in source.columns:
            cols.append(F.when(in_t, F.col(f"t.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
        else:
            cols.append(F.col(f"t.{c}").alias(c))
    extra = []
    if key_col:
        extra.append(F.col(f"t.{key_col}").alias(key_col))
    if "created_at" in target.columns:
        extra.append(F.when(in_t, F.col("t.created_at")).otherwise(loaded_at).alias("created_at"))
    merged = joined.select(*cols, *extra, in_t.alias("_existing"))
    if key_col:
        existing = merged.where("_existing")
        new = merged.where(~F.col("_existing")).drop(key_col)
        top = target.agg(F.max(key_col)).collect()[0][0] or 0
        new = global_rank(new, list(keys), rank_col="_r").withColumn(key_col, F.col("_r") + F.lit(top)).drop("_r")
        merged = existing.unionByName(new)
    return merged.drop("_existing").select(*target.columns)
