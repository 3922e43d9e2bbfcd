"""Global ranks without a single-partition window.

``Window.orderBy`` without ``partitionBy`` moves every row into one task. A
global rank is instead built from a range-partitioned, sorted copy that is
checkpointed (so its partition boundaries cannot move between jobs); each
row's rank is its partition's offset plus its position inside the partition.
Only per-partition counts, one row per partition, are combined centrally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporia.session import materialize

_LOW_BITS = (1 << 33) - 1


def sort_columns(order: Sequence[str | Column], descending: Sequence[str] = ()) -> list[Column]:
    """Sort expressions with NULLs last; names in ``descending`` sort descending."""
    cols = []
    for c in order:
        if isinstance(c, Column):
            cols.append(c)
        elif c in descending:
            cols.append(F.col(c).desc_nulls_last())
        else:
            cols.append(F.col(c).asc_nulls_last())
    return cols


def global_rank(
    df: DataFrame,
    order: Sequence[str | Column],
    rank_col: str = "rank",
    descending: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``rank_col``: the 1-based ``row_number`` over ``order``.

    ``order`` must be a strict total order (end it with a unique key) for the
    ranks to be reproducible. Equals ``row_number() OVER (ORDER BY order)``.
    """
    spark = df.sparkSession
    cols = sort_columns(order, descending)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    pinned = materialize(df.repartitionByRange(n, *cols).sortWithinPartitions(*cols))
    tagged = pinned.withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.withColumns(
        {"_pid": F.shiftright(F.col("_mid"), 33), "_pos": F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))}
    )
    counts = tagged.groupBy("_pid").agg(F.count("*").alias("_n"))
    # One row per partition: bounded by the partition count, not the data.
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    ranked = tagged.join(F.broadcast(offsets), "_pid")
    return ranked.withColumn(rank_col, F.col("_off") + F.col("_pos") + 1).drop("_mid", "_pid", "_pos", "_off")
