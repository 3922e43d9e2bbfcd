"""One-row-per-key selection as skew-safe aggregations.

Picking "the first row by some order" per key is written as ``min`` over a
struct whose leading fields encode the order. It runs as a partial
(map-side) plus final aggregation, so a key that holds a large share of the
rows is combined before the shuffle instead of landing whole in one task, as
a ``row_number`` window would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order_fields(order: Sequence[str | Column], prefix: str) -> list[Column]:
    """Struct fields that compare like ``ORDER BY order ASC NULLS LAST``."""
    fields = []
    for i, c in enumerate(order):
        col = F.col(c) if isinstance(c, str) else c
        fields.append(col.isNull().alias(f"{prefix}n{i}"))
        fields.append(col.alias(f"{prefix}v{i}"))
    return fields


def first_row(columns: Sequence[str], order: Sequence[str | Column]) -> Column:
    """Aggregate: a struct of ``columns`` from the row that sorts first by ``order``.

    Ascending, NULLs last; ties are broken by the columns. Those that are in
    ``order`` are carried only once, as rows are sorted and shuffled with it.
    """
    place = {c: f"_ov{i}" for i, c in enumerate(order) if isinstance(c, str)}
    rest = {c: f"_r{i}" for i, c in enumerate(columns) if c not in place}
    picked = F.min(F.struct(*_order_fields(order, "_o"), *[F.col(f"`{c}`").alias(name) for c, name in rest.items()]))
    return F.struct(*[picked[(place | rest)[c]].alias(c) for c in columns])


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per ``keys``: the row that sorts first by ``order``.

    Ascending, NULLs last. Rows tied on ``order`` are broken by the remaining
    columns, so the result never depends on input order. NULL keys form one
    group, as in ``GROUP BY``.
    """
    rest = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(first_row(rest, order).alias("_pick"))
    return picked.select(*keys, *[F.col(f"_pick.`{c}`").alias(c) for c in rest]).select(*df.columns)


def first_by(value: Column, order: Sequence[str | Column], name: str) -> Column:
    """Aggregate: ``value`` of the row that sorts first by ``order`` (NULLs last)."""
    return F.min(F.struct(*_order_fields(order, "_o"), value.alias("_v")))["_v"].alias(name)
