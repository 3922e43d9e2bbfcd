"""Exact money arithmetic and float clean-up."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_money(c: Column, places: int = 2) -> Column:
    """Round an exact decimal half away from zero (decimal HALF_UP)."""
    return F.round(c, places).cast(f"decimal(38,{places})")


def exact_mean(total: Column, n: Column, in_scale: int, out_scale: int) -> Column:
    """Mean ``total / n`` rounded half away from zero to ``out_scale`` places.

    ``total`` is an exact sum with ``in_scale`` decimal places. The division
    is done once on whole units of the last kept place, so no intermediate
    rounding (Spark's decimal avg keeps 6 places first) can shift the result.
    NULL when ``n`` is 0 or the total is NULL.
    """
    if out_scale < in_scale:
        raise ValueError("out_scale must not be below in_scale")
    # Whole units of 10^-out_scale; exact because out_scale >= in_scale.
    units = (F.abs(total) * F.lit(10**out_scale)).cast("decimal(38,0)")
    n_dec = n.cast("decimal(38,0)")
    q = (units * 2 + n_dec).cast("decimal(38,0)")
    whole = F.floor(q / (n_dec * 2)).cast("decimal(38,0)")
    # The floor of a scaled quotient can be off by one after decimal rounding;
    # correct it with exact integer products.
    whole = (
        F.when(whole * n_dec * 2 > q, whole - 1)
        .when((whole + 1) * n_dec * 2 <= q, whole + 1)
        .otherwise(whole)
    )
    signed = F.when(total < 0, -whole).otherwise(whole)
    value = (signed / F.lit(10 ** out_scale)).cast(f"decimal(38,{out_scale})")
    return F.when(n > 0, value)


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; every other value, infinities included, is kept."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)
