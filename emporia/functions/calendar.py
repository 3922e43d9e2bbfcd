"""Calendar attributes of the sparse date dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(c: str | Column) -> Column:
    """yyyyMMdd integer of a timestamp's or date's calendar date; NULL stays NULL."""
    c = F.col(c) if isinstance(c, str) else c
    d = F.to_date(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def calendar_columns(full_date: str = "full_date") -> list[Column]:
    """The dimension's attributes of a date column, in table order.

    week_of_year is the ISO week while year stays the calendar year, and
    day_of_week runs from Sunday = 1 to Saturday = 7.
    """
    d = F.col(full_date)
    return [
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.weekofyear(d).alias("week_of_year"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofweek(d).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    ]
