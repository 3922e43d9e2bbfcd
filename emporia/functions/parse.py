"""Lenient text-to-type rules for raw extract values.

Raw values arrive as text. Each rule accepts one exact shape and turns every
other value into NULL instead of failing the job, so that ANSI mode and dirty
batches never stop a load. All rules are JVM-side Column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer rule: optional spaces, optional sign, digits, optionally a point and
# digits, optional spaces. The integer part is kept ('4.5' -> 4, ' 3' -> 3).
INTEGER_PATTERN = r"^\s*([+-]?\d+)(\.\d+)?\s*\z"

# Money rule: optional sign, digits, optionally a point and one or two digits.
MONEY_PATTERN = r"^[+-]?\d+(\.\d{1,2})?\z"

# Number rule: a decimal number with an optional point part and exponent.
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"

# Time rule: yyyy-MM-dd HH:mm:ss, with T allowed in place of the space.
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}\z"

MONEY_TYPE = "decimal(18,2)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_integer(c: str | Column, dtype: str = "int") -> Column:
    """Integer rule; values out of range of ``dtype`` become NULL."""
    c = _col(c)
    return F.when(
        c.rlike(INTEGER_PATTERN),
        F.regexp_extract(c, INTEGER_PATTERN, 1).try_cast(dtype),
    )


def to_money(c: str | Column) -> Column:
    """Money rule to decimal(18,2); negative amounts are kept."""
    c = _col(c)
    return F.when(c.rlike(MONEY_PATTERN), c.try_cast(MONEY_TYPE))


def to_number(c: str | Column, dtype: str = "double") -> Column:
    """Number rule to double (or float); the text 'NaN' gives NaN."""
    c = _col(c)
    return (
        F.when(c == F.lit("NaN"), F.lit(float("nan")).cast(dtype))
        .when(c.rlike(NUMBER_PATTERN), c.try_cast(dtype))
    )


def to_time(c: str | Column) -> Column:
    """Time rule to timestamp_ntz; impossible dates and other shapes are NULL."""
    c = _col(c)
    return F.when(
        c.rlike(TIME_PATTERN),
        F.regexp_replace(c, "T", " ").try_cast("timestamp_ntz"),
    )


RULES = {
    "integer": to_integer,
    "money": to_money,
    "number": to_number,
    "float": lambda c: to_number(c, "float"),
    "time": to_time,
}
