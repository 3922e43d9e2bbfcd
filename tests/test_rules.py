"""Text rules, exact means and calendar attributes on hand-made values."""

import datetime as dt
import decimal
import math

from pyspark.sql import functions as F

from emporia.functions.calendar import calendar_columns
from emporia.functions.numeric import exact_mean, nan_to_null
from emporia.functions.parse import to_integer, to_money, to_number, to_time


def _one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_integer_rule(spark):
    got = _one_col(spark, ["x", "4.5", "4.0", " 3", "10 ", "-2", "+7", "", None, "4.", "1e3", "99999999999"], to_integer)
    assert got == [None, 4, 4, 3, 10, -2, 7, None, None, None, None, None]


def test_money_rule(spark):
    got = _one_col(spark, ["129.90", "-5", "NaN", "n/a", "129,90", "1.299.00", "free", "", "1.234", " 1.00", "0.5"], to_money)
    d = decimal.Decimal
    assert got == [d("129.90"), d("-5.00"), None, None, None, None, None, None, None, None, d("0.50")]


def test_number_rule(spark):
    got = _one_col(spark, ["250.5", "NaN", "0", "-1", "", "1,5", "2e3", ".5"], to_number)
    assert got[0] == 250.5 and math.isnan(got[1]) and got[2:5] == [0.0, -1.0, None]
    assert got[5:] == [None, 2000.0, 0.5]


def test_time_rule(spark):
    got = _one_col(
        spark,
        ["2024-02-29 10:00:00", "2024-02-30 10:00:00", "2023-07-04T11:22:33", "2023-07-04T11:22:33Z", "13/05/2024 08:12", "n/a"],
        to_time,
    )
    assert got == [dt.datetime(2024, 2, 29, 10), None, dt.datetime(2023, 7, 4, 11, 22, 33), None, None, None]


def test_exact_mean_rounds_once(spark):
    df = spark.createDataFrame(
        [(decimal.Decimal("0.02"), 4), (decimal.Decimal("0.03"), 6), (decimal.Decimal("-0.05"), 10), (decimal.Decimal("1.00"), 0)],
        "s decimal(18,2), n long",
    )
    got = [r[0] for r in df.select(exact_mean(F.col("s"), F.col("n"), 2, 2)).collect()]
    # 0.005 rounds up; -0.005 rounds away from zero; n = 0 gives NULL.
    assert got == [decimal.Decimal("0.01"), decimal.Decimal("0.01"), decimal.Decimal("-0.01"), None]
    scores = spark.createDataFrame([(17, 4)], "s long, n long")
    assert scores.select(exact_mean(F.col("s"), F.col("n"), 0, 1)).collect()[0][0] == decimal.Decimal("4.3")


def test_nan_to_null_keeps_infinity(spark):
    got = _one_col(spark, [float("nan"), float("inf"), 0.0, None], nan_to_null, "double")
    assert got[0] is None and got[1] == float("inf") and got[2] == 0.0 and got[3] is None


def test_calendar_of_new_year_2017(spark):
    df = spark.createDataFrame([(dt.date(2017, 1, 1),)], "full_date date")
    row = df.select(*calendar_columns()).collect()[0].asDict()
    assert row["date_key"] == 20170101
    assert row["week_of_year"] == 52 and row["year"] == 2017
    assert row["day_of_week"] == 1 and row["day_name"] == "Sunday" and row["is_weekend"] is True
    assert row["month_name"] == "January" and row["quarter"] == 1
