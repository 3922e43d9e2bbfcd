"""Every report over one small hand-made warehouse: canceled orders, a missing location, a person with two accounts, ties. All rows are made up for the test."""

import datetime as dt
from decimal import Decimal as D

import pytest

from emporia.plans import analytics as A
from emporia.plans import quality as Q

JAN, FEB = 20240131, 20240201


@pytest.fixture(scope="module")
def tables(spark):
    day = lambda key: dt.date(key // 10000, key // 100 % 100, key % 100)
    # sk, order, item, account, product, seller, customer's and seller's location, day, price, freight, paid by, paid, review, status
    items = [
        (1, "a", 1, 1, 1, 1, 1, 2, JAN, "10.00", "1.00", "card", "31.50", "5.0", "delivered"),
        (2, "a", 2, 1, 2, 1, 1, 2, JAN, "20.00", "0.50", "card", "31.50", "5.0", "delivered"),
        (3, "b", 1, 2, 1, 2, 2, None, FEB, "10.01", "0.00", "cash", "10.01", None, "delivered"),
        (4, "c", 1, 3, 3, 1, None, 2, FEB, "7.00", "3.00", "card", "10.00", "1.0", "canceled"),
        (5, "d", 1, 4, 1, 2, 2, 1, FEB, "0.00", "0.00", None, None, "2.5", "delivered"),
        (6, "e", 1, 5, 2, 2, 2, 1, None, "99.00", "0.00", "cash", "99.00", "4.0", "Delivered"),
    ]
    schema = (
        "order_item_sk long, order_id string, order_item_id long, customer_key long, product_key long, seller_key long, customer_location_key long, seller_location_key long, "
        "order_date_key int, price string, freight_value string, payment_type string, payment_value string, review_score string, order_status string"
    )
    fact = spark.createDataFrame(items, schema)
    money = {c: fact[c].cast("decimal(18,2)") for c in ("price", "freight_value", "payment_value")}
    return {
        "fact_order": fact.withColumns({**money, "review_score": fact.review_score.cast("decimal(11,1)")}),
        "dim_time": spark.createDataFrame([(k, day(k), 2024, day(k).month, day(k).strftime("%B")) for k in (JAN, FEB)], "date_key int, full_date date, year int, month int, month_name string"),
        "dim_location": spark.createDataFrame([(1, "x", "S", 1.0, None), (2, "y", "S", 2.0, 3.0)], "location_key long, city string, state string, avg_lat double, avg_lng double"),
        # Accounts 1 and 2 belong to one person.
        "dim_customer": spark.createDataFrame([(1, "p"), (2, "p"), (3, "q"), (4, None), (5, "r")], "customer_key long, customer_unique_id string"),
        "dim_seller": spark.createDataFrame([(1, "s1"), (2, "s2")], "seller_key long, seller_id string"),
        "dim_product": spark.createDataFrame([(1, "toys"), (2, "art"), (3, None)], "product_key long, product_category_name_english string"),
    }


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_revenue_by_month_and_region(tables):
    assert list(map(tuple, A.monthly_revenue(tables).collect())) == [(2024, 1, "January", 1, 1, D("31.50"), D("15.75")), (2024, 2, "February", 2, 2, D("10.01"), D("5.01"))]
    assert list(map(tuple, A.sales_by_region(tables).collect())) == [("S", "y", 2.0, 3.0, 3, D("109.01"), 3), ("S", "x", 1.0, None, 1, D("31.50"), 1)]


def test_sellers_and_products(tables):
    assert rows(A.seller_performance(tables)) == [("s1", "y", "S", 2, D("37.00"), D("3.67"), 2), ("s2", "x", "S", 2, D("99.00"), D("3.25"), 2)]
    assert list(map(tuple, A.product_performance(tables).collect())) == [("art", 2, D("119.00"), D("4.50"), D("59.50")), ("toys", 3, D("20.01"), D("3.75"), D("6.67")), ("unknown", 1, D("7.00"), D("1.00"), D("7.00"))]
    assert rows(A.seller_monthly_revenue(tables)) == [("s1", 2024, 1, 1, 2, D("30.00"), 1), ("s1", 2024, 2, 1, 1, D("7.00"), 1), ("s2", 2024, 2, 2, 2, D("10.01"), 2)]
    assert rows(A.category_monthly_revenue(tables)) == [(2024, 1, "art", 1, 1, D("20.50")), (2024, 1, "toys", 1, 1, D("11.00")), (2024, 2, "toys", 2, 2, D("10.01"))]
    assert rows(A.monthly_payments_by_type(tables)) == [(2024, 1, "card", 1, D("31.50")), (2024, 2, "card", 1, D("10.00")), (2024, 2, "cash", 1, D("10.01")), (2024, 2, None, 1, None)]


def test_persons_and_segments(spark, tables):
    base = A.rfm_base(tables)
    assert rows(base) == [("p", dt.date(2024, 2, 1), 2, D("41.51")), ("q", dt.date(2024, 2, 1), 1, D("10.00")), (None, dt.date(2024, 2, 1), 1, D("0.00"))]
    found = {r.customer_unique_id: (r.recency_days, r.rfm_segment) for r in A.customer_rfm(base, "2024-03-01").collect()}
    assert found == {"p": (29, "111"), "q": (29, "222"), None: (29, "333")}
    assert rows(A.rfm_segment_counts(A.customer_rfm(base))) == [("111", 1, 2, D("41.51")), ("222", 1, 1, D("10.00")), ("333", 1, 1, D("0.00"))]


@pytest.mark.parametrize("n", [0, 1, 7, 1003])
def test_quintiles_are_those_of_one_sorted_list(spark, n):
    """Most persons tie in every value, so that tiles are cut inside the ties."""
    value = "IF(id % 5 = 0, id % 37, 1)"
    base = spark.range(n).selectExpr(
        "IF(id = 3, NULL, 'u' || id) AS customer_unique_id",
        f"IF(id % 11 = 0, NULL, date_sub(DATE'2024-01-01', int({value}))) AS last_order_date",
        f"{value} AS frequency",
        f"IF(id % 13 = 0, NULL, CAST({value} AS DECIMAL(38, 2))) AS monetary",
    )
    tile = lambda c: f"ntile(5) OVER (ORDER BY {c} DESC NULLS LAST, customer_unique_id ASC NULLS LAST)"
    expected = base.selectExpr("customer_unique_id", *[tile(c) for c in ("last_order_date", "frequency", "monetary")])
    assert rows(A.customer_rfm(base).select("customer_unique_id", "r_score", "f_score", "m_score")) == rows(expected)


def test_checks_count_rows(tables):
    found = {name: (n, passed) for name, n, passed in Q.all_results(lambda name: tables[name], floor=5)}
    assert found["fact_volume"] == (6, True) and found["null_order_date_key"] == (1, False) and found["null_customer_key"] == (0, True)
    assert found["orphan_customer_location"] == (0, True) and found["negative_price"] == (0, True)
