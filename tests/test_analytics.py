"""Revenue reports over small hand-made warehouse tables."""

import datetime as dt

from emporia.plans.analytics import monthly_revenue, monthly_revenue_approx


def warehouse(spark, months, orders):
    """Each month has ``orders`` delivered orders of two items by half as many accounts, and a canceled one."""
    times = [(m, dt.date(2024, m, 1), 2024, m, dt.date(2024, m, 1).strftime("%B")) for m in range(1, months + 1)]
    items = spark.range(months * orders * 2).selectExpr(
        f"int(id % {months}) + 1 AS order_date_key",
        f"string(id div {2 * months}) || '-' || (id % {months}) AS order_id",
        f"int((id div {2 * months}) % {orders // 2}) AS customer_key",
        "CAST(10 AS DECIMAL(10,2)) AS price",
        "CAST(2.5 AS DECIMAL(10,2)) AS freight_value",
        "CAST(12.5 AS DECIMAL(10,2)) AS payment_value",
        "'delivered' AS order_status",
    )
    canceled = items.limit(1).selectExpr("order_date_key", "'gone' AS order_id", "customer_key", "price", "freight_value", "payment_value", "'canceled' AS order_status")
    return {"fact_order": items.unionByName(canceled), "dim_time": spark.createDataFrame(times, "date_key int, full_date date, year int, month int, month_name string")}


def test_estimates_stay_close_to_the_exact_counts(spark):
    tables = warehouse(spark, 3, 40_000)
    exact = {r.month: r for r in monthly_revenue(tables).collect()}
    close = {r.month: r for r in monthly_revenue_approx(tables).collect()}
    assert set(exact) == set(close) == {1, 2, 3}
    for month, row in close.items():
        assert abs(row.approx_orders / 40_000 - 1) < 0.02 and abs(row.approx_customers / 20_000 - 1) < 0.02
        assert row.gross_revenue == exact[month].gross_revenue
