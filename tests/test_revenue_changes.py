"""Monthly revenue after each batch date against the warehouse of exactly these dates. All rows here are made up for the test."""

import datetime as dt
import random
from decimal import Decimal

from emporia.plans.analytics import monthly_revenue
from emporia.plans.warehouse import Warehouse
from emporia.streaming.revenue import monthly_revenue_after, revenue_changes

DAYS = [dt.date(2024, 3, d) for d in range(1, 10)]
LOADED = "order_id string, order_item_id long, batch_ingest_date date, order_date_key int, customer_key long, price decimal(18,2), freight_value decimal(18,2), order_status string"
FACT = LOADED.replace("batch_ingest_date date, ", "") + ", order_month int"


def fact_after(rows, day):
    """Item by item: date and account of its first load, the rest of its latest one up to ``day``."""
    items = {}
    for r in sorted((r for r in rows if r[2] <= day), key=lambda r: r[2]):
        first = items.get(r[:2], r[:2] + r[3:])
        items[r[:2]] = first[:4] + r[5:] + (first[2] // 100,)
    return list(items.values())


def test_figures_are_right_after_every_date(spark):
    rng = random.Random(8)
    rows = {}
    for day in DAYS:
        for _ in range(40):
            order, item = f"o{rng.randrange(25)}", rng.randrange(3)
            month = rng.choice([20240105, 20240206]) if rng.random() < 0.1 else (20240105, 20240206)[int(order[1:]) % 2]
            price = None if rng.random() < 0.05 else Decimal(rng.randrange(1000)) / 100
            rows[order, item, day] = (order, item, day, month, int(order[1:]) // 2, price, Decimal("1.5"), rng.choice(["delivered", "delivered", "canceled", "shipped", None]))
    rows = list(rows.values())
    calendar = spark.createDataFrame([(20240105, 2024, 1, "January"), (20240206, 2024, 2, "February")], "date_key int, year int, month int, month_name string")
    wh = lambda loaded, changes=None: Warehouse({"dim_time": calendar}, None, loaded=spark.createDataFrame(loaded, LOADED), changes=changes)

    half = DAYS[4]
    prior = Warehouse({"dim_time": calendar, "fact_order": spark.createDataFrame(fact_after(rows, half), FACT)}, None)
    first = revenue_changes(wh([r for r in rows if r[2] <= half]))
    second = revenue_changes(wh([r for r in rows if r[2] > half], prior.tables["fact_order"]), prior)
    changes = first.unionByName(second).cache()
    for day in DAYS:
        expected = monthly_revenue({"fact_order": spark.createDataFrame(fact_after(rows, day), FACT), "dim_time": calendar}).collect()
        assert monthly_revenue_after(changes, day).collect() == expected, day
