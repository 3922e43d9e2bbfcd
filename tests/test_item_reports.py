"""Affinity, history, unloaded items and review risk against plain Python. All rows here are made up for the test."""

import datetime as dt
import itertools
import math
import random

from pyspark.sql import functions as F

from emporia.plans.affinity import product_affinity
from emporia.plans.history import dimension_history
from emporia.plans.layers import Layers
from emporia.plans.review_risk import low_review_risk
from emporia.plans.unloaded import unloaded_items
from emporia.plans.warehouse import GoldBatches, Warehouse

DAYS = [dt.date(2024, 1, d) for d in range(1, 9)]


def test_affinity_counts_every_pair(spark):
    rng = random.Random(4)
    orders = {f"o{i}": [f"p{min(rng.randrange(30), rng.randrange(30))}" for _ in range(rng.choice([1, 2, 5, 40]))] for i in range(80)}
    fact = [(order, int(p[1:])) for order, products in orders.items() for p in products]
    tables = {"fact_order": spark.createDataFrame(fact, "order_id string, product_key long"), "dim_product": spark.range(40).selectExpr("id AS product_key", "'p' || id AS product_id")}
    held = {order: set(products) for order, products in orders.items()}
    count = lambda *products: sum(set(products) <= own for own in held.values())
    expected = {}
    for a, b in itertools.combinations(sorted({p for own in held.values() for p in own}), 2):
        if both := count(a, b):
            expected[a, b] = (both, count(a), count(b), both * len(held) / (count(a) * count(b)))
    for most in (1000, 3):
        found = {(r.product_a, r.product_b): tuple(r)[2:] for r in product_affinity(tables, most).collect()}
        assert found.keys() == expected.keys()
        assert all(found[k][:3] == v[:3] and math.isclose(found[k][3], v[3]) for k, v in expected.items())


def test_history_has_no_gaps_and_ends_with_the_present(spark):
    rng = random.Random(6)
    nan = float("nan")
    rows = [(z, rng.choice(["a", "b", None]), "s", rng.choice([1.0, nan, None]), 2.0, d) for z in "xyz" for d in DAYS if rng.random() < 0.8]
    schema = "zip_code_prefix string, city string, state string, avg_lat double, avg_lng double, batch_ingest_date date"
    rejected = DAYS[3]
    acceptance = spark.createDataFrame([(d, d != rejected) for d in DAYS], "batch_ingest_date date, accepted boolean")
    products = spark.sql("SELECT '' AS product_id, CAST(NULL AS STRING) AS product_category_name, CAST(NULL AS STRING) AS product_category_name_english, 0D AS product_weight_g, 0D AS product_length_cm, 0D AS product_height_cm, 0D AS product_width_cm, DATE'2024-01-01' AS batch_ingest_date").limit(0)
    found = dimension_history(GoldBatches({"dim_location": spark.createDataFrame(rows, schema), "dim_product": products}, None, None), acceptance).collect()
    expected = []
    for z in "xyz":
        own = [r for r in rows if r[0] == z and r[5] != rejected]
        for i, column in enumerate(["city", "state", "avg_lat", "avg_lng"], 1):
            values = [(None if r[i] != r[i] else r[i], r[5]) for r in own]
            starts = [(v, d) for k, (v, d) in enumerate(values) if k == 0 or v != values[k - 1][0]]
            for k, (v, d) in enumerate(starts):
                text, number = (v, None) if i < 3 else (None, v)
                expected.append(("dim_location", z, column, text, number, d, starts[k + 1][1] if k + 1 < len(starts) else None))
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))


def test_risk_leaves_out_the_own_review_and_fits(spark):
    rng = random.Random(1)
    due = dt.datetime(2024, 5, 10)
    orders, reviews = [], []
    for i in range(1500):
        late = rng.choice([-5, -1, 2, 8, None])
        reached = None if late is None else due + dt.timedelta(days=late, hours=1)
        orders.append((f"o{i}", rng.choice(["delivered"] * 5 + ["shipped"]), reached, due))
        low = rng.random() < {None: 0.3, -5: 0.1, -1: 0.1, 2: 0.4, 8: 0.8}[late]
        if i % 3:
            reviews.append((f"o{i}", 1.5 if low else 4.0, DAYS[1]))
            reviews.append((f"o{i}", 5.0, DAYS[0]))
            reviews.append((f"o{i}", None, DAYS[2]))
    status = spark.createDataFrame(orders, "order_id string, order_status string, order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz")
    items = spark.createDataFrame([("o1", "1"), ("o1", "2"), (None, "1")], "order_id string, order_item_id string")
    scores = spark.createDataFrame(reviews, "order_id string, review_score double, batch_ingest_date date")
    found = {r.order_id: r for r in low_review_risk(status, items, scores).collect()}
    assert len(found) == status.where("order_status = 'delivered'").count()
    rated = [r for r in found.values() if r.low_review is not None]
    groups = {r.order_id: "unknown" if r.order_delivered_customer_date is None else r.order_delivered_customer_date > due for r in status.collect()}
    share = {g: sum(r.low_review for r in own) / len(own) for g in set(groups.values()) if (own := [r for r in rated if groups[r.order_id] == g])}
    loss = lambda p, low: -math.log(p if low else 1 - p)
    allowed = 0.01 + 10 / len(rated)
    mean = lambda values: sum(values) / len(rated)
    assert mean(loss(r.risk, r.low_review) for r in rated) <= mean(loss(share[groups[r.order_id]], r.low_review) for r in rated) + allowed
    assert abs(mean(r.risk for r in rated) - mean(r.low_review for r in rated)) <= allowed
    assert all(0 <= r.risk <= 1 for r in found.values())
    # Turning one order's review around changes the others' risk, but not its own.
    turned = scores.withColumn("review_score", F.when((F.col("order_id") == rated[0].order_id) & (F.col("batch_ingest_date") == DAYS[1]), 5.5 - F.col("review_score")).otherwise(F.col("review_score")))
    again = {r.order_id: r for r in low_review_risk(status, items, turned).collect()}
    assert again[rated[0].order_id].low_review != rated[0].low_review and math.isclose(again[rated[0].order_id].risk, rated[0].risk)
    assert {r.risk for r in low_review_risk(status, items, scores.limit(0)).collect()} == {None}


def test_unloaded_and_loaded_items_are_all_items(spark, sf_small):
    """On the small extracts: nothing is missing or listed twice, and each reason holds by its own definition."""
    layers = Layers.of(spark, sf_small)
    items, orders, wh = layers.silver("order_item"), layers.silver("order"), layers.warehouse
    found = unloaded_items(orders, items, layers.gold, wh).cache()
    sent = items.selectExpr("order_id", "try_cast(regexp_extract(order_item_id, '^ *([+-]?[0-9]+)(\\\\.[0-9]+)? *$', 1) AS bigint) AS order_item_id").distinct()
    listed = found.select("order_id", "order_item_id")
    loaded = wh.tables["fact_order"].select("order_id", "order_item_id")
    assert listed.unionByName(loaded).exceptAll(sent).count() == 0 == sent.exceptAll(listed.unionByName(loaded)).count()
    no_order = items.join(orders, ["order_id", "batch_ingest_date"], "left_anti").select("order_id").distinct()
    assert found.where("reason = 'no_order'").join(no_order, found.order_id.eqNullSafe(no_order.order_id), "left_anti").count() == 0
    bad = items.where("price IS NULL OR freight_value IS NULL OR price < 0 OR freight_value < 0").select("order_id")
    assert found.where("reason = 'bad_amount'").join(bad, "order_id", "left_anti").count() == 0


def test_unloaded_reasons(spark):
    """One item per step, each sent in two batches of which the second gets further."""
    d1, d2, d3 = DAYS[:3]
    order = [("missing", None, d2), ("amount", "c1", d2), ("unknown", "new", d2), ("rejected", "c1", d2), ("rejected", "c1", d3), ("fine", "c1", d2)]
    orders = spark.createDataFrame(order, "order_id string, customer_id string, batch_ingest_date date")
    rows = [("none", "1", "p1", 1, d1), ("none", "1", "p1", 1, d2), ("missing", "x", "p1", 1, d1), ("missing", "y", "p1", 1, d2), ("amount", "1", "p1", 1, d1), ("amount", "1.0", "p1", -1, d2), ("unknown", "1", "p1", 1, d2), ("rejected", "1", "p1", None, d2), ("rejected", "1", "p1", 2, d3), ("fine", "1", "p1", 2, d2)]
    items = spark.createDataFrame([(o, i, p, "s1", v, 0, d) for o, i, p, v, d in rows], "order_id string, order_item_id string, product_id string, seller_id string, price int, freight_value int, batch_ingest_date date")
    keys = lambda name, value: spark.createDataFrame([(value, d1)], "_id string, _first date")
    dims = {t: spark.createDataFrame([(v, d1)], f"{k} string, batch_ingest_date date") for t, k, v in [("dim_customer", "customer_id", "c1"), ("dim_product", "product_id", "p1"), ("dim_seller", "seller_id", "s1")]}
    wh = Warehouse({"fact_order": spark.createDataFrame([("fine", 1)], "order_id string, order_item_id long")}, None, {t: keys(t, v) for t, v in [("dim_customer", "c1"), ("dim_product", "p1"), ("dim_seller", "s1")]})
    found = sorted(map(tuple, unloaded_items(orders, items, GoldBatches(dims, None, None), wh).collect()), key=repr)
    assert found == [
        ("amount", 1, "bad_amount", 2, d1, d2),
        ("missing", None, "missing_id", 2, d1, d2),
        ("none", 1, "no_order", 2, d1, d2),
        ("rejected", 1, "rejected_batch", 2, d2, d3),
        ("unknown", 1, "unknown_reference", 1, d2, d2),
    ]
