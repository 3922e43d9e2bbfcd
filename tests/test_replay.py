"""The set-wise replay equals loading batch dates one by one."""

import os

import pytest
from pyspark.sql import functions as F

from emporia.plans.layers import Layers
from emporia.plans.loading import empty_warehouse, load_batch
from emporia.plans.warehouse import fact_with_ids
from emporia.schemas import ENTITIES
from emporia.session import materialize

FIRST_DATES = 7


def _write_subset(spark, src, dst):
    """Copy the first batch dates of every raw table, adding rule breakers."""
    dates = sorted(r[0] for r in spark.read.parquet(f"{src}/shop_order.parquet").select("ingestion_date").distinct().collect())
    catalog = spark.read.parquet(f"{src}/shop_product.parquet").select("ingestion_date").distinct().collect()
    keep = set(dates[:FIRST_DATES]) | {r[0] for r in catalog if r[0] <= dates[FIRST_DATES - 1]}
    bad_item_day, bad_state_day = dates[2], dates[4]
    for spec in ENTITIES.values():
        df = spark.read.parquet(f"{src}/{spec.raw_table}.parquet")
        df = df.where(F.col("ingestion_date").isin(list(keep)))
        if spec.name == "order_item":
            # Made-up rule breaker: an item number lost in one batch.
            first = df.where(F.col("ingestion_date") == bad_item_day).limit(1)
            df = df.unionByName(first.withColumn("order_item_id", F.lit(None).cast("string")))
        if spec.name == "geolocation":
            # Made-up rule breaker: a state longer than the warehouse allows.
            row = df.limit(1).withColumns(
                {"ingestion_date": F.lit(bad_state_day), "geolocation_state": F.lit("TOO-LONG"), "geolocation_city": F.lit("A")}
            )
            df = df.unionByName(row)
        df.write.mode("overwrite").parquet(os.path.join(dst, f"{spec.raw_table}.parquet"))
    return sorted(keep), bad_item_day, bad_state_day


def _sequential(spark, layers, dates):
    state = empty_warehouse(spark)
    accepted = {}
    gold = layers.gold
    for d in dates:
        batch = {
            name: df.where(F.col("batch_ingest_date") == F.lit(d)).drop("batch_ingest_date")
            for name, df in {**gold.dims, "fact_order": gold.fact_order}.items()
        }
        result = load_batch(state, batch)
        accepted[d] = result.accepted
        state = {k: materialize(v) for k, v in result.tables.items()}
    return state, accepted


def test_replay_matches_sequential_loads(spark, sf_small, scratch):
    dates, bad_item_day, bad_state_day = _write_subset(spark, sf_small, scratch)
    layers = Layers(spark, scratch)
    wh = layers.warehouse
    acc = {r[0]: r[1] for r in wh.acceptance.collect()}
    assert acc[bad_state_day] is False
    assert acc[bad_item_day] is False

    state, seq_acc = _sequential(spark, layers, dates)
    assert seq_acc == acc

    for table in ["dim_location", "dim_customer", "dim_seller", "dim_product", "dim_time"]:
        cols = [c for c in state[table].columns if c != "created_at"]
        got = wh.tables[table].select(*cols)
        exp = state[table].select(*cols)
        assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0, table

    fact_cols = [c for c in state["fact_order"].columns if c != "created_at"]
    got = wh.tables["fact_order"].select(*fact_cols)
    exp = state["fact_order"].select(*fact_cols)
    assert got.count() == exp.count()
    assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0
    assert fact_with_ids(wh).count() == got.count()


def same(a, b, table):
    cols = [c for c in a.columns if c != "created_at"]
    a, b = a.select(*cols), b.select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, table


def test_daily_load_agrees_with_the_replay(spark, sf_small, scratch):
    from emporia.plans.stages import load_date, warehouse_tables

    dates, _, _ = _write_subset(spark, sf_small, scratch)
    layers = Layers(spark, scratch)
    full = warehouse_tables(layers.warehouse)
    for table, df in load_date(layers, dates[-1]).tables.items():
        same(df, full[table], table)


def _copy_orders(spark, raw, until, day, bought, copy_bought, price=None):
    """Keep the orders sent up to ``until``, with another purchase time, and send copies of them on ``day``."""
    for table, column, first, second in (("shop_order", "order_purchase_timestamp", bought, copy_bought), ("shop_order_item", "price", None, price)):
        rows = spark.read.parquet(f"{raw}/{table}.parquet").where(F.col("ingestion_date") <= until)
        own = rows.withColumn(column, F.coalesce(F.lit(first), column))
        if table == "shop_order_item":
            rows = rows.where("order_item_id IS NOT NULL")  # the made-up rule breaker would get the copies' day rejected
        copies = rows.withColumns({column: F.coalesce(F.lit(second), column), "order_id": F.concat("order_id", F.lit("x")), "ingestion_date": F.lit(day)})
        materialize(own.unionByName(copies)).write.mode("overwrite").parquet(f"{raw}/{table}.parquet")


def test_stopped_replay_goes_on_from_the_last_published_date(spark, sf_small, scratch, monkeypatch):
    """Merges rewrite only the months that they touch; named tables and views follow each version."""
    from emporia.plans import published as P
    from emporia.plans import stages as S

    raw, root = os.path.join(scratch, "raw"), os.path.join(scratch, "warehouse")
    dates, _, _ = _write_subset(spark, sf_small, raw)
    # Orders of the first six dates get an earlier month. On the last date, copies of them under new ids are bought.
    _copy_orders(spark, raw, dates[5], dates[-1], "2022-11-05 10:00:00", "2023-01-15 10:00:00")
    write, done = S.publish, []

    def stops_after_two(*args):
        if len(done) == 2:
            raise KeyboardInterrupt
        done.append(write(*args))
        return done[-1]

    monkeypatch.setattr(S, "publish", stops_after_two)
    with pytest.raises(KeyboardInterrupt):
        S.replay(spark, raw, root, every=3)
    assert [v.through for v in P.versions(spark, root)] == [dates[2], dates[5]]
    spark.sql("CREATE DATABASE IF NOT EXISTS replayed")
    S.refresh_views(spark, done[1], "replayed")
    spark.sql("CREATE OR REPLACE VIEW replayed.latest_day AS SELECT max(order_date_key) AS day, count(*) AS n FROM replayed.fact_order")
    before = spark.table("replayed.latest_day").first()

    monkeypatch.setattr(S, "publish", write)
    last = S.replay(spark, raw, root, every=3)
    assert last.through == dates[-1]
    assert (done[1].months, last.months) == ([202211], [202211, 202301]) and last.path(P.FACT, 202211) == done[1].path(P.FACT, 202211)
    assert S.replay(spark, raw, root).number == last.number
    full = Layers(spark, raw).warehouse
    for table, df in S.warehouse_tables(full).items():
        same(df, S.warehouse_tables(P.load(spark, last))[table], table)

    P.show(spark, last, "replayed")
    after = spark.table("replayed.latest_day").first()
    assert after.n == full.tables["fact_order"].count() > before.n
    assert spark.table("replayed.monthly_revenue").agg(F.sum("total_orders")).first()[0] == full.tables["fact_order"].where("order_status = 'delivered'").select("order_id").distinct().count()
    # More rows for a day that is loaded already: nothing of the old warehouse is used.
    spark.read.parquet(f"{raw}/shop_geolocation.parquet").where(F.col("ingestion_date") == dates[0]).limit(1).write.mode("append").parquet(f"{raw}/shop_geolocation.parquet")
    assert S.replay(spark, raw, root).number > last.number


def test_merging_onto_prior_warehouse_equals_full_replay(spark, sf_small, scratch):
    from emporia.plans.stages import gold_before
    from emporia.plans.warehouse import GoldBatches, build_warehouse

    dates, bad_item_day, bad_state_day = _write_subset(spark, sf_small, scratch)
    layers = Layers(spark, scratch)
    gold = layers.gold
    full = layers.warehouse
    split = sorted({bad_item_day, bad_state_day})[1]
    older = build_warehouse(gold_before(gold, split))
    keep = F.col("batch_ingest_date") >= F.lit(split)
    newer = GoldBatches(
        dims={k: v.where(keep) for k, v in gold.dims.items()},
        fact_order=gold.fact_order.where(keep),
        batches=gold.batches.where(keep),
    )
    merged = build_warehouse(newer, prior=older)
    assert {r[0]: r[1] for r in merged.acceptance.collect()} == {r[0]: r[1] for r in full.acceptance.collect()}
    for table in ["dim_location", "dim_customer", "dim_seller", "dim_product", "dim_time", "fact_order"]:
        cols = [c for c in full.tables[table].columns if c != "created_at"]
        a, b = full.tables[table].select(*cols), merged.tables[table].select(*cols)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, table
    for table, k in full.keys.items():
        a, b = k.select("_id", "_first", *[c for c in k.columns if c.endswith("_key")]), merged.keys[table].select(*k.columns).select("_id", "_first", *[c for c in k.columns if c.endswith("_key")])
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, table


def test_daily_runs_build_on_the_published_warehouse(spark, sf_small, scratch):
    """A skipped day is merged first, and a day that is run again with corrected rows reaches the newest version."""
    from emporia.plans.published import latest, load
    from emporia.plans.stages import daily_run, warehouse_tables

    raw, root = os.path.join(scratch, "raw"), os.path.join(scratch, "run")
    dates, _, _ = _write_subset(spark, sf_small, raw)
    for date in (dates[-4], dates[-1]):
        assert daily_run(spark, raw, root, date, floor=0).first().published
    # Orders that were forgotten on the earlier day come late, after the later one was published.
    _copy_orders(spark, raw, dates[-1], dates[-4], None, None, price="7.77")
    first = daily_run(spark, raw, root, dates[-4], floor=0).collect()
    assert [tuple(r) for r in daily_run(spark, raw, root, dates[-4], floor=0).collect()] == [tuple(r) for r in first]
    full, newest = warehouse_tables(Layers(spark, raw).warehouse), latest(spark, os.path.join(root, "warehouse"))
    assert newest.through == dates[-1] and full["fact_order"].where("price = 7.77").count() > 0
    for table, df in warehouse_tables(load(spark, newest)).items():
        same(df, full[table], table)
        same(spark.table(table), full[table], table)
