"""Quality gates and layer storage on small hand-made tables."""

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from emporia.plans import quality as Q
from emporia.sources.layers import read_layer, read_partition, write_batches, write_partition


def _tables(spark, fact_rows):
    fact = spark.range(fact_rows).select(
        F.col("id").alias("order_item_sk"),
        F.lit(1).cast("bigint").alias("customer_key"),
        F.lit(1).cast("bigint").alias("product_key"),
        F.lit(1).cast("bigint").alias("seller_key"),
        F.lit(None).cast("bigint").alias("customer_location_key"),
        F.lit(7).cast("bigint").alias("seller_location_key"),
        F.lit(20240101).alias("order_date_key"),
        F.lit(-1).cast("decimal(18,2)").alias("price"),
        F.lit(0).cast("decimal(18,2)").alias("freight_value"),
        F.lit(6).cast("decimal(11,1)").alias("review_score"),
    )
    one = spark.createDataFrame([(1,)], "location_key bigint")
    time = spark.createDataFrame([(20240101,)], "date_key int")
    tables = {"fact_order": fact, "dim_location": one, "dim_time": time, "dim_customer": one, "dim_seller": one, "dim_product": one}
    return lambda name: tables[name]


def test_volume_floor_is_strict(spark):
    rows = {r[0]: r for r in Q.row_count_results(_tables(spark, 5), floor=5)}
    assert rows["fact_volume"][1:] == (5, False)
    assert rows["fact_rows"][1:] == (5, True)


def test_failing_checks_and_missing_table(spark):
    table = _tables(spark, 3)

    def broken(name):
        if name == "dim_time":
            raise AnalysisException("made up: table missing")
        return table(name)

    rows = {r[0]: r for r in Q.all_results(broken, floor=1)}
    assert len(rows) == 17
    assert rows["dim_time_rows"][1:] == (None, False)
    assert rows["orphan_order_date"][1:] == (None, False)
    assert rows["orphan_seller_location"][1:] == (3, False)
    assert rows["orphan_customer_location"][1:] == (0, True)
    assert rows["negative_price"][1:] == (3, False)
    assert rows["negative_freight"][1:] == (0, True)
    assert rows["review_score_range"][1:] == (3, False)
    with pytest.raises(Q.ChecksFailed):
        Q.gate(list(rows.values()))


def test_partition_replace_and_empty_rerun(spark, scratch):
    root = os.path.join(scratch, "layer")
    d1, d2, d3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    df = spark.createDataFrame([("a", d1), ("b", d2), ("c", d3)], "v string, batch_ingest_date date")
    write_batches(df, root)
    write_batches(df.where(F.col("batch_ingest_date") == d1), root)
    write_partition(df.limit(0), root, d2)
    got = sorted((r.v, r.batch_ingest_date) for r in read_layer(spark, root).collect())
    assert got == [("a", d1), ("c", d3)]
    assert read_partition(spark, root, d2).count() == 0
    assert "batch_ingest_date" not in read_partition(spark, root, d1).columns
    with pytest.raises(Exception):
        read_partition(spark, root, dt.date(2024, 1, 9)).count()
    with pytest.raises(ValueError):
        read_partition(spark, root, "2024-02-30")
