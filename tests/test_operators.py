"""Operators against brute-force versions on small hand-made rows."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from emporia.operators.dedupe import keep_first
from emporia.operators.merge import upsert
from emporia.operators.ranking import global_rank


def test_keep_first_orders_nulls_last(spark):
    df = spark.createDataFrame(
        [("a", None, "z"), ("a", "b", "y"), ("a", "b", "x"), (None, "c", "w"), (None, None, "v")],
        "k string, o string, rest string",
    )
    got = {r["k"]: (r["o"], r["rest"]) for r in keep_first(df, ["k"], ["o"]).collect()}
    assert got == {"a": ("b", "x"), None: ("c", "w")}


def test_global_rank_distributed_equals_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v"), (F.col("id") % 13).alias("g"))
    ranked = global_rank(df, ["g", "v"], rank_col="r", num_partitions=7)
    expected = df.withColumn("e", F.row_number().over(Window.orderBy("g", "v")))
    joined = ranked.join(expected, ["g", "v"])
    assert joined.where(F.col("r") != F.col("e")).count() == 0
    assert ranked.count() == 5000


def test_upsert_overwrites_with_null_and_keeps_keys(spark):
    target = spark.createDataFrame([(1, "a", "x", 10), (2, "b", "y", 20)], "sk long, id string, v string, w int")
    source = spark.createDataFrame([("b", None, 21), ("c", "z", 30)], "id string, v string, w int")
    merged = upsert(target, source, ["id"], update_cols=["v"], key_col="sk")
    got = {r["id"]: (r["sk"], r["v"], r["w"]) for r in merged.collect()}
    # v is updated (NULL included); w keeps the target value; new ids follow the max key.
    assert got == {"a": (1, "x", 10), "b": (2, None, 20), "c": (3, "z", 30)}
