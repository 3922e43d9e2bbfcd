"""Order items merged over their batches."""

import datetime as dt

from pyspark.sql import functions as F

from emporia.plans import warehouse as W
from emporia.schemas import BATCH_COL


def test_items_merge_from_rows_that_repeat_within_a_batch(spark):
    """The row that de-duplication keeps decides, in whatever order the rows of a batch come."""
    columns = dict.fromkeys([*W.RESOLVED_COLUMNS, *W.DEDUPE_ORDER, "created_at", "order_item_sk", BATCH_COL])
    sent = [(1, 5, "a"), (1, 3, "z"), (2, 7, "b"), (2, 9, "c")]
    rows = [{"order_id": order_id, "order_item_id": 1, "day": day, "price": price, "payment_type": kind} for order_id, part in (("x", sent), ("y", sent[::-1])) for day, price, kind in part]
    df = spark.createDataFrame(rows, "order_id string, order_item_id long, day int, price int, payment_type string").coalesce(1)
    df = df.withColumn(BATCH_COL, F.date_add(F.lit(dt.date(2024, 1, 1)), "day"))
    df = df.withColumns({c: F.lit(None).cast("long") for c in columns if c not in df.columns})
    got = W.merged_fact(df).collect()
    assert sorted((r.order_id, r.payment_type, r.price) for r in got) == [("x", "z", 7), ("y", "z", 7)]
    assert {r["_first"] for r in got} == {dt.date(2024, 1, 2)}
