"""Current order state maintained from a stream of order rows.

A streaming aggregation keyed by order_id keeps, in Spark's checkpointed
state store, the order's current row (latest batch wins; ties go to the
smallest status, then the earliest times), its first and last batch and its
number of sends. Because the state row is chosen by batch date, a piece of
an older date that arrives late never replaces a newer state.

Each micro-batch's updated orders are written as one changelog partition
(``micro_batch=<id>``, overwritten on retry, so the sink is idempotent).
Readers take each order's row from the highest micro-batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.operators.dedupe import keep_first
from emporia.plans.profile import ORDER_TIMES
from emporia.plans.silver import conform
from emporia.schemas import BATCH_COL, ENTITIES, RAW_BATCH_COL


def _state_aggregate(orders: DataFrame) -> DataFrame:
    o = orders.where(F.col("order_id").isNotNull())
    pick = F.struct(
        (-F.unix_date(F.col(BATCH_COL))).alias("_b"),
        F.col("order_status").isNull().alias("_sn"),
        F.col("order_status").alias("_s"),
        *[F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v")).alias(f"_t{i}") for i, c in enumerate(ORDER_TIMES)],
        F.col("customer_id").isNull().alias("_cn"),
        F.col("customer_id").alias("_c"),
        F.struct("order_status", *ORDER_TIMES).alias("_row"),
    )
    return o.groupBy("order_id").agg(
        F.min(pick).alias("_pick"),
        F.min(BATCH_COL).alias("first_batch"),
        F.max(BATCH_COL).alias("last_batch"),
        F.count("*").alias("sends"),
    )


def run(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, files_per_trigger: int = 4) -> None:
    """Process every available order file, updating the changelog."""
    schema = spark.read.parquet(landing_dir).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(landing_dir)
    raw = stream.withColumnRenamed(RAW_BATCH_COL, BATCH_COL)
    state = _state_aggregate(conform(raw, ENTITIES["order"]))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out_dir, f"micro_batch={batch_id}"))

    query = (
        state.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current state per order: its row from the latest micro-batch."""
    log = spark.read.option("basePath", out_dir).parquet(out_dir)
    latest = keep_first(log.withColumn("_neg", -F.col("micro_batch")), ["order_id"], ["_neg"])
    return latest.select("order_id", "_pick._row.*", "first_batch", "last_batch", "sends")
