"""Continuous bronze ingest with Structured Streaming.

Each entity's landing folder is read as a file stream (rows of one date may
come in several files, late files included). Rows are stamped with lineage
and appended to the bronze layer through Spark's Parquet file sink,
partitioned by their own batch date. The sink's commit log and the query
checkpoint make the ingest exactly-once across restarts: a restarted query
neither loses nor repeats files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.schemas import BATCH_COL, RAW_BATCH_COL


def ingest_stream(
    spark: SparkSession,
    landing_dir: str,
    bronze_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int = 4,
):
    """Start (and run to the end of available files) one entity's ingest."""
    schema = spark.read.parquet(landing_dir).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(landing_dir)
    text_cols = [F.col(f"`{f.name}`").cast("string").alias(f.name) for f in schema.fields if f.name != RAW_BATCH_COL]
    stamped = stream.select(*text_cols, F.col(RAW_BATCH_COL).alias(BATCH_COL), F.current_timestamp().alias("processed_at"))
    query = (
        stamped.writeStream.format("parquet")
        .option("path", bronze_dir)
        .option("checkpointLocation", checkpoint_dir)
        .partitionBy(BATCH_COL)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def ingest_all(spark: SparkSession, landing_root: str, bronze_root: str, checkpoint_root: str, entities: list[str]) -> DataFrame:
    """Ingest every entity's landing folder; return rows per entity and date.

    The counts are read back from the bronze sinks (committed files only).
    """
    frames = []
    for entity in entities:
        landing = os.path.join(landing_root, entity)
        bronze = os.path.join(bronze_root, entity)
        ingest_stream(spark, landing, bronze, os.path.join(checkpoint_root, entity))
        counts = spark.read.parquet(bronze).groupBy(BATCH_COL).agg(F.count("*").alias("rows_written"))
        frames.append(counts.select(F.lit(entity).alias("entity"), BATCH_COL, "rows_written"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
