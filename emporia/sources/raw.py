"""Raw extract sources.

A raw folder holds one Parquet table per entity, ``shop_<entity>.parquet``,
whose columns are the CSV text plus the ``ingestion_date`` of the batch. The
CSV batch-folder layout is read by :mod:`emporia.sources.csv`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.schemas import BATCH_COL, ENTITIES, RAW_BATCH_COL


def raw_path(raw_dir: str, entity: str) -> str:
    return os.path.join(raw_dir, ENTITIES[entity].raw_table + ".parquet")


def read_raw(spark: SparkSession, raw_dir: str, entity: str) -> DataFrame:
    """All batches of one raw entity, every column as stored."""
    return spark.read.parquet(raw_path(raw_dir, entity))


def read_raw_batches(spark: SparkSession, raw_dir: str, entity: str, dates=None) -> DataFrame:
    """Raw rows with ``batch_ingest_date``; optionally only some batch dates.

    The date filter is pushed down to the Parquet scan.
    """
    df = read_raw(spark, raw_dir, entity).withColumnRenamed(RAW_BATCH_COL, BATCH_COL)
    if dates is not None:
        df = df.where(F.col(BATCH_COL).isin([F.lit(d).cast("date") for d in dates]))
    return df
