"""Layer storage: date-partitioned Parquet folders and whole-table snapshots.

A layer folder holds one ``batch_ingest_date=YYYY-MM-DD`` sub-folder per
batch. Writes replace only the partitions they carry, so reruns are
idempotent and other dates stay untouched; an explicitly empty rerun leaves
its date readable and empty.
"""

from __future__ import annotations

import datetime as dt
import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emporia.schemas import BATCH_COL
from emporia.session import checkpoint_dir

_DATE = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def validate_date(value: str | dt.date) -> str:
    """A real calendar date written yyyy-MM-dd, or ValueError."""
    text = value.isoformat() if isinstance(value, dt.date) else str(value)
    if not _DATE.match(text):
        raise ValueError(f"batch date must be yyyy-MM-dd: {text!r}")
    dt.date.fromisoformat(text)
    return text


def partition_path(root: str, date: str | dt.date) -> str:
    return os.path.join(root, f"{BATCH_COL}={validate_date(date)}")


def write_batches(df: DataFrame, root: str, empty_dates=()) -> None:
    """Replace the partitions of every batch present in ``df``.

    One partitioned write covers all batches (dynamic partition overwrite).
    Each date in ``empty_dates`` that has no rows is replaced by an empty,
    readable partition.
    """
    # Rebalance on the batch column: writers run in parallel, and adaptive
    # execution splits a very large date and packs small ones, so files stay
    # of a reasonable size. A layer that does not exist yet has no other
    # dates to keep, so it is written directly, without staging each
    # partition for replacement.
    writer = df.hint("rebalance", BATCH_COL).write.partitionBy(BATCH_COL)
    if exists(df.sparkSession, root):
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(root)
    else:
        writer.mode("errorifexists").parquet(root)
    if empty_dates:
        present = {r[0] for r in df.select(BATCH_COL).distinct().collect()}
        for d in empty_dates:
            if validate_date(d) not in {p.isoformat() for p in present}:
                write_partition(df.limit(0), root, d)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path is there, in whatever store Spark reads it from."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def state_of(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Bytes, number of files and last change of a file or folder, to tell whether it is still the same; zeros if there is none."""
    if not exists(spark, path):
        return 0, 0, 0
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    size = store.getContentSummary(p)
    return size.getLength(), size.getFileCount(), store.getFileStatus(p).getModificationTime()


def write_partition(df: DataFrame, root: str, date: str | dt.date) -> None:
    """Replace one date's partition with ``df`` (its batch column dropped)."""
    body = df.drop(BATCH_COL) if BATCH_COL in df.columns else df
    body.write.mode("overwrite").parquet(partition_path(root, date))


def read_partition(spark: SparkSession, root: str, date: str | dt.date) -> DataFrame:
    """Read one batch by path; the partition column is not in the result.

    A missing partition fails instead of giving an empty result.
    """
    path = partition_path(root, date)
    return spark.read.parquet(path)


def read_partitions(spark: SparkSession, root: str, dates, date_col: str = "scanned_date") -> DataFrame:
    """Read the given batches by their paths in one scan, each row tagged
    with the date of the partition it was read from. Other partitions are
    never listed; a missing one fails."""
    paths = [partition_path(root, d) for d in dates]
    df = spark.read.option("basePath", root).parquet(*paths)
    return df.withColumnRenamed(BATCH_COL, date_col)


def read_layer(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame:
    """All batches of a layer, ``batch_ingest_date`` taken from the folders.

    With its ``schema``, no file needs to be opened first, and a layer without rows can be read too.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.option("basePath", root).parquet(root)


def replace_snapshot(df: DataFrame, path: str) -> None:
    """Replace a whole gold table; readers see only the latest snapshot."""
    df.write.mode("overwrite").parquet(path)


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the session's shared checkpoint folder."""
    base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def dates_of(df: DataFrame, col: str = BATCH_COL) -> list[dt.date]:
    """Distinct batch dates of a frame, ascending (bounded by the calendar)."""
    return sorted(r[0] for r in df.select(F.col(col)).distinct().collect())
