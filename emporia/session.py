"""Session-level helpers: lineage cuts and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    It is read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory). Only a local-mode session, where the machine is
    the whole cluster, gets a fresh temporary folder when none is set; a
    cluster session without one is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf and sc.master.startswith("local"):
        conf = tempfile.mkdtemp(prefix="emporia-checkpoint-")
    if not conf:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder.

    Used at layer boundaries and wherever later steps must see exactly the
    same partitioning and row order (global ranks): a checkpoint survives
    executor loss, unlike a local checkpoint or a cache.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Cut lineage by writing Parquet to the shared checkpoint folder.

    Later steps read only the columns and row groups that they need, which a
    checkpoint can't offer. Row order is not kept.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
