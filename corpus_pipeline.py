"""From raw documents to training samples, in stages that each read the last one's output.

``STAGES`` names them in order. A stage takes ``(spark, docs, folder)``: the
documents that are left, and the folder with the tables ``documents``,
``labels`` and ``benchmark``. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm import queries
from emporia.llm.decontaminate import cut_contamination, find_contamination
from emporia.llm.exact_dedup import drop_copies
from emporia.llm.jaccard_join import near_duplicates
from emporia.session import checkpoint_dir


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the ordinal model, fitted on the labels, rates as good."""
    return queries.document_grades(spark, folder, docs).where("kept").select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each distinct text; half of them, by a hash, stand for the snapshot that the others are held against."""
    return drop_copies(docs, F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 1)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near copies; documents without words stay."""
    groups = near_duplicates(docs).select(F.col("doc_id").alias("own_id"), "component_id")
    first = groups.where(F.col("own_id").eqNullSafe(F.col("component_id"))).select("own_id").distinct()
    return docs.join(first, docs.doc_id.eqNullSafe(first.own_id), "left_semi")


def cut_benchmark_phrases(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the phrases of benchmark items; those that held nothing else go."""
    found = find_contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    left = cut_contamination(found).where("size(hit_spans) = 0 or text != ''")
    return left.withColumn("n_chars", F.when(F.size("hit_spans") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def encode_samples(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Two sampled subword segmentations of each document, for training."""
    return queries.sampled_segmentations(spark, folder, docs)


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", keep_one_copy),
    ("near-duplicate join", keep_one_near_copy),
    ("benchmark decontamination", cut_benchmark_phrases),
    ("subword encoding", encode_samples),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``; what each one keeps is written to the shared checkpoint folder."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
