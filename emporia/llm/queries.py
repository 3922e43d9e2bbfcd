"""Each operator applied to the tables of a folder; every function takes ``(spark, folder)``.

The results carry ids, counts, spans and digests of texts instead of the texts
themselves, so that they stay small and can be compared between runs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm import chat_format, decontaminate, exact_dedup, hard_negatives, jaccard_join, line_dedup, page_text, periodic_runs, personal_data, quality, segmentation, sharding, substring_dedup

#: Of the ratings 0 (junk), 1 (abusive words) and 2 (good).
N_GRADES = 3
#: Documents stay if they are good with at least this probability.
GOOD = 0.85


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _digest(values: Column) -> Column:
    """SHA-256, in lower-case hex, of an array's values joined by commas."""
    return F.sha2(F.concat_ws(",", values), 256)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those inside benchmark phrases of ten words, and the items concerned."""
    found = decontaminate.find_contamination(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda total, span: total + span.end - span.start)
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"), _digest(F.array_sort("hit_items")).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the copy that stays, the number of equal texts and the text's digest.

    Half of the documents, by a hash of their ids, stand for the published
    snapshot, the other half for the batch that arrives.
    """
    return exact_dedup.find_copies(_table(spark, folder, "documents"), F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 1)


def shard_placement(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document among 64 equal ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", F.octet_length("text").alias("n_bytes"))
    return sharding.place(docs, [f"shard-{i:03d}" for i in range(64)], spread="n_bytes")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those in windows of 20 words that occur earlier, and a digest of the rest."""
    found = substring_dedup.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the size of its set of five-word runs and the smallest id of its group of near copies."""
    return jaccard_join.near_duplicates(_table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: counts of its email and IP addresses, card and phone numbers, and where all personal data lie."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("spans", lambda s: s.kind.isin("email", "ip", "card", "phone"))
    listed = lambda spans: F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end))
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")
    counts = [count(kind).alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")]
    return found.select("doc_id", *counts, _digest(listed(base)).alias("base_sha256"), F.concat_ws(",", listed(F.col("spans"))).alias("spans"))


def document_grades(spark: SparkSession, folder: str, docs: DataFrame | None = None) -> DataFrame:
    """``docs`` (default: all documents) with their expected grade, the probability of the best one, and whether they stay."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    rating = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    model = quality.fit_grades(documents, labels.select("doc_id", rating.alias("grade")), N_GRADES)
    return quality.grade(documents if docs is None else docs, model).withColumn("kept", F.col("tail_probability") >= GOOD)


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its expected grade, the probability that it is good, and whether it stays."""
    return document_grades(spark, folder).select("doc_id", "expected_grade", "tail_probability", "kept")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per web page: the size, number of lines and digest of its visible text."""
    found = page_text.extract_text(_table(spark, folder, "pages"))
    return found.select("page_id", "url", F.length("text").alias("n_chars"), F.size(F.split("text", "\n")).alias("n_lines"), F.sha2("text", 256).alias("text_sha256"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its number of lines, and which of them have an earlier near copy."""
    return line_dedup.find_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "n_lines", "repeated_lines")


def sampled_segmentations(spark: SparkSession, folder: str, docs: DataFrame | None = None) -> DataFrame:
    """Two distinct subword segmentations of every document (default: all), their scores, and a digest of the text they decode to."""
    docs, model = _table(spark, folder, "documents") if docs is None else docs, segmentation.read_model()
    found = segmentation.encode(docs.select("doc_id", "text"), 2, model).drop("text").select("doc_id", F.posexplode("segmentations").alias("place", "own"))
    found = segmentation.decode(found.select("doc_id", "place", "own.*"), "ids", model)
    return found.select("doc_id", "place", "ids", "log_probability", "inclusion", F.sha2("decoded", 256).alias("text_sha256"))


def _read_chats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for batch in batches:
        rows = []
        for conv_id, text, spans in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "text", "loss_spans"))):
            turns = chat_format.read_turns(text)
            learned = "".join(chat_format.unescape(text[s["start"] : s["end"]]) for s in spans)
            rows.append((conv_id, len(turns), digest("".join(f"{role}\n{said}\n" for role, said in turns)), len(learned), digest(learned), len(text)))
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows], pa.schema([(n, pa.string() if "sha" in n else pa.int64()) for n in names]))


def training_chats(conversations: DataFrame) -> DataFrame:
    """Per conversation, read back from its formatted text: its turns and their digest, and the size and digest of what is learned."""
    found = chat_format.format_chats(conversations).select("conv_id", "text", "loss_spans")
    return found.mapInArrow(_read_chats, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def longest_runs(docs: DataFrame) -> DataFrame:
    """Per document: its periodic runs, the one with most repeats, and digests of all runs and of the text without repeats."""
    found = periodic_runs.collapse_runs(docs.select("doc_id", "text"))
    # A later run replaces the best one only if it holds strictly more periods; products of 64-bit numbers are exact as decimals.
    exact = lambda x: x.cast("decimal(19,0)")
    best = F.reduce("runs", F.expr("cast(null as struct<start:long,length:long,period:long>)"), lambda b, r: F.when(b.isNull() | (exact(r.length) * exact(b.period) > exact(b.length) * exact(r.period)), r).otherwise(b))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))), "")
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.*", F.floor(F.col("best.length") * 1000 / F.col("best.period")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )


def hard_negatives_of_anchors(embeddings: DataFrame) -> DataFrame:
    """For every hundredth vector and each of its five best rows of the same label: the five hardest rows of other labels."""
    return hard_negatives.mine_hard_negatives(embeddings, F.col("vec_id") % 100 == 0)
