"""Exact deduplication of a new batch against an immutable snapshot.

The snapshot's distinct text digests lie in buckets, each with a static filter.
Digests of the new batch are grouped among themselves first, then screened by
their bucket's filter; only those that pass are joined with the snapshot's
exact digests, and the texts behind each match are compared byte by byte.

Only ids and digests are shuffled, except for the texts looked up for matches.
A text repeated any number of times is one digest by then, so it is never
gathered in one task.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.llm.fuse_filter import FuseFilter
from emporia.llm.words import FOLD, pieces, text_bytes
from emporia.session import materialize

BUCKET_ROWS = 500_000


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text"):
        data, offsets = text_bytes(batch.column("text"))
        data = memoryview(FOLD[data])
        digests = [hashlib.sha256(data[a:b]).digest() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("is_new"), pa.array(digests, pa.binary())], ["id", "is_new", "digest"])


def _keys(digests: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(digests.to_pylist()), np.uint64).reshape(-1, 4)[:, 1]


def _build(table: pa.Table) -> pa.Table:
    built = FuseFilter.build(np.unique(_keys(table["digest"])))
    return pa.table({"bucket": table["bucket"][:1], "filter": pa.array([built.to_bytes()], pa.binary())})


def _screen(new: pa.Table, filters: pa.Table) -> pa.Table:
    if not new.num_rows or not filters.num_rows:
        return new.slice(0, 0)
    return new.filter(pa.array(FuseFilter.from_bytes(filters["filter"][0].as_py()).has(_keys(new["digest"]))))


def find_copies(docs: DataFrame, is_new: Column, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of equal texts over a snapshot and a new batch, one row per row of ``docs``.

    Texts are equal if they are identical after lower-casing A-Z; null counts as
    empty. ``is_new`` tells the new batch from the snapshot (null: snapshot).
    Returns the id, ``keep_id`` (largest id of the group, the one that stays),
    ``group_size`` (long), ``kept`` and ``text_sha256`` (lower-case hex of the
    lower-cased text). Of rows repeated with the same id and text one is kept.
    """
    own = docs.select(F.col(id).alias("id"), F.coalesce(is_new, F.lit(False)).alias("is_new"), F.col(text).alias("text"))
    kind = own.schema["id"].dataType.simpleString()
    members = materialize(own.mapInArrow(_digests, f"id {kind}, is_new boolean, digest binary").groupBy("digest", "id", "is_new").agg(F.count("*").alias("copies")))
    buckets = members.count() // BUCKET_ROWS + 1
    groups = members.groupBy("digest", "is_new").agg(F.max("id").alias("keep_id"), F.sum("copies").alias("size"))
    groups = materialize(groups.withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int")))
    old, new = groups.where("not is_new"), groups.where("is_new")

    filters = old.select("bucket", "digest").groupBy("bucket").applyInArrow(_build, "bucket int, filter binary")
    passed = new.groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInArrow(_screen, new.schema)
    old = old.select("digest", F.col("keep_id").alias("old_id"), F.col("size").alias("old_size"))
    matches = materialize(passed.join(old, "digest").select("digest", "keep_id", "old_id", (F.col("size") + F.col("old_size")).alias("size")))

    looked_up = matches.select("digest", F.explode(F.array("keep_id", "old_id")).alias("id"))
    texts = own.select("id", F.translate(F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase).alias("text"))
    texts = texts.join(looked_up.hint("shuffle_hash"), texts.id.eqNullSafe(looked_up.id)).where(F.unhex(F.sha2("text", 256)) == F.col("digest"))
    same = texts.groupBy("digest").agg((F.min("text") == F.max("text")).alias("same")).where("same").select("digest")
    both = matches.join(same, "digest").select("digest", F.greatest("keep_id", "old_id").alias("both_id"), F.col("size").alias("both_size"))

    groups = groups.join(both, "digest", "left").select("digest", "is_new", F.coalesce("both_id", "keep_id").alias("keep_id"), F.coalesce("both_size", "size").alias("group_size"))
    rows = members.join(groups, ["digest", "is_new"]).select("*", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    kept = F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)
    return rows.select(F.col("id").alias(id), "keep_id", "group_size", kept.alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame, is_new: Column, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text: the one with the largest id."""
    kept = find_copies(docs, is_new, id, text).where("kept").select(F.col(id).alias("kept_id"), F.col("text_sha256").alias("kept_digest"))
    digest = F.sha2(F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase), 256)
    rows = docs.withColumn("_digest", digest)
    return rows.join(kept, rows[id].eqNullSafe(kept.kept_id) & (rows._digest == kept.kept_digest)).dropDuplicates(["kept_id", "kept_digest"]).select(*docs.columns)
