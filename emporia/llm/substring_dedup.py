"""Removal of repeated passages: words inside windows that occur earlier in the corpus.

Each window of ``window`` words belongs to its minimiser, the smallest hash of
its runs of ``GRAM`` words. Consecutive windows with one minimiser travel to
that minimiser's bucket as one packed string, where sorting finds the first
occurrence of every window. A window that isn't the first of its kind is a
repeat, so only first occurrences travel back to the documents.

Runs of words that are very frequent in the corpus rank last as minimisers:
windows around a common phrase go by their other words and spread over many
buckets. A passage that is common as a whole is packed once per block of texts,
for its earliest place there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from emporia.llm.words import BLANK_SEPARATED, Words, find_words, joined, mix, pieces, run_hashes, sequence_hashes, span_hashes, windows_inside
from emporia.session import materialize

WINDOW = 20
GRAM = 5
BLOCK_BYTES = 4 << 20
BUCKET_WORDS = 500_000
#: Runs of words with a larger share of all words rank last; there are at most 2 / FREQUENT of them.
FREQUENT = 2e-5

PACKER = pa.Codec("zstd", compression_level=9)

_FIRST_ID = -(2**63)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of words frequent in a block, with their counts; the number of words comes as that of run 0."""
    for batch in pieces(batches, "text", BLOCK_BYTES):
        words = find_words(batch.column("text"), BLANK_SEPARATED, fold=False)
        grams = np.sort(sequence_hashes(words.hashes, GRAM))
        heads = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]])) if len(grams) else np.zeros(0, np.int64)
        counts = np.diff(heads, append=len(grams))
        often = counts >= max(2, len(words.hashes) * FREQUENT / 2)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(grams[heads[often]], 0).astype(np.uint64).view(np.int64)), pa.array(np.append(counts[often], len(words.hashes)))], ["gram", "n"])


def _members(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    if not len(table):
        return np.zeros(len(values), bool)
    likely = np.zeros(1 << 20, bool)
    likely[table >> np.uint64(44)] = True
    out = likely[values >> np.uint64(44)]
    at = np.flatnonzero(out)
    out[at] = table[np.minimum(np.searchsorted(table, values[at]), len(table) - 1)] == values[at]
    return out


def _minimisers(hashes: np.ndarray, frequent: np.ndarray, window: int) -> np.ndarray:
    """The minimiser of the window that begins at each word."""
    low = sequence_hashes(hashes, min(GRAM, window))
    low = low >> np.uint64(1) | _members(low, frequent).astype(np.uint64) << np.uint64(63)
    width, reach = window - min(GRAM, window) + 1, 1
    while reach < width:
        step = min(reach, width - reach)
        low = np.minimum(low[:-step], low[step:]) if len(low) > step else low[:0]
        reach += step
    return low


def _pack(batches: Iterator[pa.RecordBatch], frequent: np.ndarray, buckets: int, window: int) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text", BLOCK_BYTES):
        ids, ties = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "tie"))
        order = np.lexsort((ties, ids))
        ids, ties = ids[order], ties[order]
        words = find_words(batch.column("text").take(pa.array(order)), BLANK_SEPARATED, fold=False)
        low = _minimisers(words.hashes, frequent, window)
        inside = windows_inside(words.first, window)
        if not inside.any():
            continue
        new = inside.copy()
        new[1:] &= (low[1:] != low[:-1]) | ~inside[:-1]
        heads = np.flatnonzero(new)
        counts = np.bincount(np.cumsum(new)[inside] - 1)
        _, once = np.unique(span_hashes(words.hashes, heads, heads + counts + window - 1), return_index=True)
        once.sort()
        bucket = (mix(low[heads[once]]) % np.uint64(buckets)).astype(np.int32)
        once = once[np.argsort(bucket, kind="stable")]
        bucket.sort()
        heads, counts = heads[once], counts[once]
        docs = np.searchsorted(words.first, heads, "right") - 1
        text, begins = joined(words)
        text, froms, tos = memoryview(text), begins[heads].tolist(), begins[heads + counts + window - 1].tolist()
        edges = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1)).tolist()
        rows = []
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            packed = b"".join([np.diff(ids[docs[a:b]], prepend=0).tobytes(), np.stack([ties[docs[a:b]], heads[a:b] - words.first[docs[a:b]], counts[a:b]]).astype(np.int32).tobytes(), *[text[x:y] for x, y in zip(froms[a:b], tos[a:b], strict=True)]])
            rows.append((int(bucket[a]), b - a, len(packed), PACKER.compress(packed, asbytes=True)))
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), (pa.int32(), pa.int32(), pa.int64(), pa.binary()), strict=True)], ["bucket", "n", "size", "packed"])


def _first_windows(table: pa.Table, window: int) -> pa.Table:
    """Runs of windows of a bucket that have no earlier equal."""
    heads, texts = [], []
    for n, size, packed in zip(*(table[c].to_pylist() for c in ("n", "size", "packed")), strict=True):
        data = PACKER.decompress(packed, size)
        heads.append(np.concatenate([np.cumsum(np.frombuffer(data, np.int64, n))[None], np.frombuffer(data, np.int32, 3 * n, 8 * n).reshape(3, n)]))
        texts.append(data.slice(20 * n).to_pybytes())
    ids, ties, starts, counts = np.concatenate(heads, axis=1)
    hashes = find_words(pa.array(texts, pa.large_binary()).view(pa.large_string()), BLANK_SEPARATED, fold=False).hashes
    begins = np.cumsum(counts + window - 1) - counts - window + 1
    order = np.lexsort((starts, ties, ids))
    ids, ties, starts, counts, begins = (x[order] for x in (ids, ties, starts, counts, begins))
    own = np.repeat(np.arange(len(counts)), counts)
    offset = np.arange(len(own)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = begins[own] + offset
    key, check = run_hashes(hashes, at, window), run_hashes(mix(hashes), at, window)
    by = np.argsort(key, kind="stable")
    key, check = key[by], check[by]
    first = np.ones(len(by), bool)
    first[by[1:]] = (key[1:] != key[:-1]) | (check[1:] != check[:-1])
    new = first.copy()
    new[1:] &= ~first[:-1] | (own[1:] != own[:-1])
    at = np.flatnonzero(new)
    run = np.bincount(np.cumsum(new)[first] - 1, minlength=len(at))
    own = own[at]
    return pa.table({"id": ids[own], "tie": ties[own].astype(np.int32), "run": (starts[own] + offset[at]) << 32 | run})


def _remove(batches: Iterator[pa.RecordBatch], column: str, window: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, column, BLOCK_BYTES):
        words = find_words(batch.column(column), BLANK_SEPARATED, fold=False)
        runs = batch.column("first_runs")
        sizes = np.diff(runs.offsets.to_numpy())
        runs = runs.flatten().to_numpy()
        starts = np.repeat(words.first[:-1], sizes) + (runs >> 32)
        edges = np.bincount(starts, minlength=len(words.hashes) + 1) - np.bincount(starts + (runs & 0xFFFFFFFF), minlength=len(words.hashes) + 1)
        repeats = np.flatnonzero(windows_inside(words.first, window) & (np.cumsum(edges)[: max(0, len(words.hashes) - window + 1)] == 0))
        covered = np.bincount(repeats, minlength=len(words.hashes) + 1) - np.bincount(repeats + window, minlength=len(words.hashes) + 1)
        kept = np.cumsum(covered)[:-1] == 0
        first = np.concatenate([[0], np.cumsum(kept)])[words.first]
        left = Words(words.data, words.starts[kept], words.ends[kept], words.hashes[kept], first)
        text, begins = joined(left)
        text = memoryview(text)
        texts = [bytes(text[a : max(a, b - 1)]) for a, b in zip(begins[first[:-1]].tolist(), begins[first[1:]].tolist(), strict=True)]
        columns = {name: batch.column(name) for name in batch.schema.names}
        columns |= {"n_words": pa.array(np.diff(words.first)), "n_removed": pa.array(np.diff(words.first) - np.diff(first)), "kept_text": pa.array(texts, pa.binary()).cast(pa.string())}
        yield pa.RecordBatch.from_arrays([columns[f.name].cast(f.type) for f in schema], schema=schema)


def remove_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` with ``kept_text``: the text without the words of repeated windows.

    Words are separated by spaces and the ASCII control characters from tab to
    carriage return. A window of ``window`` words is a repeat if the same words
    also start earlier: in a text with a smaller id (an integer; null comes
    first), or further ahead in the same text. All windows are judged on the
    texts as given. Adds ``n_words`` and ``n_removed`` (long) and ``kept_text``
    (the other words, joined by one space). Null and empty texts have no words;
    shorter texts than a window lose none. Rows repeated with the same id and
    text count as one text and get the same result; texts that share an id are
    ordered by a hash. Columns of ``docs`` with these names are replaced.
    """
    spark = docs.sparkSession
    keys = {"_id": F.coalesce(F.col(id).cast("long"), F.lit(_FIRST_ID)), "_tie": F.hash(F.coalesce(text, F.lit("")))}
    texts = docs.select(keys["_id"].alias("id"), keys["_tie"].alias("tie"), F.coalesce(text, F.lit("")).alias("text"))

    counted = texts.select("text").mapInArrow(_count_grams, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    counted = materialize(counted)
    total = counted.where("gram = 0").first()
    total = total.n if total else 0
    frequent = [r.gram for r in counted.where((F.col("gram") != 0) & (F.col("n") >= max(2, total * FREQUENT / 2))).collect()]
    frequent = spark.sparkContext.broadcast(np.sort(np.array(frequent, np.int64).view(np.uint64)))
    buckets = total // BUCKET_WORDS + 1

    packed = texts.mapInArrow(lambda batches: _pack(batches, frequent.value, buckets, window), "bucket int, n int, size long, packed binary")
    firsts = packed.groupBy("bucket").applyInArrow(lambda table: _first_windows(table, window), "id long, tie int, run long")
    firsts = firsts.groupBy(F.col("id").alias("_id"), F.col("tie").alias("_tie")).agg(F.collect_list("run").alias("first_runs"))

    own = docs.drop("n_words", "n_removed", "kept_text", "first_runs").withColumns(keys).join(firsts, ["_id", "_tie"], "left").drop("_id", "_tie")
    own = own.withColumn("first_runs", F.coalesce("first_runs", F.expr("cast(array() as array<long>)")))
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in own.schema if f.name != "first_runs"]).add("n_words", "long").add("n_removed", "long").add("kept_text", "string")
    arrow = to_arrow_schema(schema)
    return own.mapInArrow(lambda batches: _remove(batches, text, window, arrow), schema)
