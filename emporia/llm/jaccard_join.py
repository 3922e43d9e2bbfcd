"""Near-duplicate texts: all pairs whose sets of word runs have a Jaccard index of at least 0.8, joined into groups.

Texts with equal sets are one class. Each class orders its shingles rare first
and is listed under those of its prefix: two similar classes must share one of
them. Shingles that a single class lists are dropped at once, and of shingles
with the same classes the first stays. The classes left are linked in two passes:

1. Under each shingle, every class is compared with one pivot. Groups of near
   copies, however large, fall together after a linear number of comparisons.
2. Under the shingles whose classes are still in different groups, all pairs
   from different groups that pass the length and positional filters are
   compared. Nothing is lost: pairs within a group can't change it.

Copies with many edits may each be unlike the pivot and yet hang together. While
that would leave far more pairs than listings, classes are first compared with
other pivots, drawn for each shingle.

Each pair is compared once per pass, on its whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.llm.components import connected_components
from emporia.llm.fuse_filter import FuseFilter
from emporia.llm.words import BLANK_SEPARATED, find_words, mix, pieces, run_hashes
from emporia.session import materialize

SHINGLE = 5
PERCENT = 80
BLOCK_BYTES = 4 << 20
BUCKET_SHINGLES = 1_000_000
#: So many of the shingles that repeat most within blocks of texts are known by their frequency; the order of all others is arbitrary but fixed.
FREQUENT = 200_000
FILTER_KEYS = 500_000
#: Ranges of hashes in which the shingles of a set are counted.
RANGES = 128
#: With more possible pairs than this for each listing, other pivots are tried before all pairs are compared.
PAIRS_A_LISTING = 5

_TOP = np.uint64(1 << 63)


class Frequencies:
    """The most frequent shingles, rarest first."""

    def __init__(self, shingles: np.ndarray):
        self.order = np.argsort(shingles)
        self.sorted = shingles[self.order]

    def rank(self, shingles: np.ndarray) -> np.ndarray:
        """A one-to-one key for each shingle, by which the frequent ones come last."""
        if not len(self.sorted):
            return shingles
        at = np.minimum(np.searchsorted(self.sorted, shingles), len(self.sorted) - 1)
        return np.where(self.sorted[at] == shingles, _TOP | self.order[at].astype(np.uint64), shingles)


def shingle_sets(texts: pa.Array, frequencies: Frequencies | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text in order, and where those of each text begin."""
    words = find_words(texts, BLANK_SEPARATED, fold=True)
    sizes = np.diff(words.first)
    texts_of, found = [], []
    for length in range(1, SHINGLE + 1):
        own = np.flatnonzero(sizes == length if length < SHINGLE else sizes >= length)
        runs = sizes[own] - length + 1
        at = np.repeat(words.first[own] - np.cumsum(runs) + runs, runs) + np.arange(int(runs.sum()))
        if len(at):
            texts_of.append(np.repeat(own, runs))
            found.append(run_hashes(words.hashes, at, length) + np.uint64(SHINGLE - length))
    if not found:
        return np.zeros(0, np.uint64), np.zeros(len(sizes) + 1, np.int64)
    text, keys = np.concatenate(texts_of), np.concatenate(found) >> np.uint64(1)
    if frequencies:
        keys = frequencies.rank(keys)
    order = np.argsort(keys)
    order = order[np.argsort(text[order].astype(np.uint16 if len(sizes) < 1 << 16 else np.int64), kind="stable")]
    text, keys = text[order], keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
    return keys[new], np.searchsorted(text[new], np.arange(len(sizes) + 1))


def _set_keys(keys: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One key for each set, from the sum of its scrambled shingles."""
    sums = np.zeros(len(keys) + 1, np.uint64)
    np.cumsum(mix(keys ^ np.uint64(0x5851F42D4C957F2D)), out=sums[1:])
    return mix(sums[first[1:]] - sums[first[:-1]]).view(np.int64)


def _sketches(keys: np.ndarray, first: np.ndarray) -> pa.Array:
    """How many shingles of each set fall in each of ``RANGES`` ranges of their hashes, up to 255."""
    rows = len(first) - 1
    cells = np.repeat(np.arange(rows), np.diff(first)) * RANGES + (mix(keys) % np.uint64(RANGES)).astype(np.int64)
    counts = np.minimum(np.bincount(cells, minlength=rows * RANGES), 255).astype(np.uint8)
    return pa.array([x.tobytes() for x in counts.reshape(rows, RANGES)], pa.binary())


def able_pairs(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The pairs that can be similar: sets differ by at least as many shingles as the counts of their ranges do."""
    for batch in filter(len, batches):
        a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(batch.num_rows, -1).astype(np.int16) for c in ("sketch_a", "sketch_b"))
        apart, sizes = np.abs(a - b).sum(axis=1, dtype=np.int64), batch.column("sizes").to_numpy()
        yield batch.select(["a", "b"]).filter(pa.array(100 * (sizes - apart) >= percent * (sizes + apart)))


def _classes(batches: Iterator[pa.RecordBatch], frequencies: Frequencies) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text", BLOCK_BYTES):
        keys, first = shingle_sets(batch.column("text"), frequencies)
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("tie"), pa.array(np.diff(first)), pa.array(_set_keys(keys, first)), _sketches(keys, first)], ["id", "tie", "n", "set", "sketch"])


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text", BLOCK_BYTES):
        keys, counts = np.unique(shingle_sets(batch.column("text"))[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(keys[counts > 1].view(np.int64)), pa.array(counts[counts > 1])], ["shingle", "n"])


def _list_prefixes(batches: Iterator[pa.RecordBatch], frequencies: Frequencies, percent: int, buckets: int) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text", BLOCK_BYTES):
        keys, first = shingle_sets(batch.column("text"), frequencies)
        sets, sizes = _set_keys(keys, first), np.diff(first)
        once = np.unique(sets, return_index=True)[1]
        once = once[sizes[once] > 0]
        prefix = sizes[once] + percent * sizes[once] // -100 + 1
        at = np.arange(int(prefix.sum())) - np.repeat(np.cumsum(prefix) - prefix, prefix)
        own = np.repeat(once, prefix)
        shingles = keys[first[own] + at]
        frequent = shingles >= _TOP
        bucket = (mix(np.where(frequent, shingles ^ sets[own].view(np.uint64), shingles)) % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        columns = [shingles.view(np.int64), sets[own], sizes[own].astype(np.int32), at.astype(np.int32)]
        columns = [x[order] for x in columns]
        edges = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1)).tolist()
        packed = [pa.compress(b"".join(x[a:b].tobytes() for x in columns), "zstd", asbytes=True) for a, b in zip(edges[:-1], edges[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(bucket[order][edges[:-1]]), pa.array(np.diff(edges), pa.int32()), pa.array(packed, pa.binary())], ["bucket", "n", "packed"])


def _shared(table: pa.Table) -> pa.Table:
    """The listings of a bucket under shingles that more than one class has."""
    parts: list[list[np.ndarray]] = [[], [], [], []]
    for n, packed in zip(table["n"].to_pylist(), table["packed"].to_pylist(), strict=True):
        data, at = pa.decompress(packed, 24 * n, "zstd"), 0
        for part, kind in zip(parts, (np.int64, np.int64, np.int32, np.int32), strict=True):
            part.append(np.frombuffer(data, kind, n, at))
            at += part[-1].nbytes
    shingles, sets, sizes, places = (np.concatenate(x) for x in parts)
    order = np.lexsort((sets, shingles))
    shingles, sets, sizes, places = (x[order] for x in (shingles, sets, sizes, places))
    new = np.ones(len(order), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (sets[1:] != sets[:-1])
    shingles, sets, sizes, places = (x[new] for x in (shingles, sets, sizes, places))
    same = shingles[1:] == shingles[:-1]
    keep = shingles < 0
    keep[1:] |= same
    keep[:-1] |= same
    return pa.table({"shingle": shingles[keep], "set": sets[keep], "n": sizes[keep], "place": places[keep]})


def _leading(listed: DataFrame) -> DataFrame:
    """``listed`` with only the first of the shingles that the same classes have; the others lead to the same pairs."""
    lists = listed.groupBy("shingle").agg(F.count("*").alias("sets"), F.bit_xor("set").alias("key"), F.bit_xor(F.xxhash64("set")).alias("other_key"))
    first = lists.groupBy("sets", "key", "other_key").agg(F.min(F.struct(F.col("shingle") < 0, "shingle")).alias("first"))
    return listed.join(first.select("first.shingle"), "shingle")


def _similar(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The pairs of texts that are similar; a bound from the counts in 64 ranges of hashes goes before the comparison."""
    for batch in pieces(batches, "text_a", BLOCK_BYTES):
        (a, first_a), (b, first_b) = shingle_sets(batch.column("text_a")), shingle_sets(batch.column("text_b"))
        rows = batch.num_rows
        sizes = np.diff(first_a) + np.diff(first_b)
        row_a, row_b = np.repeat(np.arange(rows), np.diff(first_a)), np.repeat(np.arange(rows), np.diff(first_b))
        ranges = [np.bincount(row * 64 + (x >> np.uint64(57)).astype(np.int64), minlength=rows * 64) for row, x in ((row_a, a), (row_b, b))]
        apart = np.abs(ranges[0] - ranges[1]).reshape(rows, 64).sum(axis=1)
        able = 100 * (sizes - apart) >= percent * (sizes + apart)
        a, row_a, b, row_b = a[able[row_a]], row_a[able[row_a]], b[able[row_b]], row_b[able[row_b]]
        keys, row = np.concatenate([a, b]), np.concatenate([row_a, row_b])
        order = np.lexsort((keys, row))
        keys, row = keys[order], row[order]
        common = np.bincount(row[1:][(keys[1:] == keys[:-1]) & (row[1:] == row[:-1])], minlength=rows)
        linked = able & (100 * common >= percent * (sizes - common))
        yield batch.select(["a", "b"]).filter(pa.array(linked))


def _build(table: pa.Table) -> pa.Table:
    built = FuseFilter.build(np.unique(table["key"].to_numpy().view(np.uint64)))
    return pa.table({"bucket": table["bucket"][:1], "filter": pa.array([built.to_bytes()], pa.binary())})


def keyed_rows(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows whose ``key`` (long) is in ``wanted``, and very few others; of rows with the same key, one.

    A filter of about 18 bits a key picks them where they are read, so all other rows stay there.
    """
    buckets = wanted.count() // FILTER_KEYS + 1
    filters = wanted.withColumn("bucket", F.pmod("key", F.lit(buckets))).groupBy("bucket").applyInArrow(_build, "bucket long, filter binary").collect()
    filters = rows.sparkSession.sparkContext.broadcast({r.bucket: FuseFilter.from_bytes(bytes(r.filter)) for r in filters})

    @F.arrow_udf("boolean")
    def is_wanted(keys: pa.Array) -> pa.Array:
        keys = keys.to_numpy(zero_copy_only=False)
        found, bucket = np.zeros(len(keys), bool), keys % buckets
        for number, own in filters.value.items():
            at = np.flatnonzero(bucket == number)
            found[at] = own.has(keys[at].view(np.uint64))
        return pa.array(found)

    return rows.where(is_wanted("key")).dropDuplicates(["key"])


def texts_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``key`` and ``text`` of the rows of ``docs`` whose key (from ``id`` and ``tie``) is in ``wanted``, and of very few others."""
    return keyed_rows(docs.select(_text_key("id", "tie"), "text"), wanted)


def _text_key(id: str, tie: str) -> Column:
    return F.xxhash64(id, tie).alias("key")


def _compare(pairs: DataFrame, docs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """The similar ones of these pairs of sets, by the whole texts of one document each. Texts are read only for pairs whose sketches allow it."""
    sets = members.groupBy("set").agg(F.first("sketch").alias("sketch"), F.first("n").alias("n"))
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("set").alias(side), F.col("sketch").alias(f"sketch_{side}"), F.col("n").alias(f"n_{side}")), side)
    pairs = pairs.select("a", "b", "sketch_a", "sketch_b", (F.col("n_a") + F.col("n_b")).alias("sizes"))
    pairs = materialize(pairs.mapInArrow(lambda batches: able_pairs(batches, percent), "a long, b long"))
    needed = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
    first = members.join(needed, "set").groupBy("set").agg(F.min(F.struct("id", "tie")).alias("first"))
    first = materialize(first.select("set", _text_key("first.id", "first.tie")))
    texts = texts_of(docs, first.select("key"))
    own = pairs
    for side in ("a", "b"):
        own = own.join(first.select(F.col("set").alias(side), F.col("key").alias(f"key_{side}")), side)
    for side in ("a", "b"):
        own = own.join(texts.select(F.col("key").alias(f"key_{side}"), F.col("text").alias(f"text_{side}")), f"key_{side}")
    own = own.select("a", "b", "text_a", "text_b")
    return materialize(own.mapInArrow(lambda batches: _similar(batches, percent), "a long, b long"))


def _open(listed: DataFrame, groups: DataFrame) -> tuple[DataFrame, float]:
    """The listings under shingles whose classes are in different groups, with these groups, and the pairs from different groups for each listing."""
    placed = listed.join(groups.withColumnRenamed("node", "set"), "set", "left").withColumn("component", F.coalesce("component", "set"))
    open_ = placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("shingle")
    placed = materialize(placed.join(open_, "shingle"))
    sizes = placed.groupBy("shingle", "component").agg(F.count("*").cast("double").alias("n")).groupBy("shingle").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("within"))
    return placed, sizes.agg(F.sum(F.col("n") * F.col("n") - F.col("within")) / 2 / F.sum("n")).first()[0] or 0.0


def near_sizes(a: Column, b: Column, percent: int) -> Column:
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """The id, number of shingles and group of every text; one row per row of ``docs``.

    Words are separated by spaces and the ASCII control characters from tab to
    carriage return, A-Z lower-cased. A text's set holds its distinct runs of
    five words; a shorter text is one run. Texts link if their sets share at
    least ``percent`` of their union. ``component_id`` is the smallest id that
    links lead to, the text's own included (null if all are null);
    ``n_shingles`` (long) is the size of the set. Null and empty texts have an
    empty set and link with nothing. Shingles are compared by 63-bit hashes.
    """
    own = docs.select(F.col(id).alias("id"), F.coalesce(text, F.lit("")).alias("text")).withColumn("tie", F.xxhash64("text"))
    kind = own.schema["id"].dataType.simpleString()
    spark = docs.sparkSession

    repeated = own.select("text").mapInArrow(_repeated, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    repeated = repeated.orderBy(F.desc("n"), "shingle").limit(FREQUENT).collect()
    frequencies = spark.sparkContext.broadcast(Frequencies(np.array([r.shingle for r in reversed(repeated)], np.int64).view(np.uint64)))
    members = materialize(own.mapInArrow(lambda batches: _classes(batches, frequencies.value), f"id {kind}, tie long, n long, set long, sketch binary"))
    buckets = (members.agg(F.sum("n")).first()[0] or 0) // BUCKET_SHINGLES + 1
    listed = own.select("text").mapInArrow(lambda batches: _list_prefixes(batches, frequencies.value, percent, buckets), "bucket int, n int, packed binary")
    listed = materialize(listed.groupBy("bucket").applyInArrow(_shared, "shingle long, set long, n int, place int"))
    listed = materialize(_leading(listed))

    pivots = listed.groupBy("shingle").agg(F.min(F.struct("set", "n")).alias("pivot"))
    pairs = listed.join(pivots, "shingle").where((F.col("set") != F.col("pivot.set")) & near_sizes(F.col("n"), F.col("pivot.n"), percent))
    links = _compare(pairs.select(F.col("pivot.set").alias("a"), F.col("set").alias("b")).distinct(), own, members, percent)
    groups = connected_components(links)

    placed, possible, before, draw = *_open(listed, groups), None, 0
    # Each further draw must halve the pairs that are left, so there are few.
    while possible > PAIRS_A_LISTING and (before is None or 2 * possible * placed.count() < before):
        before, draw = possible * placed.count(), draw + 1
        pivots = placed.groupBy("shingle").agg(F.min_by(F.struct("set", "n", "component"), F.xxhash64("set", "shingle", F.lit(draw))).alias("pivot"))
        pairs = placed.join(pivots, "shingle").where((F.col("component") != F.col("pivot.component")) & near_sizes(F.col("n"), F.col("pivot.n"), percent))
        pairs = pairs.select(F.least("set", "pivot.set").alias("a"), F.greatest("set", "pivot.set").alias("b")).distinct()
        links = links.unionByName(_compare(pairs, own, members, percent))
        groups = connected_components(links)
        placed, possible = _open(listed, groups)
    a, b = placed.alias("a"), placed.alias("b")
    needed = F.ceil((F.col("a.n") + F.col("b.n")) * percent / (100 + percent))
    able = F.least(F.col("a.n") - F.col("a.place"), F.col("b.n") - F.col("b.place")) >= needed
    pairs = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.set") < F.col("b.set")) & (F.col("a.component") != F.col("b.component")) & near_sizes(F.col("a.n"), F.col("b.n"), percent) & able)
    links = links.unionByName(_compare(pairs.select(F.col("a.set").alias("a"), F.col("b.set").alias("b")).distinct(), own, members, percent))

    groups = connected_components(links).withColumnRenamed("node", "set")
    least = members.where("n > 0").groupBy("set").agg(F.min("id").alias("id")).join(groups, "set", "left").withColumn("component", F.coalesce("component", "set"))
    least = least.join(least.groupBy("component").agg(F.min("id").alias("component_id")), "component").select("set", "component_id")
    linked = members.where("n > 0").join(least, "set").select("id", "n", "component_id")
    alone = members.where("n = 0").select("id", "n", F.col("id").alias("component_id"))
    return linked.unionByName(alone).select(F.col("id").alias(id), F.col("n").alias("n_shingles"), "component_id")
