"""Fuzzy line deduplication: of lines that are nearly equal anywhere in the corpus, the first stays.

Each distinct line gets a MinHash signature of its runs of five bytes; lines
that agree in one of ``BANDS`` bands of ``ROWS`` values are candidates, which
finds pairs with a Jaccard index of 0.8 in more than 99 of 100 cases. The exact
index of their sets decides, and links join lines into groups.

Most lines share no band with another of their size. Only hashes are moved to
find those that do, and only their texts are then read again. A band's lines are
first compared with one of them, which gathers large groups in a linear number
of comparisons; then those still in different groups are compared in pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.llm.components import connected_components
from emporia.llm.jaccard_join import able_pairs, keyed_rows, near_sizes
from emporia.llm.words import mix, pieces, text_bytes
from emporia.session import materialize, stored

SHINGLE = 5
PERCENT = 80
BANDS = 10
ROWS = 4
#: Bytes of lines that are handled at once; their sets then fit a core's cache while they are sorted.
BLOCK_BYTES = 64 << 10
#: Bands of lines that are searched for equal ones at once, on average, and that are dealt to these searches at once.
BUCKET_BANDS, DEALT = 1_000_000, 1 << 18
#: Ranges of hashes in which the runs of a line are counted.
RANGES = 64
#: Stands after each line, so that its last runs are whole and a short line has some.
PADDING = "\0" * (SHINGLE - 1)

_FACTORS = np.random.default_rng(6).integers(0, 1 << 31, (2, BANDS * ROWS), dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def _shingles(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of bytes of padded lines, and where those of each line begin."""
    data, offsets = text_bytes(lines)
    sizes = np.diff(offsets) - SHINGLE + 1
    runs = np.zeros(max(0, len(data) - SHINGLE + 1), np.uint64)
    for i in range(SHINGLE):
        runs = runs << np.uint64(8) | data[i : i + len(runs)]
    first = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(first[-1]) + np.repeat(offsets[:-1] - first[:-1], sizes)
    return (mix(runs[at]) >> np.uint64(32)).astype(np.uint32), first


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text", BLOCK_BYTES):
        runs = _sets(batch.column("text"))
        first = np.searchsorted(runs, np.arange(batch.num_rows + 1, dtype=np.uint64) << np.uint64(32))
        runs = runs.astype(np.uint32)
        least = np.stack([np.minimum.reduceat(runs * a + b, first[:-1]) for a, b in _FACTORS.T], axis=1).astype(np.uint64)
        keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (batch.num_rows, BANDS))
        for i in range(ROWS):
            keys = mix(keys + least[:, i::ROWS][:, :BANDS] * np.uint64(0x9E3779B97F4A7C15))
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(batch.column("line").to_numpy(), BANDS)), pa.array(np.repeat(np.diff(first), BANDS)), pa.array(keys.ravel().view(np.int64))], ["line", "n", "band"])


def _distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches with each of their lines once."""
    for batch in batches:
        yield batch.take(pa.array(np.unique(batch.column("line").to_numpy(), return_index=True)[1]))


def _deal(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``_bands``, packed by the bucket of their band."""
    held: list[pa.RecordBatch] = []
    for batch in chain(batches, [None]):
        if batch is not None:
            held.append(batch)
        if not held or batch is not None and sum(x.num_rows for x in held) < DEALT:
            continue
        line, n, band = (np.concatenate([x.column(c).to_numpy() for x in held]) for c in ("line", "n", "band"))
        held, bucket = [], (band.view(np.uint64) % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        columns = [x[order] for x in (band, line, n.astype(np.int32))]
        edges = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1)).tolist()
        packed = [[x[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)] for x in columns]
        yield pa.RecordBatch.from_arrays([pa.array(bucket[order][edges[:-1]]), *(pa.array(x, pa.binary()) for x in packed)], ["bucket", "bands", "lines", "sizes"])


def _shared(table: pa.Table, percent: int) -> pa.Table:
    """The lines of a bucket that share a band with a line of about their size, and one of middle size for each band."""
    unpack = lambda column, kind: np.frombuffer(b"".join(table[column].to_pylist()), kind)
    band, line, n = unpack("bands", np.int64), unpack("lines", np.int64), unpack("sizes", np.int32).astype(np.int64)
    order = np.lexsort((line, n, band))
    band, line, n = band[order], line[order], n[order]
    new = np.ones(len(order), bool)
    new[1:] = (band[1:] != band[:-1]) | (line[1:] != line[:-1])
    band, line, n = band[new], line[new], n[new]
    near = (band[1:] == band[:-1]) & (100 * n[:-1] >= percent * n[1:])
    keep = np.zeros(len(band), bool)
    keep[1:] |= near
    keep[:-1] |= near
    band, line, n = band[keep], line[keep], n[keep]
    first = np.flatnonzero(np.diff(band, prepend=~band[:1]))
    lines = np.diff(first, append=len(band))
    middle = np.repeat(first + lines // 2, lines)
    return pa.table({"band": band, "line": line, "n": n, "pivot": line[middle], "pivot_n": n[middle]})


def _sets(lines: pa.Array) -> np.ndarray:
    """The distinct runs of each line, with the line's number in the upper half."""
    runs, first = _shingles(lines)
    runs = np.sort(np.repeat(np.arange(len(lines), dtype=np.uint64) << np.uint64(32), np.diff(first)) | runs)
    new = np.ones(len(runs), bool)
    np.not_equal(runs[1:], runs[:-1], out=new[1:])
    return runs[new]


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines with the size of their sets, and how many of these runs fall in each of ``RANGES`` ranges, up to 255."""
    for batch in pieces(batches, "text", BLOCK_BYTES):
        runs, rows = _sets(batch.column("text")), batch.num_rows
        counts = np.bincount(((runs >> np.uint64(32)) * np.uint64(RANGES) + runs % np.uint64(RANGES)).astype(np.int64), minlength=rows * RANGES).reshape(rows, RANGES)
        sketches = pa.array([x.tobytes() for x in np.minimum(counts, 255).astype(np.uint8)], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("text"), pa.array(counts.sum(axis=1)), sketches], ["line", "text", "n", "sketch"])


def _similar(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text_a", BLOCK_BYTES):
        a, b = _sets(batch.column("text_a")), _sets(batch.column("text_b"))
        count = lambda x: np.bincount((x >> np.uint64(32)).astype(np.int64), minlength=batch.num_rows)
        both = np.sort(np.concatenate([a, b]))
        common = count(both[1:][both[1:] == both[:-1]])
        yield batch.select(["a", "b"]).filter(pa.array(100 * common >= percent * (count(a) + count(b) - common)))


def _compare(pairs: DataFrame, lines: DataFrame, percent: int) -> DataFrame:
    """The similar ones of these pairs. Sketches rule out most others, so that few texts are moved."""
    pairs = pairs.distinct()
    for side in ("a", "b"):
        pairs = pairs.join(lines.select(F.col("line").alias(side), F.col("sketch").alias(f"sketch_{side}"), F.col("n").alias(f"n_{side}")), side)
    pairs = pairs.select("a", "b", "sketch_a", "sketch_b", (F.col("n_a") + F.col("n_b")).alias("sizes"))
    pairs = stored(pairs.mapInArrow(lambda batches: able_pairs(batches, percent), "a long, b long"))
    texts = lines.select("line", "text").join(pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct(), "line", "left_semi")
    own = pairs.join(texts.select(F.col("line").alias("a"), F.col("text").alias("text_a")), "a")
    own = own.join(texts.select(F.col("line").alias("b"), F.col("text").alias("text_b")), "b").select("a", "b", "text_a", "text_b")
    return materialize(own.mapInArrow(lambda batches: _similar(batches, percent), "a long, b long"))


def line_groups(lines: DataFrame, percent: int = PERCENT, total: int | None = None) -> DataFrame:
    """``line`` and ``component`` of the lines (``line``, a long key, and padded ``text``) that have near copies.

    Rows with the same key are one line. ``total`` is the number of rows, if known.
    """
    buckets = (lines.count() if total is None else total) * BANDS // BUCKET_BANDS + 1
    listed = lines.mapInArrow(lambda batches: _deal(_bands(_distinct(batches)), buckets), "bucket int, bands binary, lines binary, sizes binary")
    listed = stored(listed.groupBy("bucket").applyInArrow(lambda table: _shared(table, percent), "band long, line long, n long, pivot long, pivot_n long"))
    wanted = materialize(listed.select(F.col("line").alias("key")).distinct())
    lines = keyed_rows(lines.select(F.col("line").alias("key"), "text"), wanted)
    lines = stored(lines.mapInArrow(_sketched, "line long, text string, n long, sketch binary"))
    pairs = listed.where((F.col("line") != F.col("pivot")) & near_sizes(F.col("n"), F.col("pivot_n"), percent))
    links = _compare(pairs.select(F.least("line", "pivot").alias("a"), F.greatest("line", "pivot").alias("b")), lines, percent)
    # Groups are few next to lines. Stored, their size is known, and the lines aren't shuffled for them.
    groups = stored(connected_components(links).withColumnRenamed("node", "line"))
    placed = listed.join(groups, "line", "left").withColumn("component", F.coalesce("component", "line"))
    open_ = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("band")
    placed = stored(placed.join(open_, "band").where("line != pivot"))
    a, b = placed.alias("a"), placed.alias("b")
    near = near_sizes(F.col("a.n"), F.col("b.n"), percent)
    pairs = a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.line") < F.col("b.line")) & (F.col("a.component") != F.col("b.component")) & near)
    links = links.unionByName(_compare(pairs.select(F.col("a.line").alias("a"), F.col("b.line").alias("b")), lines, percent))
    return stored(connected_components(links).withColumnRenamed("node", "line"))


def find_repeated_lines(docs: DataFrame, id: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """``docs`` with ``n_lines`` and ``repeated_lines``, the numbers (from 0) of lines with an earlier near copy.

    Lines end at line feeds; white space around them doesn't count, and blank
    lines are never repeats. Lines are near copies if their sets of runs of five
    bytes share at least ``percent`` of their union, or if a chain of such lines
    joins them. Earlier means a smaller id (null first), then a smaller number.
    Null and empty texts have one blank line. All rows stay; rows repeated with
    the same id and text count once and get the same result. Columns of
    ``docs`` with the new names are replaced.
    """
    keys = {"_id": F.col(id), "_tie": F.xxhash64(F.coalesce(text, F.lit("")))}
    own = docs.drop("n_lines", "repeated_lines").withColumns(keys).withColumn("n_lines", F.size(F.split(F.coalesce(text, F.lit("")), "\n")))
    rows = own.select("_id", "_tie", F.posexplode(F.split(F.coalesce(text, F.lit("")), "\n")).alias("number", "text"))
    rows = rows.withColumn("text", F.trim("text")).where("text != ''").withColumn("line", F.xxhash64("text"))
    places = stored(rows.select("_id", "_tie", "number", "line"))

    groups = line_groups(rows.select("line", F.concat("text", F.lit(PADDING)).alias("text")), percent, places.count())
    places = places.join(groups, "line", "left").withColumn("component", F.coalesce("component", "line"))
    first = places.groupBy("component").agg(F.min(F.struct("_id", "_tie", "number")).alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    repeats = places.join(first, "component").where(~F.struct("_id", "_tie", "number").eqNullSafe(F.col("first")))
    repeats = repeats.groupBy(F.col("_id").alias("id_"), F.col("_tie").alias("tie_")).agg(F.array_sort(F.collect_set("number")).alias("repeated_lines"))
    own = own.join(repeats, own._id.eqNullSafe(repeats.id_) & (own._tie == repeats.tie_), "left").drop("_id", "_tie", "id_", "tie_")
    return own.withColumn("repeated_lines", F.coalesce("repeated_lines", F.expr("cast(array() as array<int>)")))


def remove_repeated_lines(found: DataFrame, text: str = "text") -> DataFrame:
    """The result of ``find_repeated_lines`` with those lines taken out of its texts."""
    kept = F.filter(F.split(text, "\n"), lambda line, number: ~F.array_contains("repeated_lines", number))
    return found.withColumn(text, F.when(F.size("repeated_lines") > 0, F.array_join(kept, "\n")).otherwise(F.col(text)))
