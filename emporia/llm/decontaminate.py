"""Benchmark decontamination: find and cut test phrases out of training texts.

Every phrase of ``window`` consecutive words of a benchmark item is looked for
in every training text. A shard of texts (about 8 MB) becomes an FM-index over
the benchmark's vocabulary: stretches of other words, which no phrase can
cross, are left out. All phrases are searched backwards at once, their
occurrences located from sampled suffix positions, and overlapping ones merged.

Shards are indexed where they are read, so the texts are never shuffled. The
phrases travel to the shards in blocks of at most ``BLOCK_BYTES`` of benchmark
text, one pass over the documents for each block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from emporia.llm.fm_index import BREAK, FMIndex
from emporia.llm.words import ALPHANUMERIC, Words, find_words, pieces

WINDOW = 10
BLOCK_BYTES = 16 << 20

SPANS = "array<struct<start:int,end:int>>"


class Phrases:
    """The distinct phrases of some benchmark items, as symbols of their vocabulary."""

    def __init__(self, ids: list[str | None], texts: list[str | None], window: int):
        words = find_words(pa.array(texts, pa.string()), ALPHANUMERIC, fold=True)
        self.ids = np.array(ids, dtype=object)
        self.vocabulary, symbols = np.unique(words.hashes, return_inverse=True)
        symbols = symbols + 1
        by_length: dict[int, tuple[list[np.ndarray], list[int]]] = {}
        for item, (start, end) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
            length = min(window, int(end - start))
            if length:
                found, owners = by_length.setdefault(length, ([], []))
                rows = np.lib.stride_tricks.sliding_window_view(symbols[start:end], length)
                found.append(rows)
                owners.extend([item] * len(rows))
        self.lengths = {}
        for length, (found, owners) in sorted(by_length.items()):
            distinct, phrase = np.unique(np.concatenate(found), axis=0, return_inverse=True)
            pairs = np.unique(np.stack([phrase.ravel(), np.array(owners)], axis=1), axis=0)
            self.lengths[length] = distinct, np.searchsorted(pairs[:, 0], np.arange(len(distinct) + 1)), pairs[:, 1]
        self.shortest = min(self.lengths, default=0)
        self.likely = np.zeros(1 << 20, bool)
        self.likely[self.vocabulary >> np.uint64(44)] = True

    def symbols(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's symbol; BREAK for those that no item has."""
        out = np.full(len(hashes), BREAK)
        likely = np.flatnonzero(self.likely[hashes >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.vocabulary, hashes[likely]), len(self.vocabulary) - 1)
        out[likely] = np.where(self.vocabulary[at] == hashes[likely], at + 1, BREAK)
        return out


def _stretches(symbols: np.ndarray, first: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Known words in stretches long enough to hold a phrase, a BREAK after each, and every word's number."""
    known = np.concatenate([symbols != BREAK, [False]])
    edge = np.diff(known, prepend=False)
    starts = np.unique(np.concatenate([np.flatnonzero(edge & known), first[:-1][known[first[:-1]]]]))
    stops = np.flatnonzero(edge & ~known)
    ends = np.minimum(stops[np.searchsorted(stops, starts, "right")] if len(starts) else starts, np.append(starts[1:], len(symbols)))
    long = ends - starts >= shortest
    starts, sizes = starts[long], (ends - starts)[long]
    begins = np.cumsum(sizes + 1) - sizes - 1
    numbers = np.arange(int((sizes + 1).sum())) + np.repeat(starts - begins, sizes + 1)
    text = symbols[np.minimum(numbers, len(symbols) - 1)]
    text[begins + sizes] = BREAK
    return text, numbers


def find_phrases(words: Words, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Which words lie in an occurrence of a phrase, and the distinct (text, item) pairs that share one."""
    hit = np.zeros(len(words.hashes) + 1, np.int64)
    pairs = [np.zeros((0, 2), np.int64)]
    if phrases.lengths and len(words.hashes):
        text, numbers = _stretches(phrases.symbols(words.hashes), words.first, phrases.shortest)
        if len(text):
            index, text_of = FMIndex(text), words.text_of()
            for length, (distinct, begins, items) in phrases.lengths.items():
                low, high = index.search(distinct)
                counts = high - low
                phrase = np.repeat(np.arange(len(distinct)), counts)
                rows = np.arange(len(phrase)) + np.repeat(low - np.cumsum(counts) + counts, counts)
                at = numbers[index.locate(rows)]
                np.add.at(hit, at, 1)
                np.add.at(hit, at + length, -1)
                found = np.unique(np.stack([text_of[at], phrase], axis=1), axis=0)
                owners = np.diff(begins)[found[:, 1]]
                which = np.arange(int(owners.sum())) + np.repeat(begins[found[:, 1]] - np.cumsum(owners) + owners, owners)
                pairs.append(np.stack([np.repeat(found[:, 0], owners), items[which]], axis=1))
    return np.cumsum(hit[:-1]) > 0, np.unique(np.concatenate(pairs), axis=0)


def _merged(own: list[dict] | None, more: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted([(x["start"], x["end"]) for x in own or []] + more):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def _search(batches: Iterator[pa.RecordBatch], column: str, phrases: Phrases, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, column):
        words = find_words(batch.column(column), ALPHANUMERIC, fold=True)
        hit, pairs = find_phrases(words, phrases)
        spans, items = batch.column("hit_spans").to_pylist(), batch.column("hit_items").to_pylist()
        edge = np.diff(np.concatenate([[0], hit, [0]]).astype(np.int8))
        starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        found: dict[int, list[tuple[int, int]]] = {}
        for start, end in zip(starts, ends, strict=True):
            while start < end:
                text = int(np.searchsorted(words.first, start, "right")) - 1
                stop = min(end, words.first[text + 1])
                found.setdefault(text, []).append((int(start - words.first[text]), int(stop - words.first[text])))
                start = stop
        for text, more in found.items():
            spans[text] = [{"start": s, "end": e} for s, e in _merged(spans[text], more)]
        for text, item in pairs:
            if phrases.ids[item] is not None:
                items[text] = [*(items[text] or []), phrases.ids[item]]
        columns = {name: batch.column(name) for name in batch.schema.names}
        columns |= {"n_words": pa.array(np.diff(words.first), pa.int64()), "hit_spans": pa.array(spans, schema.field("hit_spans").type), "hit_items": pa.array(items, pa.list_(pa.string()))}
        yield pa.RecordBatch.from_arrays([columns[name].cast(schema.field(name).type) for name in schema.names], schema=schema)


def find_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` with the places where a benchmark phrase occurs.

    Words are runs of digits, ASCII letters (A-Z lower-cased) and non-ASCII
    characters. A phrase is ``window`` consecutive words of an item, or the
    whole item if it has fewer. Adds ``n_words`` (long), ``hit_spans`` (merged
    word ranges, end exclusive) and ``hit_items`` (ids, as strings, of the
    items with a phrase in the text); the last two are empty arrays for a clean
    text. Every row stays, repeated ones too; a null or empty text has no words
    and no hits, and so has an item. Phrases of items without an id count as
    hits too, but add nothing to ``hit_items``. Columns of ``docs`` with these
    names are replaced.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text") + F.coalesce(F.octet_length("id"), F.lit(0)))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    out = docs.drop("n_words", "hit_spans", "hit_items").withColumns({"n_words": F.lit(0).cast("long"), "hit_spans": F.expr(f"cast(array() as {SPANS})"), "hit_items": F.expr("cast(array() as array<string>)")})
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in out.schema])
    arrow = to_arrow_schema(schema)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        phrases = docs.sparkSession.sparkContext.broadcast(Phrases([r.id for r in rows], [r.text for r in rows], window))
        out = out.mapInArrow(lambda batches, phrases=phrases: _search(batches, text, phrases.value, arrow), schema)
    return out.withColumn("hit_items", F.array_distinct("hit_items"))


def _cut(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, column):
        hit = pc.greater(pc.list_value_length(batch.column("hit_spans")), 0)
        if pc.any(hit).as_py():
            texts = batch.column(column).to_pylist()
            for i in np.flatnonzero(hit.to_numpy(zero_copy_only=False)):
                words, data = find_words(pa.array([texts[i]]), ALPHANUMERIC, fold=True), texts[i].encode()
                kept, at = [], 0
                for span in batch.column("hit_spans")[int(i)].as_py():
                    kept.append(data[at : words.starts[span["start"]]].decode().strip())
                    at = words.ends[span["end"] - 1]
                kept.append(data[at:].decode().strip())
                texts[i] = "\n".join(x for x in kept if x)
            batch = batch.set_column(batch.schema.get_field_index(column), column, pa.array(texts, batch.schema.field(column).type))
        yield batch


def cut_contamination(found: DataFrame, text: str = "text") -> DataFrame:
    """The result of ``find_contamination`` with the hit words cut out of its texts; line breaks join what is left."""
    return found.mapInArrow(lambda batches: _cut(batches, text), found.schema)
