"""Stretches of a text that repeat the same words over and over.

A run with period p that is at least three periods long holds three words p apart
that start at a multiple of p. Such triples of equal words are the candidates for
every p; over all p their number grows like n log n. How far a candidate's period
holds to either side is answered by a grammar of the words (``recompression``). Texts
are searched many at a time, longest first, so that a period is only tried on texts
that are long enough for it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from emporia.llm.recompression import Grammar
from emporia.llm.words import BLANK_SEPARATED, Words, find_words, joined, mix, pieces

#: A run has at least so many words and so many periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3
BLOCK_BYTES = 1 << 21


def _laid_out(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of all texts, longest text first, with names of their own between them; the texts in that order, and where each begins."""
    sizes = np.diff(words.first)
    order = np.argsort(-sizes, kind="stable")
    begins = np.cumsum(sizes[order] + 1) - sizes[order]
    names = mix(np.arange(len(words.hashes) + len(sizes) + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1))
    before, each = np.cumsum(sizes[order]) - sizes[order], np.arange(len(words.hashes))
    names[np.repeat(begins - before, sizes[order]) + each] = words.hashes[np.repeat(words.first[order] - before, sizes[order]) + each]
    return names, order, begins


def find_runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, start, length and period of every run, ordered by text, start and period."""
    names, order, begins = _laid_out(words)
    sizes = np.diff(words.first)[order]
    grammar = Grammar(names)
    periods = np.arange(1, int(sizes.max(initial=0)) // LEAST_PERIODS + 1)
    texts = np.searchsorted(-sizes, -np.maximum(LEAST_WORDS, LEAST_PERIODS * periods), "right")
    periods = periods[texts > 0]
    ends = (begins + sizes)[texts[texts > 0] - 1]
    counts = np.maximum(0, (ends - 1 - (LEAST_PERIODS - 1) * periods) // periods + 1)
    total, found, at = np.cumsum(counts), [], 0
    known_period, known_end = np.ones(len(names), np.int64), np.zeros(len(names), np.int64)
    while at < len(periods):
        to = max(at + 1, int(np.searchsorted(total, total[at] - counts[at] + len(names), "right")))
        p = np.repeat(periods[at:to], counts[at:to])
        i = (np.arange(len(p)) - np.repeat(np.cumsum(counts[at:to]) - counts[at:to], counts[at:to])) * p
        same = np.flatnonzero((names[i] == names[i + p]) & (names[i] == names[i + 2 * p]))
        i, p = i[same], p[same]
        # Multiples of a run's period lead to the same run again.
        new = (known_end[i] <= i + 2 * p) | (p % known_period[i] != 0)
        i, p = i[new], p[new]
        start = i - grammar.extend(i - 1, i + p - 1, -1)
        end = i + p + grammar.extend(i, i + p)
        long = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * p)
        runs = np.unique(np.stack([start, end, p], 1)[long], axis=0)
        for s, e, q in runs[::-1].tolist():
            known_period[s:e], known_end[s:e] = q, e
        found.append(runs)
        at = to
    runs = np.concatenate([np.zeros((0, 3), np.int64), *found])
    runs = runs[np.lexsort(runs.T[::-1])]
    if len(runs):
        runs = runs[np.concatenate([[True], (runs[1:, :2] != runs[:-1, :2]).any(1)])]
    text = np.searchsorted(begins, runs[:, 0], "right") - 1
    start, length, period = runs[:, 0] - begins[text], runs[:, 1] - runs[:, 0], runs[:, 2]
    by = np.lexsort((period, start, order[text]))
    return order[text][by], start[by], length[by], period[by]


def _collapse(batches: Iterator[pa.RecordBatch], column: str, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, column, BLOCK_BYTES):
        words = find_words(batch.column(column), BLANK_SEPARATED, fold=False)
        text, start, length, period = find_runs(words)
        begin = words.first[text] + start
        edges = np.bincount(begin + period, minlength=len(words.hashes) + 1) - np.bincount(begin + length, minlength=len(words.hashes) + 1)
        kept = np.cumsum(edges)[:-1] == 0
        first = np.concatenate([[0], np.cumsum(kept)])[words.first]
        data, begins = joined(Words(words.data, words.starts[kept], words.ends[kept], words.hashes[kept], first))
        data = memoryview(data)
        texts = [bytes(data[a : max(a, b - 1)]) for a, b in zip(begins[first[:-1]].tolist(), begins[first[1:]].tolist(), strict=True)]
        runs = pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], ["start", "length", "period"])
        lists = pa.ListArray.from_arrays(np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32), runs)
        columns = {name: batch.column(name) for name in batch.schema.names}
        columns |= {"n_words": pa.array(np.diff(words.first)), "runs": lists, "collapsed_text": pa.array(texts, pa.binary()).cast(pa.string())}
        yield pa.RecordBatch.from_arrays([columns[f.name].cast(f.type) for f in schema], schema=schema)


def collapse_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the periodic runs of each text, and the text with one period left of each.

    Words are separated by spaces and the ASCII control characters from tab to
    carriage return. A run is a stretch of words whose smallest period is ``period``,
    at least 24 words and three periods long, that no neighbouring word extends.
    ``runs`` lists start (word number from 0), length and period (long), by start,
    then period. ``collapsed_text`` leaves out each word that some run holds after
    its first period; the others are joined by one space. ``n_words`` counts all words.

    All rows stay, repeated ones too; a null or empty text has no words and no
    runs. Columns of ``docs`` with these names are replaced.
    """
    own = docs.drop("n_words", "runs", "collapsed_text")
    added = T.StructType.fromDDL("n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed_text string")
    schema = T.StructType([*(T.StructField(f.name, f.dataType) for f in own.schema), *added])
    arrow = to_arrow_schema(schema)
    return own.mapInArrow(lambda batches: _collapse(batches, text, arrow), schema)
