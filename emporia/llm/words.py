"""Words of whole Arrow text columns, found and hashed with numpy.

Texts stay UTF-8 bytes: all separators are ASCII, so byte classes are enough.
A word's 64-bit hash depends on its bytes alone; two different words share one
with a probability of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEGMENT = 1 << 21
_BASE = 0x9E3779B97F4A7C17
_BYTES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)

FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32

#: Everything but a space and the control characters tab to carriage return.
BLANK_SEPARATED = np.ones(256, dtype=bool)
BLANK_SEPARATED[[0x20, *range(0x09, 0x0E)]] = False

#: Digits, lower-case ASCII letters and all non-ASCII characters, of folded bytes.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


@dataclass
class Words:
    """Words of a run of texts: ``first[i]:first[i + 1]`` are those of text i."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def text_of(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def pieces(batches: Iterator[pa.RecordBatch], column: str, most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows whose texts hold about ``most`` bytes; a longer text comes alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + most, "right")))
            yield batch.slice(at, to - at)
            at = to


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins; null counts as empty."""
    texts = pa.concat_arrays([pc.fill_null(texts.cast(pa.large_string()), "")])
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    base, inverse = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    base[0] = inverse[0] = 1
    return np.multiply.accumulate(base), np.multiply.accumulate(inverse)


def hash_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of these ranges of bytes (in order), by running sums over segments of the data."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, base + SEGMENT, "right")))
        part = data[base : ends[to - 1]]
        powers, inverses = _powers(max(SEGMENT, 1 << int(len(part)).bit_length()))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTES[part] * powers[: len(part)], out=sums[1:])
        s, e = starts[at:to] - base, ends[at:to] - base
        out[at:to] = mix((sums[e] - sums[s]) * inverses[s] + (e - s).astype(np.uint64))
        at = to
    return out


def find_words(texts: pa.Array, word: np.ndarray, fold: bool) -> Words:
    """All words of the texts. ``word``: which bytes are part of one; ``fold``: lower-case A-Z first."""
    data, offsets = text_bytes(texts)
    if fold:
        data = FOLD[data]
    inside = word[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    if len(data):
        before[offsets[:-1][offsets[:-1] < len(data)]] = False
        after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return Words(data, starts, ends, hash_bytes(data, starts, ends), np.searchsorted(starts, offsets))


def span_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of all values of each of these ranges, which may differ in length."""
    powers, inverses = _powers(max(SEGMENT, 1 << len(hashes).bit_length()))
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers[: len(hashes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def run_hashes(hashes: np.ndarray, at: np.ndarray | slice, length: int) -> np.ndarray:
    """A hash for the runs of ``length`` consecutive values that begin at these places."""
    powers, inverses = _powers(max(SEGMENT, 1 << len(hashes).bit_length()))
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers[: len(hashes)], out=sums[1:])
    return mix((sums[length:][at] - sums[: len(sums) - length][at]) * inverses[: len(sums) - length][at])


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` consecutive values."""
    return run_hashes(hashes, slice(None), length) if len(hashes) >= length else hashes[:0]


def windows_inside(first: np.ndarray, length: int) -> np.ndarray:
    """Which runs of ``length`` words, by first word, lie within one text."""
    n = int(first[-1])
    inside = np.zeros(max(0, n - length + 1), bool)
    ends = np.repeat(first[1:], np.diff(first))[: len(inside)]
    inside[:] = np.arange(len(inside)) + length <= ends
    return inside


def joined(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all words with a space after each, and where each word begins in them."""
    sizes = words.ends - words.starts + 1
    begins = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=begins[1:])
    at = np.arange(begins[-1]) + np.repeat(words.starts - begins[:-1], sizes)
    out = words.data[np.minimum(at, len(words.data) - 1)]
    out[begins[1:] - 1] = 32
    return out, begins
