"""Sampled subword segmentations: distinct ones for each text, with scores, and back.

Every way to cut a text into pieces of a SentencePiece vocabulary is a path
through a lattice; its probability is the product of its pieces' weights, scaled
to one. The most probable perturbed paths (Gumbel noise on the log-probability)
are a sample without replacement. An A-star search finds them from the top: a
set of paths is split at the first piece where they leave the best path found,
each part draws its own maximum below that of the whole, and the best open part
comes next. All texts of a block are searched together.

Noise comes from hashes of a row's key, so a row gets the same segmentations
wherever and whenever it is processed.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from sentencepiece import SentencePieceProcessor

from emporia.llm.words import mix, pieces

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
BLOCK_BYTES = 1 << 16
#: Pieces that are decoded at once, and rows of lattices that are copied at once.
DECODED, ROWS = 1 << 15, 1 << 14
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")

_BASE = np.uint64(0x9E3779B97F4A7C15)
#: Spreads the numbers of runs over all upper bits.
_SPREAD = np.uint64(0xD1342543DE82EF95)


def read_model(path: str | None = None) -> bytes:
    """A SentencePiece model file; the default is ``MODEL`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return file.read()


def _runs(symbols: np.ndarray, longest: int) -> Iterator[np.ndarray]:
    """A number for each run of 1, 2, ... ``longest`` symbols."""
    out = symbols.astype(np.uint64) + np.uint64(1)
    for length in range(1, longest + 1):
        yield out
        out = out[:-1] * _BASE + symbols[length:] + np.uint64(1)


class Vocabulary:
    """The pieces of a model, by length and hash, with log-weights by Zipf's law of their ranks."""

    def __init__(self, model: bytes):
        own = SentencePieceProcessor(model_proto=model)
        self.texts, self.bytes, by_length = [], {}, {}
        for i in range(own.vocab_size()):
            piece = own.id_to_piece(i)
            if own.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                self.texts.append(bytes([int(piece[3:5], 16)]))
                continue
            plain = not (own.is_control(i) or own.is_unknown(i) or own.is_unused(i))
            self.texts.append(piece.replace(SPACE, " ").encode() if plain else b"")
            if plain:
                by_length.setdefault(len(piece), []).append((piece, i, -np.log(10 - own.get_score(i))))
        self.longest = max(by_length)
        self.tables = {}
        for length, found in by_length.items():
            symbols = np.frombuffer("".join(p for p, _, _ in found).encode("utf-32-le"), np.uint32).reshape(-1, length)
            keys = next(h for i, h in enumerate(_runs(symbols.ravel(), length), 1) if i == length)[::length] * _SPREAD
            order = np.argsort(keys)
            likely = np.zeros(1 << 18, bool)
            likely[keys >> np.uint64(46)] = True
            self.tables[length] = keys[order], np.array([i for _, i, _ in found], np.int32)[order], np.array([w for _, _, w in found])[order], likely
        self.byte_weight = -np.log(10.0 + own.vocab_size())


@dataclass
class Lattices:
    """For each character of distinct words: the piece of each length that begins there, its probability, and that of all up to it."""

    symbols: np.ndarray
    ids: np.ndarray
    chance: np.ndarray
    cumulated: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def lattices(words: list[str], vocabulary: Vocabulary) -> Lattices:
    symbols = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes)
    left = np.repeat(ends, sizes) - np.arange(len(symbols))
    most = min(vocabulary.longest, int(left.max(initial=1)))
    matches = {}
    for length, found in enumerate(_runs(symbols, most), 1):
        if length in vocabulary.tables:
            keys, own, weight, likely = vocabulary.tables[length]
            found = found * _SPREAD
            at = np.flatnonzero(likely[found >> np.uint64(46)] & (left[: len(found)] >= length))
            where = np.minimum(np.searchsorted(keys, found[at]), len(keys) - 1)
            same = keys[where] == found[at]
            if same.any():
                matches[length] = at[same], own[where[same]], weight[where[same]]
    most = vocabulary.longest
    ids, weights = np.full((len(symbols), most), -1, np.int32), np.full((len(symbols), most), -np.inf)
    for length, (at, own, weight) in matches.items():
        ids[at, length - 1], weights[at, length - 1] = own, weight
    missing = np.flatnonzero(ids[:, 0] < 0)
    weights[missing, 0] = vocabulary.byte_weight * (1 + np.sum(symbols[missing, None] >= np.array([0x80, 0x800, 0x10000]), axis=1))
    ahead, cumulated, chances = np.zeros(len(symbols)), np.ones((len(symbols), most), np.float32), np.zeros((len(symbols), most))
    order = np.argsort(left.astype(np.uint16) if left.max(initial=0) < 1 << 16 else left, kind="stable")
    edges = np.searchsorted(left[order], np.arange(1, int(left.max(initial=0)) + 2))
    for distance, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True), 1):
        at, reach = order[a:b], min(most, distance)
        own, inside = weights[at, :reach], np.arange(1, min(reach, distance - 1) + 1)
        own[:, : len(inside)] += ahead[at[:, None] + inside]
        top = own.max(axis=1)
        chance = np.exp(own - top[:, None])
        total = np.cumsum(chance, axis=1)
        ahead[at] = top + np.log(total[:, -1])
        chances[at, :reach] = chance / total[:, -1:]
        cumulated[at, :reach] = total / total[:, -1:]
    return Lattices(symbols, ids, chances, cumulated, ends - sizes, ends)


def _noise(*parts: np.ndarray | int) -> np.ndarray:
    """Uniform numbers between 0 and 1 from hashes of all parts, arrays first and then numbers."""
    numbers = [x for x in parts if isinstance(x, int)]
    out = parts[0]
    for part in parts[1 : len(parts) - len(numbers)]:
        out = mix(out) + part.astype(np.uint64)
    salt = sum((x + 1) * 0x9E3779B97F4A7C15 ** (i + 1) for i, x in enumerate(numbers)) % 2**64
    return ((mix(out + np.uint64(salt)) >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53


def _others(chance: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The sum of each row without the piece of this length. Nothing is subtracted, so tiny sums are right too."""
    chance[np.arange(len(chance)), length - 1] = 0
    return chance.sum(axis=1)


def _walk(own: Lattices, node: np.ndarray, end: np.ndarray, key: np.ndarray, turn: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random paths from the nodes to their words' ends: the start that each piece belongs to, its node and length."""
    start, out, step = np.arange(len(node)), [], 0
    key = mix(key) + start.astype(np.uint64)
    while len(node):
        step += 1
        row = own.cumulated[node]
        length = 1 + np.sum(_noise(key, turn, step)[:, None] * row[:, -1:] >= row[:, :-1], axis=1)
        out.append((start, node, length))
        node = node + length
        on = node < end
        start, node, end, key = start[on], node[on], end[on], key[on]
    starts, nodes, lengths = (np.concatenate(x) for x in zip(*out, strict=True)) if out else (np.zeros(0, np.int64),) * 3
    order = np.argsort(starts, kind="stable")
    return starts[order], nodes[order], lengths[order]


@dataclass
class _Paths:
    """One path for each of some texts, and the best perturbed score of the open set that leaves it at each piece."""

    text: np.ndarray
    word: np.ndarray
    node: np.ndarray
    length: np.ndarray
    before: np.ndarray
    closed: np.ndarray
    best: np.ndarray


def _bounded(mass: np.ndarray, bound: np.ndarray, noise: np.ndarray) -> np.ndarray:
    """Maxima of Gumbel noise over sets of this log-mass, given that they lie below the bound."""
    with np.errstate(over="ignore", divide="ignore"):
        return -np.logaddexp(-bound, np.log(-np.log(noise)) - mass)


def sample(own: Lattices, words: np.ndarray, first: np.ndarray, keys: np.ndarray, k: int) -> list[tuple[np.ndarray, ...]]:
    """Up to ``k`` distinct paths for each text; ``words[first[i]:first[i + 1]]`` are the lattices of text i.

    Each turn gives text, node and length of all pieces, then the texts that got a path, its log-probability and its perturbed score.
    """
    n, found = len(first) - 1, []
    text_of = np.repeat(np.arange(n), np.diff(first))
    score = -np.log(-np.log(_noise(keys, 0)))
    start, node, length = _walk(own, own.starts[words], own.ends[words], keys[text_of], 0)
    paths = [_open(own, text_of[start], start, node, length, np.zeros(n, np.int64), score, keys, 0, n)]
    found.append((text_of[start], node, length, np.arange(n), _total(own, paths[0], n), score))
    for turn in range(1, k + 1):
        best, source, where = np.full(n, -np.inf), np.zeros(n, np.int64), np.zeros(n, np.int64)
        for i, path in enumerate(paths):
            order = np.lexsort((path.best, path.text))
            last = order[np.flatnonzero(np.diff(path.text[order], append=n))]
            texts = path.text[last]
            better = path.best[last] > best[texts]
            best[texts[better]], source[texts[better]], where[texts[better]] = path.best[last[better]], i, last[better]
        if turn == k:
            found.append((best,))
            break
        parts = []
        for i, path in enumerate(paths):
            texts = np.flatnonzero((source == i) & np.isfinite(best))
            at = where[texts]
            cut = np.full(n, -1)
            cut[texts] = at
            keep = np.arange(len(path.text)) < cut[path.text]
            lengths, chance = np.arange(1, own.chance.shape[1] + 1), own.chance[path.node[at]]
            chance[path.closed[at, None] >> (lengths - 1) & 1 == 1] = 0
            upto = np.cumsum(chance, axis=1)
            length = 1 + np.sum(_noise(keys[texts], turn, 1)[:, None] * upto[:, -1:] >= upto[:, :-1], axis=1)
            path.closed[at] |= 1 << (length - 1)
            left = _others(chance, length)
            with np.errstate(divide="ignore"):
                path.best[at] = np.where(left > 0, _bounded(path.before[at] + np.log(left), best[texts], _noise(keys[texts], turn, 2)), -np.inf)
            parts.append((path.text[keep], path.word[keep], path.node[keep], path.length[keep]))
            parts.append((texts, path.word[at], path.node[at], length))
            rest = path.node[at] + length, own.ends[words[path.word[at]]], texts, path.word[at]
            inside = rest[0] < rest[1]
            follow = first[texts + 1] - path.word[at] - 1
            after = np.arange(int(follow.sum())) + np.repeat(path.word[at] + 1 - np.cumsum(follow) + follow, follow)
            nodes, ends = np.concatenate([rest[0][inside], own.starts[words[after]]]), np.concatenate([rest[1][inside], own.ends[words[after]]])
            owner, word = np.concatenate([texts[inside], np.repeat(texts, follow)]), np.concatenate([rest[3][inside], after])
            order = np.argsort(word)
            start, node, length = _walk(own, nodes[order], ends[order], keys[owner[order]], turn)
            parts.append((owner[order][start], word[order][start], node, length))
        text, word, node, length = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.argsort(text, kind="stable")
        text, word, node, length = text[order], word[order], node[order], length[order]
        split = np.zeros(n, np.int64)
        for i, path in enumerate(paths):
            texts = np.flatnonzero((source == i) & np.isfinite(best))
            split[texts] = where[texts] - np.searchsorted(path.text, texts) + 1
        paths.append(_open(own, text, word, node, length, split, best, keys, turn, n))
        texts = np.flatnonzero(np.isfinite(best))
        found.append((text, node, length, texts, _total(own, paths[-1], n)[texts], best[texts]))
    return found


def _open(own: Lattices, text: np.ndarray, word: np.ndarray, node: np.ndarray, length: np.ndarray, split: np.ndarray, score: np.ndarray, keys: np.ndarray, turn: int, n: int) -> _Paths:
    """The open sets around new paths, which share their first ``split`` pieces with an older one."""
    logs = np.concatenate([[0], np.cumsum(np.log(own.chance[node, length - 1]))])
    first = np.searchsorted(text, np.arange(n))
    before = logs[:-1] - logs[first[text]]
    place = np.arange(len(text)) - first[text]
    parts = range(0, len(node), ROWS)
    others = np.concatenate([np.zeros(0), *(_others(own.chance[node[at : at + ROWS]], length[at : at + ROWS]) for at in parts)])
    with np.errstate(divide="ignore"):
        best = _bounded(before + np.log(others), score[text], _noise(keys[text], place, turn, 3))
    best[(others == 0) | (place < split[text])] = -np.inf
    return _Paths(text, word, node, length, before, 1 << (length - 1), best)


def _total(own: Lattices, path: _Paths, n: int) -> np.ndarray:
    return np.bincount(path.text, np.log(own.chance[path.node, path.length - 1]), n)


def _ids(own: Lattices, vocabulary: Vocabulary, text: np.ndarray, node: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids, characters without a piece as bytes, and the text of each."""
    ids = own.ids[node, length - 1]
    missing = np.flatnonzero(ids < 0)
    if not len(missing):
        return ids, text
    known = {c: [vocabulary.bytes[b] for b in chr(c).encode("utf-8", "surrogatepass")] for c in np.unique(own.symbols[node[missing]]).tolist()}
    spelled = [known[c] for c in own.symbols[node[missing]].tolist()]
    sizes = np.ones(len(ids), np.int64)
    sizes[missing] = [len(x) for x in spelled]
    out = np.repeat(ids, sizes)
    out[out < 0] = [i for x in spelled for i in x]
    return out, np.repeat(text, sizes)


def _encode(batches: Iterator[pa.RecordBatch], column: str, vocabulary: Vocabulary, k: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, column, BLOCK_BYTES):
        n, numbers, flat, first = batch.num_rows, {}, [], [0]
        for text in batch.column(column).to_pylist():
            if text:
                flat.extend([numbers.setdefault(w, len(numbers)) for w in WORD.findall(SPACE + text.replace(" ", SPACE))])
            first.append(len(flat))
        own = lattices(list(numbers), vocabulary)
        keys = batch.column("_key").to_numpy(zero_copy_only=False).view(np.uint64)
        *turns, (bound,) = sample(own, np.array(flat, np.int64), np.array(first), keys, k)
        ids, sizes, texts, logs, scores = [], [], [], [], []
        for text, node, length, which, log, score in turns:
            own_ids, text = _ids(own, vocabulary, text, node, length)
            ids.append(own_ids)
            sizes.append(np.bincount(text, minlength=n)[which])
            texts.append(which)
            logs.append(log)
            scores.append(score)
        ids, sizes, texts, logs, scores = (np.concatenate(x) for x in (ids, sizes, texts, logs, scores))
        order = np.argsort(texts, kind="stable")
        begins = np.cumsum(sizes) - sizes
        sizes = sizes[order]
        ids = ids[np.arange(len(ids)) + np.repeat(begins[order] - np.cumsum(sizes) + sizes, sizes)]
        with np.errstate(over="ignore"):
            included = -np.expm1(-np.exp(logs - bound[texts]))[order]
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(ids, pa.int32()))
        structs = pa.StructArray.from_arrays([lists, pa.array(logs[order]), pa.array(included)], ["ids", "log_probability", "inclusion"])
        found = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(np.bincount(texts, minlength=n))]), pa.int32()), structs)
        columns = {name: batch.column(name) for name in batch.schema.names} | {"segmentations": found}
        yield pa.RecordBatch.from_arrays([columns[f.name].cast(f.type) for f in schema], schema=schema)


def encode(docs: DataFrame, k: int, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``segmentations``: up to ``k`` distinct samples of each text, best perturbed score first.

    Each has its piece ``ids``, its ``log_probability`` and ``inclusion``, the
    probability that a sample of this size holds it. Characters without a piece
    are spelled in bytes. A null or empty text has one segmentation without
    pieces; a text with fewer segmentations than ``k`` gets them all. ``key``
    seeds the noise: rows with equal keys and texts get equal samples. All rows
    stay; a column named ``segmentations`` is replaced.
    """
    own = docs.drop("segmentations")
    schema = T.StructType([*(T.StructField(f.name, f.dataType) for f in own.schema), *T.StructType.fromDDL("segmentations array<struct<ids:array<int>,log_probability:double,inclusion:double>>")])
    arrow, vocabulary = to_arrow_schema(schema), docs.sparkSession.sparkContext.broadcast(Vocabulary(model))
    return own.withColumn("_key", F.xxhash64(key)).mapInArrow(lambda batches: _encode(batches, text, vocabulary.value, k, arrow), schema)


def _runs_of_rows(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows with about ``DECODED`` pieces."""
    for batch in batches:
        ends, at = batch.column(column).offsets.to_numpy()[1:], 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(ends, batch.column(column).offsets[at].as_py() + DECODED, "right")))
            yield batch.slice(at, to - at)
            at = to


def _decode(batches: Iterator[pa.RecordBatch], column: str, texts: pa.Array, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in _runs_of_rows(batches, column):
        ids = batch.column(column)
        flat, offsets = ids.flatten(), (ids.offsets.to_numpy() - ids.offsets[0].as_py()).tolist()
        spelled = [b"".join(texts.take(flat.slice(a, b - a)).to_pylist())[1:].decode("utf-8", "replace") for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        columns = {name: batch.column(name) for name in batch.schema.names} | {"decoded": pa.array(spelled, pa.string())}
        yield pa.RecordBatch.from_arrays([columns[f.name].cast(f.type) for f in schema], schema=schema)


def decode(docs: DataFrame, ids: str, model: bytes) -> DataFrame:
    """``docs`` with ``decoded``, the text that the array of piece ids stands for; null ids give an empty one."""
    own = docs.drop("decoded")
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in own.schema]).add("decoded", "string")
    arrow, texts = to_arrow_schema(schema), docs.sparkSession.sparkContext.broadcast(pa.array(Vocabulary(model).texts, pa.binary()))
    return own.mapInArrow(lambda batches: _decode(batches, ids, texts.value, arrow), schema)
