"""Text quality as a graded rating: ordinal regression on hashed text features.

All grades share one weight for each feature, and ordered thresholds on the
weighted sum part them: P(grade <= k) = logistic(threshold[k] - score). The
features of a word are its hash, that of its first five bytes and that of its
last three. A text's score is the sum of its weights over the square root of
their number, plus a weight for the share of words that repeat the one before
and have no other features.

The model is fitted on at most ``SAMPLE_ROWS`` labelled rows, chosen by a hash
of their ids; scoring reads every text where it lies, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from emporia.llm.words import BLANK_SEPARATED, find_words, hash_bytes, mix, pieces

SAMPLE_ROWS = 12_000
BITS = 18
#: Text whose features are held at once.
BLOCK_BYTES = 1 << 20
EPOCHS = 8
BATCH = 64
RATE = 3.0
#: Past squares that every parameter begins with; they keep rare features' steps small.
START = 1e-4


@dataclass
class Features:
    """Hashed features of texts in a row, where those of each text begin, and in tenths, how many of each text's words repeat the one before."""

    found: np.ndarray
    first: np.ndarray
    repeats: np.ndarray


def features(texts: pa.Array) -> Features:
    words = find_words(texts, BLANK_SEPARATED, fold=True)
    new = np.ones(len(words.hashes), bool)
    new[1:] = words.hashes[1:] != words.hashes[:-1]
    new[words.first[:-1][np.diff(words.first) > 0]] = True
    first = np.concatenate([[0], np.cumsum(new)])[words.first]
    share = 1 - np.diff(first) / np.maximum(np.diff(words.first), 1)
    starts, ends = words.starts[new], words.ends[new]
    heads = hash_bytes(words.data, starts, np.minimum(starts + 5, ends)) + np.uint64(1)
    tails = hash_bytes(words.data, np.maximum(ends - 3, starts), ends) + np.uint64(2)
    found = (mix(np.stack([words.hashes[new], heads, tails], axis=1)) >> np.uint64(64 - BITS)).astype(np.int32).ravel()
    return Features(found, 3 * first, np.rint(10 * share).astype(np.int32))


@dataclass
class OrdinalModel:
    """Weights by feature and by share of words that repeat the one before, and the ordered thresholds between grades."""

    weights: np.ndarray
    repeats: np.ndarray
    thresholds: np.ndarray

    def scores(self, own: Features) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(self.weights[own.found])])
        return (sums[own.first[1:]] - sums[own.first[:-1]]) / np.sqrt(np.maximum(np.diff(own.first), 1)) + self.repeats[own.repeats]

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > k) for each text and threshold k."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None] - scores[:, None], -50, 50)))


class AdaGrad:
    """Steps that shrink with the squares of a parameter's past gradients."""

    def __init__(self, size: int, rate: float):
        self.seen, self.rate = np.full(size, START), rate

    def step(self, gradient: np.ndarray) -> np.ndarray:
        self.seen += gradient**2
        return self.rate * gradient / np.sqrt(self.seen)


def fit(own: Features, grades: np.ndarray, n_grades: int, epochs: int = EPOCHS) -> OrdinalModel:
    """Maximum likelihood over mini-batches; without rows, every grade is equally likely."""
    counts = np.bincount(grades, minlength=n_grades) + 1
    below = np.cumsum(counts)[:-1] / counts.sum()
    model = OrdinalModel(np.zeros(1 << BITS), np.zeros(11), np.log(below / (1 - below)))
    weights, repeats, thresholds = AdaGrad(1 << BITS, RATE), AdaGrad(11, RATE), AdaGrad(n_grades - 1, 0.1 * RATE)
    rng, sizes = np.random.default_rng(0), np.diff(own.first)
    for _ in range(epochs):
        order = rng.permutation(len(grades))
        for at in range(0, len(order), BATCH):
            rows = order[at : at + BATCH]
            n, grade, row = sizes[rows], grades[rows], np.arange(len(rows))
            found = own.found[np.arange(int(n.sum())) + np.repeat(own.first[rows] - np.cumsum(n) + n, n)]
            batch = Features(found, np.concatenate([[0], np.cumsum(n)]), own.repeats[rows])
            tails = np.concatenate([np.ones((len(rows), 1)), model.tails(model.scores(batch)), np.zeros((len(rows), 1))], axis=1)
            slopes, likely = tails * (1 - tails), np.maximum(tails[row, grade] - tails[row, grade + 1], 1e-9)
            up, down = slopes[row, grade] / likely / len(rows), slopes[row, grade + 1] / likely / len(rows)
            model.weights -= weights.step(np.bincount(found, np.repeat((down - up) / np.sqrt(np.maximum(n, 1)), n), 1 << BITS))
            model.repeats -= repeats.step(np.bincount(batch.repeats, down - up, 11))
            model.thresholds = np.sort(model.thresholds - thresholds.step(np.bincount(grade, up, n_grades)[1:] - np.bincount(grade, down, n_grades)[:-1]))
    return model


def _sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text", BLOCK_BYTES):
        own = features(batch.column("text"))
        found = [own.found[a:b].tobytes() for a, b in zip(own.first[:-1], own.first[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("place"), batch.column("grade"), pa.array(own.repeats, pa.int32()), pa.array(found, pa.binary())], ["place", "grade", "repeats", "found"])


def fit_grades(docs: DataFrame, grades: DataFrame, n_grades: int, id: str = "doc_id", text: str = "text", rows: int = SAMPLE_ROWS) -> OrdinalModel:
    """A model from the texts that ``grades`` (the id and ``grade`` from 0 to ``n_grades`` - 1) rates.

    At most ``rows`` ratings are used, those whose ids have the smallest hashes.
    Null ids or grades and ids without a text are left out; a repeated id
    counts as often as it occurs.
    """
    chosen = grades.select(F.col(id).alias("id"), F.col("grade").cast("int").alias("grade")).where(F.col("id").isNotNull() & F.col("grade").between(0, n_grades - 1))
    chosen = chosen.orderBy(F.xxhash64("id"), "id", "grade").limit(rows)
    rated = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id").select(F.xxhash64("id").alias("place"), "grade", "text")
    # The order of the rows matters to the fit, so it must not depend on how they are spread over files and tasks.
    found = rated.mapInArrow(_sample, "place long, grade int, repeats int, found binary").toArrow()
    found = found.sort_by([(c, "ascending") for c in ("place", "grade", "repeats", "found")])
    own = [np.frombuffer(x, np.int32) for x in found["found"].to_pylist()]
    first = np.concatenate([[0], np.cumsum([len(x) for x in own])]).astype(np.int64)
    own = Features(np.concatenate([np.zeros(0, np.int32), *own]), first, found["repeats"].to_numpy())
    return fit(own, found["grade"].to_numpy(), n_grades)


def _score(batches: Iterator[pa.RecordBatch], column: str, model: OrdinalModel, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, column, BLOCK_BYTES):
        tails = model.tails(model.scores(features(batch.column(column))))
        columns = {name: batch.column(name) for name in batch.schema.names} | {"expected_grade": pa.array(tails.sum(axis=1)), "tail_probability": pa.array(tails[:, -1])}
        yield pa.RecordBatch.from_arrays([columns[f.name].cast(f.type) for f in schema], schema=schema)


def grade(docs: DataFrame, model: OrdinalModel, text: str = "text") -> DataFrame:
    """``docs`` with ``expected_grade`` and ``tail_probability``, that of the highest grade (both double).

    Null and empty texts get the grade of a text without features. Columns of
    ``docs`` with these names are replaced; all rows stay.
    """
    own = docs.drop("expected_grade", "tail_probability")
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in own.schema]).add("expected_grade", "double").add("tail_probability", "double")
    arrow, shared = to_arrow_schema(schema), docs.sparkSession.sparkContext.broadcast(model)
    return own.mapInArrow(lambda batches: _score(batches, text, shared.value, arrow), schema)
