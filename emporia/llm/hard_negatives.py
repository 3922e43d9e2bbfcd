"""Hard negatives of anchor vectors: other labels' rows that score almost as high as a positive.

Anchors are clustered by direction. For each cluster, the rows at hand are sorted once
by an upper bound of their score with any of its members: a row whose angle to the
centre is t can't be closer to a member than t minus the cluster's widest angle. Every
member walks this shared list from the top and stops as soon as the bound falls below
the worst result that it still has room for, so that nothing better can follow.

All rows are searched where they lie; only their best results per anchor are shuffled.
Anchors reach the tasks in blocks of bounded size, one after the other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporia.session import materialize

#: Anchors that are broadcast at once (about; they are dealt by a hash), and at most how many clusters they form.
ANCHORS, CLUSTERS = 1 << 16, 64
#: Rows that share one sorted list, members that walk it side by side, and how far they go at a time.
ROWS, MEMBERS, STEP = 1 << 16, 512, 4096
#: Scaled components are held within plus and minus this, so that scores fit 64 bits.
LARGEST = 1 << 26

_NONE = -(1 << 62)
_SLACK = 1e-6


def _matrix(vectors: pa.ListArray, width: int, scale: int) -> np.ndarray:
    """The first ``width`` components of each vector, scaled and rounded down; missing ones are 0."""
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    row, place = np.repeat(np.arange(len(sizes)), sizes), np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out = np.zeros((len(sizes), width))
    out[row[place < width], place[place < width]] = np.clip(np.floor(values * scale), -LARGEST, LARGEST)[place < width]
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 1 << 53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.T.astype(np.int64)


def _lengths(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.linalg.norm(vectors, axis=1)
    return sizes, vectors / np.maximum(sizes, 1)[:, None]


@dataclass
class Anchors:
    """A block of anchors by cluster: cluster i has the centre ``centres[i]`` and no member at a wider angle than ``widest[i]``."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    cluster: np.ndarray
    centres: np.ndarray
    widest: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, scale: int, rounds: int = 5) -> Anchors:
        """Spherical k-means from evenly chosen anchors; any clusters give right results, good ones give them sooner."""
        table = table.sort_by("id").combine_chunks()
        vectors = table["vector"].combine_chunks()
        vectors = _matrix(vectors, pc.max(pc.list_value_length(vectors)).as_py() or 1, scale)
        _, units = _lengths(vectors)
        centres = units[np.linspace(0, len(units) - 1, min(CLUSTERS, int(len(units) ** 0.5) + 1)).astype(int)]
        for _ in range(rounds):
            cluster = np.argmax(units @ centres.T, axis=1)
            sums = np.zeros_like(centres)
            np.add.at(sums, cluster, units)
            sizes = np.linalg.norm(sums, axis=1)
            centres = np.where(sizes[:, None] > 0, sums / np.where(sizes > 0, sizes, 1)[:, None], centres)
        near = units @ centres.T
        cluster = np.argmax(near, axis=1)
        widest = np.zeros(len(centres))
        np.maximum.at(widest, cluster, np.where(vectors.any(axis=1), np.arccos(np.clip(near.max(axis=1), -1, 1)), 0))
        return cls(table["id"].to_numpy(), table["label"].to_numpy(), vectors, cluster, centres, widest)


class Search:
    """The best ``k`` rows of each query: an anchor (by number), the rows' label (same or not), and the least and greatest score that count."""

    def __init__(self, anchors: Anchors, own: np.ndarray, low: np.ndarray, high: np.ndarray, same: bool, k: int):
        self.anchors, self.own, self.high, self.same = anchors, own, high, same
        self.scores, self.ids = np.full((len(own), k), _NONE), np.zeros((len(own), k), np.int64)
        self.low = low

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Search these rows too."""
        sizes, units = _lengths(vectors)
        angles = np.arccos(np.clip(units @ self.anchors.centres.T, -1, 1))
        lengths = np.linalg.norm(self.anchors.vectors, axis=1)
        by_cluster = np.argsort(self.anchors.cluster[self.own], kind="stable")
        ends = np.searchsorted(self.anchors.cluster[self.own][by_cluster], np.arange(len(self.anchors.centres) + 1))
        for cluster, (begin, end) in enumerate(zip(ends[:-1], ends[1:])):
            if begin == end:
                continue
            bounds = sizes * (np.cos(np.maximum(0, angles[:, cluster] - self.anchors.widest[cluster])) + _SLACK)
            order = np.lexsort((ids, -bounds))
            for at in range(begin, end, MEMBERS):
                members = by_cluster[at : min(end, at + MEMBERS)]
                for place in range(0, len(order), STEP):
                    needed = np.maximum(self.scores[members, -1], self.low[members])
                    members = members[(lengths[self.own[members]] * bounds[order[place]] >= needed) & (needed <= self.high[members])]
                    if not len(members):
                        break
                    here = order[place : place + STEP]
                    self._keep(members, ids[here], labels[here], vectors[here])

    def _keep(self, members: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        anchors, row = np.unique(self.own[members], return_inverse=True)
        scores = _products(self.anchors.vectors[anchors], vectors)
        fits = ((self.anchors.labels[anchors][:, None] == labels) == self.same) & (self.anchors.ids[anchors][:, None] != ids)
        scores, fits = scores[row], fits[row]
        worst, last = self.scores[members, -1][:, None], self.ids[members, -1][:, None]
        fits &= (scores >= self.low[members][:, None]) & (scores <= self.high[members][:, None]) & ((scores > worst) | ((scores == worst) & (ids < last)))
        row, column = np.nonzero(fits)
        if not len(row):
            return
        changed = np.unique(row)
        k = self.scores.shape[1]
        row = np.concatenate([row, np.repeat(changed, k)])
        score = np.concatenate([scores[fits], self.scores[members[changed]].ravel()])
        id = np.concatenate([ids[column], self.ids[members[changed]].ravel()])
        by = np.lexsort((id, -score, row))
        row, score, id = row[by], score[by], id[by]
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (score[1:] != score[:-1]) | (id[1:] != id[:-1]) | (score[1:] == _NONE)
        row, score, id = row[new], score[new], id[new]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        best = rank < k
        self.scores[members[row[best]], rank[best]], self.ids[members[row[best]], rank[best]] = score[best], id[best]

    def results(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, row id and score."""
        query, place = np.nonzero(self.scores > _NONE)
        return query, self.ids[query, place], self.scores[query, place]


def _search(batches: Iterator[pa.RecordBatch], search: Search, scale: int) -> Iterator[pa.RecordBatch]:
    waiting, rows = [], 0

    def add() -> None:
        table = pa.Table.from_batches(waiting).combine_chunks()
        search.add(table["id"].to_numpy(), table["label"].to_numpy(), _matrix(table["vector"].combine_chunks(), search.anchors.vectors.shape[1], scale))
        waiting.clear()

    for batch in batches:
        if batch.num_rows:
            waiting.append(batch)
            rows += batch.num_rows
            if rows >= ROWS:
                add()
                rows = 0
    if waiting:
        add()
    query, id, score = search.results()
    yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(id), pa.array(score)], ["query", "id", "score"])


def _best(rows: DataFrame, scale: int, k: int, *query: Anchors | np.ndarray | bool) -> DataFrame:
    """The best ``k`` rows of each query (see ``Search``) over all tasks: query, rank (from 1), id and score."""
    shared = rows.sparkSession.sparkContext.broadcast(query)
    found = rows.mapInArrow(lambda batches: _search(batches, Search(*shared.value, k), scale), "query long, id long, score long").distinct()
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id")))
    return ranked.where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame,
    anchor: Column,
    id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    scale: int = 256,
) -> DataFrame:
    """The hardest negatives of each anchor and positive.

    A score is the inner product of two vectors whose components are multiplied by
    ``scale`` and rounded down, so it is a whole number and the same in every run.
    Higher scores come first, equal ones by smaller id. The positives of an anchor (a
    row for which ``anchor`` holds) are its first rows of the same label; the
    negatives for a positive are the first rows of other labels that score at most
    as much as it does, and at least ``least_percent`` of that.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score; an anchor without positives, or a positive without negatives,
    has no rows. Rows take no part if their id, label, vector or any component is
    null or not finite. Repeated rows count once; of an anchor's rows with different
    vectors or labels, the least counts. Shorter vectors are continued by zeros.
    Ids and labels are whole numbers.
    """
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    rows = vectors.where(F.col(id).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & usable)
    own = lambda c, name: F.col(c).cast("long").alias(name)
    anchors = rows.where(anchor).groupBy(own(id, "id")).agg(F.min(F.struct(own(label, "label"), F.col(vector).alias("vector"))).alias("own"))
    anchors = materialize(anchors.select("id", "own.*"))
    rows = rows.select(own(id, "id"), own(label, "label"), F.col(vector).alias("vector"))

    blocks, parts = anchors.count() // ANCHORS + 1, []
    for block in range(blocks):
        table = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
        if not table.num_rows:
            continue
        shared = Anchors.of(table, scale)
        every = np.arange(table.num_rows)
        found = _best(rows, scale, positives, shared, every, np.full(len(every), _NONE + 1), np.full(len(every), -_NONE), True).toArrow().sort_by([("query", "ascending"), ("rank", "ascending")])
        query, positive, score = (found[c].to_numpy() for c in ("query", "id", "score"))
        best = _best(rows, scale, negatives, shared, query, -(-score * least_percent // 100), score, False)
        pairs = pa.table({"query": np.arange(len(query)), "anchor_id": shared.ids[query], "positive_id": positive, "positive_score": score})
        pairs = vectors.sparkSession.createDataFrame(pairs)
        parts.append(materialize(best.join(pairs, "query")))
    out = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not parts:
        return vectors.sparkSession.createDataFrame([], out)
    return reduce(DataFrame.unionByName, parts).select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
