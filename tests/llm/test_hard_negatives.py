"""Hard negatives against scoring every row for every anchor. All vectors here are made up for the test."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from emporia.llm import hard_negatives
from emporia.llm.hard_negatives import mine_hard_negatives
from emporia.llm.queries import hard_negatives_of_anchors

SCHEMA = "vec_id long, embedding array<float>, label int"


def expected(rows, is_anchor, k=5):
    usable = {i: ([math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label in rows if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a, (v, label) in usable.items():
        if is_anchor(a):
            scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (w, other) in usable.items() if i != a)
            for minus, positive, _ in [s for s in scored if s[2] == label][:k]:
                near = [(i, -m) for m, i, other in scored if other != label and 80 * -minus <= 100 * -m <= 100 * -minus][:k]
                out += [(a, positive, rank, i, -minus, score) for rank, (i, score) in enumerate(near, 1)]
    return sorted(out)


def random_rows(seed, n):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, 8))
    rows = []
    for i in range(n):
        v = (centres[rng.integers(6)] + rng.normal(size=8) * 0.4) * rng.choice([0.1, 1, 1, 3])
        rows.append((i, v.tolist(), int(rng.integers(4))))
    same = rows[7][1]
    rows[n // 2 :: 3] = [(i, same, label) for i, _, label in rows[n // 2 :: 3]]
    rows += [(n, None, 1), (n + 1, same, None), (n + 2, [1.0, None], 1), (n + 3, [math.nan] * 8, 1), (n + 4, [math.inf] * 8, 1), (n + 5, [0.0] * 8, 2), (n + 6, [], 2), (n + 7, [1.0, -2.0], 0), (n + 8, [0.5] * 12, 3)]
    return rows


@pytest.mark.parametrize("seed", [1, 7])
def test_matches_all_scores(spark, monkeypatch, seed):
    monkeypatch.setattr(hard_negatives, "ANCHORS", 60)
    rows = random_rows(seed, 900)
    df = spark.createDataFrame(rows + rows[:40], SCHEMA).repartition(5)
    found = mine_hard_negatives(df.withColumn("rank", F.lit("x")), F.col("vec_id") % 9 == 0).collect()
    assert sorted(map(tuple, found)) == expected(rows, lambda i: i % 9 == 0)


def test_search_in_small_steps():
    rng = np.random.default_rng(1)
    vectors = np.floor(rng.normal(size=(2000, 6)) * 50)
    vectors[500:900] = vectors[3]
    ids, labels = rng.permutation(2000), rng.integers(0, 3, 2000)
    anchors = hard_negatives.Anchors(ids[:90], labels[:90], vectors[:90], np.arange(90) % 2, vectors[:2] / np.linalg.norm(vectors[:2], axis=1)[:, None], np.full(2, math.pi))
    query = np.repeat(np.arange(90), 2)
    high = np.tile([900, 5000], 90)
    for tight in (False, True):
        if tight:
            angles = np.arccos(np.clip((vectors[:90] / np.linalg.norm(vectors[:90], axis=1)[:, None]) @ anchors.centres.T, -1, 1))
            anchors.cluster = np.argmin(angles, axis=1)
            anchors.widest = np.array([angles[anchors.cluster == c, c].max() for c in (0, 1)])
        search = hard_negatives.Search(anchors, query, high // 2, high, False, 4)
        for at in range(0, 2000, 300):
            search.add(ids[at : at + 300], labels[at : at + 300], vectors[at : at + 300])
        found = {}
        for q, i, score in zip(*search.results()):
            found.setdefault(int(q), []).append((-int(score), int(i)))
        for q, a in enumerate(query):
            scores = (vectors @ vectors[a]).astype(int)
            fits = (labels != labels[a]) & (scores >= high[q] // 2) & (scores <= high[q])
            assert found.get(q, []) == sorted(zip((-scores[fits]).tolist(), ids[fits].tolist()))[:4]


def test_large_components_and_no_anchors(spark):
    rows = [(0, [1e5, 1e5], 0), (1, [1e5, 1e5 - 1], 0), (2, [1e5, 1e5 - 2], 1), (3, [1e30, -1e30], 1)]
    df = spark.createDataFrame(rows, SCHEMA)
    found = hard_negatives_of_anchors(df).collect()
    c = 25_600_000
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, c * c + c * (c - 256), c * c + c * (c - 512))]
    assert hard_negatives_of_anchors(df.where("vec_id > 0")).count() == 0
    assert hard_negatives_of_anchors(df.limit(0)).count() == 0
