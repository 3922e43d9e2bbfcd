"""Sampled segmentations: exact round trips, and frequencies against all segmentations of a short word."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from emporia.llm.segmentation import SPACE, Vocabulary, decode, encode, lattices, read_model, sample


@pytest.fixture(scope="module")
def model():
    return read_model()


def test_round_trip(spark, model):
    texts = ["Hello  world", "", None, " ", "  lead", "trail \n\t", "日本語 😀 é", "x" * 500, " " * 400 + "y", "a", "the cat\u0000", "word " * 30_000, "Hello  world"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(0, texts[0], 1), (None, "null key", 1)], "doc_id long, text string, segmentations int")
    rows = encode(docs, 3, model).selectExpr("doc_id", "coalesce(text, '') text", "posexplode(segmentations) (place, s)")
    rows = decode(rows.selectExpr("*", "s.ids ids"), "ids", model).collect()
    assert all(r.decoded == r.text for r in rows)
    by = {}
    for r in rows:
        assert r.s.log_probability <= 1e-6 and 0 <= r.s.inclusion <= 1
        by.setdefault((r.doc_id, r.text), []).append(tuple(r.ids))
    assert len(by[1, ""]) == len(by[2, ""]) == 1 and len(set(by[4, texts[4]])) == 3
    assert len(by[0, texts[0]]) == 6 and len(set(by[0, texts[0]])) == 3
    assert encode(docs.limit(0), 2, model).count() == 0


def test_pieces_may_lie_anywhere_in_a_long_stretch_without_spaces(spark, model):
    rows = encode(spark.range(100).selectExpr("id doc_id", "repeat('the', 40) text"), 1, model).collect()
    sizes = np.array([len(x) for x in Vocabulary(model).texts])
    ends = [set(np.cumsum(sizes[r.segmentations[0].ids]).tolist()) for r in rows]
    assert set.intersection(*ends) == {121}


def every_path(own, at, end):
    if at == end:
        yield (), 1.0
    for length in range(1, min(own.ids.shape[1], end - at) + 1):
        chance = own.chance[at, length - 1]
        if chance > 0:
            for rest, p in every_path(own, at + length, end):
                yield (length, *rest), chance * p


def test_samples_follow_the_distribution_without_repeats(model):
    own, n = lattices([SPACE + "the", "re"], Vocabulary(model)), 40_000
    paths = {a + b: p * q for a, p in every_path(own, 0, 4) for b, q in every_path(own, 4, 6)}
    assert abs(sum(paths.values()) - 1) < 1e-5
    turns = sample(own, np.tile([0, 1], n), np.arange(0, 2 * n + 1, 2), np.arange(n, dtype=np.uint64), 3)[:-1]
    got = [{} for _ in turns]
    for mine, (text, _, length, which, log, score) in zip(got, turns, strict=True):
        assert len(which) == n
        for t, piece in zip(text.tolist(), length.tolist(), strict=True):
            mine.setdefault(t, []).append(piece)
        assert np.allclose(np.exp(log[:50]), [paths[tuple(mine[t])] for t in range(50)], atol=1e-4)
    assert all(len({tuple(mine[t]) for mine in got}) == 3 for t in range(n))
    first, second = ({p: 0 for p in paths} for _ in range(2))
    for t in range(n):
        first[tuple(got[0][t])] += 1 / n
        second[tuple(got[1][t])] += 1 / n
    for path, p in paths.items():
        after = sum(q * p / (1 - q) for other, q in paths.items() if other != path)
        assert abs(first[path] - p) < 0.012 and abs(second[path] - after) < 0.012


def test_rare_segmentations_are_found(spark, model):
    """Each of these words has two ways or more, of which one is almost certain."""
    docs = spark.createDataFrame([("t",), ("être",), ("the",)], "text string").withColumn("doc_id", F.lit(1))
    assert all(len({tuple(s.ids) for s in r.segmentations}) == 2 for r in encode(docs, 2, model).collect())
