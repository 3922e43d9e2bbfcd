"""Exact deduplication against plain grouping, and the filter behind it."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from emporia.llm.exact_dedup import drop_copies, find_copies
from emporia.llm.fuse_filter import FuseFilter

LOWER = {i: i + 32 for i in range(65, 91)}


@pytest.mark.parametrize("size", [0, 1, 2, 3, 50, 3000, 200_000])
def test_filter_has_all_its_keys_and_few_others(size):
    rng = np.random.default_rng(size)
    keys = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
    built = FuseFilter.from_bytes(FuseFilter.build(keys).to_bytes())
    assert built.has(keys).all()
    assert built.has(rng.integers(2**63, 2**64, 100_000, dtype=np.uint64)).mean() < 0.001
    assert built.cells.nbytes < 3 * size + 300


def rows():
    rng = random.Random(5)
    texts = ["", None, "A b", "a B", "a  b", "É", "é", "x" * 50_000, "X" * 50_000] + [f"text {i}" for i in range(40)]
    out = [(i, rng.choice(texts), rng.choice("pq")) for i in range(300)]
    return [*out, (7, *out[7][1:]), (7, *out[7][1:]), (8, "same id, other text", "p"), (None, "A B", None), (None, "alone", None)]


@pytest.mark.parametrize("new", ["doc_id % 2 = 1", "true", "false"])
def test_matches_plain_grouping(spark, new):
    docs = spark.createDataFrame(rows(), "doc_id long, text string, kept string")
    groups = {}
    for doc, text, _ in rows():
        groups.setdefault((text or "").translate(LOWER), []).append(doc)
    got = {}
    for r in find_copies(docs, F.expr(new)).collect():
        got.setdefault(r.text_sha256, []).append((r.doc_id, r.keep_id, r.group_size, r.kept))
    assert len(got) == len(groups)
    for text, ids in groups.items():
        own = got[hashlib.sha256(text.encode()).hexdigest()]
        keep = max((i for i in ids if i is not None), default=None)
        assert sorted(map(str, ids)) == sorted(str(x[0]) for x in own)
        assert {x[1:3] for x in own} == {(keep, len(ids))}
        assert [x[0] for x in own if x[3]] == [keep]


def test_drop_copies_keeps_one_whole_row_per_text(spark):
    docs = spark.createDataFrame(rows(), "doc_id long, text string, kept string")
    left = drop_copies(docs, F.expr("doc_id % 3 = 0"))
    assert left.columns == docs.columns
    texts = [(r.text or "").translate(LOWER) for r in left.collect()]
    assert sorted(texts) == sorted({(t or "").translate(LOWER) for _, t, _ in rows()})
    assert drop_copies(docs.limit(0), F.lit(True)).count() == 0
