"""Even and stable placement of rows on shards."""

from collections import Counter

import pytest

from emporia.llm.sharding import lookup_table, place


def test_slots_are_dealt_evenly_and_move_little():
    names = [f"s{i}" for i in range(20)]
    table = lookup_table(names, 5003)
    counts = Counter(table)
    assert len(counts) == 20 and max(counts.values()) - min(counts.values()) <= 1
    fewer = lookup_table(names[:-1], 5003)
    moved = sum(a != b for a, b in zip(table, fewer, strict=True) if a != 19)
    assert moved < 0.1 * 5003


def test_bad_tables_are_refused():
    for shards, slots in (([], 7), (["a", "a"], 7), (["a", "b"], 8), (["a", "b", "c"], 2)):
        with pytest.raises(ValueError):
            lookup_table(shards, slots)


def test_every_row_is_placed_by_its_key(spark):
    rows = [(i % 700, f"t{i}", "old") for i in range(2000)] + [(None, f"n{i}", None) for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    placed = place(docs, ["a", "b", "c"], spread="text", slots=101).collect()
    owners = lookup_table(["a", "b", "c"], 101)
    assert len(placed) == 2500 and all(r.shard == "abc"[owners[r.slot]] for r in placed)
    by_key = {}
    for r in placed:
        by_key.setdefault(r.doc_id, set()).add(r.shard)
    assert len(by_key.pop(None)) == 3
    assert all(len(x) == 1 for x in by_key.values())
    assert place(docs.limit(0), ["a"]).count() == 0
