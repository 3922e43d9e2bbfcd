"""Phrase search in training texts against a plain search of every position."""

import random
import re

import numpy as np
import pytest

from emporia.llm.decontaminate import cut_contamination, find_contamination
from emporia.llm.fm_index import FMIndex, suffix_array

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def expected(texts, items, window):
    phrases = {}
    for item, text in items:
        own = words(text)
        size = min(window, len(own))
        for i in range(len(own) - size + 1 if size else 0):
            phrases.setdefault(tuple(own[i : i + size]), set()).add(str(item))
    out = {}
    for doc, text in texts:
        own, hit, found = words(text), set(), set()
        for size in {len(p) for p in phrases}:
            for i in range(len(own) - size + 1):
                if owners := phrases.get(tuple(own[i : i + size])):
                    hit.update(range(i, i + size))
                    found |= owners
        out[doc] = len(own), sorted(hit), sorted(found)
    return out


@pytest.mark.parametrize("seed", range(3))
def test_index_finds_every_occurrence(seed):
    rng = np.random.default_rng(seed)
    text = np.append(rng.integers(0, 4, 300), 0)
    assert suffix_array(text).tolist() == sorted(range(301), key=lambda i: text[i:].tolist())
    phrases = rng.integers(1, 4, (30, 3))
    index = FMIndex(text)
    for phrase, low, high in zip(phrases, *index.search(phrases), strict=True):
        assert sorted(index.locate(np.arange(low, high))) == [i for i in range(299) if (text[i : i + 3] == phrase).all()]


@pytest.mark.parametrize("window", [3, 10])
def test_matches_plain_search(spark, window):
    rng = random.Random(window)
    vocabulary = ["a", "B", "été", "9", "日本", "x", "The", "of"]
    make = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "-", "!!"]) for _ in range(n))
    items = [(i, make(rng.randint(1, 14))) for i in range(25)] + [(90, None), (91, ""), (92, "?!"), (93, "a b"), (93, "a b")]
    texts = [(i, make(rng.randint(0, 60)) + (items[i % 25][1] if i % 3 == 0 else "")) for i in range(60)] + [(100, None), (101, ""), (102, "..."), (103, make(20_000))]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in texts], "doc_id long, text string, n_words string")
    found = find_contamination(docs, spark.createDataFrame(items, "item_id int, text string"), window=window)
    got = {r.doc_id: (r.n_words, [i for s in r.hit_spans for i in range(s.start, s.end)], sorted(r.hit_items)) for r in found.collect()}
    assert got == expected(texts, items, window)


def test_cut_removes_the_phrases_only(spark):
    phrase = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(1, f"Before it. {phrase.upper()}! After, all."), (2, "clean"), (3, None), (4, phrase)], "doc_id long, text string")
    cut = cut_contamination(find_contamination(docs, spark.createDataFrame([("q", phrase)], "item_id string, text string")))
    assert {r.doc_id: r.text for r in cut.collect()} == {1: "Before it.\n! After, all.", 2: "clean", 3: None, 4: ""}


def test_items_without_an_id_are_searched(spark):
    docs = spark.createDataFrame([(1, "so a b c d"), (2, "e f")], "doc_id long, text string")
    found = find_contamination(docs, spark.createDataFrame([(None, "a b c"), (7, "c d"), (None, None)], "item_id long, text string"))
    assert {r.doc_id: ([tuple(s) for s in r.hit_spans], r.hit_items) for r in found.collect()} == {1: ([(1, 5)], ["7"]), 2: ([], [])}


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.hit_spans, r.hit_items) for r in find_contamination(docs, items).collect()] == [(2, [], [])]
    assert find_contamination(docs.limit(0), items).count() == 0
