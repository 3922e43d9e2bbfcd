"""Removal of repeated windows against a plain scan in order of the ids."""

import random
import re

import pytest

from emporia.llm import substring_dedup
from emporia.llm.substring_dedup import remove_repeats


def expected(texts, window):
    seen, out = set(), {}
    for doc, text in sorted(texts, key=lambda x: x[0]):
        own = re.findall("[^\x20\x09-\x0d]+", text or "")
        removed = set()
        for i in range(len(own) - window + 1):
            key = tuple(own[i : i + window])
            if key in seen:
                removed.update(range(i, i + window))
            seen.add(key)
        out[doc] = len(own), len(removed), " ".join(w for i, w in enumerate(own) if i not in removed)
    return out


@pytest.mark.parametrize("window", [3, 20])
@pytest.mark.parametrize("frequent", [2e-5, 0.02])
def test_matches_plain_scan(spark, window, frequent, monkeypatch):
    monkeypatch.setattr(substring_dedup, "FREQUENT", frequent)
    monkeypatch.setattr(substring_dedup, "BUCKET_WORDS", 500)
    rng = random.Random(window)
    make = lambda n: "".join(rng.choice("abcdefghij") + rng.choice(["é", "", "K"]) + rng.choice([" ", " ", "\n", " \t"]) for _ in range(n))
    passages = [make(rng.randint(10, 60)) for _ in range(5)]
    texts = [(i, "".join(rng.choice([make(rng.randint(0, 40)), rng.choice(passages)]) for _ in range(rng.randint(0, 6)))) for i in range(-5, 80)]
    texts += [(200, None), (201, ""), (202, " \n "), (203, "same " * 3000), (204, "same " * 25), (205, texts[9][1]), (206, texts[9][1])]
    docs = spark.createDataFrame([(i, t, i) for i, t in texts], "doc_id int, text string, n_words int").repartition(5)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeats(docs, window=window).collect()}
    assert got == expected(texts, window)


def test_near_copies_of_repetitive_text_keep_their_own_words(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "FREQUENT", 1)
    texts = []
    for i in range(40):
        row = [f"{i}-{j}" for j in range(8)] * 12
        texts += [(2 * i, " ".join(row)), (2 * i + 1, " ".join([*row[:48], "changed", *row[49:]]))]
    docs = spark.createDataFrame(texts, "doc_id int, text string").coalesce(1)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeats(docs).collect()}
    assert got == expected(texts, 20)


def test_odd_rows(spark):
    text = " ".join(map(str, range(30)))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text + " more"), (2, "short")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in remove_repeats(docs).collect())
    assert got == [(0, 31, 0), (1, 30, 30), (1, 30, 30), (2, 1, 0)]
    assert remove_repeats(docs.limit(0)).count() == 0
