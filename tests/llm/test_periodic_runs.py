"""Periodic runs against a search of every period at every place. All texts here are made up for the test."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa

from emporia.llm.periodic_runs import collapse_runs
from emporia.llm.queries import longest_runs
from emporia.llm.recompression import Grammar
from emporia.llm.words import BLANK_SEPARATED, find_words, mix


def expected(words):
    """(start, length, period) by definition: for each period, the stretches in which words that far apart are equal."""
    runs = {}
    for p in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(p, len(words) + 1):
            if i == len(words) or words[i] != words[i - p]:
                if i - start >= max(24, 3 * p):
                    runs.setdefault((start, i - start), p)
                start = i - p + 1
    return sorted((*run, p) for run, p in runs.items())


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def random_texts(rng, n):
    for _ in range(n):
        words = []
        while len(words) < rng.choice([5, 40, 150, 400]):
            part = rng.choices("abcdé", k=rng.randint(1, 12))
            words += part * rng.choice([1, 1, 3, 9, 30]) + part[: rng.randint(0, len(part))]
        yield rng.choice([" ", "\n", "\t "]).join(words)


def test_matches_every_period(spark):
    rng = random.Random(5)
    texts = [*random_texts(rng, 400), None, "", " \n", "a", "a " * 5000, "a b " * 3000 + "a " * 3000, " ".join(map(str, range(3000))) + " 2999" * 30]
    docs = spark.createDataFrame([(i % 50, text, i, "x") for i, text in enumerate(texts)], "doc_id long, text string, own int, runs string")
    found = collapse_runs(docs).collect()
    assert len(found) == len(texts)
    for r in found:
        words = re.findall("[^ \t-\r]+", texts[r.own] or "")
        runs = expected(words) if len(words) < 1000 else None
        assert r.n_words == len(words)
        if runs is not None:
            assert [tuple(x) for x in r.runs] == runs, r.text
        assert r.collapsed_text == collapsed(words, r.runs)
    long = {r.own: [tuple(x) for x in r.runs] for r in found if r.n_words > 2500}
    assert sorted(long.values()) == [[(0, 5000, 1)], [(0, 6001, 2), (6000, 3000, 1)], [(2999, 31, 1)]]
    assert collapse_runs(docs.limit(0)).count() == 0


def test_grammar_extends_like_plain_comparison():
    rng = np.random.default_rng(3)
    for size, letters in [(50, 2), (3000, 2), (3000, 1), (2000, 30)]:
        names = mix(rng.integers(0, letters, size).astype(np.uint64) + np.uint64(9))
        names[size // 2 :] = names[: size - size // 2]
        names[0], names[-1] = 1, 2
        grammar, a, b = Grammar(names), rng.integers(1, size - 1, 500), rng.integers(1, size - 1, 500)
        a, b = a[a != b], b[a != b]
        for step in (1, -1):
            for i, j, n in zip(a, b, grammar.extend(a, b, step)):
                k = 0
                while names[i + k * step] == names[j + k * step]:
                    k += 1
                assert n == k


def test_digests(spark):
    words = ["x"] * 24 + ["y"] + ["a", "b"] * 20
    found = longest_runs(spark.createDataFrame([(1, " ".join(words)), (2, None)], "doc_id long, text string")).collect()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(found[0]) == (1, 2, 0, 24, 1, 24000, digest("0,24,1\n25,40,2\n"), digest("x y a b"))
    assert tuple(found[1]) == (2, 0, None, None, None, None, digest(""), digest(""))


def test_words_of_all_texts_are_told_apart():
    assert len(find_words(pa.array(["a b", None, "c"]), BLANK_SEPARATED, fold=False).hashes) == 3
