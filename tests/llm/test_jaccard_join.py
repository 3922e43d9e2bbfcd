"""Groups of near-duplicate texts against a comparison of all pairs."""

import random
import re

import pytest

from emporia.llm import jaccard_join
from emporia.llm.components import connected_components
from emporia.llm.jaccard_join import near_duplicates

LOWER = {i: i + 32 for i in range(65, 91)}


def roots(nodes, edges):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in edges:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def shingles(text):
    own = re.findall("[^\x20\x09-\x0d]+", (text or "").translate(LOWER))
    return {tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set()


def expected(texts):
    sets = {i: shingles(t) for i, t in texts}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    return {i: (len(sets[i]), c) for i, c in roots(sets, links).items()}


def near_copies(rng):
    make = lambda n: [rng.choice("abcdefghijklmnop") + rng.choice("qrstuvé") for _ in range(n)]
    common, texts = make(60), []
    for _ in range(12):
        base = make(rng.choice([6, 12, 40, 120, 300]))
        for _ in range(rng.choice([1, 2, 5, 25])):
            own = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 40)):
                own[rng.randrange(len(own))] = rng.choice("XYZ")
            texts.append(" ".join(own + make(rng.choice([0, 0, 3]))))
    texts += [" ".join(common + make(rng.randint(5, 16))) for _ in range(40)]
    return texts


@pytest.mark.parametrize("frequent", [0, 50, 200_000])
def test_matches_all_pairs(spark, frequent, monkeypatch):
    monkeypatch.setattr(jaccard_join, "FREQUENT", frequent)
    monkeypatch.setattr(jaccard_join, "BUCKET_SHINGLES", 2000)
    texts = near_copies(random.Random(3))
    texts += [None, "", " \n", "one", "ONE", "one two", "one two three four", "One  two\tthree four", "same " * 4000, "same " * 5, "same " * 4, texts[0], texts[0].upper()]
    texts = list(enumerate(texts, -7))
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts], "doc_id long, text string, n_shingles int").repartition(4)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()} == expected(texts)


def test_odd_rows(spark):
    run = " ".join(map(str, range(40)))
    docs = spark.createDataFrame([(5, "filler " * 30), (5, run), (None, run + " end"), (6, "start " + run)], "doc_id long, text string")
    assert {r.component_id for r in near_duplicates(docs).collect() if r.n_shingles > 30} == {5}
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a B"), (1, "other text"), (None, None)], "doc_id long, text string")
    assert sorted(map(str, (tuple(r) for r in near_duplicates(docs).collect()))) == sorted(map(str, [(1, 1, 1), (1, 1, 1), (None, 1, 1), (1, 1, 1), (None, 0, None)]))
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(100, 160)] + [(0, i) for i in range(1, 40)] + [(200, 200), (5, 0), (5, 0)] + [(rng.randint(300, 400), rng.randint(300, 400)) for _ in range(60)]
    nodes = {n for e in edges for n in e if e[0] != e[1]}
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == roots(nodes, [e for e in edges if e[0] != e[1]])


def test_only_wanted_texts_are_looked_up(spark):
    # Made-up rows: the last one comes twice, and one has no id.
    rows = [(i, i % 97, f"text {i}") for i in range(2000)] + [(None, 7, "without id"), (1999, 1999 % 97, "text 1999")]
    docs = spark.createDataFrame(rows, "id long, tie long, text string")
    wanted = docs.where("id % 400 = 399 OR id IS NULL").select(jaccard_join._text_key("id", "tie")).distinct()
    found = jaccard_join.texts_of(docs, wanted)
    texts = [r.text for r in found.join(wanted, "key").collect()]
    assert sorted(texts) == ["text 1199", "text 1599", "text 1999", "text 399", "text 799", "without id"]
    assert found.count() <= len(texts) + 2


def test_many_filters_find_the_same_texts(spark, monkeypatch):
    docs = spark.createDataFrame([(i, i, f"text {i}") for i in range(500)], "id long, tie long, text string")
    wanted = docs.where("id < 100").select(jaccard_join._text_key("id", "tie"))
    monkeypatch.setattr(jaccard_join, "FILTER_KEYS", 30)
    assert jaccard_join.texts_of(docs, wanted).join(wanted, "key").count() == 100


def test_copies_with_many_edits_are_mostly_told_apart_without_their_texts(spark, monkeypatch):
    rng, compared = random.Random(5), []
    base = [f"w{i}" for i in range(200)]
    texts = []
    for number in range(60):
        own = list(base)
        for at in rng.sample(range(200), 4):
            own[at] = f"x{number}"
        texts.append((number, " ".join(own)))

    def counted(df, store=jaccard_join.materialize):
        df = store(df)
        if df.columns == ["a", "b"]:
            compared.append(df.count())
        return df

    monkeypatch.setattr(jaccard_join, "materialize", counted)
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()} == expected(texts)
    assert sum(compared) < 600  # of 1770 pairs


def test_more_pivots_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "PAIRS_A_LISTING", 0)
    texts = list(enumerate(near_copies(random.Random(4))))
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()} == expected(texts)
