"""Ordinal grades of texts: accuracy on texts that the model hasn't seen. All texts are made up for the test."""

import random

import numpy as np
from pyspark.sql import functions as F

from emporia.llm.quality import fit_grades, grade


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(4)
    rows = []
    for i in range(1600):
        words, level = ["".join(rng.choice(["ta", "lo", "ri", "ne", "su"]) for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(20, 200))], rng.choice([0, 1, 2, 2, 2])
        if level == 0:
            words = [w + rng.choice(["***", "!!!"]) for w in words]
        if level == 1:
            words = [w if i % 15 else "nincompoop" for i, w in enumerate(words)]
        rows.append((i, " ".join(words), level))
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(None, None, None), (-1, "", "x"), (-2, "ta " * 90_000, "x")], "doc_id long, text string, expected_grade string")
    labels = spark.createDataFrame([(i, level) for i, _, level in rows[:1000]] + [(None, 1), (3, None), (4, 7), (99_999, 1)], "doc_id long, grade int")
    model = fit_grades(docs, labels, 3)
    assert model.thresholds[0] <= model.thresholds[1]
    got = {r.doc_id: r for r in grade(docs, model).collect()}
    assert len(got) == 1603 and all(0 <= r.expected_grade <= 2 and 0 <= r.tail_probability <= 1 for r in got.values())
    again = fit_grades(docs.repartition(7, F.hash("text")), labels.repartition(3), 3)
    assert (again.weights == model.weights).all() and (again.thresholds == model.thresholds).all()
    assert np.mean([round(got[i].expected_grade) == level for i, _, level in rows[1000:]]) > 0.95


def test_no_ratings_and_no_texts(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    labels = docs.select("doc_id", F.lit(1).alias("grade")).limit(0)
    model = fit_grades(docs, labels, 3)
    assert abs(grade(docs, model).first().expected_grade - 1) < 1e-9
    assert grade(docs.limit(0), model).count() == 0
