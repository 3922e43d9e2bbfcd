"""The stages together: what each one decides shows in the next one's input. All texts are made up for the test."""

import os
import random

import corpus_pipeline


def test_stages_take_effect(spark, scratch):
    rng = random.Random(1)
    make = lambda n: [rng.choice("abcdefghijkl") + rng.choice("mnopqrstu") + rng.choice("vwxyz") for _ in range(n)]
    good, question = [make(80) for _ in range(150)], " ".join(make(25))
    junk = [[w + "***" for w in make(80)] for _ in range(80)]
    near = [*good[0][:40], "other", *good[0][41:]]
    texts = [" ".join(x) for x in good + junk] + [" ".join(good[1]), " ".join(near), " ".join(good[2]) + " " + question + " " + " ".join(make(5)), question]
    docs = [(i, t, "en", "s", len(t)) for i, t in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i < 150), 0) for i in range(230)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    left, kept = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, left, scratch)
        assert out.columns == left.columns
        out.write.parquet(os.path.join(scratch, name))
        left = spark.read.parquet(os.path.join(scratch, name))
        kept.append({r.doc_id: r.text for r in left.collect()})
    graded, once, apart, clean = kept
    assert not set(range(150, 230)) & set(graded) and len(set(range(150)) & set(graded)) >= 148
    assert 1 not in once and 230 in once and 231 in once
    assert 231 not in apart and 0 in apart
    assert all(question not in text for text in clean.values()) and 233 not in clean
    samples = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in samples} == set(clean) and len(samples) == 2 * len(clean)
