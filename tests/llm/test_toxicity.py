"""Toxicity scores: the index against a full comparison, and labels held out. All texts and
insults are made up."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from eventlens.llm.toxicity import Index, document_toxicity, fitted, rising, scored
from tests.llm.helpers import ODD, frame, prose


def test_index_finds_the_nearest_examples():
    rng = np.random.default_rng(5)
    every = rng.random((700, 40)) * (rng.random((700, 40)) < 0.1)
    every[300:400] = every[0]  # many equal examples
    every = (every / np.maximum(np.sqrt((every ** 2).sum(axis=1)), 1e-9)[:, None]).astype(np.float32)
    owner, term = np.nonzero(every)
    index = Index(list(range(700)), rng.integers(0, 2, 700), np.count_nonzero(every, axis=1), term, every[owner, term], 40)
    for row in [*every[::9], np.zeros(40, np.float32)]:
        found, cosines = index.near(np.flatnonzero(row), row[row > 0], 12)
        best = np.sort(every @ row)[::-1][:12]
        assert np.allclose(cosines, best[best > 1e-9], atol=1e-5)
        assert np.allclose(every[[index.keys[i] for i in found]] @ row, cosines, atol=1e-5)


def test_scores_tell_held_out_texts_apart(spark):
    rng = random.Random(3)
    rows = []
    for i in range(600):
        words = prose(rng, rng.randint(5, 80)).split(" ")
        for _ in range(rng.randint(1, 3) if i % 5 == 0 else 0):
            words.insert(rng.randrange(len(words) + 1), rng.choice(["grumbok", "SNORVEL", "plimdit"]))
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    rows += [(1000 + i, t, None) for i, t in enumerate(ODD)] + [(2000, "you grumbok", None), (2001, "x " * 300_000, 0)]
    table = frame(spark, rows, "doc_id long, text string, toxic int").withColumn("score", F.lit("x"))
    model = fitted(table, table.where("doc_id % 3 != 1"))
    found = {r.doc_id: r for r in scored(table, model).collect()}
    assert len(found) == len(rows)
    wrong = [i for i, _, toxic in rows if toxic is not None and i % 3 == 1 and (found[i].score >= 0.7) != bool(toxic)]
    assert len(wrong) <= 2
    assert found[2000].score >= 0.7 and found[2000].evidence[0].toxic == 1
    assert found[1000].score == found[1001].score < 0.2 and found[1000].evidence == []


def test_without_labels_or_texts(spark):
    table = frame(spark, [(1, "some text", 1)], "doc_id long, text string, toxic int")
    empty = table.where("doc_id > 5")
    assert [r.score for r in scored(table, fitted(table, empty)).collect()] == [0.0]
    assert scored(empty, fitted(empty, empty)).collect() == []


def test_calibration_never_falls():
    assert rising(np.array([0, 4, 4, 0, 2]), np.array([0, 2, 1, 0, 2])).tolist() == [0.375, 0.375, 0.375, 0.375, 1.0]


def test_given_documents(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    found = document_toxicity(spark, root).where("held_out").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id")
    hit, said, toxic = found.agg(*(F.count_if(F.expr(x)) for x in ("predicted = 1 and toxic = 1", "predicted = 1", "toxic = 1"))).first()
    assert hit >= 0.6 * toxic and hit >= 0.9 * said
