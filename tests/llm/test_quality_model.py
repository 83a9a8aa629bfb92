"""The quality classifier on held-out texts."""

from __future__ import annotations

import random

import numpy as np

from tidelog.llm import quality_model


def _text(rng, good):
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(rng.randint(20, 200))]
    if not good:
        words = [word.upper() + "!!" for word in words] if rng.random() < 0.5 else [words[0]] * len(words)
    return " ".join(words)


def test_held_out_texts(spark):
    rng = random.Random(3)
    rows = [(k, _text(rng, k % 4 > 0), int(k % 4 > 0)) for k in range(600)]
    examples = spark.createDataFrame(rows[:400], "doc_id long, text string, quality int")
    trees = quality_model.train(examples)
    odd = [(900, None), (901, ""), (None, " \n"), (902, "word " * 200_000), (902, "word " * 200_000)]
    docs = spark.createDataFrame([row[:2] for row in rows[400:]] + odd, "doc_id long, text string")
    scores = quality_model.score_quality(docs, trees).collect()
    assert len(scores) == 205 and all(0 <= row.score <= 1 for row in scores)
    truth = {row[0]: row[2] for row in rows[400:]}
    right = [row.predicted == truth[row.doc_id] for row in scores if row.doc_id in truth]
    assert np.mean(right) > 0.97
    assert {row.predicted for row in scores if row.doc_id == 902} == {0}


def test_without_usable_labels(spark):
    none = spark.createDataFrame([], "doc_id long, text string, quality int")
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert quality_model.score_quality(docs, quality_model.train(none)).first().score == 0.5
    one = spark.createDataFrame([(1, "some words", 1)], none.schema)
    assert quality_model.score_quality(docs, quality_model.train(one)).first().score > 0.9


def test_sample_is_bounded(spark):
    labels = spark.range(50).selectExpr("id as doc_id", "if(id % 5 = 0, null, int(id % 2)) as quality")
    assert quality_model.choose_examples(labels, 10).count() == 10
    assert quality_model.choose_examples(labels).count() == 40
