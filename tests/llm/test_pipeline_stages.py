"""Each stage of the corpus pipeline on made-up documents: what goes, what changes and what stays."""

from __future__ import annotations

import random

import pytest
import tokenizers

import corpus_pipeline
from tidelog.llm import jobs
from tidelog.llm.tokens import vocabulary_file

STAGES = dict(corpus_pipeline.STAGES)
LAYOUT = "doc_id long, text string, lang string, source string, n_chars long, kept string, id string"


def _prose(seed, words=120):
    rng = random.Random(seed)
    return " ".join(rng.choice(("the", "of", "and", "to")) if rng.random() < 0.4 else f"w{rng.randrange(9999)}" for _ in range(words))


def _apply(spark, stage, texts):
    """Texts by doc_id after one stage, whose result has the columns of documents."""
    rows = [(k, text, "en", None, None, "x", "y") for k, text in texts.items()]
    result = STAGES[stage](spark, spark.createDataFrame(rows, LAYOUT), "")
    assert result.columns == [field.split()[0] for field in LAYOUT.split(", ")]
    assert STAGES[stage](spark, spark.createDataFrame([], LAYOUT), "").count() == 0
    return {row.doc_id: row.text for row in result.collect()}


def test_quality_rules_drop_junk_only(spark):
    good = {k: _prose(k) for k in range(20)}
    assert _apply(spark, "quality rules", good | {20: None, 21: "", 22: "too short", 23: "again " * 90}) == good


def test_line_dedup_cuts_passages_from_later_documents(spark):
    shared, own = _prose(1, 60), [_prose(k, 60) for k in (2, 3)]
    texts = {1: f"{own[0]}\n{shared}", 2: f"{shared}\n{own[1]}", 3: shared, 4: None, 5: ""}
    left = _apply(spark, "line dedup", texts)
    assert left.keys() == {1, 2, 4, 5}
    assert left[1] == texts[1]
    assert left[2].strip() == own[1]


def test_near_dedup_keeps_the_first_of_each_group(spark):
    text = _prose(4)
    texts = {3: text, 5: text + " end", 9: text.upper(), 10: _prose(5), 11: None, 12: "", 13: ""}
    left = _apply(spark, "near dedup", texts)
    assert left == {k: texts[k] for k in (3, 10, 11, 12, 13)}


def test_secret_scan_masks_and_keeps_every_document(spark):
    texts = {1: "set password = abcdefghijkl now", 2: "a clean text", 3: None, 4: ""}
    assert _apply(spark, "secret scan", texts) == texts | {1: "set [secret] now"}


def test_packing_keeps_every_token(spark):
    texts = [_prose(k, 100 + 300 * k) for k in range(6)] + [None, ""]
    rows = [(k, text, "en", None, None, "x", "y") for k, text in enumerate(texts)]
    pieces = STAGES["packing"](spark, spark.createDataFrame(rows, LAYOUT), "").collect()
    encoder = tokenizers.Tokenizer.from_file(vocabulary_file("byte_bpe_50k.json"))
    lengths = {k: sum(piece.length for piece in pieces if piece.doc_id == k) for k in range(len(texts))}
    assert lengths == {k: len(encoder.encode(text or "", add_special_tokens=False).ids) + 1 for k, text in enumerate(texts)}


@pytest.mark.parametrize("job", [jobs.toxicity_scores, jobs.quality_scores])
def test_scores_do_not_depend_on_held_out_labels(spark, scratch, job):
    """With the labels of all held-out rows turned round, every score stays the same."""
    documents = [(k, _prose(k, 30) + (" stinkpot stinkpot." if k % 3 == 0 else ".")) for k in range(240)]
    scores, held_out = [], set()
    for turned in (False, True):
        folder = f"{scratch}/{turned}"
        spark.createDataFrame(documents, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
        labels = [(k, int((k % 3 == 0) != (turned and k in held_out))) for k, _ in documents]
        labelled = spark.createDataFrame([(k, label, label) for k, label in labels], "doc_id long, toxic int, quality int")
        labelled.write.parquet(f"{folder}/labels.parquet")
        rows = job(spark, folder).orderBy("doc_id").collect()
        held_out = {row.doc_id for row in rows if row.held_out}
        scores.append([row.score for row in rows])
    assert 0 < len(held_out) < 240
    assert scores[0] == pytest.approx(scores[1], abs=1e-9)
