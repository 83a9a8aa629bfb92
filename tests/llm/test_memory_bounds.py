"""Very long texts and words, and the bounds of caches and training samples."""

from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

from tidelog.llm import tokens, toxicity, words


def test_hashes_do_not_depend_on_pieces(monkeypatch):
    texts = ["Ab cd ab\tefgh", "", " ", "cd " * 40 + "x" * 50, "é日本 ab"]
    whole = words.hash_words(texts, lower=True)
    monkeypatch.setattr(words, "PIECE_BYTES", 7)
    pieces = words.hash_words(texts, lower=True)
    assert pieces.hashes.tolist() == whole.hashes.tolist()
    shorter = np.minimum(whole.end, whole.begin + 2)
    for found, expected in zip(pieces.slices(whole.begin, shorter, whole.end), whole.slices(whole.begin, shorter, whole.end), strict=True):
        assert found.tolist() == expected.tolist()
    spelled = [bytes(whole.raw[a:b]).decode().replace("A", "a") for a, b in zip(whole.begin, whole.end, strict=True)]
    assert len(set(zip(spelled, whole.hashes.tolist(), strict=True))) == len(set(spelled)) == len(set(whole.hashes.tolist()))


def test_small_caches_and_long_words_keep_ids_right(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_CACHED_BYTES", 2_000)
    monkeypatch.setattr(tokens, "MAX_WORD_LENGTH", 12)
    path = tokens.vocabulary_file("byte_bpe_50k.json")
    encoder, plain = tokens.TextEncoder(path), Tokenizer.from_file(path)
    line = "これは空白のない長い行です。" * 5
    texts = [f"word{k} and\n{line} more {line}\n\n{'x' * k} end" for k in range(40)] + [line, f" {line}", f"{line}\n"]
    for text in texts * 2:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
        assert len(encoder.known) < 40


def test_training_leaves_out_texts_that_do_not_fit(spark):
    rows = [(f"you awful{k % 2} fool. fine {k}", 1) for k in range(30)] + [(f"a calm day. fine {k}", 0) for k in range(30)]
    schema = "text string, toxic int"
    usual = toxicity.train(spark.createDataFrame(rows, schema), max_characters=5_000)
    long = [("calm fool " * 600, 0), (None, 0)]
    assert np.allclose(toxicity.train(spark.createDataFrame(rows + long[:1], schema), max_characters=5_000), usual)
    assert len(toxicity.train(spark.createDataFrame(rows + long, schema), max_characters=5_000)) == len(usual)
