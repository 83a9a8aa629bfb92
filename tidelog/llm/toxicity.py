"""Toxicity by multiple-instance learning: sentences are scored, but only documents have labels.

A document is toxic if at least one sentence is.  Its score is the noisy-or of
its sentences' scores: one minus the chance that none is toxic.  Training
passes each document's error back to its sentences through that rule, so the
model learns which sentences made a document toxic and can point them out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.llm.words import TextBlock, blocks, hash_words

FEATURE_BITS = 18
#: Bytes of a word's beginning that count as features of their own, besides the whole word.
#: Chosen, like MIN_FEATURE_DOCUMENTS and STEPS, by threefold cross-validation inside training rows.
PREFIXES = (3, 4, 5)
#: Bound of the training sample, for each of the two labels.
MAX_EXAMPLES_PER_LABEL = 3_000
#: Bound of all its texts together; texts that no longer fit are left out of training.
MAX_TRAINING_CHARACTERS = 32_000_000
MIN_FEATURE_DOCUMENTS = 5
STEPS, STEP_SIZE = 80, 0.1
THRESHOLD = 0.3


def sentence_features(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers (words x features), each word's sentence, and each sentence's first word.

    Sentences end at a full stop, exclamation or question mark, a line feed, or with the text.
    """
    begin, end = block.begin, block.end
    hashes = [block.hashes, *block.slices(begin, *(np.minimum(end, begin + size) for size in PREFIXES))]
    features = np.stack([(value >> np.uint64(64 - FEATURE_BITS)).astype(np.int32) for value in hashes], axis=1)
    if not len(begin):
        return features, np.empty(0, np.int64), np.empty(0, np.int64)
    stops = np.isin(block.raw[end - 1], np.frombuffer(b".!?", np.uint8)) | (block.raw[end] == 10)
    fresh = np.concatenate(([True], stops[:-1] | (block.owner[1:] != block.owner[:-1])))
    return features, np.cumsum(fresh) - 1, np.flatnonzero(fresh)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


def _noisy_or(scores: np.ndarray, owner: np.ndarray, count: int) -> np.ndarray:
    return -np.expm1(np.bincount(owner, np.log1p(-np.minimum(scores, 1 - 1e-12)), minlength=count))


def fit(texts: list[str], toxic: np.ndarray, toxic_share: float = 0.5) -> np.ndarray:
    """Weights of all features, and last the bias of every sentence.

    The two labels weigh as if `toxic_share` of the texts were toxic.  Weights
    are never negative: a word can make a sentence toxic but never excuse it,
    which keeps the model from learning clean documents by heart.
    """
    size = 1 << FEATURE_BITS
    features, sentences, owners, seen, sentence_count = [], [], [], np.zeros(size, np.int32), 0
    for first, run in blocks(texts):
        block = hash_words(run, lower=True)
        feature, sentence, starts = sentence_features(block)
        pairs = np.unique(block.owner[:, None] * np.int64(size) + feature)
        seen += np.bincount(pairs % size, minlength=size).astype(np.int32)
        features.append(feature)
        sentences.append(sentence + sentence_count)
        owners.append(block.owner[starts] + first)
        sentence_count += len(starts)
    weights = np.zeros(size + 1)
    weights[-1] = -5.0
    if not sentence_count or toxic.all() or not toxic.any():
        return weights
    feature, owner = np.concatenate(features), np.concatenate(owners)
    sentence = np.repeat(np.concatenate(sentences), feature.shape[1])
    frequent = (seen >= MIN_FEATURE_DOCUMENTS)[feature.ravel()]
    feature, sentence = feature.ravel()[frequent], sentence[frequent]
    balance = np.where(toxic, toxic_share / toxic.sum(), (1 - toxic_share) / (~toxic).sum())
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        score = _sigmoid(np.bincount(sentence, weights[feature], minlength=sentence_count) + weights[-1])
        whole = np.clip(_noisy_or(score, owner, len(texts)), 1e-9, 1)
        # Slope of the log-likelihood: a toxic document pulls each sentence by its share in the miss.
        pull = np.where(toxic, (1 - whole) / whole, -1.0) * balance
        slope = pull[owner] * score
        gradient = np.append(np.bincount(feature, slope[sentence], minlength=size), slope.sum())
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient**2 - square)
        weights += STEP_SIZE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        np.maximum(weights[:-1], 0, out=weights[:-1])
    return weights


def train(examples: DataFrame, toxic_share: float = 0.5, max_characters: int = MAX_TRAINING_CHARACTERS) -> np.ndarray:
    """Fit to `examples` (text, toxic), a bounded sample, in one task; only the weights reach the driver.

    Texts are taken in the order of a hash, as long as they fit into `max_characters`.
    """

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts, toxic, left = [], [], max_characters
        for batch in batches:
            for text, label in zip(batch["text"].fillna(""), batch["toxic"], strict=True):
                if len(text) <= left:
                    texts.append(text)
                    toxic.append(label == 1)
                    left -= len(text)
        if not texts:
            return
        weights = fit(texts, np.array(toxic), toxic_share)
        yield pd.DataFrame({"weights": [weights.astype("<f4").tobytes()]})

    rows = examples.select("text", F.col("toxic").cast("int")).repartition(1).sortWithinPartitions(F.xxhash64("text"), "toxic")
    rows = rows.mapInPandas(learn, "weights binary").collect()
    return np.frombuffer(rows[0][0], "<f4") if rows else fit([], np.zeros(0, bool)).astype("<f4")


def choose_examples(labels: DataFrame, per_label: int = MAX_EXAMPLES_PER_LABEL) -> DataFrame:
    """At most `per_label` toxic and clean rows of `labels` (doc_id, toxic), picked by a hash of doc_id."""
    picked = [
        labels.where(F.col("toxic") == toxic).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label)
        for toxic in (0, 1)
    ]
    return picked[0].unionByName(picked[1])


def score_toxicity(docs: DataFrame, weights: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """Score each text of `docs` (doc_id, text).

    Returns one row per input row: doc_id, score (0 to 1), predicted (1 from
    `threshold` on) and offending, the sentences that reach the threshold on
    their own.  Null and empty texts have no sentences and score 0.  Other
    columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in blocks(batch.column("text").to_pylist()):
                block = hash_words(texts, lower=True)
                feature, sentence, starts = sentence_features(block)
                single = np.bincount(sentence, weights[feature].sum(axis=1), minlength=len(starts)) + weights[-1]
                single = _sigmoid(single)
                whole = _noisy_or(single, block.owner[starts], len(texts))
                offending: list[list[str]] = [[] for _ in texts]
                last = np.append(starts[1:], len(block.end)) - 1
                for at in np.flatnonzero(single >= threshold):
                    span = block.raw[block.begin[starts[at]] : block.end[last[at]]]
                    offending[block.owner[starts[at]]].append(span.tobytes().decode("utf-8", "replace"))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, len(texts)).cast(pa.int64()),
                        pa.array(np.clip(whole, 0, 1)),
                        pa.array((whole >= threshold).astype(np.int32)),
                        pa.array(offending, pa.list_(pa.string())),
                    ],
                    names=["doc_id", "score", "predicted", "offending"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        score, "doc_id long, score double, predicted int, offending array<string>"
    )
