"""Quality classifier: gradient-boosted trees over simple statistics of documents.

Each statistic is cut into a few bins, so that a tree finds its splits from
histograms.  The trained trees are flattened into arrays, and a batch of
documents walks down each tree together.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.llm.words import SPACE, TextBlock, blocks, hash_words

#: Bound of the training sample; its rows are statistics, so their size doesn't depend on the texts.
MAX_EXAMPLES = 50_000
BINS, TREES, DEPTH = 32, 60, 4
LEARNING_RATE, MIN_LEAF_WEIGHT, SHRINKAGE = 0.2, 1.0, 1.0
THRESHOLD = 0.3

STATISTICS = (
    "log_words",
    "word_length",
    "upper",
    "digits",
    "symbols",
    "punctuation",
    "beyond_ascii",
    "log_line_words",
    "repeats_last_word",
    "distinct_words",
    "single_characters",
    "short_words",
    "ends_with_sign",
)


def _bytes(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


_UPPER, _DIGITS = _bytes(bytes(range(65, 91))), _bytes(b"0123456789")
_LETTERS = _UPPER | _bytes(bytes(range(97, 123))) | _bytes(bytes(range(128, 256)))
_SYMBOLS = _bytes(b"#*$%&|<>@^~=+_\\{}[]")
_PUNCTUATION = ~(_LETTERS | _DIGITS | _SYMBOLS | SPACE)
_BEYOND_ASCII = _bytes(bytes(range(0xC0, 256)))


def document_statistics(block: TextBlock, texts: int) -> np.ndarray:
    """One row of STATISTICS per text, mostly shares of its characters or words; zeros for texts without words."""

    def share_of_bytes(table: np.ndarray) -> np.ndarray:
        return np.add.reduceat(table[block.raw], block.starts, dtype=np.int64) / characters

    def share_of_words(chosen: np.ndarray) -> np.ndarray:
        return np.bincount(block.owner[chosen], minlength=texts) / np.maximum(words, 1)

    owner, length = block.owner, block.end - block.begin
    words = np.bincount(owner, minlength=texts)
    characters = np.maximum(np.bincount(owner, length, minlength=texts), 1)
    lines = np.add.reduceat(block.raw == 10, block.starts, dtype=np.int64)
    again = np.zeros(len(owner), bool)
    again[1:] = (block.hashes[1:] == block.hashes[:-1]) & (owner[1:] == owner[:-1])
    order = np.lexsort((block.hashes, owner))
    distinct = np.ones(len(owner), bool)
    distinct[1:] = (block.hashes[order][1:] != block.hashes[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    rows = [
        np.log1p(words),
        characters / np.maximum(words, 1),
        *(share_of_bytes(table) for table in (_UPPER, _DIGITS, _SYMBOLS, _PUNCTUATION, _BEYOND_ASCII)),
        np.log1p(words / np.maximum(lines, 1)),
        share_of_words(again),
        np.bincount(owner[order][distinct], minlength=texts) / np.maximum(words, 1),
        share_of_words(length == 1),
        share_of_words(length <= 3),
        share_of_words(~_LETTERS[block.raw[block.end - 1]]),
    ]
    return np.where(words[:, None] > 0, np.stack(rows, axis=1), 0.0)


@dataclass
class Trees:
    """All nodes of all trees, one after another; a leaf is its own child."""

    roots: np.ndarray
    statistic: np.ndarray
    threshold: np.ndarray  # up to it a document goes left
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray  # of leaves
    base: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row of statistics."""
        node = np.repeat(self.roots[None, :], len(rows), axis=0)
        at = np.arange(len(rows))[:, None]
        for _ in range(DEPTH):
            goes_left = rows[at, self.statistic[node]] <= self.threshold[node]
            node = np.where(goes_left, self.left[node], self.right[node])
        return 1 / (1 + np.exp(-(self.base + self.value[node].sum(axis=1))))


def _best_split(bins: np.ndarray, slope: np.ndarray, weight: np.ndarray) -> tuple[float, int, int]:
    """Gain, statistic and last bin on the left of the best split of some documents."""
    columns = bins.shape[1]
    flat = (bins + np.arange(columns) * BINS).ravel()
    histograms = [
        np.bincount(flat, np.repeat(values, columns), minlength=columns * BINS).reshape(columns, BINS).cumsum(axis=1)
        for values in (slope, weight)
    ]
    (left, left_weight), (total, total_weight) = histograms, (slope.sum(), weight.sum())
    gain = left**2 / (left_weight + SHRINKAGE) + (total - left) ** 2 / (total_weight - left_weight + SHRINKAGE)
    gain -= total**2 / (total_weight + SHRINKAGE)
    gain[np.minimum(left_weight, total_weight - left_weight) < MIN_LEAF_WEIGHT] = 0
    best = int(gain.argmax())
    return float(gain.flat[best]), best // BINS, best % BINS


def fit(rows: np.ndarray, good: np.ndarray) -> Trees:
    """Boosted trees for statistics `rows` with labels `good`.  With one label only, every score is that of its share."""
    share = np.clip(good.mean() if len(good) else 0.5, 0.01, 0.99)
    base = float(np.log(share / (1 - share)))
    edges = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0) if len(rows) else np.zeros((BINS - 1, rows.shape[1]))
    bins = np.stack([np.searchsorted(edges[:, k], rows[:, k]) for k in range(rows.shape[1])], axis=1)
    nodes: list[list[float]] = []  # statistic, threshold, left, right, value
    roots, raw = [], np.full(len(rows), base)

    def grow(members: np.ndarray, depth: int) -> int:
        number = len(nodes)
        nodes.append([0, np.inf, number, number, 0.0])
        gain, statistic, last = _best_split(bins[members], slope[members], weight[members]) if depth else (0.0, 0, 0)
        if gain <= 1e-9 or last == BINS - 1:
            step = slope[members].sum() / (weight[members].sum() + SHRINKAGE)
            nodes[number][4] = LEARNING_RATE * step
            raw[members] += LEARNING_RATE * step
            return number
        low = bins[members, statistic] <= last
        nodes[number][:2] = statistic, edges[last, statistic]
        nodes[number][2] = grow(members[low], depth - 1)
        nodes[number][3] = grow(members[~low], depth - 1)
        return number

    for _ in range(TREES if 0 < good.sum() < len(good) else 0):
        chance = 1 / (1 + np.exp(-raw))
        slope, weight = good - chance, chance * (1 - chance)
        roots.append(grow(np.arange(len(rows)), DEPTH))
    table = np.array(nodes, float).reshape(-1, 5)
    statistic, left, right = (table[:, k].astype(np.int32) for k in (0, 2, 3))
    return Trees(np.array(roots, np.int32), statistic, table[:, 1], left, right, table[:, 4], base)


def choose_examples(labels: DataFrame, limit: int = MAX_EXAMPLES) -> DataFrame:
    """At most `limit` rows of `labels` (doc_id, quality), picked by a hash of doc_id."""
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality")
    return known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)


def train(examples: DataFrame) -> Trees:
    """Fit to `examples` (text, quality).  Statistics are taken where the texts are; one task then grows the trees."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in blocks(batch.column("text").to_pylist()):
                rows = document_statistics(hash_words(texts), len(texts))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row.tobytes() for row in rows], pa.binary()), batch.column("quality").slice(first, len(texts)).cast(pa.int32())],
                    names=["row", "quality"],
                )

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        if not parts:
            return
        found = pd.concat(parts, ignore_index=True).sort_values(["row", "quality"])  # the same trees in every run
        rows = np.frombuffer(b"".join(found["row"]), float).reshape(-1, len(STATISTICS))
        yield pd.DataFrame({"trees": [pickle.dumps(fit(rows, found["quality"].to_numpy() == 1).__dict__)]})

    described = examples.select("text", "quality").mapInArrow(describe, "row binary, quality int")
    found = described.repartition(1).mapInPandas(learn, "trees binary").collect()
    return Trees(**pickle.loads(found[0][0])) if found else fit(np.zeros((0, len(STATISTICS))), np.zeros(0, bool))


def score_quality(docs: DataFrame, trees: Trees, threshold: float = THRESHOLD) -> DataFrame:
    """Score each text of `docs` (doc_id, text).

    Returns one row per input row, repeated ones too: doc_id, score (0 to 1,
    higher for better texts) and predicted (1 from `threshold` on).  Null and
    empty texts are judged as texts without words.  Other columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in blocks(batch.column("text").to_pylist()):
                scores = trees.scores(document_statistics(hash_words(texts), len(texts)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(texts)).cast(pa.int64()), pa.array(scores)]
                    + [pa.array((scores >= threshold).astype(np.int32))],
                    names=["doc_id", "score", "predicted"],
                )

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double, predicted int")
