"""Quality rules: reject texts whose letters and words are distributed unlike any language.

Every text gets two histograms: its characters by class and its most common
function words.  The mean histograms of each language, over the whole corpus,
are the references.  A text is rejected when its Jensen-Shannon distances to
the nearest references, averaged over both histograms, are too large.  Texts too short for a stable histogram,
and those in a language without a reference, pass this test.  Simple counts (length, repeated three-word windows) reject
further texts before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelog.llm.words import SPACE, blocks, hash_words, mix
from tidelog.workspace import run_folder

#: The commonest function words of some languages; those of others are taken from the corpus.
COMMON_WORDS = {
    "en": "the of and to in a is that it for on with as was he be at by this from or are".split(),
    "fr": "le la les de des du et un une en que qui est pour dans sur pas par au avec".split(),
    "de": "der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als".split(),
    "es": "el la los las de del que y en un una por con no su para es al se lo".split(),
}
COMMON_WORDS_PER_LANGUAGE = 20
#: Long enough texts that a language needs for common words and a reference from the corpus.
MIN_REFERENCE_TEXTS = 30
_SYMBOLS = b"#*$%&|<>"
CHAR_CLASSES = ("lower", "upper", "digit", "symbol", "punctuation", "beyond_ascii")
_SPACE_CLASS, _CONTINUATION = 6, 7

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_WORDS_FOR_HISTOGRAMS = 50
MAX_DISTANCE = 0.23

_FEATURES = (
    "doc_id long, lang string, n_words long, word_chars long, n_symbols long, "
    "n_dup_lines long, n_repeat_words long, char_counts array<long>, word_counts array<long>"
)


def _class_table() -> np.ndarray:
    table = np.full(256, 4, dtype=np.uint8)
    table[97:123], table[65:91], table[48:58] = 0, 1, 2
    table[list(_SYMBOLS)] = 3
    table[0xC0:] = 5
    table[0x80:0xC0] = _CONTINUATION
    table[SPACE] = _SPACE_CLASS
    return table


def _repeated_lines(text: str) -> int:
    if "\n" not in text:
        return 0
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def common_words(docs: DataFrame) -> dict[str, list[str]]:
    """Common words of each language of `docs` (text, lang) that can have a reference."""
    lang = F.col("lang").cast("string")
    others = docs.select(lang.alias("lang"), "text").where(~F.col("lang").isin(list(COMMON_WORDS)))
    frequent = others.groupBy("lang").count().where(F.col("count") >= MIN_REFERENCE_TEXTS)
    names = [row.lang for row in frequent.collect()]
    if not names:
        return COMMON_WORDS
    words = F.filter(F.split(F.lower("text"), r"[ \t\n\x0B\f\r]+"), lambda word: word != "")
    texts = others.where(F.col("lang").isin(names)).select("lang", words.alias("words"))
    texts = texts.where(F.size("words") >= MIN_WORDS_FOR_HISTOGRAMS)
    counts = texts.select("lang", F.explode("words").alias("word")).groupBy("lang", "word").count()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    found: dict[str, list[str]] = {}
    for row in counts.withColumn("rank", rank).where(F.col("rank") <= COMMON_WORDS_PER_LANGUAGE).collect():
        found.setdefault(row.lang, []).append(row.word)
    return COMMON_WORDS | found


def text_features(batches: Iterator[pa.RecordBatch], words: list[str]) -> Iterator[pa.RecordBatch]:
    """Counts and histograms, with a class for each of `words`, of each text of Arrow batches (doc_id, text, lang)."""
    classes = _class_table()
    # Each common word counts as written here or with a capital first letter.
    common = hash_words([" ".join([*words, *map(str.capitalize, words)])]).hashes
    order = np.argsort(common)
    common, order, bins = common[order], order % len(words), len(words) + 1
    for batch in batches:
        texts = batch.column("text").to_pylist()
        for first, run in blocks(texts):
            block, n = hash_words(run), len(run)
            n_words = np.bincount(block.owner, minlength=n)
            by_class = np.stack(
                [np.add.reduceat(classes[block.raw] == k, block.starts, dtype=np.int64) for k in range(7)], axis=1
            )
            place = np.minimum(np.searchsorted(common, block.hashes), len(common) - 1)
            place = np.where(common[place] == block.hashes, order[place], bins - 1)
            by_word = np.bincount(block.owner * bins + place, minlength=n * bins).reshape(n, bins)
            window, at = block.windows(3)
            _, group, size = np.unique(
                window ^ mix(block.owner[at].astype(np.uint64)), return_inverse=True, return_counts=True
            )
            at = at[size[group] > 1]
            covered = np.zeros(len(block.owner), dtype=bool)
            for k in range(3):
                covered[at + k] = True
            repeated = np.bincount(block.owner[covered], minlength=n)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(first, n).cast(pa.int64()),
                    batch.column("lang").slice(first, n).cast(pa.string()),
                    pa.array(n_words, pa.int64()),
                    pa.array(by_class[:, :6].sum(axis=1), pa.int64()),
                    pa.array(by_class[:, 3], pa.int64()),
                    pa.array([_repeated_lines(text) for text in run], pa.int64()),
                    pa.array(repeated, pa.int64()),
                    pa.array(list(by_class[:, :6]), pa.list_(pa.int64())),
                    pa.array(list(by_word), pa.list_(pa.int64())),
                ],
                names=[field.split()[0] for field in _FEATURES.split(", ")],
            )


def _share_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of texts and sum of their character and word shares, for each language of these batches."""
    texts: dict[str, int] = {}
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        counts = [batch.column(name).flatten().to_numpy().reshape(len(langs), -1) for name in ("char_counts", "word_counts")]
        shares = np.hstack([count / np.maximum(count.sum(axis=1, keepdims=True), 1) for count in counts])
        for lang in set(langs):
            texts[lang] = texts.get(lang, 0) + int((langs == lang).sum())
            sums[lang] = sums.get(lang, 0) + shares[langs == lang].sum(axis=0)
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(texts), pa.string()), pa.array(list(texts.values()), pa.int64())]
        + [pa.array(list(sums.values()), pa.list_(pa.float64()))],
        names=["lang", "texts", "sums"],
    )


def js_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2, 0 to 1) of each row of counts to one distribution; 0 for empty rows."""
    total = counts.sum(axis=1, keepdims=True)
    p = counts / np.maximum(total, 1)
    middle = (p + reference) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        left = np.where(p > 0, p * np.log2(p / middle), 0).sum(axis=1)
        right = np.where(reference > 0, reference * np.log2(reference / middle), 0).sum(axis=1)
    return np.where(total[:, 0] > 0, np.sqrt(np.clip((left + right) / 2, 0, 1)), 0.0)


def language_references(features: DataFrame, languages: list[str]) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Mean character and word distributions of those of `languages` that have enough texts.

    Only texts long enough for a stable histogram count.  One row per language and class reaches the driver.
    """
    long = features.where(F.col("lang").isin(languages) & (F.col("n_words") >= MIN_WORDS_FOR_HISTOGRAMS))
    sums = long.select("lang", "char_counts", "word_counts").mapInArrow(_share_sums, "lang string, texts long, sums array<double>")
    places = sums.select("lang", "texts", F.posexplode("sums").alias("place", "sum")).groupBy("lang", "place")
    means: dict[str, list[float]] = {}
    for row in sorted(places.agg(F.sum("texts").alias("texts"), F.sum("sum").alias("sum")).collect()):
        if row.lang in COMMON_WORDS or row.texts >= MIN_REFERENCE_TEXTS:
            means.setdefault(row.lang, []).append(row.sum / row.texts)
    cut = len(CHAR_CLASSES)
    return {lang: (np.array(mean[:cut]), np.array(mean[cut:])) for lang, mean in means.items()}


def quality_rules(docs: DataFrame, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """Judge each text of `docs` (doc_id, text, lang).

    Returns one row per input row: doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed, kept, char_distance and
    word_distance.  Null and empty texts have no words and fail.  A text
    is held against the references of all languages, so a wrong `lang` does no
    harm.  If its own `lang` is null or has too few texts for a reference, the
    counts alone decide.  Other columns are ignored, and
    repeated rows are judged alike.
    """
    folder = run_folder(docs.sparkSession, "quality_rules")
    common = common_words(docs)
    words = sorted({word for found in common.values() for word in found})
    docs.select("doc_id", "text", "lang").mapInArrow(lambda batches: text_features(batches, words), _FEATURES).write.parquet(folder)
    features = docs.sparkSession.read.parquet(folder)
    by_language = language_references(features, list(common))
    references = list(by_language.values())

    def distances(char_counts: pd.Series, word_counts: pd.Series) -> pd.DataFrame:
        if not references or char_counts.empty:
            return pd.DataFrame({"chars": np.zeros(len(char_counts)), "words": np.zeros(len(char_counts))})
        chars, words = np.stack(char_counts.to_list()), np.stack(word_counts.to_list())
        return pd.DataFrame(
            {
                "chars": np.min([js_distance(chars, reference) for reference, _ in references], axis=0),
                "words": np.min([js_distance(words, reference) for _, reference in references], axis=0),
            }
        )

    measure = F.pandas_udf(distances, "chars double, words double")
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    known = F.coalesce(F.col("lang").isin(list(by_language)), F.lit(False))
    strange = known & (F.col("n_words") >= MIN_WORDS_FOR_HISTOGRAMS) & (
        (F.col("distance.chars") + F.col("distance.words")) / 2 > max_distance
    )
    return features.withColumn("distance", measure("char_counts", "word_counts")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & ~strange).alias("kept"),
        F.col("distance.chars").alias("char_distance"),
        F.col("distance.words").alias("word_distance"),
    )
