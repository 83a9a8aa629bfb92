"""Word counting and line splitting over the plain-text log.

Tokens of a line: lower-case the whole value (JVM full Unicode mapping with
the final-sigma rule, no normalisation), then split on the single space
keeping every empty piece; a token's position is its 0-based index.  NULL
values give no tokens and keys are ignored.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions.text import lower_text, split_drop_trailing, split_keep_all
from tidelog.operators.aggregates import running_count
from tidelog.operators.running import DEFAULT_BUCKET_WIDTH, bucket_width
from tidelog.operators.transforms import flat_map_values
from tidelog.plans.common import emit, load, new_run
from tidelog.sources.frames import count_frames
from tidelog.sources.logs import unique_records

TEXT_LOG = "text_lines"
WORD_COUNT_TOPIC = "streams-wordcount-output"


# Reference SQL (DuckDB dialect) over the raw table `text_lines`.  Queries that
# lower-case are not stated in SQL: DuckDB's lower-casing differs from the
# JVM's full Unicode mapping (dotted capital I, final sigma).
COUNT_BY_VALUE_SQL = """
SELECT value, count(*)::BIGINT AS count
FROM (SELECT DISTINCT value, src_partition, src_offset FROM text_lines WHERE value IS NOT NULL)
GROUP BY value"""


def _pieces_sql(sep: str, piece: str) -> str:
    return f"""
SELECT src_partition, src_offset, CAST(i - 1 AS INTEGER) AS pos, key, parts[i] AS {piece}
FROM (SELECT DISTINCT key, value, src_partition, src_offset,
             string_split(value, '{sep}') AS parts
      FROM text_lines WHERE value IS NOT NULL) AS r,
     generate_series(1, len(parts)) AS t(i)"""


SPLIT_SENTENCES_SQL = _pieces_sql(" ", "token")
FLAT_MAP_VALUES_SQL = _pieces_sql(",", "value")


def text_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records of the text log that carry a value."""
    log = load(spark, data_dir, TEXT_LOG).where(F.col("value").isNotNull())
    return unique_records(log.select("key", "value", "src_partition", "src_offset"))


def word_tokens(records: DataFrame, split: Callable[[Column], Column] = split_keep_all) -> DataFrame:
    """One row per token: position of the record, `pos` and the lower-cased `word`."""
    lowered = records.select("src_partition", "src_offset", lower_text("value").alias("value"))
    pieces = flat_map_values(lowered, split(F.col("value")), value_name="word")
    return pieces.select("src_partition", "src_offset", "pos", "word")


def count_words(tokens: DataFrame) -> DataFrame:
    """Occurrences per word (map-side partial counts, then one shuffle)."""
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each lower-cased word over all text lines."""
    return count_words(word_tokens(text_records(spark, data_dir)))


def word_count_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word count splitting like `String.split(" ")`: trailing empty pieces dropped."""
    return count_words(word_tokens(text_records(spark, data_dir), split_drop_trailing))


def word_count_updates(tokens: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Running count per word for every token in `(offset, partition, pos)` order."""
    counted = running_count(
        tokens, key="word", order=("src_offset", "src_partition", "pos"), bucket_width=bucket_width, dedupe_on=None
    )
    return counted.select("src_partition", "src_offset", "pos", "word", "count")


def word_count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The update stream of word counting, appended to an output log."""
    width = bucket_width(load(spark, data_dir, TEXT_LOG))
    updates = word_count_updates(word_tokens(text_records(spark, data_dir)), width)
    return emit(spark, updates, f"{new_run(spark, 'word_count_changelog')}/updates", mode="append")


def split_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's space-separated tokens, case and empty pieces kept."""
    records = text_records(spark, data_dir)
    pieces = flat_map_values(records, split_keep_all(F.col("value")), value_name="token")
    return pieces.select("src_partition", "src_offset", "pos", "key", "token")


def comma_pieces(records: DataFrame) -> DataFrame:
    """Each value split on commas into records under the same key."""
    pieces = flat_map_values(records, split_keep_all(F.col("value"), ","))
    return pieces.select("src_partition", "src_offset", "pos", "key", "value")


def flat_map_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line split on commas into records under the same key, written out."""
    pieces = comma_pieces(text_records(spark, data_dir))
    return emit(spark, pieces, f"{new_run(spark, 'flat_map_values')}/pieces")


def flat_map_rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """The re-keyed word stream: one record per token, keyed by the token."""
    tokens = word_tokens(text_records(spark, data_dir))
    return tokens.select(
        "src_partition", "src_offset", "pos", F.col("word").alias("key"), F.col("word").alias("value")
    )


def count_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per distinct line text, after re-keying each record by its value."""
    records = text_records(spark, data_dir)
    return records.groupBy("value").agg(F.count(F.lit(1)).alias("count"))


def non_empty_pieces(text: str) -> list[str]:
    """A row generator: the non-empty space-separated pieces of a line."""
    return [piece for piece in text.split(" ") if piece]


def udf_flat_map_values(
    records: DataFrame, generator: Callable[[str], list[str]] = non_empty_pieces
) -> DataFrame:
    """Apply a user row generator to each value; every returned element
    becomes a record under the same key (Arrow-batched pandas UDF)."""

    @F.pandas_udf("array<string>")
    def generate(values: pd.Series) -> pd.Series:
        return values.map(lambda v: None if v is None else list(generator(v)))

    pieces = flat_map_values(records, generate(F.col("value")))
    return pieces.select("src_partition", "src_offset", "pos", "key", "value")


def udf_flat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user row generator `non_empty_pieces` over every text line."""
    return udf_flat_map_values(text_records(spark, data_dir))


def count_sink_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts as broker frames with 8-byte big-endian counts, written out."""
    frames = count_frames(word_count(spark, data_dir), WORD_COUNT_TOPIC)
    return emit(spark, frames, f"{new_run(spark, 'count_sink_encode')}/frames")
