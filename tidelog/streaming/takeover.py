"""Go on with word counts that another program has left in its output topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidelog.functions.numbers import wrap_int64
from tidelog.functions.text import lower_text, split_keep_all
from tidelog.operators.aggregates import latest_per_key
from tidelog.operators.transforms import flat_map_values
from tidelog.sources.frames import decode_frames
from tidelog.sources.logs import WIRE_ID, unique_records
from tidelog.sources.store import Change, Store, Table, View
from tidelog.streaming.jobs import follow_records

COUNTS = Table(
    "counts",
    ("word",),
    {"start_count": "max(start_count)", "added": "sum(added)"},
    "word string, start_count bigint, added bigint",
)


def start_counts(frames: DataFrame) -> DataFrame:
    """The last count of each key in decoded frames; a frame without a value deletes its key."""
    keyed = frames.where(F.col("error").isNull() & F.col("key_text").isNotNull())
    last = latest_per_key(keyed, ["long_value"], key="key_text", order=("offset", "partition"))
    return last.where(F.col("long_value").isNotNull()).select(F.col("key_text").alias("word"), F.col("long_value").alias("start_count"))


def run_word_count_takeover(
    spark: SparkSession, frames: DataFrame, topic: str, source: str, folder: str, **options
) -> StreamingQuery:
    """Count words of the log `source` on top of the counts in `topic` of `frames`.

    The start counts are the first commit, so they are loaded as a whole before
    any line is counted, and never again.
    """
    store = Store(spark, folder)
    if store.last() is None:
        change = store.change(-1)
        decoded = change.keep(decode_frames(unique_records(frames.where(F.col("topic") == F.lit(topic)), WIRE_ID)))
        change.append("bad_frames", decoded.where(F.col("error").isNotNull()))
        change.merge(COUNTS, start_counts(decoded).withColumn("added", F.lit(0).cast("bigint")))
        change.commit()

    def handle(records: DataFrame, change: Change) -> None:
        lines = records.select(lower_text("value").alias("value"))
        words = flat_map_values(lines, split_keep_all(F.col("value")), value_name="word")
        added = words.groupBy("word").agg(F.count(F.lit(1)).alias("added"))
        change.merge(COUNTS, added.withColumn("start_count", F.lit(None).cast("bigint")))

    return follow_records(spark, source, folder, handle, **options)


def word_totals(view: View) -> DataFrame:
    """Start count, added count and their sum for each word."""
    start = F.coalesce("start_count", F.lit(0).cast("bigint"))
    counts = view.table(COUNTS).withColumn("start_count", start)
    total = F.col("start_count").cast("decimal(20,0)") + F.col("added")
    return counts.select("word", "start_count", "added", wrap_int64(total).alias("count"))
