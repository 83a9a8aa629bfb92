"""Live counts per key and time window, with a bound on how late a record may come."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidelog.operators.running import highest_before
from tidelog.sources.store import Change, Table, View
from tidelog.streaming.jobs import follow_records

#: Highest record time of each source partition.
MARKS = Table("marks", ("src_partition",), {"high": "max(high)"}, "src_partition int, high timestamp")
#: Counts that can still change.  Each source partition has its own, because partitions may run far apart.
OPEN = Table(
    "open_windows",
    ("src_partition", "key", "window_start"),
    {"count": "sum(count)"},
    "src_partition int, key string, window_start timestamp, count bigint",
    present="count > 0",
)


def run_windowed_count(
    spark: SparkSession,
    source: str,
    folder: str,
    size: timedelta = timedelta(hours=1),
    lateness: timedelta = timedelta(days=3),
    **options,
) -> StreamingQuery:
    """Count records with a key and a value per tumbling window of their time.

    A record is too late, and isn't counted, if its window ended `lateness` or
    longer before the highest time among earlier records of its partition.
    Windows that can't change any more leave the table `OPEN` for the log
    `closed`.
    """

    def handle(records: DataFrame, change: Change) -> None:
        marks = change.table(MARKS)
        before = highest_before(records, ["src_partition"], ["src_offset"], "ts", "_before")
        before = before.join(marks, "src_partition", "left").withColumn("_before", F.greatest("_before", "high")).drop("high")
        counted = before.where(F.col("key").isNotNull() & F.col("value").isNotNull())
        counted = counted.withColumn("window_start", F.window("ts", f"{int(size.total_seconds())} seconds")["start"])
        end = F.col("window_start") + F.lit(size + lateness)
        on_time = F.coalesce(end > F.col("_before"), F.lit(True))
        seen = change.observe("records", counted, counted=on_time, too_late=~on_time)
        increments = seen.where(on_time).groupBy(*OPEN.keys).agg(F.count(F.lit(1)).alias("count"))
        change.merge(OPEN, increments)
        change.merge(MARKS, records.groupBy("src_partition").agg(F.max("ts").alias("high")))
        due = change.keep(change.table(OPEN).join(change.table(MARKS), "src_partition").where(end <= F.col("high")).drop("high"))
        change.append("closed", due)
        change.merge(OPEN, due.withColumn("count", -F.col("count")))

    return follow_records(spark, source, folder, handle, **options)


def window_counts(view: View, size: timedelta = timedelta(hours=1)) -> DataFrame:
    """All counts, of open and closed windows."""
    both = view.log("closed").unionByName(view.table(OPEN))
    counts = both.groupBy("key", "window_start").agg(F.sum("count").alias("count"))
    return counts.select("key", "window_start", (F.col("window_start") + F.lit(size)).alias("window_end"), "count")
