"""Live jobs that feed each other through their logs.

A linked job follows the commit files of the job before it, not its data
folders, so it reads committed rows only, each once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidelog.functions.payloads import CLICK
from tidelog.plans.common import decoded
from tidelog.plans.merchants import MENU_COUNTER, MENU_ROUTE, ORDER_COUNTER, ORDER_ROUTE, route_clicks
from tidelog.sources.frames import console_records
from tidelog.sources.logs import CONSOLE_LINES, stream_log
from tidelog.sources.store import COMMITS, Change, Store, read_folders
from tidelog.streaming.jobs import MERCHANT_COUNTS, click_counts, follow, quarantine_bad

POSITION = ["src_partition", "src_offset"]


def follow_log(
    spark: SparkSession,
    upstream: str,
    log: str,
    folder: str,
    handle: Callable[[DataFrame, Change], None],
    commits_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Hand the rows of another live job's log to `handle`, as far as that job has committed them."""
    reader = spark.readStream.schema(COMMITS)
    if commits_per_batch:
        reader = reader.option("maxFilesPerTrigger", commits_per_batch)

    def rows_of(commits: DataFrame, change: Change) -> None:
        entry = F.col("logs")[log]
        found = commits.where(entry.isNotNull()).select(entry["folder"], entry["schema"]).collect()
        if found:
            handle(read_folders(change.spark, f"{upstream}/logs/{log}", [name for name, _ in found], found[-1][1]), change)

    return follow(reader.json(f"{upstream}/commits"), Store(spark, folder), rows_of, available_now)


def run_console_ingest(spark: SparkSession, source: str, folder: str, **options) -> StreamingQuery:
    """Console lines `key:value` as keyed records, to the log `events`; the line number stays the record's position."""

    def handle(lines: DataFrame, change: Change) -> None:
        events = console_records(lines.withColumnRenamed("line_no", "src_offset"))
        change.append("events", events.select("key", "value", F.lit(0).alias("src_partition"), "src_offset"))

    return follow(stream_log(spark, source, CONSOLE_LINES), Store(spark, folder), handle, **options)


def run_event_routing(spark: SparkSession, upstream: str, folder: str, **options) -> StreamingQuery:
    """Clicks among keyed events, routed by place to one log per route."""

    def handle(events: DataFrame, change: Change) -> None:
        routed = change.keep(route_clicks(quarantine_bad(decoded(events, CLICK), change)))
        for route in (ORDER_ROUTE, MENU_ROUTE, "events-unknown"):
            change.append(route, routed.where(F.col("route") == F.lit(route)).select("key", "value", *POSITION))

    return follow_log(spark, upstream, "events", folder, handle, **options)


def run_route_count(spark: SparkSession, upstream: str, route: str, folder: str, **options) -> StreamingQuery:
    """Records per key of one routed log, in the table `MERCHANT_COUNTS`."""

    def handle(clicks: DataFrame, change: Change) -> None:
        change.merge(MERCHANT_COUNTS, click_counts(clicks.withColumn("route", F.lit(route))))

    return follow_log(spark, upstream, route, folder, handle, **options)


def run_merchant_event_chain(spark: SparkSession, source: str, folder: str, **options) -> list[StreamingQuery]:
    """From console lines to order and menu counts per merchant, in four linked jobs with a folder each."""
    return [
        run_console_ingest(spark, source, f"{folder}/events", **options),
        run_event_routing(spark, f"{folder}/events", f"{folder}/routes", **options),
        run_route_count(spark, f"{folder}/routes", ORDER_ROUTE, f"{folder}/{ORDER_COUNTER}", **options),
        run_route_count(spark, f"{folder}/routes", MENU_ROUTE, f"{folder}/{MENU_COUNTER}", **options),
    ]


def chain_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The counters at the end of the chain."""
    orders, menus = (Store(spark, f"{folder}/{counter}").view().table(MERCHANT_COUNTS) for counter in (ORDER_COUNTER, MENU_COUNTER))
    return orders.unionByName(menus)
