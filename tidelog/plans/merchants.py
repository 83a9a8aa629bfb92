"""Merchant click analytics: decoding, routing, counters and tables.

Click payloads follow `tidelog.functions.payloads.CLICK`.  Routing is exact
and case-sensitive, first match: place `ORDER` to the order log, `MENU` to the
menu log, everything else (tombstones and any key included) to the unknown
log.  One scan feeds every route; the routed logs are one partitioned write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions.payloads import CLICK
from tidelog.operators.aggregates import count_per_key, latest_per_key, running_count
from tidelog.operators.transforms import branch
from tidelog.operators.windows import tumbling_count
from tidelog.plans.common import accepted, decoded, emit, load, new_run, quarantine
from tidelog.sources.logs import PART_ROWS, unique_records
from tidelog.sources.sinks import read_routes, write_log, write_routes

CLICK_LOG = "merchant_click_log"
POSITION = ["src_partition", "src_offset"]
ORDER_ROUTE = "merchant-order-count-events"
MENU_ROUTE = "merchant-menu-access-count-events"
UNKNOWN_ROUTE = "events-unknown"
ORDER_COUNTER = "merchant-order-count"
MENU_COUNTER = "merchant-menu-access-count"


# Reference SQL (DuckDB dialect, UTC session) over `merchant_click_log`.
WINDOWED_COUNT_SQL = """
SELECT key, date_trunc('hour', ts) AS window_start,
       date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end, count(*)::BIGINT AS count
FROM (SELECT DISTINCT key, ts, src_partition, src_offset FROM merchant_click_log
      WHERE key IS NOT NULL AND value IS NOT NULL)
GROUP BY key, date_trunc('hour', ts)"""

STREAM_SCAN_SQL = "SELECT DISTINCT key, value, src_partition, src_offset, ts FROM merchant_click_log"


def clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The click log with decoded `tombstone`, `place` and `error`."""
    return decoded(load(spark, data_dir, CLICK_LOG), CLICK)


def route_clicks(decoded_clicks: DataFrame) -> DataFrame:
    """Tag each non-bad click with its route."""
    place = F.col("place")
    return branch(
        decoded_clicks.where(F.col("error").isNull()),
        [(ORDER_ROUTE, place == F.lit("ORDER")), (MENU_ROUTE, place == F.lit("MENU"))],
        UNKNOWN_ROUTE,
    )


def routed_clicks(spark: SparkSession, data_dir: str, run: str) -> DataFrame:
    """Routed clicks; bad payloads quarantined."""
    return route_clicks(accepted(clicks(spark, data_dir), run))


def order_clicks(routed: DataFrame) -> DataFrame:
    """Clicks on the order route with a key: what the order counter counts."""
    return routed.where((F.col("route") == F.lit(ORDER_ROUTE)) & F.col("key").isNotNull())


def menu_clicks(routed: DataFrame) -> DataFrame:
    """Clicks on the menu route whose place is exactly MENU, with a key."""
    return routed.where(
        (F.col("route") == F.lit(MENU_ROUTE)) & (F.col("place") == F.lit("MENU")) & F.col("key").isNotNull()
    )


def merchant_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route clicks into the order, menu and unknown logs."""
    run = new_run(spark, "merchant_routing")
    routed = routed_clicks(spark, data_dir, run).select("route", "key", "value", *POSITION)
    write_routes(unique_records(routed, part_rows=PART_ROWS), f"{run}/routes")
    return read_routes(spark, f"{run}/routes").select("route", "key", "value", *POSITION)


def _counter(spark: SparkSession, data_dir: str, job: str, pick) -> DataFrame:
    run = new_run(spark, job)
    chosen = pick(routed_clicks(spark, data_dir, run))
    counts = count_per_key(unique_records(chosen.select("key", *POSITION)))
    return emit(spark, counts, f"{run}/counts")


def merchant_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order clicks per merchant, counted from the order route."""
    return _counter(spark, data_dir, "merchant_order_count", order_clicks)


def merchant_menu_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Menu views per merchant, re-checking the place on the menu route."""
    return _counter(spark, data_dir, "merchant_menu_count", menu_clicks)


def _counter_changelog(spark: SparkSession, data_dir: str, job: str, pick) -> DataFrame:
    run = new_run(spark, job)
    chosen = pick(routed_clicks(spark, data_dir, run))
    return running_count(chosen.select("key", *POSITION)).select(*POSITION, "key", "count")


def merchant_order_count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running order count per merchant for every order click."""
    return _counter_changelog(spark, data_dir, "merchant_order_count_changelog", order_clicks)


def merchant_menu_count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running menu-view count per merchant for every menu click."""
    return _counter_changelog(spark, data_dir, "merchant_menu_count_changelog", menu_clicks)


def stream_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest order click and latest menu click per merchant, as two tables.

    The unknown route is written to its own log.
    """
    run = new_run(spark, "stream_to_table")
    routed = routed_clicks(spark, data_dir, run)
    write_log(unique_records(routed.where(F.col("route") == F.lit(UNKNOWN_ROUTE))), f"{run}/{UNKNOWN_ROUTE}")
    keyed = routed.where(F.col("key").isNotNull() & F.col("route").isin(ORDER_ROUTE, MENU_ROUTE))
    tables = keyed.withColumn(
        "table", F.when(F.col("route") == F.lit(ORDER_ROUTE), F.lit("orders")).otherwise(F.lit("menus"))
    )
    latest = latest_per_key(tables.withColumn("_tk", F.struct("table", "key")), ["table", "key", "place"], key="_tk")
    return latest.select("table", "key", "place", *POSITION)


def table_update_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updates received by each merchant's row in the latest-order table."""
    run = new_run(spark, "table_update_count")
    updates = unique_records(order_clicks(routed_clicks(spark, data_dir, run)).select("key", *POSITION))
    return count_per_key(updates, name="updates")


def merchant_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant, order clicks and menu clicks counted side by side."""
    run = new_run(spark, "merchant_cogroup")
    good = accepted(clicks(spark, data_dir), run).where(
        F.col("key").isNotNull() & F.col("place").isin("ORDER", "MENU")
    )
    records = unique_records(good.select("key", "place", *POSITION))
    return records.groupBy("key").agg(
        F.count_if(F.col("place") == F.lit("ORDER")).alias("orders"),
        F.count_if(F.col("place") == F.lit("MENU")).alias("menus"),
    )


def click_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every click decoded; tombstones and bad rows marked."""
    run = new_run(spark, "click_decode")
    rows = unique_records(clicks(spark, data_dir)).select(*POSITION, "key", "tombstone", "place", "error")
    rows = emit(spark, rows, f"{run}/decoded")
    quarantine(rows.where(F.col("error").isNotNull()), f"{run}/quarantine")
    return rows


def windowed_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click records per merchant per one-hour tumbling window of record time."""
    log = load(spark, data_dir, CLICK_LOG).where(F.col("key").isNotNull() & F.col("value").isNotNull())
    return tumbling_count(unique_records(log.select("key", "ts", *POSITION)))


def stream_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The click log read with its declared schema, each record once."""
    return unique_records(load(spark, data_dir, CLICK_LOG))
