"""Live jobs over the logs of a data folder, drained to completion.

Each function streams one log of `data_dir` from its earliest record into a new
folder, runs until the available input is processed and returns what the job
has committed.  Running the underlying `run_*` job again with the same folder
goes on where it stopped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelog.functions.numbers import wrap_int32
from tidelog.functions.text import split_drop_trailing
from tidelog.plans.common import load
from tidelog.plans.numbers import hash31
from tidelog.sources.logs import WIRE_LOG, table_path
from tidelog.sources.store import Store, View
from tidelog.streaming import jobs, linked, sales_hub, takeover, windows
from tidelog.workspace import run_folder

POSITION = ["src_partition", "src_offset"]


def _drained(spark: SparkSession, data_dir: str, log: str, run, *arguments, **options) -> View:
    """What `run` commits for all records of `log`."""
    folder = run_folder(spark, run.__name__)
    run(spark, table_path(data_dir, log), folder, *arguments, **options)
    return Store(spark, folder).view()


def streaming_copy_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live copy of the integer-text log."""
    return _drained(spark, data_dir, "number_log", jobs.run_copy).log("records")


def streaming_number_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter, doubling and tripling of one live log, each with its own output log."""
    view = _drained(spark, data_dir, "number_log", jobs.run_number_transforms)
    logs = [
        view.log(name).select(F.lit(name).alias("transform"), "key", "value", *POSITION) for name in ("filter", "map", "map-values")
    ]
    return reduce(DataFrame.unionByName, logs)


def streaming_flat_map_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live split of text lines on commas, keeping the key."""
    return _drained(spark, data_dir, "text_lines", jobs.run_comma_pieces).log("pieces")


def streaming_country_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live routing of sales into one log per country."""
    routes = _drained(spark, data_dir, "sale_log", jobs.run_country_routing).log("routes")
    return routes.select("route", "key", "value", *POSITION)


def streaming_merchant_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest order click and latest menu click per merchant of a live log."""
    view = _drained(spark, data_dir, "merchant_click_log", jobs.run_merchant_tables)
    return view.table(jobs.MERCHANT_TABLES).select("table", "key", "last.place", "last.src_partition", "last.src_offset")


def streaming_count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live running count per key of the integer-text log."""
    return jobs.COUNTS.read(_drained(spark, data_dir, "number_log", jobs.run_count_by_key)).select(*POSITION, "key", "count")


def streaming_reduce_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live running integer sum per key of the integer-text log."""
    sums = jobs.INT_SUMS.read(_drained(spark, data_dir, "number_log", jobs.run_reduce_sum))
    return sums.select(*POSITION, "key", wrap_int32("total").alias("total"))


def streaming_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live word count, one update per word occurrence."""
    counts = jobs.WORDS.read(_drained(spark, data_dir, "text_lines", jobs.run_word_count))
    return counts.select(*POSITION, "pos", "word", "count")


def streaming_word_count_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live word count without trailing empty pieces, one update per word occurrence."""
    counts = jobs.WORDS.read(_drained(spark, data_dir, "text_lines", jobs.run_word_count, split_drop_trailing))
    return counts.select(*POSITION, "pos", "word", "count")


def streaming_sales_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live running count of sales per key, tombstones included."""
    return jobs.COUNTS.read(_drained(spark, data_dir, "sale_log", jobs.run_sales_count)).select(*POSITION, "key", "count")


def streaming_sales_aggregate_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live running sales total per key, one update per accepted sale."""
    totals = jobs.SALE_SUMS.read(_drained(spark, data_dir, "sale_log", jobs.run_sales_totals))
    return totals.select(*POSITION, "key", "country", "amount")


def word_count_coalesced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts emitted once per changed word per micro-batch."""
    return _drained(spark, data_dir, "text_lines", jobs.run_word_count_coalesced).log("updates")


def streaming_temperature_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live high-temperature alarm log."""
    return _drained(spark, data_dir, "temperature_log", jobs.run_temperature_alarm).log("alarms")


def streaming_merchant_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live routing of merchant clicks into one log per route."""
    routes = _drained(spark, data_dir, "merchant_click_log", jobs.run_merchant_routing).log("routes")
    return routes.select("route", "key", "value", *POSITION)


def streaming_merchant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live order and menu counters per merchant, kept in a table."""
    return _drained(spark, data_dir, "merchant_click_log", jobs.run_merchant_counts).table(jobs.MERCHANT_COUNTS)


def streaming_table_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live latest-sale table with upserts and deletes."""
    return jobs.present_sales(_drained(spark, data_dir, "sale_log", jobs.run_table_snapshot))


def streaming_table_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live country totals over the account table, one update per retraction or addition."""
    totals = jobs.COUNTRIES.read(_drained(spark, data_dir, "account_sale_log", jobs.run_table_aggregate))
    return totals.select(*POSITION, "seq", "country", jobs.country_total())


def streaming_regroup_coalesced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live country totals, once per changed country per micro-batch."""
    return _drained(spark, data_dir, "account_sale_log", jobs.run_country_totals).log("totals")


def streaming_udf_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user fold `hash31` over a live log, in record order whatever the order of arrival."""
    kind = T.IntegerType()
    return jobs.folded(_drained(spark, data_dir, "number_log", jobs.run_fold, lambda: 0, hash31, kind), kind)


def windowed_count_streaming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live hourly click counts per merchant; records may come up to three days late."""
    return windows.window_counts(_drained(spark, data_dir, "merchant_click_log", windows.run_windowed_count))


def word_count_takeover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live word count on top of the counts that another program left in its topic."""
    folder = run_folder(spark, "word_count_takeover")
    frames = load(spark, data_dir, "wire_log", WIRE_LOG)
    takeover.run_word_count_takeover(spark, frames, "counts-long", table_path(data_dir, "text_lines"), folder)
    return takeover.word_totals(Store(spark, folder).view())


def merchant_event_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order and menu counts per merchant at the end of a chain of live jobs that starts with console lines."""
    folder = run_folder(spark, "merchant_event_chain")
    linked.run_merchant_event_chain(spark, table_path(data_dir, "console_lines"), folder)
    return linked.chain_counts(spark, folder)


def live_sales_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route, count, total and latest sale per key, all from one live job."""
    return sales_hub.sales_by_key(_drained(spark, data_dir, "sale_log", sales_hub.run_sales_hub))
