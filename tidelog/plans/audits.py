"""Checks before a move: the state of stored logs, and old results against new ones."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions.numbers import int32_error
from tidelog.functions.payloads import CLICK, SALES, TEMPERATURE
from tidelog.operators.aggregates import latest_per_key
from tidelog.operators.running import highest_before
from tidelog.plans.accounts import ACCOUNT_LOG, table_aggregate
from tidelog.plans.common import decoded, emit, load, new_run, quarantine
from tidelog.plans.frames import frames
from tidelog.plans.merchants import CLICK_LOG
from tidelog.plans.numbers import NUMBER_LOG, reduce_sum
from tidelog.plans.sales import SALE_LOG
from tidelog.plans.sensors import TEMPERATURE_LOG
from tidelog.plans.words import TEXT_LOG, word_count

PAYLOADS = {CLICK_LOG: CLICK, SALE_LOG: SALES, ACCOUNT_LOG: SALES, TEMPERATURE_LOG: TEMPERATURE}
#: Doubles this close are the same result: they were added up in another order.
DOUBLE_TOLERANCE = 0.001


def _rows_with_errors(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    log = load(spark, data_dir, name)
    if name in PAYLOADS:
        return decoded(log, PAYLOADS[name])
    return log.withColumn("error", int32_error("value") if name == NUMBER_LOG else F.lit(None).cast("string"))


def partition_health(records: DataFrame) -> DataFrame:
    """One row per log and source partition of `records`.

    `records` has one row per record: log, position, ts, rows (how often it was
    delivered), null_key and bad.  A record is late if one with a lower offset
    has a higher ts.
    """
    seen = highest_before(records, ["log", "src_partition"], ["src_offset"], "ts", "highest")
    delay = F.greatest(F.unix_micros("highest") - F.unix_micros("ts"), F.lit(0))
    report = seen.withColumn("delay", F.coalesce(delay, F.lit(0))).groupBy("log", "src_partition").agg(
        F.count(F.lit(1)).alias("records"),
        (F.sum("rows") - F.count(F.lit(1))).alias("copies"),
        F.min("src_offset").alias("first_offset"),
        F.max("src_offset").alias("last_offset"),
        (F.max("src_offset") - F.min("src_offset") + 1 - F.count(F.lit(1))).alias("missing"),
        F.count_if("null_key").alias("null_keys"),
        F.count_if("bad").alias("bad"),
        F.count_if(F.col("delay") > 0).alias("late"),
        F.max("delay").alias("max_delay_us"),
    )
    return report


def log_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a backfill will meet: copies, gaps, missing keys, bad payloads and late records of every log."""
    logs = [
        _rows_with_errors(spark, data_dir, name).select(
            F.lit(name).alias("log"),
            "src_partition",
            "src_offset",
            "ts",
            F.col("key").isNull().alias("null_key"),
            F.col("error").isNotNull().alias("bad"),
        )
        for name in (CLICK_LOG, TEXT_LOG, NUMBER_LOG, SALE_LOG, ACCOUNT_LOG, TEMPERATURE_LOG)
    ]
    rows = reduce(DataFrame.unionByName, logs)
    records = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("rows"))
    # Stored, so that payloads are decoded once although the report reads the records twice.
    return partition_health(emit(spark, records, f"{new_run(spark, 'log_health_report')}/records"))


def compare_results(old: DataFrame, new: DataFrame) -> DataFrame:
    """Old and new results (topic, key, integer, double) side by side, with a verdict for each key.

    Each side has at most one row per topic and key, and one of its two values is NULL.
    """
    sides = [
        side.select("topic", "key", F.col("integer").alias(f"{name}_integer"), F.col("double").alias(f"{name}_double"), F.lit(True).alias(name))
        for name, side in (("old", old), ("new", new))
    ]
    close = F.abs(F.col("old_double") - F.col("new_double")) <= F.lit(DOUBLE_TOLERANCE)
    same = (F.col("old_integer") == F.col("new_integer")) | (F.col("old_double") == F.col("new_double")) | close
    verdict = (
        F.when(F.col("new").isNull(), "old only").when(F.col("old").isNull(), "new only").when(same, "same").otherwise("different")
    )
    return sides[0].join(sides[1], ["topic", "key"], "full_outer").select(
        "topic", "key", "old_integer", "new_integer", "old_double", "new_double", verdict.alias("verdict")
    )


def cutover_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results that earlier programs left in their topics against newly computed ones, key by key.

    Words are compared in `counts-long`, sums of numbers in `numbers-int` and
    country totals in `totals-double`.
    """
    run = new_run(spark, "cutover_check")
    stored = emit(spark, frames(spark, data_dir), f"{run}/decoded")
    quarantine(stored.where(F.col("error").isNotNull()), f"{run}/quarantine")
    results = stored.where(
        F.col("error").isNull() & F.col("key_text").isNotNull() & F.col("topic").isin("counts-long", "numbers-int", "totals-double")
    ).select(
        F.struct("topic", F.col("key_text").alias("key")).alias("result"),
        F.coalesce("long_value", F.col("int_value").cast("bigint")).alias("integer"),
        F.col("double_value").alias("double"),
        "offset",
        "partition",
    )
    last = latest_per_key(results, ["integer", "double"], key="result", order=("offset", "partition"))
    old = last.where(F.col("integer").isNotNull() | F.col("double").isNotNull()).select("result.*", "integer", "double")

    def computed(topic: str, results: DataFrame, key: str, value: str, kind: str) -> DataFrame:
        values = {"integer": F.lit(None).cast("bigint"), "double": F.lit(None).cast("double")}
        values[kind] = F.col(value).cast("bigint" if kind == "integer" else "double")
        return results.select(F.lit(topic).alias("topic"), F.col(key).alias("key"), *[v.alias(n) for n, v in values.items()])

    new = (
        computed("counts-long", word_count(spark, data_dir), "word", "count", "integer")
        .unionByName(computed("numbers-int", reduce_sum(spark, data_dir), "key", "total", "integer"))
        .unionByName(computed("totals-double", table_aggregate(spark, data_dir), "country", "total", "double"))
    )
    return compare_results(old, new)
