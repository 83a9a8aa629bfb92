"""Jobs over the account sales table: snapshots, merges and country totals.

Each account's latest sale is its current row; regrouping the table by
country turns every upsert into a retraction of the old country's amount and
an addition to the new one.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelog.operators.folds import invertible_fold
from tidelog.operators.tables import (
    merge_upserts,
    regroup_deltas,
    retracting_sum,
    retracting_sum_changelog,
    signed_deltas,
    signed_parts,
    snap_zero,
    table_snapshot,
    table_updates,
)
from tidelog.operators.running import bucket_width
from tidelog.plans.common import accepted, emit, load, new_run
from tidelog.plans.sales import sales
from tidelog.sources.sinks import write_log

ACCOUNT_LOG = "account_sale_log"
POSITION = ["src_partition", "src_offset"]
# Batch one of the merge holds records produced before this instant.
MERGE_CUTOFF = datetime(2026, 11, 15, tzinfo=timezone.utc)


def account_updates(spark: SparkSession, data_dir: str, run: str) -> DataFrame:
    """Table updates of the account log; bad payloads quarantined."""
    return table_updates(accepted(sales(spark, data_dir, ACCOUNT_LOG), run))


def account_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest sale per account; tombstones delete."""
    run = new_run(spark, "account_snapshot")
    snap = table_snapshot(account_updates(spark, data_dir, run), ["country", "amount"])
    return snap.select("key", "country", "amount", *POSITION)


def snapshot_upsert_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a snapshot of the early records, then merge the later batch into it."""
    run = new_run(spark, "snapshot_upsert_merge")
    updates = account_updates(spark, data_dir, run)
    early = F.col("ts") < F.lit(MERGE_CUTOFF)
    stored = table_snapshot(updates.where(early), ["country", "amount"], keep_deleted=True)
    write_log(stored, f"{run}/table/version=0")
    stored = spark.read.parquet(f"{run}/table/version=0")
    merged = merge_upserts(stored, updates.where(~early), ["country", "amount"])
    write_log(merged, f"{run}/table/version=1")
    current = spark.read.parquet(f"{run}/table/version=1").where(~F.col("tombstone"))
    return current.select("key", "country", "amount", *POSITION)


def country_deltas(spark: SparkSession, data_dir: str, run: str) -> DataFrame:
    """Signed deltas of the account table regrouped by country."""
    deltas = regroup_deltas(account_updates(spark, data_dir, run), F.col("country"), F.col("amount"))
    return deltas.withColumnRenamed("group", "country")


def table_regroup_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retract and add rows produced when account sales change."""
    run = new_run(spark, "table_regroup_deltas")
    return country_deltas(spark, data_dir, run).select(*POSITION, "seq", "sign", "country", "amount")


def table_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current total per country over each account's latest sale, emptied ones kept."""
    run = new_run(spark, "table_aggregate")
    totals = retracting_sum(country_deltas(spark, data_dir, run), group="country")
    return emit(spark, totals, f"{run}/totals")


def table_aggregate_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country total after every retraction and addition."""
    run = new_run(spark, "table_aggregate_changelog")
    width = bucket_width(load(spark, data_dir, ACCOUNT_LOG))
    out = retracting_sum_changelog(country_deltas(spark, data_dir, run), group="country", bucket_width=width)
    return out.select(*POSITION, "seq", "country", "total")


def udf_retracting_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user adder (+1) and subtractor (-1) from 0: accounts currently per country.

    The pair has a merge (addition), so hot countries fold in parallel buckets.
    """
    run = new_run(spark, "udf_retracting_fold")
    deltas = country_deltas(spark, data_dir, run)
    counted = invertible_fold(
        deltas,
        zero=lambda: 0,
        adder=lambda acc, _amount: acc + 1,
        subtractor=lambda acc, _amount: acc - 1,
        acc_type=T.LongType(),
        group="country",
        acc_name="accounts",
        merge=lambda a, b: a + b,
    )
    return counted


def utc_day(ts: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def daily_deltas(updates: DataFrame) -> DataFrame:
    """What each account takes from and adds to its countries on each `day` of `updates`.

    An account's sale at a day's end is its last one in record order among those
    produced by then.  So a late record counts from its own day on, unless that
    day already had a record that follows it.
    """
    sale = F.struct("src_offset", "src_partition", "tombstone", "country", "amount")
    by_day = updates.groupBy("key", "day").agg(F.max(sale).alias("_last"))
    before = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    chained = by_day.withColumn("_prev", F.max("_last").over(before))
    changed = chained.where(F.col("_prev").isNull() | (F.col("_last") > F.col("_prev")))
    return signed_deltas(changed.select("day", "_last.*", "_prev"), "country", "amount", position=["day"])


def country_totals_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts and total per country as they stood at the end of each day, late records included.

    Days are the UTC dates on which anything was produced.
    """
    run = new_run(spark, "country_totals_history")
    updates = account_updates(spark, data_dir, run).withColumn("day", utc_day("ts"))
    exact, rest = signed_parts(F.col("amount"))
    changes = daily_deltas(updates).groupBy(F.col("group").alias("country"), "day").agg(
        F.sum("sign").alias("accounts"), F.sum(exact).alias("exact"), F.sum(rest).alias("rest")
    )
    by_day = Window.partitionBy("country").orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    standing = changes.select(
        "country",
        "day",
        F.lead("day").over(by_day).alias("next"),
        F.sum("accounts").over(so_far).alias("accounts"),
        snap_zero(F.sum("exact").over(so_far).cast("double") + F.sum("rest").over(so_far)).alias("total"),
    ).where(F.col("accounts") > 0)
    days = load(spark, data_dir, ACCOUNT_LOG).select(utc_day("ts").alias("day")).distinct()
    last_day = F.lit(days.agg(F.max("day")).first()[0]).cast("date")
    until = F.coalesce(F.date_sub("next", 1), last_day)
    history = standing.select(F.explode(F.sequence("day", until)).alias("day"), "country", "accounts", "total")
    return history.join(days, "day", "left_semi")
