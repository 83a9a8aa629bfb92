"""Jobs over the sales log keyed by country: counts, totals, routing, tables.

Payloads follow the Sales rules of `tidelog.functions.payloads.SALES`.  Bad
payloads are written to a quarantine log and never reach a result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions.payloads import SALES, encode_payload
from tidelog.operators.aggregates import count_per_key, latest_and_sum, running_count, running_sum
from tidelog.operators.tables import compact_log, table_snapshot as snapshot_of, table_updates
from tidelog.operators.transforms import branch
from tidelog.plans.common import accepted, decoded, emit, load, new_run, quarantine
from tidelog.sources.logs import PART_ROWS, unique_records
from tidelog.sources.sinks import read_routes, write_log, write_routes

SALE_LOG = "sale_log"
POSITION = ["src_partition", "src_offset"]
# Output logs of country routing, first match on the exact key.
COUNTRY_ROUTES = [("output-brazil", "brazil"), ("output-argentina", "argentina"), ("output-mexico", "mexico")]
UNKNOWN_ROUTE = "output-unknown"


# Reference SQL (DuckDB dialect) for compaction over the raw table `sale_log`.
LOG_COMPACTION_SQL = """
SELECT key, value, src_partition, src_offset, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY src_offset DESC, src_partition DESC) AS rn
  FROM sale_log WHERE key IS NOT NULL)
WHERE rn = 1"""

LOG_COMPACTION_PURGED_SQL = f"SELECT * FROM ({LOG_COMPACTION_SQL}) WHERE value IS NOT NULL"


def sales(spark: SparkSession, data_dir: str, log: str = SALE_LOG) -> DataFrame:
    """A sales log with decoded `tombstone`, `country`, `amount` and `error`."""
    return decoded(load(spark, data_dir, log), SALES)


def refuse_missing_amounts(decoded_sales: DataFrame) -> DataFrame:
    """Mark good sales with a NULL amount as bad: they cannot be added up."""
    no_amount = F.col("error").isNull() & ~F.col("tombstone") & F.col("amount").isNull()
    return decoded_sales.withColumn("error", F.when(no_amount, F.lit("amount is null")).otherwise(F.col("error")))


def accepted_sales(df: DataFrame, run: str) -> DataFrame:
    """Sales that aggregate: non-NULL key, good payload, non-NULL amount."""
    good = accepted(refuse_missing_amounts(df.where(F.col("key").isNotNull())), run)
    return good.where(~F.col("tombstone"))


def sales_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale records per key, tombstones included."""
    run = new_run(spark, "sales_count")
    good = accepted(sales(spark, data_dir), run).where(F.col("key").isNotNull())
    return count_per_key(unique_records(good.select("key", *POSITION)))


def sales_count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running sale count per key for every counted record."""
    run = new_run(spark, "sales_count_changelog")
    good = accepted(sales(spark, data_dir), run).where(F.col("key").isNotNull())
    return running_count(good.select("key", *POSITION)).select(*POSITION, "key", "count")


def sales_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key, the latest country and the sum of all amounts; written as JSON sales."""
    run = new_run(spark, "sales_aggregate")
    good = accepted_sales(sales(spark, data_dir), run)
    totals = latest_and_sum(unique_records(good.select("key", "country", "amount", *POSITION)), "country", "amount")
    out = totals.select(
        "key", encode_payload({"country": F.col("country"), "amount": F.col("amount")}).alias("value")
    )
    write_log(out, f"{run}/aggregation")
    return totals


def sales_aggregate_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running sales total per key for every accepted sale, with the sale's country."""
    run = new_run(spark, "sales_aggregate_changelog")
    good = accepted_sales(sales(spark, data_dir), run)
    summed = running_sum(good.select("key", "country", "amount", *POSITION), "amount")
    return summed.select(*POSITION, "key", "country", "amount")


def json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale record decoded, tombstones and bad rows marked."""
    run = new_run(spark, "json_decode")
    rows = unique_records(sales(spark, data_dir)).select(
        *POSITION, "key", "tombstone", "country", "amount", "error"
    )
    rows = emit(spark, rows, f"{run}/decoded")
    quarantine(rows.where(F.col("error").isNotNull()), f"{run}/quarantine")
    return rows


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good and tombstone sales encoded back to JSON text; tombstones stay NULL."""
    run = new_run(spark, "json_encode")
    rows = unique_records(sales(spark, data_dir)).where(F.col("error").isNull())
    value = encode_payload({"country": F.col("country"), "amount": F.col("amount")}, F.col("tombstone"))
    out = rows.select(*POSITION, "key", value.alias("value"))
    return emit(spark, out, f"{run}/output")


def route_sales(records: DataFrame) -> DataFrame:
    """Tag sales with the output log of their exact key."""
    return branch(records, [(name, F.col("key") == F.lit(k)) for name, k in COUNTRY_ROUTES], UNKNOWN_ROUTE)


def branch_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route every non-bad sale by its exact key to one output log per country."""
    run = new_run(spark, "branch_by_key")
    good = accepted(sales(spark, data_dir), run)
    records = unique_records(good.select("key", "value", *POSITION), part_rows=PART_ROWS)
    write_routes(route_sales(records), f"{run}/routes")
    return read_routes(spark, f"{run}/routes").select("route", "key", "value", *POSITION)


def table_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest sale per key as an upsert table; tombstones delete."""
    run = new_run(spark, "table_snapshot")
    updates = table_updates(accepted(sales(spark, data_dir), run))
    compacted = snapshot_of(updates, ["country", "amount"], keep_deleted=True)
    write_log(compacted, f"{run}/table")
    present = spark.read.parquet(f"{run}/table").where(~F.col("tombstone"))
    return present.select("key", "country", "amount", *POSITION)


def table_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every update of the sales table, deletes included."""
    run = new_run(spark, "table_changelog")
    updates = unique_records(table_updates(accepted(sales(spark, data_dir), run)))
    return updates.select(
        *POSITION,
        "key",
        F.col("tombstone").alias("deleted"),
        "country",
        F.when(~F.col("tombstone"), F.col("amount")).alias("amount"),
    )


def log_compaction(spark: SparkSession, data_dir: str, purge: bool = False) -> DataFrame:
    """Each key's last record of the raw log, written to a new folder."""
    job = "log_compaction_purged" if purge else "log_compaction"
    compacted = compact_log(load(spark, data_dir, SALE_LOG), purge_tombstones=purge)
    return emit(spark, compacted, f"{new_run(spark, job)}/compacted")


def log_compaction_purged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log compaction that also removes tombstones."""
    return log_compaction(spark, data_dir, purge=True)
