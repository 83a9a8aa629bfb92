"""One live job for everything that is wanted of a sales log, with outputs that always agree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidelog.functions.payloads import SALES
from tidelog.plans.common import decoded
from tidelog.plans.sales import refuse_missing_amounts, route_sales
from tidelog.sources.store import Change, Table, View
from tidelog.streaming.jobs import follow_records, quarantine_bad

POSITION = ["src_partition", "src_offset"]

_SALE = "struct<src_offset:bigint,src_partition:int,tombstone:boolean,country:string,amount:double>"
#: Per key: records, sum of amounts, the last sale and the last record of any kind.
SALES_BY_KEY = Table(
    "sales",
    ("key",),
    {"count": "sum(count)", "total": "sum(total)", "last_sale": "max(last_sale)", "last": "max(last)"},
    f"key string, count bigint, total double, last_sale {_SALE}, last {_SALE}",
)


def run_sales_hub(spark: SparkSession, source: str, folder: str, **options) -> StreamingQuery:
    """Routed sales in the log `routes`; counts, totals and latest sales in the table `SALES_BY_KEY`."""

    def handle(records: DataFrame, change: Change) -> None:
        good = quarantine_bad(decoded(records, SALES), change)
        routed = route_sales(good)
        change.append("routes", routed.select("route", "key", "value", *POSITION), by="route")
        missing = refuse_missing_amounts(good).where(F.col("error").isNotNull())
        change.append("missing_amounts", missing)
        record = F.struct("src_offset", "src_partition", "tombstone", "country", "amount")
        added_up = ~F.col("tombstone") & F.col("amount").isNotNull()
        change.merge(
            SALES_BY_KEY,
            good.where(F.col("key").isNotNull()).groupBy("key").agg(
                F.count(F.lit(1)).alias("count"),
                F.sum(F.when(added_up, F.col("amount"))).alias("total"),
                F.max(F.when(added_up, record)).alias("last_sale"),
                F.max(record).alias("last"),
            ),
        )

    return follow_records(spark, source, folder, handle, **options)


def sales_by_key(view: View) -> DataFrame:
    """Route, count, total and latest sale of each key."""
    rows = view.table(SALES_BY_KEY)
    present = ~F.col("last.tombstone")
    return route_sales(rows).select(
        "key",
        "route",
        "count",
        F.col("last_sale.country").alias("total_country"),
        "total",
        present.alias("present"),
        F.when(present, F.col("last.country")).alias("latest_country"),
        F.when(present, F.col("last.amount")).alias("latest_amount"),
    )
