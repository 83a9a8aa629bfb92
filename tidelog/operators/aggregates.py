"""Grouped aggregates of keyed streams, as snapshots and as changelogs.

A snapshot has one row per key.  A changelog has one row per accepted record
carrying the key's aggregate up to and including that record, which is what a
stream program emits when every update is forwarded.  Snapshots use plain
`groupBy`, which aggregates map-side first, so hot keys cost nothing extra.
Changelogs use the bucketed running sums of `running`.

Stream aggregation skips records whose key is NULL; callers filter values as
their rules require before aggregating.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.functions.numbers import TWO_32, wrap_int32, wrapped_sum_int32
from tidelog.operators.running import DEFAULT_BUCKET_WIDTH, Measure, running_totals
from tidelog.sources.logs import RECORD_ID, RECORD_ORDER


def _order(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def count_per_key(df: DataFrame, key: str = "key", name: str = "count") -> DataFrame:
    """Number of records per key."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def sum_int32_per_key(df: DataFrame, value: str, key: str = "key", name: str = "total") -> DataFrame:
    """Sum of 32-bit values per key, wrapping like JVM `int` arithmetic."""
    return df.groupBy(key).agg(wrapped_sum_int32(value).alias(name))


def latest_per_key(
    df: DataFrame,
    columns: Sequence[str],
    key: str = "key",
    order: Sequence[str] = RECORD_ORDER,
) -> DataFrame:
    """Per key, the named columns (and order columns) of its last row in `order`."""
    keep = list(dict.fromkeys([*columns, *order]))
    latest = F.max_by(F.struct(*[F.col(c) for c in keep]), _order(order))
    return df.groupBy(key).agg(latest.alias("_latest")).select(key, *[f"_latest.{c}" for c in keep])


def latest_and_sum(
    df: DataFrame,
    latest: str,
    summed: str,
    key: str = "key",
    order: Sequence[str] = RECORD_ORDER,
) -> DataFrame:
    """Per key, `latest` of its last row and the sum of `summed` over all rows:
    the fold "keep the newest field, add up the amount"."""
    return df.groupBy(key).agg(
        F.max_by(F.col(latest), _order(order)).alias(latest), F.sum(summed).alias(summed)
    )


def running_count(
    df: DataFrame,
    key: str = "key",
    order: Sequence[str] = RECORD_ORDER,
    name: str = "count",
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
    dedupe_on: Sequence[str] | None = RECORD_ID,
) -> DataFrame:
    """Changelog of a count: every row gets its key's count so far."""
    out = running_totals(
        df,
        [key],
        list(order),
        {name: Measure(F.lit(1).cast("bigint"))},
        bucket_width=bucket_width,
        dedupe_on=dedupe_on,
    )
    return out


def running_sum_int32(
    df: DataFrame,
    value: str,
    key: str = "key",
    order: Sequence[str] = RECORD_ORDER,
    name: str = "total",
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
    dedupe_on: Sequence[str] | None = RECORD_ID,
) -> DataFrame:
    """Changelog of a wrapping 32-bit sum; the first value is the seed."""
    out = running_totals(
        df,
        [key],
        list(order),
        {name: Measure(F.col(value).cast("bigint"), modulus=TWO_32)},
        bucket_width=bucket_width,
        dedupe_on=dedupe_on,
    )
    return out.withColumn(name, wrap_int32(name))


def running_sum(
    df: DataFrame,
    value: str,
    key: str = "key",
    order: Sequence[str] = RECORD_ORDER,
    name: str | None = None,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
    dedupe_on: Sequence[str] | None = RECORD_ID,
) -> DataFrame:
    """Changelog of a double sum per key; the row's own value is replaced by
    the running total (or written to `name`)."""
    target = name or value
    return running_totals(
        df,
        [key],
        list(order),
        {target: Measure(F.col(value).cast("double"))},
        bucket_width=bucket_width,
        dedupe_on=dedupe_on,
    )
