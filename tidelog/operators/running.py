"""Per-key running values in record order that stay parallel on hot keys.

A changelog needs, for every record, the aggregate of its key up to and
including that record.  `Window.partitionBy(key).orderBy(order)` would put all
records of a key into one task, and a single key may hold a third of a log.
Instead each key is cut into buckets of consecutive offsets:

1. rows are hash-partitioned by `(key, bucket)`, so a hot key spreads over as
   many tasks as it has buckets;
2. a window inside each bucket gives the bucket-local running value;
3. per-bucket totals (one row per bucket) are prefix-summed per key over the
   buckets that come before;
4. joining the prefix back on `(key, bucket)` gives the running value.

The same cut finds each record's predecessor (`with_previous`): the previous
row inside the bucket, or for a bucket's first row the last row of the
nearest earlier bucket of that key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Offsets per bucket.  Large enough that buckets hold many rows, small enough
# that a single bucket always fits one task comfortably.
DEFAULT_BUCKET_WIDTH = 1 << 16


def bucket_width(log: DataFrame) -> int:
    """Offsets per bucket for keys that stand in all source partitions of `log`, so that buckets don't grow with these."""
    return max(1, DEFAULT_BUCKET_WIDTH // max(1, log.select("src_partition").distinct().count()))


_BUCKET = "_bucket"


@dataclass(frozen=True)
class Measure:
    """A running sum of `expr`; with `modulus`, bucket totals are reduced
    modulo it before the prefix sum so wrapping integer sums never overflow."""

    expr: Column
    modulus: int | None = None


def _bucketed(
    df: DataFrame,
    key_cols: Sequence[str],
    offset_col: str,
    bucket_width: int,
    dedupe_on: Sequence[str] | None,
) -> tuple[DataFrame, list[str]]:
    keys = [*key_cols, _BUCKET]
    # Never NULL, so joins on the bucket infer no extra filter and both uses
    # of the partitioned rows below stay identical (one shuffle, reused).
    bucket = F.coalesce(F.floor(F.col(offset_col) / F.lit(bucket_width)), F.lit(-1).cast("bigint"))
    d = df.withColumn(_BUCKET, bucket)
    # One explicit exchange: every later step (dedupe, windows, bucket totals)
    # is clustered on (key, bucket) and reuses it.
    d = d.repartition(*[F.col(k) for k in keys])
    if dedupe_on:
        # Copies are exact: distinct whole rows is a hash aggregate on the
        # rows already clustered by (key, bucket), with no new exchange.
        d = d.distinct()
    return d, keys


def running_totals(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    measures: dict[str, Measure],
    offset_col: str = "src_offset",
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
    dedupe_on: Sequence[str] | None = None,
) -> DataFrame:
    """Add one column per measure: its running sum per key in `order_cols`.

    `order_cols` must start with `offset_col` (record order) so that buckets
    follow the order.  With `dedupe_on`, rows equal in key, bucket and those
    columns count once.
    """
    staged = df.withColumns({f"_m_{n}": m.expr for n, m in measures.items()})
    d, keys = _bucketed(staged, key_cols, offset_col, bucket_width, dedupe_on)
    within = Window.partitionBy(*keys).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = d.withColumns({f"_l_{n}": F.sum(f"_m_{n}").over(within) for n in measures})

    totals = []
    for n, m in measures.items():
        t = F.sum(f"_m_{n}")
        if m.modulus:
            t = F.pmod(t, F.lit(m.modulus))
        totals.append(t.alias(f"_t_{n}"))
    per_bucket = d.groupBy(*keys).agg(*totals)
    earlier = Window.partitionBy(*key_cols).orderBy(_BUCKET).rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix = per_bucket.select(
        *keys,
        *[
            F.coalesce(F.sum(f"_t_{n}").over(earlier), F.lit(0)).alias(f"_p_{n}")
            for n in measures
        ],
    )
    out = local.join(prefix, on=keys, how="inner")
    results = {}
    for n, m in measures.items():
        v = F.col(f"_p_{n}") + F.col(f"_l_{n}")
        results[n] = F.pmod(v, F.lit(m.modulus)) if m.modulus else v
    out = out.withColumns(results)
    drop = [_BUCKET, *[c for n in measures for c in (f"_m_{n}", f"_l_{n}", f"_p_{n}")]]
    return out.drop(*drop)


def with_previous(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    value: Column,
    name: str = "previous",
    offset_col: str = "src_offset",
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
    dedupe_on: Sequence[str] | None = None,
) -> DataFrame:
    """Add column `name`: `value` of the preceding row of the same key in
    `order_cols`, NULL for a key's first row.  `value` should never be NULL
    itself (use a struct), so NULL unambiguously means "no predecessor"."""
    staged = df.withColumn("_v", value)
    d, keys = _bucketed(staged, key_cols, offset_col, bucket_width, dedupe_on)
    within = Window.partitionBy(*keys).orderBy(*order_cols)
    local = d.withColumns(
        {"_prev_in": F.lag("_v").over(within), "_rn": F.row_number().over(within)}
    )
    last = d.groupBy(*keys).agg(
        F.max_by("_v", F.struct(*[F.col(c) for c in order_cols])).alias("_last")
    )
    by_bucket = Window.partitionBy(*key_cols).orderBy(_BUCKET)
    prev_bucket = last.select(*keys, F.lag("_last").over(by_bucket).alias("_prev_b"))
    out = local.join(prev_bucket, on=keys, how="inner")
    out = out.withColumn(
        name, F.when(F.col("_rn") == 1, F.col("_prev_b")).otherwise(F.col("_prev_in"))
    )
    return out.drop(_BUCKET, "_v", "_prev_in", "_rn", "_prev_b")


def highest_before(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    value: str,
    name: str,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add column `name`: the largest `value` of the same key in rows before this one, NULL if there is none."""
    d, keys = _bucketed(df, key_cols, order_cols[0], bucket_width, None)
    before = Window.partitionBy(*keys).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*key_cols).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = d.groupBy(*keys).agg(F.max(value).alias("_highest"))
    prefix = per_bucket.select(*keys, F.max("_highest").over(earlier).alias("_earlier"))
    out = d.withColumn("_inside", F.max(value).over(before)).join(prefix, on=keys, how="inner")
    return out.withColumn(name, F.greatest("_inside", "_earlier")).drop(_BUCKET, "_inside", "_earlier")
