"""User folds: ordered reductions given as Python functions.

A fold `step(acc, value) -> acc` from `zero` has no merge function, so each
key's values must be visited one after another in record order.  The rows are
hash-partitioned by key and sorted inside partitions by `(key, order)`; a
`mapInPandas` task then streams through its Arrow batches carrying one
accumulator, so memory stays bounded however large a key is (no group is ever
collected).  A single key's fold is still serial: that is inherent in a fold
without a merge.

When the caller can also say how two partial accumulators combine (`merge`),
`ordered_fold` cuts each key into buckets of offsets, folds the buckets in
parallel from `zero` and merges the bucket results in order, which splits hot
keys over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tidelog.operators.running import DEFAULT_BUCKET_WIDTH
from tidelog.sources.logs import RECORD_ORDER


def _serial_fold(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    zero: Callable[[], object],
    step: Callable[..., object],
    acc_type: T.DataType,
    acc_name: str,
) -> DataFrame:
    """Fold `values` per group of `keys` in `order`, streaming sorted batches."""
    fields = [T.StructField(k, df.schema[k].dataType) for k in keys]
    schema = T.StructType([*fields, T.StructField(acc_name, acc_type)])
    prepared = (
        df.select(*keys, *order, *values)
        .repartition(*[F.col(k) for k in keys])
        .sortWithinPartitions(*keys, *order)
        .select(*keys, *values)
    )
    keys = list(keys)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, acc, started = None, None, False
        for pdf in batches:
            groups_out, accs_out = [], []
            columns = [pdf[v].tolist() for v in values]
            for i, g in enumerate(zip(*[pdf[k].tolist() for k in keys])):
                if not started or g != current:
                    if started:
                        groups_out.append(current)
                        accs_out.append(acc)
                    current, acc, started = g, zero(), True
                acc = step(acc, *[c[i] for c in columns])
            if groups_out:
                yield _rows(keys, groups_out, acc_name, accs_out)
        if started:
            yield _rows(keys, [current], acc_name, [acc])

    return prepared.mapInPandas(run, schema)


def _rows(keys: list[str], groups: list[tuple], acc_name: str, accs: list) -> pd.DataFrame:
    data = {k: [g[i] for g in groups] for i, k in enumerate(keys)}
    data[acc_name] = accs
    return pd.DataFrame(data)


def ordered_fold(
    df: DataFrame,
    values: Sequence[str],
    zero: Callable[[], object],
    step: Callable[..., object],
    acc_type: T.DataType,
    key: str = "key",
    order: Sequence[str] = RECORD_ORDER,
    acc_name: str = "acc",
    merge: Callable[[object, object], object] | None = None,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Fold each key's `values` in `order`: `acc = step(acc, *values)` from `zero()`.

    Returns one row per key with the final accumulator.  Rows with a NULL key
    should be removed first.  With `merge`, buckets of `bucket_width` offsets
    (`order[0]` is the offset) are folded in parallel from `zero()` and their
    accumulators merged in bucket order.
    """
    if merge is None:
        return _serial_fold(df, [key], order, values, zero, step, acc_type, acc_name)
    segmented = df.withColumn("_b", F.floor(F.col(order[0]) / F.lit(bucket_width)))
    partial = _serial_fold(segmented, [key, "_b"], order, values, zero, step, acc_type, "_acc")
    return _serial_fold(
        partial,
        [key],
        ["_b"],
        ["_acc"],
        lambda: None,
        lambda acc, part: part if acc is None else merge(acc, part),
        acc_type,
        acc_name,
    )


def invertible_fold(
    deltas: DataFrame,
    zero: Callable[[], object],
    adder: Callable[[object, object], object],
    subtractor: Callable[[object, object], object],
    acc_type: T.DataType,
    group: str = "group",
    value: str = "amount",
    acc_name: str = "acc",
    merge: Callable[[object, object], object] | None = None,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Apply an adder/subtractor pair to signed deltas in delta order.

    Additions (`sign` +1) go through `adder(acc, value)` and retractions
    through `subtractor(acc, value)`.  Every group that received a delta gets a
    row, emptied ones included.
    """

    def step(acc, sign, v):
        return adder(acc, v) if sign > 0 else subtractor(acc, v)

    return ordered_fold(
        deltas,
        ["sign", value],
        zero,
        step,
        acc_type,
        key=group,
        order=["src_offset", "src_partition", "seq"],
        acc_name=acc_name,
        merge=merge,
        bucket_width=bucket_width,
    )


def resumed_fold(
    values: DataFrame,
    saved: DataFrame,
    zero: Callable[[], object],
    step: Callable[[object, object], object],
    acc_type: T.DataType,
    value: str,
) -> DataFrame:
    """Go on with saved folds: one row per key and bucket with the accumulator at the bucket's end.

    `values` has key, bucket, the record order and `value`; `saved` has key and
    `acc`, with which a key's fold starts instead of `zero()`.
    """
    schema = T.StructType(
        [T.StructField("key", T.StringType()), T.StructField("bucket", T.LongType()), T.StructField("acc", acc_type)]
    )
    rows = values.select("key", "bucket", *RECORD_ORDER, F.col(value).alias("value"), F.lit(None).cast(acc_type).alias("acc"))
    # A saved accumulator has no bucket, so it sorts before its key's values.
    nothing = {name: F.lit(None).cast(rows.schema[name].dataType).alias(name) for name in ("bucket", *RECORD_ORDER, "value")}
    starts = saved.select("key", *nothing.values(), "acc")
    ordered = rows.unionByName(starts).repartition("key").sortWithinPartitions("key", "bucket", *RECORD_ORDER)
    starting = ordered.select("key", "bucket", "value", "acc", F.col("bucket").isNull().alias("start"))

    layout = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, bucket, acc, ended = None, None, None, []
        for batch in batches:
            for row_key, row_bucket, item, saved_acc, start in zip(*batch.to_pydict().values(), strict=True):
                if (row_key, row_bucket) != (key, bucket):
                    if bucket is not None:
                        ended.append({"key": key, "bucket": bucket, "acc": acc})
                    if row_key != key:
                        acc = saved_acc if start else zero()
                    key, bucket = row_key, row_bucket
                if not start:
                    acc = step(acc, item)
            if ended:
                yield pa.RecordBatch.from_pylist(ended, layout)
                ended = []
        if bucket is not None:
            yield pa.RecordBatch.from_pylist([{"key": key, "bucket": bucket, "acc": acc}], layout)

    return starting.mapInArrow(run, schema)
