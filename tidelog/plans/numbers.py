"""Jobs over the integer-text log: counts, sums, folds, filters and maps.

Values parse as 32-bit integers only under the strict rule of
`parse_int32`; records whose value does not parse are written to a
quarantine log and never reach a result.  Integer results wrap to 32 bits.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelog.functions.numbers import int32_error, parse_int32, wrap_int32
from tidelog.functions.text import record_line
from tidelog.operators.aggregates import (
    count_per_key,
    latest_per_key,
    running_count,
    running_sum_int32,
    sum_int32_per_key,
)
from tidelog.operators.folds import ordered_fold
from tidelog.operators.transforms import append_lines_to, for_each, peek, record_lines
from tidelog.plans.common import emit, load, new_run, quarantine
from tidelog.sources.logs import unique_records
from tidelog.sources.store import Store

NUMBER_LOG = "number_log"
POSITION = ["src_partition", "src_offset"]


# Reference SQL (DuckDB dialect) over the raw table `number_log`, used by the
# tests to check the jobs.  `parsed` applies the strict 32-bit parse rule.
_PARSED = """
parsed AS (
  SELECT DISTINCT key, value, src_partition, src_offset,
    CASE WHEN regexp_full_match(value, '[+-]?[0-9]+')
          AND TRY_CAST(value AS HUGEINT) BETWEEN -2147483648 AND 2147483647
         THEN TRY_CAST(value AS BIGINT) END AS n
  FROM number_log)"""

COUNT_BY_KEY_SQL = """
SELECT key, count(*)::BIGINT AS count
FROM (SELECT DISTINCT key, src_partition, src_offset FROM number_log
      WHERE key IS NOT NULL AND value IS NOT NULL)
GROUP BY key"""

COUNT_CHANGELOG_SQL = """
SELECT src_partition, src_offset, key,
  (count(*) OVER (PARTITION BY key ORDER BY src_offset, src_partition
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS count
FROM (SELECT DISTINCT key, src_partition, src_offset FROM number_log
      WHERE key IS NOT NULL AND value IS NOT NULL)"""

REDUCE_SUM_SQL = f"""
WITH {_PARSED}
SELECT key,
  CAST((((sum(n)::HUGEINT + 2147483648) % 4294967296) + 4294967296) % 4294967296
       - 2147483648 AS INTEGER) AS total
FROM parsed WHERE key IS NOT NULL AND n IS NOT NULL GROUP BY key"""

REDUCE_CHANGELOG_SQL = f"""
WITH {_PARSED}
SELECT src_partition, src_offset, key,
  CAST((((sum(n::HUGEINT) OVER (PARTITION BY key ORDER BY src_offset, src_partition
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) + 2147483648) % 4294967296)
        + 4294967296) % 4294967296 - 2147483648 AS INTEGER) AS total
FROM parsed WHERE key IS NOT NULL AND n IS NOT NULL"""

REDUCE_LATEST_SQL = """
SELECT key, value, src_partition, src_offset FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY src_offset DESC, src_partition DESC) AS rn
  FROM number_log WHERE key IS NOT NULL AND value IS NOT NULL)
WHERE rn = 1"""

FILTER_VALUES_SQL = f"""
WITH {_PARSED}
SELECT key, value, src_partition, src_offset FROM parsed WHERE n IS NOT NULL AND n <> 123"""


def _scaled_sql(factor: int) -> str:
    return f"""
WITH {_PARSED}
SELECT key,
  CAST(CAST(((({factor} * n + 2147483648) % 4294967296) + 4294967296) % 4294967296
       - 2147483648 AS INTEGER) AS VARCHAR) AS value,
  src_partition, src_offset
FROM parsed WHERE n IS NOT NULL"""


MAP_DOUBLE_SQL = _scaled_sql(2)
MAP_VALUES_TRIPLE_SQL = _scaled_sql(3)

COPY_LOG_SQL = "SELECT DISTINCT key, value, src_partition, src_offset, ts FROM number_log"

FOREACH_LINES_SQL = """
SELECT src_partition, src_offset,
  'key=' || coalesce(key, 'null') || ', value=' || coalesce(value, 'null') AS line
FROM (SELECT DISTINCT * FROM number_log)"""


def parsed(log: DataFrame) -> DataFrame:
    """Records with `n` (parsed value or NULL) and `error`."""
    return log.withColumns({"n": parse_int32("value"), "error": int32_error("value")})


def number_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The integer-text log, parsed."""
    return parsed(load(spark, data_dir, NUMBER_LOG))


def _split_bad(df: DataFrame, run: str) -> DataFrame:
    """Quarantine rows that do not parse; return the rows that do."""
    quarantine(unique_records(df.where(F.col("error").isNotNull())), f"{run}/quarantine")
    return df.where(F.col("error").isNull())


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per key, skipping NULL keys and NULL values; values are not parsed."""
    log = load(spark, data_dir, NUMBER_LOG).where(F.col("key").isNotNull() & F.col("value").isNotNull())
    return count_per_key(unique_records(log.select("key", *POSITION)))


def count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count per key for every counted record."""
    log = load(spark, data_dir, NUMBER_LOG).where(F.col("key").isNotNull() & F.col("value").isNotNull())
    counted = running_count(log.select("key", *POSITION))
    return counted.select(*POSITION, "key", "count")


def reduce_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wrapped 32-bit sum of parsed values per non-NULL key."""
    run = new_run(spark, "reduce_sum")
    good = _split_bad(number_records(spark, data_dir).where(F.col("key").isNotNull()), run)
    return sum_int32_per_key(unique_records(good.select("key", "n", *POSITION)), "n")


def reduce_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running wrapped sum per key for every accepted record."""
    run = new_run(spark, "reduce_changelog")
    good = _split_bad(number_records(spark, data_dir).where(F.col("key").isNotNull()), run)
    summed = running_sum_int32(good.select("key", "n", *POSITION), "n")
    return summed.select(*POSITION, "key", "total")


def reduce_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key, the value of its last record (a reduce keeping the later value)."""
    log = load(spark, data_dir, NUMBER_LOG).where(F.col("key").isNotNull() & F.col("value").isNotNull())
    return latest_per_key(log, ["value"]).select("key", "value", *POSITION)


def hash31(acc: int, n: int) -> int:
    """The fold `acc * 31 + n` in 32-bit two's-complement arithmetic."""
    return (acc * 31 + n + 2**31) % 2**32 - 2**31


def udf_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user fold `hash31` from 0 over each key's parsed values in record order."""
    run = new_run(spark, "udf_fold")
    good = _split_bad(number_records(spark, data_dir).where(F.col("key").isNotNull()), run)
    records = unique_records(good.select("key", "n", *POSITION))
    return ordered_fold(records, ["n"], lambda: 0, hash31, T.IntegerType())


HASH31_STATE = T.StructType([T.StructField("acc", T.IntegerType()), T.StructField("n", T.LongType())])


def hash31_start() -> dict:
    """State of `hash31` before any value: the hash and how many values it covers."""
    return {"acc": 0, "n": 0}


def hash31_step(state: dict, value: int) -> dict:
    """Add one value to the state."""
    return {"acc": hash31(state["acc"], value), "n": state["n"] + 1}


def hash31_merge(before: dict, after: dict) -> dict:
    """State of two neighbouring parts of a key's values, each folded from the start."""
    shifted = before["acc"] * pow(31, after["n"], 2**32) + after["acc"]
    return {"acc": (shifted + 2**31) % 2**32 - 2**31, "n": before["n"] + after["n"]}


def udf_fold_merged(
    spark: SparkSession,
    data_dir: str,
    start: Callable[[], dict] = hash31_start,
    step: Callable[[dict, int], dict] = hash31_step,
    merge: Callable[[dict, dict], dict] = hash31_merge,
    state_type: T.StructType = HASH31_STATE,
    part_offsets: int = 1 << 13,
) -> DataFrame:
    """A user fold with a merge over each key's parsed values in record order.

    A key's values are cut every `part_offsets` offsets and the parts folded in
    parallel, so that a frequent key is spread over many tasks.  One column per
    field of the state.
    """
    run = new_run(spark, "udf_fold_merged")
    good = _split_bad(number_records(spark, data_dir).where(F.col("key").isNotNull()), run)
    records = unique_records(good.select("key", "n", *POSITION))
    folded = ordered_fold(records, ["n"], start, step, state_type, acc_name="state", merge=merge, bucket_width=part_offsets)
    return folded.select("key", "state.*")


def without_123(good: DataFrame) -> DataFrame:
    """Parsed records except those with the number 123; survivors keep their text."""
    return good.where(F.col("n") != 123).select("key", "value", *POSITION)


def filter_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop records whose value is the number 123; survivors keep their text."""
    run = new_run(spark, "filter_values")
    good = _split_bad(number_records(spark, data_dir), run)
    return emit(spark, unique_records(without_123(good)), f"{run}/output")


def scaled(good: DataFrame, factor: int) -> DataFrame:
    """Parsed records with their number multiplied, as text."""
    product = wrap_int32(F.col("n").cast("bigint") * F.lit(factor)).cast("string")
    return good.select("key", product.alias("value"), *POSITION)


def _scaled(spark: SparkSession, data_dir: str, factor: int, job: str) -> DataFrame:
    run = new_run(spark, job)
    good = _split_bad(number_records(spark, data_dir), run)
    return emit(spark, unique_records(scaled(good, factor)), f"{run}/output")


def map_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each numeric value replaced by twice its value, as text (map of key and value)."""
    return _scaled(spark, data_dir, 2, "map_double")


def map_values_triple(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each numeric value replaced by three times its value, key kept."""
    return _scaled(spark, data_dir, 3, "map_values_triple")


_INT_TEXT = re.compile(r"[+-]?[0-9]+\Z")


def triple_text(text: str) -> str:
    """A user value mapper: three times a 32-bit integer text, wrapped.

    Raises ValueError for text that is not a 32-bit integer.
    """
    if text is None or not _INT_TEXT.match(text):
        raise ValueError("value is not an integer")
    n = int(text)
    if not -(2**31) <= n < 2**31:
        raise ValueError("integer out of 32-bit range")
    return str((3 * n + 2**31) % 2**32 - 2**31)


def udf_map_values_with(df: DataFrame, mapper, name: str = "value") -> DataFrame:
    """Apply a user function to each value; rows it rejects (it raises) get
    an `error` and a NULL result."""

    @F.pandas_udf("struct<result:string,error:string>")
    def apply(values: pd.Series) -> pd.DataFrame:
        results, errors = [], []
        for v in values:
            try:
                results.append(mapper(v))
                errors.append(None)
            except (ValueError, TypeError, ArithmeticError) as exc:
                results.append(None)
                errors.append(str(exc) or type(exc).__name__)
        return pd.DataFrame({"result": results, "error": errors})

    mapped = df.withColumn("_u", apply(F.col(name)))
    return mapped.withColumns({name: F.col("_u.result"), "error": F.col("_u.error")}).drop("_u")


def udf_map_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user mapper `triple_text` over every value; rejected rows quarantined."""
    run = new_run(spark, "udf_map_values")
    log = unique_records(load(spark, data_dir, NUMBER_LOG).select("key", "value", *POSITION))
    mapped = udf_map_values_with(log, triple_text)
    quarantine(mapped.where(F.col("error").isNotNull()), f"{run}/quarantine")
    return mapped.where(F.col("error").isNull()).drop("error")


def copy_log(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Copy the log, each record once, to the folder `output` (by default a new one).

    Running it again with the same folder copies nothing twice: a stopped copy
    leaves no rows that count, and a finished one is returned as it is.
    """
    store = Store(spark, output or f"{new_run(spark, 'copy_log')}/output")
    if store.last() is None:
        change = store.change(0)
        change.append("records", unique_records(load(spark, data_dir, NUMBER_LOG)))
        change.commit()
    return store.view().log("records")


def peek_passthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the log while a side action records `key=..., value=...` per record."""
    run = new_run(spark, "peek_passthrough")
    records = unique_records(load(spark, data_dir, NUMBER_LOG))
    observed = peek(records, append_lines_to(f"{run}/side_lines", record_lines))
    return emit(spark, observed, f"{run}/output")


def foreach_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record formatted as a line and handed to a terminal action."""
    run = new_run(spark, "foreach_lines")
    records = unique_records(load(spark, data_dir, NUMBER_LOG))
    lines = records.select(*POSITION, record_line("key", "value").alias("line"))
    for_each(lines, append_lines_to(f"{run}/printed", lambda b: b.column(b.schema.get_field_index("line"))))
    return lines
