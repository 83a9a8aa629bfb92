"""Shared steps of the jobs: loading logs, decoding, quarantine, outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions.payloads import PayloadSchema, decode_payload_frame
from tidelog.sources.logs import RECORD_LOG, read_log, table_path, unique_records
from tidelog.sources.sinks import write_log
from tidelog.workspace import run_folder


def load(spark: SparkSession, data_dir: str, name: str, schema=RECORD_LOG) -> DataFrame:
    """Read table `name` of the folder `data_dir` with its declared schema."""
    return read_log(spark, table_path(data_dir, name), schema)


def decoded(log: DataFrame, schema: PayloadSchema, on_error: str = "quarantine") -> DataFrame:
    """The log with the payload's fields, `tombstone` and `error` as columns.

    Jobs move bad rows to a quarantine.  With `on_error="fail"` the first bad
    row ends the job instead, when its `error` is looked at.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError(f"on_error must be quarantine or fail, not {on_error}")
    rows = decode_payload_frame(log, "value", schema)
    if on_error == "fail":
        place = F.concat_ws("/", "src_partition", "src_offset")
        message = F.concat(F.lit("bad payload at "), place, F.lit(": "), F.col("error"))
        rows = rows.withColumn("error", F.when(F.col("error").isNotNull(), F.raise_error(message).cast("string")))
    return rows


def quarantine(bad: DataFrame, folder: str) -> str:
    """Write rows that failed their rules, with the `error` column, to `folder`."""
    return write_log(bad, folder)


def emit(spark: SparkSession, df: DataFrame, folder: str, mode: str = "overwrite") -> DataFrame:
    """Write `df` as an output log and return the log as read back."""
    write_log(df, folder, mode=mode)
    return spark.read.parquet(folder)


def accepted(decoded_log: DataFrame, run: str) -> DataFrame:
    """The rows without an error; the others are quarantined, each record once.

    The log is stored in `run/decoded` first, so that payloads are decoded once
    however often a job reads the rows.
    """
    stored = emit(decoded_log.sparkSession, decoded_log, f"{run}/decoded")
    quarantine(unique_records(stored.where(F.col("error").isNotNull())), f"{run}/quarantine")
    return stored.where(F.col("error").isNull())


def new_run(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of `job`."""
    return run_folder(spark, job)
