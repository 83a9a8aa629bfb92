"""Jobs over broker frames and console lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.plans.common import emit, load, new_run, quarantine
from tidelog.sources.frames import console_records, decode_frames, encode_decoded
from tidelog.sources.logs import CONSOLE_LINES, WIRE_ID, WIRE_LOG, unique_records

WIRE = "wire_log"
CONSOLE = "console_lines"


# Reference SQL (DuckDB dialect) over the raw table `console_lines`.
KEYED_TEXT_INGEST_SQL = """
SELECT line_no,
  CASE WHEN strpos(line, ':') > 0 THEN substr(line, 1, strpos(line, ':') - 1) END AS key,
  CASE WHEN strpos(line, ':') > 0 THEN substr(line, strpos(line, ':') + 1) ELSE line END AS value
FROM console_lines"""


def keyed_text_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Console lines `key:value` as keyed records, appended in line order."""
    lines = load(spark, data_dir, CONSOLE, CONSOLE_LINES)
    records = console_records(lines).select("line_no", "key", "value")
    ordered = records.repartitionByRange("line_no").sortWithinPartitions("line_no")
    return emit(spark, ordered, f"{new_run(spark, 'keyed_text_ingest')}/records", mode="append")


def frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded frames of the wire log, each record once."""
    return decode_frames(unique_records(load(spark, data_dir, WIRE, WIRE_LOG), WIRE_ID))


def broker_frame_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain-text frames as keyed text records; undecodable ones quarantined."""
    run = new_run(spark, "broker_frame_ingest")
    text = frames(spark, data_dir).where(F.col("topic") == F.lit("plaintext"))
    quarantine(text.where(F.col("error").isNotNull()), f"{run}/quarantine")
    return text.where(F.col("error").isNull()).select(
        F.col("key_text").alias("key"),
        F.col("text_value").alias("value"),
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        F.col("timestamp").alias("ts"),
    )


def wire_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys and values of every topic decoded into typed columns."""
    run = new_run(spark, "wire_decode")
    decoded = frames(spark, data_dir)
    quarantine(decoded.where(F.col("error").isNotNull()), f"{run}/quarantine")
    return decoded.where(F.col("error").isNull()).select(
        "topic",
        "partition",
        "offset",
        F.col("key_text").alias("key"),
        "int_value",
        "long_value",
        "double_value",
        "text_value",
    )


def wire_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-encode every decoded value and compare with the stored bytes."""
    decoded = frames(spark, data_dir).where(F.col("error").isNull() & F.col("value").isNotNull())
    encoded = decoded.withColumn("_bytes", encode_decoded(decoded))
    return encoded.select(
        "topic",
        "partition",
        "offset",
        F.hex("_bytes").alias("value_hex"),
        (F.col("_bytes") == F.col("value")).alias("same"),
    )

