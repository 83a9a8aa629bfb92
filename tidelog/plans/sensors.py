"""Station readings: decoding and the high-temperature alarm.

Payloads follow `tidelog.functions.payloads.TEMPERATURE`; empty and `null`
payloads are bad here, since a reading log has no deletes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions.payloads import TEMPERATURE, encode_payload
from tidelog.operators.running import Measure, running_totals
from tidelog.plans.common import accepted, decoded, emit, load, new_run, quarantine
from tidelog.sources.logs import unique_records
from tidelog.sources.sinks import write_log

TEMPERATURE_LOG = "temperature_log"
POSITION = ["src_partition", "src_offset"]
# Readings strictly above this many degrees raise the alarm.
ALARM_ABOVE = 25.0


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reading log with decoded station, temperature, timestamp and error."""
    return decoded(load(spark, data_dir, TEMPERATURE_LOG), TEMPERATURE)


def temperature_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading decoded; bad rows marked and quarantined."""
    run = new_run(spark, "temperature_decode")
    rows = unique_records(readings(spark, data_dir)).select(
        *POSITION, "key", "station", "temperature", "timestamp", "error"
    )
    rows = emit(spark, rows, f"{run}/decoded")
    quarantine(rows.where(F.col("error").isNotNull()), f"{run}/quarantine")
    return rows


def alarm_readings(decoded_readings: DataFrame) -> DataFrame:
    """Readings above the threshold; a kept reading without station is an error."""
    hot = decoded_readings.where(F.col("error").isNull() & (F.col("temperature") > F.lit(ALARM_ABOVE)))
    return hot.withColumn(
        "error", F.when(F.col("station").isNull(), F.lit("reading has no station"))
    )


def temperature_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings strictly above 25 degrees, written as JSON to the alarm log."""
    run = new_run(spark, "temperature_alarm")
    all_rows = emit(spark, readings(spark, data_dir), f"{run}/decoded")
    hot = alarm_readings(all_rows)
    bad = all_rows.where(F.col("error").isNotNull()).unionByName(hot.where(F.col("error").isNotNull()))
    quarantine(unique_records(bad), f"{run}/quarantine")
    kept = unique_records(hot.where(F.col("error").isNull())).select(
        "key", "station", "temperature", "timestamp", *POSITION
    )
    payload = encode_payload(
        {"station": F.col("station"), "temperature": F.col("temperature"), "timestamp": F.col("timestamp")}
    )
    write_log(kept.select("key", payload.alias("value"), *POSITION), f"{run}/high-temperature")
    return kept


def episodes(good_readings: DataFrame, threshold: float = ALARM_ABOVE) -> DataFrame:
    """Unbroken runs of a station's readings above `threshold`, whatever the order of arrival.

    Readings with equal timestamps are one moment with their highest
    temperature.  All moments of an episode have the same number of cool
    moments before them, which tells episodes apart.
    """
    hot = F.col("temperature") > F.lit(threshold)
    moments = good_readings.groupBy("station", "timestamp").agg(
        F.max("temperature").alias("peak"), F.count_if(hot).alias("alarms")
    )
    cool = (F.col("alarms") == 0).cast("bigint")
    # Cut by time, so a station with very many readings is spread over tasks.
    numbered = running_totals(moments, ["station"], ["timestamp"], {"cooled": Measure(cool)}, offset_col="timestamp")
    runs = numbered.where(F.col("alarms") > 0).groupBy("station", "cooled").agg(
        F.min("timestamp").alias("started"),
        F.max("timestamp").alias("ended"),
        F.sum("alarms").alias("alarms"),
        F.max("peak").alias("peak"),
    )
    return runs.drop("cooled")


def temperature_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each station went above 25 degrees, until when, and how high.

    Readings without a station or a timestamp can't be placed and are left out.
    """
    run = new_run(spark, "temperature_episodes")
    good = accepted(readings(spark, data_dir), run).where(F.col("station").isNotNull() & (F.col("timestamp") != 0))
    return episodes(unique_records(good.select("station", "timestamp", "temperature", *POSITION)))
