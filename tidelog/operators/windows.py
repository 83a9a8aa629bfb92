"""Time-windowed counts of keyed records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tumbling_count(
    df: DataFrame, size: str = "1 hour", key: str = "key", time_col: str = "ts"
) -> DataFrame:
    """Records per key per tumbling window of `time_col`, aligned to the epoch.

    Every record counts in the window of its own time, late ones included.
    Works on streams too once a watermark bounds lateness.
    """
    w = F.window(F.col(time_col), size)
    return (
        df.groupBy(key, w.alias("w"))
        .agg(F.count(F.lit(1)).alias("count"))
        .select(key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "count")
    )
