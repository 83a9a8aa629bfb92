"""Writing output logs and tables.

* `write_log` writes a log folder; re-running overwrites it, so a retried job
  never duplicates rows.
* `write_routes` writes one log per route (a `route=<name>` sub-folder each)
  in a single pass over the data.

Live jobs write through `tidelog.sources.store` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_log(df: DataFrame, path: str, mode: str = "overwrite", fmt: str = "parquet") -> str:
    """Write a DataFrame as a log folder and return the path."""
    df.write.mode(mode).format(fmt).save(path)
    return path


def write_routes(df: DataFrame, path: str, route_col: str = "route") -> str:
    """Write each route's rows to its own log, `path/route=<name>`."""
    df.write.mode("overwrite").partitionBy(route_col).parquet(path)
    return path


def read_routes(spark: SparkSession, path: str, route_col: str = "route") -> DataFrame:
    """Read logs written by `write_routes`, with the route as a column."""
    spark_read = spark.read.option("basePath", path)
    df = spark_read.parquet(path)
    return df.withColumn(route_col, F.col(route_col).cast("string"))
