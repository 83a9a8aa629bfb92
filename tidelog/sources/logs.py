"""Reading keyed record logs, as batch DataFrames or as streams.

A record log is a folder (or file) of Parquet rows with the layout of
`RECORD_LOG`: key, value, the source partition and offset, and producer time.
Producers may re-deliver a record; a re-delivery is an exact copy with the
same `(src_partition, src_offset)`.  Record order is
`(src_offset, src_partition)`; file row order means nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RECORD_LOG = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("src_partition", T.IntegerType()),
        T.StructField("src_offset", T.LongType()),
        T.StructField("ts", T.TimestampType()),
    ]
)

WIRE_LOG = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

CONSOLE_LINES = T.StructType(
    [T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())]
)

RECORD_ID = ("src_partition", "src_offset")
WIRE_ID = ("topic", "partition", "offset")
RECORD_ORDER = ("src_offset", "src_partition")

#: Rows that one task holds in memory when a large stored log is dealt into parts.
PART_ROWS = 500_000


def table_path(folder: str, name: str) -> str:
    """Path of table `name` stored as `<name>.parquet` inside `folder`."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_log(spark: SparkSession, path: str, schema: T.StructType = RECORD_LOG) -> DataFrame:
    """Read a log with its declared schema (no inference), from its first record."""
    return spark.read.schema(schema).parquet(path)


def stream_log(
    spark: SparkSession,
    path: str,
    schema: T.StructType = RECORD_LOG,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a log folder (or a single-file log) as a stream with its declared schema.

    New files are picked up as they appear; the first run starts from the
    earliest file.  Files should arrive in record order per source partition,
    as a broker delivers them.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, name = _folder_and_name(spark, path)
    if name is not None:
        # A single-file log: watch its folder for that file name.
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(folder)


def _folder_and_name(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """(folder, file name) when `path` is a file, else (path, None)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return hpath.getParent().toString(), hpath.getName()
    return path, None


def unique_records(df: DataFrame, identity: tuple[str, ...] = RECORD_ID, part_rows: int | None = None) -> DataFrame:
    """Keep one row per record: re-deliveries share the record's identity.

    Copies are exact, so any filter or per-row projection may run before this
    step; projecting to the needed columns first keeps the shuffle small.  The
    identity columns must be among the columns.

    With `part_rows` the rows are counted and dealt into parts of about that
    many, so that a task's memory doesn't grow with the log.  This reads `df`
    twice: use it on stored logs.
    """
    missing = [c for c in identity if c not in df.columns]
    if missing:
        raise ValueError(f"record identity columns missing: {missing}")
    if part_rows is not None:
        parts = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // part_rows))
        df = df.repartition(parts, *df.columns)
    # Re-deliveries are exact copies, so whole-row distinct keeps one row per
    # record; unlike a subset dedupe it needs no `first()` buffers and runs as
    # a hash aggregate.
    return df.distinct()
