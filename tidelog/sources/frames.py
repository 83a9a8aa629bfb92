"""Broker-shaped frames and console lines turned into keyed records, and back.

Frames have binary `key` and `value` plus `topic`, `partition`, `offset` and
`timestamp`, the columns a Kafka connector delivers.  Console lines are text
typed into a producer that splits key and value at the first `:`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.functions import wire

# Value codec of each topic of a wire log.
TOPIC_CODECS = {
    "numbers-int": "int32",
    "counts-long": "int64",
    "totals-double": "float64",
    "plaintext": "utf8",
}
_WIDTH = {"int32": 4, "int64": 8, "float64": 8}


def console_records(lines: DataFrame, line: str = "line") -> DataFrame:
    """Split each line at its first `:` into key and value, trimming nothing.

    A line without `:` has a NULL key and the whole line as value.
    """
    text = F.col(line)
    at = F.instr(text, ":")
    key = F.when(at > 0, F.substring_index(text, ":", 1))
    value = F.when(at > 0, F.expr(f"substr(`{line}`, instr(`{line}`, ':') + 1)")).otherwise(text)
    others = [c for c in lines.columns if c != line]
    return lines.select(*others, key.alias("key"), value.alias("value"))


def frame_key_error(key: Column) -> Column:
    """Why a frame key cannot be read as UTF-8 text, or NULL."""
    return F.when(key.isNotNull() & ~wire.is_utf8(key), F.lit("key is not valid UTF-8"))


def decode_frames(frames: DataFrame) -> DataFrame:
    """Decode keys as UTF-8 and values by their topic's codec.

    Adds `key_text`, `int_value`, `long_value`, `double_value`, `text_value`
    and `error`.  A NULL value is a tombstone with every value column NULL;
    a value of the wrong width, invalid UTF-8 or an unknown topic is an error.
    """
    topic, value = F.col("topic"), F.col("value")
    codec = F.coalesce(
        *[F.when(topic == F.lit(t), F.lit(c)) for t, c in TOPIC_CODECS.items()]
    )
    width_ok = F.coalesce(
        *[F.when(codec == F.lit(c), F.length(value) == F.lit(w)) for c, w in _WIDTH.items()],
        F.lit(True),
    )
    value_error = (
        F.when(value.isNull(), F.lit(None))
        .when(codec.isNull(), F.concat(F.lit("unknown topic "), F.coalesce(topic, F.lit("NULL"))))
        .when(~width_ok, F.concat(F.lit("value has "), F.length(value).cast("string"), F.lit(" bytes")))
        .when((codec == F.lit("utf8")) & ~wire.is_utf8(value), F.lit("value is not valid UTF-8"))
    )
    error = F.coalesce(frame_key_error(F.col("key")), value_error)
    ok = error.isNull()
    return frames.withColumns(
        {
            "key_text": F.when(ok, wire.utf8_text(F.col("key"))),
            "int_value": F.when(ok & (codec == F.lit("int32")), wire.decode_int32(value)),
            "long_value": F.when(ok & (codec == F.lit("int64")), wire.decode_int64(value)),
            "double_value": F.when(ok & (codec == F.lit("float64")), wire.decode_float64(value)),
            "text_value": F.when(ok & (codec == F.lit("utf8")), wire.utf8_text(value)),
            "error": error,
        }
    )


def encode_decoded(decoded: DataFrame) -> Column:
    """Bytes of the decoded value under its topic's codec."""
    topic = F.col("topic")
    return (
        F.when(topic == F.lit("numbers-int"), wire.encode_int32(F.col("int_value")))
        .when(topic == F.lit("counts-long"), wire.encode_int64(F.col("long_value")))
        .when(topic == F.lit("totals-double"), wire.encode_float64(F.col("double_value")))
        .when(topic == F.lit("plaintext"), wire.encode_utf8(F.col("text_value")))
    )


def count_frames(counts: DataFrame, topic: str, key: str = "word", count: str = "count") -> DataFrame:
    """Frames of a count table: UTF-8 key bytes and an 8-byte big-endian count."""
    return counts.select(
        F.lit(topic).alias("topic"),
        wire.encode_utf8(F.col(key)).alias("key"),
        wire.encode_int64(F.col(count)).alias("value"),
    )
