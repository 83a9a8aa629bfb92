"""Broker wire formats: big-endian integers and IEEE doubles, UTF-8 text.

Decoding runs as built-in expressions.  Integers go through `hex`/`conv`;
a double is rebuilt from its sign, exponent and mantissa with exact powers of
two.  Encoding a double needs its bit pattern, which Spark has no function for,
so a small Arrow-batched pandas UDF reinterprets the floats as 64-bit ints.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CANONICAL_NAN_BITS = 0x7FF8000000000000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _unsigned32(b: Column) -> Column:
    """Unsigned value of 4 big-endian bytes, as bigint."""
    return F.conv(F.hex(b), 16, 10).cast("bigint")


def utf8_text(b: Column | str) -> Column:
    """UTF-8 text of the bytes; NULL when NULL or not valid UTF-8."""
    return F.try_validate_utf8(_col(b).cast("string"))


def is_utf8(b: Column | str) -> Column:
    """True when the bytes are valid UTF-8 (NULL stays NULL)."""
    return F.is_valid_utf8(_col(b).cast("string"))


def decode_int32(b: Column | str) -> Column:
    """4-byte big-endian two's-complement integer; NULL for another width."""
    c = _col(b)
    u = _unsigned32(c)
    signed = F.when(u >= F.lit(2**31), u - F.lit(2**32)).otherwise(u)
    return F.when(F.length(c) == 4, signed.cast("int"))


def decode_int64(b: Column | str) -> Column:
    """8-byte big-endian two's-complement integer; NULL for another width."""
    c = _col(b)
    hi = _unsigned32(F.substring(c, 1, 4))
    lo = _unsigned32(F.substring(c, 5, 4))
    hi_signed = F.when(hi >= F.lit(2**31), hi - F.lit(2**32)).otherwise(hi)
    return F.when(F.length(c) == 8, hi_signed * F.lit(2**32) + lo)


def decode_float64(b: Column | str) -> Column:
    """8-byte big-endian IEEE 754 double, NaN, infinities and -0.0 included."""
    c = _col(b)
    hi = _unsigned32(F.substring(c, 1, 4))
    lo = _unsigned32(F.substring(c, 5, 4))
    negative = F.shiftright(hi, 31) == 1
    exponent = F.shiftright(hi, 20).bitwiseAND(F.lit(0x7FF))
    mantissa = (hi.bitwiseAND(F.lit(0xFFFFF)) * F.lit(2**32) + lo).cast("double")
    two = F.lit(2.0)
    magnitude = (
        F.when((exponent == 2047) & (mantissa == 0), F.lit(float("inf")))
        .when(exponent == 2047, F.lit(float("nan")))
        .when(exponent == 0, mantissa * F.pow(two, F.lit(-1074)))
        .otherwise((mantissa + F.lit(float(2**52))) * F.pow(two, exponent - F.lit(1075)))
    )
    signed = F.when(negative, -magnitude).otherwise(magnitude)
    return F.when(F.length(c) == 8, signed)


def encode_int32(n: Column | str) -> Column:
    """4-byte big-endian two's-complement bytes of an int."""
    h = F.lpad(F.hex(_col(n).cast("bigint")), 16, "0")
    return F.unhex(F.substring(h, 9, 8))


def encode_int64(n: Column | str) -> Column:
    """8-byte big-endian two's-complement bytes of a bigint."""
    return F.unhex(F.lpad(F.hex(_col(n).cast("bigint")), 16, "0"))


@F.pandas_udf(T.LongType())
def float64_bits(x: pd.Series) -> pd.Series:
    """IEEE 754 bit pattern of each double, with NaN made canonical.

    Arrow hands NULL doubles to pandas as NaN, so callers mask NULLs outside.
    """
    arr = x.to_numpy(dtype=np.float64, na_value=np.nan)
    bits = arr.view(np.int64).copy()
    bits[np.isnan(arr)] = CANONICAL_NAN_BITS
    return pd.Series(bits, index=x.index)


def encode_float64(x: Column | str) -> Column:
    """8-byte big-endian IEEE 754 bytes of a double."""
    c = _col(x)
    return F.when(c.isNotNull(), encode_int64(float64_bits(c)))


def encode_utf8(s: Column | str) -> Column:
    """UTF-8 bytes of the text."""
    return F.encode(_col(s), "UTF-8")
