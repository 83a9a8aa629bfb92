"""Integer parsing and 32-bit arithmetic as column expressions.

Stream programs written against a JVM ``int`` parse text strictly and wrap on
overflow.  Spark runs in ANSI mode and would either accept sloppy text
(`" 12 "`) or raise on overflow, so these helpers state the exact rules.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and ASCII digits only; `\z` (not `$`) so that a trailing
# newline is not accepted.
INT_TEXT = r"^[+-]?[0-9]+\z"

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1
TWO_32 = 2**32


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int32(text: Column | str) -> Column:
    """Strictly parse text as a 32-bit integer; NULL when it does not parse.

    Leading zeros and a leading `+` are allowed; spaces, decimals, exponents,
    non-ASCII digits and values outside the 32-bit range are not.
    """
    t = _col(text)
    wide = t.try_cast("bigint")
    return F.when(
        t.rlike(INT_TEXT) & wide.between(INT32_MIN, INT32_MAX), wide.cast("int")
    )


def int32_error(text: Column | str) -> Column:
    """A description of why `text` is not a 32-bit integer, or NULL if it is."""
    t = _col(text)
    return (
        F.when(t.isNull(), F.lit("value is absent"))
        .when(~t.rlike(INT_TEXT), F.lit("value is not an integer"))
        .when(parse_int32(t).isNull(), F.lit("integer out of 32-bit range"))
    )


def wrap_int32(x: Column | str) -> Column:
    """Reduce a bigint into the signed 32-bit range, two's complement."""
    v = _col(x).cast("bigint")
    return (F.pmod(v + F.lit(2**31), F.lit(TWO_32)) - F.lit(2**31)).cast("int")


def wrapped_sum_int32(x: Column | str) -> Column:
    """Aggregate: the sum of 32-bit values, wrapped to 32 bits.

    The low and high 16-bit halves are summed separately, so the partial sums
    stay far from bigint overflow even for groups of 10^14 rows, and the
    aggregate keeps Spark's map-side partial aggregation.
    """
    v = _col(x).cast("bigint")
    lo = F.sum(v.bitwiseAND(F.lit(0xFFFF)))
    hi = F.sum(F.shiftright(v, 16).bitwiseAND(F.lit(0xFFFF)))
    low32 = F.pmod(F.pmod(hi, F.lit(65536)) * F.lit(65536) + F.pmod(lo, F.lit(TWO_32)), F.lit(TWO_32))
    return wrap_int32(low32)


def wrap_int64(x: Column | str) -> Column:
    """Reduce a decimal without fraction into the signed 64-bit range, two's complement."""
    half = F.lit(str(2**63)).cast("decimal(20,0)")
    return (F.pmod(_col(x) + half, half * F.lit(2)) - half).cast("bigint")
