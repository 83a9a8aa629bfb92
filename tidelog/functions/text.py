"""Text functions: lower-casing, splitting and record formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _regex_literal(sep: str) -> str:
    """Escape a literal separator for Spark's regex-based `split`."""
    return "".join("\\" + ch if ch in r"\^$.|?*+()[]{}" else ch for ch in sep)


def lower_text(text: Column | str) -> Column:
    """Unicode lower-casing with the JVM's full mapping (final sigma included)."""
    return F.lower(_col(text))


def split_keep_all(text: Column | str, sep: str = " ") -> Column:
    """Split on a literal separator, keeping every empty piece.

    `"a,,b,"` on `,` gives `a`, ``, `b`, ``; the empty text gives one empty
    piece; NULL stays NULL.
    """
    return F.split(_col(text), _regex_literal(sep), -1)


def split_drop_trailing(text: Column | str, sep: str = " ") -> Column:
    """Split on a literal separator and drop trailing empty pieces.

    This is how the JVM's `String.split(regex)` behaves: the empty text still
    gives one empty piece, a text made only of separators gives none, and
    leading or inner empty pieces are kept.
    """
    t = _col(text)
    lit_sep = _regex_literal(sep)
    stripped = F.regexp_replace(t, f"(?:{lit_sep})+\\z", "")
    return (
        F.when(t == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, lit_sep, -1))
    )


def record_line(key: Column | str, value: Column | str) -> Column:
    """Format a record as `key=<key>, value=<value>`; NULL prints as `null`."""
    k = F.coalesce(_col(key).cast("string"), F.lit("null"))
    v = F.coalesce(_col(value).cast("string"), F.lit("null"))
    return F.concat(F.lit("key="), k, F.lit(", value="), v)
