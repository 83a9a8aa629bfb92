"""Compare all members of large lists in tasks of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def paired_blocks(members: DataFrame, key: list[str], size: int) -> DataFrame:
    """Spread each list of `members` (rows with equal `key`, told apart by id) over pairs of blocks.

    A list is dealt into blocks of about `size` members.  Each member goes to
    all pairs of blocks that hold its own, so every two members meet in the
    group of (key, low, high) where low and high are their blocks.  Adds block,
    low and high.
    """
    blocks = members.groupBy(*key).agg(F.ceil(F.count("*") / size).alias("blocks"))
    placed = members.join(blocks, key).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    placed = placed.withColumn("partner", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    pair = {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    return placed.withColumns(pair).drop("partner", "blocks")
